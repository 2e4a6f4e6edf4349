"""Language of a text: known words first, character n-grams for the rest.

A word seen in training scores each language by its log frequency there.  An
unseen word is scored by its longest character n-grams that were seen, from
five characters down to one."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.quality import held_out
from skyledger.llm.texts import small_batches
from skyledger.session import cut_lineage
from skyledger.sources.tables import read_table

UNDETERMINED = "und"

# Training reads about this many documents of each language, chosen by a hash
# of their ids; the most frequent words and n-grams of each language are kept,
# with their counts in all languages.
SAMPLE_DOCS = 3000
KEPT_WORDS = 20_000
KEPT_GRAMS = 20_000
LONGEST_GRAM = 5

# Added to every count, so that what one language lacks is unlikely there
# rather than impossible.
SMOOTHING = 0.5

# Scored unseen words that a worker remembers.
REMEMBERED_WORDS = 200_000

# Runs of letters; the pattern also takes number signs such as ½, which are none.
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The words of a text in lower case."""
    words = _WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return re.sub(r"\S", lambda c: c[0] if c[0].isalpha() else " ", " ".join(words)).split()


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words, and of n-grams by length; a word
    is marked by ``<`` and ``>`` where its n-grams touch its ends."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def unseen(self, word: str) -> tuple[float, ...] | None:
        """Mean score of the longest known n-grams of ``word``."""
        marked = f"<{word}>"
        for size in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            known = [
                self.grams[gram]
                for gram in (marked[i : i + size] for i in range(len(marked) - size + 1))
                if gram in self.grams
            ]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known))
        return None

    def predict(self, text: str | None, remembered: dict[str, tuple[float, ...] | None]) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability.

        ``und`` with probability 0 if the text has no letter or the model knows
        no language."""
        counts = Counter(words_of(text or ""))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        totals = [0.0] * len(self.languages)
        for word, count in counts.items():
            scores = self.words.get(word)
            if scores is None:
                if word not in remembered:
                    if len(remembered) >= REMEMBERED_WORDS:
                        remembered.clear()
                    remembered[word] = self.unseen(word)
                scores = remembered[word]
            if scores is not None:
                for i, score in enumerate(scores):
                    totals[i] += count * score
        best = max(totals)
        return self.languages[totals.index(best)], 1 / sum(math.exp(total - best) for total in totals)


def _log_frequencies(rows, languages: tuple[str, ...]) -> dict[str, tuple[float, ...]]:
    """Log frequency of each key in each language, from (key, lang, n, total)."""
    counts: dict[str, dict[str, int]] = {}
    totals: dict[str, int] = dict.fromkeys(languages, 1)
    for key, lang, n, total in rows:
        counts.setdefault(key, {})[lang] = n
        totals[lang] = total
    return {
        key: tuple(math.log((found.get(lang, 0) + SMOOTHING) / (totals[lang] + SMOOTHING)) for lang in languages)
        for key, found in counts.items()
    }


def _most_frequent(counts: DataFrame, kept: int, *kind: Column) -> Iterator[tuple[str, str, int, int]]:
    """Counts in every language of the keys that are among the ``kept`` most
    frequent ones of any, with the languages' total counts."""
    counts = cut_lineage(counts)
    each = Window.partitionBy("lang", *kind)
    totals = counts.groupBy("lang", *[k.alias("kind") for k in kind]).agg(F.sum("n").alias("total"))
    on = ["lang", "kind"] if kind else ["lang"]
    rank = F.row_number().over(each.orderBy(F.desc("n"), "key"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= kept).select("key").distinct()
    # Whole columns take a fraction of the memory of as many row objects.
    found = (
        counts.join(top, "key", "left_semi")
        .withColumns({"kind": kind[0]} if kind else {})
        .join(F.broadcast(totals), on)
        .select("key", "lang", "n", "total")
        .toArrow()
    )
    return zip(*[column.to_pylist() for column in found.columns])


def fit_languages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS
) -> LanguageModel:
    """Learn from the documents that have a language, but for the held-out
    fifth: from about ``sample_docs`` of each language, or all if it has fewer."""
    known = docs.filter(F.col(lang).isNotNull() & ~held_out(doc_id))
    sizes = {row[0]: row[1] for row in known.groupBy(lang).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, {})
    drawn = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000))
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen |= (F.col(lang) == name) & (drawn < math.ceil(1_000_000 * sample_docs / size))
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1))
    counts = known.filter(chosen).select(F.col(lang).alias("lang"), words.alias("key"))
    counts = counts.groupBy("lang", "key").agg(F.count("*").alias("n"))
    marked = F.concat(F.lit("<"), "key", F.lit(">"))

    def grams_of(size: int) -> Column:
        places = F.sequence(F.lit(1), F.length(marked) - size + 1)
        grams = F.transform(places, lambda i: F.substring(marked, i, F.lit(size)))
        return F.when(F.length(marked) >= size, grams).otherwise(F.array())

    grams = F.flatten(F.array(*[grams_of(size) for size in range(1, LONGEST_GRAM + 1)]))
    gram_counts = counts.select("lang", "n", F.explode(grams).alias("key")).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    return LanguageModel(
        languages,
        _log_frequencies(_most_frequent(counts, KEPT_WORDS), languages),
        _log_frequencies(_most_frequent(gram_counts, KEPT_GRAMS, F.length("key")), languages),
    )


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """Add ``output``: the ``lang`` of each whole text, judged from the text
    alone, and its ``score`` from 0 to 1.  NULL and texts without a letter are
    ``und``; an existing column named ``output`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remembered: dict[str, tuple[float, ...] | None] = {}
        for batch in small_batches(batches):
            found = [shared.value.predict(value.as_py(), remembered) for value in batch]
            names, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

    return docs.withColumn(output, predict.asNondeterministic()(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out fifth marked."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs)
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
