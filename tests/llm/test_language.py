import math
import re
import zlib

from skyledger.llm import language
from skyledger.sources.tables import read_table


def test_held_out_accuracy(spark, sf0001):
    found = language.document_languages(spark, sf0001).join(read_table(spark, sf0001, "documents"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 200 and len(held) > 20
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)


def test_words_come_before_ngrams():
    model = language.LanguageModel(
        ("a", "b"), {"ok": (-1.0, -3.0)}, {"ok": (-9.0, -1.0), "<xy": (-1.0, -2.0), "x": (-5.0, -1.0)}
    )
    assert model.predict("OK, ok!", {})[0] == "a"
    assert model.unseen("xyz") == (-1.0, -2.0)
    assert model.unseen("zx") == (-5.0, -1.0)
    assert model.predict("QQQ", {}) == ("a", 0.5)


def test_odd_texts_and_training_rows(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([(None, "x"), ("", "y"), ("12 !", "x"), ("abc " * 10**5, None), ("ab", "x")] * 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS language", "2 AS n")
    found = language.predict_language(docs, language.fit_languages(docs)).collect()
    assert [r.language.lang for r in sorted(found)[:5]] == ["und", "und", "und", "x", "x"]
    none = docs.filter("lang = 'none'")
    assert language.predict_language(docs, language.fit_languages(none)).first().language.lang == "und"
    assert language.predict_language(none, language.fit_languages(docs)).count() == 0


def test_ngrams_learned(spark):
    docs = spark.createDataFrame([(i, t, l) for i in range(20) for t, l in [("abcd", "x"), ("é", "y")]], "doc_id int, text string, lang string")
    grams = language.fit_languages(docs).grams
    assert {"<", "a", "<ab", "abcd", "<abcd", "abcd>", "<é>"} <= grams.keys()
    assert max(map(len, grams)) == 5


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "abc", "x") for i in range(20)], "doc_id int, text string, lang string")
    model = language.fit_languages(docs)
    assert [model.predict(t, {})[0] for t in ("½", "12 ²", "① _", "a½", "ª")] == ["und", "und", "und", "x", "x"]
    assert language.words_of("3½ x²y Ab_c") == ["x", "y", "ab", "c"]


def test_kept_words_have_their_counts_in_every_language(spark, monkeypatch):
    """The word "both" is the most frequent one of x, and beyond the cut in y."""
    monkeypatch.setattr(language, "KEPT_WORDS", 1)
    texts = [("x", "both both both one"), ("y", "other other other both")]
    docs = spark.createDataFrame([(i, t, l) for i in range(30) for l, t in texts], "doc_id int, text string, lang string")
    words = language.fit_languages(docs).words
    assert set(words) == {"both", "other"}
    assert words["both"][1] > words["other"][0]
    held = [i for i in range(30) if zlib.crc32(str(i).encode()) % 5 == 0]
    n = 30 - len(held)
    assert math.isclose(words["both"][1], math.log((n + 0.5) / (4 * n + 0.5)))


def test_scores_equal_a_plain_sum(spark, sf0001):
    """Scores of some texts, computed word by word from the model's own tables."""
    docs = read_table(spark, sf0001, "documents")
    model = language.fit_languages(docs)
    rows = language.predict_language(docs, model).select("text", "language").collect()[:25]
    for row in rows:
        totals = [0.0] * len(model.languages)
        for word in re.findall(r"[^\W\d_]+", row.text.lower()):
            scores = model.words.get(word)
            size = 5
            while scores is None and size:
                grams = [f"<{word}>"[i : i + size] for i in range(len(word) + 3 - size)]
                known = [model.grams[g] for g in grams if g in model.grams]
                scores = [sum(c) / len(known) for c in zip(*known)] if known else None
                size -= 1
            totals = [t + s for t, s in zip(totals, scores or totals)] if scores else totals
        best = max(totals)
        assert row.language.lang == model.languages[totals.index(best)]
        assert math.isclose(row.language.score, 1 / sum(math.exp(t - best) for t in totals), rel_tol=1e-6)
