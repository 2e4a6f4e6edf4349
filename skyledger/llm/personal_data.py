"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual forms.  A character tagger (bidirectional LSTM
with CRF transitions), trained from labelled spans, adds forms that they miss,
such as a phone number without a country code or a card number with dots.  It
reads overlapping windows; their spans are reconciled over the whole text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tagger import CharacterTagger
from skyledger.llm.texts import small_batches
from skyledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Characters per window, and from one window to the next.  A span of up to
# WINDOW - STRIDE characters lies whole in some window; longer ones that are cut
# are read again in wider windows.
WINDOW = 64
STRIDE = 32

# The longest e-mail address: 64 characters, the sign between blanks, and 255
# characters.  The other kinds are shorter.
LONGEST_SPAN = 322

# Labelled windows that the tagger is trained on, and passes over them.
TRAINING_WINDOWS = 3000
TRAINING_PASSES = 4

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]")

# Character classes of the tagger: lower case, capitals, digits, other letters,
# other signs, and these signs one by one.
_SIGNS = " \n.-_+()@:/,=\"'%#"


def _class_of(char: str) -> int:
    if char in _SIGNS:
        return 5 + _SIGNS.index(char)
    if char.isascii() and char.isalnum():
        return 2 if char.isdigit() else 1 if char.isupper() else 0
    return 3 if char.isalpha() else 4


_CLASSES = np.array([_class_of(chr(i)) for i in range(0x250)], np.int64)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether the digits of a match fit its kind."""
    if kind == "email":
        return "@" in text
    digits = _digits(text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a name, ``@`` and a dotted domain, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost spans of each kind that do not overlap within the kind."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return found


def _labelled_windows(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows around made-up personal data and look-alikes, with the
    tag of every character: 0 outside, 2k + 1 first and 2k + 2 later in kind k."""
    pick = random.Random(seed)

    def digits(count: int) -> str:
        return "".join(pick.choices("0123456789", k=count))

    def word() -> str:
        letters = "".join(pick.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=pick.randint(1, 11)))
        return pick.choice([letters, letters, letters, letters.capitalize()]) + pick.choice(["", "", "", "", ",", "."])

    def card() -> str:
        body = digits(15)
        number = next(body + d for d in "0123456789" if passes_luhn(body + d))
        gap = pick.choice(["", " ", "-", ".", "/", "_"])
        return gap.join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        gap = pick.choice([" ", "-", ".", "/"])
        area = pick.choice([f"({digits(3)}){pick.choice(['', ' '])}", digits(3) + gap])
        return pick.choice(["", "", "+1 ", f"+{digits(2)} ", f"00{digits(2)} "]) + area + digits(3) + gap + digits(4)

    def email() -> str:
        at = pick.choice(["@", "@", " @ "])
        names = [word().strip(".,").lower() for _ in range(3)]
        return pick.choice([names[0], f"{names[0]}.{digits(2)}"]) + at + names[1] + pick.choice(["", ".com", ".example.org"])

    def address() -> str:
        return pick.choice([".", ".", "-", " . "]).join(str(pick.randint(0, 255)) for _ in range(4))

    def other() -> str:
        code = "".join(pick.choices("0123456789abcdef", k=pick.randint(8, 40)))
        return pick.choice(
            [f'token = "{code}"', code, digits(pick.randint(1, 9)), f"{digits(2)}.{digits(2)}", f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(3)},{digits(3)}", f"v{digits(1)}.{digits(1)}.{digits(1)}"]
        )

    makers = (email, address, card, phone)
    xs, ys = np.zeros((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text, tags = " ".join(word() for _ in range(14)), []
        text = text[pick.randint(0, 9) :][: pick.randint(0, WINDOW)] + " "
        tags = [0] * len(text)
        while len(text) < WINDOW:
            kind = pick.randint(0, 5)
            value = makers[kind]() if kind < 4 else other()
            text += value
            tags += [2 * kind + 1] + [2 * kind + 2] * (len(value) - 1) if kind < 4 else [0] * len(value)
            between = " " + " ".join(word() for _ in range(pick.randint(0, 5))) + " "
            text += between
            tags += [0] * len(between)
        start = pick.randint(0, len(text) - WINDOW)
        xs[row], ys[row] = character_classes(text[start : start + WINDOW]), tags[start : start + WINDOW]
    return xs, ys


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], 3)


@lru_cache(maxsize=1)
def trained_tagger(windows: int = TRAINING_WINDOWS, passes: int = TRAINING_PASSES, seed: int = 1) -> CharacterTagger:
    """The tagger, trained once per process; equal arguments train it alike."""
    tagger = CharacterTagger(5 + len(_SIGNS), 1 + 2 * len(KINDS))
    tagger.train(*_labelled_windows(windows, seed), passes)
    return tagger


def _window_starts(text: str) -> list[int]:
    """Windows that hold a digit or an ``@``; every kind of span has one."""
    starts: dict[int, None] = {}
    match = _SIGN.search(text)
    while match:
        last = match.start() // STRIDE * STRIDE
        starts.update(dict.fromkeys(s for s in (last - STRIDE, last) if s >= 0))
        match = _SIGN.search(text, match.start() + 1 if match.start() % STRIDE == STRIDE - 1 else last + STRIDE)
    return list(starts)


def _tag_runs(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Spans in the tags of a window, with one that began before it."""
    for begin in np.flatnonzero((tags % 2 == 1) | ((tags > 0) & (np.arange(len(tags)) == 0))).tolist():
        later = (tags[begin] + 1) // 2 * 2
        others = np.flatnonzero(tags[begin + 1 :] != later)
        yield KINDS[later // 2 - 1], begin, begin + 1 + int(others[0]) if len(others) else len(tags)


def tagged_spans(texts: list[str], tagger: CharacterTagger, batch: int = 512) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each whole text, overlaps resolved.

    A span cut by the edge of its window is left to the neighbouring window, or
    if it is too long for that, to a window of twice the size around it.  Of
    spans that overlap, the longest is kept, then the first."""
    found: list[set[tuple[str, int, int]]] = [set() for _ in texts]
    size, where = WINDOW, [(i, start, -1) for i, text in enumerate(texts) for start in _window_starts(text)]
    while where:
        wider: dict[tuple[int, int, int], None] = {}
        at_once = max(1, batch * WINDOW // size)
        for first in range(0, len(where), at_once):
            part = where[first : first + at_once]
            x = np.array([character_classes(texts[i][s : s + size].ljust(size)) for i, s, _ in part])
            for (i, base, middle), tags in zip(part, tagger.decode(x)):
                for kind, begin, end in _tag_runs(tags):
                    start, stop = base + begin, min(base + end, len(texts[i]))
                    if middle >= 0 and not start <= middle < stop:
                        continue  # not the span that this wider window is for
                    if (end == size and base + size < len(texts[i])) or (begin == 0 and base > 0):
                        if WINDOW - STRIDE < stop - start <= LONGEST_SPAN:
                            centre = (start + stop) // 2
                            wider[i, max(0, centre - size), centre] = None
                    elif tags[begin] % 2:
                        found[i].add((kind, start, stop))
        size, where = 2 * size, list(wider)
    return [_without_overlaps(sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0]))) for spans in found]


def _without_overlaps(spans, taken=()) -> list[tuple[str, int, int]]:
    """``spans`` in order of preference, without those that meet an earlier one
    or one of ``taken``."""
    kept: list[tuple[str, int, int]] = []
    blocked = {place for _, start, end in taken for place in range(start, end)}
    for kind, start, end in spans:
        if blocked.isdisjoint(range(start, end)):
            blocked.update(range(start, end))
            kept.append((kind, start, end))
    return kept


def find_personal_data(texts: list[str], tagger: CharacterTagger) -> list[list[dict]]:
    """All spans of each text by start, then kind; ``base`` marks those of the
    patterns.  The tagger adds only spans that stand free of other letters and
    digits, have digits that fit their kind, and touch no pattern span."""
    results: list[list[dict]] = [[] for _ in texts]
    chosen = [i for i, text in enumerate(texts) if _SIGN.search(text)]
    for i, tagged in zip(chosen, tagged_spans([texts[i] for i in chosen], tagger)):
        text, base = texts[i], pattern_spans(texts[i])
        free = [
            (kind, start, end)
            for kind, start, end in tagged
            if is_valid(kind, text[start:end])
            and not text[max(0, start - 1) : start].isalnum()
            and not text[end : end + 1].isalnum()
        ]
        spans = [(*s, True) for s in base] + [(*s, False) for s in _without_overlaps(free, base)]
        spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        results[i] = [dict(kind=k, start=s, end=e, base=b) for k, s, e, b in spans]
    return results


def mark_personal_data(
    docs: DataFrame, text: str = "text", output: str = "personal_data", tagger: CharacterTagger | None = None
) -> DataFrame:
    """Add ``output``: the spans of personal data in each whole text, in code
    points, end exclusive.  NULL and empty texts have none; an existing column
    named ``output`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or trained_tagger())

    @F.arrow_udf(SPANS_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        for batch in small_batches(batches):
            texts = [value.as_py() or "" for value in batch]
            yield pa.array(find_personal_data(texts, shared.value), pa.list_(span))

    return docs.withColumn(output, find.asNondeterministic()(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches of each kind, a digest of
    them, and all spans as ``kind:start:end``."""
    found = mark_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s.base)

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
        )

    return found.select(
        "doc_id",
        *[counted(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
