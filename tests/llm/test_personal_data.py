import hashlib
import random
import re

import numpy as np
import pytest

from skyledger.llm import personal_data
from skyledger.llm.tagger import CharacterTagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_plain_expressions():
    # Made-up strings of signs that matter, so that matches meet and overlap.
    pick = random.Random(2)
    for _ in range(4000):
        text = "".join(pick.choices("0123456789..--@@++ab_ () é", k=pick.randint(0, 60)))
        want = [
            (kind, *m.span())
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text)
            if personal_data.is_valid(kind, m.group())
        ]
        assert personal_data.pattern_spans(text) == want, text
    assert personal_data.is_valid("card", "4111 1111 1111 1111") and not personal_data.is_valid("card", "4111111111111112")


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1(" * 100_000])
def test_patterns_are_linear(text):
    personal_data.pattern_spans(text)


def test_gradients():
    random_ = np.random.default_rng(0)
    tagger = CharacterTagger(5, 3, width=4)
    x, y = random_.integers(0, 5, (3, 6)), random_.integers(0, 3, (3, 6))
    _, found = tagger.gradients(x, y)
    for name, gradient in found.items():
        place = tuple(random_.integers(0, n) for n in gradient.shape)
        losses = []
        for step in (1e-5, -2e-5):
            tagger.p[name][place] += step
            losses.append(tagger.gradients(x, y)[0])
        tagger.p[name][place] += 1e-5
        assert np.isclose((losses[0] - losses[1]) / 2e-5, gradient[place], atol=1e-6), name


def test_held_out_windows_are_tagged():
    x, y = personal_data._labelled_windows(400, seed=77)
    tags = personal_data.trained_tagger().decode(x)
    assert (tags == y).mean() > 0.97 and (tags == y)[y > 0].mean() > 0.93


def test_spans_of_whole_texts(spark):
    # Made-up personal data in forms with and without a pattern.
    long = "word " * 20_000
    texts = [
        None,
        "",
        "Nothing here, or 12 things.",
        "ask joe@mail.example.com or (415) 555-0132 today",
        long + "call 415-555-0132 now " + long + " at 10.0.0.255",
        "+1 (826) 555-0181 10.1.2.3",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").selectExpr("*", "1 AS personal_data")
    rows = sorted(personal_data.mark_personal_data(docs).collect())
    found = [[(s.kind, (r.text or "")[s.start : s.end], s.base) for s in r.personal_data] for r in rows]
    assert found[:3] == [[], [], []]
    assert found[3] == [("email", "joe@mail.example.com", True), ("phone", "(415) 555-0132", False)]
    assert found[4] == [("phone", "415-555-0132", False), ("ip", "10.0.0.255", True)]
    assert ("ip", "10.1.2.3", True) in found[5]
    assert personal_data.mark_personal_data(docs.limit(0)).count() == 0


def test_long_spans_are_found_at_every_place():
    # Made-up addresses in a form without a pattern.
    tagger = personal_data.trained_tagger()
    for address in ("marianne.42 @ blumenwiese.example.org", "marianne.42 @ blumenwiesen.example.org", "bartholomew.42 @ blumenwiesen.example.org"):
        texts = ["word " * 20 + "x" * shift + " write to " + address + " before noon" + " word" * 20 for shift in range(32)]
        for text, spans in zip(texts, personal_data.find_personal_data(texts, tagger)):
            assert [text[s["start"] : s["end"]] for s in spans] == [address], text


def test_job_counts_pattern_matches(spark, tmp_path):
    text = "ask joe@mail.example.com or (415) 555-0132 today"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r.asDict() for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    digest = hashlib.sha256
    assert rows[1] == dict(
        doc_id=1, n_email=1, n_ip=0, n_card=0, n_phone=0,
        base_sha256=digest(b"email:4:24").hexdigest(), spans="email:4:24,phone:28:42",
    )
    assert rows[2]["base_sha256"] == digest(b"").hexdigest() and rows[2]["spans"] == ""
