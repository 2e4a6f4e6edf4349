import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_job_against_exact_similarity(spark, tmp_path):
    pick = random.Random(8)
    texts = {}
    for i in range(0, 1400):
        texts[i * i] = " ".join(pick.choices([f"é{n}" for n in range(999)], k=pick.choice([3, 30, 300])))
    texts |= {7: None, 8: "", 10: texts[9], 11: texts[9], 12: "  \n", -5: "x" * 200_000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "1 AS fingerprint")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    ids, errors = sorted(texts), []
    assert sorted(got) == ids
    for i, doc_id in enumerate(ids):
        row, text, after = got[doc_id], texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((row.near_edited, edited), (row.near_next, after)):
            a, b = shingles(text), shingles(other)
            errors.append(near - len(a & b) / len(a | b))
    assert got[9].fingerprint == got[10].fingerprint == got[11].fingerprint and got[10].near_next == 1
    assert got[7].fingerprint == got[8].fingerprint == got[12].fingerprint
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.25


@pytest.mark.parametrize("rows", [[], [(3, "only one")], [(1, "a"), (2**62, None)]])
def test_few_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {i: rows[(k + 1) % len(rows)][1] for k, (i, _) in enumerate(rows)}


def test_next_row_with_uneven_ids(spark):
    """One id far beyond the others leaves the ranges even."""
    ids = [*range(3000), *range(10**6, 10**6 + 40, 7), 10**15]
    docs = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(7)
    found = {r.id: r.next_id for r in fingerprints.with_next(docs, "id", ["id"]).collect()}
    assert found == dict(zip(ids, ids[1:] + ids[:1]))
    bounds = [3, 5, 9, 11, 20]
    places = spark.range(25).select(fingerprints._place_among(F.col("id"), bounds).alias("n")).collect()
    assert [r.n for r in places] == [sum(b <= i for b in bounds) for i in range(25)]


def test_rows_without_an_id_come_last(spark, tmp_path):
    rows = [(2, "b " * 9), (None, "n " * 8), (2, "b " * 9), (1, "a " * 8)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.edited_sha256) for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}

    def edited(text, following):
        n = len(text) // 4
        return hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()

    a, b, n = "a " * 8, "b " * 9, "n " * 8
    assert got == {(1, edited(a, b)), (2, edited(b, b)), (2, edited(b, n)), (None, edited(n, a))}
