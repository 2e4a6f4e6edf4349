import hashlib
import random

import pytest

from skyledger.llm import fixity

SCHEMA = "archive string, offset bigint, record binary"


def differences(ours, theirs):
    def by_place(rows):
        return {(a, o): hashlib.sha256(r).hexdigest() for a, o, r in rows}

    a, b = by_place(ours), by_place(theirs)
    words = {(True, True): "changed", (True, False): "missing", (False, True): "added"}
    return {(*k, a.get(k), b.get(k), words[k in a, k in b]) for k in a.keys() | b.keys() if a.get(k) != b.get(k)}


@pytest.mark.parametrize("leaf_bytes, fan_out", [(10, 2), (100, 16), (10**6, 16)])
def test_audit_finds_exactly_the_damage(spark, leaf_bytes, fan_out):
    pick = random.Random(leaf_bytes)
    ours = [(name, i * 7, pick.randbytes(7)) for name in ("a", "b", "c", None) for i in range(200)]
    # Made-up damage: changed, missing and added records; archive c is sound.
    theirs = [
        (a, o, b"damaged" if pick.random() < 0.02 and a != "c" else r)
        for a, o, r in ours
        if pick.random() > 0.01 or a == "c"
    ] + [("a", 5000, b"new"), ("d", 0, b"new")]
    found = fixity.audit_replicas(
        spark.createDataFrame(ours + ours[:9], SCHEMA), spark.createDataFrame(theirs, SCHEMA), leaf_bytes, fan_out
    ).collect()
    assert {tuple(r) for r in found} == differences(ours, theirs) and len(found) > 9


def test_equal_and_empty_replicas(spark):
    records = spark.createDataFrame([("a", 0, b"x"), ("a", 1, b""), ("a", 2, None)], SCHEMA)
    assert fixity.audit_replicas(records, records).count() == 0
    assert fixity.audit_replicas(records.limit(0), records.limit(0)).count() == 0


def test_records_join_to_a_valid_file(spark):
    pages = [(2, "http://b/", "<p>é</p>"), (1, None, None), (3, "http://c/", "x" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "1 AS offset")
    rows = fixity.warc_records(frame, fixity.F.lit("f"), "2024-01-31T00:00:00Z").orderBy("offset").collect()
    file = b"".join(bytes(r.record) for r in rows)
    at = 0
    for row, (_, url, html) in zip(rows, sorted(pages)):
        assert row.offset == at
        header, _, rest = file[at:].partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        body = (html or "").encode()
        assert int(fields[b"Content-Length"]) == len(body) and rest.startswith(body + b"\r\n\r\n")
        assert fields[b"WARC-Target-URI"] == (url or "").encode()
        at += len(header) + 4 + len(body) + 4
    assert at == len(file)
