import random

import pytest

from skyledger.llm import repeated_passages


def expected(docs):
    """Look up every 50-byte string among those of all smaller ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = b"\x01" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (kept, sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_looking_up_every_string(spark, seed):
    pick = random.Random(seed)
    passages = ["".join(pick.choices("ab é\n\x00", k=n)) for n in (49, 50, 51, 80, 200, 900)] + ["x" * 120]
    docs = [(1000 - i, "".join(pick.choices(passages + ["q", "é", "end"], k=pick.randint(0, 6)))) for i in range(60)]
    docs += [(5, None), (6, ""), (7, docs[0][1]), (8, docs[0][1]), (9, "ab" * 40_000), (2000, "b" + "ab" * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS kept", "2 AS gram")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_passages.drop_passages(frame).collect()}
    assert got == expected(docs)
    assert repeated_passages.drop_passages(frame.limit(0)).count() == 0


def test_common_phrases_do_not_gather_in_one_index(spark, monkeypatch):
    pick, limit = random.Random(3), 6000
    phrase = "".join(pick.choices("abcdefgh ", k=58))
    docs = [(i, "".join(pick.choices("ijklmn é", k=45)) + phrase[i % 3 :] + str(i) * 30) for i in range(300)]
    covered_parts = repeated_passages._covered_parts

    def with_limit(batches):
        def counted():
            sizes = {}
            for batch in batches:
                for gram, passage in zip(batch["gram"].to_pylist(), batch["passage"].to_pylist()):
                    sizes[gram] = sizes.get(gram, 0) + len(passage)
                assert max(sizes.values(), default=0) <= limit
                yield batch

        return covered_parts(counted())

    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", limit)
    monkeypatch.setattr(repeated_passages, "_covered_parts", with_limit)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_passages.drop_passages(frame).collect()}
    assert got == expected(docs)
