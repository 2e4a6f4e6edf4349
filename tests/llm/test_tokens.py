import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken

from skyledger.llm import tokens

TEXTS = [
    None,
    "",
    " ",
    "It's 3 apples,\n\n  they're  done \t\n",
    "<|endoftext|> is ordinary text",
    "naïve ßtraße 数据 🙂" * 50,
    "x" * 5000,
    "word " * 60000,
    "ab12" * 40000,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def rank_file():
    return tokens.default_rank_file()


@pytest.fixture(scope="module")
def plain(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, plain):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    docs = docs.selectExpr("id", "text", "'kept' AS decoded_before", "id AS token_ids")
    rows = tokens.decode_tokens(tokens.encode_texts(docs, rank_file), rank_file).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.decoded_before == "kept"


@pytest.mark.parametrize("piece_chars", [1, 2, 7, 50])
def test_pieces_do_not_change_ids(plain, piece_chars):
    text = "It's  a\n\n b12c's 3's  --x1  \x1c# end's  y " * 9
    pieces = list(tokens.safe_pieces(text, piece_chars))
    assert "".join(pieces) == text
    assert len(pieces) > 3
    assert [i for p in pieces for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)


def test_job_returns_digests_of_ids_and_bytes(spark, rank_file, plain, tmp_path):
    folder = str(tmp_path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in tokens.token_digests(spark, folder, rank_file).collect()}
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, rank_file):
    assert tokens.encode_texts(spark.createDataFrame([], "text string"), rank_file).count() == 0


def test_default_file_is_in_the_named_folder(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert tokens.default_rank_file() == os.path.join("/somewhere", tokens.RANK_FILE)
