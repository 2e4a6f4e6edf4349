import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from skyledger.llm import token_links
from skyledger.llm.alignment import align, default_vocabulary_files

TEXTS = [
    None,
    "",
    " ",
    "Tokens of two vocabularies, side by side.",
    "tokens of TWO vocabularies;  side\n\nby\tside ",
    "<|endoftext|> and </s> and <0x41> are ordinary text",
    "naïve ßtraße 数据 🙂 Ωmega é",
    "a ▁ is written as it is",
    "the cat and the dog and the cat " * 40,
    "the cat and the dog and the cat " * 40,
    "x" * 3000,
    "word " * 30000,
]


def piece_bytes(piece):
    return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()


@pytest.fixture(scope="module")
def files():
    return default_vocabulary_files()


@pytest.fixture(scope="module")
def plain(files):
    """Groups and links of each text, token by token, with the libraries' own encoders."""
    byte_level = tokenizers.Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    decoder = tokenizers.decoders.ByteLevel()
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    # What the decoder writes for a token of invalid UTF-8 is not its bytes, so sizes come from the characters.
    size_a = {i: len(t) for t, i in byte_level.get_vocab().items()}
    assert decoder.decode(["Ġa"]) == " a"

    def one(text):
        if not text:
            return [], []
        a = byte_level.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        data = b"".join(piece_bytes(pieces.id_to_piece(i)) for i in b)
        if data != (" " + text).encode():
            return [], []
        links, groups, i, j, end_a, end_b = [], [[[], []]], 0, 0, size_a[a[0]], len(piece_bytes(pieces.id_to_piece(b[0])))
        groups[-1][0].append(a[0]), groups[-1][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            next_a, next_b = end_a <= end_b, end_b <= end_a
            if next_a and next_b:
                groups.append([[], []])
            if next_a:
                i += 1
                if i < len(a):
                    end_a += size_a[a[i]]
                    groups[-1][0].append(a[i])
            if next_b:
                j += 1
                if j < len(b):
                    end_b += len(piece_bytes(pieces.id_to_piece(b[j])))
                    groups[-1][1].append(b[j])
            if i == len(a):
                return links, groups[:-1]

    return [one(text) for text in TEXTS]


def write_groups(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.mark.parametrize("fan_in, chunk_bytes", [(256, 1 << 22), (2, 40)])
def test_counts_equal_a_plain_count(spark, files, plain, fan_in, chunk_bytes):
    held = Counter(pair for links, _ in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    docs = docs.selectExpr("doc_id", "text", "'clash' AS chunk", "1 AS part").repartition(5)
    got = token_links.link_tokens(docs, files, chunk_bytes=chunk_bytes, fan_in=fan_in).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    for row in got:
        links, groups = plain[row.doc_id]
        assert row.groups == write_groups(groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.count_sum == sum(held[pair] for pair in links)
        assert row.n_best == sum(held[pair] == highest[pair[0]] for pair in links)


def test_job_returns_digests_and_keeps_rows_without_ids(spark, files, plain, tmp_path):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)] + [(None, TEXTS[3], 0), (3, TEXTS[3], 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    got = token_links.document_token_links(spark, str(tmp_path), files).collect()
    assert len(got) == len(rows)
    digest = hashlib.sha256(write_groups(plain[3][1]).encode()).hexdigest()
    assert [r.groups_sha256 for r in got if r.doc_id in (3, None)] == [digest] * 3
    assert {r.groups_sha256 for r in got if r.doc_id in (0, 1, 7)} == {""}


def test_empty_table_and_runs(spark, files):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert token_links.link_tokens(docs, files).collect() == []
    found = align(np.array([2, 1, 3]), np.array([1, 1, 4]))
    assert found.link_a.tolist() == [0, 0, 1, 2] and found.link_b.tolist() == [0, 1, 2, 2]
    assert found.last_a.tolist() == [True, False, True] and found.last_b.tolist() == [False, True, True]
