"""Byte-level BPE: whole texts to token ids and back, with the tiktoken library.

The vocabulary is a rank file (``base64(token) rank`` per line).  The process
that plans the job reads the file once and broadcasts its bytes (under a
megabyte for 50,000 tokens), so executors need no copy of it."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.texts import small_batches
from skyledger.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16

# Places where a match of the split pattern always ends: white space after
# something else, and changes between letters and digits.
_SAFE_CUT = re.compile(r"\S(?=[ \n])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces whose token ids, joined, are those of the whole text.

    Each piece ends at the first safe cut after ``piece_chars`` characters; a
    text without one stays whole."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars - 1)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    """One encoder per worker process and vocabulary."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_lines.splitlines() if line.strip())
    }
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    text: str = "text",
    output: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``output``: the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).

    NULL and the empty text have no ids (an empty value).  Strings that look
    like special tokens are ordinary text.  A column named ``output`` is
    replaced; other columns are kept."""
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        for batch in small_batches(batches):
            yield pa.array(
                [
                    b"".join(
                        np.array(encoding.encode_ordinary(piece), "<u4").tobytes()
                        for piece in safe_pieces(value.as_py() or "")
                    )
                    for value in batch
                ],
                pa.binary(),
            )

    return docs.withColumn(output, encode.asNondeterministic()(text))


def decode_tokens(
    docs: DataFrame,
    rank_file: str,
    token_ids: str = "token_ids",
    output: str = "decoded",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``output``: the raw bytes that packed ``token_ids`` stand for.

    Bytes, not text, because a cut list of ids may end inside a character.
    NULL ids give no bytes (an empty value)."""
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        for batch in small_batches(batches):
            yield pa.array(
                [
                    encoding.decode_bytes(np.frombuffer(value.as_py() or b"", "<u4").tolist())
                    for value in batch
                ],
                pa.binary(),
            )

    return docs.withColumn(output, decode.asNondeterministic()(token_ids))


def default_rank_file() -> str:
    """The 50,000-token rank file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return per document the
    number of tokens and SHA-256 digests of the packed ids and decoded bytes."""
    rank_file = rank_file or default_rank_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, rank_file).drop("text")
    return decode_tokens(tokens, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
