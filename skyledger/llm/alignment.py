"""Token ids of two vocabularies side by side, cut where both end a token.

One vocabulary is byte-level BPE, the other a sentencepiece model.  Both put a
blank before the text, so tokens are compared on the bytes of ``" " + text``."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from skyledger.llm.tokens import SPLIT_PATTERN, safe_pieces

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def default_vocabulary_files() -> tuple[str, str]:
    """The two vocabularies in the folder ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE))


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a byte as the Latin-1 character of its value
    if that is printable, and the others, in order, as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@dataclass(frozen=True)
class Vocabulary:
    """The bytes each id stands for, and their number."""

    tokens: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(token) for token in tokens], np.int64))

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_NO_IDS = np.zeros(0, np.int32)


class TokenizerPair:
    """Encodes texts with both vocabularies, ``a`` byte-level and ``b`` pieces."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        model = json.loads(byte_level)
        special = {token["id"] for token in model.get("added_tokens", ()) if token.get("special")}
        known = _byte_of_character()
        # Ids of byte-level BPE count up in the order of the merges.
        ranks = {
            bytes(known[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special
        }
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self._encoding = tiktoken.Encoding("pair", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = Vocabulary.of(tokens)
        self.b = Vocabulary.of([_piece_bytes(self._pieces.id_to_piece(i)) for i in range(len(self._pieces))])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the text is NULL or empty, or if the tokens
        of a side do not add up to it."""
        if not text:
            return _NO_IDS, _NO_IDS
        spaced = " " + text
        a = [i for piece in safe_pieces(spaced) for i in self._encoding.encode_ordinary(piece)]
        b = self._pieces.encode(text, num_threads=1)
        data = spaced.encode()
        if not self.a.joined(a) == data == self.b.joined(b):
            return _NO_IDS, _NO_IDS
        return np.array(a, np.int32), np.array(b, np.int32)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """One pair of encoders per worker process."""
    return TokenizerPair(byte_level, pieces)


@dataclass(frozen=True)
class Alignment:
    """Tokens of consecutive texts on both sides, and how they overlap.

    ``last_a`` and ``last_b`` mark tokens that end where one of the other side
    ends: the last ones of their groups.  ``link_a`` and ``link_b`` are the
    numbers of the tokens of each overlapping pair, in text order."""

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align tokens given their sizes; both sides have the same sum.

    Between two neighbouring token ends of either side lies exactly one
    overlapping pair."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    n_bytes = int(ends_a[-1]) if len(ends_a) else 0
    at_a, at_b = np.zeros(n_bytes + 1, bool), np.zeros(n_bytes + 1, bool)
    at_a[ends_a] = at_b[ends_b] = True
    ends = np.flatnonzero(at_a | at_b)
    is_a, is_b = at_a[ends], at_b[ends]
    return Alignment(at_b[ends_a], at_a[ends_b], np.cumsum(is_a) - is_a, np.cumsum(is_b) - is_b)


def group_texts(
    pair: TokenizerPair, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, of_a: np.ndarray, of_b: np.ndarray
) -> list[str]:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``; text ``i`` has the tokens
    ``of_a[i]`` to ``of_a[i + 1]`` and ``of_b[i]`` to ``of_b[i + 1]``."""
    ends_a, ends_b = np.flatnonzero(found.last_a) + 1, np.flatnonzero(found.last_b) + 1
    group_a, group_b = np.cumsum(found.last_a) - found.last_a, np.cumsum(found.last_b) - found.last_b
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    # Each group's tokens of side a come after those of side b of the groups before.
    order[np.arange(len(ids_a)) + np.concatenate(([0], ends_b))[group_a]] = ids_a * 3 + found.last_a
    order[np.arange(len(ids_b)) + ends_a[group_b]] = ids_b * 3 + 2 * found.last_b
    name, bounds = _names(max(len(pair.a.tokens), len(pair.b.tokens))).__getitem__, of_a + of_b
    return ["".join(map(name, order[s:e].tolist()))[:-1] for s, e in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _names(n_ids: int) -> list[str]:
    """Each id with the mark after it: within a side, between sides, between groups."""
    return [f"{i}{mark}" for i in range(n_ids) for mark in ",|;"]


def read_vocabularies(files: tuple[str, str]) -> tuple[bytes, bytes]:
    contents = []
    for name in files:
        with open(name, "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]
