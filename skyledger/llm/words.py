"""Words of many texts at once, as byte ranges and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from skyledger.llm.texts import TextBlock

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    tables = []
    for factor in (base, pow(base, -1, 2**64)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


class RangeHashes:
    """Hashes of any range of a sequence in constant time each.

    Equal sequences have equal hashes wherever they stand."""

    def __init__(self, codes: np.ndarray, base: int = _WORD_BASE):
        # Tables grow in powers of two, so that few sizes are ever built.
        self._powers, self._inverses = _powers(base, 1 << max(20, int(len(codes) + 1).bit_length()))
        self._running = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=self._running[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._running[ends] - self._running[starts]) * self._inverses[starts]

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all ranges of that many elements, by start."""
        sums = self._running[length:] - self._running[:-length]
        return sums * self._inverses[: len(sums)]

    def without(self, starts: np.ndarray, ends: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Hashes of ranges without the one element at ``left_out``."""
        head = (self._running[left_out] - self._running[starts]) * self._inverses[starts]
        return head + (self._running[ends] - self._running[left_out + 1]) * self._inverses[starts + 1]


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: byte ranges in ``data``, a hash for each
    word, and the range of words that belongs to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    of_text: np.ndarray

    def joined(self, first: int, count: int) -> bytes:
        """The exact words ``first`` to ``first + count``, joined by blanks."""
        return b" ".join(
            self.data[s:e].tobytes()
            for s, e in zip(self.starts[first : first + count], self.ends[first : first + count])
        )


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts written without blanks start and end: Thai,
    Lao, Tibetan, Burmese, Khmer, Chinese and Japanese."""
    starts = np.flatnonzero(data[:-1] >= 0xE0)
    sizes = np.where(data[starts] >= 0xF0, 4, 3)
    # The first two bytes tell the block of 64 (or, of four bytes, 4096) characters.
    known = _UNSPACED[data[starts].astype(np.int64) << 8 | data[starts + 1]]
    return starts[known], np.minimum(starts + sizes, len(data))[known]


def _unspaced_table() -> np.ndarray:
    table = np.zeros(1 << 16, bool)
    for first, last in ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3000, 0x312F), (0x31C0, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)):
        for code in range(first, last + 1, 64):
            lead, second = chr(code).encode()[:2]
            table[lead << 8 | second] = True
    return table


_UNSPACED = _unspaced_table()


def split_words(
    block: TextBlock, in_word: np.ndarray, replace: np.ndarray | None = None, single: tuple[np.ndarray, ...] = ()
) -> Words:
    """The runs of bytes that ``in_word`` marks, after mapping each byte through
    ``replace``; both are tables of 256 values.  Runs also end at the places
    listed in ``single``."""
    data = block.data if replace is None else replace[block.data]
    inside = in_word[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[block.offsets] = True
    for places in single:
        begins[places] = True
    starts = run_starts(inside, begins)
    ends = run_ends(inside, begins)
    hashes = mixed(RangeHashes(_BYTE_CODES[data], _BYTE_BASE).of(starts, ends))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, block.offsets))


def run_starts(inside: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where runs of ``inside`` start; a run never goes on past ``begins``."""
    return np.flatnonzero(inside & (begins[:-1] | ~np.concatenate(([False], inside[:-1]))))


def run_ends(inside: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The exclusive ends of the runs that :func:`run_starts` finds."""
    return np.flatnonzero(inside & (begins[1:] | ~np.concatenate((inside[1:], [False])))) + 1
