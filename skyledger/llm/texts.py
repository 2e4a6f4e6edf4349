"""Reading the bytes of Arrow text columns without a Python object per text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once.  Working arrays take up to about 40 bytes for each
# byte of text, so this bounds a task's memory whatever the size of a batch.
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class TextBlock:
    """Some consecutive texts of a column: text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]`` in UTF-8."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of ``column`` in order, in blocks of about ``block_bytes``.

    NULL counts as the empty text.  A text longer than a block is a block of
    its own, never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte) for each text."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]


def small_batches(batches: Iterator[pa.Array], rows: int = 512) -> Iterator[pa.Array]:
    """The rows of ``batches`` in order, at most ``rows`` at a time, so that a
    task holds the results of few long texts at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
