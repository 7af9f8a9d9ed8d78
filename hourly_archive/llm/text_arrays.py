"""Batches of texts as NumPy arrays: one byte buffer, where each document
begins and ends in it, its words, and hashes of any of its substrings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import BinaryType, StructType

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n; the longest tables made
    so far are kept for the next batch."""
    if len(_powers["up"]) < n:
        for name, factor in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(n, factor)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that any part of them can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Texts joined with a newline after each; `start[i]:end[i]` is text i."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(self.data, np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.end = np.cumsum(lengths + 1) - 1
        self.start = self.end - lengths
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """64-bit hashes of the substrings start:end; equal substrings have equal
        hashes wherever they lie."""
        up, down = _powers_to(len(self.bytes) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.bytes] * up[:-1], out=self._sums[1:])
        return mixed((self._sums[end] - self._sums[start]) * down[start])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every run of bytes other than space and
        \\x09-\\x0D, in order."""
        space = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        edges = np.flatnonzero(np.diff(space, prepend=True))
        start, end = edges[::2], edges[1::2]
        return start, end, np.searchsorted(self.end, start, side="right")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; a null counts as an empty text."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def with_binary(schema: StructType, name: str) -> StructType:
    """A schema with one more column, of bytes."""
    return StructType([*schema]).add(name, BinaryType())


def first_of_run(*columns: np.ndarray) -> np.ndarray:
    """In sorted columns, marks each row that differs from the row before it."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def sliding(choose: Callable, a: np.ndarray, width: int) -> np.ndarray:
    """`choose` (np.minimum or np.maximum) over each run of `width` values."""
    span = 1
    while 2 * span <= width:
        a, span = choose(a[:-span], a[span:]), 2 * span
    return choose(a[: len(a) - (width - span)], a[width - span :]) if width > span else a


def ranks(hashes: np.ndarray) -> np.ndarray:
    """What `least_of_windows` compares."""
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def least_of_windows(hashes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least in some window.  Windows start at each
    position of `inside` that is true, and have len(hashes) - len(inside) + 1
    hashes.  Equal windows choose equal positions, wherever they lie."""
    width = len(hashes) - len(inside) + 1
    rank = ranks(hashes)
    around = np.zeros(len(inside) + 2 * (width - 1), np.uint32)
    around[width - 1 : width - 1 + len(inside)] = np.where(inside, sliding(np.minimum, rank, width), 0)
    return np.flatnonzero(sliding(np.maximum, around, width) >= rank)


def windows_led_by(at: np.ndarray, hashes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Windows, as in `least_of_windows`, whose least hash stands at one of the
    positions `at`."""
    width = len(hashes) - len(inside) + 1
    rank = ranks(hashes)
    chosen = np.full(len(rank), np.iinfo(rank.dtype).max, rank.dtype)
    chosen[at] = rank[at]
    return np.flatnonzero(inside & (sliding(np.minimum, chosen, width) == sliding(np.minimum, rank, width)))


def text_lengths(batch: pa.RecordBatch) -> np.ndarray:
    """Bytes of each row's text."""
    lengths = pc.binary_length(batch.column("text"))
    return lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def in_parts(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `size` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(text_lengths(batch))
        start = done = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]
