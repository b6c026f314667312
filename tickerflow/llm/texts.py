"""Text columns as bytes inside Arrow tasks: bounded blocks of rows, word bounds and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
HASH_BYTES = 1 << 20

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACES = np.array([c == 0x20 or 0x09 <= c <= 0x0D for c in range(256)])
ALPHANUMERIC = np.array([chr(c).isalnum() if c < 128 else True for c in range(256)])

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text, so a task's memory stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts in UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array with a space after each, and where each text starts (one more entry: the end)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    return data, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that ``is_word`` accepts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def powers(step: int, n: int) -> np.ndarray:
    """1, step, step^2, ... modulo 2^64."""
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_forward = powers(_STEP, HASH_BYTES)
_backward = powers(pow(_STEP, -1, 2**64), HASH_BYTES)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over random byte codes, from running sums."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        n = int(ends[last - 1] - base)
        forward, backward = (_forward, _backward) if n <= HASH_BYTES else (powers(_STEP, n), _backward)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base:base + n]] * forward[:n], out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * backward[at]
        first = last
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + words[k:k + size]
    return mixed(out)
