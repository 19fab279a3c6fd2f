"""Words and shingles of UTF-8 texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a run of bytes outside the ASCII white space (tab, line feed, vertical
tab, form feed, carriage return, space). Its hash is a polynomial over random
per-byte values, so all words of a slice of texts are hashed at once and a text of
any length needs only fixed working memory beyond its own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which stay in the processor's cache.
SLICE_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT[WHITE_SPACE] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_PLAIN = _FOLDED.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0

#: Ways to read words: as written; with A-Z as a-z; and also with ASCII punctuation as white space.
EXACT, FOLDED, PLAIN = _EXACT, _FOLDED, _PLAIN
_POSITION = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(SLICE_BYTES, _BASE, np.uint64)])
_INVERSES = np.multiply.accumulate(
    np.r_[np.uint64(1), np.full(SLICE_BYTES, pow(_BASE, -1, 2**64), np.uint64)]
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word, in place."""
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A text column as (bytes of all rows, offsets); a null text is empty."""
    column = batch.column(batch.schema.get_field_index(name))
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def _sums(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and unmixed hashes of the words in at most SLICE_BYTES bytes."""
    inside = (table != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = breaks[breaks < len(data)]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    terms = np.take(table, data, mode="clip")
    terms *= _POWERS[: len(data)]
    return starts, np.add.reduceat(terms, starts) * _INVERSES[starts]


def _long_text(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Unmixed word hashes of one long text; a word cut by a slice end is joined again."""
    parts, carried = [], 0
    for at in range(0, len(data), SLICE_BYTES):
        piece = data[at : at + SLICE_BYTES]
        starts, sums = _sums(piece, np.zeros(0, np.int64), table)
        gaps = np.flatnonzero((table == 0)[piece])
        if carried and len(starts) and starts[0] == 0:
            parts[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, carried, 2**64))
            sums = sums[1:]
        if len(sums):
            parts.append(sums)
        if len(gaps):
            carried = len(piece) - 1 - int(gaps[-1])
        else:
            carried += len(piece)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and each row's bounds in them; ``table``: EXACT, FOLDED or PLAIN."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    if hi - lo > SLICE_BYTES:
        parts = [_long_text(data[a:b], table) for a, b in zip(offsets[:-1], offsets[1:])]
        bounds = np.r_[0, np.cumsum([len(p) for p in parts])]
        return mix(np.concatenate(parts)), bounds
    starts, sums = _sums(data[lo:hi], offsets - lo, table)
    return mix(sums), np.searchsorted(starts, offsets - lo)


def shingles(
    words: np.ndarray, bounds: np.ndarray, width: int, whole_if_short: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, in order, and the rows' bounds in them.

    A row with fewer words gives its whole sequence as one shingle, or none.
    """
    counts = np.diff(bounds)
    sums = words * _POSITION[0]
    for j in range(1, width):
        sums[:-j] += words[j:] * _POSITION[j]
    ends = np.repeat(bounds[1:], counts)
    keep = np.arange(len(words)) + width <= ends
    sizes = np.maximum(counts - width + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < width)) if whole_if_short else []
    for row in short:
        a, b = bounds[row], bounds[row + 1]
        sums[a] = np.sum(words[a:b] * _POSITION[: b - a]) ^ np.uint64(b - a)
        keep[a] = True
        sizes[row] = 1
    return mix(sums[keep]), np.r_[0, np.cumsum(sizes)]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' bounds in them."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (
        np.concatenate(parts) if parts else values[:0],
        np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)],
    )
