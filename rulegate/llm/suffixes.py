"""Removal of long repeated strings, by suffix order and a Burrows-Wheeler transform.

Every byte of a string of ``length`` bytes that starts at two places of the corpus is
removed, whichever texts the places are in. No single machine sorts the corpus:

1. Every string of that length picks one of its 32-byte parts, the one with the smallest
   hash, so equal strings pick equal parts. Neighbouring strings that pick the same place
   form a segment; each start of a string lies in exactly one. Segments whose part occurs
   once in the corpus hold nothing that repeats and are dropped.
2. The other segments meet by their part. Exact copies of a segment travel as one with a
   mark. A part with very many different segments is divided further, by the longer
   strings around it.
3. A task sorts the suffixes of its segments and expands intervals on their
   Burrows-Wheeler transform: breadth-first backward extension finds common prefixes in
   increasing order and stops at ``length``. What it has not separated by then repeats.

Texts are UTF-8 bytes; a null text is empty. Ids are integers and must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.tables import shuffle_partitions, stored

PART = 32
#: Segments of one part beyond which it is divided; starts of strings in each division.
MANY_SEGMENTS, DIVISION = 4000, 25
#: Bytes whose suffixes are sorted at once.
SORTED_BYTES = 1 << 20
HELD_SEGMENTS = 500_000

_random = np.random.default_rng(23)
_BYTES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_BITS = np.uint64(20)


class Hashes:
    """Hashes of any part of at most SLICE_BYTES bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.take(_BYTES, data, mode="clip") * T._POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return T.mix((self.sums[end] - self.sums[start]) * T._INVERSES[start] + (end - start).astype(np.uint64))


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(part hash, digest, first start, number of starts) of the texts between ``bounds``."""
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes, window = Hashes(data), length - PART + 1
    place = np.arange(len(data) - PART + 1)
    parts = (hashes.of(place, place + PART) >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    blocks = np.concatenate([parts, np.full(-len(parts) % window, 2**64 - 1, np.uint64)]).reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    chosen = np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])
    inside = np.zeros(len(data) + 1, bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside[a : max(a, b - length + 1)] = True
    first = np.r_[True, chosen[1:] != chosen[:-1]] | np.isin(np.arange(n), bounds, assume_unique=False)
    first &= inside[:n]
    starts = np.flatnonzero(first)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    counts = np.add.reduceat(inside[:n].astype(np.int64), starts)
    picked = (chosen[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)
    return hashes.of(picked, picked + PART), hashes.of(starts, starts + counts - 1 + length), starts, counts


ROW = pa.schema([("bucket", pa.int64()), ("rows", pa.binary())])


def _deal(found: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Segments by the bucket of their part; third and later copies within a task go elsewhere."""
    table = np.concatenate(found)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    later = np.zeros(len(table), bool)
    later[2:] = (table[2:, :2] == table[:-2, :2]).all(axis=1)
    bucket = (table[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    bucket[later] = -1 - (table[later, 2] + table[later, 3]) % buckets
    order = np.argsort(bucket, kind="stable")
    bucket, table = bucket[order], table[order]
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)]
    return pa.record_batch(
        [pa.array(bucket[cuts[:-1]]), pa.array([table[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
        schema=ROW,
    )


def _find_segments(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    found, held = [], 0
    step = T.SLICE_BYTES - length
    for batch in batches:
        data, offsets = T.byte_column(batch, "text")
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, hi in T.slices(offsets):
            a, b = int(offsets[lo]), int(offsets[hi])
            for at in range(a, b, step) if b - a > T.SLICE_BYTES else (a,):
                end = min(at + step + length - 1, b) if b - a > T.SLICE_BYTES else b
                bounds = offsets[lo : hi + 1] - at if b - a <= T.SLICE_BYTES else np.array([0, end - at])
                part, digest, starts, counts = segments(data[at:end], bounds, length)
                if len(part):
                    row = np.searchsorted(bounds, starts, side="right") - 1
                    begin = starts + at - offsets[lo:hi][row]
                    found.append(np.stack([part.view(np.int64), digest.view(np.int64), ids[lo:hi][row], begin, counts], axis=1))
                    held += len(part)
            if held > HELD_SEGMENTS:
                yield _deal(found, buckets)
                found, held = [], 0
    if found:
        yield _deal(found, buckets)


SEGMENTS = "part long, digest long, id long, start long, starts long, copies long, many boolean"


def _shared(table: pa.Table) -> pa.Table:
    """The segments of a bucket whose part occurs twice; ``copies`` (1, or 2 for more) marks one of equal ones."""
    rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.int64).reshape(-1, 5)
    copies, many = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
    if table.column("bucket")[0].as_py() >= 0:
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
        new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
        first = np.flatnonzero(new)
        copies[first] = np.minimum(np.diff(np.r_[first, len(rows)]), 2)
        _, part, times = np.unique(rows[:, 0], return_inverse=True, return_counts=True)
        many = np.bincount(part, new)[part] > MANY_SEGMENTS
        keep = times[part] > 1
        rows, copies, many = rows[keep], copies[keep], many[keep]
    names = [f.split()[0] for f in SEGMENTS.split(", ")]
    return pa.table([*(pa.array(c) for c in rows.T), pa.array(copies), pa.array(many)], names=names)


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        data, offsets = T.byte_column(batch, "text")
        rows = []
        for row, wanted in enumerate(batch.column(1).to_pylist()):
            text = data[offsets[row] : offsets[row + 1]]
            for s in wanted:
                piece = text[s["start"] : s["start"] + s["starts"] - 1 + length]
                if not s["many"]:
                    rows.append((s["part"], s["digest"], 0, s["copies"], piece.tobytes()))
                    continue
                part, _, begin, _ = segments(piece, np.array([0, len(piece)]), length)
                place = _part_place(piece, length)
                for cell in range(-(-(length - PART + 1) // DIVISION)):
                    high, low = place - cell * DIVISION, max(place - (cell + 1) * DIVISION + 1, 0)
                    low, high = max(low, 0), min(high, s["starts"] - 1)
                    if low <= high:
                        core = piece[place - cell * DIVISION :][: length - DIVISION + 1]
                        key = int(Hashes(core).of(np.array([0]), np.array([len(core)])).view(np.int64)[0])
                        rows.append((key, s["digest"], low, s["copies"], piece[low : high + length].tobytes()))
        names = ["part", "digest", "shift", "copies", "text"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _part_place(piece: np.ndarray, length: int) -> int:
    """Where the part lies that all strings of a segment have picked."""
    place = np.arange(length - PART + 1)
    hashes = Hashes(piece[:length]).of(place, place + PART) >> _PLACE_BITS
    return int(np.argmin(hashes))


def sort_suffixes(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes by at least ``length`` bytes; each suffix ends with its segment.

    ``ends`` are the places of the separators, which sort first and in their order.
    """
    n = len(text)
    left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(n)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(n, np.uint64)
    for j in range(8):
        byte = padded[j : n + j].astype(np.uint64) + np.uint64(0)
        byte[left <= j] = 0
        words = (words << np.uint64(8)) | byte
    order = np.lexsort((np.minimum(left, 8), words))
    known = 8
    same = (words[order[1:]] == words[order[:-1]]) & (left[order[1:]] >= 8) & (left[order[:-1]] >= 8)
    rank = np.empty(n, np.int64)
    while True:
        rank[order] = np.r_[0, np.cumsum(~same)]
        if known >= length or not same.any():
            return order
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        suffix = order[tied]
        key = (rank[suffix] << 32) | rank[np.minimum(suffix + known, n - 1)]
        inner = np.argsort(key, kind="stable")
        order[tied] = suffix[inner]
        key = key[inner]
        again = np.zeros(n, bool)
        again[tied[1:]] = (key[1:] == key[:-1]) & (tied[1:] == tied[:-1] + 1)
        same = again[1:]
        known *= 2


def long_prefixes(text: np.ndarray, ends: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True at i if suffixes i - 1 and i of the order share at least ``length`` bytes.

    Intervals of suffixes with a common prefix are extended backward, breadth-first, on
    the Burrows-Wheeler transform. The end of a new interval of prefix length l that no
    shorter prefix has reached separates two suffixes that share exactly l - 1 bytes.
    """
    n, separators = len(text), len(ends)
    is_end = np.zeros(n, bool)
    is_end[ends] = True
    before = order - 1
    symbol = text[before].astype(np.int16)
    symbol[is_end[before]] = -1
    by_symbol = np.argsort(symbol, kind="stable")
    by_symbol = by_symbol[np.searchsorted(symbol[by_symbol], 0) :]
    step = np.full(n, -1)
    step[by_symbol] = separators + np.arange(len(by_symbol))
    change = symbol[by_symbol[1:]] != symbol[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1]] = np.where(change, n, by_symbol[1:])
    preceding[by_symbol[1:]] = np.where(change, -1, by_symbol[:-1])
    apart = np.zeros(n + 1, bool)
    apart[: separators + 1] = apart[n] = True
    cuts = separators + np.r_[0, np.flatnonzero(change) + 1, len(by_symbol)]
    low = np.r_[np.arange(separators), cuts[:-1][~apart[cuts[1:]]]]
    high = np.r_[np.arange(separators), cuts[1:][~apart[cuts[1:]]] - 1]
    apart[cuts] = True
    for _ in range(1, length):
        sizes = high - low + 1
        if not len(sizes):
            break
        total = np.cumsum(sizes)
        at = np.arange(total[-1]) + np.repeat(low - total + sizes, sizes)
        usable = step[at] >= 0
        last = np.sort(step[at[usable & (following[at] > np.repeat(high, sizes))]])
        first = np.sort(step[at[usable & (preceding[at] < np.repeat(low, sizes))]])
        new = ~apart[last + 1]
        low, high = first[new], last[new]
        apart[high + 1] = True
    return ~apart[:n]


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, the starts of strings of ``length`` bytes that start elsewhere in the pieces too.

    A piece with two copies repeats wholly.
    """
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    order = sort_suffixes(text, ends, length)
    same = long_prefixes(text, ends, order, length)
    twice = np.zeros(len(text), bool)
    twice[order] = same | np.r_[same[1:], False]
    begins = np.r_[0, ends[:-1] + 1]
    return [
        np.arange(len(p) - length + 1) if c > 1 else np.flatnonzero(twice[b : b + len(p) - length + 1])
        for p, b, c in zip(pieces, begins, copies)
    ]


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """(digest, from, to): the bytes of each segment that repeated strings cover."""
    table = table.combine_chunks()
    part = table.column("part").to_numpy()
    order = np.argsort(part, kind="stable")
    part = part[order]
    digests, shifts, copies = (table.column(n).to_numpy()[order] for n in ("digest", "shift", "copies"))
    pieces = table.column("text").take(pa.array(order)).to_pylist()
    cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)]
    sizes = np.r_[0, np.cumsum([len(p) + 1 for p in pieces])]
    out, at = [], 0
    while at < len(cuts) - 1:
        end = int(np.searchsorted(sizes[cuts], sizes[cuts[at]] + SORTED_BYTES, side="right")) - 1
        end = min(max(end, at + 1), len(cuts) - 1)
        a, b = cuts[at], cuts[end]
        for i, starts in enumerate(repeated_starts(pieces[a:b], copies[a:b], length), a):
            if len(starts):
                gap = np.flatnonzero(np.diff(starts) > length)
                for s, e in zip(starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]]):
                    out.append((digests[i], shifts[i] + s, shifts[i] + e + length))
        at = end
    columns = list(zip(*out)) or [[]] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["digest", "from", "to"])


def _remove(batches: Iterator[pa.RecordBatch], id_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = T.byte_column(batch, "text")
        kept, spans = [], []
        for row, found in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            merged: list[list[int]] = []
            for s in sorted(found or [], key=lambda s: s["from"]):
                if merged and s["from"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["to"])
                else:
                    merged.append([s["from"], s["to"]])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"from": a, "to": b} for a, b in merged])
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.record_batch(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
            names=[id_column, "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, removed, kept): the removed spans of each text and its remaining bytes."""
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = stored(
        texts.where("id is not null").mapInArrow(lambda b: _find_segments(b, length, buckets), "bucket long, rows binary")
        .groupBy("bucket").applyInArrow(_shared, SEGMENTS),
        "segments",
    )
    wanted = found.where("copies > 0").groupBy("id").agg(
        F.collect_list(F.struct("part", "digest", "start", "starts", "copies", "many")).alias("wanted")
    )
    pieces = texts.join(wanted, "id").select("text", "wanted").mapInArrow(
        lambda b: _texts(b, length), "part long, digest long, shift long, copies long, text binary"
    )
    covered = pieces.groupBy(F.pmod("part", F.lit(buckets))).applyInArrow(
        lambda t: _repeats(t, length), "digest long, `from` long, `to` long"
    )
    spans = found.select("id", "digest", "start").join(covered, "digest").groupBy("id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("spans")
    )
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.join(spans, "id", "left").select(F.col("id").cast(kind), "text", "spans").mapInArrow(
        lambda b: _remove(b, id_column), f"`{id_column}` {kind}, n_bytes long, removed array<struct<`from`: long, `to`: long>>, kept binary"
    )
