"""Fuzzy line deduplication: MinHash over character shingles, one line kept per group.

Lines are the parts of a text between line feeds; a line without visible characters is
never compared or removed. Two lines are copies if the Jaccard similarity of their sets
of five-character shingles (a shorter line is one shingle) reaches the threshold;
groups close under such links. Of every group the line of the smallest (document id,
line number) stays. A-Z count as a-z.

Null texts stay null. Ids are integers; lines of documents that share an id are counted
as lines of one document, so repeated rows lose the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.similar import find_collisions, link_items, minhash
from rulegate.llm.tables import stored

#: With 32 bands of 4 minima, all but one in 20 million pairs at similarity 0.8 share a key.
BANDS, ROWS = 32, 4
WIDTH = 5

_LINE_FEED = 10
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
_random = np.random.default_rng(17)
_DIGEST = _random.integers(0, 2**63, 1 << 16, dtype=np.uint64) | np.uint64(1)


def _codes(text: str) -> np.ndarray:
    """Code points of a text, A-Z as a-z."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += np.uint32(32)
    return codes


def line_shingles(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, first shingle of each visible line, its line number) of line-feed-separated text."""
    codes = np.concatenate([codes, np.full(WIDTH, _LINE_FEED, np.uint32)])
    n = len(codes) - WIDTH
    feeds = np.flatnonzero(codes[: n + 1] == _LINE_FEED)
    begins = np.r_[0, feeds[:-1] + 1]
    lengths = feeds - begins
    visible = np.r_[0, np.cumsum(codes[:n] > 32)]
    numbers = np.flatnonzero(visible[feeds] > visible[begins])
    begins, lengths = begins[numbers], lengths[numbers]
    values = codes[:n] * _PLACES[0]
    for j in range(1, WIDTH):
        values += codes[j : n + j] * _PLACES[j]
    counts = np.maximum(lengths - WIDTH + 1, 1)
    for i in np.flatnonzero(lengths < WIDTH):
        a = begins[i]
        values[a] = np.sum(codes[a : a + lengths[i]] * _PLACES[: lengths[i]], dtype=np.uint32) + np.uint32(lengths[i])
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x2C1B3C6D)
    values ^= values >> np.uint32(13)
    starts = np.r_[0, np.cumsum(counts)]
    index = np.arange(starts[-1]) - np.repeat(starts[:-1] - begins, counts)
    return values[index], starts, numbers


def _digests(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line's shingles in their order."""
    counts = np.diff(starts)
    place = np.arange(len(values)) - np.repeat(starts[:-1], counts)
    terms = (values.astype(np.uint64) + np.uint64(1)) * _DIGEST[place & 0xFFFF]
    terms ^= terms >> np.uint64(31)
    terms += (place >> 16).astype(np.uint64)
    return T.mix(np.add.reduceat(terms * np.uint64(0x9E3779B97F4A7C15), starts[:-1]) + counts.astype(np.uint64))


def _pieces(data: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(number of the first line, bytes) of parts of a text that are cut at line feeds."""
    at, line = 0, 0
    while at < len(data):
        end = min(at + T.SLICE_BYTES, len(data))
        if end < len(data):
            feeds = np.flatnonzero(data[at:end] == _LINE_FEED)
            while not len(feeds) and end < len(data):
                end = min(2 * end - at, len(data))
                feeds = np.flatnonzero(data[at:end] == _LINE_FEED)
            end = at + int(feeds[-1]) + 1 if len(feeds) else end
        piece = data[at:end].tobytes()
        yield line, piece
        line += piece.count(b"\n")
        at = end


def _describe(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    data, offsets = T.byte_column(batch, "text")
    for lo, hi in T.slices(offsets):
        if hi - lo == 1:
            parts = [(ids[lo : lo + 1], np.array([line]), piece) for line, piece in _pieces(data[offsets[lo] : offsets[hi]])]
        else:
            texts = [data[a:b].tobytes() for a, b in zip(offsets[lo:hi], offsets[lo + 1 : hi + 1])]
            first = np.r_[0, np.cumsum([t.count(b"\n") + 1 for t in texts])[:-1]]
            parts = [(ids[lo:hi], -first, b"\n".join(texts))]
        for owners, shift, piece in parts:
            values, starts, numbers = line_shingles(_codes(piece.decode("utf-8", "surrogatepass")))
            if not len(numbers):
                continue
            owner = np.searchsorted(-shift, numbers, side="right") - 1 if len(owners) > 1 else np.zeros(len(numbers), int)
            digest = _digests(values, starts)
            _, one = np.unique(digest, return_index=True)
            keys, sketch = minhash(values, starts[:-1], BANDS, ROWS)
            facts = np.zeros((len(numbers), 5), np.int64)
            facts[:, 0], facts[:, 1] = owners[owner], digest.view(np.int64)
            facts[:, 2], facts[:, 3:] = numbers + shift[owner], sketch.view(np.int64)
            yield facts, keys[one], sketch[one, 0], facts[one, 1]


def _line_sets(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """Distinct shingles of each row's line, ascending."""
    lines = batch.column(batch.schema.get_field_index(column)).to_pylist()
    values, starts, _ = line_shingles(_codes("\n".join(lines)))
    places = np.arange(len(starts), dtype=np.uint64) << np.uint64(32)
    values = np.repeat(places[:-1], np.diff(starts)) | values  # sorted at once for all lines
    values.sort()
    values = values[np.r_[True, values[1:] != values[:-1]][: len(values)]]
    bounds = np.searchsorted(values, places)
    values = values.astype(np.uint32)
    return [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines (item, line number) of each text."""
    for batch in batches:
        items, lines = [], []
        for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = text.split("\n")
            for one in wanted:
                if one["line"] < len(own):
                    items.append(one["item"])
                    lines.append(own[one["line"]])
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(lines, pa.string())], names=["id", "text"])


def repeated_lines(docs: DataFrame, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """(id, lines): for each document with lines to remove, their numbers from 0."""
    texts = docs.where(F.col(id_column).isNotNull() & F.col("text").isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text")
    )
    collisions = find_collisions(texts, _describe)
    facts = collisions.facts.select(F.col("a").alias("id"), F.col("b").alias("item"), F.col("c").alias("line"), F.col("d").alias("sketch"), F.col("e").alias("second"))
    items = stored(
        facts.groupBy("item").agg(
            F.min(F.struct("id", "line")).alias("at"), F.first("sketch").alias("sketch"), F.first("second").alias("second"),
            F.count("*").alias("n"),
        ),
        "items",
    )

    def fetch(wanted: DataFrame) -> DataFrame:
        lines = items.join(wanted.toDF("item"), "item").groupBy(F.col("at.id").alias("id")).agg(
            F.collect_list(F.struct("item", F.col("at.line").alias("line"))).alias("wanted")
        )
        found = texts.join(lines, "id").select("text", "wanted")
        return found.mapInArrow(_pick, "id long, text string").dropDuplicates(["id"])

    sketches = items.select(F.col("item").alias("id"), "sketch", "second")
    linked = link_items(collisions, sketches, fetch, _line_sets, percent).toDF("item", "component")
    repeated = items.join(linked, "item", "left").where("n > 1 OR component IS NOT NULL")
    groups = stored(repeated.select("item", "at", F.coalesce("component", "item").alias("component")), "repeated")
    first = groups.groupBy("component").agg(F.min("at").alias("first"))
    removed = facts.join(groups.select("item", "component").join(first, "component"), "item").where(
        (F.col("id") != F.col("first.id")) | (F.col("line") != F.col("first.line"))
    )
    return removed.groupBy("id").agg(F.collect_set("line").alias("lines")).withColumnRenamed("id", id_column)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines of the last column."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = batch.column(at).to_pylist()
        for row, lines in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if lines:
                lines = set(lines)
                texts[row] = "\n".join(x for i, x in enumerate(texts[row].split("\n")) if i not in lines)
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def deduplicate_lines(docs: DataFrame, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """The documents, all columns kept, without the lines that repeat an earlier one.

    Adds ``removed_lines``, the numbers of the removed lines (null: none), in place of a
    column of that name.
    """
    docs = docs.drop("removed_lines")
    # Written first, so that its size is known when the join with the texts is planned.
    removed = stored(repeated_lines(docs, percent, id_column), "removed").withColumnRenamed("lines", "removed_lines")
    joined = docs.join(removed, id_column, "left").select(*docs.columns, "removed_lines")
    return joined.mapInArrow(_cut, joined.schema)
