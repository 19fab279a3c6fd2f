"""Benchmark decontamination: size-partitioned MinHash containment search.

Test items are short and documents long, so whole-set similarity says little. Items are
partitioned by their number of shingles; for each partition, documents are read through
overlapping windows little longer than its items. A window and an item that it contains
then share a large part of their shingles, and with it the minimum under several of many
hash functions. Such hits are candidates; a document is contaminated if it exactly
contains at least ``min_containment`` of the item's distinct shingles.

Words are compared without ASCII case and punctuation. An item of fewer than ``width``
words is one shingle of all its words; an item without words is never found. Null texts
are empty. Repeated documents are reported each; repeated items are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T

_random = np.random.default_rng(11)
#: 32-bit hash functions x -> a x + b.
HASHES = [tuple(_random.integers(0, 2**32, 2, dtype=np.uint64).astype(np.uint32) | np.uint32(1)) for _ in range(40)]
#: Hits are looked up in a table of 2**FILTER_BITS flags first.
FILTER_BITS = 20


@dataclass
class SizePartition:
    """Items of one shingle width with at most ``size`` and more than size / 2 shingles."""

    width: int
    size: int
    keys: np.ndarray  # sorted (minimum, number of the hash function) of all items
    items: np.ndarray  # the item of each key
    flags: np.ndarray

    @property
    def block(self) -> int:
        return max(1, self.size // 2)

    @property
    def blocks(self) -> int:
        """Blocks in a window, so that a run of ``size`` shingles always lies in one window."""
        return -(-(self.size - 1) // self.block) + 1


@dataclass
class ItemIndex:
    ids: list
    shingles: list[np.ndarray]
    partitions: list[SizePartition]


def index_items(items: pa.Table, width: int) -> ItemIndex:
    """Signatures of the items (columns: id, text) by size partition."""
    ids, sets, groups = [], [], {}
    for batch in items.to_batches():
        data, offsets = T.byte_column(batch, "text")
        for row, key in enumerate(batch.column(0).to_pylist()):
            words, _ = T.word_hashes(data, offsets[row : row + 2], T.PLAIN)
            if len(words):
                own = min(width, len(words))
                found = np.unique(T.shingles(words, np.array([0, len(words)]), own)[0])
                groups.setdefault((own, 1 << int(len(found) - 1).bit_length()), []).append(len(ids))
                ids.append(key)
                sets.append(found)
    partitions = []
    for (own, size), members in sorted(groups.items()):
        minima = np.array([[_hashed(sets[i], h).min() for h in HASHES] for i in members], np.uint64)
        keys = (minima << np.uint64(8)) | np.arange(len(HASHES), dtype=np.uint64)
        keys, items_of = keys.ravel(), np.repeat(members, len(HASHES))
        order = np.argsort(keys)
        flags = np.zeros(1 << FILTER_BITS, bool)
        flags[minima.ravel() & np.uint64((1 << FILTER_BITS) - 1)] = True
        partitions.append(SizePartition(own, size, keys[order], items_of[order], flags))
    return ItemIndex(ids, sets, partitions)


def _hashed(shingles: np.ndarray, h: tuple[np.uint32, np.uint32]) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32) * h[0] + h[1]


def _candidates(index: ItemIndex, width: int, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first shingle, end, item) of windows that share a minimum with an item."""
    mine = [p for p in index.partitions if p.width == width]
    base = mine[0].block
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    x = np.r_[x, np.repeat(x[-1:], -len(x) % base)].reshape(-1, base).T.copy()  # a block in each column
    for number, (a, b) in enumerate(HASHES):
        block, minima = base, np.minimum.reduce(x * a + b, axis=0)
        for part in mine:
            while block < part.block:
                if len(minima) % 2:
                    minima = np.concatenate([minima, minima[-1:]])
                minima = np.minimum(minima[::2], minima[1::2])
                block *= 2
            window = minima.copy()
            for j in range(1, min(part.blocks, len(minima))):
                np.minimum(window[:-j], minima[j:], out=window[:-j])
            hits = np.flatnonzero(part.flags[window & np.uint32((1 << FILTER_BITS) - 1)])
            if not len(hits):
                continue
            keys = (window[hits].astype(np.uint64) << np.uint64(8)) | np.uint64(number)
            left = np.searchsorted(part.keys, keys)
            right = np.searchsorted(part.keys, keys, side="right")
            for i in np.flatnonzero(right > left):
                at = int(hits[i]) * block
                for item in part.items[left[i] : right[i]]:
                    yield at, at + part.blocks * block, int(item)


def _matches(index: ItemIndex, batch: pa.RecordBatch, width: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(row, item, shared shingles) of all items that the batch's texts contain."""
    data, offsets = T.byte_column(batch, "text")
    for lo, hi in T.slices(offsets):
        words, at = T.word_hashes(data, offsets[lo : hi + 1], T.PLAIN)
        for own in sorted({p.width for p in index.partitions}):
            shingles, bounds = T.shingles(words, at, own, whole_if_short=False)
            if not len(shingles):
                continue
            pairs = set()
            for start, end, item in _candidates(index, own, shingles):
                first = int(np.searchsorted(bounds, start, side="right")) - 1
                last = int(np.searchsorted(bounds, min(end, len(shingles)), side="left"))
                pairs.update((row, item) for row in range(first, last))
            texts: dict[int, np.ndarray] = {}
            for row, item in sorted(pairs):
                if row not in texts:
                    texts[row] = np.unique(shingles[bounds[row] : bounds[row + 1]])
                wanted = index.shingles[item]
                shared = int(np.isin(wanted, texts[row], assume_unique=True).sum())
                if shared and 100 * shared >= percent * len(wanted):
                    yield lo + row, item, shared


def item_blocks(items: DataFrame, id_column: str, max_bytes: int) -> Iterator[pa.Table]:
    """All items in blocks of about ``max_bytes`` of text, chosen by hash."""
    items = items.select(id_column, F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = total // max_bytes + 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64(id_column, "text"), F.lit(blocks)) == block).toArrow()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    width: int = 5,
    min_containment: int = 80,
    max_item_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document and item it contains, with the shingles of the item and those shared.

    Only the items' index is broadcast, in blocks of at most about ``max_item_bytes`` of
    text; every block is held against all documents.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = items.schema[item_column].dataType.simpleString()
    texts = docs.select(id_column, F.col("text").cast("string").alias("text"))
    found = []
    for block in item_blocks(items, item_column, max_item_bytes):
        index = spark.sparkContext.broadcast(index_items(block, width))
        types = [block.schema.field(0).type]

        def search(batches, index=index, types=types):
            for batch in batches:
                rows = list(_matches(index.value, batch, width, min_containment))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([index.value.ids[r[1]] for r in rows], types[0]),
                        pa.array([len(index.value.shingles[r[1]]) for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.int64()),
                    ],
                    names=["doc", "item", "item_shingles", "shared_shingles"],
                )

        found.append(
            texts.mapInArrow(
                search, f"doc {id_type}, item {item_type}, item_shingles long, shared_shingles long"
            )
        )
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(
        F.col("doc").alias(id_column), F.col("item").alias(item_column), "item_shingles", "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, min_containment: int = 80, max_item_bytes: int = 16 << 20
) -> DataFrame:
    """The documents, all columns kept, that contain none of the items."""
    for block in item_blocks(items, items.columns[0], max_item_bytes):
        index = docs.sparkSession.sparkContext.broadcast(index_items(block, width))

        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[r[0] for r in _matches(index.value, batch, width, min_containment)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
