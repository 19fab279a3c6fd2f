"""Near-duplicate documents: MinHash over word shingles, exact verification, components.

Every document whose exact Jaccard similarity with another one reaches the threshold is
in that one's group; groups close under such links. Texts without words, or null, are
linked with nothing. Documents that share an id also share a group. Ids are integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm import text as T
from rulegate.llm.similar import find_collisions, link_items, minhash
from rulegate.llm.tables import stored

#: With 32 bands of 4 minima a pair at similarity 0.8 is missed once in 20 million.
BANDS, ROWS = 32, 4


def _sets(batch: pa.RecordBatch, column: str, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles, bounds) of slices of the batch."""
    data, offsets = T.byte_column(batch, column)
    for lo, hi in T.slices(offsets):
        words, at = T.word_hashes(data, offsets[lo : hi + 1], T.FOLDED)
        yield lo, *T.distinct(*T.shingles(words, at, width))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id, kept) per row: its set's size and its group's smallest id."""
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text")
    )

    def describe(batch: pa.RecordBatch):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, shingles, bounds in _sets(batch, "text", width):
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            facts = np.zeros((len(n), 5), np.int64)
            facts[:, 0], facts[:, 2] = ids[lo : lo + len(n)], n
            keys, sketch = np.zeros((0, BANDS), np.uint64), np.zeros((0, 2), np.uint64)
            if len(some):
                starts = bounds[:-1][some]
                digest = T.mix(np.add.reduceat(shingles * (shingles >> np.uint64(17)), starts) + n[some].astype(np.uint64))
                keys, sketch = minhash((shingles >> np.uint64(32)).astype(np.uint32), starts, BANDS, ROWS)
                facts[some, 1], facts[some, 3:] = digest.view(np.int64), sketch.view(np.int64)
            yield facts, keys, sketch[:, 0], facts[some, 1]

    collisions = find_collisions(texts, describe)
    facts = collisions.facts.select(
        F.col("a").alias("id"), F.col("b").alias("item"), F.col("c").alias("n_shingles"), F.col("d").alias("sketch"),
        F.col("e").alias("second"),
    )
    items = stored(
        facts.where("n_shingles > 0").groupBy("item").agg(
            F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("second").alias("second")
        ),
        "items",
    )

    def fetch(wanted: DataFrame) -> DataFrame:
        places = items.join(wanted.toDF("item"), "item").select("item", "id")
        return texts.join(places, "id").select(F.col("item").alias("id"), "text").dropDuplicates(["id"])

    def sets(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
        return [s[a:b] for _, s, at in _sets(batch, column, width) for a, b in zip(at[:-1], at[1:])]

    sketches = items.select(F.col("item").alias("id"), "sketch", "second")
    linked = link_items(collisions, sketches, fetch, sets, percent).toDF("item", "component")
    facts = facts.join(linked, "item", "left").withColumn("component", F.coalesce("component", "item"))
    smallest = facts.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    grouped = facts.join(smallest, "component", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    )
    return grouped.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
