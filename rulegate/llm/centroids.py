"""Centroid clustering of whole-number vectors over Hilbert-ordered zone maps.

Vectors are ordered along a Hilbert curve through their most varied components and cut
into blocks, each stored with the smallest and largest value of every component. In every
round a block's box tells which centroids can be nearest to any vector inside it; only
those are compared with the block's vectors, exactly and in whole numbers. So results do
not depend on how well the boxes rule centroids out, only the work does.

Rows whose vector is null, has another length, or holds a null or non-finite component
are left out. Scaled components beyond +-2^27 count as +-2^27, so that squared distances
fit in 64 bits. An empty table gives no rows; fewer vectors than centroids give fewer.
Vectors with equal distances go to the centroid of the smaller number. Repeated ids are
clustered row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rulegate.llm.tables import shuffle_partitions, stored

LIMIT = 1 << 27
#: Vectors of a block, and the bits and components that the curve's key is made of.
BLOCK_ROWS, KEY_BITS, KEY_AXES = 512, 7, 8

_BLOCK = "ids binary, vectors binary, low binary, high binary"


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, length: int, scale: float) -> DataFrame:
    """(id, vector): ``floor(scale * x)`` of every component as 32-bit integers, as bytes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            scaled = np.floor(scale * values)
            finite = np.isfinite(values).all(axis=1)
            whole = np.clip(scaled[finite], -LIMIT, LIMIT).astype("<i4")
            ids = batch.column(0).filter(pa.array(finite))
            yield pa.record_batch([ids, pa.array([row.tobytes() for row in whole], pa.binary())], names=["id", "vector"])

    usable = vectors.where((F.size(vector_column) == length) & ~F.exists(vector_column, lambda x: x.isNull()))
    rows = usable.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return rows.mapInArrow(convert, "id long, vector binary")


def hilbert_keys(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative integers below ``2**bits``.

    Columns are the axes; ``bits`` times their number must stay below 64.
    """
    x = axes.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            inverted = (x[i] >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, length)


def _spread(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most varied components, and the mean and deviation of each."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, length))
        for batch in batches:
            x = _matrix(batch.column(1), length).astype(np.float64)
            total += [np.full(length, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]
        yield pa.record_batch([pa.array(np.arange(length)), *map(pa.array, total)], names=["axis", "n", "s", "q"])

    sums = rows.mapInArrow(measure, "axis long, n double, s double, q double")
    found = sums.groupBy("axis").agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("axis").collect()
    n, s, q = np.array([r[1:] for r in found]).reshape(-1, 3).T
    mean = s / np.maximum(n, 1)
    deviation = np.sqrt(np.maximum(q / np.maximum(n, 1) - mean**2, 0))
    axes = np.argsort(-deviation, kind="stable")[:KEY_AXES]
    return axes, mean[axes], np.maximum(deviation[axes], 1e-9)


def blocks(rows: DataFrame, length: int) -> DataFrame:
    """The vectors in Hilbert order, cut into blocks with the box that holds each."""
    axes, mean, deviation = _spread(rows, length)
    cells = 1 << KEY_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), length)[:, axes]
            cell = np.clip((x - mean) / deviation * cells / 6 + cells / 2, 0, cells - 1)
            yield batch.append_column("place", pa.array(hilbert_keys(cell, KEY_BITS)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = _matrix(part.column(1), length)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                out.append([a.tobytes() for a in (ids, x, x.min(axis=0), x.max(axis=0))])
            if out:
                yield pa.record_batch([pa.array(c, pa.binary()) for c in zip(*out)], names=["ids", "vectors", "low", "high"])

    placed = rows.where("id is not null").mapInArrow(place, "id long, vector binary, place long")
    # The id's hash spreads vectors that share a place, such as many copies of one vector.
    near = placed.repartitionByRange(shuffle_partitions(rows.sparkSession), "place", F.xxhash64("id"))
    return near.sortWithinPartitions("place", "id").select("id", "vector").mapInArrow(cut, _BLOCK)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector of the box, ascending.

    Over a box, the difference of the squared distances to two centroids is smallest in a
    corner that each component chooses by itself. A centroid is out if some other one is
    nearer even there.
    """
    a, b = centroids[:, None, :], centroids[None, :, :]
    towards = np.where(b > a, low, high)
    least = ((towards - a) ** 2 - (towards - b) ** 2).sum(axis=2)
    return np.flatnonzero((least <= 0).all(axis=1))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number of the nearest centroid and its squared distance, for each vector; exact."""
    size = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    x, centroids = x.astype(np.int64), centroids.astype(np.int64)
    if x.shape[1] * size * size < 1 << 53:  # products of doubles are exact then, and faster
        products = (x.astype(np.float64) @ centroids.T.astype(np.float64)).astype(np.int64)
    else:
        products = x @ centroids.T
    distance = (x * x).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)
    chosen = distance.argmin(axis=1)
    return chosen, distance[np.arange(len(x)), chosen]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, cluster, squared distance) of each block of a batch."""
    for ids, vectors, low, high in zip(*(column.to_pylist() for column in batch.columns)):
        x = np.frombuffer(vectors, "<i4").reshape(-1, centroids.shape[1])
        low, high = (np.frombuffer(side, "<i4").astype(np.int64) for side in (low, high))
        possible = candidates(low, high, centroids)
        chosen, distance = nearest(x, centroids[possible])
        yield np.frombuffer(ids, "<i8"), x, possible[chosen], distance


def _moved(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it."""
    k, length = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, length), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, x, cluster, _ in _assigned(batch, centroids):
                for c in np.unique(cluster):
                    own = x[cluster == c]
                    sums[c] += own.sum(axis=0, dtype=np.int64)
                    counts[c] += len(own)
        used = np.flatnonzero(counts)
        columns = np.repeat(used, length), np.tile(np.arange(length), len(used)), sums[used].ravel(), np.repeat(counts[used], length)
        yield pa.record_batch(list(map(pa.array, columns)), names=["cluster", "axis", "total", "n"])

    parts = zones.mapInArrow(add, "cluster long, axis long, total long, n long")
    exact = F.sum(F.col("total").cast("decimal(20,0)"))
    moved = centroids.copy()
    for cluster, axis, total, n in parts.groupBy("cluster", "axis").agg(exact, F.sum("n")).collect():
        moved[cluster, axis] = int(total) // n
    return moved


@dataclass(frozen=True)
class Clustering:
    """``assigned``: (id, cluster int, distance long); ``centroids``: the final ones, by number."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    length: int = 64,
    scale: float = 64.0,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> Clustering:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.
    """
    rows = stored(whole_numbers(vectors, id_column, vector_column, length, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.where("id is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.frombuffer(b"".join(bytes(r.vector) for r in first), "<i4").reshape(-1, length).astype(np.int64)
    if not len(centroids):
        return Clustering(rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), centroids)
    zones = stored(blocks(rows, length), "zones")
    for _ in range(rounds):
        centroids = _moved(zones, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.record_batch(
                    [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return Clustering(zones.mapInArrow(assign, "id long, cluster int, distance long"), centroids)


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal integers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
