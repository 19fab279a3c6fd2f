"""Importance resampling towards a target: which documents look most like a second corpus.

A text's features are its runs of one to three consecutive words, counted in a fixed
number of buckets by their CRC-32. The logarithm of how much likelier a bucket is in the
target than in the corpus is its gain, a whole number. A document's weight is the sum of
the gains of its features, found by bit-sliced aggregation: bit i of all its bucket counts
is one bit plane, bit j of all positive (or negative) gains another, and two planes add
2**(i + j) times the number of bits that both have set. Adding random noise to the weights
and taking the highest draws documents without replacement in proportion to their weight.

Words are runs of bytes that are digits, letters or beyond ASCII; A-Z count as a-z. Null
and empty texts have no features and weight 0. Ids are integers; rows of one id get the
same noise. Equal scores go to the smaller id. An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rulegate.llm import text as T
from rulegate.llm.tables import shuffle_partitions, stored

BUCKETS = 10_000
LONGEST_RUN = 3

_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)
_DIGIT_BITS = 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _byte_table() -> np.ndarray:
    """CRC register after one byte, from an empty register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


def _shift_tables() -> np.ndarray:
    """[d, n, i, b]: what byte i of a register, holding b, becomes after n * 64**d zero bytes."""
    table = _byte_table()
    one = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    out = np.empty((5, 1 << _DIGIT_BITS, 4, 256), np.uint32)
    step = table[one & 255] ^ (one >> 8)
    for digit in out:
        digit[0] = one
        for n in range(1, len(digit)):
            digit[n] = _pass(step, digit[n - 1])
        step = _pass(step, digit[-1])
    return out


def _pass(tables: np.ndarray, register: np.ndarray) -> np.ndarray:
    """The registers after the zero bytes that four byte tables stand for."""
    return tables[0][register & 255] ^ tables[1][register >> 8 & 255] ^ tables[2][register >> 16 & 255] ^ tables[3][register >> 24]


_BYTE = _byte_table()
_SHIFT = _shift_tables()
#: [n, b]: register after byte b and n zero bytes.
_PLACED = np.stack([_pass(tables, _BYTE) for tables in _SHIFT[0]]).ravel()
_SHIFT = _SHIFT.reshape(5, -1)
_SPACE = np.uint32(zlib.crc32(b" "))


def _shifted(register: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """CRC registers after ``zeros`` more zero bytes each."""
    register = register.copy()
    for tables in _SHIFT:
        moved = np.flatnonzero(zeros & 63) if tables is not _SHIFT[0] else slice(None)
        own, base = register[moved], (zeros[moved] & 63) << 10
        register[moved] = (
            tables[base | (own & 255)] ^ tables[base + 256 | (own >> 8 & 255)]
            ^ tables[base + 512 | (own >> 16 & 255)] ^ tables[base + 768 | (own >> 24)]
        )
        zeros = zeros >> _DIGIT_BITS
        if not zeros.any():
            break
    return register


def _word_checksums(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, CRC-32) of every word; a word ends at a break at the latest."""
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    joined = breaks[inside[breaks] & inside[breaks + 1]]
    begins[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    lengths = ends - starts
    if not len(starts):
        return starts, lengths, np.zeros(0, np.uint32)
    own = _LOWER[data[inside[1:-1]]]
    first = np.cumsum(lengths) - lengths
    after = np.repeat(first + lengths, lengths) - np.arange(1, len(own) + 1)
    placed = _PLACED[(np.minimum(after, 63) << 8) | own]
    far = np.flatnonzero(after > 63)
    placed[far] = _shifted(placed[far], after[far] - 63)
    zeros = _shifted(np.full(len(starts), _ONES), lengths) ^ _ONES
    return starts, lengths, np.bitwise_xor.reduceat(placed, first) ^ zeros


def _runs(checksums: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the first word, bucket) of all runs of 1 to LONGEST_RUN words within each row."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(len(checksums))
    spaced = _shifted(np.full(len(checksums), _SPACE), lengths) ^ checksums
    run = checksums
    yield first, run % np.uint32(BUCKETS)
    for more in range(1, LONGEST_RUN):
        keep = first + more < ends[first]
        first, run = first[keep], run[keep]
        run = _shifted(run, lengths[first + more] + 1) ^ spaced[first + more]
        yield first, run % np.uint32(BUCKETS)


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, words of each row, counts: rows x BUCKETS) for slices of the rows.

    A text longer than a slice is checksummed in parts cut between words.
    """
    for lo, hi in T.slices(offsets):
        for at in range(lo, hi, 64):
            rows = min(64, hi - at)
            bounds = offsets[at : at + rows + 1]
            counts = np.zeros(rows * BUCKETS, np.int64)
            if rows == 1:
                words = np.array([_count_long(data[bounds[0] : bounds[1]], counts)])
            else:
                starts, lengths, checksums = _word_checksums(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                ranges = np.searchsorted(starts, bounds - bounds[0])
                words = np.diff(ranges)
                base = np.repeat(np.arange(rows) * BUCKETS, words)
                for first, bucket in _runs(checksums, lengths, ranges):
                    counts += np.bincount(base[first] + bucket, minlength=len(counts))
            yield at, words, counts.reshape(rows, BUCKETS)


def _count_long(data: np.ndarray, counts: np.ndarray) -> int:
    """Count the runs of one text of any length, some words of each part carried into the next."""
    at, total = 0, 0
    checksums, lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    while at < len(data):
        end, size = len(data), T.SLICE_BYTES
        while at + size < len(data):
            gaps = np.flatnonzero(~_IN_WORD[data[at : at + size]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            size *= 2
        _, new_lengths, new = _word_checksums(data[at:end], np.zeros(0, np.int64))
        carried, total = len(checksums), total + len(new)
        checksums, lengths = np.concatenate([checksums, new]), np.concatenate([lengths, new_lengths])
        for more, (first, bucket) in enumerate(_runs(checksums, lengths, np.array([0, len(checksums)]))):
            counts += np.bincount(bucket[first + more >= carried], minlength=BUCKETS)
        checksums, lengths = checksums[1 - LONGEST_RUN :], lengths[1 - LONGEST_RUN :]
        at = end
    return total


def corpus_counts(texts: DataFrame) -> np.ndarray:
    """Features in each bucket over all texts; one row per bucket reaches Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, counts in bucket_counts(*T.byte_column(batch, "text")):
                total += counts.sum(axis=0)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of non-negative integers: [bit, ..., 64-bit words over the last axis]."""
    bits = max(int(values.max(initial=0)).bit_length(), 1)
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), values.dtype)
    padded[..., : values.shape[-1]] = values
    return np.stack([np.packbits((padded >> bit) & 1 == 1, axis=-1).view(np.uint64) for bit in range(bits)])


def plane_products(counts: np.ndarray, gain_planes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sum of count times gain of each row of counts, from shared bits of the planes."""
    total = np.zeros(len(counts), np.int64)
    for i, rows in enumerate(planes(counts)):
        used = np.flatnonzero(rows.any(axis=1))
        for sign, gain in zip((1, -1), gain_planes):
            for j, plane in enumerate(gain):
                total[used] += sign * (np.bitwise_count(rows[used] & plane).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def weigh_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, n_words, n_features, weight) of every document, weighed towards the texts of ``target``."""
    gain = gains(corpus_counts(docs), corpus_counts(target))
    gain_planes = planes(np.maximum(gain, 0)), planes(np.maximum(-gain, 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for at, words, counts in bucket_counts(*T.byte_column(batch, "text")):
                rows = slice(at, at + len(words))
                out[:, rows] = words, counts.sum(axis=1), plane_products(counts, gain_planes)
            yield pa.record_batch([batch.column(0), *map(pa.array, out)], names=["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(weigh, "id long, n_words long, n_features long, weight long").withColumnRenamed("id", id_column)


def noise(id_column: str, seed: int):
    """-1000 * ln(-ln(u)), rounded down, for a number u in (0, 1) that belongs to the id and the seed."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(u)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_column: str = "doc_id"
) -> DataFrame:
    """Every document with its weight, score and, if it is drawn, its rank from 1.

    Drawn are ``percent`` % of the documents with at least ``min_words`` words, rounded down.
    Documents are ranked by sorting them over all tasks and counting the rows before each one.
    """
    weighed = weigh_documents(docs, target, id_column).withColumn("score", F.col("weight") + noise(id_column, seed))
    able = F.col("n_words") >= min_words
    order = [F.when(able, 0).otherwise(1), F.desc("score"), F.asc(id_column)]
    parts = shuffle_partitions(docs.sparkSession)
    ranged = stored(weighed, "weights").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33).alias("part")
    sizes = ranged.groupBy(part).agg(F.count("*").alias("n"), F.count(F.when(able, 1)).alias("able"))
    # A row per shuffle partition, so one task can add them up and every task can hold them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    joined = ranged.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(sizes), "part")
    return joined.select(
        id_column, "n_words", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).alias("rank")
    )
