"""Running computations along an order inside a key, without one task per key.

A plain ``Window.partitionBy(key)`` puts every row of a key on one task, which
breaks when one organization or one broker partition holds a large share of
the data. These helpers cut each key into buckets of its order column:

* inside a bucket, an ordinary window does the running work;
* across buckets, a small per-bucket summary (one row per key and bucket,
  pre-aggregated before the shuffle) carries the state forward.

The result equals the unbucketed window exactly; only the plan changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same key
    whose ``order_col`` is smaller. Null for the first row of a key.

    ``order_col`` must be unique within a key, and ``bucket`` must be a
    non-decreasing function of it (for example ``floor(offset / 100000)``).
    """
    keys = list(keys)
    d = df.withColumn("_bucket", bucket)
    per_bucket = d.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(across).alias("_carry"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inside", F.max(value_col).over(inside))
    return (
        d.join(carry, keys + ["_bucket"], "left")
        .withColumn(out_col, F.greatest(F.col("_inside"), F.col("_carry")))
        .drop("_bucket", "_inside", "_carry")
    )


def rank_and_next(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    next_col: str,
    bucket: Column,
    rank_out: str | None = "rank_no",
    next_out: str = "next_value",
) -> DataFrame:
    """Add the 1-based position of each row within its key in ``order_cols``
    order, and ``next_col`` of the following row (null for the last row).

    ``order_cols`` must identify a row within its key; ``bucket`` must be a
    non-decreasing function of the order and ``next_col`` must be non-null.
    """
    keys = list(keys)
    order = [F.col(c) for c in order_cols]
    d = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(inside)).withColumn("_nx", F.lead(next_col).over(inside))
    stats = d.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(next_col), F.struct(*order)).alias("_first"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    stats = stats.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    out = d.join(stats, keys + ["_bucket"], "left").withColumn(
        next_out, F.coalesce(F.col("_nx"), F.col("_next_first"))
    )
    if rank_out:
        out = out.withColumn(rank_out, (F.col("_rn") + F.col("_before")).cast("int"))
    return out.drop("_bucket", "_rn", "_nx", "_before", "_next_first")


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a timestamp: whole periods of ``seconds`` since the epoch."""
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts_c) / F.lit(seconds * 1_000_000))


def number_bucket(col: str | Column, width: int) -> Column:
    """Bucket number of a non-negative integer column, in runs of ``width``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width))
