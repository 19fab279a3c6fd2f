"""Labelled rows for models that are fitted on Spark's driver: a bounded, repeatable sample."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from rulegate.llm.tables import stored

_PLACES = 1 << 30


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_PLACES))


def uniform_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, those with the smallest hash of ``key``, as a stored table.

    The rows are counted first. Only those whose hash lies below a cut that somewhat more
    than the wanted number pass are then sorted, so neither the sorting nor what a reader
    of the sample gets grows with the number of rows or tasks.
    """
    share = (1.2 * max_rows + 100) / max(rows.count(), 1)
    near = rows.where(_place(key) < F.lit(math.ceil(min(share, 1.0) * _PLACES)))
    return stored(near.orderBy(_place(key), *rows.columns).limit(max_rows), "sample")


def labelled_sample(rows: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows in all, the same number of each label where there are enough.

    Rows without a label are left out. Of each label the rows with the smallest hash of
    ``key`` are taken, so the sample does not depend on how the rows are stored. A first
    pass counts the labels; only rows whose hash lies below a cut that about twice the
    wanted number pass are then ranked, so no task sorts all rows of a common label.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return known
    wanted = max(max_rows // len(counts), 1)
    place = _place(key)
    cut = F.lit(None)
    for value, n in counts.items():
        share = min(1.0, (2 * wanted + 100) / n)
        cut = F.when(F.col(label) == F.lit(value), F.lit(math.ceil(share * _PLACES))).otherwise(cut)
    order = Window.partitionBy(label).orderBy(place, key)
    near = known.where(place < cut).withColumn("_rank", F.row_number().over(order))
    return near.where(F.col("_rank") <= wanted).drop("_rank")
