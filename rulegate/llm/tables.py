"""Tables that jobs write below the session's checkpoint folder and read again.

Writing cuts the lineage: a later stage reads files that every executor sees, so a
lost executor never repeats the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulegate.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
