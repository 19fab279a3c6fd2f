"""Raw broker feeds, in batch or as streams, always with the declared record schema.

A recorded feed is a Parquet table with the columns of Spark's Kafka source
(key, value, topic, partition, offset, timestamp). The same schema is used for
the live Kafka source, so every later operator sees one shape.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rulegate import schemas as S


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """One recorded feed as a batch DataFrame."""
    return spark.read.schema(S.RAW_RECORD).parquet(path)


def read_feeds(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several recorded feeds as one DataFrame of broker records (UNION ALL)."""
    frames = [read_feed(spark, p) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def stream_feed(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of recorded feed files as an unbounded stream.

    ``file_glob`` restricts the stream to matching file names when several
    feeds share a folder. Files added later are picked up by later triggers;
    the checkpoint of the consuming query remembers which files were read.
    """
    reader = spark.readStream.schema(S.RAW_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_feeds(
    spark: SparkSession,
    sources: Iterable[tuple[str, str | None]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Several (folder, file_glob) feeds as one stream of broker records."""
    frames = [stream_feed(spark, folder, glob, max_files_per_trigger) for folder, glob in sources]
    return reduce(DataFrame.unionByName, frames)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] = S.INPUT_TOPICS,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The input topics read from a Kafka cluster, from the earliest offset.

    Needs the spark-sql-kafka package on the classpath. The projection keeps
    exactly the record schema used for recorded feeds.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*S.RAW_RECORD.fieldNames())
