"""Configured organizations that stop sending events, reported while the silence lasts.

An organization is watched from its earliest closure update on. What is remembered of its
events are the stretches in which no two neighbours lie further apart than the allowed
pause: a few rows per organization, however many events it sends. A late event joins,
lengthens or divides what lies between stretches, so silences reported before are put
right however late it comes.

Each trigger writes only what it changed: new silences, ended ones and withdrawn ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rulegate import schemas as S
from rulegate.operators import records as R
from rulegate.operators.ordered import time_bucket
from rulegate.streaming.jobs import start_triggers
from rulegate.streaming.triggers import KeptTable

ALLOWED_PAUSE = timedelta(hours=12)

#: What a row of the kept table tells: a stretch of events, since when an organization is watched, how far the feed has come.
EVENTS, WATCHED, FEED = "events", "watched", "feed"
ACTIVITY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)
CHANGE = T.StructType(
    [
        T.StructField("organization", T.StringType()),
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _longer(start: Column, end: Column, pause: timedelta) -> Column:
    """True if more than ``pause`` lies between two times."""
    return F.unix_micros(end) - F.unix_micros(start) > F.lit(pause // timedelta(microseconds=1))


def _activity(records: DataFrame, pause: timedelta) -> DataFrame:
    """Rows of ACTIVITY from classified records. Events of one period of the allowed pause form one stretch."""
    span = (F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
    period = time_bucket("ts", int(pause.total_seconds()))
    events = R.events_from_classified(records).groupBy("organization", period.alias("period")).agg(*span).drop("period")
    watched = R.closures_from_classified(records).groupBy("organization").agg(*span)
    feed = records.where(F.col("topic") == F.lit(S.EVENT_TOPIC)).select(F.col("timestamp").alias("ts")).agg(*span)
    parts = [(EVENTS, events), (WATCHED, watched), (FEED, feed.withColumn("organization", F.lit(None).cast("string")))]
    columns = ["organization", "started_at", "ended_at"]
    first, *others = (rows.select(F.lit(kind).alias("kind"), *columns) for kind, rows in parts)
    for other in others:
        first = first.unionByName(other)
    return first


def _merged(activity: DataFrame, pause: timedelta) -> DataFrame:
    """Join stretches that lie no further apart than the pause; one row for each other kind and organization."""
    order = Window.partitionBy("kind", "organization").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("kind") == F.lit(EVENTS)) & _longer(before, F.col("started_at"), pause)
    numbered = activity.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("kind", "organization", "stretch")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
        .drop("stretch")
    )


def _feed_end(activity: DataFrame) -> datetime | None:
    """The largest time of any event record."""
    return activity.where(F.col("kind") == F.lit(FEED)).agg(F.max("ended_at")).first()[0]


def silences(activity: DataFrame, pause: timedelta = ALLOWED_PAUSE) -> DataFrame:
    """(organization, silent_since, resumed_at) of every silence by what is known; resumed_at is null while it lasts."""
    watched = activity.where(F.col("kind") == F.lit(WATCHED)).select("organization", F.col("started_at").alias("watched_from"))
    later = (
        activity.where(F.col("kind") == F.lit(EVENTS))
        .join(watched, "organization")
        .where(F.col("ended_at") > F.col("watched_from"))
        .select("organization", F.greatest("started_at", "watched_from").alias("started_at"), "ended_at")
    )
    beginnings = watched.select("organization", F.col("watched_from").alias("started_at"), F.col("watched_from").alias("ended_at"))
    following = F.lead("started_at").over(Window.partitionBy("organization").orderBy("started_at", "ended_at"))
    until = F.coalesce("resumed_at", F.lit(_feed_end(activity)).cast("timestamp"))
    return (
        beginnings.unionByName(later)
        .select("organization", F.col("ended_at").alias("silent_since"), following.alias("resumed_at"))
        .where(_longer(F.col("silent_since"), until, pause))
    )


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Silences that are new or ended at another time, and those that are none any more."""
    key = ["organization", "silent_since"]
    known = before.select(*key, F.col("resumed_at").alias("known"), F.lit(True).alias("was"))
    found = after.select(*key, "resumed_at", F.lit(True).alias("is"))
    return (
        known.join(found, key, "full")
        .where(F.col("was").isNull() | F.col("is").isNull() | ~F.col("known").eqNullSafe(F.col("resumed_at")))
        .select(*key, "resumed_at", F.col("is").isNull().alias("withdrawn"))
    )


def start_silence_watch(
    raw: DataFrame, output: str, checkpoint: str, pause: timedelta = ALLOWED_PAUSE, trigger: dict | None = None
) -> StreamingQuery:
    """Watch a stream of event and closure records; changed silences go to ``<output>/batch_id=<trigger>``."""
    kept = KeptTable(raw.sparkSession, f"{checkpoint}/activity", ACTIVITY)

    def handle(records: DataFrame, number: int) -> None:
        before = kept.before(number)
        after = kept.keep(number, _merged(before.unionByName(_activity(records, pause)), pause))
        changes = _changes(silences(before, pause), silences(after, pause))
        changes.write.mode("overwrite").parquet(f"{output}/batch_id={number}")

    return start_triggers(raw, handle, checkpoint, trigger)


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """The silences that hold after the latest trigger."""
    latest = spark.read.schema(CHANGE).parquet(output).groupBy("organization", "silent_since").agg(
        F.max_by(F.struct("resumed_at", "withdrawn"), "batch_id").alias("latest")
    )
    return latest.where(~F.col("latest.withdrawn")).select("organization", "silent_since", "latest.resumed_at")
