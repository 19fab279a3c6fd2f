"""Daily validation: judge the recorded events of given UTC days and write every outcome.

    spark-submit rulegate/plans/daily.py --feeds /data/event_records.parquet \\
        /data/closure_records.parquet /data/parameter_records.parquet \\
        --output /data/outcomes --days 2026-10-01 2026-10-02

An event belongs to the UTC day of its record's timestamp and sees the configuration of
its own time, updates of earlier days included, whether or not those days have run. Each
day's outcomes lie in folders of their own:

    <output>/verdicts/day=<day>/output=success    accepted events
    <output>/verdicts/day=<day>/output=failure    rejected events
    <output>/quarantine/day=<day>                 unusable records of all three feeds

Running a day again replaces its folders and touches no other day.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegate import schemas as S
from rulegate.functions.payload import utc_date
from rulegate.operators import records as R
from rulegate.plans.validation import Feeds, validate_replay
from rulegate.session import fresh_dir
from rulegate.sources.records import read_feeds
from rulegate.sources.tables import Tables

VERDICTS, QUARANTINE = "verdicts", "quarantine"
SUCCESS, FAILURE = "success", "failure"

_DAY = T.StructField("day", T.DateType())
WRITTEN_VERDICT = T.StructType([*S.VERDICT.fields, _DAY, T.StructField("output", T.StringType())])
WRITTEN_QUARANTINE = T.StructType([*S.QUARANTINED.fields, _DAY])


def _of_topic(raw: DataFrame, topic: str) -> DataFrame:
    return raw.where(F.col("topic") == F.lit(topic))


def run_day(raw: DataFrame, output: str, day: date) -> None:
    """Judge one day of the raw feeds (all three topics in one frame) and replace that day's outcomes."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    known = raw.where(F.col("timestamp") < F.lit(end))
    today = known.where(F.col("timestamp") >= F.lit(start))
    verdicts = validate_replay(
        Feeds(
            R.ingest_events(_of_topic(today, S.EVENT_TOPIC)),
            R.ingest_closure_dates(_of_topic(known, S.CLOSURE_TOPIC)),
            R.ingest_parameters(_of_topic(known, S.PARAMETER_TOPIC)),
        )
    )
    verdicts = verdicts.withColumn("output", F.when(F.col("valid"), SUCCESS).otherwise(FAILURE))
    verdicts.write.mode("overwrite").partitionBy("output").parquet(f"{output}/{VERDICTS}/day={day}")
    R.quarantine_records(today).write.mode("overwrite").parquet(f"{output}/{QUARANTINE}/day={day}")


def run_days(raw: DataFrame, output: str, days: Iterable[date]) -> None:
    """Run several days, in the given order; each reads only its own events."""
    for day in days:
        run_day(raw, output, day)


def event_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """One row per event record of the days that have run: where it went and why."""
    factor = F.lit(S.SEQ_PARTITION_FACTOR)
    verdicts = spark.read.schema(WRITTEN_VERDICT).parquet(f"{output}/{VERDICTS}").select(
        F.pmod("seq", factor).cast("int").alias("partition"), F.floor(F.col("seq") / factor).alias("offset"),
        "day", "output", F.col("status").alias("outcome"), "organization", "value", "parameters", "error",
    )
    quarantined = _of_topic(spark.read.schema(WRITTEN_QUARANTINE).parquet(f"{output}/{QUARANTINE}"), S.EVENT_TOPIC)
    return verdicts.unionByName(
        quarantined.select("partition", "offset", "day", F.lit(QUARANTINE).alias("output"), F.col("reason").alias("outcome")),
        allowMissingColumns=True,
    )


def recorded_days(raw: DataFrame) -> list[date]:
    """The UTC days on which events were recorded."""
    days = _of_topic(raw, S.EVENT_TOPIC).select(utc_date("timestamp").alias("day")).distinct()
    return sorted(row.day for row in days.collect())


def validate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every recorded day of a folder and read back what became of each event record."""
    output, raw = fresh_dir(spark, "validate-daily"), Tables(spark, data_dir).raw_records()
    run_days(raw, output, recorded_days(raw))
    return event_outcomes(spark, output)


def main(spark: SparkSession, given: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--feeds", nargs="+", required=True, help="recorded feeds of all three topics")
    parser.add_argument("--output", required=True, help="folder for the outcomes")
    parser.add_argument("--days", nargs="+", type=date.fromisoformat, help="UTC days to run (all recorded days if left out)")
    a = parser.parse_args(given)
    raw = read_feeds(spark, a.feeds)
    run_days(raw, a.output, a.days or recorded_days(raw))


if __name__ == "__main__":
    main(SparkSession.builder.appName("rulegate-daily").getOrCreate())
