"""A current-configuration table kept up to date by merging batches of updates.

The table holds one row per organization: its latest closure entry and latest
rule entry, each with the (ts, seq) that orders it. A merge combines the
stored rows with a batch of updates and keeps, per organization and kind, the
entry with the largest (ts, seq). That reduction is associative, commutative
and idempotent, so the table is the same however updates are cut into
batches, and merging a batch a second time changes nothing.

Each merge writes a new version folder (``version=N``) and then a record of its
completion. Only recorded versions count, so readers never see a half-written
table, and the merge after a failed one starts from the last complete version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegate.functions.payload import utc_date
from rulegate.operators import records as R
from rulegate.operators.config import closure_entry, default_closure_updates, default_rule_updates, rules_entry
from rulegate.operators.lookup import CLOSURE_ENTRY_TYPE, RULES_ENTRY_TYPE
from rulegate.session import fresh_dir
from rulegate.sources.tables import Tables

TABLE_COLUMNS = ("organization", "closure_date", "closure_ts", "rules", "rules_ts")


class ConfigTable:
    """A versioned Parquet table of the current configuration, at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest_version(self) -> int | None:
        """Number of the newest complete version, or None before the first merge."""
        try:
            row = self.spark.read.schema("done long").parquet(f"{self.path}/completed").agg(F.max("done")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row[0]

    def _entries(self, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/version={version}").select(
            "organization", "closure", "rule_set"
        )

    def merge(self, closures: DataFrame | None, rules: DataFrame | None) -> int:
        """Merge a batch of closure updates and rule updates; return the new version."""
        parts = []
        if closures is not None:
            parts.append(
                closures.select(
                    "organization",
                    closure_entry().alias("closure"),
                    F.lit(None).cast(RULES_ENTRY_TYPE).alias("rule_set"),
                )
            )
        if rules is not None:
            parts.append(
                rules.select(
                    "organization",
                    F.lit(None).cast(CLOSURE_ENTRY_TYPE).alias("closure"),
                    rules_entry().alias("rule_set"),
                )
            )
        current = self.latest_version()
        stored = self._entries(current)
        if stored is not None:
            parts.append(stored)
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        merged = combined.groupBy("organization").agg(
            F.max("closure").alias("closure"), F.max("rule_set").alias("rule_set")
        )
        version = (current or 0) + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        done = self.spark.createDataFrame([(version,)], "done long").coalesce(1)
        done.write.mode("append").parquet(f"{self.path}/completed")
        return version

    def read(self) -> DataFrame:
        """The current table with its public columns."""
        stored = self._entries(self.latest_version())
        if stored is None:
            raise ValueError(f"no version written yet at {self.path}")
        return stored.select(
            "organization",
            F.col("closure.closure_date").alias("closure_date"),
            F.col("closure.ts").alias("closure_ts"),
            F.col("rule_set.rules").alias("rules"),
            F.col("rule_set.ts").alias("rules_ts"),
        )


def stage_by_day(updates: DataFrame, path: str) -> DataFrame:
    """Write updates once, partitioned by UTC day, and return them read back.

    A filter on ``day`` then reads only that day's files (partition pruning),
    so a daily merge costs what the day holds, not what the whole feed holds,
    and the decoding of the raw feed is not repeated per day.
    """
    dated = updates.withColumn("day", utc_date("ts"))
    dated.write.partitionBy("day").parquet(path)
    return updates.sparkSession.read.schema(dated.schema).parquet(path)


def maintain_current_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-configuration table as a daily job would: defaults
    first, then one merge per UTC day of live updates; return the final table.

    The live updates are ingested once and staged below the checkpoint
    directory, partitioned by day; the list of days (one row per day) is the
    only thing the driver iterates over.
    """
    t = Tables(spark, data_dir)
    defaults = t.default_config()
    run = fresh_dir(spark, "current-config")
    closures = stage_by_day(R.ingest_closure_dates(t.closure_records()), f"{run}/closure-updates")
    rules = stage_by_day(R.ingest_parameters(t.parameter_records()), f"{run}/rule-updates")
    table = ConfigTable(spark, f"{run}/table")
    table.merge(default_closure_updates(defaults), default_rule_updates(defaults))
    days = closures.select("day").unionByName(rules.select("day")).distinct().orderBy("day")
    for row in days.toLocalIterator():
        day = F.lit(row["day"])
        table.merge(closures.where(F.col("day") == day), rules.where(F.col("day") == day))
    return table.read()
