"""The tables of one data folder, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulegate import schemas as S
from rulegate.sources.records import read_feed, read_feeds


class Tables:
    """Lazy readers for the feeds of one folder of Parquet tables.

    ``root`` holds ``<name>.parquet`` for event_records, closure_records,
    parameter_records, closure_changes, rule_changes and default_config.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def event_records(self) -> DataFrame:
        return read_feed(self.spark, self.path("event_records"))

    def closure_records(self) -> DataFrame:
        return read_feed(self.spark, self.path("closure_records"))

    def parameter_records(self) -> DataFrame:
        return read_feed(self.spark, self.path("parameter_records"))

    def raw_records(self) -> DataFrame:
        """All three raw feeds as one frame of broker records."""
        return read_feeds(
            self.spark,
            [self.path("event_records"), self.path("closure_records"), self.path("parameter_records")],
        )

    def closure_changes(self) -> DataFrame:
        return self.spark.read.schema(S.CLOSURE_CHANGE).parquet(self.path("closure_changes"))

    def rule_changes(self) -> DataFrame:
        return self.spark.read.schema(S.RULE_CHANGE).parquet(self.path("rule_changes"))

    def default_config(self) -> DataFrame:
        return self.spark.read.schema(S.DEFAULT_CONFIG).parquet(self.path("default_config"))
