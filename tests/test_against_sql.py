"""Every query with a DuckDB statement of its result agrees with it row for row."""

from __future__ import annotations

import pytest

from frames import diff, duck_rows, duckdb_with_views, spark_rows
from rulegate.plans import batch, maintain
from rulegate.plans.duckdb_sql import ORACLE

QUERIES = {name: getattr(batch, name) for name in ORACLE if hasattr(batch, name)}
QUERIES["maintain_current_config"] = maintain.maintain_current_config

FAST = sorted(QUERIES)


@pytest.mark.parametrize("name", FAST)
def test_small_tables(spark, small_dir, name):
    df = QUERIES[name](spark, small_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duckdb_with_views(small_dir), ORACLE[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


ODD = [
    "screen_records",
    "quarantine_records",
    "validate_replay",
    "validate_replay_defaults",
    "validate_snapshot_defaults",
    "validate_replay_typed",
    "validate_snapshot_typed",
    "default_overrides",
    "near_miss_organizations",
    "stale_updates",
    "closure_history",
    "offset_gaps",
    "late_events",
    "partition_load",
    "maintain_current_config",
    "quarantine_rate_by_partition",
    "rule_coverage",
    "onboarding_lag",
    "events_after_closure_date",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd_dir, name):
    df = QUERIES[name](spark, odd_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duckdb_with_views(odd_dir), ORACLE[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
