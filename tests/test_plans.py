"""Plan shape: no Python in batch validation, filters and columns reach the scan."""

from __future__ import annotations

from rulegate.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_has_no_python_udf(spark, small_dir):
    plan = _plan(batch.validate_replay(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_instant_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(batch.config_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts," in plan


def test_event_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(batch.hot_organizations(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "key:binary" not in plan
