"""An ordered scenario through replay validation, without and with defaults."""

from __future__ import annotations

import datetime as dt

import pytest

from rulegate import schemas as S
from rulegate.operators import records as R
from rulegate.operators.config import seed_closure_defaults, seed_parameter_defaults
from rulegate.plans.validation import Feeds, validate_replay, validate_snapshot

T0 = dt.datetime(2026, 10, 1, 0, 0, tzinfo=dt.timezone.utc)

# (step, feed, payload); the step gives both the time and the broker offset.
SCENARIO = [
    (1, S.EVENT_TOPIC, "0101-cc"),
    (2, S.PARAMETER_TOPIC, "0101-cc"),
    (3, S.EVENT_TOPIC, "0101-cc"),
    (4, S.CLOSURE_TOPIC, "0101"),
    (5, S.EVENT_TOPIC, "0101-cc"),
    (6, S.EVENT_TOPIC, "0101-CC"),
    (7, S.PARAMETER_TOPIC, "0101-dd"),
    (8, S.EVENT_TOPIC, "0101-cc"),
    (9, S.EVENT_TOPIC, "0101-dd-x"),
    (10, S.CLOSURE_TOPIC, "0116"),
    (11, S.EVENT_TOPIC, "0116-cc"),
    (12, S.PARAMETER_TOPIC, None),
    (13, S.EVENT_TOPIC, "0101-dd"),
    (14, S.EVENT_TOPIC, "2020-cc"),
    (15, S.PARAMETER_TOPIC, "2020-dd"),
    (16, S.EVENT_TOPIC, "2020-cc"),
    (17, S.EVENT_TOPIC, "101-dd"),
]
WITHOUT_DEFAULTS = {
    1: "unconfigured", 3: "unconfigured", 5: "valid", 6: "mismatch", 8: "mismatch", 9: "valid",
    11: "no_rules", 13: "valid", 14: "unconfigured", 16: "unconfigured", 17: "unconfigured",
}
WITH_DEFAULTS = {**WITHOUT_DEFAULTS, 14: "valid", 16: "mismatch"}


def _feeds(spark, defaults: bool) -> Feeds:
    rows = [
        (None, None if p is None else p.encode(), topic, 0, step, T0 + dt.timedelta(minutes=step))
        for step, topic, p in SCENARIO
    ]
    raw = spark.createDataFrame(rows, S.RAW_RECORD)
    feeds = Feeds(
        R.ingest_events(raw.where(f"topic = '{S.EVENT_TOPIC}'")),
        R.ingest_closure_dates(raw.where(f"topic = '{S.CLOSURE_TOPIC}'")),
        R.ingest_parameters(raw.where(f"topic = '{S.PARAMETER_TOPIC}'")),
    )
    if defaults:
        cfg = spark.createDataFrame([("2020", dt.date(2026, 9, 30), ["cc"])], S.DEFAULT_CONFIG)
        feeds = Feeds(feeds.events, seed_closure_defaults(feeds.closures, cfg), seed_parameter_defaults(feeds.rules, cfg))
    return feeds


@pytest.mark.parametrize("defaults,expected", [(False, WITHOUT_DEFAULTS), (True, WITH_DEFAULTS)])
def test_statuses(spark, defaults, expected):
    got = {r["seq"] // 65536: r for r in validate_replay(_feeds(spark, defaults), bucket_seconds=300).collect()}
    assert {k: r["status"] for k, r in got.items()} == expected


def test_messages_and_parameters(spark):
    got = {r["seq"] // 65536: r for r in validate_replay(_feeds(spark, False), bucket_seconds=300).collect()}
    assert got[1]["error"] == "Event with value cc was discarded because organization 0101 is not configured"
    assert got[1]["parameters"] is None and got[3]["parameters"] is None
    assert got[6]["error"] is None and got[6]["parameters"] == ["cc"] and got[6]["valid"] is False
    assert got[8]["parameters"] == ["dd"]
    assert got[11]["error"] == "Event with value cc was discarded because 0116 parameters does not match with "
    assert got[5]["valid"] is True and got[5]["error"] is None


def test_snapshot_sees_final_configuration(spark):
    got = {r["seq"] // 65536: r["status"] for r in validate_snapshot(_feeds(spark, False)).collect()}
    assert got[1] == "mismatch" and got[5] == "mismatch" and got[9] == "valid"


def _typed(spark, closures, rules, events):
    return Feeds(
        spark.createDataFrame(events, S.EVENT),
        spark.createDataFrame(closures, S.CLOSURE_CHANGE),
        spark.createDataFrame(rules, S.RULE_CHANGE),
    )


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_revocation_and_lists(spark):
    d = dt.date(2026, 10, 1)
    feeds = _typed(
        spark,
        closures=[("a", d, t(1), 1), ("a", None, t(5), 2), ("a", d, t(9), 3), ("b", d, t(1), 4), ("c", d, t(1), 5)],
        rules=[("a", ["cc"], t(2), 10), ("b", [], t(2), 11), ("c", ["aa", "cc"], t(2), 12)],
        events=[("a", "cc", t(3), 100), ("a", "cc", t(6), 101), ("a", "cc", t(10), 102), ("b", "cc", t(3), 103),
                ("c", "cc", t(3), 104), ("c", "cc", t(2), 105)],
    )
    got = {r["seq"]: r for r in validate_replay(feeds, bucket_seconds=120).collect()}
    assert got[100]["status"] == "valid"
    assert got[101]["status"] == "unconfigured"
    assert got[102]["status"] == "valid"
    assert got[103]["status"] == "no_rules" and got[103]["error"].endswith("with List()") and got[103]["parameters"] == []
    assert got[104]["status"] == "valid"
    assert got[105]["status"] == "valid"
