"""Reports without a SQL statement: brute force, round trips and error bounds."""

from __future__ import annotations

import json
import math
import unicodedata

from rulegate.functions.text import UNICODE_WHITE_SPACE
from rulegate.plans import batch, maintain
from rulegate.plans.reports import near_miss_mismatches
from rulegate.operators import records as R
from rulegate.operators.config import seed_closure_defaults, seed_parameter_defaults
from rulegate.sources.tables import Tables


def _loose(x):
    return unicodedata.normalize("NFKC", x).lower().strip(UNICODE_WHITE_SPACE)


def test_near_miss_mismatches_brute_force(spark):
    # Made-up verdict rows exercising width, case, accents and white space.
    rows = [
        ("o", "ＣＣ", 1, ["dd", "cc"], "mismatch"),
        ("o", " Cc　", 2, ["cc"], "mismatch"),
        ("o", "café", 3, ["café"], "mismatch"),
        ("o", "c c", 4, ["cc"], "mismatch"),
        ("o", "cc", 5, ["cc"], "valid"),
        ("o", "ﬁ", 6, ["x", "FI", "fi"], "mismatch"),
    ]
    df = spark.createDataFrame(rows, "organization string, value string, seq long, parameters array<string>, status string")
    got = {r["seq"]: r["matched_rule"] for r in near_miss_mismatches(df).collect()}
    want = {}
    for org, value, seq, params, status in rows:
        if status != "mismatch":
            continue
        hit = next((p for p in params if _loose(p) == _loose(value)), None)
        if hit is not None:
            want[seq] = hit
    assert got == want == {1: "cc", 2: "cc", 3: "café", 6: "FI"}


def test_near_miss_report_does_not_repeat_the_replay(spark, small_dir):
    files = batch.near_miss_mismatches(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "_records.parquet" in f]


def test_export_round_trip(spark, small_dir):
    verdicts = {r["seq"]: r for r in batch.validate_replay(spark, small_dir).collect()}
    messages = batch.export_results(spark, small_dir).collect()
    assert len(messages) == len(verdicts)
    seen = set()
    for m in messages:
        body = json.loads(m["value"])
        assert set(body) == {"organization", "parameters", "value", "valid", "error", "status"}
        match = [s for s, v in verdicts.items() if v["organization"] == body["organization"] and v["value"] == body["value"]
                 and v["status"] == body["status"] and v["error"] == body["error"] and v["parameters"] == body["parameters"]]
        assert match
        assert m["key"] == body["organization"]
        assert m["topic"] == ("output-success" if body["valid"] else "output-failure")
        seen.add(m["value"])


def test_config_table_merge_is_idempotent_and_cut_independent(spark, small_dir):
    from rulegate.session import fresh_dir

    t = Tables(spark, small_dir)
    closures = seed_closure_defaults(R.ingest_closure_dates(t.closure_records()), t.default_config())
    rules = seed_parameter_defaults(R.ingest_parameters(t.parameter_records()), t.default_config())

    one = maintain.ConfigTable(spark, fresh_dir(spark, "config-one"))
    one.merge(closures, rules)
    first = sorted(one.read().collect())
    one.merge(closures, rules)
    assert sorted(one.read().collect()) == first

    split = maintain.ConfigTable(spark, fresh_dir(spark, "config-split"))
    split.merge(closures.where("seq % 2 = 0"), rules.where("seq % 3 = 0"))
    split.merge(closures.where("seq % 2 <> 0"), None)
    split.merge(None, rules.where("seq % 3 <> 0"))
    assert sorted(split.read().collect()) == first
    assert {r["organization"] for r in one.read().collect()} == {
        r["organization"] for r in closures.select("organization").union(rules.select("organization")).collect()
    }


def test_onboarding_lag_orders_update_before_event_at_same_time(spark):
    import datetime as dt

    from rulegate.plans.reports import onboarding_lag

    t0 = dt.datetime(2026, 10, 1, 12, 0, 0)
    # Made-up events and closure updates: "a" is configured at t0 + 60s, with
    # one event at that same instant; "b" is never configured.
    events = spark.createDataFrame(
        [
            ("a", t0),
            ("a", t0 + dt.timedelta(seconds=30)),
            ("a", t0 + dt.timedelta(seconds=60)),
            ("a", t0 + dt.timedelta(seconds=90)),
            ("b", t0),
            ("b", t0),
        ],
        "organization string, ts timestamp",
    )
    closures = spark.createDataFrame(
        [("a", t0 + dt.timedelta(seconds=60)), ("a", t0 + dt.timedelta(seconds=120)), ("c", t0)],
        "organization string, ts timestamp",
    )
    got = {r["organization"]: r.asDict() for r in onboarding_lag(events, closures).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["lag_seconds"] == 60.0
    assert (got["a"]["events"], got["a"]["events_before_closure"]) == (4, 2)
    assert got["b"]["first_closure_ts"] is None and got["b"]["lag_seconds"] is None
    assert (got["b"]["events"], got["b"]["events_before_closure"]) == (2, 2)


def test_rule_coverage_counts_values_once_and_ignores_unjudged(spark):
    from rulegate.plans.reports import rule_coverage

    # Made-up verdict rows: unconfigured and no-rules events do not count.
    rows = [
        ("a", "cc", "valid"),
        ("a", "cc", "valid"),
        ("a", "dd", "mismatch"),
        ("a", "ee", "mismatch"),
        ("a", "zz", "unconfigured"),
        ("b", "cc", "no_rules"),
    ]
    df = spark.createDataFrame(rows, "organization string, value string, status string")
    got = [r.asDict() for r in rule_coverage(df).collect()]
    assert got == [
        {
            "organization": "a",
            "events": 4,
            "covered_events": 2,
            "distinct_values": 3,
            "covered_values": 1,
            "event_coverage": 0.5,
            "value_coverage": 1 / 3,
        }
    ]


def test_busy_organizations_brute_force(spark):
    from collections import Counter

    from rulegate.plans.reports import busy_organizations

    # Made-up organizations with a skewed number of events each.
    orgs = ["a"] * 50 + ["b"] * 30 + ["c"] * 15 + ["d"] * 4 + ["e"]
    events = spark.createDataFrame([(o,) for o in orgs], "organization string")
    got = {r["organization"]: (r["events"], r["share"]) for r in busy_organizations(events, 0.04).collect()}
    counts = Counter(orgs)
    want = {o: (n, n / len(orgs)) for o, n in counts.items() if n / len(orgs) >= 0.04}
    assert got == want and set(got) == {"a", "b", "c", "d"}


def test_busy_organizations_keeps_every_tie_at_the_threshold(spark):
    from rulegate.plans.reports import busy_organizations

    # Made-up events: four organizations with exactly a quarter each.
    events = spark.createDataFrame([(o,) for o in "abcd" * 3], "organization string")
    got = sorted((r["organization"], r["events"], r["share"]) for r in busy_organizations(events, 0.25).collect())
    assert got == [(o, 3, 0.25) for o in "abcd"]


def test_events_after_closure_date_counts_only_later_days(spark):
    import datetime as dt

    from rulegate.plans.reports import events_after_closure_date

    utc = dt.timezone.utc
    day = dt.date(2026, 10, 3)
    # Made-up events with the closure date in force: on the day itself, a day
    # later (twice), under a revocation (null date) and before the date.
    rows = [
        ("a", dt.datetime(2026, 10, 3, 23, 59, 59, tzinfo=utc), day),
        ("a", dt.datetime(2026, 10, 4, 0, 0, 0, tzinfo=utc), day),
        ("a", dt.datetime(2026, 10, 5, 8, 0, 0, tzinfo=utc), day),
        ("b", dt.datetime(2026, 10, 6, 8, 0, 0, tzinfo=utc), None),
        ("c", dt.datetime(2026, 10, 1, 8, 0, 0, tzinfo=utc), day),
    ]
    df = spark.createDataFrame(rows, "organization string, ts timestamp, closure_date date")
    got = [(r["organization"], r["closure_date"], r["events"]) for r in events_after_closure_date(df).collect()]
    assert got == [("a", day, 2)]


def test_half_written_config_version_is_not_read(spark, small_dir):
    from rulegate.session import fresh_dir

    t = Tables(spark, small_dir)
    closures, rules = R.ingest_closure_dates(t.closure_records()), R.ingest_parameters(t.parameter_records())
    table = maintain.ConfigTable(spark, fresh_dir(spark, "config-broken"))
    table.merge(closures, rules)
    before = sorted(map(str, table.read().collect()))
    spark.read.parquet(f"{table.path}/version=1").limit(3).write.parquet(f"{table.path}/version=2")
    assert sorted(map(str, table.read().collect())) == before
    table.merge(closures.limit(0), rules.limit(0))
    assert sorted(map(str, table.read().collect())) == before
