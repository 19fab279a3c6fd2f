"""Causes and runs of rejected events against plain Python over the same verdicts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from rulegate import schemas as S
from rulegate.functions.text import loose_form_text
from rulegate.plans import batch, rejections
from rulegate.plans.validation import recorded_feeds
from rulegate.sources.tables import Tables

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def streaks(rows, min_events):
    by_org = defaultdict(list)
    for r in rows:
        by_org[r["organization"]].append(r)
    want = set()
    for org, own in by_org.items():
        run = []
        for r in sorted(own, key=lambda r: (r["ts"], r["seq"])) + [None]:
            if r is not None and r["status"] != "valid":
                run.append(r)
                continue
            if len(run) >= min_events:
                kinds = [sum(x["status"] == s for x in run) for s in ("unconfigured", "no_rules", "mismatch")]
                want.add((org, run[0]["seq"], run[-1]["seq"], run[0]["ts"], run[-1]["ts"], len(run), *kinds, r is None))
            run = []
    return want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_streaks_of_recorded_events(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = streaks(batch.validate_replay(spark, data_dir).collect(), 10)
    got = rejections.streaks_of_recorded_events(spark, data_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert want or folder == "odd_dir"


def test_streaks_cross_periods_and_end_at_accepted_events(spark):
    minutes = [0, 10, 59, 60, 61, 200, 500, 500, 500, 501, 900, 901]
    statuses = ["valid", "mismatch", "no_rules", "mismatch", "unconfigured", "mismatch", "mismatch", "valid", "mismatch", "no_rules", "mismatch", "mismatch"]
    rows = [(org, "x", T0 + dt.timedelta(minutes=m), 12 * k + i, None, s == "valid", None, s)
            for k, org in enumerate(("0101", " 0101")) for i, (m, s) in enumerate(zip(minutes, statuses))]
    verdicts = spark.createDataFrame(rows, S.VERDICT)
    for least in (1, 3, 5, 7):
        want = streaks(verdicts.collect(), least)
        got = rejections.rejection_streaks(verdicts, least).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_events_no_rows(spark):
    verdicts = spark.createDataFrame([], S.VERDICT)
    assert rejections.rejection_streaks(verdicts).count() == 0
    closures, rules = spark.createDataFrame([], S.CLOSURE_CHANGE), spark.createDataFrame([], S.RULE_CHANGE)
    assert rejections.explain_rejections(verdicts, closures, rules).count() == 0


def explained(verdict, closures, rules, similar_codes):
    org, value, ts = verdict["organization"], verdict["value"], verdict["ts"]
    if verdict["status"] == "unconfigured":
        if org in closures:
            return "configured_later", None, min(closures[org])
        return ("similar_code", similar_codes[org], None) if org in similar_codes else ("unknown_organization", None, None)
    if verdict["status"] == "no_rules":
        return ("rules_later", None, min(t for t, _ in rules[org])) if org in rules else ("rules_never", None, None)
    similar = [rule for rule in verdict["parameters"] if loose_form_text(rule) == loose_form_text(value)]
    if similar:
        return "similar_value", similar[0], None
    held = [t for t, words in rules[org] if value in words]
    if any(t <= ts for t in held):
        return "rule_replaced", None, max(t for t in held if t <= ts)
    return ("rule_added_later", None, min(held)) if held else ("never_a_rule", None, None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_causes_of_recorded_rejections(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feeds = recorded_feeds(Tables(spark, data_dir))
    closures, rules = defaultdict(list), defaultdict(list)
    for r in feeds.closures.collect():
        closures[r.organization].append(r.ts)
    for r in feeds.rules.collect():
        rules[r.organization].append((r.ts, r.rules))
    codes = {r.organization: r.candidate for r in batch.near_miss_organizations(spark, data_dir).collect()}
    want = {
        r.seq: (r.organization, r.value, r.status, *explained(r, closures, rules, codes))
        for r in batch.validate_replay(spark, data_dir).collect() if not r.valid
    }
    got = rejections.causes_of_recorded_rejections(spark, data_dir).collect()
    assert len(got) == len(want) and {r.seq: tuple(r[1:]) for r in got} == want
    if folder == "small_dir":
        assert len({cause[3] for cause in want.values()}) >= 6
