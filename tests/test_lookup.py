"""The bucketed point-in-time lookup and ordered helpers against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.operators.lookup import attach_as_of
from rulegate.operators.ordered import number_bucket, prefix_max_before, rank_and_next, time_bucket
from rulegate.plans import batch

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _random_feeds(seed: int):
    rnd = random.Random(seed)
    orgs = ["0101", "101", "", " 0101", "x"]
    # Whole seconds on a coarse grid so equal timestamps across feeds are common.
    def ts():
        return T0 + dt.timedelta(seconds=rnd.randrange(0, 3600, 30))

    closures = [(rnd.choice(orgs), rnd.choice([dt.date(2026, 10, 1), None]), ts(), i) for i in range(40)]
    rules = [(rnd.choice(orgs), rnd.sample(["cc", "dd", "CC"], rnd.randrange(0, 3)), ts(), 100 + i) for i in range(40)]
    events = [(rnd.choice(orgs), rnd.choice(["cc", "dd"]), ts(), 1000 + i) for i in range(300)]
    return closures, rules, events


def _brute(closures, rules, events):
    out = {}
    for org, _, ets, eseq in events:
        c = [x for x in closures if x[0] == org and x[2] <= ets]
        r = [x for x in rules if x[0] == org and x[2] <= ets]
        cl = max(c, key=lambda x: (x[2], x[3])) if c else None
        rl = max(r, key=lambda x: (x[2], x[3])) if r else None
        out[eseq] = (cl[3] if cl else None, rl[3] if rl else None)
    return out


@pytest.mark.parametrize("seed,bucket_seconds", [(1, 60), (2, 300), (3, 7200), (4, 30)])
def test_as_of_matches_brute_force(spark, seed, bucket_seconds):
    closures, rules, events = _random_feeds(seed)
    got = attach_as_of(
        spark.createDataFrame(events, S.EVENT),
        spark.createDataFrame(closures, S.CLOSURE_CHANGE),
        spark.createDataFrame(rules, S.RULE_CHANGE),
        bucket_seconds,
    ).collect()
    assert len(got) == len(events)
    as_found = {r["seq"]: (r["closure"]["seq"] if r["closure"] else None, r["rule_set"]["seq"] if r["rule_set"] else None) for r in got}
    assert as_found == _brute(closures, rules, events)


def test_prefix_max_and_rank_match_plain_windows(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["p", "q"]), off, T0 + dt.timedelta(seconds=rnd.randrange(0, 5000))) for off in rnd.sample(range(2000), 600)]
    df = spark.createDataFrame(rows, "k string, off long, ts timestamp")
    got = prefix_max_before(df, ["k"], "off", "ts", "prior", number_bucket("off", 37))
    w = Window.partitionBy("k").orderBy("off")
    want = df.withColumn("prior", F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(got.collect()) == sorted(want.collect())

    ranked = rank_and_next(df, ["k"], ["ts", "off"], "off", time_bucket("ts", 300), "rank_no", "nxt")
    want2 = df.withColumn("rank_no", F.row_number().over(Window.partitionBy("k").orderBy("ts", "off"))).withColumn(
        "nxt", F.lead("off").over(Window.partitionBy("k").orderBy("ts", "off"))
    )
    assert sorted(ranked.select("k", "off", "ts", "rank_no", "nxt").collect()) == sorted(want2.collect())


@pytest.mark.parametrize("query", ["validate_snapshot", "validate_snapshot_typed", "validate_snapshot_defaults"])
def test_snapshot_lookup_does_not_sort_the_events_of_an_organization(spark, small_dir, capsys, query):
    getattr(batch, query)(spark, small_dir).explain()
    assert "ShuffledHashJoin [organization" in capsys.readouterr().out
