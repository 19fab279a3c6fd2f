"""Reports over verdicts and configuration: the figures a data team watches.

Every report is an aggregate with a map-side partial step; rankings keep the
top entries per key with a window over already-aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.functions.payload import utc_date
from rulegate.functions.text import code_core, loose_form
from rulegate.functions.verdict import verdict_status
from rulegate.operators.config import latest_closure_dates, latest_parameters
from rulegate.operators.lookup import attach_as_of, attach_latest, configured


def status_counts(verdicts: DataFrame) -> DataFrame:
    """Exactly one row per status with its number of verdicts (0 when none)."""
    sums = verdicts.agg(
        *[F.sum((F.col("status") == F.lit(s)).cast("long")).alias(s) for s in S.STATUSES]
    )
    pairs = ", ".join(f"'{s}', coalesce(`{s}`, 0L)" for s in S.STATUSES)
    return sums.selectExpr(f"stack({len(S.STATUSES)}, {pairs}) as (status, events)")


def org_day_status(verdicts: DataFrame) -> DataFrame:
    """Verdict counts per organization, UTC day and status."""
    return verdicts.groupBy("organization", utc_date("ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("events")
    )


def failure_rate_by_org(verdicts: DataFrame) -> DataFrame:
    """Share of each organization's events that were rejected."""
    return (
        verdicts.groupBy("organization")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum((~F.col("valid")).cast("long")).alias("failures"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("events"))
    )


def top_mismatch_values(verdicts: DataFrame, top: int = 5) -> DataFrame:
    """Per organization, the values most often rejected as mismatches."""
    counts = (
        verdicts.where(F.col("status") == F.lit(S.STATUS_MISMATCH))
        .groupBy("organization", "value")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("organization").orderBy(F.col("events").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= top)
        .select("organization", "rank_no", "value", "events")
    )


def unconfigured_organizations(verdicts: DataFrame, closures: DataFrame) -> DataFrame:
    """Organizations with not-configured rejections, and whether any closure update ever named them."""
    rejected = (
        verdicts.where(F.col("status") == F.lit(S.STATUS_UNCONFIGURED))
        .groupBy("organization")
        .agg(
            F.count(F.lit(1)).alias("unconfigured_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    known = closures.select("organization").distinct().withColumn("_known", F.lit(True))
    return rejected.join(known, "organization", "left").select(
        "organization",
        "unconfigured_events",
        "first_ts",
        "last_ts",
        F.coalesce(F.col("_known"), F.lit(False)).alias("ever_configured"),
    )


def idle_configured_organizations(events: DataFrame, closures: DataFrame, rules: DataFrame) -> DataFrame:
    """Organizations that receive configuration but send no events."""
    updates = (
        closures.select("organization", F.lit(1).alias("c"), F.lit(0).alias("r"))
        .unionByName(rules.select("organization", F.lit(0).alias("c"), F.lit(1).alias("r")))
        .groupBy("organization")
        .agg(F.sum("c").cast("long").alias("closure_updates"), F.sum("r").cast("long").alias("rule_updates"))
    )
    senders = events.select("organization").distinct()
    return updates.join(senders, "organization", "left_anti")


def similar_rules(verdicts: DataFrame) -> DataFrame:
    """(value, parameters, matched_rule) for the mismatched pairs of a value and a rule list in which
    a rule equals the value up to compatibility form, case and outer white space (the first such rule).

    Each distinct pair is looked at once, and the normal form is computed once per
    distinct string, so the work scales with the vocabulary, not with the number of events.
    """
    pairs = verdicts.where(F.col("status") == F.lit(S.STATUS_MISMATCH)).select("value", "parameters").distinct()
    rules = pairs.select("value", "parameters", F.posexplode("parameters").alias("pos", "rule"))
    words = (
        rules.select(F.col("value").alias("text"))
        .unionByName(rules.select(F.col("rule").alias("text")))
        .distinct()
        .withColumn("form", loose_form("text"))
    )
    vform = words.select(F.col("text").alias("value"), F.col("form").alias("vform"))
    rform = words.select(F.col("text").alias("rule"), F.col("form").alias("rform"))
    return (
        rules.join(vform, "value")
        .join(rform, "rule")
        .where(F.col("vform") == F.col("rform"))
        .groupBy("value", "parameters")
        .agg(F.min_by("rule", "pos").alias("matched_rule"))
    )


def near_miss_mismatches(verdicts: DataFrame) -> DataFrame:
    """Mismatches whose value equals a rule up to compatibility form, case and outer white space."""
    mismatches = verdicts.where(F.col("status") == F.lit(S.STATUS_MISMATCH))
    return mismatches.join(similar_rules(verdicts), ["value", "parameters"]).select(
        "seq", "organization", "value", "matched_rule"
    )


def near_miss_organizations(verdicts: DataFrame, closures: DataFrame) -> DataFrame:
    """Unconfigured codes that equal a configured code up to white space and leading zeros."""
    unconf = (
        verdicts.where(F.col("status") == F.lit(S.STATUS_UNCONFIGURED))
        .groupBy("organization")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("core", code_core("organization"))
    )
    known = closures.select(F.col("organization").alias("candidate")).distinct().withColumn(
        "core", code_core("candidate")
    )
    return (
        unconf.join(known, "core")
        .where(F.col("candidate") != F.col("organization"))
        .groupBy("organization")
        .agg(F.min("candidate").alias("candidate"), F.first("events").alias("events"))
        .select("organization", "candidate", "events")
    )


def rule_usage(verdicts: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Accepted events per rule of each organization's current rule list (0 when unused)."""
    current = (
        latest_parameters(rule_changes)
        .select("organization", F.explode("rules").alias("rule"))
        .distinct()
    )
    accepted = (
        verdicts.where(F.col("status") == F.lit(S.STATUS_VALID))
        .groupBy("organization", F.col("value").alias("rule"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return current.join(accepted, ["organization", "rule"], "left").select(
        "organization", "rule", F.coalesce(F.col("events"), F.lit(0).cast("long")).alias("events")
    )


def revoked_organizations(closure_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Organizations whose current closure state is revoked, with events since the revocation.

    Events look the revocation up by organization and hour, so a busy organization is
    spread over many tasks.
    """
    final = latest_closure_dates(closure_changes).where(F.col("closure_date").isNull())
    revoked = final.select("organization", F.col("ts").alias("revoked_at"))
    updates = final.select("organization", "closure_date", "ts", F.lit(0).cast("long").alias("seq"))
    after = (
        attach_as_of(events, updates, None)
        .where(F.col("closure").isNotNull())
        .groupBy("organization")
        .agg(F.count(F.lit(1)).alias("events_after"))
    )
    return revoked.join(after, "organization", "left").select(
        "organization", "revoked_at", F.coalesce(F.col("events_after"), F.lit(0).cast("long")).alias("events_after")
    )


def _leaders_with_total(events: DataFrame, top: int) -> DataFrame:
    """The ``top`` organizations by events (ties by code), each with the total
    number of events in ``_total``.

    The per-organization counts are computed once; the ranking keeps the top
    rows per task before merging, and the total is summed from the counts.
    The window that attaches the total runs over at most top + 1 rows.
    """
    counts = events.groupBy("organization").agg(F.count(F.lit(1)).alias("events"))
    leaders = counts.orderBy(F.col("events").desc(), F.col("organization").asc()).limit(top)
    total = counts.agg(F.sum("events").alias("events")).select(
        F.lit(None).cast("string").alias("organization"), "events"
    )
    everyone = Window.partitionBy()
    return (
        leaders.unionByName(total)
        .withColumn("_total", F.max(F.when(F.col("organization").isNull(), F.col("events"))).over(everyone))
        .where(F.col("organization").isNotNull())
    )


def hot_organizations(events: DataFrame, top: int = 10) -> DataFrame:
    """The organizations with the most events and their share of all events."""
    ranked = Window.orderBy(F.col("events").desc(), F.col("organization").asc())
    return _leaders_with_total(events, top).select(
        F.row_number().over(ranked).cast("int").alias("rank_no"),
        "organization",
        "events",
        (F.col("events") / F.col("_total")).alias("share"),
    )


def busy_organizations(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Organizations holding at least ``min_share`` of all events, with their counts.

    At most ``1 / min_share`` organizations can each hold that share, and they
    rank above every other organization, so the busiest ``ceil(1 / min_share)``
    contain all of them: the exact answer comes from a bounded top-k, small
    enough to hand to the driver (for example as the set of organizations a
    streaming job spreads over several state groups).
    """
    top = math.ceil(1 / min_share)
    return (
        _leaders_with_total(events, top)
        .where(F.col("events") >= F.lit(min_share) * F.col("_total"))
        .select("organization", "events", (F.col("events") / F.col("_total")).alias("share"))
    )


def config_churn(closures: DataFrame, rules: DataFrame) -> DataFrame:
    """Configuration updates per organization and UTC day, with distinct rule words."""
    none = F.lit(None).cast("string")
    tagged = (
        closures.select("organization", "ts", F.lit(1).alias("c"), F.lit(0).alias("r"), none.alias("word"))
        .unionByName(rules.select("organization", "ts", F.lit(0).alias("c"), F.lit(1).alias("r"), none.alias("word")))
        .unionByName(
            rules.select(
                "organization", "ts", F.lit(0).alias("c"), F.lit(0).alias("r"), F.explode("rules").alias("word")
            )
        )
    )
    return tagged.groupBy("organization", utc_date("ts").alias("day")).agg(
        F.sum("c").cast("long").alias("closure_updates"),
        F.sum("r").cast("long").alias("rule_updates"),
        F.count_distinct("word").alias("distinct_rules"),
    )


def rule_coverage(verdicts: DataFrame) -> DataFrame:
    """Per organization with a rule list, how much of its traffic the list covers.

    Meant for verdicts under each organization's final configuration, so the
    figures describe the rule list in force now. Only events judged against a
    non-empty list (valid or mismatch) count.
    """
    judged = verdicts.where(F.col("status").isin(S.STATUS_VALID, S.STATUS_MISMATCH))
    valid = F.col("status") == F.lit(S.STATUS_VALID)
    per_value = judged.groupBy("organization", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max(valid.cast("int")).alias("covered")
    )
    return _coverage(per_value)


def rule_coverage_of_events(events: DataFrame, closures: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule_coverage`` of events under each organization's final configuration.

    Events are counted per (organization, value) before they meet the configuration, so a
    busy organization brings one row per distinct value to the join and to the last shuffle.
    """
    counted = events.groupBy("organization", "value").agg(F.count(F.lit(1)).alias("n"))
    judged = attach_latest(counted, closures, rules).withColumn(
        "status", verdict_status(configured(F.col("closure")), F.col("rule_set.rules"), F.col("value"))
    )
    judged = judged.where(F.col("status").isin(S.STATUS_VALID, S.STATUS_MISMATCH))
    return _coverage(judged.withColumn("covered", (F.col("status") == F.lit(S.STATUS_VALID)).cast("int")))


def _coverage(per_value: DataFrame) -> DataFrame:
    """Coverage per organization from its values (organization, n, covered)."""
    return (
        per_value.groupBy("organization")
        .agg(
            F.sum("n").cast("long").alias("events"),
            F.sum(F.col("n") * F.col("covered")).cast("long").alias("covered_events"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.sum("covered").cast("long").alias("covered_values"),
        )
        .withColumn("event_coverage", F.col("covered_events") / F.col("events"))
        .withColumn("value_coverage", F.col("covered_values") / F.col("distinct_values"))
    )


def onboarding_lag(events: DataFrame, closures: DataFrame) -> DataFrame:
    """Per organization that sends events: its first event, its first closure
    update, the delay between them, and the events sent before it.

    Events before the first closure update can only be rejected as not
    configured, so this sizes what late onboarding costs. An update orders
    before an event with the same time, so such an event is not counted.
    Organizations never configured have no first closure and count all their
    events. Events are counted by organization and hour before they meet the first
    closure; only those of the closure's own hour are compared one by one, by
    (organization, hour), so a busy organization is never joined event by event.
    """
    first_closure = closures.groupBy("organization").agg(F.min("ts").alias("first_closure_ts"))
    hour = lambda ts: F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
    first_closure = first_closure.withColumn("closure_hour", hour("first_closure_ts"))
    timed = events.select("organization", "ts", hour("ts").alias("hour"))
    hourly = timed.groupBy("organization", "hour").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))
    same_hour = (
        timed.join(first_closure.withColumnRenamed("closure_hour", "hour"), ["organization", "hour"])
        .where(F.col("ts") < F.col("first_closure_ts"))
        .groupBy("organization", "hour")
        .agg(F.count(F.lit(1)).alias("n_same_hour"))
    )
    before = (
        F.when(F.col("closure_hour").isNull() | (F.col("hour") < F.col("closure_hour")), F.col("n"))
        .when(F.col("hour") == F.col("closure_hour"), F.coalesce("n_same_hour", F.lit(0)))
        .otherwise(0)
    )
    return (
        hourly.join(same_hour, ["organization", "hour"], "left")
        .join(first_closure, "organization", "left")
        .groupBy("organization")
        .agg(
            F.min("first_ts").alias("first_event_ts"),
            F.max("first_closure_ts").alias("first_closure_ts"),
            F.sum("n").alias("events"),
            F.sum(before).alias("events_before_closure"),
        )
        .select(
            "organization",
            "first_event_ts",
            "first_closure_ts",
            (
                (F.unix_micros("first_closure_ts") - F.unix_micros("first_event_ts")) / F.lit(1_000_000)
            ).alias("lag_seconds"),
            "events",
            "events_before_closure",
        )
    )


def events_after_closure_date(events_with_closure: DataFrame) -> DataFrame:
    """Events sent on a UTC day later than the closure date in force at their time.

    Validation only asks whether a closure date is in force, never what it
    is, so an organization keeps being served after the date it closes; this
    audit lists, per organization and closure date, how many events came in
    after that date and when. Takes events with ``organization``, ``ts`` and
    the ``closure_date`` in force (the point-in-time lookup's output); one
    hash aggregate with a map-side partial step.
    """
    day = utc_date("ts")
    return (
        events_with_closure.where(F.col("closure_date").isNotNull() & (day > F.col("closure_date")))
        .groupBy("organization", "closure_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
