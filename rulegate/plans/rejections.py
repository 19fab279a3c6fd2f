"""Why events are rejected, and how long rejections last.

Both reports start from judged events. Whatever is known about an organization or a
value is worked out once for it and then joined, and runs of events are first formed
within short periods, so a busy organization is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.operators.lookup import DEFAULT_BUCKET_SECONDS, FIRST_BUCKET, attach_as_of
from rulegate.operators.ordered import time_bucket
from rulegate.plans import reports as P
from rulegate.plans.validation import recorded_feeds, validate_replay
from rulegate.session import written
from rulegate.sources.tables import Tables

MIN_STREAK_EVENTS = 10

_REJECTED = {"unconfigured": S.STATUS_UNCONFIGURED, "no_rules": S.STATUS_NO_RULES, "mismatches": S.STATUS_MISMATCH}


def rejection_streaks(
    verdicts: DataFrame, min_events: int = MIN_STREAK_EVENTS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Runs of at least ``min_events`` rejected events in a row of one organization, by (ts, seq).

    A run is known by the number of accepted events before it: counted by a window within
    each period, and carried over from the organization's earlier periods. So a run may
    last for any number of periods, and its parts are summed before they meet.
    """
    bucket = F.coalesce(time_bucket("ts", bucket_seconds), F.lit(FIRST_BUCKET))
    inside = Window.partitionBy("organization", "bucket").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    accepted = F.col("status") == F.lit(S.STATUS_VALID)
    judged = verdicts.select("organization", "ts", "seq", "status", bucket.alias("bucket"))
    parts = (
        judged.withColumn("accepted_before", F.coalesce(F.count_if(accepted).over(inside), F.lit(0)))
        .groupBy("organization", "bucket", "accepted_before")
        .agg(
            F.count_if(accepted).alias("accepted"),
            *(F.count_if(F.col("status") == F.lit(status)).alias(name) for name, status in _REJECTED.items()),
            F.min(F.when(~accepted, F.struct("ts", "seq"))).alias("first"),
            F.max(F.when(~accepted, F.struct("ts", "seq"))).alias("last"),
        )
    )
    periods = parts.groupBy("organization", "bucket").agg(F.sum("accepted").alias("accepted"))
    organization = Window.partitionBy("organization")
    earlier = organization.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(
        "organization", "bucket",
        F.coalesce(F.sum("accepted").over(earlier), F.lit(0)).alias("carried"),
        F.sum("accepted").over(organization).alias("all_accepted"),
    )
    runs = (
        parts.where(F.col("first").isNotNull())
        .join(carried, ["organization", "bucket"])
        .groupBy("organization", (F.col("carried") + F.col("accepted_before")).alias("accepted_before"))
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in _REJECTED), F.first("all_accepted").alias("all_accepted"),
        )
    )
    events = F.col("unconfigured") + F.col("no_rules") + F.col("mismatches")
    return runs.where(events >= min_events).select(
        "organization", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
        F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"), events.alias("events"), *_REJECTED,
        (F.col("accepted_before") == F.col("all_accepted")).alias("ongoing"),
    )


def _last_held(rejected: DataFrame, held: DataFrame) -> DataFrame:
    """Add ``held_ts``: when a rule update last named the event's value before the event."""
    pair = F.struct("organization", "value")
    updates = held.select(
        pair.alias("organization"), F.lit(None).cast("date").alias("closure_date"), "ts", F.lit(0).cast("long").alias("seq")
    )
    events = rejected.withColumn("code", F.col("organization")).withColumn("organization", pair)
    found = attach_as_of(events, updates, None).withColumn("organization", F.col("code"))
    return found.withColumn("held_ts", F.col("closure.ts")).drop("code", "closure", "rule_set")


def explain_rejections(verdicts: DataFrame, closures: DataFrame, rules: DataFrame) -> DataFrame:
    """One cause for every rejected event, with a hint or the time of the update behind it.

    * not configured: ``configured_later``, ``similar_code`` (hint: the configured code
      that differs in white space or leading zeros) or ``unknown_organization``;
    * no rules: ``rules_later`` or ``rules_never``;
    * mismatch: ``similar_value`` (hint: the rule that differs in form, case or outer white
      space), ``rule_replaced``, ``rule_added_later`` or ``never_a_rule``.
    """
    rejected = verdicts.where(~F.col("valid")).select("seq", "organization", "value", "ts", "status", "parameters")
    first_update = lambda updates, name: updates.groupBy("organization").agg(F.min("ts").alias(name))
    similar_codes = P.near_miss_organizations(rejected, closures).select("organization", "candidate")
    organizations = (
        first_update(closures, "closure_ts")
        .join(first_update(rules, "rules_ts"), "organization", "full")
        .join(similar_codes, "organization", "full")
    )
    held = rules.select("organization", F.explode("rules").alias("value"), "ts")
    first_held = held.groupBy("organization", "value").agg(F.min("ts").alias("first_held_ts"))
    known = (
        _last_held(rejected, held)
        .join(first_held, ["organization", "value"], "left")
        .join(organizations, "organization", "left")
        .join(P.similar_rules(rejected), ["value", "parameters"], "left")
    )
    # In the order in which they apply: status, condition, cause, hint, time of the update.
    causes = [
        (S.STATUS_UNCONFIGURED, "closure_ts", "configured_later", None, "closure_ts"),
        (S.STATUS_UNCONFIGURED, "candidate", "similar_code", "candidate", None),
        (S.STATUS_UNCONFIGURED, None, "unknown_organization", None, None),
        (S.STATUS_NO_RULES, "rules_ts", "rules_later", None, "rules_ts"),
        (S.STATUS_NO_RULES, None, "rules_never", None, None),
        (S.STATUS_MISMATCH, "matched_rule", "similar_value", "matched_rule", None),
        (S.STATUS_MISMATCH, "held_ts", "rule_replaced", None, "held_ts"),
        (S.STATUS_MISMATCH, "first_held_ts", "rule_added_later", None, "first_held_ts"),
        (S.STATUS_MISMATCH, None, "never_a_rule", None, None),
    ]
    found = []
    for status, condition, cause, hint, update in causes:
        applies = F.col("status") == F.lit(status)
        if condition:
            applies = applies & F.col(condition).isNotNull()
        found.append(F.when(applies, F.struct(
            F.lit(cause).alias("cause"),
            (F.col(hint) if hint else F.lit(None).cast("string")).alias("hint"),
            (F.col(update) if update else F.lit(None).cast("timestamp")).alias("update_ts"),
        )))
    return known.withColumn("found", F.coalesce(*found)).select("seq", "organization", "value", "status", "found.*")


def streaks_of_recorded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long runs of rejected events in the replay of a folder."""
    return rejection_streaks(validate_replay(recorded_feeds(Tables(spark, data_dir))))


def causes_of_recorded_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cause for every event that the replay of a folder rejects."""
    feeds = recorded_feeds(Tables(spark, data_dir))
    verdicts = validate_replay(feeds)
    # Several parts of the report read the rejected events; the replay runs once for all of them.
    rejected = written(verdicts.where(~F.col("valid")), "rejected")
    return explain_rejections(rejected, feeds.closures, feeds.rules)
