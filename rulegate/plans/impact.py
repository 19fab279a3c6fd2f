"""What configuration did to events: late arrivals, changed rule lists and outages.

All three rest on the point-in-time lookup, which spreads a busy organization over
hours, and count events before they are joined with anything per organization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.operators import records as R
from rulegate.operators.lookup import attach_as_of
from rulegate.plans.diagnostics import arrivals
from rulegate.plans.validation import Feeds, recorded_feeds, status_under, typed_feeds
from rulegate.session import written
from rulegate.sources.tables import Tables


def late_verdicts(event_records: DataFrame, closures: DataFrame, rules: DataFrame) -> DataFrame:
    """Events judged differently at arrival than at their own time.

    An event arrives at the largest timestamp of its partition up to its own offset.
    Only events that arrive after their own time are judged, once at each of the times.
    """
    late = arrivals(event_records).where(F.col("arrival_ts") > F.col("timestamp"))
    events = written(R.events_from_classified(late, keep=["arrival_ts"]), "late")
    own = attach_as_of(events, closures, rules).select(
        "seq", "organization", "value", F.col("ts").alias("event_ts"), F.col("arrival_ts").alias("ts"),
        status_under("closure", "rule_set").alias("replay_status"),
    )
    both = attach_as_of(own, closures, rules).withColumn("arrival_status", status_under("closure", "rule_set"))
    return both.where("replay_status != arrival_status").select(
        "seq", "organization", "value", F.col("event_ts").alias("ts"), F.col("ts").alias("arrival_ts"),
        "replay_status", "arrival_status",
    )


def _holds(rules: str) -> Column:
    return F.coalesce(F.array_contains(F.col(rules), F.col("value")), F.lit(False))


def change_impact(feeds: Feeds) -> DataFrame:
    """Per change of a rule list, the events judged by it and how its predecessor would have judged them.

    ``gained`` events have a value that only the new list holds, ``lost`` ones a value
    that only the previous list holds. Events of unconfigured organizations don't count.
    """
    order = Window.partitionBy("organization").orderBy("ts", "seq")
    changes = feeds.rules.dropDuplicates(["seq"]).withColumn("previous", F.lag("rules").over(order))
    seen = attach_as_of(feeds.events, feeds.closures, feeds.rules)
    values = (
        seen.where(status_under("closure", "rule_set") != F.lit(S.STATUS_UNCONFIGURED))
        .where("rule_set is not null")
        .groupBy(F.col("rule_set.seq").alias("seq"), "value")
        .agg(F.count("*").alias("n"))
    )
    counted = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = (
        values.join(changes, "seq")
        .groupBy("seq")
        .agg(
            F.sum("n").alias("events"),
            counted(_holds("rules")).alias("accepted"),
            counted(_holds("rules") & ~_holds("previous")).alias("gained"),
            counted(~_holds("rules") & _holds("previous")).alias("lost"),
        )
    )
    return changes.select("seq", "organization", "ts").join(counts, "seq", "left").na.fill(0, counts.columns[1:])


def outages(feeds: Feeds) -> DataFrame:
    """Periods in which an organization that had worked turned every event away.

    An organization is open while it has a closure date and a non-empty rule list.
    Changes of one instant take effect together. The turns between open and shut form a
    feed of their own, in which every event looks up the last turn before it.
    """
    closures = feeds.closures.select(
        "organization", "ts", F.struct("ts", "seq", "closure_date").alias("closure"), F.lit(None).alias("rule_set")
    )
    rules = feeds.rules.select(
        "organization", "ts", F.lit(None).alias("closure"), F.struct("ts", "seq", "rules").alias("rule_set")
    )
    instants = closures.union(rules).groupBy("organization", "ts").agg(
        F.max("closure").alias("closure"), F.max("rule_set").alias("rule_set")
    )
    order = Window.partitionBy("organization").orderBy("ts")
    dated = F.max("closure").over(order)["closure_date"].isNotNull()
    ruled = F.coalesce(F.size(F.max("rule_set").over(order)["rules"]) > 0, F.lit(False))
    states = instants.select("organization", "ts", dated.alias("dated"), (dated & ruled).alias("open"))
    turns = (
        states.withColumn("before", F.lag("open", 1, False).over(order))
        .where("open != before")
        .withColumn("ended_at", F.lead("ts").over(order))
    )
    feed = turns.select("organization", F.lit(None).cast("date").alias("closure_date"), "ts", F.lit(0).cast("long").alias("seq"))
    rejected = (
        attach_as_of(feeds.events, feed, None)
        .groupBy("organization", F.col("closure.ts").alias("ts"))
        .agg(F.count("*").alias("n"))
    )
    return turns.where("not open").join(rejected, ["organization", "ts"], "left").select(
        "organization", F.col("ts").alias("started_at"), "ended_at",
        F.when(F.col("dated"), S.STATUS_NO_RULES).otherwise(S.STATUS_UNCONFIGURED).alias("cause"),
        F.coalesce("n", F.lit(0)).alias("rejected_events"),
    )


def late_event_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded events whose late arrival changes their verdict."""
    tables = Tables(spark, data_dir)
    feeds = recorded_feeds(tables)
    return late_verdicts(tables.event_records(), feeds.closures, feeds.rules)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that each change of the typed rule lists newly accepted and newly rejected."""
    return change_impact(typed_feeds(Tables(spark, data_dir)))


def configuration_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages by the typed changelogs, with their cause and the events they rejected."""
    return outages(typed_feeds(Tables(spark, data_dir)))
