"""Batch jobs over one folder of tables: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They only wire
tables to the plans; all logic lives in ``rulegate.operators`` and the other
``rulegate.plans`` modules.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.operators import config as C
from rulegate.operators import records as R
from rulegate.operators import verdicts as V
from rulegate.operators.lookup import attach_as_of, latest_config
from rulegate.plans import diagnostics as D
from rulegate.plans import reports as P
from rulegate.plans import validation as VAL
from rulegate.session import written
from rulegate.sources.tables import Tables

# Instants of the point-in-time configuration reports.
AS_OF_INSTANT = datetime(2026, 10, 4, 12, 0, 0, tzinfo=timezone.utc)
CHANGES_FROM = datetime(2026, 10, 2, 0, 0, 0, tzinfo=timezone.utc)
CHANGES_TO = datetime(2026, 10, 6, 0, 0, 0, tzinfo=timezone.utc)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- raw feeds -------------------------------------------------------------


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All broker records of the three feeds, copies included, schema as declared."""
    return _t(spark, data_dir).raw_records()


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker record identity (topic, partition, offset)."""
    return R.dedupe_records(_t(spark, data_dir).raw_records())


def screen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record with its decoded text and disposition."""
    return R.screen_records(_t(spark, data_dir).raw_records())


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tombstones and malformed records, with reason and raw bytes."""
    return R.quarantine_records(_t(spark, data_dir).raw_records())


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from the event feed."""
    return R.ingest_events(_t(spark, data_dir).event_records())


def ingest_closure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure updates from the closure feed."""
    return R.ingest_closure_dates(_t(spark, data_dir).closure_records())


def ingest_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-rule updates from the rule feed."""
    return R.ingest_parameters(_t(spark, data_dir).parameter_records())


def seed_closure_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure updates with default closure dates ordered first."""
    t = _t(spark, data_dir)
    return C.seed_closure_defaults(R.ingest_closure_dates(t.closure_records()), t.default_config())


def seed_parameter_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule updates with default rule lists ordered first."""
    t = _t(spark, data_dir)
    return C.seed_parameter_defaults(R.ingest_parameters(t.parameter_records()), t.default_config())


# --- validation --------------------------------------------------------------


def validate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts under the configuration in force at each event's time."""
    return VAL.validate_replay(VAL.recorded_feeds(_t(spark, data_dir)))


def validate_replay_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay verdicts starting from the default configuration."""
    return VAL.validate_replay(VAL.recorded_feeds(_t(spark, data_dir), defaults=True))


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts under each organization's final configuration."""
    return VAL.validate_snapshot(VAL.recorded_feeds(_t(spark, data_dir)))


def validate_snapshot_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot verdicts where defaults stand in for missing live updates."""
    return VAL.validate_snapshot(VAL.recorded_feeds(_t(spark, data_dir), defaults=True))


def validate_replay_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay verdicts against the typed changelogs (revocations, whole lists)."""
    return VAL.validate_replay(VAL.typed_feeds(_t(spark, data_dir)))


def validate_snapshot_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot verdicts against the current typed configuration."""
    return VAL.validate_snapshot(VAL.typed_feeds(_t(spark, data_dir)))


def reprocess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejections re-judged against the final configuration."""
    return VAL.reprocess_failures(VAL.recorded_feeds(_t(spark, data_dir)))


def replay_snapshot_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose verdict depends on when they are judged."""
    return VAL.replay_snapshot_differences(VAL.recorded_feeds(_t(spark, data_dir)))


def config_as_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the configuration in force at its time."""
    return VAL.config_as_of_events(VAL.recorded_feeds(_t(spark, data_dir)))


# --- validation stages and routing -----------------------------------------------


def closure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event, marked when no closure date is in force for its organization."""
    feeds = VAL.recorded_feeds(_t(spark, data_dir))
    return V.closure_gate(attach_as_of(feeds.events, feeds.closures, None))


def attach_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated events with the rule list in force at their time."""
    feeds = VAL.recorded_feeds(_t(spark, data_dir))
    looked_up = attach_as_of(feeds.events, feeds.closures, feeds.rules)
    gated = looked_up.withColumn("error", V.gate_error())
    return V.attach_rules(gated)


def divert_unconfigured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of unconfigured organizations, taken out of validation."""
    return V.divert_unconfigured(closure_gate(spark, data_dir))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured events with rules: does the value match one of them?"""
    return V.validate_rules(attach_rules(spark, data_dir))


def reject_missing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured events without rules, rejected with the missing-rules message."""
    return V.reject_missing_rules(attach_rules(spark, data_dir))


def route_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted replay verdicts."""
    return V.route_success(validate_replay(spark, data_dir))


def route_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected replay verdicts, unconfigured included (the dead-letter output)."""
    return V.route_failure(validate_replay(spark, data_dir))


def route_failure_without_unconfigured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected replay verdicts without the unconfigured ones."""
    return V.route_failure(validate_replay(spark, data_dir), drop_unconfigured=True)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay verdicts as outbound JSON messages keyed by organization."""
    return V.export_results(validate_replay(spark, data_dir))


# --- reports ---------------------------------------------------------------------


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay verdicts per status."""
    return P.status_counts(validate_replay(spark, data_dir))


def org_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay verdicts per organization, day and status."""
    return P.org_day_status(validate_replay(spark, data_dir))


def failure_rate_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected events per organization under replay."""
    return P.failure_rate_by_org(validate_replay(spark, data_dir))


def top_mismatch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent mismatching values per organization."""
    return P.top_mismatch_values(validate_replay(spark, data_dir))


def unconfigured_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations rejected as not configured, and whether they were ever configured."""
    t = _t(spark, data_dir)
    return P.unconfigured_organizations(
        VAL.validate_replay(VAL.recorded_feeds(t)), R.ingest_closure_dates(t.closure_records())
    )


def idle_configured_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations with configuration but no events."""
    feeds = VAL.recorded_feeds(_t(spark, data_dir))
    return P.idle_configured_organizations(feeds.events, feeds.closures, feeds.rules)


def near_miss_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches that equal a rule up to case, width and outer white space."""
    mismatches = validate_replay(spark, data_dir).where(F.col("status") == F.lit(S.STATUS_MISMATCH))
    # The report reads the mismatches several times; the replay runs once for all of them.
    return P.near_miss_mismatches(written(mismatches, "mismatches"))


def near_miss_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconfigured codes that equal a configured code up to white space and leading zeros."""
    t = _t(spark, data_dir)
    return P.near_miss_organizations(
        VAL.validate_replay(VAL.recorded_feeds(t)), R.ingest_closure_dates(t.closure_records())
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events per rule of each current typed rule list."""
    t = _t(spark, data_dir)
    return P.rule_usage(VAL.validate_replay(VAL.typed_feeds(t)), t.rule_changes())


def revoked_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations currently revoked, with events after the revocation."""
    t = _t(spark, data_dir)
    return P.revoked_organizations(t.closure_changes(), R.ingest_events(t.event_records()))


def hot_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest organizations and their share of events."""
    return P.hot_organizations(R.ingest_events(_t(spark, data_dir).event_records()))


def busy_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations holding at least 1% of the events: the ones a streaming job spreads over salts."""
    return P.busy_organizations(R.ingest_events(_t(spark, data_dir).event_records()))


def config_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration updates per organization and day."""
    t = _t(spark, data_dir)
    return P.config_churn(R.ingest_closure_dates(t.closure_records()), R.ingest_parameters(t.parameter_records()))


def events_after_closure_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events sent after the typed closure date in force at their time, per organization and date."""
    feeds = VAL.typed_feeds(_t(spark, data_dir))
    with_closure = attach_as_of(feeds.events, feeds.closures, None).select(
        "organization", "ts", F.col("closure.closure_date").alias("closure_date")
    )
    return P.events_after_closure_date(with_closure)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each organization's events and values its current rule list covers."""
    feeds = VAL.recorded_feeds(_t(spark, data_dir))
    return P.rule_coverage_of_events(feeds.events, feeds.closures, feeds.rules)


def onboarding_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from an organization's first event to its first closure update, and events sent before it."""
    t = _t(spark, data_dir)
    return P.onboarding_lag(R.ingest_events(t.event_records()), R.ingest_closure_dates(t.closure_records()))


def default_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per default row: first live updates and how many verdicts the defaults changed.

    A default holds until the first live update of its kind, so one lookup of the live
    configuration gives both verdicts of an event.
    """
    t = _t(spark, data_dir)
    rows = t.default_config()
    defaults = rows.select("organization")
    live = VAL.recorded_feeds(t)
    entries = latest_config(C.default_closure_updates(rows), C.default_rule_updates(rows)).toDF(
        "organization", "default_closure", "default_rule_set"
    )
    both = (
        attach_as_of(live.events.join(defaults, "organization", "left_semi"), live.closures, live.rules)
        .join(entries, "organization")
        .withColumn("seeded_closure", F.coalesce("closure", "default_closure"))
        .withColumn("seeded_rule_set", F.coalesce("rule_set", "default_rule_set"))
    )
    changed = (
        both.where(
            VAL.status_under("closure", "rule_set") != VAL.status_under("seeded_closure", "seeded_rule_set")
        )
        .groupBy("organization")
        .agg(F.count(F.lit(1)).alias("events_changed"))
    )
    first_closure = live.closures.groupBy("organization").agg(F.min("ts").alias("first_live_closure_ts"))
    first_rules = live.rules.groupBy("organization").agg(F.min("ts").alias("first_live_rules_ts"))
    return (
        defaults.join(first_closure, "organization", "left")
        .join(first_rules, "organization", "left")
        .join(changed, "organization", "left")
        .select(
            "organization",
            "first_live_closure_ts",
            "first_live_rules_ts",
            F.coalesce(F.col("events_changed"), F.lit(0).cast("long")).alias("events_changed"),
        )
    )


# --- typed configuration -------------------------------------------------------


def latest_closure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current closure state per organization from the typed changelog."""
    return C.latest_closure_dates(_t(spark, data_dir).closure_changes())


def latest_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rule list per organization from the typed changelog."""
    return C.latest_parameters(_t(spark, data_dir).rule_changes())


def typed_current_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current closure state and rule list per organization in one row."""
    t = _t(spark, data_dir)
    return C.typed_current_config(t.closure_changes(), t.rule_changes())


def config_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration in force at a fixed instant."""
    t = _t(spark, data_dir)
    return C.config_as_of(t.closure_changes(), t.rule_changes(), AS_OF_INSTANT)


def closure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of closure changes."""
    return C.closure_history(_t(spark, data_dir).closure_changes())


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of rule changes."""
    return C.rule_history(_t(spark, data_dir).rule_changes())


def config_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations whose configuration changed between two instants."""
    t = _t(spark, data_dir)
    return C.config_changes_between(t.closure_changes(), t.rule_changes(), CHANGES_FROM, CHANGES_TO)


def stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrive after a newer change of the same organization."""
    t = _t(spark, data_dir)
    return C.stale_updates(t.closure_changes(), t.rule_changes())


# --- raw-feed diagnostics ---------------------------------------------------------


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, records, copies and tombstones per topic partition."""
    return D.partition_load(_t(spark, data_dir).raw_records())


def quarantine_rate_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tombstones and malformed payloads per topic, partition and hour."""
    return D.quarantine_rate_by_partition(_t(spark, data_dir).raw_records())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return D.offset_gaps(_t(spark, data_dir).raw_records())


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records more than ten minutes behind an earlier record of their partition."""
    return D.late_events(_t(spark, data_dir).event_records())


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lateness quantiles per feed."""
    return D.approx_lateness_quantiles(_t(spark, data_dir).raw_records())


def approx_distinct_values_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per organization."""
    return D.approx_distinct_values_by_org(R.ingest_events(_t(spark, data_dir).event_records()))
