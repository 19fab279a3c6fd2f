"""Validation of recorded events, as bounded batch jobs.

* replay: each event is judged by the configuration in force at its own time;
* snapshot: each event is judged by its organization's final configuration;
* either one optionally starts from default configuration, and either one can
  read the typed changelogs (which can revoke and carry whole lists) instead
  of the raw configuration feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegate.functions.verdict import verdict_status
from rulegate.operators import records as R
from rulegate.operators.config import seed_closure_defaults, seed_parameter_defaults
from rulegate.operators.lookup import (
    DEFAULT_BUCKET_SECONDS,
    attach_as_of,
    attach_latest,
    configured,
)
from rulegate.operators.verdicts import judge
from rulegate.sources.tables import Tables


@dataclass
class Feeds:
    """Typed events and configuration updates ready for a lookup."""

    events: DataFrame
    closures: DataFrame
    rules: DataFrame


def recorded_feeds(tables: Tables, defaults: bool = False) -> Feeds:
    """Events and updates ingested from the three raw feeds (optionally seeded with defaults)."""
    events = R.ingest_events(tables.event_records())
    closures = R.ingest_closure_dates(tables.closure_records())
    rules = R.ingest_parameters(tables.parameter_records())
    if defaults:
        cfg = tables.default_config()
        closures = seed_closure_defaults(closures, cfg)
        rules = seed_parameter_defaults(rules, cfg)
    return Feeds(events, closures, rules)


def typed_feeds(tables: Tables) -> Feeds:
    """Events from the raw event feed, configuration from the typed changelogs.

    Copies of a change share its seq; the lookups take the latest by
    (ts, seq), so copies cannot change a result and need no separate pass.
    """
    return Feeds(
        R.ingest_events(tables.event_records()),
        tables.closure_changes().select("organization", "closure_date", "ts", "seq"),
        tables.rule_changes().select("organization", "rules", "ts", "seq"),
    )


def validate_replay(feeds: Feeds, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Verdict of every event under the configuration in force at its ts."""
    return judge(attach_as_of(feeds.events, feeds.closures, feeds.rules, bucket_seconds))


def validate_snapshot(feeds: Feeds) -> DataFrame:
    """Verdict of every event under its organization's final configuration."""
    return judge(attach_latest(feeds.events, feeds.closures, feeds.rules))


def status_under(closure_col: str, rules_col: str) -> Column:
    """Status of an event under the given closure and rule entry columns."""
    return verdict_status(configured(F.col(closure_col)), F.col(rules_col).getField("rules"), F.col("value"))


def replay_and_snapshot_status(feeds: Feeds, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each event with its replay status and its snapshot status, in one pass
    over the events (no self-join on seq)."""
    both = attach_latest(
        attach_as_of(feeds.events, feeds.closures, feeds.rules, bucket_seconds),
        feeds.closures,
        feeds.rules,
        closure_col="final_closure",
        rules_col="final_rule_set",
    )
    return both.select(
        "seq",
        "organization",
        "value",
        "ts",
        status_under("closure", "rule_set").alias("replay_status"),
        status_under("final_closure", "final_rule_set").alias("snapshot_status"),
    )


def replay_snapshot_differences(feeds: Feeds, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events whose replay verdict differs from their verdict under the final configuration."""
    return (
        replay_and_snapshot_status(feeds, bucket_seconds)
        .where(F.col("replay_status") != F.col("snapshot_status"))
        .select("seq", "organization", "value", "replay_status", "snapshot_status")
    )


def reprocess_failures(feeds: Feeds, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events rejected under replay, with the status the final configuration gives them."""
    return (
        replay_and_snapshot_status(feeds, bucket_seconds)
        .where(F.col("replay_status") != F.lit("valid"))
        .select(
            "seq",
            "organization",
            "value",
            F.col("replay_status").alias("old_status"),
            F.col("snapshot_status").alias("new_status"),
        )
    )


def config_as_of_events(feeds: Feeds, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every event with the closure date and rule list in force at its ts."""
    return attach_as_of(feeds.events, feeds.closures, feeds.rules, bucket_seconds).select(
        "seq",
        "organization",
        "ts",
        F.col("closure.closure_date").alias("closure_date"),
        F.col("closure.seq").alias("closure_seq"),
        F.col("rule_set.rules").alias("rules"),
        F.col("rule_set.seq").alias("rules_seq"),
    )
