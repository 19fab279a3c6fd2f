"""Configuration changelogs: defaults, compaction, point-in-time views, history.

A closure change sets (or, with a null date, revokes) an organization's
closure date; a rule change replaces its whole rule list. Changes are ordered
by (ts, seq). Copies of a change share its seq and count once.

Compaction uses ``max(struct(ts, seq, payload))`` per organization: an
aggregate with a map-side partial step (sort-based, as the payload has no fixed
size), so copies and hot organizations are reduced before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegate.functions.payload import epoch_start
from rulegate.operators.ordered import prefix_max_before, rank_and_next, time_bucket

DEFAULT_SEQ = -1
HISTORY_BUCKET_SECONDS = 86_400


def closure_entry() -> Column:
    """Closure payload with its order key first, so ``max`` picks the latest."""
    return F.struct(F.col("ts"), F.col("seq"), F.col("closure_date"))


def rules_entry() -> Column:
    """Rule-list payload with its order key first, so ``max`` picks the latest."""
    return F.struct(F.col("ts"), F.col("seq"), F.col("rules"))


def default_closure_updates(defaults: DataFrame) -> DataFrame:
    """One closure update per default with a closure date.

    Defaults get ts 1970-01-01 00:00:00 UTC and seq -1, so they are in force
    from the start and any live update of the organization replaces them.
    """
    return defaults.where(F.col("closure_date").isNotNull()).select(
        "organization",
        "closure_date",
        epoch_start().alias("ts"),
        F.lit(DEFAULT_SEQ).cast("long").alias("seq"),
    )


def default_rule_updates(defaults: DataFrame) -> DataFrame:
    """One rule update per default with a rule list (empty lists kept), ordered first as above."""
    return defaults.where(F.col("rules").isNotNull()).select(
        "organization",
        "rules",
        epoch_start().alias("ts"),
        F.lit(DEFAULT_SEQ).cast("long").alias("seq"),
    )


def seed_closure_defaults(closures: DataFrame, defaults: DataFrame) -> DataFrame:
    """Closure updates plus the default closure dates, defaults ordered first."""
    return closures.select("organization", "closure_date", "ts", "seq").unionByName(
        default_closure_updates(defaults)
    )


def seed_parameter_defaults(rules: DataFrame, defaults: DataFrame) -> DataFrame:
    """Rule updates plus the default rule lists, defaults ordered first."""
    return rules.select("organization", "rules", "ts", "seq").unionByName(default_rule_updates(defaults))


def latest_closure_dates(changes: DataFrame) -> DataFrame:
    """Current closure state per organization; a final revocation stays visible."""
    return (
        changes.groupBy("organization")
        .agg(F.max(closure_entry()).alias("e"))
        .select("organization", "e.closure_date", "e.ts", "e.seq")
    )


def latest_parameters(changes: DataFrame) -> DataFrame:
    """Current rule list per organization; a new list replaces the old one."""
    return (
        changes.groupBy("organization")
        .agg(F.max(rules_entry()).alias("e"))
        .select("organization", "e.rules", "e.ts", "e.seq")
    )


def typed_current_config(closure_changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """One row per organization with its current closure state and rule list."""
    closures = latest_closure_dates(closure_changes).select(
        "organization", "closure_date", F.col("seq").alias("closure_seq")
    )
    rules = latest_parameters(rule_changes).select("organization", "rules", F.col("seq").alias("rules_seq"))
    return closures.join(rules, "organization", "full").select(
        "organization",
        "closure_date",
        "closure_seq",
        "rules",
        "rules_seq",
        F.col("closure_date").isNotNull().alias("configured"),
        F.coalesce(F.size("rules") > 0, F.lit(False)).alias("has_rules"),
    )


def _instant(at: datetime | str) -> Column:
    return F.lit(at).cast("timestamp") if isinstance(at, str) else F.lit(at)


def config_as_of(closure_changes: DataFrame, rule_changes: DataFrame, at: datetime | str) -> DataFrame:
    """Closure date and rule list of every organization in force at ``at``.

    Only changes with ts <= at count; the filter reaches the Parquet scan.
    """
    t = _instant(at)
    closures = latest_closure_dates(closure_changes.where(F.col("ts") <= t)).select(
        "organization", "closure_date", F.lit(True).alias("_c")
    )
    rules = latest_parameters(rule_changes.where(F.col("ts") <= t)).select("organization", "rules")
    return closures.join(rules, "organization", "full").select(
        "organization",
        "closure_date",
        "rules",
        F.col("closure_date").isNotNull().alias("configured"),
    )


def config_changes_between(
    closure_changes: DataFrame,
    rule_changes: DataFrame,
    before: datetime | str,
    after: datetime | str,
) -> DataFrame:
    """Organizations whose closure date or rule list differs between two instants."""
    b = config_as_of(closure_changes, rule_changes, before).select(
        "organization", F.col("closure_date").alias("closure_before"), F.col("rules").alias("rules_before")
    )
    a = config_as_of(closure_changes, rule_changes, after).select(
        "organization", F.col("closure_date").alias("closure_after"), F.col("rules").alias("rules_after")
    )
    same = F.col("closure_before").eqNullSafe(F.col("closure_after")) & F.col("rules_before").eqNullSafe(
        F.col("rules_after")
    )
    return (
        b.join(a, "organization", "full")
        .where(~same)
        .select("organization", "closure_before", "closure_after", "rules_before", "rules_after")
    )


def _history(changes: DataFrame, payload: str, bucket_seconds: int) -> DataFrame:
    distinct = changes.dropDuplicates(["seq"])
    ranked = rank_and_next(
        distinct,
        keys=["organization"],
        order_cols=["ts", "seq"],
        next_col="ts",
        bucket=time_bucket("ts", bucket_seconds),
        rank_out="version",
        next_out="valid_to",
    )
    return ranked.select(
        "organization",
        "seq",
        "version",
        payload,
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


def closure_history(changes: DataFrame, bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Validity interval of every closure change: from its ts to the next change's ts."""
    return _history(changes, "closure_date", bucket_seconds)


def rule_history(changes: DataFrame, bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Validity interval of every rule change: from its ts to the next change's ts."""
    return _history(changes, "rules", bucket_seconds)


def stale_updates(
    closure_changes: DataFrame, rule_changes: DataFrame, seq_bucket: int = 1_000_000
) -> DataFrame:
    """Changes that arrive (in seq order) after a newer change of the same kind and organization."""
    tagged = (
        closure_changes.select(F.lit("closure").alias("kind"), "organization", "seq", "ts")
        .unionByName(rule_changes.select(F.lit("rules").alias("kind"), "organization", "seq", "ts"))
        .dropDuplicates(["kind", "seq"])
    )
    with_prior = prefix_max_before(
        tagged,
        keys=["kind", "organization"],
        order_col="seq",
        value_col="ts",
        out_col="newest_prior_ts",
        bucket=F.floor(F.col("seq") / F.lit(seq_bucket)),
    )
    return with_prior.where(F.col("ts") < F.col("newest_prior_ts")).select(
        "kind", "organization", "seq", "ts", "newest_prior_ts"
    )
