"""The three validation stages and the routing of their results.

1. Closure gate: mark events whose organization has no closure date in force.
2. Attach rules: give every event that passed the gate its rule list.
3. Validate: a non-empty list must contain the value exactly; an organization
   without rules rejects with the missing-rules message.

``judge`` applies all three at once to events that carry a closure entry and a
rule entry (from a point-in-time or snapshot lookup, or from streaming state).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.functions.verdict import (
    has_rules,
    missing_rules_message,
    not_configured_message,
    rule_matches,
    verdict_status,
)
from rulegate.operators.lookup import configured


def judge(with_config: DataFrame, closure_col: str = "closure", rules_col: str = "rule_set") -> DataFrame:
    """Verdict columns of events carrying a closure entry and a rule entry."""
    closure = F.col(closure_col)
    rules = F.col(rules_col).getField("rules")
    status = verdict_status(configured(closure), rules, F.col("value"))
    return (
        with_config.withColumn("status", status)
        .withColumn(
            "parameters",
            F.when(F.col("status") == F.lit(S.STATUS_UNCONFIGURED), F.lit(None)).otherwise(rules),
        )
        .withColumn(
            "error",
            F.when(
                F.col("status") == F.lit(S.STATUS_UNCONFIGURED),
                not_configured_message(F.col("value"), F.col("organization")),
            ).when(
                F.col("status") == F.lit(S.STATUS_NO_RULES),
                missing_rules_message(F.col("value"), F.col("organization"), rules),
            ),
        )
        .withColumn("valid", F.col("status") == F.lit(S.STATUS_VALID))
        .select(*S.VERDICT_COLUMNS)
    )


def gate_error(closure_col: str = "closure") -> Column:
    """The not-configured message when no closure date is in force, else null."""
    return F.when(
        ~configured(F.col(closure_col)), not_configured_message(F.col("value"), F.col("organization"))
    )


def closure_gate(with_closure: DataFrame, closure_col: str = "closure") -> DataFrame:
    """Every event; error is the not-configured message when no closure date is in force."""
    return with_closure.select("seq", "organization", "value", "ts", gate_error(closure_col).alias("error"))


def attach_rules(gated_with_rules: DataFrame, rules_col: str = "rule_set") -> DataFrame:
    """Gated events with the rule list in force, null for events that failed the gate."""
    return gated_with_rules.select(
        "seq",
        "organization",
        "value",
        "ts",
        F.when(F.col("error").isNull(), F.col(rules_col).getField("rules")).alias("parameters"),
        "error",
    )


def divert_unconfigured(gated: DataFrame) -> DataFrame:
    """Events that failed the closure gate, unchanged."""
    return gated.where(F.col("error").isNotNull())


def validate_rules(enriched: DataFrame) -> DataFrame:
    """Events with a non-empty rule list; valid when the value is one of the rules."""
    return enriched.where(F.col("error").isNull() & has_rules(F.col("parameters"))).select(
        "seq",
        "organization",
        "value",
        "parameters",
        rule_matches(F.col("parameters"), F.col("value")).alias("valid"),
        F.lit(None).cast("string").alias("error"),
    )


def reject_missing_rules(enriched: DataFrame) -> DataFrame:
    """Configured events without rules, with the missing-rules message."""
    return enriched.where(F.col("error").isNull() & ~has_rules(F.col("parameters"))).select(
        "seq",
        "organization",
        "value",
        "parameters",
        missing_rules_message(F.col("value"), F.col("organization"), F.col("parameters")).alias("error"),
    )


def route_success(verdicts: DataFrame) -> DataFrame:
    """Accepted events."""
    return verdicts.where(F.col("valid"))


def route_failure(verdicts: DataFrame, drop_unconfigured: bool = False) -> DataFrame:
    """Rejected events; ``drop_unconfigured`` leaves out the unconfigured ones."""
    out = verdicts.where(~F.col("valid"))
    if drop_unconfigured:
        out = out.where(F.col("status") != F.lit(S.STATUS_UNCONFIGURED))
    return out


def outbound_topic() -> Column:
    """The destination of a verdict."""
    return F.when(F.col("valid"), F.lit(S.SUCCESS_TOPIC)).otherwise(F.lit(S.FAILURE_TOPIC))


def outbound_value() -> Column:
    """A verdict as JSON. Null fields are written as null, so a reader sees every field."""
    body = F.struct("organization", "parameters", "value", "valid", "error", "status")
    return F.to_json(body, {"ignoreNullFields": "false"})


def export_results(verdicts: DataFrame) -> DataFrame:
    """Outbound messages: topic by validity, keyed by organization, JSON value."""
    return verdicts.select(
        outbound_topic().alias("topic"), F.col("organization").alias("key"), outbound_value().alias("value")
    )
