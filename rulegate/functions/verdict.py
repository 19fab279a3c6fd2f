"""The decision table of the validation job, as Column expressions.

First matching row wins:

* no closure date in force         -> unconfigured (not-configured message)
* no rule list, or an empty one    -> no_rules (missing-rules message)
* some rule equals the value       -> valid
* otherwise                        -> mismatch (no message)

Batch replay, snapshot checks and the streaming job all call these, so the
rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegate import schemas as S


def not_configured_message(value: Column, organization: Column) -> Column:
    """Message of an event whose organization has no closure date in force."""
    return F.concat(
        F.lit("Event with value "),
        value,
        F.lit(" was discarded because organization "),
        organization,
        F.lit(" is not configured"),
    )


def missing_rules_message(value: Column, organization: Column, rules: Column) -> Column:
    """Message of an event whose organization has no rules or an empty list.

    The list is rendered as empty text when there is none and as 'List()'
    when it is empty, so the message ends in a space in the first case.
    """
    rendered = F.when(rules.isNull(), F.lit("")).otherwise(F.lit("List()"))
    return F.concat(
        F.lit("Event with value "),
        value,
        F.lit(" was discarded because "),
        organization,
        F.lit(" parameters does not match with "),
        rendered,
    )


def has_rules(rules: Column) -> Column:
    """True for a non-null, non-empty rule list (never null itself)."""
    return F.coalesce(F.size(rules) > 0, F.lit(False))


def rule_matches(rules: Column, value: Column) -> Column:
    """Exact, case- and space-sensitive membership (never null itself)."""
    return F.coalesce(F.array_contains(rules, value), F.lit(False))


def verdict_status(configured: Column, rules: Column, value: Column) -> Column:
    """Status of an event given whether it is configured and its rule list."""
    return (
        F.when(~F.coalesce(configured, F.lit(False)), F.lit(S.STATUS_UNCONFIGURED))
        .when(~has_rules(rules), F.lit(S.STATUS_NO_RULES))
        .when(rule_matches(rules, value), F.lit(S.STATUS_VALID))
        .otherwise(F.lit(S.STATUS_MISMATCH))
    )
