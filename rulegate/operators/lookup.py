"""Attach to events the configuration they see: at their own time, or the final one.

Point-in-time ("as of") lookup
------------------------------
An event sees, for its organization, the last closure update and the last rule
update ordered before it by (ts, kind, seq). Updates sort before events with
the same ts, so this is simply "the latest update with ts <= event ts".

Spark has no as-of join, and a window over each organization would put a busy
organization on one task. Instead time is cut into buckets (one hour by
default) and the lookup becomes an equi-join on (organization, bucket):

1. per (organization, bucket), the latest update of each kind (hash aggregate,
   partial before the shuffle);
2. per (organization, bucket that has events), the state carried in from
   earlier buckets: a window over the bucket summaries, a few rows per key;
3. per (organization, event bucket), a timeline of intervals
   [from, to) that tile the bucket, each holding the state in force, built by
   a window over the carried-in row and the bucket's own updates;
4. events LEFT JOIN timeline ON organization, bucket, from <= ts < to.

Every event matches exactly one interval. The event side is shuffled once
(or not at all when the timeline is small enough for Spark to broadcast it),
and a hot (organization, bucket) is split by adaptive query execution's
skew-join handling, since the timeline side of each key is small.

Snapshot lookup
---------------
The latest update of each kind per organization (a partial aggregate), joined
to the events on organization by a hash table of the configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegate import schemas as S
from rulegate.operators.config import closure_entry, rules_entry
from rulegate.operators.ordered import time_bucket

DEFAULT_BUCKET_SECONDS = 3600
#: Comes before the bucket of every timestamp.
FIRST_BUCKET = -(1 << 62)

CLOSURE_ENTRY_TYPE = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("closure_date", T.DateType()),
    ]
)
RULES_ENTRY_TYPE = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
    ]
)


def _since(updates: DataFrame) -> Column:
    """When updates come into force: ``seen_from`` where they have it, else their own time."""
    return F.col("seen_from" if "seen_from" in updates.columns else "ts").alias("ts")


def _updates(closures: DataFrame | None, rules: DataFrame | None, bucket_seconds: int) -> DataFrame:
    """Both update feeds as one frame with a payload column per kind."""
    parts = []
    if closures is not None:
        parts.append(
            closures.select(
                "organization",
                _since(closures),
                F.lit(S.KIND_CLOSURE).alias("kind"),
                "seq",
                closure_entry().alias("closure"),
                F.lit(None).cast(RULES_ENTRY_TYPE).alias("rule_set"),
            )
        )
    if rules is not None:
        parts.append(
            rules.select(
                "organization",
                _since(rules),
                F.lit(S.KIND_RULES).alias("kind"),
                "seq",
                F.lit(None).cast(CLOSURE_ENTRY_TYPE).alias("closure"),
                rules_entry().alias("rule_set"),
            )
        )
    if not parts:
        raise ValueError("at least one update feed is needed")
    upd = parts[0]
    for p in parts[1:]:
        upd = upd.unionByName(p)
    # An update without a time is in force at no instant. Dropping it here,
    # rather than where the lookup join implies it, keeps both uses of the
    # updates the same plan, so their shuffle is computed once.
    return upd.withColumn("bucket", time_bucket("ts", bucket_seconds)).where(F.col("bucket").isNotNull())


def config_timeline(
    events: DataFrame,
    closures: DataFrame | None,
    rules: DataFrame | None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Intervals [valid_from, valid_to) per (organization, bucket) that tile every
    bucket holding events, each with the closure and rule entries in force.

    ``carried`` (organization, closure, rule_set) is in force before the first bucket.
    """
    width = F.lit(bucket_seconds * 1_000_000)
    upd = _updates(closures, rules, bucket_seconds)
    # Counting (rather than DISTINCT) keeps the events' own dedupe in this
    # branch, so its shuffle is the same as the join side's and is reused.
    event_buckets = (
        events.groupBy("organization", time_bucket("ts", bucket_seconds).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(
            "organization",
            "bucket",
            "n_events",
            F.lit(None).cast(CLOSURE_ENTRY_TYPE).alias("closure"),
            F.lit(None).cast(RULES_ENTRY_TYPE).alias("rule_set"),
        )
    )
    update_buckets = upd.select(
        "organization", "bucket", F.lit(0).cast("long").alias("n_events"), "closure", "rule_set"
    )
    if carried is not None:
        update_buckets = update_buckets.unionByName(
            carried.withColumn("bucket", F.lit(FIRST_BUCKET)).withColumn("n_events", F.lit(0).cast("long"))
        )
    grid = (
        event_buckets.unionByName(update_buckets)
        .groupBy("organization", "bucket")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.max("closure").alias("closure"),
            F.max("rule_set").alias("rule_set"),
        )
    )
    earlier = Window.partitionBy("organization").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.select(
        "organization",
        "bucket",
        "n_events",
        F.max("closure").over(earlier).alias("closure"),
        F.max("rule_set").over(earlier).alias("rule_set"),
    ).where(F.col("n_events") > 0)

    carry_rows = carried.select(
        "organization",
        "bucket",
        F.timestamp_micros(F.col("bucket") * width).alias("valid_from"),
        F.lit(-1).alias("kind"),
        F.lit(None).cast("long").alias("seq"),
        "closure",
        "rule_set",
    )
    # Updates of buckets without events also get timeline rows; they are never
    # matched, and skipping them would need a second pass over the buckets.
    in_bucket = upd.select(
        "organization",
        "bucket",
        F.col("ts").alias("valid_from"),
        "kind",
        "seq",
        "closure",
        "rule_set",
    )
    order = Window.partitionBy("organization", "bucket").orderBy("valid_from", "kind", "seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return carry_rows.unionByName(in_bucket).select(
        "organization",
        "bucket",
        "valid_from",
        F.coalesce(
            F.lead("valid_from").over(order),
            F.timestamp_micros((F.col("bucket") + 1) * width),
        ).alias("valid_to"),
        F.max("closure").over(so_far).alias("closure"),
        F.max("rule_set").over(so_far).alias("rule_set"),
    )


def attach_as_of(
    events: DataFrame,
    closures: DataFrame | None,
    rules: DataFrame | None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    closure_col: str = "closure",
    rules_col: str = "rule_set",
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add the closure entry and rule entry in force at each event's ts.

    ``closure_col`` is a struct (ts, seq, closure_date) and ``rules_col`` a
    struct (ts, seq, rules); each is null when no update was seen. Updates with a column
    ``seen_from`` come into force then, and still rank by their own (ts, seq). ``carried``
    (organization, closure, rule_set) holds for all events, whatever its time,
    until a later update replaces it.
    """
    tl = config_timeline(events, closures, rules, bucket_seconds, carried).select(
        F.col("organization").alias("_t_org"),
        F.col("bucket").alias("_t_bucket"),
        F.col("valid_from").alias("_t_from"),
        F.col("valid_to").alias("_t_to"),
        F.col("closure").alias(closure_col),
        F.col("rule_set").alias(rules_col),
    )
    ev = events.withColumn("_e_bucket", time_bucket("ts", bucket_seconds))
    cond = (
        (ev["organization"] == tl["_t_org"])
        & (ev["_e_bucket"] == tl["_t_bucket"])
        & (ev["ts"] >= tl["_t_from"])
        & (ev["ts"] < tl["_t_to"])
    )
    return ev.join(tl, cond, "left").drop("_e_bucket", "_t_org", "_t_bucket", "_t_from", "_t_to")


def latest_config(closures: DataFrame | None, rules: DataFrame | None) -> DataFrame:
    """Final closure entry and rule entry per organization, over the whole feeds."""
    parts = []
    if closures is not None:
        parts.append(closures.groupBy("organization").agg(F.max(closure_entry()).alias("closure")))
    if rules is not None:
        parts.append(rules.groupBy("organization").agg(F.max(rules_entry()).alias("rule_set")))
    cfg = parts[0]
    for p in parts[1:]:
        cfg = cfg.join(p, "organization", "full")
    if closures is None:
        cfg = cfg.withColumn("closure", F.lit(None).cast(CLOSURE_ENTRY_TYPE))
    if rules is None:
        cfg = cfg.withColumn("rule_set", F.lit(None).cast(RULES_ENTRY_TYPE))
    return cfg


def attach_latest(
    events: DataFrame,
    closures: DataFrame | None,
    rules: DataFrame | None,
    closure_col: str = "closure",
    rules_col: str = "rule_set",
) -> DataFrame:
    """Add the final closure entry and rule entry of each event's organization.

    The configuration is hashed and the events pass by it unsorted, so the task of a busy
    organization does not hold its events.
    """
    cfg = latest_config(closures, rules).select(
        "organization", F.col("closure").alias(closure_col), F.col("rule_set").alias(rules_col)
    )
    return events.join(cfg.hint("shuffle_hash"), "organization", "left")


def configured(closure: Column) -> Column:
    """True when a closure entry is in force and carries a date (not revoked)."""
    return closure.isNotNull() & closure.getField("closure_date").isNotNull()
