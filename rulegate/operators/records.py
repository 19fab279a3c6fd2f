"""Screening of raw broker records: dedupe, classify, quarantine, ingest.

Broker delivery is at least once, so a record can arrive more than once; its
identity is (topic, partition, offset). Bad input (tombstones, payloads that
cannot be split) is set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegate import schemas as S
from rulegate.functions.payload import (
    decoded_text,
    disposition,
    first_token,
    record_seq,
    second_token,
    utc_date,
)

RECORD_ID = ["topic", "partition", "offset"]


def dedupe_records(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a broker record are equal in every column, so removing whole
    duplicate rows is exact. ``distinct`` groups on the raw bytes with a hash
    aggregate and a map-side partial step: a record redelivered many times
    collapses before the shuffle, and decoding runs after it, spread over
    the shuffle partitions.
    """
    return raw.distinct()


def _payload_records(raw: DataFrame) -> DataFrame:
    """Distinct records reduced to the columns ingestion needs (no key)."""
    return raw.select("value", "topic", "partition", "offset", "timestamp").distinct()


def classify(raw: DataFrame) -> DataFrame:
    """Add the decoded ``text`` and the ``disposition`` of each record."""
    return raw.withColumn("text", decoded_text("value")).withColumn(
        "disposition", disposition("topic", "text")
    )


def screen_records(raw: DataFrame) -> DataFrame:
    """Each distinct record with its decoded text and ok/tombstone/malformed class."""
    return classify(dedupe_records(raw)).select(
        "topic", "partition", "offset", "timestamp", "text", "disposition"
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Records that cannot be used, with the raw bytes and the reason."""
    return classified.where(F.col("disposition") != F.lit(S.OK)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").alias("raw_value"),
        "text",
        F.col("disposition").alias("reason"),
    )


def quarantine_messages(quarantined: DataFrame) -> DataFrame:
    """Quarantined records as outbound messages: where each was read, what is wrong and its text."""
    fields = F.struct("topic", "partition", "offset", "reason", "text")
    return quarantined.select(
        F.lit(S.QUARANTINE_TOPIC).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"),
    )


def quarantine_records(raw: DataFrame) -> DataFrame:
    """Distinct tombstones and malformed payloads of the raw feeds."""
    return quarantine(classify(dedupe_records(raw)))


def _usable(classified: DataFrame, topic: str) -> DataFrame:
    return classified.where((F.col("topic") == F.lit(topic)) & (F.col("disposition") == F.lit(S.OK)))


def events_from_classified(classified: DataFrame, keep_position: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events from classified records of the event feed. ``keep`` names more columns.

    ``keep_position`` also keeps the broker partition and offset, which the
    streaming job uses to recognise redelivered records.
    """
    position = ["partition", "offset"] if keep_position else []
    # A usable payload always has a first token; stating it lets every plan
    # that reads the events carry the same filter, so Spark can reuse one
    # deduplicating shuffle of the feed instead of running it per branch.
    usable = _usable(classified, S.EVENT_TOPIC).where(first_token("text").isNotNull())
    return usable.select(
        first_token("text").alias("organization"),
        second_token("text").alias("value"),
        F.col("timestamp").alias("ts"),
        record_seq().alias("seq"),
        *position,
        *keep,
    )


def closures_from_classified(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Closure updates: the whole text is the code, dated by the record's UTC day. ``keep`` names more columns."""
    return _usable(classified, S.CLOSURE_TOPIC).select(
        F.col("text").alias("organization"),
        utc_date("timestamp").alias("closure_date"),
        F.col("timestamp").alias("ts"),
        record_seq().alias("seq"),
        *keep,
    )


def parameters_from_classified(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rule updates holding exactly one rule word each. ``keep`` names more columns."""
    return _usable(classified, S.PARAMETER_TOPIC).select(
        first_token("text").alias("organization"),
        F.array(second_token("text")).alias("rules"),
        F.col("timestamp").alias("ts"),
        record_seq().alias("seq"),
        *keep,
    )


def ingest_events(event_records: DataFrame, keep_position: bool = False) -> DataFrame:
    """organization, value, ts, seq for every distinct usable event record."""
    return events_from_classified(classify(_payload_records(event_records)), keep_position)


def ingest_closure_dates(closure_records: DataFrame) -> DataFrame:
    """organization, closure_date, ts, seq for every distinct non-null closure record."""
    return closures_from_classified(classify(_payload_records(closure_records)))


def ingest_parameters(parameter_records: DataFrame) -> DataFrame:
    """organization, rules (one word), ts, seq for every distinct usable rule record."""
    return parameters_from_classified(classify(_payload_records(parameter_records)))
