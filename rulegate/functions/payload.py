"""Expressions that turn broker payload bytes into typed fields.

All of them stay JVM-side so screening and ingestion run inside whole-stage
code generation, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegate import schemas as S

MICROS_PER_DAY = 86_400_000_000


def decoded_text(value: Column | str = "value") -> Column:
    """UTF-8 text of a payload; each invalid byte sequence becomes one U+FFFD.

    A null payload (a tombstone) gives null.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def disposition(topic: Column | str = "topic", text: Column | str = "text") -> Column:
    """Class a record as ok, tombstone or malformed for its feed.

    Event and rule payloads must hold a '-' directly followed by a character
    other than '-'; anything else cannot yield both an organization and a
    value. Every non-null closure payload is usable, empty text included.
    """
    topic_c = F.col(topic) if isinstance(topic, str) else topic
    text_c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text_c.isNull(), F.lit(S.TOMBSTONE))
        .when(topic_c == F.lit(S.CLOSURE_TOPIC), F.lit(S.OK))
        .when(text_c.rlike("-[^-]"), F.lit(S.OK))
        .otherwise(F.lit(S.MALFORMED))
    )


def _parts(text: Column) -> Column:
    # At most three parts: the first token, the second, and the ignored rest.
    return F.split(text, "-", 3)


def first_token(text: Column | str = "text") -> Column:
    """Text before the first '-' (the organization code, kept verbatim)."""
    text_c = F.col(text) if isinstance(text, str) else text
    return F.get(_parts(text_c), 0)


def second_token(text: Column | str = "text") -> Column:
    """Text between the first and second '-', or to the end without a second."""
    text_c = F.col(text) if isinstance(text, str) else text
    return F.get(_parts(text_c), 1)


def record_seq(offset: Column | str = "offset", partition: Column | str = "partition") -> Column:
    """Feed-wide unique sequence number of a broker record."""
    off = F.col(offset) if isinstance(offset, str) else offset
    part = F.col(partition) if isinstance(partition, str) else partition
    return off * F.lit(S.SEQ_PARTITION_FACTOR) + part.cast("long")


def utc_date(ts: Column | str = "ts") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_c) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_start() -> Column:
    """1970-01-01 00:00:00 UTC, the time given to default configuration."""
    return F.timestamp_seconds(F.lit(0))
