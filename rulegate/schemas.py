"""Declared schemas, topic names and ordering codes shared by every job.

Nothing is inferred: raw feeds always use the broker-record schema, and typed
frames carry explicit columns so batch and streaming code agree on types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the three input feeds and the three outputs.
EVENT_TOPIC = "event"
CLOSURE_TOPIC = "organization-closure-date"
PARAMETER_TOPIC = "organization-parameters"
INPUT_TOPICS = (EVENT_TOPIC, CLOSURE_TOPIC, PARAMETER_TOPIC)
SUCCESS_TOPIC = "output-success"
FAILURE_TOPIC = "output-failure"
QUARANTINE_TOPIC = "output-quarantine"

# Order of rows that share a timestamp: closure updates, then rule updates,
# then events. An update therefore applies to an event with the same ts.
KIND_CLOSURE = 0
KIND_RULES = 1
KIND_EVENT = 2

# Verdict statuses, in the precedence in which they are decided.
STATUS_UNCONFIGURED = "unconfigured"
STATUS_NO_RULES = "no_rules"
STATUS_VALID = "valid"
STATUS_MISMATCH = "mismatch"
STATUSES = (STATUS_VALID, STATUS_MISMATCH, STATUS_NO_RULES, STATUS_UNCONFIGURED)

# Record dispositions assigned by screening.
OK = "ok"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"

# A record's sequence number packs its broker position: offset * 65536 + partition.
SEQ_PARTITION_FACTOR = 65536

RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

CLOSURE_CHANGE = T.StructType(
    [
        T.StructField("organization", T.StringType(), True),
        T.StructField("closure_date", T.DateType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

RULE_CHANGE = T.StructType(
    [
        T.StructField("organization", T.StringType(), True),
        T.StructField("rules", T.ArrayType(T.StringType(), True), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

DEFAULT_CONFIG = T.StructType(
    [
        T.StructField("organization", T.StringType(), True),
        T.StructField("closure_date", T.DateType(), True),
        T.StructField("rules", T.ArrayType(T.StringType(), True), True),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("organization", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

VERDICT = T.StructType(
    [
        T.StructField("organization", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
        T.StructField("valid", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

QUARANTINED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("raw_value", T.BinaryType()),
        T.StructField("text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

VERDICT_COLUMNS = tuple(VERDICT.fieldNames())
