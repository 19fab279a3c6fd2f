"""Payload decoding and screening on hand-built broker records."""

from __future__ import annotations

import datetime as dt

from rulegate import schemas as S
from rulegate.operators import records as R

T0 = dt.datetime(2026, 10, 1, 12, 0, tzinfo=dt.timezone.utc)


def raw(spark, topic, payloads):
    rows = [
        (None, None if p is None else (p.encode("utf-8") if isinstance(p, str) else p), topic, 0, i, T0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, S.RAW_RECORD)


def test_event_payload_cases(spark):
    payloads = ["2020-cc", "2020-cc-x", "-cc", "2020--cc", " 2020-cc ", "2020-", "2020--", "2020", "-", "", None, "--cc"]
    screened = {r["offset"]: r["disposition"] for r in R.screen_records(raw(spark, S.EVENT_TOPIC, payloads)).collect()}
    assert [screened[i] for i in range(len(payloads))] == [
        "ok", "ok", "ok", "ok", "ok", "malformed", "malformed", "malformed", "malformed", "malformed", "tombstone", "ok"
    ]
    events = {r["seq"]: (r["organization"], r["value"]) for r in R.ingest_events(raw(spark, S.EVENT_TOPIC, payloads)).collect()}
    assert events == {
        0: ("2020", "cc"),
        65536: ("2020", "cc"),
        2 * 65536: ("", "cc"),
        3 * 65536: ("2020", ""),
        4 * 65536: (" 2020", "cc "),
        11 * 65536: ("", ""),
    }


def test_closure_payloads_keep_whole_text(spark):
    payloads = ["0101", "", "2020-cc", " 0116 ", None]
    rows = R.ingest_closure_dates(raw(spark, S.CLOSURE_TOPIC, payloads)).collect()
    assert sorted(r["organization"] for r in rows) == sorted(["0101", "", "2020-cc", " 0116 "])
    assert {r["closure_date"] for r in rows} == {dt.date(2026, 10, 1)}


def test_rule_payloads_hold_one_rule(spark):
    rows = R.ingest_parameters(raw(spark, S.PARAMETER_TOPIC, ["0101-cc", "0101-dd-x", "0101-", "0101--x"])).collect()
    assert sorted((r["organization"], tuple(r["rules"])) for r in rows) == [("0101", ("",)), ("0101", ("cc",)), ("0101", ("dd",))]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up byte strings, deliberately not valid UTF-8.
    payloads = [b"01\xff01-cc", b"0101-c\xe2\x82", b"0101-\xc0\xafx"]
    rows = {r["offset"]: r["text"] for r in R.screen_records(raw(spark, S.EVENT_TOPIC, payloads)).collect()}
    assert rows == {i: p.decode("utf-8", errors="replace") for i, p in enumerate(payloads)}


def test_copies_count_once_and_quarantine_keeps_bytes(spark):
    df = raw(spark, S.EVENT_TOPIC, ["0101-cc", "0101", None])
    doubled = df.unionByName(df)
    assert R.dedupe_records(doubled).count() == 3
    q = {r["offset"]: (r["reason"], r["raw_value"]) for r in R.quarantine_records(doubled).collect()}
    assert q == {1: ("malformed", bytearray(b"0101")), 2: ("tombstone", None)}
