"""Daily validation: days in any order, days run again, and every event record accounted for."""

from __future__ import annotations

import datetime as dt

from frames import diff, spark_rows
from rulegate import schemas as S
from rulegate.plans import batch, daily
from rulegate.session import fresh_dir
from rulegate.sources.tables import Tables

DAY = dt.date(2026, 10, 1)


def _record(topic, offset, day, hour, payload):
    at = dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)
    return None, None if payload is None else payload.encode(), topic, 0, offset, at


RECORDS = [
    _record(S.CLOSURE_TOPIC, 0, 1, 1, "0101"),
    _record(S.PARAMETER_TOPIC, 0, 1, 2, "0101-cc"),
    _record(S.PARAMETER_TOPIC, 1, 2, 2, "0101"),
    _record(S.EVENT_TOPIC, 0, 1, 0, "0101-cc"),
    _record(S.EVENT_TOPIC, 1, 1, 3, "0101-dd"),
    _record(S.EVENT_TOPIC, 2, 2, 3, "0101-cc"),
    _record(S.EVENT_TOPIC, 2, 2, 3, "0101-cc"),
    _record(S.EVENT_TOPIC, 3, 2, 4, None),
]


def _outcomes(spark, output):
    return {(r.offset, str(r.day), r.output, r.outcome) for r in daily.event_outcomes(spark, output).collect()}


def test_days_in_any_order_and_again_account_for_every_record(spark, small_dir):
    output, raw = fresh_dir(spark, "daily"), Tables(spark, small_dir).raw_records()
    days = daily.recorded_days(raw)
    daily.run_days(raw, output, [*reversed(days), days[2]])
    got = daily.event_outcomes(spark, output)
    screened = batch.screen_records(spark, small_dir).where(f"topic = '{S.EVENT_TOPIC}'")
    assert diff(spark_rows(got, ["partition", "offset"]), spark_rows(screened, ["partition", "offset"])) == ([], [])
    cols = ["organization", "value", "parameters", "error", "status"]
    verdicts = spark_rows(got.where("output != 'quarantine'").withColumnRenamed("outcome", "status"), cols)
    assert diff(verdicts, spark_rows(batch.validate_replay(spark, small_dir), cols)) == ([], [])
    assert got.where("(output = 'success') != (outcome = 'valid')").count() == 0


def test_running_a_day_again_replaces_only_that_day(spark):
    output = fresh_dir(spark, "daily")
    raw = spark.createDataFrame(RECORDS, S.RAW_RECORD)
    second = {(2, "2026-10-02", "success", "valid"), (3, "2026-10-02", "quarantine", "tombstone")}
    daily.run_days(raw, output, [dt.date(2026, 10, 2)])
    assert _outcomes(spark, output) == second
    daily.run_days(raw, output, [DAY])
    first = {(0, "2026-10-01", "failure", "unconfigured"), (1, "2026-10-01", "failure", "mismatch")}
    assert _outcomes(spark, output) == first | second
    # A rule that arrives late accepts the only events of the day, so its failures must vanish.
    late = [_record(S.CLOSURE_TOPIC, 9, 1, 0, "0101"), _record(S.PARAMETER_TOPIC, 9, 1, 3, "0101-dd")]
    events = [r for r in RECORDS if r[4] != 0 or r[2] != S.EVENT_TOPIC]
    daily.run_days(spark.createDataFrame(events + late, S.RAW_RECORD), output, [DAY])
    assert _outcomes(spark, output) == {(1, "2026-10-01", "success", "valid")} | second


def test_program_takes_locations_and_days(spark, small_dir):
    output = fresh_dir(spark, "daily")
    feeds = [f"{small_dir}/{name}.parquet" for name in ("event_records", "closure_records", "parameter_records")]
    daily.main(spark, ["--feeds", *feeds, "--output", output, "--days", "2026-10-03"])
    assert {str(r.day) for r in daily.event_outcomes(spark, output).select("day").distinct().collect()} == {"2026-10-03"}
    written = spark.read.schema(daily.WRITTEN_QUARANTINE).parquet(f"{output}/quarantine")
    of_day = batch.quarantine_records(spark, small_dir).where("to_date(timestamp) = '2026-10-03'")
    assert diff(spark_rows(written, S.QUARANTINED.fieldNames()), spark_rows(of_day, S.QUARANTINED.fieldNames())) == ([], [])
