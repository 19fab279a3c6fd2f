"""DuckDB SQL stating what the batch queries return, over the same Parquet tables.

The tables are registered as views under their own names (event_records,
closure_records, parameter_records, closure_changes, rule_changes,
default_config). The SQL is written independently of the Spark plans:
point-in-time lookups use DuckDB's ASOF join, deduplication uses DISTINCT,
and payload bytes are decoded by tokenising their hex form, so agreement
between the two is a real check. Tests compare each Spark query with these.
"""

from __future__ import annotations

# UTF-8 repair on the hex form of a payload. One token is a well-formed UTF-8
# sequence (group 1), a truncated prefix of one (group 2, replaced by a single
# U+FFFD), or any other single byte (group 3, replaced by U+FFFD).
_VALID_UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_TRUNCATED_UTF8_HEX = (
    "E0[AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)


def _decoded(col: str) -> str:
    tokens = f"({_VALID_UTF8_HEX})|({_TRUNCATED_UTF8_HEX})|([0-9A-F]{{2}})"
    marked = f"regexp_replace(hex({col}), '{tokens}', '\\1<\\2\\3>', 'g')"
    cleaned = f"regexp_replace(regexp_replace({marked}, '<>', '', 'g'), '<[0-9A-F]+>', 'EFBFBD', 'g')"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE decode(unhex({cleaned})) END"


# Unicode White_Space characters at the start or end of a text (RE2 syntax).
_WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_SPACE = f"^{_WS_CLASS}+|{_WS_CLASS}+$"

_UTC_DATE = "CAST(timezone('UTC', {}) AS DATE)"

# Distinct records of the three feeds with decoded text and disposition.
SCREENED_CTE = f"""
raw AS (
  SELECT * FROM event_records UNION ALL SELECT * FROM closure_records UNION ALL SELECT * FROM parameter_records
),
distinct_raw AS (SELECT DISTINCT * FROM raw),
screened AS (
  SELECT *, {_decoded('value')} AS text FROM distinct_raw
),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN topic = 'organization-closure-date' THEN 'ok'
         WHEN regexp_matches(text, '-[^-]') THEN 'ok'
         ELSE 'malformed' END AS disposition
  FROM screened
)"""

# Typed events and updates ingested from the usable records.
INGESTED_CTE = (
    SCREENED_CTE
    + f""",
ev AS (
  SELECT split_part(text, '-', 1) AS organization, split_part(text, '-', 2) AS value,
         "timestamp" AS ts, "offset" * 65536 + "partition" AS seq
  FROM classified WHERE topic = 'event' AND disposition = 'ok'
),
cl AS (
  SELECT text AS organization, {_UTC_DATE.format('"timestamp"')} AS closure_date,
         "timestamp" AS ts, "offset" * 65536 + "partition" AS seq
  FROM classified WHERE topic = 'organization-closure-date' AND disposition = 'ok'
),
pr AS (
  SELECT split_part(text, '-', 1) AS organization, [split_part(text, '-', 2)] AS rules,
         "timestamp" AS ts, "offset" * 65536 + "partition" AS seq
  FROM classified WHERE topic = 'organization-parameters' AND disposition = 'ok'
)"""
)

_DEFAULT_TS = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

SEEDED_CTE = f""",
cl_seeded AS (
  SELECT organization, closure_date, ts, seq FROM cl
  UNION ALL SELECT organization, closure_date, {_DEFAULT_TS}, -1 FROM default_config WHERE closure_date IS NOT NULL
),
pr_seeded AS (
  SELECT organization, rules, ts, seq FROM pr
  UNION ALL SELECT organization, rules, {_DEFAULT_TS}, -1 FROM default_config WHERE rules IS NOT NULL
)"""

TYPED_CTE = """,
cl_typed AS (SELECT DISTINCT * FROM closure_changes),
pr_typed AS (SELECT DISTINCT * FROM rule_changes)"""


def _verdicts(name: str, events: str, closures: str, rules: str, mode: str) -> str:
    """CTE ``name`` judging ``events`` against ``closures`` and ``rules``.

    mode 'asof': the latest update with ts <= event ts (ties on ts by seq);
    mode 'final': the latest update over the whole feed.
    """
    if mode == "asof":
        cl_pick = f"(SELECT DISTINCT ON (organization, ts) * FROM {closures} ORDER BY organization, ts, seq DESC)"
        pr_pick = f"(SELECT DISTINCT ON (organization, ts) * FROM {rules} ORDER BY organization, ts, seq DESC)"
        joins = (
            f"ASOF LEFT JOIN {cl_pick} c ON e.organization = c.organization AND e.ts >= c.ts\n"
            f"  ASOF LEFT JOIN {pr_pick} r ON e.organization = r.organization AND e.ts >= r.ts"
        )
    else:
        cl_pick = f"(SELECT DISTINCT ON (organization) * FROM {closures} ORDER BY organization, ts DESC, seq DESC)"
        pr_pick = f"(SELECT DISTINCT ON (organization) * FROM {rules} ORDER BY organization, ts DESC, seq DESC)"
        joins = (
            f"LEFT JOIN {cl_pick} c ON e.organization = c.organization\n"
            f"  LEFT JOIN {pr_pick} r ON e.organization = r.organization"
        )
    return f""",
{name}_seen AS (
  SELECT e.organization, e.value, e.ts, e.seq,
         (c.organization IS NOT NULL AND c.closure_date IS NOT NULL) AS configured,
         c.closure_date, c.seq AS closure_seq, r.rules, r.seq AS rules_seq
  FROM {events} e
  {joins}
),
{name} AS (
  SELECT organization, value, ts, seq,
    CASE WHEN NOT configured THEN NULL ELSE rules END AS parameters,
    CASE WHEN NOT configured THEN 'unconfigured'
         WHEN rules IS NULL OR len(rules) = 0 THEN 'no_rules'
         WHEN list_contains(rules, value) THEN 'valid'
         ELSE 'mismatch' END AS status,
    configured, rules
  FROM {name}_seen
),
{name}_out AS (
  SELECT organization, value, ts, seq, parameters, status = 'valid' AS valid,
    CASE WHEN status = 'unconfigured'
           THEN 'Event with value ' || value || ' was discarded because organization ' || organization || ' is not configured'
         WHEN status = 'no_rules'
           THEN 'Event with value ' || value || ' was discarded because ' || organization
                || ' parameters does not match with ' || CASE WHEN rules IS NULL THEN '' ELSE 'List()' END
         END AS error,
    status
  FROM {name}
)"""


REPLAY_CTE = INGESTED_CTE + _verdicts("replay", "ev", "cl", "pr", "asof")
_OUT = "SELECT organization, value, ts, seq, parameters, valid, error, status FROM {}"

SCREENED_RECORDS_SQL = (
    "WITH" + SCREENED_CTE + "\nSELECT topic, partition, \"offset\", \"timestamp\", text, disposition FROM classified"
)
QUARANTINED_RECORDS_SQL = (
    "WITH"
    + SCREENED_CTE
    + "\nSELECT topic, partition, \"offset\", \"timestamp\", value AS raw_value, text, disposition AS reason"
    " FROM classified WHERE disposition <> 'ok'"
)
DEDUPED_RECORDS_SQL = "SELECT DISTINCT * FROM (" + (
    "SELECT * FROM event_records UNION ALL SELECT * FROM closure_records UNION ALL SELECT * FROM parameter_records"
) + ")"
ALL_RECORDS_SQL = (
    "SELECT * FROM event_records UNION ALL SELECT * FROM closure_records UNION ALL SELECT * FROM parameter_records"
)
INGESTED_EVENTS_SQL = "WITH" + INGESTED_CTE + "\nSELECT * FROM ev"
INGESTED_CLOSURES_SQL = "WITH" + INGESTED_CTE + "\nSELECT * FROM cl"
INGESTED_PARAMETERS_SQL = "WITH" + INGESTED_CTE + "\nSELECT * FROM pr"
SEEDED_CLOSURES_SQL = "WITH" + INGESTED_CTE + SEEDED_CTE + "\nSELECT * FROM cl_seeded"
SEEDED_PARAMETERS_SQL = "WITH" + INGESTED_CTE + SEEDED_CTE + "\nSELECT * FROM pr_seeded"

REPLAY_VERDICTS_SQL = "WITH" + REPLAY_CTE + "\n" + _OUT.format("replay_out")
REPLAY_DEFAULTS_VERDICTS_SQL = (
    "WITH" + INGESTED_CTE + SEEDED_CTE + _verdicts("rd", "ev", "cl_seeded", "pr_seeded", "asof") + "\n" + _OUT.format("rd_out")
)
SNAPSHOT_VERDICTS_SQL = "WITH" + INGESTED_CTE + _verdicts("snap", "ev", "cl", "pr", "final") + "\n" + _OUT.format("snap_out")
SNAPSHOT_DEFAULTS_VERDICTS_SQL = (
    "WITH" + INGESTED_CTE + SEEDED_CTE + _verdicts("sd", "ev", "cl_seeded", "pr_seeded", "final") + "\n" + _OUT.format("sd_out")
)
TYPED_REPLAY_VERDICTS_SQL = (
    "WITH" + INGESTED_CTE + TYPED_CTE + _verdicts("tr", "ev", "cl_typed", "pr_typed", "asof") + "\n" + _OUT.format("tr_out")
)
TYPED_SNAPSHOT_VERDICTS_SQL = (
    "WITH" + INGESTED_CTE + TYPED_CTE + _verdicts("ts_", "ev", "cl_typed", "pr_typed", "final") + "\n" + _OUT.format("ts__out")
)

_BOTH_CTE = INGESTED_CTE + _verdicts("replay", "ev", "cl", "pr", "asof") + _verdicts("snap", "ev", "cl", "pr", "final")

REPROCESSED_FAILURES_SQL = (
    "WITH" + _BOTH_CTE + "\nSELECT a.seq, a.organization, a.value, a.status AS old_status, b.status AS new_status"
    " FROM replay a JOIN snap b USING (seq) WHERE a.status <> 'valid'"
)
REPLAY_SNAPSHOT_DIFFERENCES_SQL = (
    "WITH" + _BOTH_CTE + "\nSELECT a.seq, a.organization, a.value, a.status AS replay_status, b.status AS snapshot_status"
    " FROM replay a JOIN snap b USING (seq) WHERE a.status <> b.status"
)
EVENT_CONFIG_AS_OF_SQL = (
    "WITH" + REPLAY_CTE + "\nSELECT seq, organization, ts, closure_date, closure_seq, rules, rules_seq FROM replay_seen"
)
CLOSURE_GATE_SQL = (
    "WITH" + REPLAY_CTE + "\nSELECT seq, organization, value, ts, CASE WHEN configured THEN NULL ELSE"
    " 'Event with value ' || value || ' was discarded because organization ' || organization || ' is not configured'"
    " END AS error FROM replay_seen"
)
ATTACHED_RULES_SQL = (
    "WITH" + REPLAY_CTE + ",\ngate AS (SELECT seq, organization, value, ts, rules, CASE WHEN configured THEN NULL ELSE"
    " 'Event with value ' || value || ' was discarded because organization ' || organization || ' is not configured'"
    " END AS error FROM replay_seen)\n"
    "SELECT seq, organization, value, ts, CASE WHEN error IS NULL THEN rules END AS parameters, error FROM gate"
)
UNCONFIGURED_DIVERTED_SQL = "SELECT * FROM (" + CLOSURE_GATE_SQL + ") WHERE error IS NOT NULL"
RULE_CHECKS_SQL = (
    "SELECT seq, organization, value, parameters, list_contains(parameters, value) AS valid, CAST(NULL AS VARCHAR) AS error"
    " FROM (" + ATTACHED_RULES_SQL + ") WHERE error IS NULL AND parameters IS NOT NULL AND len(parameters) > 0"
)
MISSING_RULES_SQL = (
    "SELECT seq, organization, value, parameters, 'Event with value ' || value || ' was discarded because ' || organization"
    " || ' parameters does not match with ' || CASE WHEN parameters IS NULL THEN '' ELSE 'List()' END AS error"
    " FROM (" + ATTACHED_RULES_SQL + ") WHERE error IS NULL AND (parameters IS NULL OR len(parameters) = 0)"
)
SUCCESS_ROUTE_SQL = "SELECT * FROM (" + REPLAY_VERDICTS_SQL + ") WHERE valid"
FAILURE_ROUTE_SQL = "SELECT * FROM (" + REPLAY_VERDICTS_SQL + ") WHERE NOT valid"
FAILURE_ROUTE_WITHOUT_UNCONFIGURED_SQL = (
    "SELECT * FROM (" + REPLAY_VERDICTS_SQL + ") WHERE status IN ('no_rules', 'mismatch')"
)
STATUS_COUNTS_SQL = (
    "WITH" + REPLAY_CTE + ",\nstatuses(status) AS (VALUES ('valid'), ('mismatch'), ('no_rules'), ('unconfigured'))\n"
    "SELECT s.status, count(r.seq) AS events FROM statuses s LEFT JOIN replay r USING (status) GROUP BY s.status"
)
ORG_DAY_STATUS_SQL = (
    "WITH" + REPLAY_CTE + f"\nSELECT organization, {_UTC_DATE.format('ts')} AS day, status, count(*) AS events"
    " FROM replay GROUP BY ALL"
)
FAILURE_RATE_BY_ORG_SQL = (
    "WITH" + REPLAY_CTE + "\nSELECT organization, count(*) AS events, count(*) FILTER (WHERE status <> 'valid') AS failures,"
    " (count(*) FILTER (WHERE status <> 'valid'))::DOUBLE / count(*) AS failure_rate FROM replay GROUP BY organization"
)
TOP_MISMATCH_VALUES_SQL = (
    "WITH" + REPLAY_CTE + ",\nc AS (SELECT organization, value, count(*) AS events FROM replay WHERE status = 'mismatch'"
    " GROUP BY ALL),\nr AS (SELECT *, row_number() OVER (PARTITION BY organization ORDER BY events DESC,"
    " value ASC)::INTEGER AS rank_no FROM c)\n"
    "SELECT organization, rank_no, value, events FROM r WHERE rank_no <= 5"
)
UNCONFIGURED_ORGANIZATIONS_SQL = (
    "WITH" + REPLAY_CTE + "\nSELECT organization, count(*) AS unconfigured_events, min(ts) AS first_ts, max(ts) AS last_ts,"
    " organization IN (SELECT organization FROM cl) AS ever_configured"
    " FROM replay WHERE status = 'unconfigured' GROUP BY organization"
)
IDLE_CONFIGURED_ORGANIZATIONS_SQL = (
    "WITH" + INGESTED_CTE + ",\norgs AS (SELECT organization FROM cl UNION SELECT organization FROM pr)\n"
    "SELECT o.organization,"
    " (SELECT count(*) FROM cl WHERE cl.organization = o.organization) AS closure_updates,"
    " (SELECT count(*) FROM pr WHERE pr.organization = o.organization) AS rule_updates"
    " FROM orgs o WHERE o.organization NOT IN (SELECT organization FROM ev)"
)
NEAR_MISS_ORGANIZATIONS_SQL = (
    "WITH" + REPLAY_CTE + ",\nu AS (SELECT organization, count(*) AS events FROM replay WHERE status = 'unconfigured'"
    " GROUP BY organization),\nk AS (SELECT DISTINCT organization AS candidate FROM cl),\n"
    f"core AS (SELECT organization, events, ltrim(regexp_replace(organization, '{_EDGE_SPACE}', '', 'g'), '0') AS c FROM u),\n"
    f"kcore AS (SELECT candidate, ltrim(regexp_replace(candidate, '{_EDGE_SPACE}', '', 'g'), '0') AS c FROM k)\n"
    "SELECT organization, min(candidate) AS candidate, any_value(events) AS events"
    " FROM core JOIN kcore USING (c) WHERE candidate <> organization GROUP BY organization"
)
RULE_USAGE_SQL = (
    "WITH" + INGESTED_CTE + TYPED_CTE + _verdicts("tr", "ev", "cl_typed", "pr_typed", "asof")
    + ",\ncur AS (SELECT DISTINCT ON (organization) * FROM pr_typed ORDER BY organization, ts DESC, seq DESC),\n"
    "words AS (SELECT DISTINCT organization, unnest(rules) AS rule FROM cur)\n"
    "SELECT w.organization, w.rule, count(t.seq) AS events FROM words w LEFT JOIN tr t"
    " ON t.organization = w.organization AND t.value = w.rule AND t.status = 'valid' GROUP BY ALL"
)
HOT_ORGANIZATIONS_SQL = (
    "WITH" + INGESTED_CTE + ",\nc AS (SELECT organization, count(*) AS events FROM ev GROUP BY organization),\n"
    "r AS (SELECT row_number() OVER (ORDER BY events DESC, organization ASC)::INTEGER AS rank_no,"
    " organization, events, events::DOUBLE / (SELECT count(*) FROM ev) AS share FROM c)\n"
    "SELECT * FROM r WHERE rank_no <= 10"
)
CONFIG_CHURN_SQL = (
    "WITH" + INGESTED_CTE + ",\nu AS (\n"
    f"  SELECT organization, {_UTC_DATE.format('ts')} AS day, 1 AS c, 0 AS r, NULL::VARCHAR AS word FROM cl\n"
    f"  UNION ALL SELECT organization, {_UTC_DATE.format('ts')}, 0, 1, rules[1] FROM pr)\n"
    "SELECT organization, day, sum(c)::BIGINT AS closure_updates, sum(r)::BIGINT AS rule_updates,"
    " count(DISTINCT word) AS distinct_rules FROM u GROUP BY ALL"
)
DEFAULT_OVERRIDES_SQL = (
    "WITH" + INGESTED_CTE + SEEDED_CTE + _verdicts("replay", "ev", "cl", "pr", "asof")
    + _verdicts("rd", "ev", "cl_seeded", "pr_seeded", "asof")
    + ",\nchanged AS (SELECT a.organization, count(*) AS n FROM replay a JOIN rd b USING (seq)"
    " WHERE a.status <> b.status GROUP BY a.organization)\n"
    "SELECT d.organization,"
    " (SELECT min(ts) FROM cl WHERE cl.organization = d.organization) AS first_live_closure_ts,"
    " (SELECT min(ts) FROM pr WHERE pr.organization = d.organization) AS first_live_rules_ts,"
    " coalesce((SELECT n FROM changed WHERE changed.organization = d.organization), 0) AS events_changed"
    " FROM default_config d"
)
REVOKED_ORGANIZATIONS_SQL = (
    "WITH" + INGESTED_CTE + TYPED_CTE + ",\ncur AS (SELECT DISTINCT ON (organization) * FROM cl_typed"
    " ORDER BY organization, ts DESC, seq DESC)\n"
    "SELECT c.organization, c.ts AS revoked_at,"
    " (SELECT count(*) FROM ev WHERE ev.organization = c.organization AND ev.ts >= c.ts) AS events_after"
    " FROM cur c WHERE c.closure_date IS NULL"
)

LATEST_CLOSURE_DATES_SQL = (
    "SELECT DISTINCT ON (organization) organization, closure_date, ts, seq FROM closure_changes"
    " ORDER BY organization, ts DESC, seq DESC"
)
LATEST_PARAMETERS_SQL = (
    "SELECT DISTINCT ON (organization) organization, rules, ts, seq FROM rule_changes"
    " ORDER BY organization, ts DESC, seq DESC"
)
TYPED_CURRENT_CONFIG_SQL = (
    f"WITH c AS ({LATEST_CLOSURE_DATES_SQL}), r AS ({LATEST_PARAMETERS_SQL})\n"
    "SELECT organization, c.closure_date, c.seq AS closure_seq, r.rules, r.seq AS rules_seq,"
    " c.closure_date IS NOT NULL AS configured, coalesce(len(r.rules) > 0, false) AS has_rules"
    " FROM c FULL OUTER JOIN r USING (organization)"
)


def _as_of(instant: str) -> str:
    return (
        f"(SELECT organization, c.closure_date, r.rules FROM\n"
        f"  (SELECT DISTINCT ON (organization) * FROM closure_changes WHERE ts <= TIMESTAMPTZ '{instant}'"
        f" ORDER BY organization, ts DESC, seq DESC) c\n"
        f"  FULL OUTER JOIN\n"
        f"  (SELECT DISTINCT ON (organization) * FROM rule_changes WHERE ts <= TIMESTAMPTZ '{instant}'"
        f" ORDER BY organization, ts DESC, seq DESC) r USING (organization))"
    )


CONFIG_AS_OF_SQL = (
    "SELECT organization, closure_date, rules, closure_date IS NOT NULL AS configured FROM "
    + _as_of("2026-10-04 12:00:00+00")
)
CONFIG_CHANGES_BETWEEN_SQL = (
    f"WITH b AS {_as_of('2026-10-02 00:00:00+00')}, a AS {_as_of('2026-10-06 00:00:00+00')}\n"
    "SELECT organization, b.closure_date AS closure_before, a.closure_date AS closure_after,"
    " b.rules AS rules_before, a.rules AS rules_after FROM b FULL OUTER JOIN a USING (organization)"
    " WHERE b.closure_date IS DISTINCT FROM a.closure_date OR b.rules IS DISTINCT FROM a.rules"
)
CLOSURE_HISTORY_SQL = (
    "SELECT organization, seq, row_number() OVER w::INTEGER AS version, closure_date, ts AS valid_from,"
    " lead(ts) OVER w AS valid_to FROM (SELECT DISTINCT * FROM closure_changes)"
    " WINDOW w AS (PARTITION BY organization ORDER BY ts, seq)"
)
RULE_HISTORY_SQL = (
    "SELECT organization, seq, row_number() OVER w::INTEGER AS version, rules, ts AS valid_from,"
    " lead(ts) OVER w AS valid_to FROM (SELECT DISTINCT * FROM rule_changes)"
    " WINDOW w AS (PARTITION BY organization ORDER BY ts, seq)"
)
STALE_UPDATES_SQL = (
    "WITH ch AS (SELECT DISTINCT 'closure' AS kind, organization, seq, ts FROM closure_changes"
    " UNION SELECT DISTINCT 'rules', organization, seq, ts FROM rule_changes),\n"
    "p AS (SELECT *, max(ts) OVER (PARTITION BY kind, organization ORDER BY seq"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_prior_ts FROM ch)\n"
    "SELECT kind, organization, seq, ts, newest_prior_ts FROM p WHERE ts < newest_prior_ts"
)

PARTITION_LOAD_SQL = (
    f"WITH raw AS ({ALL_RECORDS_SQL})\n"
    "SELECT topic, partition, count(*) AS delivered, count(DISTINCT \"offset\") AS records,"
    " count(*) - count(DISTINCT \"offset\") AS copies,"
    " count(DISTINCT \"offset\") FILTER (WHERE value IS NULL) AS tombstones,"
    " min(\"offset\") AS min_offset, max(\"offset\") AS max_offset,"
    " min(\"timestamp\") AS min_timestamp, max(\"timestamp\") AS max_timestamp FROM raw GROUP BY topic, partition"
)
OFFSET_GAPS_SQL = (
    f"WITH o AS (SELECT DISTINCT topic, partition, \"offset\" FROM ({ALL_RECORDS_SQL})),\n"
    "n AS (SELECT *, lead(\"offset\") OVER (PARTITION BY topic, partition ORDER BY \"offset\") AS nx FROM o)\n"
    "SELECT topic, partition, \"offset\" + 1 AS gap_start, nx - 1 AS gap_end, nx - \"offset\" - 1 AS missing"
    " FROM n WHERE nx > \"offset\" + 1"
)
LATE_EVENTS_SQL = (
    "WITH d AS (SELECT DISTINCT partition, \"offset\", \"timestamp\" FROM event_records),\n"
    "p AS (SELECT *, max(\"timestamp\") OVER (PARTITION BY partition ORDER BY \"offset\""
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp FROM d)\n"
    "SELECT partition, \"offset\", \"timestamp\", prior_max_timestamp,"
    " (epoch_us(prior_max_timestamp) - epoch_us(\"timestamp\")) / 1e6 AS lateness_seconds FROM p"
    " WHERE epoch_us(prior_max_timestamp) - epoch_us(\"timestamp\") > 600000000"
)


VERDICT_WINDOW_COUNTS_SQL = (
    "WITH" + REPLAY_CTE + ",\nw AS (SELECT to_timestamp(floor(epoch_us(ts) / 600000000) * 600) AS window_start, status"
    " FROM replay)\nSELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, status, count(*) AS events"
    " FROM w GROUP BY window_start, status"
)
CURRENT_CONFIG_TABLE_SQL = (
    "WITH" + INGESTED_CTE + SEEDED_CTE + ",\n"
    "c AS (SELECT DISTINCT ON (organization) * FROM cl_seeded ORDER BY organization, ts DESC, seq DESC),\n"
    "r AS (SELECT DISTINCT ON (organization) * FROM pr_seeded ORDER BY organization, ts DESC, seq DESC)\n"
    "SELECT organization, c.closure_date, c.ts AS closure_ts, r.rules, r.ts AS rules_ts"
    " FROM c FULL OUTER JOIN r USING (organization)"
)


QUARANTINE_RATE_BY_PARTITION_SQL = (
    "WITH" + SCREENED_CTE + "\nSELECT topic, partition,"
    " to_timestamp(floor(epoch_us(\"timestamp\") / 3600000000) * 3600) AS hour_start, count(*) AS records,"
    " count(*) FILTER (WHERE disposition = 'tombstone') AS tombstones,"
    " count(*) FILTER (WHERE disposition = 'malformed') AS malformed,"
    " (count(*) FILTER (WHERE disposition <> 'ok'))::DOUBLE / count(*) AS quarantine_rate"
    " FROM classified GROUP BY ALL"
)
RULE_COVERAGE_SQL = (
    "WITH" + INGESTED_CTE + _verdicts("snap", "ev", "cl", "pr", "final")
    + ",\npv AS (SELECT organization, value, count(*) AS n, max((status = 'valid')::INTEGER) AS covered"
    " FROM snap WHERE status IN ('valid', 'mismatch') GROUP BY ALL)\n"
    "SELECT organization, sum(n)::BIGINT AS events, sum(n * covered)::BIGINT AS covered_events,"
    " count(*) AS distinct_values, sum(covered)::BIGINT AS covered_values,"
    " sum(n * covered)::DOUBLE / sum(n) AS event_coverage, sum(covered)::DOUBLE / count(*) AS value_coverage"
    " FROM pv GROUP BY organization"
)
BUSY_ORGANIZATIONS_SQL = (
    "WITH" + INGESTED_CTE + ",\nc AS (SELECT organization, count(*) AS events FROM ev GROUP BY organization)\n"
    "SELECT organization, events, events::DOUBLE / (SELECT sum(events) FROM c) AS share FROM c"
    " WHERE events >= 0.01::DOUBLE * (SELECT sum(events) FROM c)"
)
EVENTS_AFTER_CLOSURE_DATE_SQL = (
    "WITH" + INGESTED_CTE + TYPED_CTE + _verdicts("tr", "ev", "cl_typed", "pr_typed", "asof")
    + "\nSELECT organization, closure_date, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts"
    f" FROM tr_seen WHERE closure_date IS NOT NULL AND {_UTC_DATE.format('ts')} > closure_date GROUP BY ALL"
)
ONBOARDING_LAG_SQL = (
    "WITH" + INGESTED_CTE + ",\nfc AS (SELECT organization, min(ts) AS first_closure_ts FROM cl GROUP BY organization)\n"
    "SELECT e.organization, min(e.ts) AS first_event_ts, any_value(fc.first_closure_ts) AS first_closure_ts,"
    " (epoch_us(any_value(fc.first_closure_ts)) - epoch_us(min(e.ts))) / 1e6 AS lag_seconds, count(*) AS events,"
    " count(*) FILTER (WHERE fc.first_closure_ts IS NULL OR e.ts < fc.first_closure_ts) AS events_before_closure"
    " FROM ev e LEFT JOIN fc ON e.organization = fc.organization GROUP BY e.organization"
)


ORACLE = {
    "topic_source": ALL_RECORDS_SQL,
    "dedupe_records": DEDUPED_RECORDS_SQL,
    "screen_records": SCREENED_RECORDS_SQL,
    "quarantine_records": QUARANTINED_RECORDS_SQL,
    "ingest_events": INGESTED_EVENTS_SQL,
    "ingest_closure_dates": INGESTED_CLOSURES_SQL,
    "ingest_parameters": INGESTED_PARAMETERS_SQL,
    "seed_closure_defaults": SEEDED_CLOSURES_SQL,
    "seed_parameter_defaults": SEEDED_PARAMETERS_SQL,
    "validate_replay": REPLAY_VERDICTS_SQL,
    "validate_replay_defaults": REPLAY_DEFAULTS_VERDICTS_SQL,
    "validate_snapshot": SNAPSHOT_VERDICTS_SQL,
    "validate_snapshot_defaults": SNAPSHOT_DEFAULTS_VERDICTS_SQL,
    "validate_replay_typed": TYPED_REPLAY_VERDICTS_SQL,
    "validate_snapshot_typed": TYPED_SNAPSHOT_VERDICTS_SQL,
    "reprocess_failures": REPROCESSED_FAILURES_SQL,
    "replay_snapshot_differences": REPLAY_SNAPSHOT_DIFFERENCES_SQL,
    "config_as_of_events": EVENT_CONFIG_AS_OF_SQL,
    "closure_gate": CLOSURE_GATE_SQL,
    "attach_rules": ATTACHED_RULES_SQL,
    "divert_unconfigured": UNCONFIGURED_DIVERTED_SQL,
    "validate_rules": RULE_CHECKS_SQL,
    "reject_missing_rules": MISSING_RULES_SQL,
    "route_success": SUCCESS_ROUTE_SQL,
    "route_failure": FAILURE_ROUTE_SQL,
    "route_failure_without_unconfigured": FAILURE_ROUTE_WITHOUT_UNCONFIGURED_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "org_day_status": ORG_DAY_STATUS_SQL,
    "failure_rate_by_org": FAILURE_RATE_BY_ORG_SQL,
    "top_mismatch_values": TOP_MISMATCH_VALUES_SQL,
    "unconfigured_organizations": UNCONFIGURED_ORGANIZATIONS_SQL,
    "idle_configured_organizations": IDLE_CONFIGURED_ORGANIZATIONS_SQL,
    "near_miss_organizations": NEAR_MISS_ORGANIZATIONS_SQL,
    "rule_usage": RULE_USAGE_SQL,
    "hot_organizations": HOT_ORGANIZATIONS_SQL,
    "config_churn": CONFIG_CHURN_SQL,
    "default_overrides": DEFAULT_OVERRIDES_SQL,
    "revoked_organizations": REVOKED_ORGANIZATIONS_SQL,
    "latest_closure_dates": LATEST_CLOSURE_DATES_SQL,
    "latest_parameters": LATEST_PARAMETERS_SQL,
    "typed_current_config": TYPED_CURRENT_CONFIG_SQL,
    "config_as_of": CONFIG_AS_OF_SQL,
    "config_changes_between": CONFIG_CHANGES_BETWEEN_SQL,
    "closure_history": CLOSURE_HISTORY_SQL,
    "rule_history": RULE_HISTORY_SQL,
    "stale_updates": STALE_UPDATES_SQL,
    "partition_load": PARTITION_LOAD_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "late_events": LATE_EVENTS_SQL,
    "quarantine_rate_by_partition": QUARANTINE_RATE_BY_PARTITION_SQL,
    "rule_coverage": RULE_COVERAGE_SQL,
    "onboarding_lag": ONBOARDING_LAG_SQL,
    "busy_organizations": BUSY_ORGANIZATIONS_SQL,
    "events_after_closure_date": EVENTS_AFTER_CLOSURE_DATE_SQL,
    "maintain_current_config": CURRENT_CONFIG_TABLE_SQL,
}
