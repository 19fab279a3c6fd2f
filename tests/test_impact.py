"""Effects of configuration against a plain event-by-event simulation of the feeds."""

from __future__ import annotations

from collections import defaultdict

from rulegate.operators.records import ingest_events
from rulegate.plans import impact, validation
from rulegate.sources.tables import Tables


def last(updates, ts):
    """The last (ts, seq, payload) up to and including an instant."""
    return max((u for u in updates if u[0] <= ts), key=lambda u: u[:2], default=None)


def by_org(df, payload):
    out = defaultdict(dict)
    for r in df.collect():
        out[r.organization][r.seq] = (r.ts, r.seq, r[payload])
    return defaultdict(list, {org: list(own.values()) for org, own in out.items()})


def status(closures, rules, value, ts):
    closure, rule = last(closures, ts), last(rules, ts)
    if closure is None or closure[2] is None:
        return "unconfigured"
    if rule is None or not rule[2]:
        return "no_rules"
    return "valid" if value in rule[2] else "mismatch"


def test_late_event_verdicts(spark, small_dir):
    tables = Tables(spark, small_dir)
    feeds = validation.recorded_feeds(tables)
    closures, rules = by_org(feeds.closures, "closure_date"), by_org(feeds.rules, "rules")
    want, times, newest = {}, {}, {}
    for partition, offset, ts in sorted({(r.partition, r.offset, r.timestamp) for r in tables.event_records().collect()}):
        newest[partition] = times[partition, offset] = max(ts, newest.get(partition, ts))
    for e in ingest_events(tables.event_records(), keep_position=True).collect():
        own = closures[e.organization], rules[e.organization], e.value
        arrival = times[e.partition, e.offset]
        pair = status(*own, e.ts), status(*own, arrival)
        if pair[0] != pair[1]:
            want[e.seq] = (e.organization, e.value, e.ts, arrival, *pair)
    got = impact.late_event_verdicts(spark, small_dir).collect()
    assert want and len(got) == len(want)
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_rule_change_impact(spark, small_dir):
    feeds = validation.typed_feeds(Tables(spark, small_dir))
    closures, rules = by_org(feeds.closures, "closure_date"), by_org(feeds.rules, "rules")
    want, before = {}, {}
    for org, own in rules.items():
        previous = []
        for ts, seq, words in sorted(own, key=lambda u: u[:2]):
            want[seq], before[seq] = [org, ts, 0, 0, 0, 0], previous
            previous = words
    for e in feeds.events.collect():
        change = last(rules[e.organization], e.ts)
        if change and status(closures[e.organization], rules[e.organization], e.value, e.ts) != "unconfigured":
            now, then = e.value in change[2], e.value in before[change[1]]
            for place, hit in enumerate((True, now, now and not then, then and not now), 2):
                want[change[1]][place] += hit
    got = impact.rule_change_impact(spark, small_dir).collect()
    assert len(got) == len(want) and {r[0]: list(r[1:]) for r in got} == want


def test_configuration_outages(spark, small_dir):
    feeds = validation.typed_feeds(Tables(spark, small_dir))
    closures, rules = by_org(feeds.closures, "closure_date"), by_org(feeds.rules, "rules")
    events = defaultdict(list)
    for e in feeds.events.collect():
        events[e.organization].append(e.ts)
    want = set()
    for org in set(closures) | set(rules):
        was_open, start = False, None
        for ts in sorted({u[0] for u in closures[org] + rules[org]}) + [None]:
            now = ts and status(closures[org], rules[org], "", ts)
            is_open = now in ("valid", "mismatch")
            if start and (is_open or ts is None):
                n = sum(start[0] <= t and (ts is None or t < ts) for t in events[org])
                want.add((org, start[0], ts, start[1], n))
                start = None
            elif was_open and not is_open and ts:
                start = (ts, now)
            was_open = is_open
    got = impact.configuration_outages(spark, small_dir).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
