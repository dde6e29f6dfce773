"""Contract validators, engagement metrics, event jobs and wide rows against brute-force answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import by_key, table_rows

import brute
from tidemark.plans import events, metrics, tables


@pytest.mark.parametrize("section", brute.SECTIONS)
def test_validators(spark, data_dir, section):
    rows = table_rows(data_dir, f"user_{section}")
    fn = getattr(metrics, f"validate_{section}")
    got = by_key(fn(spark, data_dir), "user_id")
    want = {r["user_id"]: brute.violations(section, r[section]) for r in rows}
    assert {k: v["violations"] for k, v in got.items()} == want
    assert all(v["valid"] == (v["violations"] == []) for v in got.values())


def test_engagement(spark, data_dir):
    act = table_rows(data_dir, "user_activity")
    got = by_key(metrics.login_counts(spark, data_dir), "user_id")
    assert {k: v["login_count"] for k, v in got.items()} == brute.login_counts(act)
    got = by_key(metrics.active_users_by_timezone(spark, data_dir), "preferences_timezone")
    want = brute.active_by_timezone(act, table_rows(data_dir, "user_preferences"),
                                    dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))
    assert {k: v["active_users"] for k, v in got.items()} == want
    row = metrics.conversion_rate(spark, data_dir).collect()[0]
    com, ini = brute.conversion(act)
    assert (row["completed"], row["initiated"]) == (com, ini)
    if ini:
        assert row["conversion_rate"] == (Decimal(com) / Decimal(ini)).quantize(Decimal("0.000001"))


def test_event_jobs(spark, data_dir):
    rows = table_rows(data_dir, "business_events")
    acc, rej = brute.events(rows)
    got = by_key(events.event_quarantine(spark, data_dir), ["topic", "kafka_partition", "kafka_offset"])
    assert {k: v["reason"] for k, v in got.items()} == rej
    latest = brute.latest_events(rows)
    got = by_key(tables.latest_upsert(spark, data_dir), "user_id", brute.SECTIONS)
    assert {k: v["version"] for k, v in got.items()} == {k: v["version"] for k, v in latest.items()}
    for k, w in latest.items():
        for s in brute.SECTIONS:
            assert got[k][s] == w[s], (k, s)
    flat = events.event_flatten(spark, data_dir)
    assert flat.count() == len({(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows})


def test_wide_rows(spark, data_dir):
    log = table_rows(data_dir, "wide_row_log")
    want = brute.wide_state(log, with_deletes=True)
    got = by_key(tables.wide_row_maintain(spark, data_dir), "user_id")
    assert set(got) == set(want)
    for k, w in want.items():
        for c in brute.WIDE + ("last_write_ts",):
            assert got[k][c] == w[c], (k, c)
    want_u = brute.wide_state(log, with_deletes=False)
    got_u = by_key(tables.wide_row_upsert(spark, data_dir), "user_id")
    assert {k: tuple(v[c] for c in brute.WIDE) for k, v in got_u.items()} == \
        {k: tuple(v[c] for c in brute.WIDE) for k, v in want_u.items()}
    before = brute.wide_state(log, with_deletes=True, before=dt.datetime(2025, 4, 1))
    changes = {}
    for u in set(before) | set(want):
        for c in brute.WIDE:
            o = before.get(u, {}).get(c)
            n = want.get(u, {}).get(c)
            if o != n:
                changes[(u, c)] = (o, n)
    got_c = by_key(tables.wide_row_changes(spark, data_dir), ["user_id", "column_name"])
    assert {k: (v["old_value"], v["new_value"]) for k, v in got_c.items()} == changes
