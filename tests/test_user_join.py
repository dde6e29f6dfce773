"""The user join, its streaming form and the enriched builder against brute-force answers."""

from __future__ import annotations

import datetime as dt

from conftest import by_key, table_rows

import brute
from tidemark.plans import users

SECTIONS = brute.SECTIONS


def _compare(got: dict, want: dict, cols):
    assert set(got) == set(want)
    for k, w in want.items():
        for c in cols:
            assert got[k][c] == w[c], (k, c, got[k][c], w[c])


def test_business_event_join_batch(spark, data_dir):
    want = brute.business_event_join(table_rows(data_dir, "user_changes"))
    got = by_key(users.business_event_join_batch(spark, data_dir), "user_id", SECTIONS)
    _compare(got, want, SECTIONS)


def test_user_state_as_of(spark, data_dir):
    want = brute.business_event_join(table_rows(data_dir, "user_changes"),
                                     as_of=dt.datetime(2025, 4, 1))
    got = by_key(users.user_state_as_of(spark, data_dir), "user_id", SECTIONS)
    _compare(got, want, SECTIONS)


def test_current_enriched_users(spark, data_dir):
    want = brute.current_enriched(table_rows(data_dir, "user_changes"),
                                  table_rows(data_dir, "address_points"))
    got = by_key(users.current_enriched_users(spark, data_dir), "user_id", SECTIONS)
    _compare(got, want, SECTIONS + ("zipcode",))
