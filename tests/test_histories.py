"""Jobs over histories of users, events and campaigns, against plain-Python answers on the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import brute
import pytest
from conftest import by_key, table_rows
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators import checkouts, enrich
from tidemark.operators.common import greatest_so_far
from tidemark.plans import campaigns, events, tables
from tidemark.sources import events as EV
from tidemark.sources import topic

SECTIONS = brute.SECTIONS


def same(value) -> str:
    """Text that is equal for values that are equal as JSON."""
    def plain(v):
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v

    return json.dumps(plain(value), sort_keys=True)


def versions(rows) -> list[dict]:
    """Accepted upserts and deletes in log order."""
    changes = brute.section_changes(rows)
    deletes = [c for c in changes if c["op"] == "d" and c["user_id"] is not None]
    return sorted(brute.accepted(changes) + deletes, key=lambda c: c["lsn"])


def test_equal_json_is_written_alike(spark):
    # Pairs made up for the test: equal, equal, different, different.
    pairs = [('{"b":35.0,"a":[1,{"d":1,"c":null}]}', ' {"a": [1, {"c": null, "d": 1.00}], "b": 35}'), ("7", "7.0"),
             ('{"a":"X "}', '{"a":"x "}'), ("[1,2]", "[2,1]")]
    found = spark.createDataFrame(pairs, "a string, b string").select((J.canonical("a") == J.canonical("b")).alias("same"))
    assert [r["same"] for r in found.collect()] == [True, True, False, False]
    # The mark that ends the checked text is no way to append to it.
    tricks = spark.createDataFrame([('{"a":1},"~end~"',), ('{"a":1}',)], "t string").select(J.is_object_text("t").alias("ok"))
    assert [r["ok"] for r in tricks.collect()] == [False, True]


@pytest.mark.parametrize("buckets", [1, 5])
def test_greatest_so_far(spark, buckets):
    rows = [(i % 3, i // 4, (i * 7) % 11 if i % 5 else None) for i in range(60)]
    found = greatest_so_far(spark.createDataFrame(rows, "k int, o int, v int"), "k", "o", ["v"], buckets).collect()
    want = [(k, o, max((v for a, b, v in rows if a == k and b <= o and v is not None), default=None)) for k, o, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_zip_backfill(spark, data_dir, tmp_path):
    def winner(address, index):
        a = address.lower().replace(",", "")
        found = [(len(k), -line, k, postcode) for k, (postcode, line) in index.items() if k in a or a in k]
        return max(found)[2:] if found and "san jose" in a else (None, "00000")

    old, new = (brute.zip_index(table_rows(data_dir, t)) for t in ("address_points", "address_points_next"))
    latest = brute.latest_events(table_rows(data_dir, "business_events"))
    want = {}
    for user, event in latest.items():
        profile = event["profile"]
        if isinstance(profile, dict) and isinstance(profile.get("address"), str):
            before, after = winner(profile["address"], old), winner(profile["address"], new)
            if before != after:
                want[user] = (before[0], after[0], before[1], after[1], same({**profile, "zipcode": after[1]}))
    got = by_key(tables.zip_backfill(spark, data_dir, str(tmp_path)), "user_id", ["profile"])
    assert {u: (r["old_key"], r["new_key"], r["old_zipcode"], r["new_zipcode"], same(r["profile"])) for u, r in got.items()} == want
    stored = by_key(spark.read.parquet(str(tmp_path / "latest")), "user_id", SECTIONS)
    assert {u: same(r["profile"]) for u, r in stored.items()} == {
        u: want[u][-1] if u in want else same(e["profile"]) for u, e in latest.items()}
    assert {u: same(r["privacy"]) for u, r in stored.items()} == {u: same(e["privacy"]) for u, e in latest.items()}


def test_backfill_of_swapped_indexes_selects_the_same_users(spark):
    # Addresses and index rows made up for the test.
    index = "key string, postcode string, first_line bigint"
    old = spark.createDataFrame([("4 elm row", "1", 1), ("4 elm", "2", 2), ("7 oak way", "3", 3)], index)
    new = spark.createDataFrame([("4 elm", "2", 9), ("7 oak way", "3", 1), ("8 ash", "4", 2)], index)
    latest = spark.createDataFrame([(u, json.dumps({"address": f"{a}, San Jose"})) for u, a in (
        ("a", "4 Elm Row"), ("b", "4 Elm Hill"), ("c", "7 Oak Way"), ("d", "8 Ash"))] + [("e", "{}"), ("f", None)], "user_id string, profile string")
    for pair in ((old, new), (new, old)):
        assert {r["user_id"] for r in enrich.zip_backfill(latest, *pair).collect()} == {"a", "d"}


def test_event_topic_exchange(spark, data_dir):
    accepted, _ = brute.events(table_rows(data_dir, "business_events"))
    got = by_key(events.event_topic_exchange(spark, data_dir), ["topic", "partition", "offset"], SECTIONS)
    assert {k: (r["user_id"], r["timestamp"], *[same(r[s]) for s in SECTIONS]) for k, r in got.items()} == {
        k: (e["user_id"], e["ts"], *[same(e[s]) for s in SECTIONS]) for k, e in accepted.items()}


def test_records_keep_texts_and_reject_what_is_none(spark):
    # Messages made up for the test, the last record corrupted on purpose.
    at = dt.datetime(2025, 1, 1)
    texts = [("kéy ", '{"user_id": 1, "profile": {"name": "Zoë 😀 "}}'), (None, '{"user_id": "2"}'), ("k", None), ("k", "{"), ("k", '{"a":1}')]
    landed = spark.createDataFrame([("t", 0, i, *kv, at) for i, kv in enumerate(texts)],
                                   "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, kafka_ts timestamp_ntz")
    records = topic.to_records(landed)
    assert dict(records.dtypes)["value"] == "binary"
    broken = records.filter("offset = 0").withColumns({"offset": F.lit(9).cast("bigint"), "value": F.unhex(F.lit("7BFF7D"))})
    found = {r["kafka_offset"]: r for r in topic.from_records(records.unionByName(broken)).collect()}
    assert [(found[i]["msg_key"], found[i]["msg_value"]) for i in range(5)] == texts
    assert [found[i]["reason"] for i in (0, 1, 2, 3, 4, 9)] == [None, None, "tombstone", "bad_json", "no_user_id", "not_text"]
    assert set(landed.columns) <= set(topic.from_records(records).columns) and EV.MESSAGE_ID[0] in landed.columns


def audience(data_dir) -> dict:
    latest = brute.latest_events(table_rows(data_dir, "business_events"))
    found = {u: brute.campaign(e) for u, e in latest.items()}
    return {u: c for u, c in found.items() if c["eligibleAt"] is not None}


def test_abandoned_checkouts(spark, data_dir):
    rows = brute.dedupe_activity(table_rows(data_dir, "user_activity"))
    users, newest, day = audience(data_dir), max(r["occurred_at"] for r in rows), dt.timedelta(days=1)
    done = defaultdict(list)
    for r in rows:
        if brute.clean_type(r["activity_type"]) == "checkout_completed":
            done[r["user_id"]].append(r["occurred_at"])
    want = {r["activity_id"]: (r["user_id"], r["occurred_at"], users[str(r["user_id"])]["email"], users[str(r["user_id"])]["preferredTime"])
            for r in rows if brute.clean_type(r["activity_type"]) == "checkout_initiated" and str(r["user_id"]) in users
            and newest - r["occurred_at"] >= day
            and not any(r["occurred_at"] <= t <= r["occurred_at"] + day for t in done[r["user_id"]])}
    got = by_key(campaigns.abandoned_checkouts(spark, data_dir), "activity_id")
    assert {k: (r["user_id"], r["initiated_at"], r["email"], r["preferredTime"]) for k, r in got.items()} == want


def test_a_checkout_closes_at_both_ends_of_its_day(spark):
    # Activity made up for the test: (id, user, type, hours and microseconds after the start).
    start = dt.datetime(2025, 3, 1)
    rows = [(1, 1, "checkout_initiated", 0, 0), (2, 1, " Checkout_Completed", 0, 0), (3, 2, "checkout_initiated", 0, 0),
            (4, 2, "checkout_completed", 24, 0), (5, 3, "checkout_initiated", 0, 0), (6, 3, "checkout_completed", 24, 1),
            (7, 4, "checkout_initiated", 1, 0), (8, 4, "checkout_completed", 0, 0), (9, 5, "checkout_initiated", 24, 1),
            (10, 5, "checkout_initiated", 24, 2), (11, None, "login", 48, 1), (7, 4, "checkout_initiated", 1, 0)]
    activity = spark.createDataFrame([(i, u, t, start + dt.timedelta(hours=h, microseconds=m)) for i, u, t, h, m in rows],
                                     "activity_id bigint, user_id bigint, activity_type string, occurred_at timestamp_ntz")
    users = spark.createDataFrame([(str(u), None, None, start) for u in range(1, 6)],
                                  "userId string, email string, preferredTime string, eligibleAt timestamp")
    found = [r["activity_id"] for r in checkouts.abandoned_checkouts(activity, users).collect()]
    assert sorted(found) == [5, 7, 9]
    assert checkouts.abandoned_checkouts(activity.limit(0), users).count() == 0


def test_campaign_performance(spark, data_dir):
    rows = brute.dedupe_activity(table_rows(data_dir, "user_activity"))
    users = audience(data_dir)
    want: dict = defaultdict(lambda: [0, set(), 0, 0, 0])
    for c in users.values():
        want[c["campaignSegment"]][0] += 1
    kinds = ["login", "checkout_initiated", "checkout_completed"]
    for r in rows:
        c = users.get(str(r["user_id"]))
        if c and r["occurred_at"] >= c["eligibleAt"]:
            counts = want[c["campaignSegment"]]
            counts[1].add(r["user_id"])
            kind = brute.clean_type(r["activity_type"])
            if kind in kinds:
                counts[2 + kinds.index(kind)] += 1
    got = by_key(campaigns.campaign_performance(spark, data_dir), "campaignSegment")
    assert {k: tuple(r.values())[1:] for k, r in got.items()} == {
        k: (n, len(active), *counts, (Decimal(counts[2]) / counts[1]).quantize(Decimal("0.000001"), ROUND_HALF_UP) if counts[1] else None)
        for k, (n, active, *counts) in want.items()}
