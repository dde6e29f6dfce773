"""Audience exports, checkout features, schema drift, data exports and nearest houses, against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import brute
import pytest
from conftest import by_key, table_rows

from tidemark.operators import audience, checkouts, streets
from tidemark.operators.common import totals_before
from tidemark.plans import addresses, campaigns

DAY = dt.timedelta(days=1)
KINDS = {"logins": "login", "page_views": "page_view", "initiated": "checkout_initiated", "completed": "checkout_completed"}


def shareable(rows, before: dt.datetime) -> dict:
    found = {}
    for user, event in brute.latest_events([r for r in rows if r["kafka_ts"] < before]).items():
        c, profile, privacy = brute.campaign(event), event["profile"], event["privacy"]
        if c["eligibleAt"] is not None and privacy.get("doNotSellMyDataConsent") == "OPT_IN":
            zipcode = profile.get("zipcode") if isinstance(profile, dict) else None
            found[user] = (c["email"], None if zipcode is None else brute.jtext(zipcode), c["preferredTime"], c["campaignSegment"])
    return found


def test_audience_sync(spark, data_dir, tmp_path):
    rows = table_rows(data_dir, "business_events")
    old, new = (shareable(rows, dt.datetime.fromisoformat(t)) for t in (campaigns.LAST_EXPORT, campaigns.THIS_EXPORT))
    want = {u: ("remove", None, None, None, None) if u not in new else ("update" if u in old else "add", *new[u])
            for u in {*old, *new} if old.get(u) != new.get(u)}
    got = {u: tuple(r.values())[1:] for u, r in by_key(campaigns.audience_sync(spark, data_dir, root=str(tmp_path)), "userId").items()}
    assert got == want
    assert {r["userId"] for r in spark.read.parquet(str(tmp_path / "changes")).collect()} == set(want)


def test_only_an_exact_opt_in_is_shared(spark):
    # Users, answers and times made up for the test.
    def event(user, day, answer, email="a@example.org", consent=True):
        privacy = {"gdpr_consent": True, "marketing_consent": consent, "consent_timestamp": "2025-01-01T00:00:00Z", "doNotSellMyDataConsent": answer}
        return user, day, {"user_id": user, "profile": {"email": email}, "privacy": privacy}

    events = [event("join", 1, "OPT_OUT"), event("join", 3, "OPT_IN"), event("leave", 1, "OPT_IN"), event("leave", 3, "opt_in"),
              event("same", 1, "OPT_IN"), event("same", 3, "OPT_IN"), event("moved", 1, "OPT_IN"), event("moved", 3, "OPT_IN", "A@example.org"),
              event("null", 3, None), event("late", 5, "OPT_IN"), event("withdrawn", 1, "OPT_IN"), event("withdrawn", 3, "OPT_IN", consent=False)]
    rows = [("t", 0, i, u, json.dumps(v), dt.datetime(2025, 1, day)) for i, (u, day, v) in enumerate(events)]
    landed = spark.createDataFrame(rows + rows[:3], "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, kafka_ts timestamp_ntz")
    found = {r["userId"]: (r["change"], r["email"]) for r in audience.audience_changes(landed, "2025-01-02", "2025-01-05").collect()}
    assert found == {"join": ("add", "a@example.org"), "leave": ("remove", None), "moved": ("update", "A@example.org"), "withdrawn": ("remove", None)}


def expected_features(activity, changes) -> dict:
    rows = [r for r in brute.dedupe_activity(activity)]
    newest = max(r["occurred_at"] for r in rows)
    times = defaultdict(list)
    for r in rows:
        times[r["user_id"], brute.clean_type(r["activity_type"])].append(r["occurred_at"])
    versions = defaultdict(list)
    for c in brute.accepted(brute.section_changes(changes)):
        versions[c["user_id"], c["section"]].append(c)
    want = {}
    for r in rows:
        user, t = r["user_id"], r["occurred_at"]
        if user is None or brute.clean_type(r["activity_type"]) != "checkout_initiated":
            continue

        def field(section, name, kind):
            last = max((c for c in versions[user, section] if c["ts"] <= t), key=lambda c: c["lsn"], default={"value": None})["value"]
            value = last.get(name) if isinstance(last, dict) else None
            return value if isinstance(value, kind) else None

        counts = [sum(t - 30 * DAY <= s < t for s in times[user, kind]) for kind in KINDS.values()]
        done = any(t <= s <= t + DAY for s in times[user, "checkout_completed"])
        want[r["activity_id"]] = (user, t, *counts, field("preferences", "language", str), field("preferences", "timezone", str),
                                  field("privacy", "marketing_consent", bool), done if newest - t >= DAY else None)
    return want


def test_checkout_features(spark, data_dir):
    want = expected_features(table_rows(data_dir, "user_activity"), table_rows(data_dir, "user_changes"))
    got = {k: tuple(r.values())[1:] for k, r in by_key(campaigns.checkout_features(spark, data_dir), "activity_id").items()}
    assert want and got == want


def test_checkout_features_at_the_ends_of_their_periods(spark):
    # Activity made up for the test: days and microseconds after the start.
    start = dt.datetime(2025, 3, 1)
    rows = [(1, 1, "login", 0, 0), (2, 1, "login", 0, -1), (3, 1, "checkout_initiated", 30, 0), (4, 1, "login", 30, 0),
            (5, 1, "checkout_completed", 31, 0), (6, 2, "checkout_initiated", 30, 0), (7, 2, "checkout_completed", 31, 1),
            (8, 3, "checkout_initiated", 30, 0), (9, 3, " Checkout_Completed", 30, 0), (10, 3, "checkout_initiated", 31, 2), (11, None, "login", 32, 1)]
    activity = [{"activity_id": i, "user_id": u, "activity_type": t, "occurred_at": start + d * DAY + dt.timedelta(microseconds=m)} for i, u, t, d, m in rows]
    schema = "activity_id bigint, user_id bigint, activity_type string, occurred_at timestamp_ntz"
    table = spark.createDataFrame([tuple(r.values()) for r in activity], schema)
    changes = spark.createDataFrame([], "lsn bigint, op string, source struct<schema: string, table: string, ts: timestamp_ntz>, "
                                        "key_json string, before_json string, after_json string, received_at timestamp_ntz")
    got = {k: tuple(r.values())[1:] for k, r in by_key(checkouts.checkout_features(table, changes), "activity_id").items()}
    assert got == expected_features(activity, [])
    assert [got[i][-1] for i in (3, 6, 8, 10)] == [True, False, True, None] and got[3][2] == 1
    assert checkouts.checkout_features(table.limit(0), changes).count() == 0


@pytest.mark.parametrize("buckets", [1, 5])
def test_totals_before(spark, buckets):
    rows = [(i % 3, i // 4, (i * 7) % 11 if i % 5 else None) for i in range(60)]
    found = totals_before(spark.createDataFrame(rows, "k int, o bigint, v bigint"), "k", "o", ["v"], buckets).collect()
    want = [(k, o, sum(v or 0 for a, b, v in rows if a == k and b < o)) for k, o, _ in rows]
    assert sorted(map(tuple, found)) == sorted(want)


def exported(value):
    """A stored value as the export writes it: times as text, without nulls."""
    if isinstance(value, dict):
        return {k: exported(v) for k, v in value.items() if v is not None}
    return value.strftime("%Y-%m-%dT%H:%M:%S.%f") if isinstance(value, dt.datetime) else value


def nearest(address: str, points) -> tuple:
    """The ZIP code and number of the house nearest to an address, by trying every house."""
    def clean(text):
        text = re.sub("[\x00-\x20]+", " ", text.lower().replace(",", "")).strip(" ")
        return " ".join(streets.SHORT_WORDS.get(w, w) for w in text.split(" "))

    a, found = clean(address), []
    for p in points:
        at = p["properties"] or {}
        city, street, number, postcode = (clean(at.get(c) or "") for c in ("city", "street", "number", "postcode"))
        start = re.match("([0-9]{1,9}) ", a)
        if (start and city == "san jose" and re.fullmatch("[0-9]{1,9}", number) and street and postcode
                and (a[start.end():] + " ").startswith(street + " ")):
            found.append((-len(street), abs(int(number) - int(start[1])), int(number), p["line_no"], brute.jtrim(at["postcode"])))
    return (min(found)[4], min(found)[2]) if found else ("00000", None)


def test_zip_nearest_house(spark, data_dir):
    points = table_rows(data_dir, "address_points")
    index = brute.zip_index(points)
    want = {u: (a, *nearest(a, points)) for u, a in brute.profile_addresses(table_rows(data_dir, "user_profile")).items()
            if a is not None and brute.zip_outcome(a, index)[0] == "unmatched"}
    got = {u: tuple(r.values())[1:] for u, r in by_key(addresses.zip_nearest_house(spark, data_dir), "user_id").items()}
    assert got == want


def test_nearest_house_rules(spark):
    # Houses and addresses made up for the test.
    houses = [("10", "Elm Street", "1"), ("20", "elm st", " 2\t"), ("20", "Elm St", "9"), ("7", "Elm St North", "3"), ("x", "Elm St", "4"), ("15", "Elm St", "")]
    points = [{"line_no": i, "properties": {"number": n, "street": s, "city": "San Jose", "region": "CA", "postcode": p}} for i, (n, s, p) in enumerate(houses)]
    table = spark.createDataFrame([(p["line_no"], tuple(p["properties"].values())) for p in points],
                                  "line_no bigint, properties struct<number: string, street: string, city: string, region: string, postcode: string>")
    asked = ["15 Elm  Street, San Jose", "16 elm st san jose", "99 ELM ST. San Jose", "900 Elm St North San Jose", "3 Elm St Northern, San Jose", "Elm St San Jose", "1234567890 Elm St San Jose"]
    found = streets.zip_nearest_house(spark.createDataFrame(list(enumerate(asked)), "user_id bigint, address string"), table)
    got = {r["address"]: (r["zipcode"], r["house_number"]) for r in found.collect()}
    assert got == {a: nearest(a, points) for a in asked}
    assert [got[a][0] for a in asked[:5]] == ["1", "2", "00000", "3", "1"]
