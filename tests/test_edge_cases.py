"""Edge cases on small rows built here (user records below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from tidemark.operators import geo
from tidemark.sinks import tables as S

SCHEMA = ("lsn bigint, op string, source struct<connector:string,db:string,schema:string,"
          "`table`:string,txid:bigint,ts:timestamp_ntz,snapshot:string>, key_json string, "
          "before_json string, after_json string, received_at timestamp_ntz")
T0 = dt.datetime(2025, 1, 1)


def change(lsn, table, after, op="u", key=None, before=None, schema="public", uid=None):
    src = ("pg", "db", schema, table, 1, T0 + dt.timedelta(seconds=lsn), "false")
    key_json = json.dumps(key) if key is not None else (json.dumps({"user_id": uid}) if uid else None)
    after_json = after if (after is None or isinstance(after, str)) else json.dumps(after)
    return (lsn, op, src, key_json, before, after_json, T0 + dt.timedelta(seconds=lsn))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_is_idempotent_and_ignores_stale(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "latest")
    b1 = spark.createDataFrame([("a", 5, "x"), ("b", 1, "y")], "k string, version bigint, v string")
    b2 = spark.createDataFrame([("a", 3, "old"), ("c", 2, "z"), ("b", 4, "new")], "k string, version bigint, v string")
    for batch in (b2, b1, b2, b1):
        S.upsert_latest(batch, path, "k", "version")
    got = {r["k"]: (r["version"], r["v"]) for r in S.read_latest(spark, path, "k", "version").collect()}
    assert got == {"a": (5, "x"), "b": (4, "new"), "c": (2, "z")}


def address_points(spark, rows):
    """Address index rows made up for the tests: (number, street, city, postcode), in file order."""
    return spark.createDataFrame(
        [(i, "Feature", (number, street, city, "CA", postcode)) for i, (number, street, city, postcode) in enumerate(rows, 1)],
        "line_no bigint, type string, properties struct<number:string,street:string,city:string,region:string,postcode:string>")


def test_zip_containment_rules(spark):
    """One address for each rule of the lookup."""
    points = address_points(spark, [
        ("5", "Fig", "Reno", "first"), ("5", "FIG", "Reno", "second"), ("45", "Fig Tree Mews", "Reno", "long"),
        (" 60\t", " Moss Quay\n", "Reno", "trimmed"), ("72B", "Null Island", "Reno", None), (None, None, "Reno", "nobody"),
        ("8", "Old San Jose Mill Lane", "Reno", "reverse"), ("30", "Twin A", "Reno", "tie1"), ("31", "Twin B", "Reno", "tie2")])
    cases = {
        "Flat 5, Fig, SAN JOSE": "first",                  # the first of equal keys, city of the index ignored
        "45 fig, tree mews san jose": "long",              # the longest key, though '5 fig' is in it too
        "c/o X 60 moss quay - San Jose": "trimmed",        # white space around the index's fields
        "72b Null Island (San Jose)": "",                  # a match without a postcode
        "San Jose Mill": "reverse",                        # an address inside a key
        "31 Twin B / 30 Twin A / San Jose": "tie1",        # equally long keys: the lower line
        "45 Fig Tree Mews, Reno": "00000",                 # outside the city
        "San, Jose": "reverse",                            # commas do not count
        "1 Unknown Rd, San Jose": "00000",                 # no key
    }
    addresses = spark.createDataFrame(list(enumerate(cases)), "user_id bigint, address string")
    got = {r["address"]: r["zipcode"] for r in geo.zip_contains_lookup(addresses, geo.zip_index_first_wins(points)).collect()}
    assert got == cases


def test_exact_postcode_rules(spark):
    """One address for each rule of the exact lookup."""
    points = address_points(spark, [("5", "Fig", "Reno", "first"), ("5", "fig", "RENO", "last"), (" 6", "Fig", "Reno", "untrimmed"),
                                    ("7", "Fig", "Elko", None)])
    cases = {"5 FIG, Reno, ca": "last", "6 Fig, Reno, CA": "UNKNOWN", " 6 Fig, Reno, CA": "untrimmed", "7 Fig, Elko, CA": "",
             "5 Fig, Elko, CA": "UNKNOWN", "5 Fig, Reno": "UNKNOWN", "5 Fig,Reno,CA": "UNKNOWN", "5 Fig, Reno, CA, US": "UNKNOWN"}
    addresses = spark.createDataFrame(list(enumerate(cases)), "user_id bigint, address string")
    got = {r["address"]: r["postcode"] for r in geo.postcode_exact_lookup(addresses, geo.postcode_index_last_wins(points)).collect()}
    assert got == cases
