"""Jobs that load, replay and normalise, against plain-Python answers on the stored tables."""

from __future__ import annotations

import json
import os

import brute
from conftest import by_key, table_rows
from pyspark.sql import functions as F

from tidemark.plans import capture, events, tables, users
from tidemark.sinks import tables as S

SECTIONS = brute.SECTIONS


def sections_of(row) -> tuple:
    return tuple(row[s] for s in SECTIONS)


def test_consent_enrich(spark, data_dir):
    answers = {r["user_id"]: r["doNotSellMyDataConsent"] for r in table_rows(data_dir, "consent_policy")}
    got = by_key(users.consent_enrich(spark, data_dir), "user_id", ["privacy"])
    rows = table_rows(data_dir, "user_privacy")
    assert len(got) == len(rows)
    for r in rows:
        want = json.loads(r["privacy"])
        if answers.get(r["user_id"]) is not None and isinstance(want, dict):
            want["doNotSellMyDataConsent"] = answers[r["user_id"]]
        assert got[r["user_id"]]["privacy"] == want


def test_event_publish(spark, data_dir):
    current = brute.current_enriched(table_rows(data_dir, "user_changes"), table_rows(data_dir, "address_points"))
    want = {str(u): {"user_id": u} | {s: r[s] for s in SECTIONS if r[s] is not None} for u, r in current.items()}
    got = by_key(users.event_publish(spark, data_dir), "msg_key", ["msg_value"])
    assert {k: r["msg_value"] for k, r in got.items()} == want


def test_ingest_lag_quantiles(spark, data_dir):
    lags: dict = {}
    for c in brute.section_changes(table_rows(data_dir, "user_changes")):
        lags.setdefault(c["section"], []).append((c["received_at"] - c["ts"]).total_seconds())
    got = by_key(capture.ingest_lag_quantiles(spark, data_dir), "section")
    assert set(got) == set(lags)
    for section, found in lags.items():
        row = got[section]
        assert row["n"] == len(found) and 0 <= row["late"] <= row["n"]
        for column, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            below, upto = (sum(x < row[column] + e for x in found) / len(found) for e in (-1e-6, 1e-6))
            assert below <= share + 0.01 and upto >= share - 0.01


def test_processing_timestamps(spark, data_dir):
    rows = events.processing_timestamps(spark, data_dir).select("event_time", "ingestion_ts").distinct().collect()
    assert [(str(r[0]), str(r[1])) for r in rows] == [(events.REPLAY_CLOCK,) * 2]
    live = events.processing_timestamps(spark, data_dir, clock=None)
    assert live.filter("event_time <> ingestion_ts").count() == 0 and live.select("event_time").distinct().count() == 1


def test_section_loads_stamp_missing_times(spark, data_dir):
    stored = {("privacy", r["user_id"]): r for r in table_rows(data_dir, "user_privacy")}
    inserted = {("privacy", r["user_id"]): r for r in tables.section_insert(spark, data_dir).collect()}
    everything = {(s, r["user_id"]): {**r, "payload": r[s]} for s in SECTIONS for r in table_rows(data_dir, f"user_{s}")}
    loaded = {(r["section"], r["user_id"]): r for r in tables.section_tables_load(spark, data_dir).collect()}
    for want, got, column in ((stored, inserted, "privacy"), (everything, loaded, "payload")):
        assert set(got) == set(want)
        assert all(got[k][column] == r[column] and got[k]["updated_at"] == (r["updated_at"] or got[k]["updated_at"])
                   for k, r in want.items())
        assert len({got[k]["updated_at"] for k, r in want.items() if r["updated_at"] is None} | {None}) <= 2
        assert all(r["updated_at"] is not None for r in got.values())


def test_existing_keys_are_refused(spark, tmp_path):
    path = os.path.join(tmp_path, "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows.filter("k = 1").write.parquet(path)
    fresh, refused = S.insert_new_keys(spark, rows, path, ["k"])
    assert ([r["k"] for r in fresh.collect()], [r["k"] for r in refused.collect()]) == ([2], [1])


def test_user_key_normalize(spark, data_dir):
    want = {}
    for c in brute.section_changes(table_rows(data_dir, "user_changes")):
        if c["section"] == "profile" and c["is_obj"]:
            record = dict(c["after"])
            user = brute.exact(record["id"] if record.get("id", record) is not record else record.get("user_id"))
            record.pop("id", None)
            want[c["lsn"]] = (user, record | {"user_id": user})
    got = by_key(users.user_key_normalize(spark, data_dir), "lsn", ["record"])
    assert want and {k: (r["user_id"], r["record"]) for k, r in got.items()} == want


def test_a_compacted_table_reads_the_same(spark, tmp_path):
    path, compact = str(tmp_path / "t"), str(tmp_path / "compact")
    rows = spark.createDataFrame([("a", 1, False), ("b", 1, False), ("a", 2, False), ("b", 3, True), ("c", None, False)],
                                 "k string, version int, _deleted boolean")
    for version in (1, 2, 3):
        S.upsert_latest(rows.filter(F.col("version") == version), path, "k", "version")
    S.compact_latest(spark, path, compact, "k", "version")
    S.upsert_latest(rows.filter("version = 1"), compact, "k", "version")
    assert spark.read.parquet(compact).count() == 4
    for table in (path, compact):
        assert [tuple(r) for r in S.read_latest(spark, table, "k", "version").collect()] == [("a", 2)]
