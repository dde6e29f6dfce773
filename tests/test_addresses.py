"""Address indexes and lookups against brute-force answers."""

from __future__ import annotations

from conftest import by_key, table_rows

import brute
from tidemark.plans import addresses, users


def test_indexes(spark, data_dir):
    pts = table_rows(data_dir, "address_points")
    first = by_key(addresses.zip_index_first_wins(spark, data_dir), "key")
    assert {k: (v["postcode"], v["first_line"]) for k, v in first.items()} == brute.zip_index(pts)
    last = by_key(addresses.postcode_index_last_wins(spark, data_dir), "key")
    assert {k: (v["postcode"], v["last_line"]) for k, v in last.items()} == brute.exact_index(pts)


def test_zip_lookups(spark, data_dir):
    pts = table_rows(data_dir, "address_points")
    addrs = brute.profile_addresses(table_rows(data_dir, "user_profile"))
    idx = brute.zip_index(pts)
    got = by_key(addresses.zip_contains_lookup(spark, data_dir), "user_id")
    assert {k: v["zipcode"] for k, v in got.items()} == {u: brute.zip_outcome(a, idx)[1] for u, a in addrs.items()}
    ex = brute.exact_index(pts)
    got = by_key(addresses.postcode_exact_lookup(spark, data_dir), "user_id")
    assert {k: v["postcode"] for k, v in got.items()} == {u: brute.postcode_exact(a, ex) for u, a in addrs.items()}
    cov = by_key(addresses.zip_enrichment_coverage(spark, data_dir), "outcome")
    counts = {}
    for a in addrs.values():
        o = brute.zip_outcome(a, idx)[0]
        counts[o] = counts.get(o, 0) + 1
    assert {k: v["users"] for k, v in cov.items()} == counts
    assert abs(sum(v["share"] for v in cov.values()) - 1.0) < 1e-9


def test_gate_and_scan(spark, data_dir):
    profiles = table_rows(data_dir, "user_profile")
    addrs = brute.profile_addresses(profiles)
    got = by_key(addresses.address_gate(spark, data_dir), "user_id")
    assert set(got) == {r["user_id"] for r in profiles}
    for u, g in got.items():
        a = addrs.get(u)
        assert g["passes"] == (None if a is None else "san jose" in a.lower().replace(",", ""))
    pts = table_rows(data_dir, "address_points")
    lines = by_key(addresses.geojson_lines_scan(spark, data_dir), "line_no")
    assert set(lines) == {r["line_no"] for r in pts if r["properties"] is not None}


def test_compose(spark, data_dir):
    tables = {s: table_rows(data_dir, f"user_{s}") for s in brute.SECTIONS}
    got = by_key(users.orphan_sections(spark, data_dir), "user_id")
    assert {k: v["sections"] for k, v in got.items()} == brute.orphan_sections(tables)
    view = by_key(users.full_user_view(spark, data_dir), "user_id")
    assert set(view) == {r["user_id"] for r in tables["profile"]}
    merged = by_key(users.section_merge(spark, data_dir), "user_id", ["privacy"])
    want = brute.section_merge(tables["profile"], table_rows(data_dir, "user_changes"))
    assert {k: (v["present"], v["privacy"]) for k, v in merged.items()} == want


def test_profile_enrich(spark, data_dir):
    from conftest import parsed

    profiles = table_rows(data_dir, "user_profile")
    idx = brute.zip_index(table_rows(data_dir, "address_points"))
    got = by_key(users.profile_enrich(spark, data_dir), "user_id", ["profile"])
    want = {}
    for r in profiles:
        v, ok = brute.loads(r["profile"])
        if ok and isinstance(v, dict) and isinstance(v.get("address"), str):
            z = brute.zip_outcome(v["address"], idx)[1]
            want[r["user_id"]] = (dict(v, zipcode=z), z)
    assert {k: (v["profile"], v["zipcode"]) for k, v in got.items()} == want
    assert parsed(None) is None


def test_lines_file_reader_keeps_file_order(spark, data_dir, tmp_path):
    """Indexes built from a line-delimited GeoJSON file, read in several splits,
    equal those built from the stored table (first and last postcode per key)."""
    import json

    from tidemark.operators import geo
    from tidemark.sources.geojson import geojson_lines_read

    pts = sorted(table_rows(data_dir, "address_points"), key=lambda r: r["line_no"])
    path = tmp_path / "points.geojson"
    with open(path, "w") as f:
        for r in pts:
            f.write(json.dumps({"type": r["type"], "properties": r["properties"]}) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        feats = geojson_lines_read(spark, str(path))
        first = {r["key"]: r["postcode"] for r in geo.zip_index_first_wins(feats, "ord").collect()}
        last = {r["key"]: r["postcode"] for r in geo.postcode_index_last_wins(feats, "ord").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == {k: v[0] for k, v in brute.zip_index(pts).items()}
    assert last == {k: v[0] for k, v in brute.exact_index(pts).items()}
