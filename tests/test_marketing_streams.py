"""Marketing shapes, linked accounts, approximate metrics and streaming counters."""

from __future__ import annotations

import datetime as dt

from conftest import by_key, table_rows

import brute
from tidemark.plans import metrics, tables


def _naive(t):
    return None if t is None else t.replace(tzinfo=None)


def test_marketing_and_campaign(spark, data_dir):
    cur = brute.current_enriched(table_rows(data_dir, "user_changes"), table_rows(data_dir, "address_points"))
    got = by_key(metrics.marketing_profile(spark, data_dir), "user_id")
    assert set(got) == set(cur)
    for u, rec in cur.items():
        w = brute.marketing(rec)
        g = got[u]
        assert g["zipcode"] == rec["zipcode"]
        for c in ("email", "notification_time", "marketing_consent"):
            assert g[c] == w[c], (u, c)
        assert _naive(g["eligibleAt"]) == w["eligibleAt"], u
    got = by_key(metrics.campaign_profile(spark, data_dir), "userId")
    for u, rec in cur.items():
        w = brute.campaign(rec)
        g = got[str(u)]
        for c in ("email", "preferredTime", "marketingConsent", "campaignSegment"):
            assert g[c] == w[c], (u, c)
        assert _naive(g["eligibleAt"]) == w["eligibleAt"], u


def test_refresh_from_events(spark, data_dir):
    latest = brute.latest_events(table_rows(data_dir, "business_events"))
    got = by_key(tables.campaign_profile_refresh(spark, data_dir), "userId")
    assert set(got) == set(latest)
    for u, e in latest.items():
        w = brute.campaign(e)
        for c in ("email", "preferredTime", "marketingConsent", "campaignSegment"):
            assert got[u][c] == w[c], (u, c)
    got = by_key(tables.marketing_profile_refresh(spark, data_dir), "user_id")
    want = {int(u): e for u, e in latest.items() if brute.exact(u) is not None}
    assert set(got) == set(want)
    for u, e in want.items():
        w = brute.marketing(e)
        for c in ("email", "notification_time", "marketing_consent"):
            assert got[u][c] == w[c], (u, c)


def test_link_clusters(spark, data_dir):
    want = brute.link_clusters(table_rows(data_dir, "user_profile"))
    got = by_key(metrics.account_link_clusters(spark, data_dir), "user_id")
    assert {k: (v["cluster_id"], v["size"]) for k, v in got.items()} == want


def test_approximate_metrics(spark, data_dir):
    act = brute.dedupe_activity(table_rows(data_dir, "user_activity"))
    days = {}
    for r in act:
        if r["user_id"] is not None:
            days.setdefault(r["occurred_at"].date(), set()).add(r["user_id"])
    got = by_key(metrics.approx_daily_active_users(spark, data_dir), "day")
    assert set(got) == set(days)
    for d, users in days.items():
        assert abs(got[d]["active_users"] - len(users)) <= 0.05 * len(users) + 1e-9
    scores = {}
    for r in table_rows(data_dir, "user_compliance"):
        v, ok = brute.loads(r["compliance"])
        if ok and isinstance(v, dict) and brute.is_num(v.get("aml_score")) and 0 <= v["aml_score"] <= 100:
            k = v.get("kyc_status") if isinstance(v.get("kyc_status"), str) else None
            scores.setdefault(k, []).append(float(v["aml_score"]))
    got = by_key(metrics.approx_aml_score_quantiles(spark, data_dir), "kyc_status")
    assert {k: v["n"] for k, v in got.items()} == {k: len(v) for k, v in scores.items()}
    for k, xs in scores.items():
        xs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = xs[max(0, int((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int((q + 0.01) * len(xs)) + 1)]
            assert lo <= got[k][col] <= hi, (k, col)
