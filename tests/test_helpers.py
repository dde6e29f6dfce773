"""Column helpers and the skew-safe previous-row lookup against plain Python."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from tidemark.functions import jsonx as J
from tidemark.operators.common import with_previous


@pytest.mark.parametrize("buckets", [1, 2, 7, 4096])
def test_with_previous_matches_sorting(spark, buckets):
    rng = random.Random(buckets)
    # One hot key holds most rows, packed into a narrow range of positions.
    rows = [(0, 1000 + i, rng.random() < 0.5) for i in range(300)]
    rows += [(k, rng.randrange(10**6), rng.random() < 0.5) for k in range(1, 40) for _ in range(rng.randrange(1, 6))]
    rows = list({(k, o): (k, o, v) for k, o, v in rows}.values())
    df = spark.createDataFrame(rows, "k bigint, o bigint, v boolean")
    got = {(r["k"], r["o"]): (r["prev_has"], r["prev_v"])
           for r in with_previous(df, "k", "o", "v", buckets=buckets).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((o, v) for kk, o, v in rows if kk == k)
        for i, (o, v) in enumerate(seq):
            want[(k, o)] = (True, seq[i - 1][1]) if i else (False, None)
    assert got == want


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(min_value=-2**70, max_value=2**70)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=12)
    | st.from_regex(r"-?[0-9]{1,22}", fullmatch=True),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=5)


@settings(max_examples=100, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=30))
def test_exact_long_is_exact(spark, values):
    texts = [json.dumps({"user_id": v}) for v in values] + ['{"x": 1}', "not json"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["u"] for r in df.select("i", J.exact_long(J.field(J.parse("t"), "user_id")).alias("u")).collect()}
    for i, t in enumerate(texts):
        v, ok = brute.loads(t)
        want = brute.exact(v.get("user_id")) if ok and isinstance(v, dict) else None
        assert got[i] == want, t
