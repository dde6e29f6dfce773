"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app_name="tidemark-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield s


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


# Table folders the suite runs on; TEST_SCALES (comma-separated) can widen it, e.g. to sf0.01.
SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def data_dir(request):
    return os.path.join(data_root(), request.param)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def parsed(v):
    """A JSON text column value as its parsed value; text that is not JSON as itself."""
    if v is None:
        return None
    try:
        return json.loads(v)
    except ValueError:
        return v


def by_key(df, key, json_cols=()):
    """Rows of a DataFrame as {key: row dict}, JSON columns parsed."""
    out = {}
    keys = key if isinstance(key, (list, tuple)) else [key]
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            d[c] = parsed(d[c])
        k = tuple(d[c] for c in keys) if len(keys) > 1 else d[keys[0]]
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out
