"""The dataset's tree against one built in plain Python. All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size string, tree string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict, n_chars: int | None) -> str:
    values = (row["doc_id"], row["source"], row["lang"], n_chars, row["text"])
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def root_of_all(rows: list[dict], changed: int | None = None) -> tuple[str, dict]:
    """The dataset's root and each language's, with one more character for the document ``changed``."""
    leaves: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        more = row["doc_id"] == changed and row["n_chars"] is not None
        leaves.setdefault(row["lang"], []).append(leaf_of(row, row["n_chars"] + 1 if more else row["n_chars"]))
    subroots = {lang: root_of(found) for lang, found in leaves.items()}
    order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    return root_of([subroots[lang] for lang in order]), subroots


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_versions_and_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    langs = [None, "", "é", "en", "en", "en", "z"]
    rows = [dict(zip(COLUMNS, (i * 3, [None, "", "text é", "a" * 9][i % 4], langs[i % 7] if i < 40 else "en", "s" if i % 3 else None,
                               i if i % 5 else None))) for i in range(61)]
    docs = spark.createDataFrame([(*(r[c] for c in COLUMNS), "x", "y", "z") for r in rows], SCHEMA)
    changed = F.col("doc_id") % 4 == 0
    found = {r["doc_id"]: r for r in manifest.manifest(docs, F.col("n_chars") + changed.cast("int")).collect()}
    root, subroots = root_of_all(rows)
    assert len(found) == len(rows)
    for row in rows:
        got = found[row["doc_id"]]
        assert (got["leaf"], got["subroot"], got["root"]) == (leaf_of(row, row["n_chars"]), subroots[row["lang"]], root)
        tampered = row["doc_id"] % 4 == 0 and row["n_chars"] is not None
        assert got["folded_root"] == root_of_all(rows, row["doc_id"] if tampered else None)[0]
        # A version holds new nodes above its leaf only, the last of them its root.
        assert len(got["new_nodes"]) == (len(got["siblings"]) if tampered else 0)
        assert not tampered or got["new_nodes"][-1] == got["folded_root"] != root


def test_a_single_document_and_none(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "", "", "")], SCHEMA)
    (row,) = manifest.manifest(one, F.col("n_chars") + 1).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == hashed("-" * 5) and row["siblings"] == []
    assert manifest.manifest(one.limit(0), F.col("n_chars")).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(2**60 + 1, "t", "en", "s", 1, "", "", "")] * 3 + [(None, "t", "en", "s", 1, "", "", "")]
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA), F.col("n_chars")).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0] + [2**60 + 1] * 3
    assert all(r["folded_root"] == r["root"] for r in found)
