"""Text operators on tables without rows, and shards of many groups. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tidemark.llm import (bpe, chat, fingerprint, language, mixing, near_duplicates, page_text, quality, sharding,
                          toxicity)

DOCS = "doc_id long, text string, lang string, source string"


def toxic(docs):
    labels = docs.selectExpr("doc_id", "1 as toxic")
    sample = toxicity.labelled_sample(docs, labels).collect()
    return toxicity.tagged(docs, toxicity.learn([r["text"] for r in sample], [bool(r["toxic"]) for r in sample]))


def tokens(docs):
    return bpe.with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


@pytest.mark.parametrize("work", [
    quality.keep_good, language.keep_identified, near_duplicates.keep_one_of_each, mixing.repeat_by_weight, tokens, toxic,
    fingerprint.with_fingerprint, sharding.balanced_shards])
def test_no_documents(spark, work):
    assert work(spark.createDataFrame([], DOCS)).collect() == []


def test_no_pages_and_no_messages(spark):
    assert page_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
    assert chat.chat_texts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_shards_of_many_groups(spark):
    texts = [f"text {i} " + "x" * (i * i % 977) for i in range(4000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5000 + i, texts[i % 40]) for i in range(1000)]
    rows += [rows[0], (None, None), (None, "")]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert len(found) == len(rows)
    slots, sizes, shards_of = defaultdict(list), defaultdict(int), defaultdict(set)
    text_of = dict(rows)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        shards_of[text_of[r["doc_id"]] or ""].add(r["shard"])
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    assert sum(sizes.values()) == sum(len(t or "") + sharding.ROW_BYTES for _, t in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 0.001 * sum(sizes.values())
