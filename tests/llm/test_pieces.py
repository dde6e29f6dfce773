"""Token ids of the merge kind against the public library that defines them. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tidemark.llm import pieces

LETTERS = "aabcdeeehinorst   ▁\n\t.,é日𐍈\x00ﷺ�0123<>_"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_ids_and_decoded_text_equal_the_library_s(model_file):
    with open(model_file, "rb") as f:
        own = pieces.PieceBpe(f.read())
    library = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    tokens = [t for t in own.tokens if t]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, n)))
             for letters, n in ((LETTERS, 60), (tokens, 12), ("abcdehinorst", 300)) for _ in range(1500)]
    texts += ["", " ", "a" * 20_000, " " * 3000, "　 x", "<0x41><s></s>", "𐍈" * 50]
    for text, ids in zip(texts, library.encode(texts, num_threads=1)):
        assert own.encode(text).tolist() == ids, text
        assert own.decode(ids) == library.decode(ids), text


def test_every_row_is_encoded(spark, model_file):
    rows = [(1, "Two words", "x"), (1, "Two words", "x"), (2, None, "y"), (3, "", None), (None, "z" * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.tokenized(docs, model_file).collect()
    assert sorted((r["doc_id"] or 0, r["decoded"]) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert all((r["ids"] == []) == (r["decoded"] == "") for r in found)
    assert pieces.tokenized(docs.limit(0), model_file).count() == 0
