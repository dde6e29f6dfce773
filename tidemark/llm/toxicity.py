"""Toxicity: a conditional random field marks toxic words in whole texts.

Only whole documents are labelled, so the words to learn from are found first:
in a toxic document, those words and word beginnings that toxic documents use
far more often than others do. The field learns these tokens in their
surroundings. Its forward-backward marginals give each document's score and the
places of the offending words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.crf import Crf, Words, find_spans, find_words
from tidemark.llm.staging import limit_text_batches
from tidemark.sources.tables import read_table

#: Labelled documents to learn from: about so many toxic ones, and so many times as many others.
TOXIC_SAMPLE, OTHERS = 600, 4
#: Longest text in that sample, so that it fits the driver.
SAMPLE_CHARS = 20_000
#: Letters of the word beginnings that are looked at besides whole words.
BEGINNINGS = (4, 5)
#: How much likelier a toxic document must be to use a word that is labelled toxic (natural logarithm).
LEAST_ODDS = 3.0


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) for a bounded, repeatable choice of the labelled documents.

    ``labels`` has doc_id and toxic; documents without a label, text or id are not used.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    most = F.when(F.col("toxic") == 1, TOXIC_SAMPLE / max(1, counts.get(1, 0))).otherwise(
        TOXIC_SAMPLE * OTHERS / max(1, counts.get(0, 0)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    few = chosen.filter(place < most)  # a few thousand ids, however many labels there are
    return (docs.filter(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(few), "doc_id")
            .orderBy("doc_id").select("text", "toxic"))


def without_copies(texts: list[list[str]]) -> list[int]:
    """Numbers of the texts that are no near copy of an earlier one.

    Copies of one toxic text would make all its words look toxic. Near copies share some of their
    phrases with the smallest hashes.
    """
    seen: set[int] = set()
    kept = []
    for i, words in enumerate(texts):
        phrases = {crc32(" ".join(words[j:j + 3]).encode()) for j in range(max(1, len(words) - 2))}
        least = nsmallest(8, phrases)
        if len(seen.intersection(least)) < 2:
            kept.append(i)
        seen.update(least)
    return kept


def toxic_tokens(texts: list[list[str]], toxic: list[bool]) -> list[set[str]]:
    """The words of each text that mark it as toxic; none for other texts.

    A word counts by itself or by its beginning, where toxic texts use it so much more often that
    chance among all words seen does not explain it.
    """
    def keys(word: str) -> list[str]:
        return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]

    used = {True: Counter(), False: Counter()}
    for words, label in zip(texts, toxic):
        used[label].update({key for word in set(words) for key in keys(word)})
    share = sum(toxic) / max(1, len(toxic))
    chance = math.log(len(used[True] | used[False]) + 1)

    def tells(key: str) -> bool:
        t, c = used[True][key], used[False][key]
        odds = math.log((t + 0.5) / (c + 0.5) * (1 - share) / share)
        gain = sum(n * math.log(n / ((t + c) * p)) for n, p in ((t, share), (c, 1 - share)) if n)
        return odds > LEAST_ODDS and gain > chance

    telling = {key for key in used[True] if tells(key)} if 0 < share < 1 else set()
    return [{w for w in set(words) if not telling.isdisjoint(keys(w))} if label else set()
            for words, label in zip(texts, toxic)]


def learn(texts: list[str], toxic: list[bool]) -> Crf | None:
    """Fit the field to labelled texts; nothing is learned where no word tells them apart."""
    split = [find_words(t) for t in texts]
    single = without_copies(split)
    split, toxic = [split[i] for i in single], [toxic[i] for i in single]
    tokens = toxic_tokens(split, toxic)
    if not any(tokens):
        return None
    used = [i for i, (found, label) in enumerate(zip(tokens, toxic)) if found or not label]
    words = Words.of(split[i] for i in used)
    number = {w: n for n, w in enumerate(words.distinct)}
    labels = np.zeros(words.numbers.shape, np.int64)
    for row, text in enumerate(words.text_of):
        if tokens[used[text]]:
            labels[row] = np.isin(words.numbers[row], [number[w] for w in tokens[used[text]]]) & words.there[row]
    # All stretches with a toxic word, and a few times as many of the others.
    hit = labels.any(1)
    keep = hit | (np.random.default_rng(0).random(len(hit)) < 2 * OTHERS * hit.sum() / max(1, (~hit).sum()))
    return Crf.fit(words.only(keep), labels[keep], 2, steps=20, rate=0.3)


def text_scores(crf: Crf | None, texts: list[str]) -> tuple[np.ndarray, Words, np.ndarray]:
    """Score of each text, its words and each word's probability of being toxic.

    A text is as toxic as its most toxic word.
    """
    words = Words.of(find_words(t) for t in texts)
    score = np.zeros(len(texts))
    if crf is None or not words.distinct:
        return score, words, np.zeros(words.numbers.shape)
    toxic = crf.marginals(words)[:, :, 1] * words.there
    np.maximum.at(score, words.text_of, toxic.max(1))
    return np.clip(score, 0, 1), words, toxic


def tagged(docs: DataFrame, crf: Crf | None) -> DataFrame:
    """(doc_id, score, spans) for each row of ``docs``: spans are (start, end) in code points of toxic words.

    A null or empty text, or one without letters, scores 0 and has no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(crf)
    limit_text_batches(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            score, words, toxic = text_scores(model.value, texts)
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            hits = toxic >= 0.5
            for text in np.unique(words.text_of[hits.any(1)]):
                rows = words.text_of == text
                places = find_spans(texts[text])
                spans[text] = [places[i] for i in np.flatnonzero(hits[rows][words.there[rows]])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score,
                                "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Returns doc_id, held_out (its label was not learned from), score, predicted and spans.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    sample = labelled_sample(docs, labels).collect()
    crf = learn([r["text"] for r in sample], [r["toxic"] == 1 for r in sample])
    return tagged(docs, crf).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
