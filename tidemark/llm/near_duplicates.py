"""Near duplicates by improved consistent weighted sampling.

A text is a weighted set of its phrases of five words: how often each occurs,
times how rare it is among all documents. Rarity comes from a counting sketch
that every task fills for its documents and that adds up to one small table.
Consistent weighted sampling draws phrases so that two texts draw the same one
with a probability equal to their weighted Jaccard similarity. Texts that agree
on a band of draws meet in a bucket, where each is compared with a leader by its
exact similarity, so a bucket of any size costs one comparison for each text.
Texts unlike a leader are joined with the others by their rarest phrases, which
misses no similar pair. Similar texts are linked, and linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import limit_text_batches, stage
from tidemark.operators.links import connected_components
from tidemark.sources.tables import read_table

PHRASE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A pair of similarity 0.8 agrees on one of 12 bands of 4 draws with probability 0.998.
BANDS, BAND_DRAWS = 12, 4
#: Share of its weight that a text can lack in common with a similar one, and with one at least as heavy.
MOST_APART, MOST_APART_LIGHTER = 1 - MIN_SIMILARITY, (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
#: Counters of the sketch of phrase frequencies, and the pieces in which it is added up.
COUNTERS, PIECES = 1 << 18, 16
#: Texts handled together at most, and bytes of them (a longer text is handled alone).
MOST_TEXTS, BLOCK_BYTES = 1000, 200_000

_P = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(5)
#: A word is a run of these bytes of a lower-case text: ASCII letters, digits and all other scripts.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_TURNS = _rng.integers(1, 1 << 63, BANDS * BAND_DRAWS, np.uint64) | np.uint64(1)
#: Draws of r, 1/r, beta and ln(c) - r, with r and c from Gamma(2, 1) and beta uniform; phrases hash to a row.
_R = _rng.gamma(2, 1, 1 << 16)
_DRAWS = np.stack([_R, 1 / _R, _rng.random(1 << 16), np.log(_rng.gamma(2, 1, 1 << 16)) - _R], 1).astype(np.float32)
#: The same rows as single items, which are picked faster.
_DRAW_ROWS = _DRAWS.view(np.complex128).ravel()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _P
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def phrases(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct phrases of up to 1024 texts: (text, phrase hash, times), sorted by text and hash.

    A text of fewer than five words is one phrase; one without words has none.
    """
    encoded = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    raw = np.frombuffer(b"".join(encoded), np.uint8)
    inside = np.concatenate([[False], _IN_WORD[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The sum of byte values times the powers of an odd number, from each word's start.
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw))) if starts[0] == 0 else \
        np.arange(len(raw)) - np.concatenate([np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(starts, append=len(raw)))])
    values = np.where(inside[1:], _BYTE[raw] * (2 * place.astype(np.uint64) + np.uint64(1)), np.uint64(0))
    words = _mixed(np.add.reduceat(values, starts))
    bounds = np.cumsum([0, *map(len, encoded)])
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts)), counts)
    found = words.copy()
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    for k in range(1, PHRASE_WORDS):
        more = np.flatnonzero(left > k)
        found[more] += _mixed(words[more + k] + np.uint64(k))
    keep = (left >= PHRASE_WORDS) | ((np.repeat(counts, counts) < PHRASE_WORDS) & (left == np.repeat(counts, counts)))
    key = np.sort((text[keep].astype(np.uint64) << np.uint64(54)) | (_mixed(found[keep]) >> np.uint64(10)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return (key[new] >> np.uint64(54)).astype(np.int64), _mixed(key[new] << np.uint64(10)), np.diff(new, append=len(key))


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts to handle together."""
    start, size = 0, 0
    for end, text in enumerate(texts):
        if end > start and (size + len(text) > BLOCK_BYTES or end - start >= MOST_TEXTS):
            yield start, end
            start, size = end, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


@dataclass
class PhraseWeights:
    """How rare phrases are: counts of documents by hashed phrase, and the number of documents."""

    counts: np.ndarray
    documents: int

    def weights(self, phrase: np.ndarray, times: np.ndarray) -> np.ndarray:
        seen = self.counts[(phrase >> np.uint64(46)).astype(np.int64)]
        return (times * np.log1p((self.documents + 1) / (seen + 1))).astype(np.float32)

    def draws(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the texts with words: their numbers, total weights and draws (text, BANDS * BAND_DRAWS)."""
        text, phrase, times = phrases(texts)
        if not len(text):
            return text, np.zeros(0), np.zeros((0, len(_TURNS)), np.int64)
        weight = self.weights(phrase, times)
        log_weight = np.log(weight)
        firsts = np.flatnonzero(np.diff(text, prepend=-1))
        found = np.empty((len(firsts), len(_TURNS)), np.int64)
        for k, turn in enumerate(_TURNS):
            turned = phrase * turn
            row = _DRAW_ROWS.take((turned >> np.uint64(48)).view(np.int64)).view(np.float32).reshape(-1, 4)
            t = np.floor(log_weight * row[:, 1] + row[:, 2])
            value = (row[:, 3] - row[:, 0] * (t - row[:, 2])) * np.float32(1 << 20)
            name = turned.astype(np.uint32) ^ (t.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
            best = np.minimum.reduceat((value.astype(np.int32).astype(np.int64) << 32) | name, firsts)
            found[:, k] = best & 0xFFFFFFFF
        return text[firsts], np.add.reduceat(weight, firsts).astype(float), found

    def rarest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The rarest phrases of each text, up to the share of its weight that a similar text can lack.

        Returns text, phrase, the weight of the text's phrases that are rarer, and the text's weight. All texts
        order phrases alike. Phrases of a single document are left out, but their weight counts.
        """
        text, phrase, times = phrases(texts)
        weight = self.weights(phrase, times).astype(float)
        seen = self.counts[(phrase >> np.uint64(46)).astype(np.int64)]
        order = np.lexsort((phrase, seen, text))
        text, phrase, seen, weight = text[order], phrase[order], seen[order], weight[order]
        total = np.bincount(text, weight, len(texts))
        before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[text]
        kept = (before <= (MOST_APART + 1e-6) * total[text]) & (seen > 1)
        return text[kept], phrase[kept].view(np.int64), before[kept], total[text[kept]]

    def similarities(self, a: list[str], b: list[str]) -> np.ndarray:
        """Exact weighted Jaccard similarity of each pair of texts."""
        found = np.zeros(len(a))
        for i, pair in enumerate(zip(a, b)):
            text, phrase, times = phrases(list(pair))
            weight = self.weights(phrase, times)
            order = np.argsort(phrase, kind="stable")
            phrase, weight = phrase[order], weight[order]
            same = np.flatnonzero(phrase[1:] == phrase[:-1])
            shared = np.minimum(weight[same], weight[same + 1]).sum(dtype=float)
            found[i] = shared / max(1e-9, weight.sum(dtype=float) - shared)
        return found


def phrase_weights(docs: DataFrame) -> PhraseWeights:
    """Count in how many documents each (hashed) phrase occurs, over all rows of ``docs``."""
    limit_text_batches(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, documents = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            documents += len(texts)
            for start, end in _blocks(texts):
                counts += np.bincount((phrases(texts[start:end])[1] >> np.uint64(46)).astype(np.int64), minlength=COUNTERS)
        if documents:
            pieces = [p.tobytes() for p in np.split(counts, PIECES)]
            yield pd.DataFrame({"piece": range(PIECES), "counts": pieces, "documents": documents})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(c, np.int64) for c in rows["counts"]))
        return pd.DataFrame({"piece": rows["piece"][:1], "counts": [total.tobytes()], "documents": [rows["documents"].sum()]})

    schema = "piece int, counts binary, documents long"
    parts = docs.select("text").mapInPandas(count, schema).withColumn("task", F.spark_partition_id() % 64)
    summed = parts.groupBy("piece", "task").applyInPandas(lambda rows: add(rows[["piece", "counts", "documents"]]), schema)
    rows = summed.groupBy("piece").applyInPandas(add, schema).orderBy("piece").collect()  # two megabytes at any size
    if not rows:
        return PhraseWeights(np.zeros(COUNTERS, np.int64), 0)
    return PhraseWeights(np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]), rows[0]["documents"])


def _banded(docs: DataFrame, weights: PhraseWeights) -> DataFrame:
    """(doc_id, copy: hash of the text, weight, bands) for each row; no bands for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, total = [t or "" for t in batch["text"]], np.zeros(len(batch))
            bands: list[np.ndarray | None] = [None] * len(batch)
            for start, end in _blocks(texts):
                numbers, weight, draws = shared.value.draws(texts[start:end])
                total[numbers + start] = weight
                grouped = draws.reshape(-1, BANDS, BAND_DRAWS).astype(np.uint64)
                keys = np.zeros(grouped.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for draw in range(BAND_DRAWS):
                    keys = _mixed(keys + grouped[:, :, draw])
                for number, row in zip(numbers + start, keys.view(np.int64)):
                    bands[number] = row
            yield pd.DataFrame({"doc_id": batch["doc_id"], "copy": batch["copy"], "weight": total, "bands": bands})

    copy = F.sha2(F.coalesce("text", F.lit("")), 256).alias("copy")
    return docs.select("doc_id", copy, "text").mapInPandas(run, "doc_id long, copy string, weight double, bands array<long>")


def _bucketed(texts: DataFrame) -> DataFrame:
    """(bucket, doc_id, weight, met) for each band that two texts or more agree on.

    ``met`` counts the other texts that a text meets in all its buckets.
    """
    keys = F.transform("bands", lambda band, i: F.xxhash64(i, band))
    rows = texts.filter("bands is not null").select("doc_id", "weight", F.explode(keys).alias("bucket"))
    full = rows.groupBy("bucket").agg((F.count(F.lit(1)) - 1).alias("others")).filter("others > 0")
    rows = stage(rows.join(full, "bucket"), "duplicate-buckets")
    return stage(rows.join(rows.groupBy("doc_id").agg(F.sum("others").alias("met")), "doc_id"), "duplicate-buckets")


def _pairs_by_rare_phrases(texts: DataFrame, weights: PhraseWeights) -> DataFrame:
    """Pairs (a, b) that hold every similar pair of ``texts`` (doc_id, text, unlike, label) worth a comparison.

    Worth it are pairs of which one is ``unlike`` a leader and whose labels differ. Similar texts share one of
    the rarest phrases of both; of the lighter text fewer phrases need a look. At the first phrase that
    they share, what is left of both must still be enough.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["text"].tolist()
            for start, end in _blocks(found):
                text, phrase, before, weight = shared.value.rarest(found[start:end])
                rows = batch[["doc_id", "unlike", "label"]].iloc[text + start]
                yield rows.assign(phrase=phrase, before=before, weight=weight)

    rows = stage(texts.select("doc_id", "unlike", "label", "text").mapInPandas(
        run, "doc_id long, unlike boolean, label long, phrase long, before double, weight double"), "duplicate-phrases")
    a, b = (rows.select("phrase", *[F.col(c).alias(f"{c}_{n}") for c in ("doc_id", "unlike", "label", "before", "weight")])
            for n in "ab")
    least = MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-6
    lighter = a.filter(F.col("before_a") <= (MOST_APART_LIGHTER + 1e-6) * F.col("weight_a"))
    return lighter.hint("merge").join(b, (lighter["phrase"] == b["phrase"]) & F.expr(
        f"""(unlike_a or unlike_b) and label_a <> label_b
            and weight_a <= weight_b * (1 + 1e-9) and weight_a >= {MIN_SIMILARITY - 1e-6} * weight_b
            and least(weight_a - before_a, weight_b - before_b) >= {least} * (weight_a + weight_b)""")).select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _classes(links: DataFrame) -> DataFrame:
    """(doc_id, label) of all linked texts: the smallest doc_id that links lead to."""
    # Texts linked to the same leader share the leader's id as a value.
    values = links.select(F.col("b").alias("user_id"), F.col("a").alias("value")).union(
        links.select("a", "a")).distinct()
    return connected_components(stage(values, "duplicate-values")).withColumnRenamed("user_id", "doc_id")


def similar_classes(docs: DataFrame, texts: DataFrame, weights: PhraseWeights) -> DataFrame:
    """(doc_id, label) of the texts that are similar to another, directly or by way of others.

    ``texts`` has doc_id, weight and bands; ``docs`` has doc_id and text. In each bucket all texts are
    compared with the one that meets most others: of many edited copies that is their original or the copy
    nearest to it. Where some are unlike it, they are joined with all texts of such buckets by rare phrases.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = shared.value.similarities(batch["text_a"].tolist(), batch["text_b"].tolist())
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": near})

    def similar(pairs: DataFrame) -> DataFrame:
        a, b = (candidates.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
        compared = pairs.select("a", "b").join(a, "a").join(b, "b").mapInPandas(compare, "a long, b long, similarity double")
        return stage(compared.filter(F.col("similarity") >= MIN_SIMILARITY).select("a", "b"), "duplicate-links")

    rows = _bucketed(texts)
    # These ids grow with the input, so they are never broadcast, at any size.
    met = rows.select("doc_id").distinct().hint("merge")
    candidates = stage(docs.join(met, "doc_id"), "duplicate-candidates")
    leaders = rows.groupBy("bucket").agg(F.max(F.struct("met", -F.col("doc_id"), "doc_id", "weight")).alias("leader"))
    pairs = (rows.join(leaders, "bucket").select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"),
                                                 F.col("leader.weight").alias("weight_a"), "weight")
             .filter("a <> b").distinct())
    # Weights apart by more than the similarity allows need no comparison.
    possible = F.least("weight", "weight_a") >= (MIN_SIMILARITY - 1e-6) * F.greatest("weight", "weight_a")
    pairs = stage(pairs.withColumn("possible", possible), "duplicate-pairs")
    links = similar(pairs.filter("possible"))
    # Texts with the same label are linked to the same leader; that spares most comparisons within a class.
    labels = links.union(links.select("a", "a")).groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("label"))
    unlike = stage(pairs.join(links, ["a", "b"], "left_anti").select("a", "b"), "duplicate-unlike")
    around = pairs.join(unlike.select("a").distinct(), "a", "left_semi")
    again = (around.select(F.explode(F.array("a", "b")).alias("doc_id"), F.lit(False).alias("unlike"))
             .union(unlike.select("b", F.lit(True))).groupBy("doc_id").agg(F.max("unlike").alias("unlike")))
    again = again.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    more = stage(_pairs_by_rare_phrases(candidates.join(again, "doc_id"), weights), "duplicate-pairs")
    return _classes(links.union(similar(more)))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, text_id) for each row of ``docs``, which is read several times.

    ``class_id`` is the smallest doc_id of all documents linked by similarity, ``text_id`` that of the
    documents with exactly this text. Letter case and punctuation do not count for similarity. Null and
    empty texts are copies of each other; texts without any word have only exact copies.
    """
    docs = docs.select("doc_id", "text")
    weights = phrase_weights(docs)
    rows = stage(_banded(docs, weights), "duplicate-bands")
    texts = stage(rows.groupBy("copy").agg(F.min("doc_id").alias("text_id"), F.first("weight").alias("weight"),
                                           F.first("bands").alias("bands")), "duplicate-texts")
    classes = similar_classes(docs, texts.withColumnRenamed("text_id", "doc_id"), weights).withColumnRenamed("doc_id", "text_id")
    members = rows.select("doc_id", "copy").join(texts.select("copy", "text_id"), "copy")
    return members.join(classes, "text_id", "left").select(
        "doc_id", F.coalesce("label", "text_id").alias("class_id"), "text_id")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document: doc_id, class_id, text_id."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document stands for its class (the smallest doc_id), with all columns.

    Rows that repeat a doc_id with the same text count once. Different texts under one doc_id are parts of
    one document: they stay or go together. A row without a doc_id takes part under a high id made from its text.
    """
    made = F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    doc_id = F.coalesce("doc_id", made)
    classes = duplicate_classes(docs.select(doc_id.alias("doc_id"), "text"))
    kept = classes.filter(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("_text"))
    return rows.join(kept, F.col("_id") == F.col("_kept"), "left_semi").dropDuplicates(["_id", "_text"]).select("row.*")
