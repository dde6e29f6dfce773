"""Language identification word by word, for texts that may switch languages.

A conditional random field labels every word of a text with a language, from the
word's affixes, letter n-grams and the learned lexicon, and from the languages
around it. It learns from texts of known language, some of them spliced, so that
it also sees a change of language. A document's language is the one with the
highest share of its words by forward-backward marginals, and that share is the
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.crf import STRETCH, Crf, Words, find_words
from tidemark.llm.staging import limit_text_batches, words
from tidemark.sources.tables import read_table

#: Documents to learn from, about: of each language and of all; and words taken of each, from anywhere in its text.
SAMPLE_DOCS, ALL_SAMPLE_DOCS, SAMPLE_WORDS = 500, 4000, 200
UNKNOWN = "und"
#: Least score of a document that the filter keeps: a text in two languages stays.
MIN_SCORE = 1 / 3


@dataclass
class LanguageModel:
    languages: list[str]
    crf: Crf

    def shares(self, texts: list[str]) -> np.ndarray:
        """(text, language): expected share of each text's words; zeros where there is no word."""
        split = Words.of(find_words(t) for t in texts)
        if not split.distinct:
            return np.zeros((len(texts), len(self.languages)))
        by_stretch = (self.crf.marginals(split) * split.there[:, :, None]).sum(1)
        sums = np.stack([np.bincount(split.text_of, s, len(texts)) for s in by_stretch.T], 1)
        return sums / np.maximum(1, split.counts)[:, None]


def language_sample(docs: DataFrame) -> DataFrame:
    """(lang, text) for a bounded, repeatable choice of documents of each language."""
    known = docs.filter("lang is not null and text is not null and doc_id is not null")
    counts = known.groupBy("lang").count().withColumnRenamed("lang", "_lang")
    counts = counts.withColumn("most", F.least(F.lit(SAMPLE_DOCS), ALL_SAMPLE_DOCS / F.count("*").over(Window.partitionBy())))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    few = (known.select("doc_id", "lang").join(counts, F.col("lang") == F.col("_lang"))
           .filter(place * F.col("count") < F.col("most")).select("doc_id").distinct())
    chosen = known.join(F.broadcast(few), "doc_id", "left_semi")  # some thousand ids, at any size
    split = chosen.select("doc_id", "lang", words(F.col("text")).alias("w"))
    last = F.greatest(F.size("w") - SAMPLE_WORDS, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), last + 1).cast("int")
    return (split.select("doc_id", "lang", F.array_join(F.slice("w", start + 1, SAMPLE_WORDS), " ").alias("text"))
            .orderBy("doc_id", "text").select("lang", "text"))


def learn(texts: list[str], labels: list[str]) -> LanguageModel | None:
    """Fit the field to texts of known language; None if there is none with a word."""
    split = [(label, found) for label, text in zip(labels, texts) if (found := find_words(text))]
    if not split:
        return None
    languages = sorted({label for label, _ in split})
    numbers = {label: n for n, label in enumerate(languages)}
    rng = np.random.default_rng(0)
    rows, said = [], []
    for label, found in split:
        for start in range(0, len(found), STRETCH):
            row = found[start:start + STRETCH]
            line = [numbers[label]] * len(row)
            if rng.random() < 0.5:  # go on in the words of another text
                other, more = split[rng.integers(len(split))]
                cut = int(rng.integers(1, STRETCH))
                row = row[:cut] + more[:STRETCH - cut]
                line = (line[:cut] + [numbers[other]] * STRETCH)[:len(row)]
            rows.append(row)
            said.append(line + [0] * (STRETCH - len(line)))
    return LanguageModel(languages, Crf.fit(Words.of(rows), np.array(said), len(languages)))


def learned_from(docs: DataFrame) -> LanguageModel | None:
    """The model learned from ``docs`` (doc_id, text, lang)."""
    sample = language_sample(docs).collect()
    return learn([r["text"] for r in sample], [r["lang"] for r in sample])


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from its column ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every text where no
    language could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit_text_batches(docs)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        if found is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        shares = found.shares([t or "" for t in texts])
        best, score = shares.argmax(1), np.clip(shares.max(1), 0, 1)
        return pd.DataFrame({"lang_pred": np.where(score > 0, np.array(found.languages, object)[best], UNKNOWN),
                             "score": score})

    return docs.withColumn("_language", predicted("text")).select(
        *docs.columns, "_language.lang_pred", "_language.score")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Returns doc_id, held_out (not learned from), lang_pred and score.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learned_from(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are mostly in one known language, with all their columns."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return with_language(row, learned_from(docs)).filter(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("row.*")
