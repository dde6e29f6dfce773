"""Collocations: phrases whose words occur together more than their parts would suggest.

Each task counts the phrases of its texts and builds a weighted acyclic automaton from them in sorted
order: a path of words leads to the phrase's count, phrases that begin alike share their first arcs, and
all that cannot go on share one final state. The automata are cut by the first words of their phrases, so
that the parts that belong together meet in one group, where their union adds up the counts. What a
phrase's parts occur by themselves is found by composing the parts with the automata that hold them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import limit_text_batches, stage
from tidemark.sources.tables import read_table

MOST_WORDS = 4
LEAST_COUNT = 30
#: Share of a phrase's count from which a longer one explains it.
EXPLAINED = 80
PHRASES_PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Words that decide where a phrase is counted. Phrases alike in three words differ in one more at most, so they stay few.
PREFIX_WORDS = 3
#: Words counted in one automaton, characters of a text that are read at once, and characters of all texts for each group.
SHARD_WORDS, STRETCH, GROUP_CHARS = 1_500_000, 4_000_000, 6_000_000
MIX = 0x9E3779B97F4A7C15
#: Between pieces of a text; no UTF-8 text has this byte.
BREAK = b"\xff"
#: Lower case for A to Z, and breaks for what ends a piece.
_READ = bytes(BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def group_of(phrase: bytes, n_groups: int) -> int:
    """The group in which a phrase is counted: that of its first three words."""
    found = 0
    for word in phrase.split(b" ")[:PREFIX_WORDS]:
        found = (found + crc32(word) + 1) * MIX % 2**64
        found ^= found >> 32
    return found % n_groups


@dataclass
class Arcs:
    """The arcs that lead to phrases of one length, sorted: the arc before, the word and the phrase's count."""

    source: np.ndarray
    word: np.ndarray
    weight: np.ndarray


@dataclass
class CountAutomaton:
    """Phrases and their counts: ``levels[n]`` holds the arcs of phrases of n + 1 words, ``words`` is sorted."""

    words: list[bytes]
    levels: list[Arcs]

    @classmethod
    def of(cls, tokens: list[bytes]) -> CountAutomaton:
        """Count all phrases of up to four words between the breaks of a list of words."""
        words = sorted(set(tokens) - {BREAK})
        number = {w: i for i, w in enumerate(words)} | {BREAK: -1}
        at = np.full(len(tokens) + MOST_WORDS, -1)
        at[:len(tokens)] = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
        starts, levels = np.arange(len(tokens)), []
        state = np.zeros(len(tokens), np.int64)
        for n in range(MOST_WORDS):
            on = at[starts + n] >= 0
            starts = starts[on]
            key, state, weight = np.unique(state[on] * len(words) + at[starts + n], return_inverse=True, return_counts=True)
            levels.append(Arcs(*divmod(key, max(1, len(words))), weight))
        return cls(words, levels)

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """All phrases of the automata, with the sums of their counts."""
        words = sorted(set().union(*(a.words for a in automata)))
        number = {w: i for i, w in enumerate(words)}
        numbers = [np.fromiter(map(number.__getitem__, a.words), np.int64, len(a.words)) for a in automata]
        states, levels = [np.zeros(1, np.int64) for _ in automata], []
        for arcs in zip(*(a.levels for a in automata)):
            keys = [s[a.source] * len(words) + n[a.word] for s, n, a in zip(states, numbers, arcs)]
            key, state = np.unique(np.concatenate(keys), return_inverse=True)
            weight = np.zeros(len(key), np.int64)
            np.add.at(weight, state, np.concatenate([a.weight for a in arcs]))
            levels.append(Arcs(*divmod(key, max(1, len(words))), weight))
            states = np.split(state, np.cumsum([len(k) for k in keys])[:-1])
        return cls(words, levels)

    def only(self, chosen: list[np.ndarray]) -> CountAutomaton:
        """The chosen arcs of each level, sorted, and those that lead to them, which then count nothing."""
        below, levels = np.zeros(0, np.int64), []  # where the kept arcs of the level below start, in order
        for arcs, own in zip(reversed(self.levels), reversed(chosen)):
            starts = below[np.flatnonzero(np.diff(below, prepend=-1))]
            kept = np.union1d(own, starts).astype(np.int64)
            if levels:
                levels[-1].source = np.searchsorted(kept, below)
            weight = np.zeros(len(kept), np.int64)
            weight[np.searchsorted(kept, own)] = arcs.weight[own]
            below = arcs.source[kept]
            levels.append(Arcs(below, arcs.word[kept], weight))
        used = np.zeros(len(self.words), bool)
        for arcs in levels:
            used[arcs.word] = True
        number = np.cumsum(used) - 1
        return CountAutomaton([self.words[i] for i in np.flatnonzero(used)],
                              [Arcs(a.source, number[a.word], a.weight) for a in reversed(levels)])

    def groups(self, n_groups: int) -> list[np.ndarray]:
        """The group of each phrase, by level, as :func:`group_of` has it."""
        hashed = np.fromiter(map(crc32, self.words), np.uint64, len(self.words))
        found, before = [], np.zeros(1, np.uint64)
        for n, arcs in enumerate(self.levels):
            before = before[arcs.source]
            if n < PREFIX_WORDS:
                before = (before + hashed[arcs.word] + np.uint64(1)) * np.uint64(MIX)
                before ^= before >> np.uint64(32)
            found.append((before % np.uint64(n_groups)).astype(np.min_scalar_type(n_groups)))
        return found

    def cut(self, n_groups: int) -> Iterator[tuple[int, CountAutomaton]]:
        """An automaton for each group that has phrases."""
        groups = self.groups(n_groups)
        order = [np.argsort(g, kind="stable") for g in groups]
        bounds = [np.cumsum([0, *np.bincount(g, minlength=n_groups)]) for g in groups]
        for group in range(n_groups):
            chosen = [o[b[group]:b[group + 1]] for o, b in zip(order, bounds)]
            if any(map(len, chosen)):
                yield group, self.only(chosen)

    def phrases(self, least: int) -> Iterator[tuple[bytes, int, int]]:
        """Phrase, number of words and count of all phrases that occur ``least`` times or more."""
        for n, arcs in enumerate(self.levels):
            at = np.flatnonzero(arcs.weight >= least)
            weight, found = arcs.weight[at].tolist(), []
            for above in reversed(self.levels[:n + 1]):
                found.append([self.words[i] for i in above.word[at]])
                at = above.source[at]
            yield from ((b" ".join(words), n + 1, count) for *words, count in zip(*reversed(found), weight))

    def composed(self, phrases: list[bytes]) -> np.ndarray:
        """The count of each phrase; 0 for one that no path spells."""
        number = {w: i for i, w in enumerate(self.words)}
        split = [p.split(b" ") for p in phrases]
        length = np.array([len(s) for s in split], np.int64)
        state, count = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        going = np.arange(len(phrases))
        for n, arcs in enumerate(self.levels):
            going = going[length[going] > n]
            word = np.array([number.get(split[i][n], -1) for i in going], np.int64)
            paths, wanted = arcs.source * len(self.words) + arcs.word, state[going] * len(self.words) + word
            place = np.minimum(np.searchsorted(paths, wanted), max(0, len(paths) - 1))
            there = (word >= 0) & (paths[place] == wanted) if len(paths) else np.zeros(len(going), bool)
            going, place = going[there], place[there]
            state[going] = place
            ends = length[going] == n + 1
            count[going[ends]] = arcs.weight[place[ends]]
        return count

    def stored(self) -> bytes:
        def small(numbers: np.ndarray) -> np.ndarray:
            return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))

        return pickle.dumps((b" ".join(self.words), [(small(np.diff(a.source, prepend=0)), small(a.word), small(a.weight))
                                                     for a in self.levels]))

    @classmethod
    def read(cls, stored: bytes) -> CountAutomaton:
        words, levels = pickle.loads(stored)
        return cls(words.split(b" ") if words else [], [Arcs(np.cumsum(s, dtype=np.int64), w.astype(np.int64), c.astype(np.int64))
                                                        for s, w, c in levels])


def tokens(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A to Z only), with breaks between its pieces, in stretches that end at a break."""
    read = text.encode("utf-8", "replace").translate(_READ)
    start = 0
    while start < len(read):
        end = read.find(BREAK, start + STRETCH)
        end = len(read) if end < 0 else end
        yield [*read[start:end].replace(BREAK, b" " + BREAK + b" ").split(), BREAK]
        start = end


def phrase_automata(docs: DataFrame, n_groups: int) -> DataFrame:
    """(lang, group, automaton): the phrases of all texts of a language, dealt into ``n_groups`` by their first words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[bytes]] = {}

        def counted() -> pd.DataFrame:
            rows = [(lang, group, part.stored()) for lang, found in waiting.items()
                    for group, part in CountAutomaton.of(found).cut(n_groups)]
            waiting.clear()
            return pd.DataFrame(rows, columns=["lang", "group", "automaton"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for found in tokens(text or ""):
                    waiting.setdefault(lang, []).extend(found)
                    if sum(map(len, waiting.values())) >= SHARD_WORDS:
                        yield counted()
        yield counted()

    def union(rows: pd.DataFrame) -> pd.DataFrame:
        whole = CountAutomaton.union([CountAutomaton.read(a) for a in rows["automaton"]])
        words = int(whole.levels[0].weight.sum())
        whole = whole.only([np.flatnonzero(a.weight >= LEAST_COUNT) for a in whole.levels])
        return rows[["lang", "group"]][:1].assign(automaton=[whole.stored()], words=words)

    parts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInPandas(
        count, "lang string, group int, automaton binary")
    return parts.groupBy("lang", "group").applyInPandas(union, "lang string, group int, automaton binary, words long")


def part_counts(parts: DataFrame, automata: DataFrame, n_groups: int) -> DataFrame:
    """(lang, phrase, count) for each row of ``parts`` (lang, phrase), by composition with the automaton of its group."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(group=[group_of(p.encode(), n_groups) for p in batch["phrase"]])

    def compose(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        automaton = CountAutomaton.read(stored["automaton"].iloc[0])
        return asked[["lang", "phrase"]].assign(count=automaton.composed([p.encode() for p in asked["phrase"]]))

    placed = parts.mapInPandas(place, "lang string, phrase string, group int")
    return placed.groupBy("lang", "group").cogroup(automata.groupBy("lang", "group")).applyInPandas(
        compose, "lang string, phrase string, count long")


def listed(automata: DataFrame) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of two words or more that the automata hold."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, stored in zip(batch["lang"], batch["automaton"]):
                rows = [(lang, p.decode(), n, c) for p, n, c in CountAutomaton.read(stored).phrases(LEAST_COUNT) if n > 1]
                yield pd.DataFrame(rows, columns=["lang", "phrase", "words", "count"])

    return automata.select("lang", "automaton").mapInPandas(read, "lang string, phrase string, words int, count long")


def _words(first: Column, number: Column) -> Column:
    """``number`` words of the phrase from the word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, number), " ")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def scored(docs: DataFrame) -> DataFrame:
    """Collocations of each language of ``docs`` (lang, text): phrases of 2 to 4 words that occur 30 times or more.

    Returns lang (null: ``und``), phrase, a (its count), l and r (the counts of its two parts), n (all words of
    the language) and score: two million times a / (l + r), rounded down. Of the ways to cut a phrase in two, the one with the
    lowest score counts, then the one with the shorter first part. A phrase is left out if a longer one with
    80 % of its count or more holds it. Null and empty texts have no words; repeated rows count as often as they occur.
    """
    limit_text_batches(docs)
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = 1 + chars // GROUP_CHARS
    automata = stage(phrase_automata(docs, n_groups), "phrase-automata")
    phrases = stage(listed(automata), "phrases")

    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
                          "words").withColumns({"left": _words(F.lit(1), F.col("k")), "right": _words(F.col("k") + 1, F.col("words"))})
    asked = cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase")).distinct()
    counts = stage(part_counts(asked, automata.select("lang", "group", "automaton"), n_groups), "phrase-parts")
    l, r = (counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    cuts = cuts.join(l, ["lang", "left"]).join(r, ["lang", "right"])
    cuts = cuts.withColumns({"a2": _exact("a") * 2_000_000, "parts": _exact("l") + _exact("r")})
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("a2 div parts").alias("score"), "k", "l", "r")).alias("cut"))

    inside = phrases.filter("words > 2").select("lang", "count", "words", "phrase", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> struct(i, n))))")).alias("at"))
    inside = inside.select("lang", _words(F.col("at.i"), F.col("at.n")).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("longer"))
    totals = automata.groupBy("lang").agg(F.sum("words").alias("n"))
    return (best.join(inside, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * EXPLAINED)).join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of the stored documents, with their rank."""
    found = scored(read_table(spark, data_dir, "documents"))
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    # The best of each part first, so that no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for group in (("lang", part), ("lang",)):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(
            F.col("rank") <= PHRASES_PER_LANGUAGE)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
