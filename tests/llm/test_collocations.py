"""Collocations against plain counting of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations
from tidemark.llm.collocations import BREAK, CountAutomaton, group_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(texts) -> Counter:
    found: Counter = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(" ".join(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return found


def best_phrases(texts) -> dict:
    count = counted(texts)
    phrases = {p: a for p, a in count.items() if " " in p and a >= 30}
    kept = {}
    for phrase, a in phrases.items():
        if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 80 * a for other, b in phrases.items()):
            continue
        words = phrase.split(" ")
        cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (count[x] + count[y]), k) for k, (x, y) in enumerate(cuts))
        kept[phrase] = (a, count[cuts[k][0]], count[cuts[k][1]], sum(n for p, n in count.items() if " " not in p), score)
    return kept


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(["a", "b", "É", "New", "york", "x\x00y", "of the"], k=1)[0]
                   + rng.choices([" ", "  ", "\t", ". ", "\r\n", "\x1f"], [20, 2, 1, 1, 1, 1])[0] for _ in range(n))


@pytest.mark.parametrize("size", [40, 10**6])
def test_scores_equal_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "SHARD_WORDS", size)
    monkeypatch.setattr(collocations, "STRETCH", size)
    monkeypatch.setattr(collocations, "GROUP_CHARS", size * 50)
    rows = [(i, invented(i, 60), ["en", None, "und", "fr"][i % 4], "x", "y") for i in range(60)]
    rows += [rows[0]] * 5 + [(100, None, "en", "", ""), (101, "", "de", "", ""), (102, invented(9, 4000), "en", "", ""), (103, " .\n", None, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, count string")
    texts = defaultdict(list)
    for row in rows:
        texts[row[2] or "und"].append(row[1])
    want = {(lang, phrase): v for lang, found in texts.items() for phrase, v in best_phrases(found).items()}
    got = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in collocations.scored(docs).collect()}
    assert len(want) > 50 and got == want
    assert collocations.scored(docs.limit(0)).count() == 0


def test_automata_add_up():
    texts = [invented(i, 200) for i in range(6)]
    automata = [CountAutomaton.of([t for found in collocations.tokens(text) for t in found]) for text in texts]
    parts = [part for a in automata for _, part in a.cut(5)]
    whole = CountAutomaton.union([CountAutomaton.read(p.stored()) for p in parts])
    want = counted(texts)
    assert {p.decode(): c for p, _, c in whole.phrases(1)} == want
    asked = [*want, "not there", "a not", "york new york new york"]
    assert whole.composed([p.encode() for p in asked]).tolist() == [want[p] for p in asked]
    for group, part in automata[0].cut(5):
        assert {group_of(p, 5) for p, _, _ in part.phrases(1)} == {group}
    assert CountAutomaton.of([BREAK]).composed([b"a"]).tolist() == [0]
