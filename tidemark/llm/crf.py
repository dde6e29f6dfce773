"""A linear-chain conditional random field over the words of texts.

A word's features are its letter n-grams, those at its start and end marked as
affixes, and the word itself as an entry of a learned lexicon; all are hashed
into one table of weights. Neighbouring labels are tied by learned transitions.
Texts are read whole, in stretches of words that are labelled side by side.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np

#: Runs of letters are the words; characters like ² and Ⅷ are numbers, but not digits, and few texts have them.
NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORD, WORD_OR_NUMBER = re.compile(rf"[^\W\d_{NUMBERS}]+"), re.compile(r"[^\W\d_]+")
STRETCH = 64
#: Stretches that are learned from at once.
BLOCK = 2000
FEATURE_BITS = 21
GRAMS = range(2, 7)
#: Marks of a word's start and end inside the features.
START, END = b"\x02", b"\x03"


def _found(text: str) -> list[str]:
    found = WORD_OR_NUMBER.findall(text)  # many times faster
    return found if "".join(found).isalpha() else [w for run in found for w in WORD.findall(run)]


def find_words(text: str) -> list[str]:
    """The words of a text in lower case."""
    # Of all letters, only this one becomes two characters in lower case, which would end the word.
    if "İ" in text:
        return [w.lower() for w in _found(text)]
    return _found(text.lower())


def find_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each word of a text, in the order of :func:`find_words`."""
    spans = [m.span() for m in WORD_OR_NUMBER.finditer(text)]
    return spans if all(text[a:b].isalpha() for a, b in spans) else [m.span() for m in WORD.finditer(text)]


class _Numbers(dict):
    """Numbers for words, in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Words:
    """The words of some texts: the distinct ones, each text's count, and their numbers in stretches."""

    distinct: list[str]
    counts: np.ndarray  # words of each text
    numbers: np.ndarray  # (stretches, STRETCH); 0 where ``there`` is false
    there: np.ndarray
    text_of: np.ndarray  # text of each stretch

    @classmethod
    def of(cls, texts: Iterable[list[str]]) -> Words:
        seen = _Numbers()
        rows = [np.fromiter(map(seen.__getitem__, words), np.int32, len(words)) for words in texts]
        counts = np.array([len(r) for r in rows], np.int64)
        stretches = -(-counts // STRETCH)
        text_of = np.repeat(np.arange(len(rows)), stretches)
        first = np.cumsum(stretches) - stretches
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        numbers = np.zeros((len(text_of), STRETCH), np.int32)
        there = np.zeros(numbers.shape, bool)
        at = np.repeat(first, counts) + place // STRETCH, place % STRETCH
        numbers[at] = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        there[at] = True
        return cls(list(seen), counts, numbers, there, text_of)

    def only(self, stretches: np.ndarray) -> Words:
        """The chosen stretches."""
        return Words(self.distinct, self.counts, self.numbers[stretches], self.there[stretches], self.text_of[stretches])


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words: (feature, number of the word)."""
    encoded = [w.encode() for w in words]
    if not encoded:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.frombuffer(START + (END + START).join(encoded) + END, np.uint8)
    word = np.cumsum(text == START[0]) - 1
    ends = np.flatnonzero(text == END[0])
    room = ends[word] - np.arange(len(text))
    found = [np.fromiter(map(crc32, encoded), np.uint64, len(encoded))]
    owners = [np.arange(len(encoded))]
    h = text.astype(np.uint64)
    for n in range(2, GRAMS.stop):
        h = h[:-1] * np.uint64(1_000_003) + text[n - 1:]
        inside = room[:len(h)] >= n - 1
        found.append(h[inside] + np.uint64(n))
        owners.append(word[:len(h)][inside])
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


@dataclass
class Crf:
    """Learned weights: (row, label) and (label, next label); ``rows`` has the row of each feature, 0 for one never seen."""

    weights: np.ndarray
    transitions: np.ndarray
    rows: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each label for each distinct word."""
        found, owners = features(words)
        found = self.rows[found]
        return np.stack([np.bincount(owners, w[found], len(words)) for w in self.weights.T], 1).astype(np.float32)

    def _both_ways(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward and backward messages and likelihoods of (stretch, place, label), scaled at each place."""
        seen = np.exp(scores - scores.max(2, keepdims=True))
        step = np.exp(self.transitions - self.transitions.max())
        ahead, back = np.empty_like(seen), np.ones_like(seen)
        ahead[:, 0] = seen[:, 0]
        for t in range(1, seen.shape[1]):
            last = ahead[:, t - 1]
            ahead[:, t] = (last / last.sum(1, keepdims=True)) @ step * seen[:, t]
        for t in range(seen.shape[1] - 2, -1, -1):
            after = (seen[:, t + 1] * back[:, t + 1]) @ step.T
            back[:, t] = np.where(there[:, t + 1, None], after / after.sum(1, keepdims=True), 1)
        return ahead, back, seen, step

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each label for each word: (stretch, place, label)."""
        ahead, back, *_ = self._both_ways(self.word_scores(words.distinct)[words.numbers], words.there)
        both = ahead * back
        return both / both.sum(2, keepdims=True)

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, n_labels: int, steps: int = 30, rate: float = 0.1) -> Crf:
        """Learn from labelled stretches by adaptive gradient steps on their likelihood."""
        found, owners = features(words.distinct)
        seen_features, found = np.unique(found, return_inverse=True)
        found += 1
        rows = np.zeros(1 << FEATURE_BITS, np.int32)
        rows[seen_features] = np.arange(1, len(seen_features) + 1)
        crf = cls(np.zeros((len(seen_features) + 1, n_labels), np.float32), np.zeros((n_labels, n_labels), np.float32), rows)
        moved, moved_steps = np.full_like(crf.weights, 1e-12), np.full_like(crf.transitions, 1e-12)
        pairs = words.there[:, 1:]
        said_steps = np.bincount((labels[:, :-1] * n_labels + labels[:, 1:])[pairs], minlength=n_labels**2).reshape(n_labels, -1)
        numbers, said = words.numbers[words.there], labels[words.there]
        n = max(1, len(said))
        for _ in range(steps):
            scores = np.stack([np.bincount(owners, w[found], len(words.distinct)) for w in crf.weights.T], 1).astype(np.float32)
            guessed = []  # chance of each label for each word
            guessed_steps = np.zeros((n_labels, n_labels))
            for start in range(0, len(labels), BLOCK):
                block = slice(start, start + BLOCK)
                there = words.there[block]
                ahead, back, seen, step = crf._both_ways(scores[words.numbers[block]], there)
                both = (ahead * back)[there]
                guessed.append(both / both.sum(1, keepdims=True))
                # The chance of each pair of neighbours' labels, summed over all pairs by one product.
                before, after = ahead[:, :-1][pairs[block]], (seen * back)[:, 1:][pairs[block]]
                before = before / ((before @ step) * after).sum(1, keepdims=True)
                guessed_steps += before.T @ after * step
            guess = np.concatenate(guessed)
            for label in range(n_labels):
                by_word = np.bincount(numbers, (said == label) - guess[:, label], len(words.distinct))
                slope = np.bincount(found, by_word[owners], len(crf.weights)) / n
                moved[:, label] += slope**2
                crf.weights[:, label] += rate * slope / np.sqrt(moved[:, label])
            slope = (said_steps - guessed_steps) / n
            moved_steps += slope**2
            crf.transitions += rate * slope / np.sqrt(moved_steps)
        return crf
