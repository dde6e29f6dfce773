"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases where deterministic coin tossing between
neighbouring symbols has local minima, so a cut depends on a few symbols around
it and not on the position in the text. Each phrase gets a name from its
symbols, the names are parsed again, and so on. Equal passages therefore get the
same names inside, wherever they stand. The fingerprint is a small sketch of the
names of longer phrases; the share of equal entries estimates how much two texts
have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tidemark.llm.staging import limit_text_batches

#: Levels of phrases, about three times longer each, and the first level that counts (some 30 characters).
LEVELS, FIRST_LEVEL = 6, 3
#: Entries of a fingerprint, each four hexadecimal digits.
ENTRIES = 64
EMPTY = 0xFFFF
#: Code points parsed together.
BLOCK = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _tossed(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smaller labels under which neighbours still differ: the lowest bit that differs from the left, and its place."""
    left = np.empty_like(names)
    left[1:] = names[:-1]
    left[starts] = ~names[starts]
    differs = names ^ left
    differs &= -differs
    place = np.bitwise_count(differs - names.dtype.type(1)).astype(names.dtype)
    return (place << names.dtype.type(1)) | ((names & differs) != 0)


def parsed(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing for texts laid end to end: the phrases' names, and where each text starts among them.

    ``starts`` are the places of the (non-empty) texts in ``names``. Repeats of one symbol are one symbol first.
    """
    new = np.empty(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[starts] = True
    runs = np.flatnonzero(new)
    if len(runs) < len(names):
        length = np.diff(runs, append=len(names)).astype(np.uint64)
        names = names[runs]
        long = length > 1
        names[long] = _mixed(names[long] + length[long] * _ODD)
        starts = np.searchsorted(runs, starts)
    labels = _tossed(names, starts).astype(np.uint8)
    labels = _tossed(_tossed(labels, starts), starts)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    after = starts[1:]
    cut[after - 1] = False  # a text's last symbol has no right neighbour of its own
    cut[starts] = True
    phrases = np.flatnonzero(cut)
    place = np.arange(len(names), dtype=np.uint64) - np.repeat(phrases, np.diff(phrases, append=len(names))).astype(np.uint64)
    joined = np.add.reduceat(_mixed(names + (place + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)), phrases)
    return _mixed(joined), np.searchsorted(phrases, starts)


def _sketches(texts: list[str]) -> np.ndarray:
    """(text, entry): the least name in each entry's share of the names, or EMPTY."""
    found = np.full((len(texts), ENTRIES), EMPTY, np.uint16)
    full = np.array([i for i, t in enumerate(texts) if t], np.int64)
    if not len(full):
        return found
    lengths = np.array([len(texts[i]) for i in full])
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    keys = []
    for level in range(1, LEVELS + 1):
        names, starts = parsed(names, starts)
        if level >= FIRST_LEVEL:
            text = np.repeat(full, np.diff(starts, append=len(names))).astype(np.uint64)
            # text, entry and value in one number
            keys.append(text * np.uint64(ENTRIES << 16) + (names >> np.uint64(42)) % np.uint64(ENTRIES << 16))
    key = np.sort(np.concatenate(keys))
    slot = key >> np.uint64(16)
    first = np.flatnonzero(np.diff(slot, prepend=~slot[:1]))
    found.ravel()[slot[first].astype(np.int64)] = np.minimum(key[first] & np.uint64(0xFFFF), EMPTY - 1)
    return found


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones. An empty text's has only empty entries."""
    found, start, size = [], 0, 0
    for end, text in enumerate([*texts, ""], 1):
        size += len(text)
        if size >= BLOCK or end > len(texts):
            found.append(_sketches(texts[start:end]))
            start, size = end, 0
    return [row.astype(">u2").tobytes().hex() for row in np.concatenate(found)]


def likenesses(a: list[str], b: list[str]) -> np.ndarray:
    """Share of the entries with a value in either fingerprint that are equal; 1 for two empty texts."""
    x, y = (np.frombuffer(bytes.fromhex("".join(f)), ">u2").reshape(-1, ENTRIES) for f in (a, b))
    used = ((x != EMPTY) | (y != EMPTY)).sum(1)
    same = ((x == y) & (x != EMPTY)).sum(1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprints([t or "" for t in texts]))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(likenesses(a.tolist(), b.tolist()))


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the column ``text`` under ``name``; a null text counts as empty."""
    limit_text_batches(df)
    return df.withColumn(name, _fingerprint(F.col(text)))


def likeness(a: str, b: str) -> Column:
    """How much the texts of two fingerprints have in common, from 0 to 1."""
    return _likeness(F.col(a), F.col(b))
