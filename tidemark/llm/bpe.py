"""Byte-level BPE: texts to token ids and back, with the tokenizer's own file.

The text is cut at special tokens, then into words by the usual pattern. A word
starts as its bytes, in a doubly linked list. A priority queue holds the
neighbours that can merge, by rank and place; an entry whose symbols have
changed since is skipped. Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import limit_text_batches
from tidemark.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words as byte-level tokenizers split them.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space with what follows it. No word of PATTERN crosses from another character into white space.
SPACES = " \t\n\x0b\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+"
#: Bits of a token id, and of a place in a word.
ID_BITS, PLACE_BITS = 24, 40
IDS, PLACES = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1
#: In place of a symbol that has become part of the one before it; no token has this id.
GONE = IDS
#: Encoded pieces that a Python worker remembers (some 150 bytes each).
REMEMBERED = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Visible characters of Latin-1 stand for themselves, the other bytes in turn for
    the characters from 256 on.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """A tokenizer; as a mapping, the encoded pieces it remembers."""

    def __init__(self, spec: str):
        super().__init__()
        read = json.loads(spec)
        vocabulary, to_byte = read["model"]["vocab"], byte_symbols()
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.strings = {i: bytes(map(to_byte.__getitem__, s)) for s, i in vocabulary.items() if i not in special.values()}
        self.strings |= {i: s.encode() for s, i in special.items()}
        self.byte_ids = [vocabulary[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"])
        # By both ids in one number: the rank and the id of the merged symbol in one number.
        self.merges = {vocabulary[a] << ID_BITS | vocabulary[b]: rank << ID_BITS | vocabulary[a + b]
                       for rank, (a, b) in enumerate(pairs)}
        self.byte_merges = {(a, b): self.merges.get(self.byte_ids[a] << ID_BITS | self.byte_ids[b])
                            for a in range(256) for b in range(256)}
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.split, self.pieces = regex.compile(PATTERN).findall, re.compile(PIECE).findall

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids, n, rank_of = list(map(self.byte_ids.__getitem__, word)), len(word), self.merges.get
        if n == 1:
            return ids
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is the merge's number and the left symbol's place.
        queue = [found << PLACE_BITS | i for i, found in enumerate(map(self.byte_merges.get, zip(word, word[1:]))) if found]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, merge = entry & PLACES, entry >> PLACE_BITS
            j = after[i]
            if j == n or rank_of(ids[i] << ID_BITS | ids[j]) != merge:
                continue  # one of the two has merged since
            new = ids[i] = merge & IDS
            ids[j] = GONE
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := rank_of(new << ID_BITS | ids[k]):
                    heappush(queue, found << PLACE_BITS | i)
            h = before[i]
            if h >= 0 and (found := rank_of(ids[h] << ID_BITS | new)):
                heappush(queue, found << PLACE_BITS | h)
        return [i for i in ids if i != GONE]

    def __missing__(self, piece: str) -> bytes:
        words = self.split(piece)
        if len(words) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            ids = array("i", self.merged(piece.encode())).tobytes()
        if len(piece) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> array:
        """Token ids of a text; the string of a special token becomes that token."""
        ids = array("i")
        for part in self.cut.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(map(self.__getitem__, self.pieces(part))))
        return ids

    def decode(self, ids: array) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@cache
def _loaded(spec: str) -> ByteBpe:
    return ByteBpe(spec)


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``, in any order.

    ``ids`` are the token ids of the whole text, ``decoded`` the text read back from them. A null
    text is an empty one and has no tokens. The tokenizer's file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    limit_text_batches(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(spec.value)
        for batch in batches:
            ids = [bpe.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, ids array<int>, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = tokenized(read_table(spark, data_dir, "documents"), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def with_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids in place of the text: doc_id, lang, source, n_tokens, ids, and whether they decode to the text.

    Every row is encoded, repeated rows as often as they occur.
    """
    # A mix repeats documents, so each row carries its own columns along instead of a join by id.
    rows = docs.select(F.struct("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
                       .alias("doc_id"), "text")
    found = tokenized(rows, tokenizer_file)
    return found.select("doc_id.doc_id", "doc_id.lang", "doc_id.source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        (F.sha2("decoded", 256) == F.col("doc_id.digest")).alias("restored"))
