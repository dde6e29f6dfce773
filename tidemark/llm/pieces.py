"""SentencePiece token ids of the merge kind: texts to ids and back, with the model's own file.

Merging takes the pair of neighbours with the best score again and again. The same tokens are found
from left to right: an Aho-Corasick automaton gives the longest token at each place, and a token is
taken if it stays apart from the one before it when both are merged anew from single characters.
Where no token fits, the place is marked in a bit field as failed and the token before it is taken
back for a shorter one. So a text takes time in proportion to its length, however long it is.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.staging import limit_text_batches
from tidemark.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space inside tokens, and before each text.
SPACE = "▁"
#: In place of a token: a character that no token holds, written as the tokens of its bytes.
OTHER = 0
#: Encoded words, and pairs of neighbours, that a Python worker remembers (some 150 bytes each).
REMEMBERED = 1_000_000


class PieceBpe(dict):
    """A tokenizer; as a mapping, the encoded words it remembers."""

    def __init__(self, model: bytes):
        super().__init__()
        read = SentencePieceProcessor(model_proto=model)
        if read.normalize(" A  ﬁ\t") != f"{SPACE}{SPACE}A {SPACE}ﬁ\t":
            raise ValueError("only models that keep texts as they are can be read")
        numbers = range(read.get_piece_size())
        self.byte_ids = {int(read.id_to_piece(i)[3:5], 16): i for i in numbers if read.is_byte(i)}
        silent = {i for i in numbers if read.is_control(i) or read.is_unknown(i)}
        tokens = {read.id_to_piece(i): i for i in numbers if i not in silent and not read.is_byte(i)}
        self.scores = {token: read.get_score(i) for token, i in tokens.items()}
        self.tokens = [""] * len(numbers)
        self.lengths = [1] * len(numbers)
        self.shorter = [OTHER] * len(numbers)  # the longest other token that each one begins with
        self.places = ahocorasick.Automaton()
        for token, i in tokens.items():
            self.tokens[i], self.lengths[i] = token, len(token)
            self.shorter[i] = next((tokens[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in tokens), OTHER)
            self.places.add_word(token, i)
        self.places.make_automaton()
        self.strings = [t.encode() for t in self.tokens]
        for byte, i in self.byte_ids.items():
            self.strings[i] = bytes([byte])
        self.apart: dict[tuple[int, int], bool] = {}
        # No token goes on from another character to a space, so words are encoded one by one.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", t) for t in tokens)
        self.words = re.compile(r"(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging: the best pair first, of equal ones the leftmost."""
        found = list(text)
        while len(found) > 1:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(found, found[1:])) if a + b in self.scores]
            if not pairs:
                break
            i = -max(pairs)[1]
            found[i:i + 2] = [found[i] + found[i + 1]]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging both tokens' characters gives these two tokens again."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self.apart[left, right] = right == OTHER or self.merged(a + b) == ([a, b] if a else [b])
        return known

    def encoded(self, word: str) -> list[int]:
        """The tokens of a text without the mark of its start."""
        longest = array("i", [OTHER]) * (len(word) + 1)
        for end, token in self.places.iter(word):  # of the tokens from a place on, the longest ends last
            longest[end - self.lengths[token] + 1] = token
        failed = bytearray(len(word) // 8 + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(word):
            end = at + self.lengths[token]
            if not failed[end >> 3] >> (end & 7) & 1 and self.stay_apart(ids[-1] if ids else OTHER, token):
                ids.append(token)
                at, token = end, longest[end]
            elif self.shorter[token] != OTHER:
                token = self.shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = ids.pop()
                at -= self.lengths[token]
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.encoded(word)
        if OTHER in ids:
            found, at = [], 0
            for token in ids:
                found.extend(map(self.byte_ids.__getitem__, word[at].encode()) if token == OTHER else [token])
                at += self.lengths[token]
            ids = found
        stored = array("i", ids).tobytes()
        if len(word) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = stored
        return stored

    def encode(self, text: str) -> array:
        """Token ids of a text, without marks of its start and end; none for an empty one."""
        ids = array("i")
        if text:
            ids.frombytes(b"".join(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE)))))
        return ids

    def decode(self, ids: array) -> str:
        text = b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text.removeprefix(" ")


@cache
def _loaded(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def tokenized(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``, in any order.

    ``ids`` are the token ids of the whole text, ``decoded`` the text read back from them, in which a
    space stands for each U+2581. A null text is an empty one and has no tokens; repeated rows are encoded
    as often as they occur. The model's file is read here and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    limit_text_batches(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(model.value)
        for batch in batches:
            ids = [bpe.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    found = tokenized(read_table(spark, data_dir, "documents"), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
