"""Byte-pair encoding of whole texts, and decoding.

The encoder cuts a text into words, whose merges never cross a word's end, and encodes
each. The time for one unbroken word grows faster than its length, so a long one (a text
without spaces, an encoded file) is encoded as a tree: its halves on their own, at the same
time, then a growing window around each join is encoded again until it meets the tokens of
both halves. The result equals encoding the word at once: a token sequence is the encoding of its
text exactly if every two neighbours are the encoding of theirs, and the meeting points are tested for that.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into words for byte-level encoding, as the vocabulary's authors published it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 2_000  # characters from which a word is encoded as a tree
LEAF = 1_000  # bytes that are encoded at once


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary from a tokenizer file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = _bytes_of_characters()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, k)): v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {v: k for k, v in ranks.items()} | {v: k.encode() for k, v in self.special.items()}
        self.digits_of = {v: str(v) for v in self.bytes_of}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # Only a text with such a run can hold a long word.
        self._long = regex.compile(rf"\S{{{LONG_WORD},}}|\s{{{LONG_WORD},}}")
        self._words = regex.compile(PATTERN)

    def encode(self, text: str) -> list[int]:
        """Ids of the text; the strings of special tokens become those tokens."""
        if self._cut is None or not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        ids: list[int] = []
        for piece in self._cut.split(text):
            ids.extend([self.special[piece]] if piece in self.special else self._encode_plain(piece))
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        if not self._long.search(text):
            return self.encoding.encode_ordinary(text)
        ids: list[int] = []
        for word in self._words.finditer(text):
            piece = word[0].encode("utf-8")
            ids.extend(self._encode_bytes(piece) if len(piece) < LONG_WORD else self.encode_long_word(piece))
        return ids

    def _encode_bytes(self, word: bytes) -> list[int]:
        return self.encoding._core_bpe.encode_single_piece(word)

    def encode_long_word(self, word: bytes) -> list[int]:
        """Encode one word as a tree of halves, level by level from the leaves up."""
        leaves = [word[a : a + LEAF] for a in range(0, len(word), LEAF)]
        with ThreadPoolExecutor(2) as pool:
            level = list(pool.map(self._encode_bytes, leaves))
            while len(level) > 1:
                joined = list(pool.map(self._join, level[0::2], level[1::2]))
                level = joined + level[2 * len(joined) :]
        return level[0] if level else []

    def _fit(self, left: int, right: int) -> bool:
        """Whether these neighbours are the encoding of their text."""
        return self._encode_bytes(self.bytes_of[left] + self.bytes_of[right]) == [left, right]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = 4
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self._encode_bytes(b"".join(map(self.bytes_of.__getitem__, left[a:] + right[:b])))
            if (not a or self._fit(left[a - 1], window[0])) and (b == len(right) or self._fit(window[-1], right[b])):
                return left[:a] + window + right[b:]
            reach *= 2

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The vocabulary, read once for each Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by commas) and ``decoded``, the text they stand for.

    ``vocabulary`` is a byte-level BPE file that every executor can read, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. A null text is encoded as an
    empty one, which has no tokens. Each row is encoded on its own, whatever its id, and other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):  # ids take more room than their text
                part = batch.slice(start, 200)
                encoded = [bpe.encode(text.as_py() or "") for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([len(ids) for ids in encoded], pa.int64()),
                        pa.array([",".join(map(bpe.digits_of.__getitem__, ids)) for ids in encoded], pa.string()),
                        pa.array(map(bpe.decode, encoded), pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")
