"""Byte-pair encoding and decoding with a word-end vocabulary.

A vocabulary file in the `tokenizers` JSON format names the tokens, the merges in order of
rank, the special tokens and the pattern that splits a text into words. A worker merges each
distinct chunk between spaces once and then looks it up.

A short word is a contiguous array of parts with the rank of every adjacent pair beside it:
the lowest rank is found by a scan, its boundary deleted, and the two neighbouring ranks
refreshed. A long word (no spaces for hundreds of characters) does the same through a heap,
because repeated scans would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCAN_LIMIT = 128
CACHED_CHUNKS, CACHED_WORDS = 200_000, 150_000
NO_MERGE = 1 << 60
ROWS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """One visible character per byte: printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for byte in range(256):
        letters.append(chr(byte if byte in shown else spare))
        spare += byte not in shown
    return letters


class _Ids(dict):
    """Token ids of pieces of text as int32 bytes, made on first use; once full, new pieces are made each time."""

    def __init__(self, make, limit: int):
        self.make, self.limit = make, limit

    def __missing__(self, piece: str) -> bytes:
        ids = self.make(piece)
        if len(piece) <= SCAN_LIMIT and len(self) < self.limit:
            self[piece] = ids
        return ids


class WordBpe:
    """Encoder and decoder for one vocabulary file's JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        tokens, end = model["vocab"], model["end_of_word_suffix"]
        self.inner, self.last = ([tokens[c + suffix] for c in byte_letters()] for suffix in ("", end))
        self.merges: dict[int, int] = {}  # rank by the pair's ids, the left one shifted by 32 bits
        self.merged: list[int] = []
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[tokens[left] << 32 | tokens[right]] = len(self.merged)
            self.merged.append(tokens[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        names = {i: t for t, i in tokens.items()} | {i: t for t, i in self.special.items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.words = _Ids(lambda word: np.array(self.merge_word(word), np.int32).tobytes(), CACHED_WORDS)
        self.chunks = _Ids(lambda chunk: b"".join(map(self.words.__getitem__, self.pattern.findall(chunk))), CACHED_CHUNKS)

    def merge_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        return self._merge_by_scan(ids) if len(ids) <= SCAN_LIMIT else self._merge_by_heap(ids)

    def _merge_by_scan(self, ids: list[int]) -> list[int]:
        rank = self.merges.get
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in pairwise(ids)]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            ids[i] = self.merged[lowest]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 32 | ids[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(ids[i] << 32 | ids[i + 1], NO_MERGE)
        return ids

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        rank, n = self.merges.get, len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(r, i) for i in range(n - 1) if (r := rank(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or rank(ids[i] << 32 | ids[j]) != lowest:
                continue
            ids[i], ids[j] = self.merged[lowest], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0 and (r := rank(ids[a] << 32 | ids[after[a]])) is not None:
                    heapq.heappush(heap, (r, a))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it become their own ids."""
        pieces = self.apart.split(text) if self.apart else [text]
        found = []
        for piece in pieces:
            if piece in self.special:
                found.append(np.int32(self.special[piece]).tobytes())
            elif piece:
                plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                found.extend(map(self.chunks.__getitem__, plain.lower().replace("\n", " ").split(" ")))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, one space between them; ids outside the vocabulary are skipped."""
        return " ".join(self.names[ids[(ids >= 0) & (ids < len(self.names))]].tolist())


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def codec(spark: SparkSession, vocabulary_path: str):
    """Column functions `encode(text)`, `decode(ids)` and `recode(text)` for a vocabulary file the driver can open.

    `encode` gives an array of int (a null text counts as empty: no ids); `decode` gives the
    tokens' strings with a space between them (a null array gives an empty text); `recode`
    does both in one pass and gives a struct of `ids` and `text`. The vocabulary, some
    megabytes whatever the corpus, is sent to each executor once.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    def encoded(texts: pa.Array) -> list[np.ndarray]:
        bpe = _loaded(sent.value)
        return [bpe.encode(t.as_py() or "") for t in texts]

    def decoded(lists: list[np.ndarray]) -> pa.Array:
        bpe = _loaded(sent.value)
        return pa.array([bpe.decode(ids) for ids in lists], pa.string())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            yield _id_lists(encoded(texts))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _slices(batches):
            yield decoded([np.array(x.values.drop_null() if x.is_valid else [], np.int32) for x in lists])

    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            ids = encoded(texts)
            yield pa.StructArray.from_arrays([_id_lists(ids), decoded(ids)], ["ids", "text"])

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string"), F.arrow_udf(recode, "struct<ids:array<int>,text:string>")


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that few results are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def token_hash(ids: Column) -> Column:
    """Lowercase hex SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
