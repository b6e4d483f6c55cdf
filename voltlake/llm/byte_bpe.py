"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens by a pattern, and each pre-token is encoded on
its own in two tiers.  A minimal perfect hash over the vocabulary resolves a
pre-token that is itself a token with one probe.  Any other pre-token starts as
a linked list of bytes, whose neighbours are merged in the order of their ranks,
taken from a heap.

Encoding runs inside the tasks that read the texts; nothing is shuffled.  The
vocabulary (a fixed file of under 1 MB) is sent to the executors once.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


def _latin_pattern() -> str:
    """The split pattern for texts of the first 256 code points, with plain character sets."""
    by_kind = {"L": "", "N": "", "space": ""}
    for code in range(256):
        kind = "space" if regex.match(r"\s", chr(code)) else unicodedata.category(chr(code))[0]
        if kind in by_kind:
            by_kind[kind] += f"\\x{code:02x}"
    letter, number, space = by_kind["L"], by_kind["N"], by_kind["space"]
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


#: Pre-tokens whose ids a Python worker remembers; when full, it starts again.
REMEMBERED = 400_000
_ROWS_PER_BATCH = 256


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens in the order of their ranks, from lines of a base64 token and its rank."""
    if "://" in path:
        lines = [r.value.split() for r in spark.read.text(path).collect()]
    else:
        with open(path) as f:
            lines = [line.split() for line in f if line.strip()]
    tokens = [b""] * len(lines)
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash from byte strings to their positions in a list.

    Keys are dealt into small buckets.  Starting with the fullest, each bucket
    looks for a seed that sends its keys to free slots; a bucket of one key just
    notes a free slot.  So n keys fill n slots, and a look-up takes one probe and
    one comparison with the key stored there.
    """

    def __init__(self, keys: list[bytes]):
        n = max(1, len(keys))
        self.keys, self.n = keys, n
        self.buckets = max(1, n // 3)
        dealt: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            dealt[xxhash.xxh64_intdigest(key) % self.buckets].append(i)
        self.seeds = [0] * self.buckets
        self.slots = [-1] * n
        order = sorted(range(self.buckets), key=lambda b: -len(dealt[b]))
        singles = []
        for b in order:
            if len(dealt[b]) < 2:
                singles.append(b)
                continue
            seed = 1
            while True:
                places = [xxhash.xxh64_intdigest(keys[i], seed) % n for i in dealt[b]]
                if len(set(places)) == len(places) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[b] = seed
            for i, p in zip(dealt[b], places):
                self.slots[p] = i
        free = (p for p in range(n) if self.slots[p] < 0)
        for b in singles:
            for i in dealt[b]:
                p = next(free)
                self.slots[p] = i
                self.seeds[b] = -p - 1

    def find(self, key: bytes) -> int:
        """The position of ``key``, or -1 if it isn't one of the keys."""
        seed = self.seeds[xxhash.xxh64_intdigest(key) % self.buckets]
        i = self.slots[-seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.n]
        return i if i >= 0 and self.keys[i] == key else -1


class Encoder(dict):
    """Pre-tokens and their ids as 32-bit integers, found on first use."""

    def __init__(self, vocabulary: PerfectHash):
        super().__init__()
        self.whole = vocabulary
        self.rank = {t: i for i, t in enumerate(vocabulary.keys)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(_latin_pattern()).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        word = piece.encode()
        i = self.whole.find(word)
        ids = [i] if i >= 0 else self.merge(word)
        self[piece] = out = array("i", ids).tobytes()
        return out

    def merge(self, word: bytes) -> list[int]:
        """The ids of ``word`` after merging neighbours, lowest rank and leftmost first.

        The heap holds a merge's rank and place in one number; a merge whose place
        has since changed hands is passed over.
        """
        n, rank = len(word), self.rank.get
        after = list(range(1, n + 2))  # where the part that starts here ends
        before = list(range(-1, n))  # where the part before it starts
        due = [-1] * (n + 1)  # what the heap holds for the part that starts here
        heap = []
        for i in range(n - 1):
            r = rank(word[i : i + 2])
            if r is not None:
                due[i] = r << 32 | i
                heap.append(due[i])
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            if due[i] != top:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            due[gone] = due[i] = -1
            if end < n:
                before[end] = i
                r = rank(word[i : after[end]])
                if r is not None:
                    due[i] = r << 32 | i
                    heappush(heap, due[i])
            if i:
                j = before[i]
                r = rank(word[j:end])
                if r is None:
                    due[j] = -1
                else:
                    due[j] = r << 32 | j
                    heappush(heap, due[j])
        ids, i = [], 0
        while i < n:
            end = after[i]
            ids.append(self.rank[word[i:end]])
            i = end
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        try:
            text.encode("latin-1")
            pieces = self.split_latin(text)  # the same pieces, in a third of the time
        except UnicodeEncodeError:
            pieces = self.split(text)
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def _encoder(shared) -> Encoder:
    """One encoder for each Python worker and vocabulary; it lives on between tasks."""
    return Encoder(shared.value)


def _int_lists(flat: bytes, counts: list[int]) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(flat, dtype=np.int32)))


def encode(texts: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int), one row for each row of ``texts``.

    A missing or empty text has no tokens.  Special tokens' strings are ordinary
    text.  Repeated rows are encoded each; other columns are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(PerfectHash(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_PER_BATCH):
                batch = whole.slice(start, _ROWS_PER_BATCH)
                parts = [encoder.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
                ids = _int_lists(b"".join(parts), [len(p) // 4 for p in parts])
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "token_ids"])

    kind = texts.select(id_col).schema[0].dataType.simpleString()
    return texts.select(id_col, F.col(text_col).cast("string").alias("_text")).mapInArrow(
        run, f"`{id_col}` {kind}, token_ids array<int>"
    )


def _joined(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The bytes of each list of token ids, without a Python object for each row."""
    parts = list(map(tokens.__getitem__, ids.flatten().to_pylist()))
    ends = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)), out=ends[1:])
    counts = np.zeros(len(ids) + 1, dtype=np.int64)
    np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), out=counts[1:])
    offsets = ends[counts].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))])


def decode(encoded: DataFrame, tokens: list[bytes], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for.

    Tokens needn't end where characters do, so the result is binary.  A missing
    list stands for no bytes; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([_joined(ids.slice(i, _ROWS_PER_BATCH), shared.value) for i in range(0, len(ids) or 1, _ROWS_PER_BATCH)])

    return encoded.withColumn("decoded", joined(F.col(ids_col)))


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token counts and SHA-256 digests of ids (decimal, blank between) and decoded bytes."""
    return encoded.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
