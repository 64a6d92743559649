"""Packing documents into training sequences beside their lexical neighbours.

Every document is encoded once and stored as token ids. Documents with the
same most telling tokens are brought together by a range partitioning, which
splits a group of any size, and each task reads its range in shards of a
bounded number of tokens. A shard has an inverted BM25 index over its tokens,
with document frequencies counted over the whole corpus. The first unused
document opens a sequence, the index returns its unused neighbours, and they
fill the sequence in order of their score. The last one is cut where the
sequence is full, and its rest opens the next. So only the last sequence of a
task can stay short; it is cut into sequences whose lengths are powers of two,
which need no padding either.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from webperf.llm.batches import with_text_columns
from webperf.session import work_dir

LENGTH = 2048
SHARD_TOKENS = 500_000
K1, B = 1.2, 0.75
# How a text is cut before its pieces are encoded; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def pack(docs: DataFrame, ranks: str, end_id: int = 1, length: int = LENGTH, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Deals every token of every document to one place in one sequence.

    Returns a row per piece of a document: ``doc_id``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    ``ranks`` is the vocabulary file and ``end_id`` closes each document, so
    null and empty texts have one token. No sequence is longer than
    ``length``; one that is shorter has a power of two as its length. Repeated
    rows are packed as often as they stand; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'tokens')}/ids.parquet"
    _encoded(docs, ranks, end_id).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    counts, total, mean = _statistics(encoded)
    # At most one entry for each token of the vocabulary.
    idf = spark.sparkContext.broadcast(np.log1p((total - counts + 0.5) / (counts + 0.5)).astype(np.float32) * (counts > 0))
    tasks = int(total * mean // (8 * shard_tokens)) + 1
    # The last two tell copies of a document apart, so that a large group of them is split too.
    order = ["key", "doc_id", "mark"]
    dealt = encoded.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 32)
        id_type = None
        for shard in _shards(batches, shard_tokens):
            id_type = shard[0][0].type
            packer.fill([(doc.as_py(), np.frombuffer(ids.as_buffer(), "<u4" if wide else "<u2")) for doc, ids, wide in shard], idf.value, mean)
            yield from packer.ready(id_type)
        if id_type is not None:
            packer.close()
            yield from packer.ready(id_type)

    return dealt.select("doc_id", "ids", "wide").mapInArrow(run, schema)


@lru_cache(maxsize=1)
def encoding(ranks: str):
    """The tokenizer of a vocabulary file with one ``token rank`` pair a line, tokens in base 64."""
    import tiktoken

    with open(ranks, "rb") as lines:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={SPECIAL: len(vocabulary)})


def _encoded(docs: DataFrame, ranks: str, end_id: int) -> DataFrame:
    """(doc_id, n, key, ids, mark, wide): ids take two bytes each where the vocabulary allows, else four (``wide``)."""

    def compute(texts: list[bytes]) -> list[list]:
        tokenizer = encoding(ranks)
        kind = "<u4" if tokenizer.n_vocab > 1 << 16 else "<u2"
        ids = [np.append(tokenizer.encode_to_numpy(t.decode(), allowed_special="all"), end_id).astype(kind) for t in texts]
        return [[len(i) for i in ids], [_key(i) for i in ids], [i.tobytes() for i in ids]]

    fields = [StructField("n", LongType()), StructField("key", LongType()), StructField("ids", BinaryType())]
    return with_text_columns(docs, compute, fields, keep=["doc_id"]).select(
        "*", F.xxhash64("ids").alias("mark"), (F.octet_length("ids") > 2 * F.col("n")).alias("wide")
    )


def _key(ids: np.ndarray) -> int:
    """The two most telling tokens of a document. A vocabulary lists common tokens first, so its order stands for their rarity."""
    tokens, times = np.unique(ids, return_counts=True)
    best = np.argsort(-np.log1p(tokens) * times / (times + K1), kind="stable")
    return int(tokens[best[0]]) << 32 | int(tokens[best[:2][-1]])


def _statistics(encoded: DataFrame) -> tuple[np.ndarray, int, float]:
    """How many documents hold each token, the number of documents, and their mean length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids, wide in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.unique(np.frombuffer(ids.as_buffer(), "<u4" if wide else "<u2"))
                if found[-1] >= len(counts):
                    counts = np.append(counts, np.zeros(int(found[-1]) + 1 - len(counts), np.int64))
                counts[found] += 1
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], ["token", "n"])

    rows = encoded.select("ids", "wide").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([1 << 16, *(r["token"] + 1 for r in rows)]), np.int64)
    for r in rows:
        counts[r["token"]] = r["n"]
    total, mean = encoded.agg(F.count("*"), F.avg("n")).first()
    return counts, total, mean or 1.0


def _shards(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[list[tuple]]:
    """The rows in groups of about ``tokens`` tokens; a longer document stands alone."""
    shard, size = [], 0
    for batch in batches:
        for doc, ids, wide in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist()):
            own = len(ids.as_buffer()) // (4 if wide else 2)
            if shard and size + own > tokens:
                yield shard
                shard, size = [], 0
            shard.append((doc, ids, wide))
            size += own
    if shard:
        yield shard


class _Packer:
    """Fills sequences one after another; the open one stays open from shard to shard."""

    def __init__(self, length: int, first_id: int) -> None:
        self.length = length
        self.next_id = first_id
        self.open: list[tuple] = []
        self.room = length
        self.done: list[tuple] = []

    def fill(self, docs: list[tuple], idf: np.ndarray, mean: float) -> None:
        index = _Index([ids for _, ids in docs], idf, mean)
        free = np.ones(len(docs), bool)
        seed, current = 0, None
        while True:
            if current is None:
                while seed < len(docs) and not free[seed]:
                    seed += 1
                order = [seed] if seed < len(docs) else []
            else:
                order = index.neighbours(current, free)
            if not order:
                return
            for doc in order:
                free[doc] = False
                sequence = self.next_id
                self._add(*docs[doc])
                if current is None or self.next_id != sequence:
                    # The document that a sequence starts with is the one whose neighbours fill it.
                    current = doc if self.room < self.length else None
                    break

    def _add(self, doc, ids: np.ndarray) -> None:
        """Puts a document into the open sequence and, where that is full, into those after it."""
        at = 0
        while at < len(ids):
            n = min(self.room, len(ids) - at)
            self.open.append((doc, at, ids[at : at + n], len(ids)))
            at, self.room = at + n, self.room - n
            if not self.room:
                self._end()

    def _end(self) -> None:
        offset = 0
        for doc, start, ids, n in self.open:
            self.done.append((doc, start, len(ids), ids.astype("<u4").tobytes(), n, self.next_id, offset))
            offset += len(ids)
        self.open, self.room = [], self.length
        self.next_id += 1

    def close(self) -> None:
        """Cuts what is left into sequences with powers of two as lengths, longest first."""
        rest, left = self.open, self.length - self.room
        self.open = []
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            while room:
                doc, start, ids, n = rest[0]
                self.open.append((doc, start, ids[:room], n))
                rest = [(doc, start + room, ids[room:], n), *rest[1:]] if len(ids) > room else rest[1:]
                room -= min(room, len(ids))
            self._end()

    def ready(self, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The pieces of finished sequences, a few megabytes at a time."""
        step = 2048
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for low in range(0, len(self.done), step):
            columns = zip(*self.done[low : low + step])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        self.done = []


class _Index:
    """BM25 weights of a shard's documents, listed by token.

    Tokens that every eighth document holds have a row over all documents
    instead of a list, which is at most eight times as long.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float) -> None:
        self.tokens, weights = [], []
        for ids in docs:
            tokens, times = np.unique(ids, return_counts=True)
            self.tokens.append(tokens)
            weights.append(idf[tokens] * (times * (K1 + 1) / (times + K1 * (1 - B + B * len(ids) / mean))).astype(np.float32))
        token, weight = np.concatenate(self.tokens), np.concatenate(weights)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.tokens])
        held = np.bincount(token, minlength=len(idf))
        common = np.flatnonzero((8 * held >= len(docs)) & (held > 0))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        row = self.row[token]
        self.rows[row[row >= 0], doc[row >= 0]] = weight[row >= 0]
        listed = np.flatnonzero(row < 0)
        listed = listed[np.argsort(token[listed], kind="stable")]
        self.docs, self.weights = doc[listed], weight[listed]
        held[common] = 0
        self.first = np.concatenate([[0], np.cumsum(held)])

    def neighbours(self, doc: int, free: np.ndarray) -> list[int]:
        """The documents still free, those nearest to ``doc`` first; ties by their order."""
        tokens = self.tokens[doc]
        row = self.row[tokens]
        tokens = tokens[row < 0]
        start = self.first[tokens]
        size = self.first[tokens + 1] - start
        listed = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        score = np.bincount(self.docs[listed], self.weights[listed], len(free)) + self.rows[row[row >= 0]].sum(0)
        left = np.flatnonzero(free)
        return left[np.argsort(-score[left], kind="stable")].tolist()
