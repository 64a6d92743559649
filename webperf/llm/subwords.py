"""Byte-pair encoding and decoding with a public word-level vocabulary file.

Adjacent symbols of a word that may merge carry the rank of their merge in
the leaves of a segment tree whose inner nodes hold the smaller of their
children, so the root names the leftmost pair of lowest rank. A merge changes
three leaves and their paths to the root; merging ends when the root holds no
rank. A word of n bytes costs n log n steps, however long it is.

White space never belongs to a token, so a text is encoded chunk by chunk and
repeated chunks are looked up. New short words are merged many at a time, each
in its own row of numpy trees; longer ones one by one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from tokenizers import Regex, normalizers

from webperf.llm.batches import groups, held, with_text_columns

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = re.compile(f"[^{_SPACE}]+")
# Characters at which str.split() divides although they are no white space here.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
# A code point that no version of Unicode assigns.
_UNASSIGNED = "\ufdd0"
_NONE = 1 << 60
CACHED_CHUNKS = 300_000
GROUP_BYTES = 8_000_000
# Ids take several times the room of their text, which here stays until the group is handed over.
IDS_GROUP_BYTES = 1_000_000


class Vocabulary(NamedTuple):
    """What the vocabulary file says: token ids, merge ranks, the pre-split pattern and the special tokens."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    pattern: str
    word_end: str
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file in the JSON format of the public ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return Vocabulary(model["vocab"], {p: i for i, p in enumerate(pairs)}, pattern, model["end_of_word_suffix"], special)


@functools.cache
def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class NewSigns(NamedTuple):
    """Characters that the Unicode tables of Python, of ``regex`` and of the ``tokenizers`` library tell differently."""

    characters: frozenset[str]
    lower: dict[int, str]
    plain: dict[int, str]


@functools.cache
def new_signs() -> NewSigns:
    """Small letters that Python doesn't know, and an unassigned sign for what only ``regex`` takes for letters or digits."""
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    letters = "".join(regex.findall(r"[\p{L}\p{N}]", unassigned))
    known = normalizers.Replace(Regex(r"[^\p{L}\p{N}]"), "").normalize_str(letters)
    others = set(letters).difference(known)
    small = {c: low for c, low in zip(letters, normalizers.Lowercase().normalize_str(letters)) if c != low}
    plain = dict.fromkeys(map(ord, others), _UNASSIGNED)
    return NewSigns(frozenset(others.union(small)), {ord(c): low for c, low in small.items()}, plain)


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Applies the merges to the symbols of one word, lowest rank first and leftmost among equals."""
    n = len(symbols)
    if n < 2:
        return symbols
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    # A leaf holds rank * n + position, so the smallest is the leftmost of the lowest rank.
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            tree[size + i] = rank * n + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            i >>= 1
            a, b = tree[2 * i], tree[2 * i + 1]
            value = a if a < b else b
            if tree[i] == value:
                break
            tree[i] = value

    while tree[1] != _NONE:
        i = tree[1] % n
        j = after[i]
        symbols[i] += symbols[j]
        symbols[j] = ""
        k = after[i] = after[j]
        if j < n - 1:
            put(j, _NONE)
        rank = ranks.get((symbols[i], symbols[k])) if k < n else None
        put(i, _NONE if rank is None else rank * n + i)
        if k < n:
            before[k] = i
        h = before[i]
        if h >= 0:
            rank = ranks.get((symbols[h], symbols[i]))
            put(h, _NONE if rank is None else rank * n + h)
    return [s for s in symbols if s]


class PairTable:
    """Merge ranks of pairs of token ids, looked up for whole arrays."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        pairs = np.array([(ids[a] << 20) | ids[b] for a, b in vocabulary.ranks] or [-1], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in vocabulary.ranks] or [0], dtype=np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``_NONE`` for pairs that don't merge."""
        wanted = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], _NONE)


def merge_rows(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> np.ndarray:
    """``merge`` for many short words at once: one row of token ids each, -1 where a symbol has gone.

    The number of columns is a power of two. Each row has its own segment
    tree; node 1 is the root and column ``width + i`` the leaf of pair ``i``.
    """
    rows, width = symbols.shape
    place = np.arange(width)
    symbols = np.where(place < lengths[:, None], symbols, -1)
    tree = np.full((rows, 2 * width), _NONE)

    def leaf(row: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
        """Writes the rank of the pair at ``i`` and ``j``; none where either lies outside the word."""
        inside = (i >= 0) & (j < lengths[row])
        row, i, j = row[inside], i[inside], j[inside]
        rank = table.ranks(symbols[row, i], symbols[row, j])
        tree[row, width + i] = np.where(rank == _NONE, _NONE, rank * width + i)

    row, i = np.nonzero(place < (lengths - 1)[:, None])
    leaf(row, i, i + 1)
    node = width
    while node > 1:
        node //= 2
        np.minimum(tree[:, 2 * node : 4 * node : 2], tree[:, 2 * node + 1 : 4 * node : 2], out=tree[:, node : 2 * node])
    after = np.tile(np.arange(1, width + 2), (rows, 1))
    before = np.tile(np.arange(-1, width), (rows, 1))
    row = np.flatnonzero(tree[:, 1] != _NONE)
    while len(row):
        rank, i = np.divmod(tree[row, 1], width)
        j = after[row, i]
        k = after[row, j]
        h = before[row, i]
        symbols[row, i], symbols[row, j] = table.merged[rank], -1
        after[row, i], before[row, k] = k, i
        tree[row, width + i] = tree[row, width + j] = _NONE
        leaf(row, i, k)
        leaf(row, h, i)
        changed = [width + i, width + j, width + np.maximum(h, 0)]
        for _ in range(width.bit_length() - 1):
            changed = [c // 2 for c in changed]
            for c in changed:
                tree[row, c] = np.minimum(tree[row, 2 * c], tree[row, 2 * c + 1])
        row = row[tree[row, 1] != _NONE]
    return symbols


class Codec:
    """Encodes and decodes texts; keeps the tokens of up to ``CACHED_CHUNKS`` chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern.replace(r"[^\s", f"[^{_SPACE}"))
        self.letters = byte_letters()
        self.table = PairTable(vocabulary)
        ends = (False, True)
        self.first_ids = np.array([[vocabulary.ids[self.letters[b] + vocabulary.word_end * e] for b in range(256)] for e in ends])
        self.tokens = {str(i): t for t, i in (vocabulary.ids | vocabulary.special).items()}
        self.names = np.array([str(i) for i in range(max(map(int, self.tokens)) + 1)], dtype=object)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.encoded: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[list[str]]:
        """For each text the decimal token ids of its chunks, ids joined by one space."""
        chunked = [self._chunks(t) for t in texts]
        if len(self.encoded) > CACHED_CHUNKS:
            self.encoded, self.decoded = {}, {}
        self._learn(set().union(*chunked).difference(self.encoded))
        return [list(map(self.encoded.__getitem__, chunks)) for chunks in chunked]

    def decode(self, chunks: list[str]) -> str:
        """The tokens of chunks of ids, joined by one space: the vocabulary file names no other decoder."""
        known = self.decoded
        for ids in set(chunks).difference(known):
            known[ids] = " ".join([self.tokens[i] for i in ids.split(" ")])
        return " ".join([known[c] for c in chunks])

    def _chunks(self, text: str) -> list[str]:
        if self.special and "<|" in text:
            parts = self.special.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else _CHUNK.findall(p))]
        return _CHUNK.findall(text) if _NOT_SPACE.search(text) else text.split()

    def _words(self, text: str) -> list[str]:
        """The lower-case words of a chunk."""
        text = text.lower()
        if text.isascii() or new_signs().characters.isdisjoint(text):
            return self.words.findall(text)
        text = text.translate(new_signs().lower)
        return [text[m.start() : m.end()] for m in self.words.finditer(text.translate(new_signs().plain))]

    def _learn(self, chunks: set[str]) -> None:
        """Encodes new chunks."""
        words: dict[str, str] = {}
        split = {}
        for chunk in chunks:
            if chunk in self.vocabulary.special:
                self.encoded[chunk] = str(self.vocabulary.special[chunk])
                continue
            # Lower-casing goes letter by letter: a final sigma is a sigma like any other.
            plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
            split[chunk] = self._words(plain)
            words.update(dict.fromkeys(split[chunk], ""))
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            by_width.setdefault(max(4, 1 << (len(data) - 1).bit_length()), []).append((word, data))
        for width, group in by_width.items():
            if width > 64:
                words |= {w: self._long(data) for w, data in group}
                continue
            lengths = np.array([len(d) for _, d in group])
            data = np.frombuffer(b"".join([d.ljust(width, b"\0") for _, d in group]), np.uint8).reshape(-1, width)
            last = np.arange(width) == (lengths - 1)[:, None]
            merged = merge_rows(self.first_ids[last.astype(np.int8), data], lengths, self.table)
            kept = merged >= 0
            names = self.names[merged[kept]].tolist()
            ends = np.cumsum(kept.sum(1)).tolist()
            for (word, _), low, high in zip(group, [0, *ends], ends):
                words[word] = " ".join(names[low:high])
        for chunk, parts in split.items():
            self.encoded[chunk] = words[parts[0]] if len(parts) == 1 else " ".join([words[p] for p in parts])

    def _long(self, word: bytes) -> str:
        symbols = [self.letters[b] for b in word]
        symbols[-1] += self.vocabulary.word_end
        return " ".join([str(self.vocabulary.ids[s]) for s in merge(symbols, self.vocabulary.ranks)])


def _codec(shared) -> Codec:
    """One codec for each vocabulary, kept between the tasks of a worker process."""
    return held(__name__, shared.value["key"], lambda: Codec(shared.value["vocabulary"]))


def _share(docs: DataFrame, path: str):
    """The vocabulary, whose size is that of one file, for all tasks."""
    key = hashlib.sha256(open(path, "rb").read()).hexdigest()
    return docs.sparkSession.sparkContext.broadcast({"key": key, "vocabulary": read_vocabulary(path)})


def encode(docs: DataFrame, path: str, name: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; none for null, empty and blank texts."""
    shared = _share(docs, path)

    def compute(texts: list[bytes]) -> list[list]:
        encoded = _codec(shared).encode([t.decode() for t in texts])
        # Arrays take a tenth of the room of lists of numbers.
        return [[np.fromstring(" ".join(chunks), np.int32, sep=" ") if chunks else [] for chunks in encoded]]

    return with_text_columns(docs, compute, [StructField(name, ArrayType(IntegerType()))], keep, group_bytes=IDS_GROUP_BYTES)


def round_trip(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 digests of the ids (decimal, one space between) and of the decoded text."""
    shared = _share(docs, path)
    fields = [
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()),
    ]

    def compute(texts: list[bytes]) -> list[list]:
        codec = _codec(shared)
        counts, id_digests, text_digests = [], [], []
        for low, high in groups(texts, GROUP_BYTES):
            for chunks in codec.encode([t.decode() for t in texts[low:high]]):
                ids = " ".join(chunks)
                counts.append(ids.count(" ") + 1 if ids else 0)
                id_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(chunks).encode()).hexdigest())
        return [counts, id_digests, text_digests]

    return with_text_columns(docs, compute, fields, keep)
