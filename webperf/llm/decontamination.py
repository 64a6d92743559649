"""Finding and removing benchmark passages in training text.

Every run of ten consecutive words of a benchmark item is a window; an item
with fewer words is one window. The fingerprints of all windows form a hash
set that each task holds while it scans its texts once; a hit is confirmed on
the words themselves. The set is built from slices of the benchmark of a
bounded size: a larger benchmark only makes more slices. They are built and
applied one at a time, and the hits are written in between, so neither the
driver nor a task holds more than one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from webperf.llm.batches import groups, with_text_columns
from webperf.llm.words import WORD_BYTES, window_hashes, word_hashes
from webperf.session import ensure_checkpoint_dir

WINDOW = 10
SLICE_BYTES = 32_000_000
_BITS = 20
_WORD = re.compile(rb"[^ ]+")


class Windows(NamedTuple):
    """One slice of the benchmark: for each window length its sorted fingerprints, and the items of each window."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, list[str]]


def benchmark_slices(benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> Iterator[Windows]:
    """The windows of all items, in slices of about ``slice_bytes`` of text each. Null texts have none."""
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // slice_bytes + 1
    part = F.pmod(F.xxhash64("text"), F.lit(n))
    for i in range(n):
        yield windows([tuple(r) for r in rows.where(part == i).collect()])


def windows(items: list[tuple[str | None, str]], size: int = WINDOW) -> Windows:
    """All windows of the given (item, text) rows."""
    found: dict[bytes, set] = defaultdict(set)
    for item, text in items:
        words = text.encode().translate(WORD_BYTES).split()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found[b" ".join(words[i : i + size])].add(item)
    by_length = defaultdict(list)
    for window in found:
        by_length[window.count(b" ") + 1].append(window)
    hashes = {n: np.sort(window_hashes(word_hashes(ws).hashes, n)[::n]) for n, ws in by_length.items()}
    return Windows(hashes, {w: sorted(i for i in s if i is not None) for w, s in found.items()})


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words inside benchmark windows) and ``hit_items``.

    Whole texts are scanned. Null and empty texts have no words; an empty
    benchmark hits nothing; items with the same text are all named.
    """
    out = docs if keep is None else docs.select(*keep, "text")
    fields = [
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(IntegerType())),
        StructField("hit_items", ArrayType(StringType())),
    ]
    shared = None
    for part in benchmark_slices(benchmark, slice_bytes):
        if shared:
            ensure_checkpoint_dir(docs.sparkSession)
            out = out.checkpoint().withColumnsRenamed({"hit_words": "_earlier_words", "hit_items": "_earlier_items"})
            shared.destroy()
        before, shared = shared, docs.sparkSession.sparkContext.broadcast(part)
        del part
        out = with_text_columns(out, lambda texts, s=shared: _scan(texts, s.value), fields)
        if before:
            for now, earlier in (("hit_words", "_earlier_words"), ("hit_items", "_earlier_items")):
                out = out.withColumn(now, F.array_sort(F.array_distinct(F.concat(now, earlier)))).drop(earlier)
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    The words of a hit and what stands between them are cut out of the text.
    A document of which more than ``max_share`` of the words are hit is
    removed whole. Other documents, null texts included, stay as they are.
    """
    # The caller's columns travel under numbers, so that none of their names can clash.
    numbers = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    numbered = docs.select(*[F.col(f"`{c}`").alias(numbers.get(c, c)) for c in docs.columns])
    found = find_passages(numbered, benchmark, slice_bytes=slice_bytes).where(F.size("hit_words") <= F.col("n_words") * max_share)
    cut = with_text_columns(found, _cut, [StructField("cut_text", StringType())], using=["hit_words"])
    return cut.select(*[F.coalesce("cut_text", "text").alias("text") if c == "text" else F.col(numbers[c]).alias(c) for c in docs.columns])


def _cut(texts: list[bytes], hit_words: list[list[int]]) -> list[list]:
    """The texts without the runs of hit words; None where nothing is hit."""
    out = []
    for text, hit in zip(texts, hit_words):
        if not hit:
            out.append(None)
            continue
        spans = [m.span() for m in _WORD.finditer(text.translate(WORD_BYTES))]
        kept, at = [], 0
        for k, i in enumerate(hit):
            if k == 0 or hit[k - 1] != i - 1:
                kept.append(text[at : spans[i][0]])
            at = spans[i][1]
        out.append(b"".join([*kept, text[at:]]).decode())
    return [out]


def _scan(texts: list[bytes], known: Windows) -> list[list]:
    counts, words_hit, items_hit = [], [], []
    filters = {n: _bitmap(h) for n, h in known.hashes.items()}
    for low, high in groups(texts, 2_000_000):
        words = word_hashes(texts[low:high])
        first = words.first
        counts += np.diff(first).tolist()
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, hashes in known.hashes.items():
            seen = window_hashes(words.hashes, n)
            at = np.flatnonzero(filters[n][(seen & np.uint64((1 << _BITS) - 1)).astype(np.int64)])
            at = at[np.isin(seen[at], hashes)]
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + n <= first[text + 1]
            for i, t in zip(at[inside].tolist(), text[inside].tolist()):
                hits[t].append((i - int(first[t]), n))
        for t in range(high - low):
            covered, items = set(), set()
            if t in hits:
                own = texts[low + t].translate(WORD_BYTES).split()
                for i, n in hits[t]:
                    window = b" ".join(own[i : i + n])
                    if window in known.items:
                        covered.update(range(i, i + n))
                        items.update(known.items[window])
            words_hit.append(sorted(covered))
            items_hit.append(sorted(items))
    return [counts, words_hit, items_hit]


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Which low bits occur: sorts out almost every window before the exact look-up."""
    out = np.zeros(1 << _BITS, dtype=bool)
    out[(hashes & np.uint64((1 << _BITS) - 1)).astype(np.int64)] = True
    return out
