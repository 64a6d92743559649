"""Removing every passage of 200 bytes or more that also stands somewhere else.

Each window of 200 bytes has an anchor: of the runs of 96 bytes in it, the one
with the smallest fingerprint. Equal windows have equal anchors, so only texts
around equal anchors need to be compared. An anchor whose whole surroundings
(all windows it is the anchor of) recur is settled by their fingerprint; the
surroundings of the others are put side by side, and the suffixes that begin
their windows are sorted by the polynomial hash of their first 200 bytes, so
that equal ones are neighbours. Neighbours are compared byte by byte before
they count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from webperf.llm.batches import groups, texts, with_text_columns
from webperf.llm.words import mix, prefix_hashes, span_hashes

LENGTH = 200
GRAM = 96
_PLACES = LENGTH - GRAM + 1


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    Texts are UTF-8 bytes. A byte goes when a string of 200 bytes that covers
    it also starts anywhere else, in the same text or another; overlapping
    starts count, and strings are judged on the texts as they came in. Null
    texts are empty; shorter texts than 200 bytes stay whole. ``kept`` holds
    the remaining bytes, which may cut a letter in two.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    packed = with_text_columns(
        keyed, lambda texts: [[zstandard.compress(t, 3) for t in texts]], [StructField("packed", BinaryType())], keep=["key", "doc_id"]
    )
    places = keyed.select("key", "text").mapInArrow(_anchors, "gram long, around long, key long, place long")
    same, alike = Window.partitionBy("gram", "around"), Window.partitionBy("gram")
    places = places.select(
        "*", F.count("*").over(same).alias("same"), F.count("*").over(alike).alias("alike"), F.row_number().over(same.orderBy("key", "place")).alias("number")
    ).where("alike > 1")
    # Of surroundings that recur one copy is enough for the others to be compared with.
    asked = (F.col("alike") > F.col("same")) & (F.col("number") == 1)
    places = places.where((F.col("same") > 1) | asked).select(
        "key", F.struct("place", (F.col("same") > 1).alias("sure"), F.when(asked, F.col("gram")).alias("gram")).alias("at")
    )
    by_text = places.groupBy("key").agg(F.collect_list("at").alias("at"))
    around = packed.join(by_text, "key").select("key", "packed", F.filter("at", lambda a: a["gram"].isNotNull()).alias("at")).where(F.size("at") > 0)
    around = around.mapInArrow(_surroundings, "gram long, key long, start long, bytes binary")
    found = around.repartition("gram").sortWithinPartitions("gram").mapInArrow(_compare, "key long, start long, end long")
    sure = by_text.select("key", F.explode("at").alias("at")).where("at.sure").select("key", *_span(F.col("at.place")))
    spans = found.unionByName(sure).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return packed.join(spans, "key", "left").select(F.col("doc_id").cast("long"), "packed", "spans").mapInArrow(_cut, fields)


def _span(place) -> list:
    """First byte and end of the windows of a place, which packs first window, further windows and anchor."""
    start = F.shiftright(place, 16)
    return [start.alias("start"), (start + F.shiftright(place, 8).bitwiseAND(255) + LENGTH).alias("end")]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor its fingerprint, that of its surroundings, its text, and its place."""
    for batch in batches:
        items = texts(batch.column("text"))
        keys = batch.column("key").to_numpy()
        for low, high in groups(items, 500_000):
            data = np.frombuffer(b"".join(items[low:high]), np.uint8)
            ends = np.cumsum([len(t) for t in items[low:high]])
            if len(data) < LENGTH:
                continue
            prefix = prefix_hashes(data)
            at = np.arange(len(data) - GRAM + 1)
            grams = mix(span_hashes(prefix, at, at + GRAM))
            anchor = _smallest(grams)
            window = np.arange(len(anchor))
            text = np.searchsorted(ends, window, side="right")
            inside = window + LENGTH <= ends[text]
            window, anchor, text = window[inside], anchor[inside], text[inside]
            if not len(window):
                continue
            new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
            last = np.concatenate([new[1:], [len(window)]]) - 1
            first, more, anchor, text = window[new], window[last] - window[new], anchor[new], text[new]
            around = mix(span_hashes(prefix, first, first + more + LENGTH) + (anchor - first).astype(np.uint64))
            start = first - np.concatenate([[0], ends])[text]
            place = (start << 16) | (more << 8) | (anchor - first)
            columns = [grams[anchor].view(np.int64), around.view(np.int64), keys[low:high][text], place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "around", "key", "place"])


def _smallest(grams: np.ndarray) -> np.ndarray:
    """For each window of ``_PLACES`` runs the index of the smallest, the first among equals.

    Minima from the left and from the right edge of blocks as long as a window
    meet inside every window.
    """
    n, size = len(grams), _PLACES
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = grams
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[: n - size + 1], forward[size - 1 : n])
    # The first place at or after each window's start with that value.
    out = np.full(len(least), -1)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    window, open_ = starts, np.arange(len(starts))
    found = np.full(len(starts), -1)
    for step in range(size):
        hit = grams[window[open_] + step] == least[window[open_]]
        found[open_[hit]] = window[open_[hit]] + step
        open_ = open_[~hit]
        if not len(open_):
            break
    out = np.repeat(found, np.diff(np.concatenate([starts, [len(least)]])))
    # Where equal runs follow one another a later window can begin after the first of them.
    late = np.flatnonzero(out < np.arange(len(least)))
    for i in late.tolist():
        out[i] = i + int(grams[i : i + size].argmin())
    return out


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchors that have to be compared."""
    for part in (b.slice(low, 1000) for b in batches for low in range(0, b.num_rows, 1000)):
        grams, keys, starts, around = [], [], [], []
        for key, packed, at in zip(*[c.to_pylist() for c in part.columns]):
            text = zstandard.decompress(packed)
            for a in at:
                start = a["place"] >> 16
                grams.append(a["gram"]), keys.append(key), starts.append(start)
                around.append(text[start : start + (a["place"] >> 8 & 255) + LENGTH])
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(around, pa.binary())], ["gram", "key", "start", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur in the surroundings of more than one place; equal anchors come together."""
    names = ["key", "start", "end"]
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        gram = table.column("gram").to_numpy()
        whole = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0
        if whole:
            yield pa.RecordBatch.from_arrays(_equal_windows(table.slice(0, whole)), names)
        waiting = table.slice(whole)
    if waiting is not None and waiting.num_rows:
        yield pa.RecordBatch.from_arrays(_equal_windows(waiting), names)


def _equal_windows(table: pa.Table) -> list[pa.Array]:
    around = table.column("bytes").to_pylist()
    data = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.array([len(a) for a in around])
    begin = np.cumsum(sizes) - sizes
    windows = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(around)), windows)
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + begin[row]
    hashes = span_hashes(prefix_hashes(data), at, at + LENGTH)
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    left, right = at[order[equal]], at[order[equal + 1]]
    true = np.ones(len(equal), dtype=bool)
    for low in range(0, len(equal), 5_000):
        part = slice(low, low + 5_000)
        reach = np.arange(LENGTH)
        true[part] = (data[left[part, None] + reach] == data[right[part, None] + reach]).all(1)
    hit = np.zeros(len(at), dtype=bool)
    hit[order[equal[true]]] = hit[order[equal[true] + 1]] = True
    hit_at = np.flatnonzero(hit)
    if not len(hit_at):
        return [pa.array([], pa.int64())] * 3
    new = np.concatenate([[True], (np.diff(hit_at) != 1) | (np.diff(row[hit_at]) != 0)])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(hit_at) - 1]])
    first, last = hit_at[new], hit_at[last]
    starts = table.column("start").to_numpy()[row[first]] + at[first] - begin[row[first]]
    return [pa.array(table.column("key").to_numpy()[row[first]]), pa.array(starts), pa.array(starts + last - first + LENGTH)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            rows = [_kept(*row) for row in zip(*[c.to_pylist() for c in batch.slice(low, 1000).columns])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _kept(doc_id: int, packed: bytes, spans: list[dict] | None) -> tuple:
    text = zstandard.decompress(packed)
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    borders = [0, *[b for span in merged for b in span], len(text)]
    kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
    return doc_id, len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept
