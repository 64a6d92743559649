"""Groups of texts that share most of their five-word runs, by a chosen-path join.

Two texts are linked when the Jaccard similarity of their sets of five
consecutive words is at least 0.8. Equal sets are one text from the start.
Each set is embedded as 64 min-wise sampled members. A run of the join walks a
path: every node samples one of the 64 places, and sets that hold the same
member there stay together. After a few steps each bucket is compared by brute
force, a large one in blocks, so a pair has the same chances in a group of any
size. Runs are repeated until a pair at the threshold has been together at
least once with the wanted recall.

The candidates found so are joined to components, and inside a component the
full sets decide. Every pair counts as a link of both its texts, but only the
links that connect something new are written out: n - 1 for a group of n texts.
Larger groups are cut into blocks, and every pair of blocks is its own piece of
work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from webperf.llm.batches import groups, with_text_columns
from webperf.llm.components import components
from webperf.llm.words import mix, window_hashes, word_hashes
from webperf.session import ensure_checkpoint_dir

RUN = 5
THRESHOLD = 0.8
RECALL = 0.9995
PLACES = 64
DEPTH = 4
BLOCK = 4096
# Sketches of pairs at the threshold agree in fewer places with a chance below one in a thousand.
SKETCH_THRESHOLD = 0.62

_factors = np.random.default_rng(11).integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def similar_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) for every row of ``docs``.

    ``class_id`` is the smallest doc_id of all texts connected by links,
    ``n_links`` the number of different texts of the class that this text is
    linked to, ``n_copies`` the number of rows with the same set.
    A text of one to four words is one run. Null texts and texts without words
    are alone. Rows that share a doc_id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fields = [StructField("set_key", BinaryType()), StructField("sketch", BinaryType()), StructField("buckets", ArrayType(LongType()))]
    sketched = with_text_columns(docs.select("doc_id", "text"), sketch, fields, keep=["doc_id"]).checkpoint()
    sets = sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n_copies"), F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets")
    ).checkpoint()
    candidates = components(_candidate_links(sets))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    packed = with_text_columns(docs.select(F.col("doc_id").alias("id"), "text"), _pack, [StructField("packed", BinaryType())], keep=["id"])
    texts = candidates.join(sizes, "component").join(packed, "id")
    links = _grouped_links(texts, "component", "packed", _text_links).checkpoint()
    classes = components(links.where("b is not null"))
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    known = sets.select("set_key", "id", "n_copies").join(classes, "id", "left").join(counts, "id", "left")
    return sketched.select("doc_id", "set_key").join(known, "set_key", "left").select(
        "doc_id",
        F.coalesce("component", "id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def runs_needed(depth: int = DEPTH, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """How many walks of ``depth`` steps bring a pair at the threshold together with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def sketch(texts: list[bytes]) -> list[list]:
    """For each text the key of its set, one byte for each sampled member, and the bucket of each run."""
    keys, sketches, buckets = [], [], []
    for low, high in groups(texts, 1_000_000):
        for shingles in _sets(texts[low:high]):
            if not len(shingles):
                keys.append(None), sketches.append(None), buckets.append(None)
                continue
            with np.errstate(over="ignore"):
                keys.append(np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))]).tobytes())
                members = np.array([(shingles * f).min() for f in _factors])
            sketches.append((mix(members) >> np.uint64(56)).astype(np.uint8).tobytes())
            buckets.append(_walk(members))
    return [keys, sketches, buckets]


def _walk(members: np.ndarray) -> list[int]:
    with np.errstate(over="ignore"):
        node = mix(np.arange(1, runs_needed() + 1, dtype=np.uint64))
        for _ in range(DEPTH):
            place = (node >> np.uint64(40)) % np.uint64(PLACES)
            node = mix(node * np.uint64(31) + members[place.astype(np.int64)])
    return node.astype(np.int64).tolist()


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct fingerprints of the five-word runs of each text."""
    words = word_hashes(texts)
    windows = window_hashes(words.hashes, RUN)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= RUN:
            yield np.unique(windows[start : end - RUN + 1])
        else:
            yield window_hashes(words.hashes[start:end], end - start)[:1] if end > start else np.zeros(0, np.uint64)


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links between texts whose sketches agree, from all buckets of all runs."""
    keyed = sets.select("id", F.explode("buckets").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    found = keyed.join(sizes, "bucket")
    return _grouped_links(found.join(sets.select("id", "sketch"), "id"), "bucket", "sketch", _sketch_links)


def _grouped_links(rows: DataFrame, key: str, value: str, link: Callable) -> DataFrame:
    """Applies ``link`` to the values of each group of rows with equal ``key``.

    Returns links (a, b, null) and, where ``link`` counts them, numbers of
    links (a, null, n). ``size`` is the number of rows of the group; one over
    ``BLOCK`` rows is cut into blocks and every pair of its blocks is a group
    of its own. ``link`` gets the values and the block of each; rows with the
    same id and value count once.
    """
    n = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), n).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda j: F.xxhash64(F.least(own, j), F.greatest(own, j)))
    keyed = rows.select("id", value, key, own.alias("_block"), F.explode(pairs).alias("_pair"))
    keyed = keyed.select(F.xxhash64(key, "_pair").alias("_group"), "id", value, "_block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, values, blocks = None, [], [], []
        for batch in batches:
            found = []
            for g, i, v, own_block in zip(*[c.to_pylist() for c in batch.columns]):
                if g != group:
                    _extend(found, link, ids, values, blocks)
                    group, ids, values, blocks = g, [], [], []
                elif i == ids[-1] and v == values[-1]:
                    continue
                ids.append(i)
                values.append(v)
                blocks.append(own_block)
            yield _links_batch(found)
        found = []
        _extend(found, link, ids, values, blocks)
        yield _links_batch(found)

    return keyed.repartition("_group").sortWithinPartitions("_group", "id", value).mapInArrow(run, "a long, b long, n long")


def _links_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])


def _extend(found: list[tuple], link: Callable, ids: list[int], values: list, blocks: list[int]) -> None:
    if len(ids) > 1:
        links, counts = link(values, blocks)
        found += [(ids[i], ids[j], None) for i, j in links]
        found += [(i, None, n) for i, n in zip(ids, counts) if n]


def forest(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected by similarity, leaving out all pairs that are connected already."""
    part = np.arange(n)
    links = []
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
        if not len(others):
            if (part == part[0]).all():
                break
            continue
        for j in others[similar(i, others)].tolist():
            if part[j] != part[i]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _sketch_links(sketches: list[bytes], blocks: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, PLACES)
    return forest(len(table), lambda i, others: (table[others] == table[i]).mean(1) >= SKETCH_THRESHOLD), []


def _pack(texts: list[bytes]) -> list[list]:
    """Compressed texts: they travel twice."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [[compress(t) for t in texts]]


def _text_links(packed: list[bytes], blocks: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect what is connected by similarity, and how many texts each is similar to.

    Texts of two blocks are only paired across them: each block is a group too.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    sets = [s for p in packed for s in _sets([unpack(p)])]
    sizes, block = np.array([len(s) for s in sets]), np.array(blocks)
    one = (block == block[0]).all()
    part, links, counts = np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    for i, shared in enumerate(_shared(sets)):
        near = (shared >= THRESHOLD * (sizes[i] + sizes - shared)) & (shared > 0) & (one | (block != block[i]))
        near[i] = False
        counts[i] = near.sum()
        for j in np.flatnonzero(near & (part != part[i])).tolist():
            if part[j] != part[i]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links, counts.tolist()


def _shared(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set how many members it shares with every set.

    Sets are told by where they differ from the members that most of them
    hold, so near copies cost what they differ in and not their length.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    members, held = np.unique(np.concatenate(sets), return_counts=True)
    usual = 2 * held > n
    often = np.flatnonzero(usual)
    # A member that one set alone differs in is shared with no other one.
    telling = np.where(usual, n - held, held) > 1
    apart, differing = np.zeros(n, np.int64), []
    for i, own in enumerate(sets):
        at = np.searchsorted(members, own)
        differs = np.concatenate([at[~usual[at]], np.setdiff1d(often, at, assume_unique=True)])
        apart[i] = len(differs)
        differing.append(differs[telling[differs]])
    owner = np.repeat(np.arange(n), [len(d) for d in differing])
    every = np.concatenate(differing)
    holders = owner[np.argsort(every, kind="stable")]
    ends = np.cumsum(np.bincount(every, minlength=len(members)))
    for i, own in enumerate(differing):
        spans = [holders[a:b] for a, b in zip(np.where(own > 0, ends[own - 1], 0).tolist(), ends[own].tolist())]
        both = np.bincount(np.concatenate(spans), minlength=n) if spans else np.zeros(n, np.int64)
        yield (sizes[i] + sizes - (apart[i] + apart - 2 * both)) // 2
