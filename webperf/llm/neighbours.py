"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits the vectors into cells. A
query walks it best bin first: a priority queue hands out the open branch
with the nearest centre until enough cells are visited, a number found by
widening the search on sample queries until their recall, measured against
brute force, reaches the target. Every row is put in a cell and compared with
the queries that visit it, in blocks of bounded size, so that a cell with a
third of all rows is many tasks. A query also knows its ``k``-th best score in
the sample's part of its cells, and blocks return nothing below it.

The largest inner product becomes the smallest distance when each vector is
scaled by the largest norm and one coordinate fills its length up to 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webperf.session import ensure_checkpoint_dir

SAMPLE = 20_000
BLOCK = 4096
BRANCHES = 8


class Tree(NamedTuple):
    """``children[n]`` are the nodes below node ``n`` (none for a cell), ``centres[n]`` its centre; node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]]
    norm: float
    visits: int
    sample: np.ndarray
    sample_cells: np.ndarray


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there, all finite and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, seed: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every query row: (query_id, rank from 1, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``. Nearest first, equal scores by
    smaller id; ``score`` is the inner product in double precision. Vectors
    null, zero, holding nulls or non-finite values, or of another length than
    most take no part; fewer rows come back where there are fewer candidates.
    """
    rows = vectors.where(usable()).select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("squares")
    )
    common = lengths.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    tree = fit(np.array(sample["embedding"].tolist(), dtype=np.float64), common["rows"], float(common["squares"]) ** 0.5, k, recall, seed)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each row once in its own cell and, as a query, once in each cell it visits."""
        for frame in frames:
            points = np.array(frame["embedding"].tolist(), dtype=np.float64)
            yield frame[["vec_id", "embedding"]].assign(cell=cells(shared.value, points), query=False, least=0.0)
            asked = frame[frame["is_query"]]
            visited = [visit(shared.value, q, shared.value.visits) for q in points[frame["is_query"].to_numpy(dtype=bool)]]
            least = floors(shared.value, points[frame["is_query"].to_numpy(dtype=bool)], visited, k)
            yield asked[["vec_id", "embedding"]].assign(cell=visited, query=True, least=least).explode("cell").astype({"cell": "int32"})

    placed = rows.mapInPandas(place, f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, cell int, query boolean, least double")
    ensure_checkpoint_dir(vectors.sparkSession)
    placed = placed.checkpoint()
    # Rows and queries of a cell, cut into blocks: every block of rows meets every block of queries.
    sizes = placed.groupBy("cell").agg(F.count_if(~F.col("query")).alias("rows"), F.count_if("query").alias("queries"))
    blocks = {r["cell"]: (-(-r["rows"] // BLOCK), -(-r["queries"] // BLOCK)) for r in sizes.collect()}
    of = F.create_map(*[F.lit(x) for cell, (a, b) in blocks.items() for x in (cell, a << 32 | max(b, 1))])
    row_blocks, query_blocks = F.shiftright(of[F.col("cell")], 32), of[F.col("cell")].bitwiseAND(0xFFFFFFFF)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.greatest(n, F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(1)) - 1))
    members = placed.where(~F.col("query")).withColumn("a", own(row_blocks)).withColumn("b", every(query_blocks))
    asked = placed.where("query").withColumn("b", own(query_blocks)).withColumn("a", every(row_blocks))
    keys = ["cell", "a", "b"]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _compare(left, right, k)

    found = members.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def fit(sample: np.ndarray, rows: int, norm: float, k: int, recall: float, seed: int) -> Tree:
    """A tree whose cells hold about ``4 * sqrt(rows)`` rows, with a calibrated number of visits.

    So the work of choosing cells and that of comparing rows grow alike.
    """
    rng = np.random.default_rng(seed)
    points = _lifted(sample, norm)
    smallest = max(16, int(4 * rows**0.5 * len(points) / rows))
    centres, children = [points.mean(0)], [[]]
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, members = waiting.pop()
        if len(members) <= smallest:
            continue
        labels, found = _k_means(points[members], BRANCHES, rng)
        if len(found) < 2:
            continue
        for i, centre in enumerate(found):
            children[node].append(len(centres))
            waiting.append((len(centres), members[labels == i]))
            centres.append(centre)
            children.append([])
    tree = Tree(np.array(centres), children, norm, 1, sample, np.zeros(len(sample), np.int32))
    cell = cells(tree, sample)
    tree = tree._replace(sample_cells=cell)
    asked = sample[rng.choice(len(sample), min(200, len(sample)), replace=False)]
    leaves = sum(not c for c in children)
    best = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, : k + 1]
    routes = [visit(tree, q, leaves) for q in asked]
    visits = 1
    while visits < leaves and np.mean([np.isin(cell[b], r[:visits]).mean() for b, r in zip(best, routes)]) < recall:
        visits += max(1, visits // 8)
    return tree._replace(visits=visits)


def cells(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The cell of each vector: from the root always on to the nearest centre."""
    points = _lifted(vectors, tree.norm)
    at = np.zeros(len(points), dtype=np.int32)
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, members = waiting.pop()
        below = tree.children[node]
        if not below or not len(members):
            at[members] = node
            continue
        nearest = _squares(points[members], tree.centres[below]).argmin(1)
        waiting += [(child, members[nearest == i]) for i, child in enumerate(below)]
    return at


def visit(tree: Tree, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` cells of a best-bin-first walk."""
    point = np.append(query / np.linalg.norm(query), 0.0)
    queue, found = [(0.0, 0)], []
    while queue and len(found) < visits:
        node = heapq.heappop(queue)[1]
        below = tree.children[node]
        if below:
            for distance, child in zip(_squares(point[None], tree.centres[below])[0].tolist(), below):
                heapq.heappush(queue, (distance, child))
        else:
            found.append(node)
    return found


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    scaled = vectors / norm
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))])


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, without the part that is the same for every centre."""
    return (centres**2).sum(1) - 2 * points @ centres.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(points[rng.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(rounds):
        labels = _squares(points, centres).argmin(1)
        used = np.unique(labels)
        centres = np.array([points[labels == i].mean(0) for i in used])
    labels = _squares(points, centres).argmin(1)
    used = np.unique(labels)
    return np.searchsorted(used, labels), centres[used]


def floors(tree: Tree, queries: np.ndarray, visited: list[list[int]], k: int) -> np.ndarray:
    """A score that ``k`` other rows in the visited cells reach for sure: those of the sample do.

    One row of the sample may be the query itself, so the next best counts.
    """
    if len(tree.sample) <= k or not len(queries):
        return np.full(len(queries), -np.inf)
    parts = []
    for low in range(0, len(queries), 256):
        seen = np.zeros((len(queries[low : low + 256]), len(tree.centres)), dtype=bool)
        for i, found in enumerate(visited[low : low + 256]):
            seen[i, found] = True
        products = np.where(seen[:, tree.sample_cells], queries[low : low + 256] @ tree.sample.T, -np.inf)
        parts.append(np.partition(products, -k - 1, axis=1)[:, -k - 1])
    best = np.concatenate(parts)
    return np.where(np.isfinite(best), best - 1e-9 * (1 + np.abs(best)), -np.inf)


def _compare(members: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest members of each query of one pair of blocks, as far as they can be among its nearest of all."""
    out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if len(members) and len(asked):
        ids, query_ids = members["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        points = np.array(members["embedding"].tolist(), dtype=np.float64)
        queries = np.array(asked["embedding"].tolist(), dtype=np.float64)
        least = asked["least"].to_numpy()
        for low in range(0, len(queries), 64):
            q, m = np.nonzero(queries[low : low + 64] @ points.T >= least[low : low + 64, None])
            q += low
            other = query_ids[q] != ids[m]
            q, m = q[other], m[other]
            # Equal vectors must get equal scores, which a matrix product does not promise.
            score = (points[m] * queries[q]).sum(1)
            order = np.lexsort((ids[m], -score, q))
            q, m, score = q[order], m[order], score[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pd.DataFrame({"query_id": query_ids[q[best]], "vec_id": ids[m[best]], "score": score[best]}))
    return pd.concat(out)
