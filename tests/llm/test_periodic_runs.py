"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from webperf.llm.periodic_runs import PRIME, find_runs, inverse_transform, runs_of, transform


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            run = words[at : at + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > at and length >= max(24, 3 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_transform_multiplies_polynomials_exactly():
    a, b = np.zeros((1, 16), np.int64), np.zeros((1, 16), np.int64)
    a[0, :3], b[0, :2] = [PRIME - 1, 7, 2], [5, PRIME - 3]
    product = inverse_transform(transform(a) * transform(b) % PRIME)[0]
    assert product[:4].tolist() == [PRIME - 5, 38, PRIME - 11, PRIME - 6] and not product[4:].any()


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(11)
    for _ in range(400):
        kinds, words = rng.choice([1, 2, 3, 30]), []
        while len(words) < rng.choice([10, 60, 250]):
            stretch = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 50))]
            words += (stretch * 6)[: rng.randrange(1, 5 * len(stretch))] if rng.random() < 0.6 else stretch
        assert runs_of(words) == every_run(words)


def test_runs_are_cut_to_one_period(spark):
    texts = ["a b c " * 10 + "end", "  many\n different\twords ", None, "", "x " * 24, "x " * 23, "  " * 40]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in find_runs(docs).collect()}
    runs = {i: [tuple(x) for x in r["runs"]] for i, r in found.items()}
    assert runs == {0: [(0, 30, 3)], 1: [], 2: [], 3: [], 4: [(0, 24, 1)], 5: [], 6: [(0, 40, 1)]}
    assert [found[i]["collapsed"] for i in range(5)] == ["a b c end", "many different words", "", "", "x"]
    assert find_runs(docs.where("false")).count() == 0
