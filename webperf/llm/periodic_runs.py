"""Finding stretches of text that repeat with a period, and cutting them down to one period.

A run is a stretch of words in which words ``period`` apart are the same,
which no neighbouring word extends, and which holds its smallest period at
least three times. Runs are sought at dyadic scales: the text is cut into
blocks of 8, 16, 32, ... words, and a block of ``size`` words inside a run of a
period between ``size`` and twice that stands there again one period later.
Where it stands again in the window after it is read off a convolution: the
sum of squared differences between block and window, which is zero there.
The sums are computed exactly by a number-theoretic transform, for all blocks
of a scale at once. The distances found are extended word by word to whole runs.

Only blocks can recur whose every word recurs within that distance, so the
transforms leave ordinary prose out. A text is handled in one task, in memory
proportional to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from webperf.llm.batches import with_text_columns

SMALLEST = 8
MIN_WORDS = 24
# A prime with roots of unity of every order up to 2 ** 23, and a generator of its group.
PRIME, GENERATOR = 998244353, 3
TRANSFORM_VALUES = 1 << 19

RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])


def find_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs``, ordered by start and period, and ``collapsed``.

    Words lie between ASCII white space and are numbered from 0.
    ``collapsed`` holds the words that lie in no run after its first period,
    joined by one space. Texts without runs keep all words; null and empty
    texts have no runs and collapse to an empty text. Columns of the same
    names are replaced, ``keep`` names those to return (all by default).
    """
    return with_text_columns(docs, _columns, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], keep)


def _columns(texts: list[bytes]) -> list[list]:
    found, collapsed = [], []
    for text in texts:
        words = text.split()
        runs = runs_of(words)
        found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words).decode())
    return [found, collapsed]


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), ordered by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    last = dict(zip(words, range(n)))
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    size = SMALLEST
    recurs = _next_distance(ids)[: n // size * size].reshape(-1, size).max(1)
    runs: list[tuple[int, int, int]] = []
    # reach[i]: where the run that covers word i and lasts longest ends. Built with the first run.
    reach = None
    while 3 * size <= max(n, MIN_WORDS):
        blocks = np.flatnonzero(recurs < 2 * size)
        if len(blocks) and reach is not None:
            blocks = blocks[reach[blocks * size] < np.minimum(n, blocks * size + 3 * size - 1)]
        if len(blocks):
            if reach is None:
                reach = np.zeros(n, np.int64)
            _extend(ids, size, *_recurrences(ids, blocks * size, size), reach, runs)
        size *= 2
        recurs = recurs[: len(recurs) // 2 * 2].reshape(-1, 2).max(1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _next_distance(ids: np.ndarray) -> np.ndarray:
    """How many words later each word stands again; a number beyond the text where it does not."""
    order = np.argsort(ids, kind="stable")
    gap = np.diff(order)
    gap[np.diff(ids[order]) != 0] = 2 * len(ids)
    out = np.full(len(ids), 2 * len(ids))
    out[order[:-1]] = gap
    return out


def _recurrences(ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks and the places where they stand again, smallest distance first.

    Distances run from ``size`` to below twice that, from 1 at the smallest scale.
    """
    first = 1 if size == SMALLEST else size
    window = 2 * size - first + size - 1
    width = 1 << (window - 1).bit_length()
    padded = np.concatenate([ids, np.full(3 * size, len(ids))])
    starts, distances = [], []
    step = max(1, TRANSFORM_VALUES // width)
    for low in range(0, len(at), step):
        part = at[low : low + step]
        block = padded[part[:, None] + np.arange(size)]
        near = np.zeros((len(part), width), np.int64)
        near[:, :window] = padded[part[:, None] + first + np.arange(window)]
        mirrored = np.zeros_like(near)
        mirrored[:, -np.arange(size) % width] = block
        product = transform(mirrored) * transform(near) % PRIME
        squares = np.cumsum(near * near % PRIME, axis=1)
        squares[:, size:] -= squares[:, :-size].copy()
        places = 2 * size - first
        sums = (block * block % PRIME).sum(1)[:, None] + squares[:, size - 1 : size - 1 + places]
        row, shift = np.nonzero((sums - 2 * inverse_transform(product)[:, :places]) % PRIME == 0)
        starts.append(part[row])
        distances.append(shift + first)
    start, distance = np.concatenate(starts), np.concatenate(distances)
    inside = start + distance + size <= len(ids)
    start, distance = start[inside], distance[inside]
    order = np.lexsort((start, distance))
    return start[order], distance[order]


def _extend(ids: np.ndarray, size: int, starts: np.ndarray, distances: np.ndarray, reach: np.ndarray, runs: list) -> None:
    """Extends block and recurrence to both sides and notes what is long enough.

    Smaller periods come first. A place that a known run covers has that
    run's period, of which the distance is a multiple, and is left out.
    """
    for at, period in zip(starts.tolist(), distances.tolist()):
        if reach[at] >= at + period + size:
            continue
        right = _agree(ids[at:], ids[at + period :])
        left = _agree(ids[:at][::-1], ids[: at + period][::-1])
        start, length = at - left, left + right + period
        if length >= max(MIN_WORDS, 3 * period):
            runs.append((start, length, period))
            covered = reach[start : start + length]
            np.maximum(covered, start + length, out=covered)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are the same."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        end = min(n, at + step)
        differ = a[at:end] != b[at:end]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = end, 2 * step
    return n


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def _halves(size: int) -> Iterator[int]:
    while size > 1:
        size //= 2
        yield size


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    out = rows % PRIME
    for half in _halves(rows.shape[1]):
        pair = out.reshape(len(rows), -1, 2, half)
        low, high = pair[:, :, 0], pair[:, :, 1]
        difference = (low - high) % PRIME * _roots(half, False) % PRIME
        pair[:, :, 0] = (low + high) % PRIME
        pair[:, :, 1] = difference
    return out


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`transform`."""
    out = rows.copy()
    for half in reversed(list(_halves(rows.shape[1]))):
        pair = out.reshape(len(rows), -1, 2, half)
        low, high = pair[:, :, 0].copy(), pair[:, :, 1] * _roots(half, True) % PRIME
        pair[:, :, 0] = (low + high) % PRIME
        pair[:, :, 1] = (low - high) % PRIME
    return out * pow(rows.shape[1], -1, PRIME) % PRIME
