"""Quality scores from compression with dictionaries of good and poor text.

Text compresses better with a dictionary of its own kind. Each text is cut
into blocks, every block is compressed with a dictionary of good and with one
of poor labelled text, and the difference of the two sizes, divided by the
block's length, says which kind it is closer to. This is done for the text
and for its outline (each run of letters, capitals or digits as one sign), in
which junk marks, shouting and tables show whatever the words. A logistic
curve fitted on labelled rows turns the differences into a probability.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from webperf.llm.batches import with_text_columns

BLOCK = 1024
BLOCKS_PER_TEXT = 8
GROUP_BYTES = 1_000_000
_OUTLINE = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))
_RUN = re.compile(rb"a+|A+|0+")


class QualityModel(NamedTuple):
    """Dictionaries (good, poor, good outlines, poor outlines) and the fitted curve."""

    dictionaries: tuple[bytes, bytes, bytes, bytes] | None
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int) -> list[tuple[str, int]]:
    """A fixed sample of whole labelled texts: up to ``per_class`` rows of either label.

    The sample is chosen by a hash of the id, so a run repeats it. Its ids
    are at most twice ``per_class`` rows, which bounds what is broadcast. No
    more texts of a label come to the driver once they reach ``max_bytes``.
    """
    rows = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [rows.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("size")).where(F.col("text") != "")
    before = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    counted = texts.join(sample, "doc_id").withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    found = counted.where(F.col("before") < max_bytes).select("doc_id", "text", "label").toPandas()
    found = found.sort_values(["doc_id", "text"])
    return list(zip(found["text"], found["label"].astype(int)))


def train(texts: list[tuple[str, int]], seed: int = 7) -> QualityModel:
    """Builds the dictionaries from half of the labelled texts and fits the curve on the other half."""
    order = np.random.default_rng(seed).permutation(len(texts))
    rows = [(texts[i][0].encode(), texts[i][1]) for i in order]
    flat = np.zeros(5)
    positive = sum(y for _, y in rows)
    prior = (positive + 1) / (len(rows) + 2)
    dictionary_rows, curve_rows = rows[::2], rows[1::2]
    if min(len({y for _, y in half}) for half in (dictionary_rows, curve_rows)) < 2:
        return QualityModel(None, flat, flat, flat, prior)
    parts = []
    for outlined, size in ((False, 32768), (True, 8192)):
        for wanted in (1, 0):
            chance = np.random.default_rng(seed)
            texts_blocks = [_blocks(text) for text, y in dictionary_rows if y == wanted]
            # A few blocks from anywhere in a text, so that no long text fills a dictionary alone.
            blocks = [own[i] for own in texts_blocks for i in chance.permutation(len(own))[:BLOCKS_PER_TEXT]]
            blocks = [blocks[i] for i in chance.permutation(len(blocks))]
            parts.append(b"".join(_outline(b) if outlined else b for b in blocks)[-size:])
    model = QualityModel(tuple(parts), flat, flat, flat, prior)
    scorer = _Scorer(model)
    x = np.array([scorer.features(text) for text, _ in curve_rows])
    y = np.array([y for _, y in curve_rows], dtype=float)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    return model._replace(centre=centre, spread=spread, weights=logistic(_design(x, centre, spread), y))


def score(docs: DataFrame, model: QualityModel, name: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is good.

    Null and blank texts get the share of good labels in the sample, as does
    every text where the labels hold one class only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    scorers: list[_Scorer] = []

    def compute(texts: list[bytes]) -> list[list]:
        # Each task has its own copy of the list; the compressors are made once.
        if not scorers:
            scorers.append(_Scorer(shared.value))
        return [[scorers[0].score(t) for t in texts]]

    return with_text_columns(docs, compute, [StructField(name, DoubleType())], keep, group_bytes=GROUP_BYTES)


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]


def _outline(block: bytes) -> bytes:
    return _RUN.sub(lambda m: m[0][:1], block.translate(_OUTLINE))


def _design(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), np.clip((x - centre) / spread, -6, 6)])


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for ridge logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


class _Scorer:
    """Compressors of one task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.compress = []
        for content in model.dictionaries or ():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=3)
            self.compress.append(
                zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False).compress
            )

    def features(self, text: bytes) -> list[float]:
        """Mean and largest size difference of text and outline blocks, and the size with the good dictionary."""
        good, poor, good_outline, poor_outline = self.compress
        differences, outline_differences, size = [], [], 0
        for block in _blocks(text):
            outline = _outline(block)
            n = len(good(block))
            size += n
            differences.append((n - len(poor(block))) / (len(block) + 20))
            outline_differences.append((len(good_outline(outline)) - len(poor_outline(outline))) / (len(outline) + 20))
        n = len(differences)
        return [
            sum(differences) / n, max(differences), sum(outline_differences) / n, max(outline_differences), size / len(text),
        ]

    def score(self, text: bytes) -> float:
        if not self.compress or not text.strip():
            return self.model.prior
        x = _design(np.array([self.features(text)]), self.model.centre, self.model.spread)
        return float(1 / (1 + np.exp(-np.clip(x @ self.model.weights, -30, 30)[0])))
