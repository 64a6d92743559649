"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with the tables as
``<name>.parquet`` and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webperf.llm import decontamination, licenses, neighbours, packing, quality, repeated_lines, repeated_passages, similar_texts, subwords, toxicity

FOLDS = 5
SAMPLE_PER_CLASS = 3000
SAMPLE_BYTES = 32_000_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file for encoding, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranks_path() -> str:
    """The vocabulary file for packing, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """A quality model fitted on labels outside fold 0."""
    labels = read(spark, root, "labels").where(quality.fold("doc_id", FOLDS) != 0)
    return quality.train(quality.labelled_texts(docs, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_BYTES))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text, judged by compression."""
    docs = read(spark, root, "documents")
    scored = quality.score(docs, quality_model(spark, docs, root), keep=["doc_id"])
    return scored.select(
        "doc_id", (quality.fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items, and how many of their words."""
    found = decontamination.find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document and returns counts and digests to compare corpora by."""
    return subwords.round_trip(read(spark, root, "documents"), tokenizer_path(), keep=["doc_id"])


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.find_licences(read(spark, root, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, judged clause by clause."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(quality.fold("doc_id", FOLDS) != 0)
    model = toxicity.train(quality.labelled_texts(docs, labels, "toxic", SAMPLE_PER_CLASS // 2, SAMPLE_BYTES))
    scored = toxicity.score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (quality.fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similar_texts.similar_texts(read(spark, root, "documents"))


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many and which lines of each document repeat an earlier line of the corpus."""
    docs = read(spark, root, "documents")
    gone = repeated_lines.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return counted.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))


def passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    return repeated_passages.without_repeats(read(spark, root, "documents")).drop("kept")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(read(spark, root, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
