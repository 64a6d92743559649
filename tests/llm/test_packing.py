"""Packed sequences hold every token once, without padding, beside their lexical neighbours."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from webperf.llm.packing import pack

LENGTH, SHARD = 64, 3000


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def packed(spark, folder):
    # Made-up texts: two topics with words of their own, odd rows, a long text and many copies of one.
    rng = random.Random(4)
    topics = ["river boat harbour sail anchor tide".split(), "piano violin tune chord melody rhythm".split()]
    texts = [" ".join(rng.choices(topics[i % 2], k=12)) for i in range(200)]
    texts += [None, "", " \n ", "<|endoftext|> é​漢字 🙂", "word " * 3000, *["the same text again"] * 300]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    return texts, pack(docs, f"{folder}/byte_bpe_50k.tiktoken", length=LENGTH, shard_tokens=SHARD).collect()


def test_each_token_lies_in_one_piece(packed, folder):
    texts, pieces = packed
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(found[p["doc_id"]])
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        assert len(p["ids"]) == 4 * p["length"]
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_are_gapless_and_need_no_padding(packed):
    filled = defaultdict(int)
    for p in sorted(packed[1], key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert all(n <= LENGTH and n & (n - 1) == 0 for n in filled.values())


def test_neighbours_share_a_topic(packed):
    sequences = defaultdict(set)
    for p in packed[1]:
        if p["doc_id"] < 200:
            sequences[p["sequence_id"]].add(p["doc_id"] % 2)
    assert len(sequences) > 20 and sum(len(t) > 1 for t in sequences.values()) <= 4


def test_no_documents_give_no_pieces(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, f"{folder}/byte_bpe_50k.tiktoken").count() == 0
