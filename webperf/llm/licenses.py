"""Finding licence notices in whole texts with a positional index of rare words.

Each notice template is a run of words with a key phrase that must stand in
it. How many documents hold each template word is counted over the corpus;
the rarest words of a template are its anchors. A text is looked up by the
anchors it holds: anchor and template position together say where the notice
would begin, places named by enough anchors are candidates, and a candidate
counts when the key phrase stands exactly where the template has it.

Everything runs as column expressions on the row of the text: no shuffle but
the word count of the templates, and no Python.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything between words: ASCII characters that are no letters or digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ANCHORS = 3

# Phrases that mark a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    """A notice: its label, its words, and the phrase among them that must be there."""

    label: str
    text: str
    key: str


# Opening or telling sentences of common licences, as their publishers word them.
TEMPLATES = [
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by", "licensed under cc by nc 4 0", "cc by"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
]


def words_of(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(text, upper, upper.lower()), _SEPARATORS), "")


def word_frequencies(docs: DataFrame, templates: list[Template] = TEMPLATES) -> dict[str, int]:
    """In how many texts each template word stands; at most as many rows as the templates have words."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    counted = docs.select(F.explode(F.array_intersect(words_of("text"), _literal(vocabulary))).alias("word"))
    found = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    return {w: found.get(w, 0) for w in vocabulary}


def find_licences(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """``docs`` with word count, phrase places, labels and score of each whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and
    last start of the places of ``PHRASES`` (null without any); ``base_labels``
    and ``labels``: distinct, sorted and comma-joined, empty without any;
    ``score``: the largest share of a notice's words found in place, 1 for a
    phrase alone, else 0. Null and empty texts have no words. Input columns with
    these names are replaced.
    """
    frequencies = word_frequencies(docs, templates)
    anchors = [sorted({*t.text.split()}, key=lambda w: (frequencies[w], w))[:ANCHORS] for t in templates]
    text = F.coalesce("text", F.lit(""))
    # Only texts with a rare word of some notice or phrase are taken apart.
    telling = {min(p.split(), key=lambda w: (frequencies.get(w, math.inf), w)) for p in PHRASES} | {w for a in anchors for w in a}
    lower = F.lower(text)
    may_hold = F.lit(False)
    for word in sorted(telling):
        may_hold = may_hold | lower.contains(word)
    words = F.when(may_hold, words_of("text")).otherwise(F.array().cast("array<string>"))
    out = docs.withColumn("n_words", F.size(F.array_remove(F.split(text, _SEPARATORS), "")).cast("long")).withColumn("_words", words)
    out = out.withColumn("_base", _phrase_places(F.col("_words")))
    out = out.withColumn("_notices", _notices(F.col("_words"), templates, anchors))
    places = F.transform("_base", lambda b: b["at"])
    base = F.array_sort(F.array_distinct(F.transform("_base", lambda b: b["label"])))
    every = F.array_sort(F.array_union(base, F.transform("_notices", lambda n: n["label"])))
    score = F.greatest(F.when(F.size("_base") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("_notices", lambda n: n["share"])), F.lit(0.0)))
    out = out.withColumns({
        "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min(places).cast("long"),
        "last_word": F.array_max(places).cast("long"),
        "base_labels": F.array_join(base, ","),
        "labels": F.array_join(every, ","),
        "score": score,
    })
    return out.drop("_words", "_base", "_notices")


def _literal(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _stands(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the phrase's words stand from ``start`` (from 0) on."""
    at = F.lit(True)
    for i, word in enumerate(phrase):
        at = at & (F.get(words, start + i) == word)
    return F.coalesce(at, F.lit(False))


def _phrase_places(words: Column) -> Column:
    """All places of ``PHRASES``: an array of (start, label)."""
    def place(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("struct<at:int,label:string>")
        for phrase, label in PHRASES.items():
            parts = phrase.split()
            found = F.when((word == parts[0]) & _stands(words, i, parts), F.struct(i.alias("at"), F.lit(label).alias("label"))).otherwise(found)
        return found

    return F.filter(F.transform(words, place), lambda p: p.isNotNull())


def _notices(words: Column, templates: list[Template], anchors: list[list[str]]) -> Column:
    """Template notices in the text: an array of (label, share of the template's words in place)."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, (template, rare) in enumerate(zip(templates, anchors)):
        for i, word in enumerate(template.text.split()):
            if word in rare:
                postings.setdefault(word, []).append((number, i))

    def named(word: Column, i: Column) -> Column:
        """(template, start) of each notice that would have this word here."""
        out = F.array().cast("array<struct<template:int,start:int>>")
        for anchor, entries in postings.items():
            starts = F.array(*[F.struct(F.lit(n).alias("template"), (i - at).alias("start")) for n, at in entries])
            out = F.when(word == anchor, starts).otherwise(out)
        return out

    rare_words = _literal(sorted(postings))
    hits = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare_words, w), F.struct(w.alias("word"), i.alias("i")))), lambda h: h.isNotNull())
    votes = F.flatten(F.transform(hits, lambda h: named(h["word"], h["i"])))

    def judged(vote: Column) -> Column:
        out = F.lit(None).cast("struct<label:string,share:double>")
        for number, (template, rare) in enumerate(zip(templates, anchors)):
            parts, key = template.text.split(), template.key.split()
            key_at = next(i for i in range(len(parts)) if parts[i : i + len(key)] == key)
            start = vote["start"]
            in_place = [F.coalesce((F.when(start + i >= 0, F.get(words, start + i)) == w).cast("int"), F.lit(0)) for i, w in enumerate(parts)]
            anchored = [in_place[i] for i, w in enumerate(parts) if w in rare]
            share = sum(in_place[1:], in_place[0]) / F.lit(float(len(parts)))
            enough = (sum(anchored[1:], anchored[0]) >= min(2, len(anchored))) & _stands(words, start + key_at, key)
            out = F.when((vote["template"] == number) & enough, F.struct(F.lit(template.label).alias("label"), share.alias("share"))).otherwise(out)
        return out

    return F.filter(F.transform(F.array_distinct(votes), judged), lambda n: n.isNotNull())
