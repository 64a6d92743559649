"""Toxicity scores from a grammar of weighted finite-state transducers.

The first transducer reads the words of a clause and writes what each can be:
an insult, a threat, a target, a negation, a word of reporting, or anything
else. The others read and write those signs: a negation takes the force from
an insult or a threat that soon follows, reporting marks it as somebody else's
words, a target before an insult makes it an attack, and a threat counts only
where it has a target: "kill you", not "kill a process". Composed into one
machine they give each clause its count of attacks, threats, plain, denied and
reported insults; a word alone decides nothing. A logistic curve fitted on
labelled texts weighs the clauses.

Which words insult is learned too, as word beginnings that labelled toxic
texts share and clean ones lack, so inflected forms and all languages of the
corpus are covered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from webperf.llm.batches import with_text_columns
from webperf.llm.quality import logistic
from webperf.llm.words import WORD_BYTES, word_hashes

# Words of each part of the grammar in the languages of the corpus.
THREATS = "kill murder strangle stab shoot töten umbringen tuer égorger matar asesinar"
TARGETS = "you your yours he him she her they them du dir ihr sie tu toi vos tú ti usted ustedes"
# Objects that stand before the verb, as in "je vais te tuer" and "ich werde dich töten".
OBJECTS = "dich euch te vous os"
NEGATIONS = "not never no isn aren nobody nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says told wrote called quote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"

OTHER, INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, DENIED, REPORTED, ATTACK, MENACE = SIGNS = range(11)
OUTCOMES = (INSULT, ATTACK, DENIED, REPORTED, MENACE)
_CLAUSE = re.compile(rb"[^.!?;\n]+")


class Transducer(NamedTuple):
    """``arcs[state, sign]`` is (next state, sign written); any other sign goes to ``rest`` and passes unchanged."""

    arcs: dict[tuple[int, int], tuple[int, int]]
    states: int

    def step(self, state: int, sign: int) -> tuple[int, int]:
        return self.arcs.get((state, sign), (max(state - 1, 0), sign))


def after_mark(marks: tuple[int, ...], rewrites: dict[int, int], reach: int) -> Transducer:
    """Applies ``rewrites`` (sign read: sign written) within ``reach`` words after a mark; the state counts the words left."""
    arcs = {(s, mark): (reach, mark) for s in range(reach + 1) for mark in marks}
    arcs |= {(s, sign): (s - 1, out) for s in range(1, reach + 1) for sign, out in rewrites.items()}
    return Transducer(arcs, reach + 1)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds what ``first`` writes to ``second``."""
    arcs = {}
    for a in range(first.states):
        for b in range(second.states):
            for sign in SIGNS:
                next_a, middle = first.step(a, sign)
                next_b, out = second.step(b, middle)
                arcs[a * second.states + b, sign] = (next_a * second.states + next_b, out)
    return Transducer(arcs, first.states * second.states)


GRAMMAR = reduce(compose, [
    after_mark((NEGATION,), {INSULT: DENIED, THREAT: OTHER}, 3),
    after_mark((REPORT,), {INSULT: REPORTED, THREAT: OTHER}, 6),
    after_mark((TARGET, OBJECT), {INSULT: ATTACK}, 4),
    after_mark((OBJECT,), {THREAT: MENACE}, 3),
    after_mark((THREAT,), {TARGET: MENACE, OBJECT: MENACE}, 3),
])


class ToxicityModel(NamedTuple):
    """Beginnings of insulting words (a closing space ends a whole word) and the curve's weights."""

    insults: list[bytes]
    weights: np.ndarray


def train(texts: list[tuple[str, int]]) -> ToxicityModel:
    """Learns the insults and the weights of the clause counts from (text, 1 for toxic) rows.

    Without toxic or without clean rows the score of every text is their share.
    Where the labelled texts hold no threat, a threat weighs as much as an attack.
    """
    rows = _one_of_each([(t.encode(), y) for t, y in texts])
    share = (sum(y for _, y in texts) + 1) / (len(texts) + 2)
    flat = np.array([np.log(share / (1 - share)), *[0.0] * len(OUTCOMES)])
    if len({y for _, y in rows}) < 2:
        return ToxicityModel([], flat)
    model = ToxicityModel(_insults(rows), flat)
    scorer = _Scorer(model)
    x = np.array([scorer.features(t) for t, _ in rows])
    weights = logistic(x, np.array([y for _, y in rows], dtype=float), ridge=0.05)
    attack, menace = (1 + OUTCOMES.index(o) for o in (ATTACK, MENACE))
    if not x[:, menace].any():
        weights[menace] = weights[attack]
    return model._replace(weights=weights)


def score(docs: DataFrame, model: ToxicityModel, name: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic; null and empty texts have no clause."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list[list]:
        scorer = _Scorer(shared.value)
        return [[scorer.score(t) for t in texts]]

    return with_text_columns(docs, compute, [StructField(name, DoubleType())], keep)


def _one_of_each(rows: list[tuple[bytes, int]]) -> list[tuple[bytes, int]]:
    """One text of each group of near copies, told by their smallest word fingerprint: a copied text proves nothing twice."""
    seen, out = set(), []
    for text, y in rows:
        hashes = word_hashes([text]).hashes
        key = (int(hashes.min()) if len(hashes) else 0, y)
        # Very common words can be the smallest too, so the length must agree roughly.
        key += (len(hashes).bit_length(),)
        if key not in seen:
            seen.add(key)
            out.append((text, y))
    return out


def _beginnings(text: bytes) -> set[bytes]:
    """Whole words and word beginnings of four to seven letters."""
    words = {w for w in text.translate(WORD_BYTES).decode("utf-8", "ignore").split() if len(w) > 2}
    return {f"{w} ".encode() for w in words} | {w[:n].encode() for w in words for n in range(4, min(len(w), 7) + 1)}


def _insults(rows: list[tuple[bytes, int]], depth: int = 5, least: float = 1.5) -> list[bytes]:
    """Picks, one by one, the beginning that adds most to explaining the toxic texts.

    A text counts less the more picks it holds already, so the picks are the
    words many toxic texts have in common; beginnings that clean texts use are
    out.
    """
    clean: Counter = Counter()
    for text, y in rows:
        if not y:
            clean.update(_beginnings(text))
    allowed = 0.002 * sum(not y for _, y in rows)
    holders = defaultdict(list)
    toxic = [text for text, y in rows if y]
    for i, text in enumerate(toxic):
        for b in _beginnings(text):
            if clean[b] <= allowed:
                holders[b].append(i)
    # Of beginnings found in the same texts the longest says most surely what is meant.
    same: dict[tuple, bytes] = {}
    for b, texts in holders.items():
        if len(texts) >= 2:
            key = tuple(texts)
            same[key] = max(same.get(key, b""), b, key=lambda x: (len(x), x))
    held = np.zeros(len(toxic))
    candidates = [(b, np.array(k)) for k, b in same.items()]
    picked: list[bytes] = []
    gains = np.array([float(len(at)) for _, at in candidates])
    while len(candidates):
        # Gains only fall, so the largest old gain that stays largest when renewed is the best.
        best = int(gains.argmax())
        b, at = candidates[best]
        now = float(np.maximum(0, 1 - held[at] / depth).sum())
        if now < gains[best] - 1e-9:
            gains[best] = now
            continue
        if now < max(least, 0.004 * len(toxic)):
            break
        picked.append(b)
        held[at] += 1
        gains[best] = 0
    return picked


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        lists = ((THREAT, THREATS), (TARGET, TARGETS), (OBJECT, OBJECTS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
        self.marks = {w.encode(): sign for sign, words in lists for w in words.split()}
        self.starts = [b" " + b for b in [*model.insults, *[f"{w} ".encode() for w in THREATS.split()]]]
        # Without any insult the pattern matches nothing.
        self.insult = re.compile(b"|".join(map(re.escape, model.insults)) or b"(?!)")

    def features(self, text: bytes) -> list[float]:
        """A constant, and how many insults and threats of each outcome the clauses hold, on a scale that flattens."""
        counts = dict.fromkeys(OUTCOMES, 0)
        words = b" " + text.translate(WORD_BYTES) + b" "
        if any(s in words for s in self.starts):
            for clause in _CLAUSE.findall(text):
                self._read(clause, counts)
        return [1.0, *[float(np.log1p(counts[o])) for o in OUTCOMES]]

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.model.weights), -30, 30))))

    def _read(self, clause: bytes, counts: dict[int, int]) -> None:
        state = 0
        for word in clause.translate(WORD_BYTES).split():
            sign = self.marks.get(word) or (INSULT if self.insult.match(word + b" ") else OTHER)
            state, out = GRAMMAR.arcs[state, sign]
            if out in counts:
                counts[out] += 1
