"""Toxicity of texts by weak supervision (after Ratner et al., 2016).

Many voters, each a lexicon or a pattern, say of a text that it is toxic or
abstain. A generative model estimates how accurate the voters are and which of
them vote alike, and turns their votes into a probability for each training
text. A linear classifier learns from those probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.features import distinct, training_rows, words
from linkpulse.llm.work import by_size
from linkpulse.session import ship_package

#: Labelled documents to train on, at most about so many.
TRAINING_ROWS = 12_000
#: Word forms that lexicons and the classifier use.
TERMS = 4096
#: Lengths in bytes of the word beginnings that are word forms beside whole words.
BEGINNINGS = (4, 5, 6, 8)
#: Lexicons that the word forms of each length are dealt out over.
LEXICONS = 6
#: Texts that hold a word form before it counts.
LEAST = 3

#: Insults in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown imbecile
    idioten dummkopf abschaum widerlich wertlos arschloch
    imbécile crétin connard ordure minable salaud
    idiota imbécil estúpido basura escoria patético asqueroso
""".split()
#: Patterns that vote: insults, an insult as a form of address, threats.
PATTERNS = [
    rf"\b(?:{'|'.join(INSULTS)})\b",
    rf"\b(?:you|du|tu|vous|usted)\b[^.!?]{{0,20}}\b(?:{'|'.join(INSULTS)})\b",
    r"\b(?:kill|hurt) (?:you|yourself)\b|\bshut up\b|\bgo die\b",
]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(33)


def word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and slot of the distinct word forms of texts in lower case: whole words and their beginnings."""
    owners, hashes = words(texts, BEGINNINGS)
    return distinct(owners, _slots(hashes))


def choose_terms(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the word forms that tell most about ``label``, in order, and the log-odds each adds.

    Texts with each form are counted over all of ``rows``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, done = batch["label"].to_numpy(), 0
            for part in by_size(batch["text"]):
                owner, slot = word_forms(part)
                slots, at = np.unique(slot, return_inverse=True)
                toxic = np.bincount(at, labels[done : done + len(part)][owner], len(slots)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.bincount(at, minlength=len(slots))), pa.array(toxic)], ["slot", "n", "toxic"])
                done += len(part)

    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = rows.mapInArrow(count, "slot bigint, n bigint, toxic bigint").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    held, clean = (F.col("toxic") + 0.1) / (toxic + 1), (F.col("n") - F.col("toxic") + 0.1) / (total - toxic + 1)
    odds = F.log(held / clean)
    best = counts.where(F.col("toxic") >= LEAST).withColumn("odds", odds).where("odds > 1").orderBy(F.desc(F.col("toxic") * F.col("odds")), "slot").limit(TERMS)
    found = sorted(best.select("slot", "odds").collect())
    return np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found])


def screen(terms: np.ndarray) -> np.ndarray:
    """Marks the low bits of terms, to pass over nearly all other word forms at once."""
    marks = np.zeros(1 << 22, bool)
    marks[terms & (len(marks) - 1)] = True
    return marks


def held_terms(texts: pa.Array, terms: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and number of each of ``terms`` in texts, and the word forms of each text."""
    owners, hashes = words(texts, BEGINNINGS)
    slots = _slots(hashes).astype(np.int64)
    size, maybe = np.bincount(owners, minlength=len(texts)), np.flatnonzero(marks[slots & (len(marks) - 1)])
    owner, slot = distinct(owners[maybe], slots[maybe])
    if not len(slot):
        return owner, slot, size
    at = np.minimum(np.searchsorted(terms, slot), len(terms) - 1)
    hit = terms[at] == slot
    return owner[hit], at[hit], size


def label_model(votes: np.ndarray, share: float, rounds: int = 25) -> np.ndarray:
    """Probability of the positive class for each row of 0/1 votes.

    Expectation maximisation estimates how often each voter votes for texts
    of either class. Voters that still vote alike within a class are
    correlated; each counts in inverse proportion to how many it follows.
    """
    votes = votes.astype(float)
    belief = np.clip(np.where(votes.any(1), 0.5 + votes.mean(1), 0.02), 0.01, 0.99)
    for _ in range(rounds):
        mass = belief.sum() + 2, (1 - belief).sum() + 2
        yes = np.clip((belief @ votes + 1) / mass[0], 0.01, 0.99)
        no = np.clip((((1 - belief) @ votes) + 0.02) / mass[1], 1e-4, 0.99)
        rest = votes - belief[:, None] * yes - (1 - belief[:, None]) * no
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        alike = np.abs(rest.T @ rest / len(votes) / spread[:, None] / spread)
        weight = 1 / np.maximum(1, np.where(alike > 0.2, alike, 0).sum(1))
        odds = votes @ (weight * np.log(yes / no)) + (1 - votes) @ (weight * np.log((1 - yes) / (1 - no)))
        belief = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
    return belief


@dataclass
class ToxicityModel:
    """A linear classifier over word forms: their slots, weights, and a constant."""

    terms: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array, marks: np.ndarray) -> np.ndarray:
        """Probabilities of being toxic; ``marks`` is the :func:`screen` of the terms."""
        owner, term, size = held_terms(texts, self.terms, marks)
        total = np.bincount(owner, self.weights[term], len(texts)) if len(term) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.constant + total / _norm(size), -30, 30)))


def _norm(size: np.ndarray) -> np.ndarray:
    """A form counts for less in a long text, which holds more of them by chance."""
    return np.maximum(1, size / 1000) ** 0.5


def fit(rows: list[np.ndarray], size: np.ndarray, belief: np.ndarray, terms: np.ndarray, odds: np.ndarray) -> ToxicityModel:
    """Logistic regression on probabilities; starts from the forms' log-odds and keeps weights of unseen ones small."""
    weights, constant = odds / 4, -3.0
    owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    term, norm = np.concatenate([np.zeros(0, np.int64), *rows]), _norm(size)
    seen = np.full(len(terms) + 1, 1e-3)
    each = np.where(belief > 0.5, 0.5 / max(1, (belief > 0.5).sum()), 0.5 / max(1, (belief <= 0.5).sum()))
    for _ in range(300):
        guess = 1 / (1 + np.exp(-np.clip(constant + np.bincount(owner, weights[term], len(rows)) / norm, -30, 30)))
        error = (guess - belief) * each
        step = np.append(np.bincount(term, (error / norm)[owner], len(terms)) + 1e-6 * weights, error.sum())
        seen += step**2
        step *= 0.1 / np.sqrt(seen)
        weights, constant = weights - step[:-1], constant - step[-1]
    return ToxicityModel(terms, weights, float(constant))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from about ``most`` labelled documents that aren't held out.

    Their labels choose the lexicons; what the classifier learns from are the
    voters' probabilities. The driver receives the chosen word forms that each
    document holds. Without labels of both kinds every text scores near zero.
    """
    ship_package(docs.sparkSession)
    rows = training_rows(docs, labels, label_col, most).select(_lower(F.col("text")).alias("text"), "label")
    terms, odds = choose_terms(rows)
    if not len(terms):
        return ToxicityModel(terms, odds, -5.0)
    patterns = [re.compile(p) for p in PATTERNS]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = screen(terms)
        for batch in batches:
            done = 0
            for part in by_size(batch["text"]):
                owner, term, size = held_terms(part, terms, marks)
                held = np.split(term, np.searchsorted(owner, np.arange(1, len(part))))
                said = [[p.search(t.as_py().decode("utf-8", "replace")) is not None for p in patterns] for t in part]
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int64())), pa.array(size), pa.array(said), batch["label"][done : done + len(part)]], ["held", "size", "said", "label"])
                done += len(part)

    found = rows.mapInArrow(vote, "held array<bigint>, size bigint, said array<boolean>, label int").orderBy("size", "held").toArrow()
    held = [row.values.to_numpy() for row in found["held"]]
    lexicon = np.random.default_rng(1).integers(0, LEXICONS * (1 + len(BEGINNINGS)), len(terms))
    votes = np.zeros((len(held), lexicon.max() + 1))
    strong = odds > 3
    for votes_, terms_ in zip(votes, held):
        np.add.at(votes_, lexicon[terms_[strong[terms_]]], 1)
    votes = np.concatenate([votes > 0, np.array(found["said"].to_pylist())], 1)
    belief = label_model(votes[:, votes.any(0)], found["label"].to_numpy().mean())
    return fit(held, found["size"].to_numpy(), belief, terms, odds)


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit(""))).cast("binary")


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1, higher if it is likelier to be toxic; null counts as empty."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        marks = screen(model.terms)
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part, marks) for part in by_size(texts))]))

    return score(_lower(text))
