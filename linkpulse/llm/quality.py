"""Quality of texts by a factorisation machine (Rendle, 2010).

Inputs are hashed words, structure statistics and metadata of the text; pairs
of inputs interact through low-rank factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.features import distinct, training_rows, words
from linkpulse.llm.work import as_bytes, by_size
from linkpulse.session import ship_package

#: Slots that words are hashed to.
SLOTS = 1 << 12
#: Factors of an input.
RANK = 8
#: Labelled documents to train on, at most about so many.
TRAINING_ROWS = 12_000
#: Passes over them.
PASSES = 12

#: Kinds of bytes whose share in a text is an input.
_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]
_KIND = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
#: Those shares, distinct words and word pairs, repeats of the word before, length in bytes and words, length of a word.
STATISTICS = len(_KINDS) + 6


@dataclass
class Inputs:
    """Inputs of some texts: the words' slots end to end, where each text's end, and one row of statistics each."""

    slots: np.ndarray
    ends: np.ndarray
    statistics: np.ndarray


def inputs(texts: pa.Array) -> Inputs:
    """Inputs of binary texts; all are from 0 to 1."""
    data, at = as_bytes(texts)
    n, size = len(texts), np.diff(at)
    owners, hashes = words(texts)
    owner, _ = distinct(owners, hashes >> np.uint64(32))
    n_words, n_distinct = np.bincount(owners, minlength=n), np.bincount(owner, minlength=n)
    same = owners[1:] == owners[:-1]
    pair, _ = distinct(owners[1:][same], (hashes[1:] * np.uint64(3) + hashes[:-1])[same] >> np.uint64(32))
    n_same = np.maximum(1, np.bincount(owners[1:][same], minlength=n))
    shares = np.zeros((n, len(_KINDS) + 3))
    kinds = _KIND[data]
    for kind in range(len(_KINDS)):
        shares[:, kind] = np.diff(np.searchsorted(np.flatnonzero(kinds == kind), at)) / np.maximum(1, size)
    shares[:, -3] = n_distinct / np.maximum(1, n_words)
    shares[:, -2] = np.bincount(pair, minlength=n) / n_same
    shares[:, -1] = np.bincount(owners[1:][same & (hashes[1:] == hashes[:-1])], minlength=n) / n_same
    more = np.stack([np.log1p(size) / 20, np.log1p(n_words) / 20, np.minimum(1, size / np.maximum(1, n_words) / 20)], 1)
    owner, slot = distinct(owners, hashes >> np.uint64(52))
    return Inputs(slot, np.searchsorted(owner, np.arange(n), "right"), np.concatenate([shares, more], 1))


@dataclass
class FactorisationMachine:
    """Weights: a constant, one for each input, and its factors. Words come first, then statistics."""

    constant: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, x: Inputs) -> np.ndarray:
        """Probabilities of label 1, in time linear in the number of inputs.

        The sum over all pairs is half the square of the factors' sum less the sum of their squares.
        """
        counts = np.diff(x.ends, prepend=0)
        value = np.repeat(1 / np.sqrt(np.maximum(1, counts)), counts)[:, None]
        weights = np.concatenate([self.linear[:, None], self.factors, self.factors**2], 1)
        each = weights[x.slots] * value
        each[:, 1 + RANK :] *= value
        sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, 0)])
        total = sums[x.ends] - sums[x.ends - counts]
        own, s = weights[SLOTS:], x.statistics
        total[:, : 1 + RANK] += s @ own[:, : 1 + RANK]
        total[:, 1 + RANK :] += s**2 @ own[:, 1 + RANK :]
        pairs = (total[:, 1 : 1 + RANK] ** 2 - total[:, 1 + RANK :]).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.constant + total[:, 0] + pairs, -30, 30)))


def fit(slots: list[np.ndarray], statistics: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Train by gradient descent with step sizes for each weight; both labels weigh the same in total."""
    draw, n = np.random.default_rng(1), len(labels)
    linear, factors, constant = np.zeros(SLOTS + STATISTICS), draw.normal(0, 0.05, (SLOTS + STATISTICS, RANK)), 0.0
    if n == 0:
        return FactorisationMachine(constant, linear, factors)
    seen = [np.full(linear.shape, 1e-6), np.full(factors.shape, 1e-6)]
    share = np.clip(labels.mean(), 1 / (n + 1), n / (n + 1))
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(PASSES):
        order = draw.permutation(n)
        for rows in np.split(order, range(128, n, 128)):
            x = np.zeros((len(rows), SLOTS + STATISTICS), np.float32)
            for i, row in enumerate(rows):
                x[i, slots[row]] = 1 / np.sqrt(max(1, len(slots[row])))
            x[:, SLOTS:] = statistics[rows]
            together = x @ factors
            pairs = (together**2 - x**2 @ factors**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(constant + x @ linear + pairs, -30, 30))) - labels[rows]) * weight[rows] / len(rows)
            steps = [x.T @ error + 1e-5 * linear, x.T @ (error[:, None] * together) - (x**2).T @ error[:, None] * factors + 1e-5 * factors]
            constant -= 0.5 * error.sum()
            for value, step, sum_ in zip((linear, factors), steps, seen):
                sum_ += step**2
                value -= 0.1 * step / np.sqrt(sum_)
    return FactorisationMachine(float(constant), linear, factors)


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = TRAINING_ROWS) -> FactorisationMachine:
    """A model of ``label_col`` from about ``most`` labelled documents that aren't held out.

    The driver receives their inputs, a few hundred numbers each. Without any
    labelled document every text scores one half.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("slots array<int>, statistics array<double>")
    def reduced(texts: pa.Array) -> pa.Array:
        rows = []
        for part in by_size(texts):
            x = inputs(part)
            for slots, statistics in zip(np.split(x.slots.astype(np.int32), x.ends[:-1]), x.statistics):
                rows.append({"slots": slots, "statistics": statistics})
        return pa.array(rows, pa.struct([("slots", pa.list_(pa.int32())), ("statistics", pa.list_(pa.float64()))]))

    rows = training_rows(docs, labels, label_col, most).select(reduced(_binary(F.col("text"))).alias("x"), "label")
    found = rows.select("x.slots", "x.statistics", "label").orderBy("statistics").toArrow()
    slots = [row.values.to_numpy() for row in found["slots"]]
    statistics = np.array(found["statistics"].to_pylist()).reshape(-1, STATISTICS)
    return fit(slots, statistics, found["label"].to_numpy())


def _binary(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def quality(text: Column, model: FactorisationMachine) -> Column:
    """Score of each whole text from 0 to 1, higher if label 1 is likelier; null counts as empty."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(inputs(part)) for part in by_size(texts))]))

    return score(_binary(text))
