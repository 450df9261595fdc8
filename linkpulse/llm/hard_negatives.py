"""Hard negatives for contrastive training, by threshold joins over an inverted index (L2AP; Anastasiu and Karypis, 2014).

Anchors are compared with all vectors, a block of anchors at a time. Each task
indexes the vectors it reads, and leaves out the dimensions that could not
lift any of them over the threshold by themselves. The threshold starts high
and is lowered for those anchors whose windows haven't been filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import written
from linkpulse.session import ship_package

#: Anchors that are compared at a time; they and their windows are sent to every executor.
ANCHORS = 8192
#: Anchors and vectors that are scored together.
TOGETHER, ROWS = 256, 4096
#: Thresholds as shares of the greatest score that an anchor can reach; then all the way down.
SHARES = (0.8, 0.5, 0.25)
#: Dimensions whose lists are added up at a time.
LISTS = 8
#: Vectors whose scores tell from the start what is too low; at most about twice as many.
SAMPLE = 4096
FOUND = "anchor_id bigint, window int, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.x[rows])


class Index:
    """Inverted lists of some vectors, by dimension."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        #: Norms of the first 0, 1, 2 and so on components.
        self.norms = np.sqrt(np.cumsum(np.pad(vectors.x, ((0, 0), (1, 0))) ** 2, axis=1))

    def candidates(self, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``x`` and a vector that may score the row's ``least`` or more; none that do is missed.

        The first components of a vector stay out of the lists as long as
        their norm is too small for the lowest threshold. The lists add up
        the other ones, and what the first ones could add at most is checked
        against the threshold.
        """
        norms = np.sqrt(np.cumsum(np.pad(x, ((0, 0), (1, 0))) ** 2, axis=1))
        slack = 1e-9 * (1 + norms[:, -1:] * self.norms[:, -1])
        lowest = np.min((least - slack.max(1)) / np.maximum(norms[:, -1], 1e-300))
        out = np.maximum(0, (self.norms < lowest).sum(1) - 1)
        order = np.argsort(out, kind="stable")  # vectors on a list are then the first ones
        scores = np.zeros((len(x), len(order)))
        for low in range(0, x.shape[1], LISTS):
            high = min(low + LISTS, x.shape[1])
            listed = order[: np.searchsorted(out[order], high)]
            values = np.where(np.arange(low, high) >= out[listed, None], self.vectors.x[listed, low:high], 0)
            scores[:, : len(listed)] += x[:, low:high] @ values.T
        rest = norms[:, out[order]] * self.norms[order, out[order]]
        row, at = np.nonzero(scores + rest + slack[:, order] >= least[:, None])
        return row, order[at]


@dataclass
class Windows:
    """The best rows found so far for each anchor and window of scores from ``low`` to ``high``."""

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int

    def __post_init__(self):
        shape = (*self.low.shape, self.most)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)

    def floor(self) -> np.ndarray:
        """Lower scores than these can't get into an anchor's windows any more."""
        return np.where(self.low > self.high, np.inf, np.maximum(self.low, self.scores[:, :, -1])).min(1)

    def search(self, vectors: Vectors) -> None:
        """Take in the rows of ``vectors``: high scores first, then lower ones for anchors that still want some."""
        index = Index(vectors)
        longest = index.norms[:, -1].max()
        for start in range(0, len(self.anchors.ids), TOGETHER):
            left = np.arange(start, min(start + TOGETHER, len(self.anchors.ids)))
            reach = np.linalg.norm(self.anchors.x, axis=1) * longest
            above = np.full(len(self.anchors.ids), np.inf)
            for share in (*SHARES, -np.inf):
                floor = self.floor()
                left = left[floor[left] < above[left]]
                if not len(left):
                    break
                least = np.maximum(floor[left], share * reach[left] if share > 0 else -np.inf)
                self._take(left, vectors, *index.candidates(self.anchors.x[left], least), least, above[left])
                above[left] = least

    def _take(self, left: np.ndarray, vectors: Vectors, row: np.ndarray, at: np.ndarray, least: np.ndarray, above: np.ndarray) -> None:
        """Score candidates exactly and put those in that belong to a window; those of ``above`` and more are in already."""
        anchor = left[row]
        fitting = (self.anchors.labels[anchor] == vectors.labels[at]) == self.same
        fitting &= self.anchors.ids[anchor] != vectors.ids[at]
        row, at, anchor = row[fitting], at[fitting], anchor[fitting]
        parts = [np.einsum("ij,ij->i", self.anchors.x[a], vectors.x[b]) for a, b in zip(_slices(anchor), _slices(at))]
        score = np.concatenate([np.zeros(0), *parts])
        new = (score >= least[row]) & (score < above[row])
        at, anchor, score = at[new], anchor[new], score[new]
        for k in range(self.low.shape[1]):
            inside = (score >= self.low[anchor, k]) & (score <= self.high[anchor, k])
            self._best(k, anchor[inside], vectors.ids[at[inside]], score[inside])

    def _best(self, k: int, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        known = np.unique(anchor)
        anchor = np.append(anchor, np.repeat(known, self.most))
        ids, score = np.append(ids, self.ids[known, k].ravel()), np.append(score, self.scores[known, k].ravel())
        order = np.lexsort((ids, -score, anchor))
        place = np.arange(len(order)) - np.searchsorted(anchor[order], anchor[order])
        order, place = order[place < self.most], place[place < self.most]
        self.ids[anchor[order], k, place], self.scores[anchor[order], k, place] = ids[order], score[order]

    def found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        columns = [self.anchors.ids[anchor], window.astype(np.int32), self.ids[anchor, window, place], _whole(self.scores[anchor, window, place])]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "window", "id", "score"])


def _slices(x: np.ndarray) -> list[np.ndarray]:
    return np.split(x, range(1 << 16, len(x), 1 << 16))


def _whole(scores: np.ndarray) -> np.ndarray:
    """Scores as bigint; those beyond its range become its ends."""
    return np.where(np.abs(scores) < 2.0**63, scores, 0).astype(np.int64) + np.where(scores >= 2.0**63, np.iinfo(np.int64).max, 0) + np.where(scores <= -(2.0**63), np.iinfo(np.int64).min, 0)


def _vectors(rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
    """Vectors of up to ``width`` components; shorter ones are filled up with zeros, which add nothing to a score."""
    lists = rows["vector"].combine_chunks() if isinstance(rows, pa.Table) else rows["vector"]
    sizes = np.diff(lists.offsets.to_numpy())
    x = np.zeros((len(sizes), width))
    x[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return Vectors(rows["id"].to_numpy(), rows["label"].to_numpy(), x)


def _best_rows(vectors: DataFrame, sample: Vectors, anchors: Vectors, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows of all ``vectors`` for each anchor and window.

    If a window is full with rows of ``sample`` alone, scores below those
    are too low. Of the other rows every task keeps at most so many for each
    window, and only those are shuffled.
    """
    first, width = Windows(anchors, low, high, same, most), sample.x.shape[1]
    if len(sample.ids):
        first.search(sample)
    low = np.maximum(low, first.scores[:, :, -1])
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(*shared.value, same, most)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                windows.search(_vectors(batch.slice(start, ROWS), width))
        yield windows.found()

    found = vectors.mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least: tuple[int, int] = (80, 100),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and its best positives, the best negatives that score nearly as high as the positive.

    ``rows`` has unique ids, integer labels and vectors of whole numbers; the
    score of two rows is their inner product. An anchor's positives are the
    rows of its label that score highest; a positive's negatives are the rows
    of other labels that score highest among those from ``least`` (a
    fraction) of its score up to its score. Equal scores go by the smaller
    id. Where fewer rows fit, all of them are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null label, vector
    or component, or one that isn't finite, take no part. Vectors may differ
    in length: what one lacks counts as zero. Scores are exact below 2**53.
    """
    spark = rows.sparkSession
    ship_package(spark)
    all_ = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("anchor"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = written(all_.where(F.col("label").isNotNull() & finite), "vectors")
    width, count = vectors.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    rows = vectors.select("id", "label", "vector")
    if not count:
        return spark.createDataFrame([], RESULT)
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * SAMPLE / vectors.count()
    sample = _vectors(rows.where(drawn).limit(2 * SAMPLE).toArrow(), width)
    blocks, parts = -(-count // ANCHORS), []
    for block in range(blocks):
        chosen = vectors.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        anchors = _vectors(chosen.select("id", "label", "vector").toArrow(), width)
        order = np.argsort(anchors.ids)
        anchors, anywhere = anchors[order], np.full((len(order), 1), np.inf)
        best = _best_rows(rows, sample, anchors, -anywhere, anywhere, True, positives).toArrow()
        at, place = np.searchsorted(anchors.ids, best["anchor_id"].to_numpy()), best["rank"].to_numpy() - 1
        high, partner = np.full((len(order), positives), -np.inf), np.zeros((len(order), positives), np.int64)
        high[at, place], partner[at, place] = best["score"].to_numpy(), best["id"].to_numpy()
        low = np.where(np.isfinite(high), np.ceil(high * least[0] / least[1]), np.inf)
        near = _best_rows(rows, sample, anchors, low, high, False, negatives)
        pairs = spark.createDataFrame(
            pa.table({"anchor_id": anchors.ids[at], "window": place.astype(np.int32), "positive_id": partner[at, place], "positive_score": _whole(high[at, place])})
        )
        parts.append(written(near.join(F.broadcast(pairs), ["anchor_id", "window"]), "negatives"))
    columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    result = parts[0].select(*columns)
    for part in parts[1:]:
        result = result.unionByName(part.select(*columns))
    return result
