"""Near duplicates among embeddings by product quantisation (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.components import components
from linkpulse.llm.simhash import join_up
from linkpulse.llm.work import attach, written
from linkpulse.session import ship_package

#: Vectors that the quantiser is trained on, at most about so many.
TRAINING_ROWS = 16_000
#: Vectors for each coarse inverted list; there are at most an eighth as many lists as training rows.
PER_LIST = 4000
#: Subspaces of a residual and codes of each.
SUBSPACES, CODES = 8, 64
#: Rows of a list that meet in one task, and queries that are compared with them at a time.
BLOCK, AT_ONCE = 4096, 256


def kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centres of the rows of ``x``; the same for the same rows."""
    centres = x[np.random.default_rng(1).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        filled = np.bincount(near, minlength=len(centres))
        centres[filled > 0] = sums[filled > 0] / filled[filled > 0, None]
    return centres


@dataclass
class Quantiser:
    """Unit centres of the coarse lists, and the codewords of residuals by subspace."""

    centres: np.ndarray
    codewords: list[np.ndarray]

    def lists(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The own list of each unit vector; then vector and list of each probe.

        A vector probes its own list and those whose border lies within
        ``reach``. Of two vectors in different lists, one probes the other's:
        which one depends on the lists alone, so that all get their share.
        """
        near = x @ self.centres.T
        own = near.argmax(1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.centres @ self.centres.T))
        row, list_ = np.nonzero(near[np.arange(len(x)), own][:, None] - near <= reach * apart[own] + 1e-9)
        home = own[row]
        asks = (home == list_) | ((home < list_) == ((home + list_) % 2 == 0))
        return own, row[asks], list_[asks]

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codewords), axis=1)

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        """Number of the nearest codeword in each subspace."""
        return np.stack([(part @ words.T - (words**2).sum(1) / 2).argmax(1) for part, words in zip(self.split(residuals), self.codewords)], 1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([words[codes[:, k]] for k, words in enumerate(self.codewords)], 1)

    def distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each query's residual to each coded one: for each subspace one look into the query's table."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for k, (part, words) in enumerate(zip(self.split(queries), self.codewords)):
            table = ((part**2).sum(1)[:, None] + (words**2).sum(1) - 2 * part @ words.T).astype(np.float32)
            total += table[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def train(sample: np.ndarray, lists: int) -> Quantiser:
    centres = kmeans(sample, lists)
    size = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = np.where(size > 1e-9, centres / np.maximum(size, 1e-9), sample[:1])
    residuals = sample - centres[(sample @ centres.T).argmax(1)]
    return Quantiser(centres, [kmeans(part, CODES) for part in np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)])


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_vectors(rows: pa.Table, quantiser: Quantiser, least: float) -> pa.Table:
    """Links between the stored vectors of a list and the queries that probe it.

    Table lookups find the candidates: a distance to the coded vector can be
    off by at most the vector's own coding error, so none is missed. Cosines
    in double precision decide. Vectors of the list ask each other both ways; a
    guest from another list asks alone, so its links count for both. Returns a
    row for each vector with links (``a`` = ``b``, ``n`` linked vectors) and the
    links that join all up.
    """
    nodes, sizes, x = rows["node"].to_numpy(), rows["size"].to_numpy(), _unit(_matrix(rows["vector"]))
    probe, guest = (rows[name].to_numpy(zero_copy_only=False) for name in ("probe", "guest"))
    centre = quantiser.centres[rows["list"][0].as_py()]
    stored, queries = np.flatnonzero(~probe), np.flatnonzero(probe)
    codes = quantiser.encode(x[stored] - centre)
    error = np.linalg.norm(x[stored] - centre - quantiser.decode(codes), axis=1)
    within, found, labels = np.sqrt(2 - 2 * least) + error + 1e-4, np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for part in np.split(queries, range(AT_ONCE, len(queries), AT_ONCE)):
        q, s = np.nonzero(quantiser.distances(x[part] - centre, codes) <= within)
        q, s = part[q], stored[s]
        cosine = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", x[a], x[b]) for a, b in zip(_slices(q), _slices(s)))])
        near = (cosine >= least) & (nodes[q] != nodes[s])
        q, s = q[near], s[near]
        found += np.bincount(q, sizes[s], len(nodes)).astype(np.int64)
        found += np.bincount(s, sizes[q] * guest[q], len(nodes)).astype(np.int64)
        join_up(labels, q, s)
    linked, joined = np.flatnonzero(found), np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.table({
        "a": np.append(nodes[linked], nodes[joined]),
        "b": np.append(nodes[linked], nodes[labels[joined]]),
        "n": np.append(found[linked], np.zeros(len(joined), np.int64)),
    })


def _slices(x: np.ndarray) -> list[np.ndarray]:
    return np.split(x, range(1 << 16, len(x), 1 << 16))


def near_vectors(rows: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each vector its links to others of the same label with a cosine of ``least`` or more.

    Returns ``id_col``, ``n_links``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is its own). Ids are
    unique and not null. Vectors link with nothing if they or their label are
    null, if a component is null or not finite, or if all are zero. Only
    vectors of the same length link.

    Equal vectors count as one with a size. Each is stored in one coarse
    list. Only lists whose border is no farther than the least cosine allows can
    hold its links; for any two of them, one side looks in the other's list, so
    no link is missed. Long lists are compared in blocks.
    """
    spark = rows.sparkSession
    ship_package(spark)
    all_ = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    copy = F.when(usable, F.md5(F.to_json(F.struct("label", "vector")))).otherwise(F.concat(F.lit("alone "), F.col("id").cast("string")))
    keyed = all_.withColumn("copy", copy).withColumn("vector", F.when(usable, F.col("vector")))
    ids = written(keyed.select("id", "copy"), "vectors")
    distinct = written(keyed.groupBy("copy").agg(F.min("id").alias("node"), F.count("*").alias("size"), F.first("vector").alias("vector"), F.first("label").alias("label")), "vectors")
    vectors = distinct.where("vector is not null").withColumn("length", F.size("vector"))
    lengths = {row["length"]: row["count"] for row in vectors.groupBy("length").count().collect()}
    links = spark.createDataFrame([], "a bigint, b bigint, n bigint")
    if lengths:
        links = written(_links(vectors, lengths, least), "vector-links")
    degrees = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    classes = distinct.join(degrees, "node", "left").join(components(links.select("a", "b")), "node", "left")
    classes = classes.select("copy", "size", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    found = attach(ids, written(classes, "vectors"), "copy", "size")
    return found.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _quantisers(vectors: DataFrame, lengths: dict[int, int]) -> dict[int, Quantiser]:
    """A quantiser for each length of which vectors are drawn; ``lengths`` has the number of vectors of each."""
    draw = F.pmod(F.xxhash64("node", F.lit("training")), F.lit(1_000_000)) < 1_000_000 * TRAINING_ROWS / sum(lengths.values())
    drawn = vectors.where(draw).limit(2 * TRAINING_ROWS).select("node", "length", "vector").orderBy("node").toArrow()
    found = {}
    for length in drawn["length"].unique().to_pylist():
        sample = _unit(_matrix(drawn.filter(pc.field("length") == length)["vector"]))
        found[length] = train(sample, max(1, min(lengths[length] // PER_LIST, len(sample) // 8)))
    return found


def _links(vectors: DataFrame, lengths: dict[int, int], least: float) -> DataFrame:
    quantisers = _quantisers(vectors, lengths)
    reach = np.sqrt(2 - 2 * least)

    def quantiser(length: int) -> Quantiser:
        """That of the length; for one too rare to be drawn, a single list whose codes tell nothing apart."""
        return quantisers.get(length) or train(np.eye(1, length), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                same = batch.filter(pc.equal(batch["length"], length))
                own, row, list_ = quantiser(length).lists(_unit(_matrix(same["vector"])), reach)
                at = np.append(np.arange(len(own)), row)
                probe, lists = np.arange(len(at)) >= len(own), np.append(own, list_)
                more = {"list": lists, "probe": probe, "guest": lists != own[at]}
                yield pa.RecordBatch.from_arrays([*same.take(pa.array(at)).columns, *map(pa.array, more.values())], [*same.schema.names, *more])

    columns = "node bigint, size bigint, vector array<double>, label string, length int"
    dealt = vectors.select("node", "size", "vector", "label", "length").mapInArrow(deal, f"{columns}, list bigint, probe boolean, guest boolean")
    # Stored vectors and queries of a list each make up some blocks; every pair of blocks is compared as a group.
    probe, keys = F.col("probe"), ["label", "length", "list"]
    sizes = dealt.groupBy(*keys).agg(F.count_if(~probe).alias("stored"), F.count_if(probe).alias("asking")).where("stored > 0 and asking > 0")
    both = dealt.join(sizes, keys)
    own, others = (F.ceil(F.when(probe, F.col(a)).otherwise(F.col(b)) / BLOCK).cast("int") for a, b in (("asking", "stored"), ("stored", "asking")))
    both = both.withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    both = both.withColumn("pair", F.when(probe, F.array("other", "own")).otherwise(F.array("own", "other")))
    both = both.select(*keys, "pair", "node", "size", "vector", "probe", "guest")
    return both.groupBy(*keys, "pair").applyInArrow(lambda rows: close_vectors(rows, quantiser(rows["length"][0].as_py()), least), "a bigint, b bigint, n bigint")
