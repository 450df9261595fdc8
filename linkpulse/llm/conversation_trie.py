"""Prefix trie of conversations: which beginnings they share, and what is saved by computing those once.

Conversations are sorted by their turns over the cluster. In each range of
them, a matrix of turn ids with a row per conversation shows where a row
departs from the one before it, which is where nodes of the trie begin. Nodes
that lie across the border of two ranges are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import written
from linkpulse.session import ensure_checkpoint_dir, ship_package

#: Columns of a matrix. Longer conversations take several, so that short ones aren't padded to their length.
WIDTH = 64
#: Nodes across borders, at most, that are sent to every executor; more are joined by a shuffle.
SENT = 500_000
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string, origin int, parent_origin int, range int"
NOTHING = hashlib.sha256(b"").hexdigest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's id, number of words and ``position`` in its conversation, from 0.

    Turns go by number, null first; of equal numbers by role, then text. All
    turns are sorted by range over the cluster, so that a conversation with a
    large share of them is dealt out over many tasks.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    told_apart = F.concat_ws(":", F.length("role"), F.concat("role", "text"))
    sorted_ = rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text").select(
        "conv_id",
        F.unhex(F.md5(told_apart)).alias("id"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("int").alias("words"),
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("at"),
    )
    sorted_ = _fixed(sorted_)
    parts = sorted_.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy("conv_id").orderBy("range")) - F.col("here")
    parts = parts.select("conv_id", "range", (F.col("first") - before).alias("first"))
    return sorted_.join(parts, ["conv_id", "range"]).select("conv_id", (F.col("at") - F.col("first")).alias("position"), "id", "words")


def _fixed(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions that stay as they are, whatever is computed from them."""
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = kept.checkpoint()
    kept.unpersist()
    return fixed


def sequences(turns: DataFrame) -> DataFrame:
    """Turns with ``conv_id``, ``place``, ``id`` and ``words`` to one row per conversation: ``ids`` and ``words`` by place.

    Turns without an id only name their conversation, which may have no others.
    """
    turn = F.when(F.col("id").isNotNull(), F.struct("place", "id", "words"))
    found = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))


def _shared(a: str, b: str) -> Column:
    """How many turns two sequences have in common at the start."""
    return F.expr(f"cast(coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, size({a})) as int)")


def _in_order(conv: np.ndarray, ids: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sorts conversations by their turns, then by number, one matrix of columns after the other from the last to the first."""
    order = np.argsort(conv, kind="stable")
    for low in range((int(sizes.max(initial=1)) - 1) // WIDTH * WIDTH, -1, -WIDTH):
        long = sizes[order] > low
        rows = order[long]
        matrix = _matrix(ids, at[rows], sizes[rows], low)
        order = np.concatenate([order[~long], rows[np.lexsort(matrix.T[::-1])]])
    return order


def _matrix(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, low: int) -> np.ndarray:
    """Turns ``low`` and following of some conversations, padded with -1."""
    columns = np.arange(low, low + WIDTH)
    inside = columns < sizes[:, None]
    matrix = np.full(inside.shape, -1)
    matrix[inside] = ids[(at[:, None] + columns)[inside]]
    return matrix


def _begun(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, shared: int) -> np.ndarray:
    """For each turn whether a node begins there: the conversation has departed from the one before it.

    ``shared`` is the number of turns that the first one shares with the one before it, in another range.
    """
    begun, departed = np.zeros(len(ids), bool), np.zeros(len(sizes), bool)
    for low in range(0, int(sizes.max(initial=0)), WIDTH):
        rows = np.flatnonzero(sizes > low)
        matrix = _matrix(ids, at[rows], sizes[rows], low)
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[:, 0] |= departed[rows]
        changed[1:][np.diff(rows) > 1] = True  # the one before it has ended already
        if rows[0] == 0:
            changed[0] = np.arange(low, low + WIDTH) >= shared
        changed = np.logical_or.accumulate(changed, axis=1)
        departed[rows] = changed[:, -1]
        columns = np.arange(low, low + WIDTH)
        inside = columns < sizes[rows][:, None]
        begun[(at[rows][:, None] + columns)[inside]] = changed[inside]
    return begun


def range_nodes(rows: pa.Table, range_: int, before: list[int], across: list[int]) -> pa.Table:
    """The trie nodes of one range of conversations.

    ``before`` has the turns that each range shares with the one before it,
    ``across`` those that its first and last conversation share. A node that
    isn't whole here has an ``origin``, the range it begins in, and its ``ends``
    are listed instead of hashed.
    """
    conv, sizes = rows["conv_id"].to_numpy(), pa.compute.list_value_length(rows["ids"]).to_numpy()
    spelled = b"".join(pa.compute.list_flatten(rows["ids"]).to_pylist())
    ids = np.unique(np.frombuffer(spelled, "S16"), return_inverse=True)[1]
    words, at = pa.compute.list_flatten(rows["words"]).to_numpy().astype(np.int64), np.cumsum(sizes) - sizes
    order = _in_order(conv, ids, at, sizes)
    conv, sizes, at = conv[order], sizes[order].astype(np.int64), at[order]
    from_before, to_next = before[range_], before[range_ + 1] if range_ + 1 < len(before) else -1

    # Cells: every conversation has one for each depth from 0, the root, to its number of turns.
    row = np.repeat(np.arange(len(conv)), sizes + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    depth = np.arange(len(row)) - first[row]
    turn = (at[row] + depth - 1)[depth > 0]
    begins, spared = np.zeros(len(row), bool), np.zeros(len(row), np.int64)
    begins[depth > 0] = _begun(ids, at, sizes, from_before)[turn]
    begins[0] = from_before < 0
    spared[depth > 0] = words[turn]
    spared[begins] = 0
    sums = np.append(0, np.cumsum(spared))
    below = sums[first + sizes + 1][row] - sums[:-1]  # from each cell to the end of its conversation
    shares = sizes + 1 - np.add.reduceat(begins, first, dtype=np.int64) - 1  # depth of the last node that the one before it is in
    leaf = np.append(shares[1:], to_next) < sizes
    child = np.append(begins[1:], False) & (depth < sizes[row])

    # By depth, the cells of a node lie next to each other.
    cells = np.argsort(depth, kind="stable")
    starts = np.flatnonzero(begins[cells] | np.append(True, np.diff(depth[cells]) > 0))
    node = np.empty(len(cells), np.int64)
    node[cells] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(cells))))
    head = cells[starts]
    smallest = np.minimum.reduceat(conv[row[cells]], starts)
    totals = [np.diff(np.append(starts, len(cells))), *(np.add.reduceat(x[cells], starts, dtype=np.int64) for x in (child, leaf[row], below))]

    origin = np.where(begins[head], range_, -1)
    for k in np.flatnonzero(origin < 0):
        origin[k] = range_ - 1
        while depth[head[k]] <= min(before[origin[k]], across[origin[k]]):
            origin[k] -= 1
    last = node[first[-1] : first[-1] + min(int(sizes[-1]), to_next) + 1] if to_next >= 0 else node[:0]
    whole = begins[head]
    whole[last] = False
    parent = np.where(depth[head] > 0, node[head - 1], -1)

    ending, ends, hashes = node[first + sizes], [None] * len(head), [NOTHING] * len(head)
    cuts = np.append(np.flatnonzero(np.append(True, ending[1:] != ending[:-1])), len(conv)).tolist()
    numbers = list(map(str, conv.tolist()))
    for a, b in zip(cuts[:-1], cuts[1:]):
        listed = ",".join(numbers[a:b])
        if whole[ending[a]]:
            hashes[ending[a]] = hashlib.sha256(listed.encode()).hexdigest()
        else:
            ends[ending[a]] = listed
    has_parent = parent >= 0
    columns = [
        pa.array(smallest), pa.array(depth[head]), pa.array(smallest[parent], mask=~has_parent), *map(pa.array, totals),
        pa.array(hashes, pa.string()), pa.array(ends, pa.string()),
        pa.array(origin.astype(np.int32), mask=whole), pa.array(origin[parent].astype(np.int32), mask=~has_parent | whole[parent]),
        pa.array(np.full(len(head), range_, np.int32)),
    ]
    return pa.table(columns, [field.split()[0] for field in NODES.split(", ")])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node of its lists of ends, which come one after the other."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        for origin, depth, ends in zip(*(column.to_pylist() for column in batch.columns[:3])):
            if key != (origin, depth):
                if key:
                    yield pa.RecordBatch.from_pylist([{"origin": key[0], "depth": key[1], "hash": digest.hexdigest()}], HASHED)
                key, digest = (origin, depth), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if key:
        yield pa.RecordBatch.from_pylist([{"origin": key[0], "depth": key[1], "hash": digest.hexdigest()}], HASHED)


HASHED = pa.schema([("origin", pa.int32()), ("depth", pa.int64()), ("hash", pa.string())])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of the sequences in ``conversations`` (see :func:`sequences`), one row per node.

    A node stands for a distinct sequence of first turns, its members are the
    conversations that start with it. It is named by its ``depth`` and its
    smallest member ``conv_id``; ``parent_conv_id`` names the node above, null
    for the root, in which all are members. ``n_convs`` counts members,
    ``n_children`` nodes right below, ``n_leaves`` nodes without children in
    the subtree, the node included, and ``saved_tokens`` the words that its
    subtree repeats: for each node those of its last turn times its members
    less one. ``ends_sha256`` is the hash of the conversations that end there,
    by number and comma-joined. No conversations give no node.

    One task holds the turn ids of a range of conversations, 20 bytes a turn;
    a conversation isn't split.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    ranges = _fixed(conversations.repartitionByRange("ids", "conv_id").withColumn("partition", F.spark_partition_id()))
    key = F.struct("ids", "conv_id")
    borders = ranges.groupBy("partition").agg(F.min(key)["ids"].alias("first"), F.max(key)["ids"].alias("last"))
    borders = borders.withColumn("previous", F.lag("last").over(Window.orderBy("partition")))
    borders = borders.select("partition", F.coalesce(_shared("previous", "first"), F.lit(-1)).alias("before"), _shared("first", "last").alias("across"))
    known = borders.orderBy("partition").collect()
    before, across = [row["before"] for row in known], [row["across"] for row in known]
    number = {row["partition"]: k for k, row in enumerate(known)}

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            yield from range_nodes(table, number[table["partition"][0].as_py()], before, across).to_batches(10_000)

    nodes = written(ranges.mapInArrow(nodes_of, NODES), "nodes")
    parts, names = nodes.where("origin is not null"), ["origin", "depth"]
    hashes = parts.where("ends is not null").select("origin", "depth", "ends", "range").repartition(*names).sortWithinPartitions(*names, "range")
    hashes = hashes.mapInArrow(_hashed, "origin int, depth bigint, hash string")
    joined = parts.groupBy(*names).agg(F.min("conv_id").alias("conv_id"), F.min("parent_origin").alias("parent_origin"), *(F.sum(c).alias(c) for c in MEASURES))
    joined = written(joined.join(hashes, names, "left").withColumn("ends_sha256", F.coalesce("hash", F.lit(NOTHING))).drop("hash"), "nodes")
    above = joined.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    if sum(before) + len(before) <= SENT:
        above = F.broadcast(above)
    columns = ["conv_id", "depth", "parent_conv_id", *MEASURES, "ends_sha256"]
    every = nodes.where("origin is null").select(*columns, "parent_origin").unionByName(joined.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns, "parent_origin"))
    return every.join(above, ["parent_origin", "depth"], "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
