"""Near duplicates by SimHash fingerprints, compared many at a time on bit planes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.components import components
from linkpulse.llm.work import attach, in_blocks, ragged, written
from linkpulse.session import ship_package

#: Seed of the shingle hash.
SEED = 42
#: Fingerprints of one key that are compared with each other at a time.
BLOCK = 4096
#: Comparisons of a fingerprint with a word of 64 others that are made at a time.
AT_ONCE = 1 << 16
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16


def fingerprint_of(text: bytes, width: int) -> int:
    """The fingerprint of one text; see :func:`fingerprint`."""
    words = text.lower().split()
    if not words:
        return 0
    hashed, n = xxhash.xxh64_intdigest, max(1, len(words) - width + 1)
    set_, join = np.zeros(64, np.int64), b" ".join
    for start in range(0, n, SHINGLES):
        runs = zip(*(words[start + k : start + k + SHINGLES] for k in range(width))) if len(words) >= width else [words]
        hashes = np.array([hashed(join(run), SEED) for run in runs], "<u8")
        set_ += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_ > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """64-bit SimHash of the word shingles of each whole text, repeats included, as a bigint.

    Words are what ASCII white space separates, with A-Z in lower case. A bit
    is 1 if it is 1 in over half of the shingles' hashes. A text of fewer
    than ``width`` words is one shingle; null or no words give zero.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py(), width) for text in texts], pa.int64())

    return prints(F.coalesce(text.cast("binary"), F.lit(b"")))


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j < ends[i]`` of fingerprints that differ in at most ``radius`` bits.

    Bit ``b`` of 64 neighbours lies in one word of plane ``b``. A fingerprint
    is compared with such a word bit by bit; carry-save counters add up the
    differences of all 64 at once. Words with no neighbour left within the
    radius are dropped along the way.
    """
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    index = np.arange(len(prints))
    first, words = (index + 1) // 64, np.maximum(0, (ends - 1) // 64 - (index + 1) // 64 + 1)
    words[index + 1 >= ends] = 0
    done, all_ones = np.cumsum(words), np.uint64(2**64 - 1)
    counters = radius.bit_length()
    spare = (1 << counters) - 1 - radius
    start = 0
    while start < len(prints):
        stop = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + AT_ONCE, "right")))
        rows = np.repeat(index[start:stop], words[start:stop])
        at = ragged(first[start:stop], words[start:stop])
        low = np.maximum(rows + 1 - at * 64, 0).astype(np.uint64)
        high = np.minimum(ends[rows] - at * 64, 64).astype(np.uint64)
        near = (all_ones << low) & (all_ones >> (np.uint64(64) - high))
        counts = [np.full(len(rows), all_ones if spare >> k & 1 else 0, np.uint64) for k in range(counters)]
        for bit in range(64):
            carry = planes[bit][at] ^ (np.uint64(0) - (prints[rows] >> np.uint64(bit) & np.uint64(1)))
            for k, count in enumerate(counts):
                counts[k], carry = count ^ carry, count & carry
            near &= ~carry
            if bit % 8 == 7:
                alive = np.flatnonzero(near)
                if len(alive) < 0.7 * len(near):
                    rows, at, near, counts = rows[alive], at[alive], near[alive], [c[alive] for c in counts]
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield rows[hit], at[hit] * 64 + lane
        start = stop


def join_up(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the smallest label among them; ``labels[i] <= i`` points to an item of the same set."""
    while len(a):
        a, b = labels[a], labels[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    Of radius + 1 ranges of bits one is equal; so is one of as many ranges of the rest.
    """
    masks, n = [], radius + 1
    for own in range(n):
        range_ = [b for b in range(64) if b * n // 64 == own]
        rest = [b for b in range(64) if b * n // 64 != own]
        for part in range(n):
            mask = sum(1 << b for b in [*range_, *(b for i, b in enumerate(rest) if i * n // len(rest) == part)])
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join up all fingerprints within ``radius`` bits of each other.

    ``prints`` has a ``node`` and a ``fingerprint``, each unique. Fingerprints
    that agree on a mask meet; those of a frequent key meet block by block.
    Of the pairs found in a block only those that connect it are returned, so
    their number doesn't grow with the square of a group.
    """
    ship_package(prints.sparkSession)
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_masks(radius))))
    keyed = prints.select("node", "fingerprint", F.inline(keys))
    dealt = in_blocks(keyed, ["mask", "key"], "fingerprint", BLOCK)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = ["mask", "key", "low", "high"]
    dealt = dealt.select("mask", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            labels = np.arange(len(table))
            for a, b in close_pairs(table["fingerprint"].to_numpy().view(np.uint64), ends, radius):
                join_up(labels, a, b)
            nodes, own = table["node"].to_numpy(), np.flatnonzero(labels != np.arange(len(table)))
            return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[labels[own]])], ["a", "b"])

        kept: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*kept, batch])
            ends = _ends(table, task)
            last = int(np.searchsorted(ends, len(table)))  # the last key may go on in the next batch
            if last:
                yield linked(table.slice(0, last), ends[:last])
            kept = table.slice(last).combine_chunks().to_batches()
        if kept:
            table = pa.Table.from_batches(kept)
            yield linked(table, _ends(table, task))

    return dealt.repartition(*task).sortWithinPartitions(*task).mapInArrow(compare, "a bigint, b bigint")


def _ends(table: pa.Table, key: list[str]) -> np.ndarray:
    """For each row of a sorted table, where the rows with its key end."""
    new = np.zeros(max(0, len(table) - 1), bool)
    for column in (table[name].to_numpy() for name in key):
        new |= column[1:] != column[:-1]
    cuts = np.append(np.flatnonzero(new) + 1, len(table))
    return np.repeat(cuts, np.diff(cuts, prepend=0))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """For each row its ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Rows link if their fingerprints differ in at most ``radius`` bits. Ids
    are unique and not null; null and empty texts share the fingerprint zero
    and link like any other.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("fingerprint")), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("size")), "fingerprints")
    joined = components(links(prints.select("node", "fingerprint"), radius))
    classes = prints.join(joined, "node", "left").select("fingerprint", "size", F.coalesce("component", "node").alias("component_id"))
    return attach(rows, written(classes, "fingerprints"), "fingerprint", "size").select(F.col("id").alias(id_col), "fingerprint", "component_id")
