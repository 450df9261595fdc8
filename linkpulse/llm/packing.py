"""Packing documents into training sequences of a fixed length.

Best-fit packing with a local search: after each document has gone to the
fullest sequence with room for it, documents are moved and exchanged between
underfull sequences, one for one or two for one. Each step raises the sum of
squared fill, which drives the emptiest sequences to nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.work import unused, written
from linkpulse.session import ship_package

#: Tokens that one task packs at a time.
TOKENS_PER_GROUP = 4_000_000
#: One in so many sequences of a group, the emptiest, is packed again with those of other groups.
AGAIN = 2
#: Effort of the local search: passes, bins that one may give to, and items of a bin that are tried in pairs.
PASSES, NEAR, PAIRED = 4, 8, 24


def pieces(docs: DataFrame, ids: Column, most: int) -> DataFrame:
    """Cut binary token ids of more than ``most`` tokens into pieces of that length; the last may be shorter.

    Keeps the columns of ``docs`` and adds ``piece`` (from 0), ``start``
    (tokens before it), ``length`` and ``ids``. No ids give no piece.
    """
    cut = docs.withColumn("ids", ids).withColumn("start", F.explode(F.sequence(F.lit(0), F.octet_length("ids") - 1, F.lit(4 * most))))
    cut = cut.withColumn("ids", F.expr(f"substring(ids, start + 1, {4 * most})"))
    return cut.select(
        *docs.columns,
        (F.col("start") / (4 * most)).cast("int").alias("piece"),
        (F.col("start") / 4).cast("long").alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Items in descending order of length, each to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(free, (lengths[item], 0))
        if at == len(free):
            bins.append([item])
            left, bin_ = room - lengths[item], len(bins) - 1
        else:
            left, bin_ = free.pop(at)
            bins[bin_].append(item)
            left -= lengths[item]
        if left:
            insort(free, (left, bin_))
    return bins


def _step(big: list[int], small: list[int], lengths: list[int], free: int) -> tuple[list[int], list[int]] | None:
    """Items to swap so that the fuller bin, with ``free`` tokens left, gains most; None if it can't gain.

    Tries one item for none, one for one, two for one and one for two.
    """
    best, gain = None, 0
    singles = sorted((lengths[i], i) for i in small)
    offers = singles + [(a + b, i, j) for (a, i), (b, j) in combinations(singles[:PAIRED], 2)]
    offers.sort()
    sizes = [x[0] for x in offers]
    for returned in [(), *((i,) for i in big)]:
        back = sum(lengths[i] for i in returned)
        at = bisect_left(sizes, back + free + 1) - 1
        if at >= 0 and sizes[at] - back > gain:
            best, gain = (list(returned), list(offers[at][1:])), sizes[at] - back
    pairs = sorted((lengths[a] + lengths[b], a, b) for a, b in combinations(sorted(big, key=lengths.__getitem__)[:PAIRED], 2))
    for size, item in singles:
        at = bisect_left(pairs, (size - free, -1, -1))
        if at < len(pairs) and size - pairs[at][0] > gain:
            best, gain = (list(pairs[at][1:]), [item]), size - pairs[at][0]
    return best


def improve(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Local search: fill the fuller of two underfull bins from the emptier one.

    Each bin gives to the ``NEAR`` next fuller ones, which have the most room.
    Ends after ``PASSES`` over all bins, when no step helps, or at once when
    no packing could have fewer bins.
    """
    fewest = -(-sum(lengths) // room)
    fill = {k: sum(lengths[i] for i in items) for k, items in enumerate(bins)}
    for _ in range(PASSES):
        moved = False
        underfull = sorted((k for k in fill if fill[k] < room), key=lambda k: (fill[k], k))
        for at, small in enumerate(underfull):
            if len(fill) == fewest:
                break
            for big in underfull[at + 1 : at + 1 + NEAR]:
                if big not in fill or small not in fill or fill[big] < fill[small] or fill[big] == room:
                    continue
                while small in fill and (step := _step(bins[big], bins[small], lengths, room - fill[big])):
                    back, given = step
                    bins[big] = [i for i in bins[big] if i not in back] + given
                    bins[small] = [i for i in bins[small] if i not in given] + back
                    gain = sum(lengths[i] for i in given) - sum(lengths[i] for i in back)
                    fill[big] += gain
                    fill[small] -= gain
                    moved = True
                    if not bins[small]:
                        del fill[small]
        if not moved:
            break
    return [bins[k] for k in sorted(fill)]


def _packer(order: list[str], most: int, level: int, groups: int, group: str, done: str) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group; sequences of all groups and levels get different numbers.

    ``group`` and ``done`` name the columns of a row's group and of whether its sequence stays.
    """

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns=group).sort_values(order, ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improve(best_fit(lengths, most), lengths, most)
        at, offset = np.concatenate(bins), []
        for items in bins:
            offset += np.cumsum([0, *(lengths[i] for i in items[:-1])]).tolist()
        bin_ = np.repeat(np.arange(len(bins)), list(map(len, bins)))
        fill = np.array([sum(lengths[i] for i in items) for items in bins])
        again = np.argsort(fill, kind="stable")[: -(-len(bins) // AGAIN)]
        stays = (fill == most) | (groups == 1) | ~np.isin(np.arange(len(bins)), again)
        numbers = (bin_ * groups + int(key[0])) * 64 + level
        return rows.iloc[at].assign(sequence_id=numbers, offset=offset, **{done: stays[bin_]})

    return fit


def pack(rows: DataFrame, order: list[str], most: int, tokens_per_group: int = TOKENS_PER_GROUP) -> DataFrame:
    """Put ``rows`` into as few sequences of ``most`` tokens as it can.

    ``rows`` has a ``length`` of 1 to ``most`` and unique values in the
    columns ``order``, which settle ties. Adds ``sequence_id`` and ``offset``,
    the place of a row in its sequence, without gaps. Extra columns stay.

    Rows are dealt out over groups of about ``tokens_per_group`` tokens, one
    task each. The emptiest sequences of each group are then packed again,
    together with those of other groups, until one group is left. There are
    at most half as many groups each time.
    """
    spark = rows.sparkSession
    ship_package(spark)
    names = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    left = written(rows.select(*names), "packing")
    group, done = unused(left, "group"), unused(left, "done")
    schema = left.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(False).alias(done)).schema
    parts, level, groups = [], 0, 1 << 40
    while True:
        groups = max(1, min(groups // 2, round((left.agg(F.sum("length")).first()[0] or 0) / tokens_per_group)))
        dealt = left.withColumn(group, F.pmod(F.xxhash64(*order, F.lit(level)), F.lit(groups)))
        packed = written(dealt.groupBy(group).applyInPandas(_packer(order, most, level, groups, group, done), schema), "packing")
        parts.append(packed.where(F.col(done)).drop(done))
        if groups == 1:
            break
        left, level = packed.where(~F.col(done)).select(*names), level + 1
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
