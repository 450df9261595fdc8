"""Hashed words of texts, and bounded samples of labelled documents to train on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.work import as_bytes

#: Bytes that are hashed at a time.
AT_ONCE = 1 << 20


def _powers(base: int) -> np.ndarray:
    """1, base, its square and so on, modulo 2**64."""
    factors = np.full(AT_ONCE + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_STEP = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))
#: Letters, digits and all bytes of other characters than ASCII.
_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The text and the 64-bit hash of every word of ``texts``, and of its first bytes as ``prefixes`` says.

    Words are runs of letters, digits and characters beyond ASCII. Hashes of
    words come first, then those of each length of prefix; words that aren't
    longer than a prefix have none. A word longer than ``AT_ONCE`` is hashed
    in parts, all of which count.
    """
    data, at = as_bytes(texts)
    word = _WORD[data]
    first, last = word.copy(), word.copy()
    filled = np.diff(at) > 0
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[at[:-1][filled]] = word[at[:-1][filled]]
    last[at[1:][filled] - 1] = word[at[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    owners, found = np.searchsorted(at, starts, "right") - 1, []
    begin = 0
    while begin < len(starts):
        # As many words as fit; a longer one is alone.
        low = starts[begin]
        stop = max(begin + 1, int(np.searchsorted(ends, low + AT_ONCE, "right")))
        a, b = starts[begin:stop] - low, np.minimum(ends[begin:stop] - low, AT_ONCE)
        sums = np.append(np.uint64(0), np.cumsum((data[low : low + b[-1]] + np.uint64(1)) * _UP[: b[-1]], dtype=np.uint64))
        for k, at_ in enumerate(range(low + AT_ONCE, ends[begin], AT_ONCE), 1):
            part = data[at_ : min(at_ + AT_ONCE, ends[begin])]
            sums[-1:] += np.sum((part + np.uint64(1)) * _UP[: len(part)], dtype=np.uint64, keepdims=True) * np.array([pow(_STEP, k * AT_ONCE, 1 << 64)], np.uint64)
        for k, size in enumerate((0, *prefixes)):
            long = np.flatnonzero(b - a > size)
            end = a[long] + size if size else b
            found.append((k, owners[begin:stop][long], ((sums[end] - sums[a[long]]) * _DOWN[a[long]] + np.uint64(k)) * np.uint64(0xD6E8FEB86659FD93)))
        begin = stop
    found.sort(key=lambda x: x[0])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])


def distinct(owners: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot of each owner once, in order."""
    keys = np.sort(owners.astype(np.int64) << 32 | slots.astype(np.int64))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys >> 32, keys & 0xFFFFFFFF


def held_out(id_col: str = "doc_id"):
    """Whether a row is left out of training: a third of all ids, by their checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents, or of all if there are fewer.

    Rows are drawn by a hash of their id from those that aren't held out.
    The drawn labels, whose number ``most`` bounds, are broadcast.
    """
    usable = labels.where(F.col(label_col).isNotNull() & ~held_out()).select("doc_id", F.col(label_col).cast("int").alias("label"))
    part = most / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < 1_000_000 * part).limit(2 * most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
