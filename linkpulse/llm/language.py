"""Language of texts by the rank order of their most frequent n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkpulse.llm.work import as_bytes, by_size
from linkpulse.session import ship_package

#: Length in bytes of the longest n-grams.
LONGEST = 4
#: N-grams in a profile, of a language or of a text.
RANKS = 300
#: Shares that the n-grams of a language are ranked in before they are ranked together.
SHARES = 64
#: Bytes whose n-grams are counted at a time.
AT_ONCE = 1 << 19
#: The language of texts without a letter.
UNKNOWN = "und"

#: By language, the n-grams of its profile, most frequent first.
Profiles = dict[str, list[int]]


def letters(text: Column) -> Column:
    """``text`` in lower case, each run of other characters than letters as a space, and one at either end.

    Marks stay with their letters; a text without a letter has none.
    """
    text = F.when(text.rlike(r"\p{L}"), F.lower(text))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " ")), F.lit(" ")).cast("binary")


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or its counts added up."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def ngrams(texts: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams inside the words of ``texts``, with the spaces around them, counted by owner.

    Returns ``owner << 32 | n-gram`` in ascending order and the counts; an
    n-gram is the number that its bytes spell.
    """
    data, at = as_bytes(texts)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(data), AT_ONCE):
        window = data[start : start + AT_ONCE + LONGEST - 1].astype(np.int64)
        n = min(AT_ONCE, len(data) - start)
        text = np.searchsorted(at, np.arange(start, start + n), "right") - 1
        room, owner = at[text + 1] - np.arange(start, start + n), owners[text] << 32
        space = window == 32
        grams, inner, keys = window[:n], np.zeros(n, bool), [owner[~space[:n]] | window[:n][~space[:n]]]
        for size in range(2, LONGEST + 1):
            m = min(n, len(window) - size + 1)
            if size > 2:
                inner = inner[:m] | space[size - 2 : size - 2 + m]
            grams = grams[:m] << 8 | window[size - 1 : size - 1 + m]
            valid = ~inner[:m] & (room[:m] >= size) & (grams != 0x2020)  # two spaces hold no word
            keys.append(owner[:m][valid] | grams[valid])
        found.append(_summed(np.concatenate(keys)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found)))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """The most frequent n-grams of each language over the whole of ``docs``; rows without a language don't count.

    The driver receives ``RANKS`` n-grams for each language.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), letters(F.col(text_col)).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            owners = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
            done = 0
            for part in by_size(batch["text"]):
                more = ngrams(part, owners[done : done + len(part)])
                keys, counts = _summed(np.append(keys, more[0]), np.append(counts, more[1]))
                done += len(part)
        if len(keys):
            lang = pa.array(list(names)).take(pa.array(keys >> 32))
            yield pa.RecordBatch.from_arrays([lang, pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["lang", "gram", "n"])

    grams = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # First among shares of a language's n-grams, so that its last ranking sees at most SHARES * RANKS rows.
    for keys in (["lang", F.pmod(F.xxhash64("gram"), F.lit(SHARES))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "gram"))
        grams = grams.withColumn("rank", rank).where(F.col("rank") <= RANKS)
    profiles: Profiles = {}
    for lang, gram, _ in sorted(grams.select("lang", "gram", "rank").collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(lang, []).append(gram)
    return profiles


def distances(keys: np.ndarray, counts: np.ndarray, texts: int, profiles: Profiles) -> np.ndarray:
    """Out-of-place distance of each text to each profile, from 0 (same order) to 1 (nothing in common).

    An n-gram of the text is as far off as its ranks differ, or ``RANKS`` if
    the profile lacks it.
    """
    owner = keys >> 32
    order = np.argsort(owner << 32 | (0xFFFFFFFF - counts), kind="stable")  # ties stay in order of the n-gram
    owner, grams = owner[order], keys[order] & 0xFFFFFFFF
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    owner, grams, rank = (x[rank < RANKS] for x in (owner, grams, rank))
    size = np.maximum(1, np.bincount(owner, minlength=texts))
    off = np.empty((texts, len(profiles)))
    for k, profile in enumerate(profiles.values()):
        sorted_ = np.argsort(profile)
        known = np.array(profile)[sorted_]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        apart = np.where(known[at] == grams, np.abs(sorted_[at] - rank), RANKS)
        off[:, k] = np.bincount(owner, apart, texts) / size / RANKS
    return off


def language(text: Column, profiles: Profiles) -> Column:
    """The language with the nearest profile as a struct of ``lang`` and ``score``, 1 less its distance.

    Texts without a letter, null ones among them, are ``und`` with score 0.
    """
    ship_package(SparkSession.active())
    names = [*profiles, UNKNOWN]

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for part in by_size(texts):
            keys, counts = ngrams(part, np.arange(len(part)))
            off = np.ones((len(part), len(names)))
            if profiles:
                off[:, :-1] = distances(keys, counts, len(part), profiles)
            best.append(np.where(np.bincount(keys >> 32, minlength=len(part)) > 0, off.argmin(1), len(profiles)))
            score.append(1 - off[np.arange(len(part)), best[-1]])
        if not best:
            return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["lang", "score"])

    return nearest(letters(text))
