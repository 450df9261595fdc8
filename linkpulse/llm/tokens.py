"""Token ids of texts as columns: word BPE, and byte-level BPE by dynamic programming over prefixes.

Ids are a binary column of little-endian unsigned 32-bit integers, which
Spark's ``substring``, ``crc32`` and ``sha2`` take as they are.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.work import as_bytes, by_size, ragged
from linkpulse.session import ship_package

#: Split pattern of the byte-level rank files; each match is encoded by itself.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Split pattern of the word vocabulary, whose white space is dropped.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: Encoded stretches of text that a Python worker remembers before it starts afresh, and the most bytes of one;
#: longer ones hardly come again, and texts without spaces would fill the memory.
REMEMBERED, MOST_BYTES = 800_000, 64

#: Bytes that surely start a character other than white space.
_STARTS = np.ones(256, bool)
_STARTS[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def stretches(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cut texts before single spaces that a word follows: distinct stretches, their sequence, and how many each text has.

    Both split patterns always cut there, so stretches can be encoded apart.
    """
    data, at = as_bytes(texts)
    filled = np.diff(at) > 0
    first = np.zeros(len(data), bool)
    first[:-1] = (data[:-1] == 32) & _STARTS[data[1:]]
    first[at[1:][filled] - 1] = False  # the next text starts there, not a word
    first[at[:-1][filled]] = True
    cuts = np.flatnonzero(first)
    ends = np.append(cuts, len(data)).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.diff(np.searchsorted(cuts, at))


class Remembering:
    """Encodes arrays of texts.

    ``split`` cuts a stretch into pieces that are encoded apart, and
    ``encode`` turns a piece into its ids. A piece is remembered like a
    stretch of its own, so a word is encoded once whatever follows it.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[bytes], list[int]]):
        self.split, self.encode = split, encode
        self.known: dict[bytes, bytes] = {}

    def _ids(self, stretch: bytes) -> bytes:
        found, known = [], self.known
        for piece in self.split(stretch.decode("utf-8", "replace")):
            piece = piece.encode()
            ids = known.get(piece)
            if ids is None:
                ids = array("I", self.encode(piece)).tobytes()
                if len(piece) <= MOST_BYTES:
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        distinct, order, counts = stretches(texts)
        known, found = self.known, []
        for stretch in distinct:
            ids = known.get(stretch)
            if ids is None:
                ids = self._ids(stretch)
                if len(stretch) <= MOST_BYTES:
                    known[stretch] = ids
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), "<u4")
        lengths = sizes[order]
        ids = flat[ragged((np.cumsum(sizes) - sizes)[order], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))] * 4
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


#: Later than any merge.
NEVER = 1 << 40


class PrefixBpe:
    """Byte pair encoding that stores, for each prefix of a text, the last token of its encoding.

    The encoding of a prefix ends in exactly one token, and two neighbours in
    an encoding can be checked by themselves. So the last token of a longer
    prefix is the one whose left neighbour, already known, it can follow. A
    text can therefore be appended to or edited without encoding it anew.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = [b""] * (max(ranks.values()) + 1)
        #: When merging makes a token: bytes are there from the start, some tokens never come about.
        self.made = [NEVER] * len(self.text)
        #: The two tokens that a token is merged from.
        self.halves = [(0, 0)] * len(self.text)
        for token, rank in sorted(ranks.items(), key=lambda x: (len(x[0]) > 1, x[1])):
            self.text[rank] = token
            if len(token) == 1:
                self.made[rank] = -1
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if self.made[left] < rank and self.made[right] < rank and self.follows(left, right, rank):
                    self.made[rank], self.halves[rank] = rank, (left, right)
                    break
        #: What tokens begin with.
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        self.matches: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}

    def follows(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merges of a rank below ``until`` leave ``left`` and ``right`` side by side.

        Goes back in time: whichever of the two came about later is undone,
        and what then lay at the border must not have merged across it first.
        """
        text, made, halves, find = self.text, self.made, self.halves, self.ranks.get
        while find(text[left] + text[right], NEVER) >= until:
            if made[left] > made[right]:
                until, left = made[left], halves[left][1]
            elif made[right] >= 0:  # of equal merges the left one comes first
                until, right = made[right] + 1, halves[right][0]
            else:
                return True
        return False

    def match(self, seen: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest ending of ``seen`` that a token begins with; and length and rank of all tokens that end it, longest first."""
        endings = [seen[k:] for k in range(len(seen))]
        open_ = next((x for x in endings if x in self.beginnings), b"")
        found = [(len(x), self.ranks[x]) for x in endings if x in self.ranks]
        return open_, [(size, token) for size, token in found if self.made[token] < NEVER]

    def extend(self, text: bytes, last: list[int]) -> list[int]:
        """Continue ``last``, the last tokens of the first prefixes of ``text``, to all of its prefixes."""
        matches, pairs, done = self.matches, self.pairs, len(last)
        for remembered in (matches, pairs):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        open_ = self.match(text[max(0, done - self.longest) : done])[0] if done else b""
        for end in range(done, len(text)):
            seen = open_ + text[end : end + 1]
            found = matches.get(seen)
            if found is None:
                found = matches[seen] = self.match(seen)
            open_, fitting = found
            for size, token in fitting:  # mostly the longest is right
                if size > end:
                    break
                pair = last[end - size] << 32 | token
                valid = pairs.get(pair)
                if valid is None:
                    valid = pairs[pair] = self.follows(last[end - size], token)
                if valid:
                    break
            last.append(token)
        return last

    def edit(self, text: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``text[start:end]`` by ``new``; encodes only until old and new last tokens agree again."""
        edited, result = text[:start] + new + text[end:], last[:start]
        shift, agreed = len(edited) - len(text), 0
        while len(result) < len(edited) and agreed < self.longest:
            self.extend(edited[: len(result) + 1], result)
            old = len(result) - 1 - shift
            agreed = agreed + 1 if old >= end and last[old] == result[-1] else 0
        return edited, result + last[len(result) - shift :] if len(result) < len(edited) else result

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding, read off backwards."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.text[last[end - 1]])
        return found[::-1]

    def encode(self, text: bytes) -> list[int]:
        whole = self.ranks.get(text)
        return [whole] if whole is not None else self.tokens(self.extend(text, []))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def byte_level(data: bytes) -> Remembering:
    """Encoder by a rank file."""
    return Remembering(regex.compile(BYTE_LEVEL_SPLIT).findall, PrefixBpe(read_ranks(data)).encode)


def _printable() -> dict[int, str]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def word_level(data: bytes) -> Remembering:
    """Encoder by a tokenizer file with lower-case words that end in a word mark."""
    from tokenizers import Tokenizer

    model, find, shown = Tokenizer.from_str(data.decode()).model, regex.compile(WORD_SPLIT).findall, _printable()

    def split(stretch: str) -> list[str]:
        text = unicodedata.normalize("NFC", stretch)
        # Letter by letter: a final sigma is not a letter of its own here.
        return find("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def encode(piece: bytes) -> list[int]:
        plain = piece.isalnum()  # of ASCII letters and digits only
        return [token.id for token in model.tokenize(piece.decode() if plain else "".join(shown[b] for b in piece))]

    return Remembering(split, encode)


@lru_cache(maxsize=2)
def _encoder(kind: str, digest: str, value: Callable[[], bytes]) -> Remembering:
    return {"bytes": byte_level, "words": word_level}[kind](value())


class _Shipped:
    """A vocabulary file sent to the executors; equal files are equal, so that workers keep their encoder."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.digest, self.sent = hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Shipped) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def __call__(self) -> bytes:
        return self.sent.value


def _encoded(kind: str, text: Column, path: str) -> Column:
    spark = SparkSession.active()
    ship_package(spark)
    file = _Shipped(spark, path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(kind, file.digest, file)
        return pa.array([ids for part in by_size(texts) for ids in encoder(part)], pa.binary())

    return encode(F.coalesce(text.cast("binary"), F.lit(b"")))


def byte_ids(text: Column, path: str) -> Column:
    """Byte-level BPE ids of each whole text by the rank file at ``path``; none for null or empty text."""
    return _encoded("bytes", text, path)


def word_ids(text: Column, path: str) -> Column:
    """Word BPE ids of each whole text by the tokenizer file at ``path``; none for null or empty text."""
    return _encoded("words", text, path)


@lru_cache(maxsize=2)
def _spelling(digest: str, value: Callable[[], bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = sorted((rank, token) for token, rank in read_ranks(value()).items())
    sizes = np.zeros(tokens[-1][0] + 1, np.int64)
    for rank, token in tokens:
        sizes[rank] = len(token)
    return np.frombuffer(b"".join(t for _, t in tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def decoded(ids: Column, path: str) -> Column:
    """The bytes that ids of :func:`byte_ids` stand for; null ids give null."""
    spark = SparkSession.active()
    ship_package(spark)
    file = _Shipped(spark, path)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        spelled, starts, sizes = _spelling(file.digest, file)
        found = []
        for row in rows:
            tokens = np.frombuffer(row.as_py() or b"", "<u4")
            found.append(spelled[ragged(starts[tokens], sizes[tokens])].tobytes() if row.is_valid else None)
        return pa.array(found, pa.binary())

    return decode(ids)
