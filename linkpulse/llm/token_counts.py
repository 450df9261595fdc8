"""Number of tokens of texts, counted by a finite-state transducer instead of encoding them.

A word vocabulary is compiled into a deterministic transducer over the bytes
of words. Each transition says how many more tokens are certain by then. Texts
are cut into chunks that run side by side, and what a chunk does to a state is
composed with what the chunks before it did.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.tokens import _Shipped as Shipped
from linkpulse.llm.work import by_size
from linkpulse.session import ship_package

#: Bytes of texts that are counted together, and of a chunk of them.
AT_ONCE, CHUNK = 1 << 21, 256
#: States that a worker keeps before it compiles afresh; each takes about 1 KB with its transitions.
MOST_STATES = 200_000
#: Added to the last byte of a word, which has symbols of its own.
LAST = 256
#: The state before a word, and that of a chunk until its first word ends.
START, UNKNOWN = 0, 1
#: Chunks of fewer running words are followed one by one.
FEW = 8
#: Kinds of characters for splitting texts into words.
SPACE, LETTER, DIGIT, OTHER = range(4)


class Transitions:
    """Numbers by key, looked up for many keys at once: a hash table in two arrays."""

    def __init__(self, bits: int = 16):
        self.bits, self.size = bits, 0
        self.keys, self.values = np.full(1 << bits, -1), np.full(1 << bits, -1, np.int32)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free place where it would be."""
        spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        slots = spread.astype(np.int64)
        there = self.keys.take(slots)
        taken = np.flatnonzero((there != keys) & (there >= 0))
        while len(taken):
            slots[taken] = slots[taken] + 1 & len(self.keys) - 1
            there = self.keys.take(slots[taken])
            taken = taken[(there != keys[taken]) & (there >= 0)]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        return self.values.take(self.slot(keys))

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct new keys."""
        if 4 * (self.size + len(keys)) > len(self.keys):
            bigger, known = Transitions(self.bits + 1), self.keys >= 0
            while 4 * (self.size + len(keys)) > len(bigger.keys):
                bigger = Transitions(bigger.bits + 1)
            bigger.add(self.keys[known], self.values[known])
            self.bits, self.keys, self.values, self.size = bigger.bits, bigger.keys, bigger.values, bigger.size
        self.size += len(keys)
        while len(keys):
            slots = self.slot(keys)
            _, chosen = np.unique(slots, return_index=True)  # of keys with the same place one gets it at a time
            self.keys[slots[chosen]], self.values[slots[chosen]] = keys[chosen], values[chosen]
            keys, values = np.delete(keys, chosen), np.delete(values, chosen)


class Transducer:
    """Counts the tokens of words by a vocabulary of merges.

    After some bytes of a word, its next token can only begin at a place whose
    ending a token begins with. A state therefore holds those endings, each
    with the last token before it and the number of tokens that lead there,
    less the smallest such number, which is certain and has been counted.
    States and transitions are compiled when a text first needs them.
    """

    def __init__(self, tokenizer: dict):
        model, suffix = tokenizer["model"], tokenizer["model"]["end_of_word_suffix"]
        self.special = [token["content"] for token in tokenizer["added_tokens"]]
        symbols = {shown: chr(byte) for byte, shown in _shown_bytes().items()}

        def spelled(token: str) -> str:
            plain = token.removesuffix(suffix)
            text = "".join(map(symbols.__getitem__, plain))
            return text if plain == token else text[:-1] + chr(ord(text[-1]) + LAST)

        pairs = [tuple(map(spelled, pair.split(" ") if isinstance(pair, str) else pair)) for pair in model["merges"]]
        #: When a pair of tokens merges, and the pair that a token was merged from.
        self.merges = {pair: rank for rank, pair in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for rank, (a, b) in enumerate(pairs)}
        self.texts = {token: token for token in self.made}
        #: What tokens begin with, each text once.
        self.begun = {token[:k]: token[:k] for token in self.made for k in range(1, len(token))}
        self.fresh()

    def fresh(self) -> None:
        """Forget all states but the first two."""
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        #: By state and symbol: the next state << 8 | tokens counted.
        self.transitions = Transitions()
        self._number((("", "", 0),))
        self._number(())

    def _number(self, state: tuple) -> int:
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        return found

    def neighbours(self, left: str, right: str) -> bool:
        """Whether two tokens stay side by side: no merge across their border comes before those that made them."""
        until = len(self.merges)
        while self.merges.get((left, right), until) >= until:
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                until, left = made_left[0], made_left[2]
            elif made_right:  # of merges at the same time the left one comes first
                until, right = made_right[0] + 1, made_right[1]
            else:
                return True
        return False

    def compile(self, state: int, symbol: int) -> int:
        """The transition from ``state`` by ``symbol``."""
        if state == UNKNOWN:
            return (START if symbol >= LAST else UNKNOWN) << 8
        seen = [(ending + chr(symbol), last, count) for ending, last, count in self.states[state]]
        for token, last, count in seen:
            if (len(token) == 1 or token in self.made) and (not last or self.neighbours(last, token)):
                break
        if symbol >= LAST:
            return START << 8 | count + 1
        places = [(self.begun[ending], last, count) for ending, last, count in seen if ending in self.begun]
        places.append(("", self.texts.get(token, token), count + 1))
        certain = min(count for *_, count in places)
        return self._number(tuple((ending, last, count - certain) for ending, last, count in places)) << 8 | certain

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The transitions of many states at once."""
        keys = states * (2 * LAST) + symbols
        found = self.transitions.get(keys)
        if found.min() < 0:
            new = np.unique(keys[found < 0])
            self.transitions.add(new, np.array([self.compile(*divmod(key, 2 * LAST)) for key in new.tolist()], np.int32))
            found = self.transitions.get(keys)
        return found

    def counted(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens that become certain at each symbol of words end to end.

        Every chunk first runs from an unknown state, which ends with its
        first word: such a chunk leads to one state whatever came before. The
        scan over chunks then only has to carry that state into the next
        chunk, up to the end of the word there, however many chunks it spans.
        """
        chunks = -(-len(symbols) // CHUNK)
        padded = np.full(chunks * CHUNK, LAST, np.int64)
        padded[: len(symbols)] = symbols
        columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        counts, states = np.zeros((CHUNK, chunks), np.uint8), np.full(chunks, UNKNOWN)
        for at, column in enumerate(columns):
            found = self.step(states, column)
            counts[at], states = found & 255, (found >> 8).astype(np.int64)
        counts = np.ascontiguousarray(counts.T).ravel()
        entered = np.append(START, states[:-1])
        at = np.flatnonzero(entered != UNKNOWN)
        states, at = entered[at], at * CHUNK
        while len(at) > FEW:
            found = self.step(states, padded[at])
            counts[at] = found & 255
            going = padded[at] < LAST
            states, at = (found[going] >> 8).astype(np.int64), at[going] + 1
        known: dict[tuple[int, int], int] = {}
        for state, place in zip(states.tolist(), at.tolist()):
            symbol = START
            while symbol < LAST:
                symbol = padded.item(place)
                found = known.get((state, symbol))
                if found is None:
                    found = known[state, symbol] = self.compile(state, symbol)
                counts[place], state, place = found & 255, found >> 8, place + 1
        return counts[: len(symbols)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.fresh()
        total = np.zeros(len(texts), np.int64)
        plain = []
        for k, text in enumerate(texts):
            for token in self.special:  # counts as one, and parts words like white space
                if token in text:
                    total[k] += text.count(token)
                    text = text.replace(token, "\n")
            plain.append(_normal(text) + "\n")
        symbols, ends = word_symbols(plain)
        sums = np.append(0, np.cumsum(self.counted(symbols), dtype=np.int64))
        return total + np.diff(sums[np.append(0, ends)])


def _shown_bytes() -> dict[int, str]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


def _normal(text: str) -> str:
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    # Letter by letter: a final sigma is not a letter of its own here.
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character by its code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.findall(pattern, every):
            kinds[[ord(c) for c in run]] = kind
    return kinds


def word_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words of ``texts``, the last of each word marked, and where each text ends.

    Words are runs of letters, single digits, runs of other characters, and
    the endings 's, 't, 'm, 'd, 're, 've and 'll at the start of a run. Each
    text ends in white space.
    """
    joined = "".join(texts)
    data = np.frombuffer(joined.encode(), np.uint8)
    points = data if len(data) == len(joined) else np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[points]
    first = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == DIGIT)
    quotes = np.flatnonzero(first & (points == ord("'")))
    after = np.stack([points[np.minimum(quotes + k, len(points) - 1)] for k in (1, 2)])
    one = np.isin(after[0], [ord(c) for c in "stmd"])
    two = np.any([(after[0] == ord(a)) & (after[1] == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    first[quotes[one | two] + 1] = False
    first[quotes[one] + 2] = first[quotes[two] + 3] = True  # at the latest the white space at the end
    ends = np.cumsum([len(text) for text in texts]) - 1
    if points is not data:
        sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.cumsum(sizes) - sizes
        starts = np.zeros(len(data), bool)
        starts[at[first]] = True
        first, kinds, ends = starts, np.repeat(kinds, sizes), at[ends]
    word = kinds != SPACE
    symbols, first = data[word].astype(np.int64), first[word]
    symbols[np.append(first[1:], True)[: len(symbols)]] += LAST
    return symbols, np.cumsum(word)[ends]


@lru_cache(maxsize=1)
def _transducer(digest: str, value) -> Transducer:
    return Transducer(json.loads(value()))


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each whole text by the word vocabulary (a tokenizer file) at ``path``; 0 for null.

    Special tokens spelt out in a text count as one token each. None are added.
    """
    spark = SparkSession.active()
    ship_package(spark)
    file = Shipped(spark, path)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        transducer = _transducer(file.digest, file)
        found = [transducer(part.to_pylist()) for part in by_size(texts, AT_ONCE)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return count(F.coalesce(text, F.lit("")))
