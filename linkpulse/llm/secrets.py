"""Secrets in texts: rules found through an index of trigrams, then verified.

From each rule's regular expression follows which trigrams a text must hold
for it to match. Each block of texts is indexed by those trigrams, and a rule
is only tried on the texts that hold its own. A rule without a mandatory
trigram is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.work import as_bytes, by_size
from linkpulse.session import ship_package

#: Kind, pattern, the group whose length counts, and its least length. A shorter match is dropped, but still
#: takes its place in the text. Letters of the first kind may be in either case.
BASE_RULES = [
    ("assign", rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", rb"AKIA[A-Z0-9]+", 0, 20),
    ("hex", rb"[0-9a-f]{24,}", 0, 24),
]
#: What may stand between the lines of a key: white space, also as escapes, and marks of quotes, comments and strings.
_GAP = rb"""(?:\s|\\+[nrt]|[>#"'+*|,])*+"""
#: A line of a key without an end line: a long run of base64, one with padding, or whatever base64 fills a line.
_KEY_LINE = (
    rb"(?:" + _GAP + rb"(?:[A-Za-z0-9+/]{20,}+={0,2}+|[A-Za-z0-9+/]++={1,2}+)(?![\w:@=/+-]|\.\w)"
    rb"""|["'+,\x20\t]*+(?:\r?\n|(?:\\+r)?\\+n)[>#"'*|\x20\t]*+[A-Za-z0-9+/]++={0,2}+(?=["'+,\x20\t]*+(?:[\r\n]|\\+[nr]|\Z)))"""
)
#: Further kinds with a form of their own. A private key goes on to its end line or, without one, as far as its lines do.
MORE_RULES = [
    (
        "private_key",
        rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        rb"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        rb"|(?:" + _GAP + rb"[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+" + _KEY_LINE + rb"++|)",
        0,
        0,
    ),
    ("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
    ("code_host", rb"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("chat_bot", rb"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("url_login", rb"://[^/\s:@]++:[^/\s:@]++@", 0, 0),
]
RULES = [*BASE_RULES, *MORE_RULES]
#: Spellings of a stretch of a pattern that are told apart; with more it counts as unknown.
SPELLINGS = 64

#: Alternatives of which one must hold: all trigrams of a spelling.
Clause = list[frozenset[bytes]]


def trigram_query(pattern: bytes) -> list[Clause]:
    """What a text must hold, in lower case, for ``pattern`` to match; no clause if nothing is certain."""
    clauses: list[Clause] = []

    def close(spellings: set[bytes]) -> set[bytes]:
        if min(map(len, spellings)) >= 3:
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(spellings)])
        return {b""}

    def spelled(item: tuple) -> set[bytes] | None:
        """All spellings of an item, or None if there are too many."""
        kind, value = item
        if kind is parser.LITERAL:
            return {bytes([value]).lower()}
        if kind is parser.IN and all(k is parser.LITERAL for k, _ in value):
            return {bytes([v]).lower() for _, v in value}
        if kind is parser.SUBPATTERN:
            return spelled_all(value[3])
        if kind is parser.BRANCH:
            found = [spelled_all(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind is parser.MAX_REPEAT and value[1] <= 1:
            inner = spelled_all(value[2])
            return None if inner is None else inner | ({b""} if value[0] == 0 else set())
        return None

    def spelled_all(items: Iterable[tuple]) -> set[bytes] | None:
        found = {b""}
        for item in items:
            more = spelled(item)
            if more is None or len(found) * len(more) > SPELLINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    run = {b""}
    for item in parser.parse(pattern):
        more = spelled(item)
        if more is None:
            run = close(run)
        elif len(run) * len(more) > SPELLINGS:
            run = close(run) and more
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return clauses


class Index:
    """Which texts of a block hold which of the wanted trigrams."""

    def __init__(self, wanted: list[bytes]):
        self.number = {trigram: i for i, trigram in enumerate(wanted)}
        self.slots = np.zeros(1 << 24, np.uint8)
        for trigram, i in self.number.items():
            self.slots[int.from_bytes(trigram, "big")] = i + 1
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def postings(self, texts: pa.Array) -> np.ndarray:
        data, at = as_bytes(texts)
        held = np.zeros((len(self.number), len(texts)), bool)
        low = self.lower[data].astype(np.int32)
        slots = self.slots[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        places = np.flatnonzero(slots)
        held[slots[places] - 1, np.searchsorted(at, places, "right") - 1] = True
        return held

    def candidates(self, query: list[Clause], held: np.ndarray) -> np.ndarray:
        """Texts that fulfil the query: the postings of a spelling intersected, those of alternatives united."""
        found = np.ones(held.shape[1], bool)
        for clause in query:
            found &= np.any([held[[self.number[t] for t in trigrams]].all(0) for trigrams in clause], axis=0)
        return np.flatnonzero(found)


@lru_cache(maxsize=1)
def _plan() -> tuple[list[list[Clause]], Index, list[re.Pattern[bytes]]]:
    queries = [trigram_query(pattern) for _, pattern, *_ in RULES]
    wanted = sorted({t for query in queries for clause in query for spelling in clause for t in spelling})
    return queries, Index(wanted), [re.compile(pattern) for _, pattern, *_ in RULES]


def find(texts: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """By the number of a text: start, rule and end of its secrets, in bytes and in order."""
    queries, index, patterns = _plan()
    held, found = index.postings(texts), {}
    for rule, (query, pattern) in enumerate(zip(queries, patterns)):
        _, _, group, least = RULES[rule]
        for k in index.candidates(query, held).tolist():
            for match in pattern.finditer(texts[k].as_py()):
                if match.end(group) - match.start(group) >= least:
                    found.setdefault(k, []).append((match.start(), rule, match.end()))
    return {k: sorted(spans) for k, spans in found.items()}


def redacted(text: bytes, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each secret replaced by its kind; of overlapping ones the first names the stretch."""
    parts, done = [], 0
    for start, rule, end in spans:
        if start >= done:
            parts += [text[done:start], b"<" + RULES[rule][0].encode() + b">"]
        done = max(done, end)
    return b"".join([*parts, text[done:]]).decode("utf-8", "replace")


def secrets(text: Column) -> Column:
    """Secrets in each whole text: ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive) and ``redacted``.

    Spans are in order of start, then of the rules. ``redacted`` is the text
    with the secrets taken out, or null if it has none. Null text has none.
    """
    ship_package(SparkSession.active())
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    result = pa.struct([("spans", pa.list_(span)), ("redacted", pa.string())])

    @F.arrow_udf("spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for part in by_size(texts):
            found = find(part)
            for k in range(len(part)):
                if k not in found:
                    rows.append({"spans": [], "redacted": None})
                    continue
                data = part[k].as_py()
                points = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)).tolist()
                spans = [{"kind": RULES[rule][0], "start": points[a], "end": points[b]} for a, rule, b in found[k]]
                rows.append({"spans": spans, "redacted": redacted(data, found[k])})
        return pa.array(rows, result)

    return scan(F.coalesce(text.cast("binary"), F.lit(b"")))
