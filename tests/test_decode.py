"""Payload decoding, checked against a plain-Python decoder over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from linkpulse.functions.decode import decode_payload
from linkpulse.plans import queries
from linkpulse.schema import WIRE_FIELDS
from linkpulse.sources.topic import decode_records
from tests.conftest import _close, _norm

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z")
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _event_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    body = text[:-1] + "+00:00" if text.endswith("Z") else text
    if not re.search(r"[+-]\d{2}:\d{2}$", body):
        body += "+00:00"
    main, _, zone = body.rpartition("+") if "+" in body[10:] else (body[:-6], "-", body[-5:])
    if "." in main:
        head, frac = main.split(".")
        main = f"{head}.{frac[:6]:0<6}"
    sign = "-" if body[-6] == "-" else "+"
    try:
        parsed = dt.datetime.fromisoformat(main + sign + body[-5:])
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def plain_decode(value: bytes | None):
    """What one payload decodes to, written out by hand for the test."""
    if value is None:
        return (None,) * 7 + (None, None)
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 7 + (None, text)
    out, corrupt = [], False
    for wire, _, dtype in WIRE_FIELDS:
        v = obj.get(wire)
        kind = dtype.simpleString()
        if v is None:
            out.append(None)
        elif kind == "string":
            out.append(v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
        elif kind == "double":
            if isinstance(v, bool):
                out.append(None)
                corrupt = True
            elif isinstance(v, (int, float)):
                out.append(float(v))
            elif isinstance(v, str) and v in SPECIAL:
                out.append(SPECIAL[v])
            else:
                out.append(None)
                corrupt = True
        else:
            if isinstance(v, bool):
                out.append(v)
            else:
                out.append(None)
                corrupt = True
    return tuple(out) + (_event_time(out[0]), text if corrupt else None)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_decode_matches_plain_python(spark, folder, request):
    root = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(root, "kpi_topic.parquet")).to_pydict()
    expected = {
        (p, o): plain_decode(v)
        for p, o, v in zip(table["topic_partition"], table["msg_offset"], table["value"])
    }
    rows = queries.decode_readings(spark, root).collect()
    assert len(rows) == len(expected)
    for r in rows:
        got = tuple(_norm(x) for x in list(r)[2:])
        want = expected[(r["topic_partition"], r["msg_offset"])]
        assert _close(got, tuple(want)), f"{r['topic_partition']},{r['msg_offset']}: {got} != {want}"


# Made-up payloads for the test, one per decoding rule.
EDGE_CASES = [
    ('{"timestamp": "2026-07-01T11:00:03+01:00", "client_id": "c", "equipement_id": "d", '
     '"latence_ms": 10, "debit_mbps": 60.5, "disponibilite_pct": 99, "est_anomalie": false}'),
    '{"timestamp": "x", "latence_ms": "12,5", "debit_mbps": 1}',
    '{"latence_ms": "NaN", "debit_mbps": "Infinity", "disponibilite_pct": "-Infinity"}',
    '{"client_id": "a", "extra": 1, "fw_version": "1.2"}',
    '{"est_anomalie": "true"}',
    '{"est_anomalie": 1}',
    "",
    "plain text",
    '{"timestamp": "2026-11-02T00:00:01Z", "client_id": "Gr',
    '{"client_id": "a"} trailing',
    "[1, 2]",
    '{"timestamp": "2026-11-02 04:58:07"}',
    '{"timestamp": "2026-11-02"}',
    '{"timestamp": "2026-11-02T04:58:07"}',
    '{"timestamp": "2026-11-02T10:00:00Z\\n", "latence_ms": 1}',
    '{"timestamp": "2026-11-02T10:00:00\\n"}',
    '{"timestamp": "2026-11-02T10:00:00Z", "diag": {"a": {"b": "}"}}}',
    ' {"timestamp": "2026-11-02T10:00:00Z", "diag": "}"} ',
    '{"a": 1',
    '{}',
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(EDGE_CASES)], "i int, payload string")
    got = {r["i"]: tuple(_norm(x) for x in list(r)[1:]) for r in decode_payload(df, "payload", ["i"]).collect()}
    for i, text in enumerate(EDGE_CASES):
        want = plain_decode(text.encode())
        assert _close(got[i], tuple(want)), f"{text!r}: {got[i]} != {want}"
    assert got[0][7] == dt.datetime(2026, 7, 1, 10, 0, 3)
    assert got[6][8] == "" and got[7][8] == "plain text"
    assert got[1][3] is None and got[1][4] == 1.0 and got[1][8] is not None


def test_invalid_utf8_becomes_replacement_characters(spark):
    raw = b'{"client_id": "a\xff\xfeb", "latence_ms": 5}'
    df = spark.createDataFrame([(0, 1, raw)], "topic_partition int, msg_offset long, value binary")
    row = decode_records(df).first()
    assert row["client_id"] == "a��b"
    assert row["latency_ms"] == 5.0


def test_undecodable_messages_reasons(spark, odd):
    rows = queries.undecodable_messages(spark, odd).collect()
    decoded = {(r["topic_partition"], r["msg_offset"]): r for r in queries.decode_readings(spark, odd).collect()}
    assert rows
    for r in rows:
        d = decoded[(r["topic_partition"], r["msg_offset"])]
        if r["reason"] == "corrupt":
            assert d["corrupt_record"] is not None
        else:
            assert r["reason"] == "bad_time" and d["corrupt_record"] is None and d["event_time"] is None
    expected = sum(1 for d in decoded.values() if d["corrupt_record"] is not None or d["event_time"] is None)
    assert len(rows) == expected


@pytest.mark.parametrize(
    "text",
    [
        '{"client_id":"a"}{"client_id":"b"}',
        '{"client_id":"a"} junk}',
        "{'client_id':'a'}",
        '{"latence_ms":NaN}',
        '{"client_id":"a"}],[{"client_id":"b"}',
        '{"client_id":"a"},"x":{"client_id":"b"}',
        '[{"client_id":"a"}]',
        '"{}"',
    ],
)
def test_text_that_is_not_one_object_is_corrupt(spark, text):
    row = decode_payload(spark.createDataFrame([(text,)], "payload string")).first()
    assert row["corrupt_record"] == text
    assert all(v is None for k, v in row.asDict().items() if k != "corrupt_record")


def test_words_for_numbers(spark):
    rows = [(f'{{"client_id":"a","latence_ms":"{w}"}}',) for w in ["NaN", "Infinity", "-Infinity", "INF", "+INF", "-INF", "+Infinity"]]
    got = decode_payload(spark.createDataFrame(rows, "payload string")).collect()
    assert [math.isnan(got[0]["latency_ms"]), got[1]["latency_ms"], got[2]["latency_ms"]] == [True, math.inf, -math.inf]
    for row, (text,) in zip(got[3:], rows[3:]):
        assert (row["latency_ms"], row["client_id"], row["corrupt_record"]) == (None, "a", text)


def test_brackets_inside_an_object_are_fine(spark):
    text = '{"client_id":"a","diag":[{"x":1}]}'
    row = decode_payload(spark.createDataFrame([(text,)], "payload string")).first()
    assert (row["client_id"], row["corrupt_record"]) == ("a", None)
