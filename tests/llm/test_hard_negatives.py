"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import hard_negatives as hn

ROWS = "vec_id bigint, embedding array<double>, label int, score string, anchor string, id string"


def _expected(rows, is_anchor):
    usable = [(i, x, label) for i, x, label, *_ in rows if label is not None and x is not None and all(v is not None and abs(v) < float("inf") for v in x)]
    found = set()
    for anchor, x, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, y, other in usable if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [row for row in scored if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("spread", [1, 40])
@pytest.mark.parametrize("small", [False, True])
def test_all_negatives_are_found(spark, monkeypatch, spread, small):
    """With few values many scores tie; small blocks and samples take several rounds."""
    if small:
        for name, value in {"ANCHORS": 7, "TOGETHER": 3, "ROWS": 16, "SAMPLE": 20}.items():
            monkeypatch.setattr(hn, name, value)
    draw = random.Random(spread)
    centres = [[draw.randint(-spread, spread) for _ in range(12)] for _ in range(3)]
    rows = [(i, [float(c + draw.randint(-1, 1)) for c in centres[i % 3]], draw.randint(0, 3)) for i in range(200)]
    rows += [(300 + i, list(rows[i][1]), rows[i][2]) for i in range(0, 60, 2)]
    rows += [(400, None, 1), (410, [1.0] * 12, None), (420, [None, 1.0], 1), (430, [float("nan")] * 12, 1), (440, [float("inf")] * 12, 1), (450, [], 1), (460, [3.0, 1.0], 2), (470, [0.0] * 12, 0)]
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], ROWS).repartition(3)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) > 0
    assert {tuple(row) for row in got} == _expected(rows, lambda i: i % 10 == 0)


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", "", "")], ROWS)
    assert hn.hard_negatives(table, F.lit(False)).collect() == []
    assert hn.hard_negatives(table.where("false"), F.lit(True)).collect() == []
    assert hn.hard_negatives(table, F.lit(True)).collect() == []
