"""Each query with SQL stating its result gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from linkpulse.plans import queries
from linkpulse.plans.sql import expected_sql
from tests.conftest import assert_same_rows, duck_rows

ORDERED = {"metric_series", "forecast_series", "silver_profile"}
POSITIONED = {"client_list", "device_list", "silver_preview", "availability_ranking", "outliers_by_device"}


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, root)
    cols, expected = duck_rows(root, expected_sql()[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
    if name in POSITIONED:
        got = [r["position"] for r in df.collect()]
        assert sorted(got) == list(range(1, len(got) + 1))
