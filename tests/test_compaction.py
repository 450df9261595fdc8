"""Few files per day out of many, with the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkpulse.schema import SILVER_SCHEMA
from linkpulse.session import run_dir
from linkpulse.sources import compaction
from linkpulse.sources.compaction import compact
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def landed(spark):
    """Three days in 30 files, most of which hold rows of every day; with repeats, nulls and windows without a start."""
    rows = [((T0 + dt.timedelta(minutes=61 * (k % 60)), None), None if k % 7 == 0 else f"c{k % 3}", f"d{k % 11}", None if k % 5 == 0 else k % 50 / 7, float("nan"), -0.0, k % 2, 1) for k in range(600)]
    rows += rows[:40] + [((None, None), "c", None, 1.0, 2.0, 3.0, None, 4)] * 2
    path = run_dir(spark, "landed")
    spark.createDataFrame(rows, SILVER_SCHEMA).repartition(30).write.parquet(path)
    return path


def _days_of_files(spark, path):
    files = spark.read.parquet(path).select(F.to_date("window.start").alias("day"), F.col("_metadata.file_path").alias("file")).distinct().collect()
    return sorted((str(r["day"]), r["file"]) for r in files)


def test_same_rows_in_one_file_a_day(spark, landed):
    out = run_dir(spark, "compacted")
    report = {r["day"]: r for r in compact(spark, landed, out).collect()}
    assert len(report) == 4 and None in report
    assert sum(r["n_rows"] for r in report.values()) == 642 and report[None]["n_rows"] == 2
    assert all(r["files_after"] == 1 <= r["files_before"] and 0 < r["bytes_after"] for r in report.values())
    files = _days_of_files(spark, out)
    assert len(files) == len({file for _, file in files}) == 4
    before, after = spark.read.parquet(landed), spark.read.parquet(out)
    assert after.schema == before.schema
    assert_same_rows(after.collect(), [tuple(r) for r in before.collect()])


def test_large_days_keep_several_files_and_compacting_again_changes_none(spark, landed):
    first, second = run_dir(spark, "compacted"), run_dir(spark, "compacted")
    once = {r["day"]: r for r in compact(spark, landed, first, file_rows=50).collect()}
    again = {r["day"]: r for r in compact(spark, first, second, file_rows=50).collect()}
    assert {day: r["files_after"] for day, r in once.items()} == {day: min(r["files_before"], -(-r["n_rows"] // 50)) for day, r in once.items()}
    assert max(r["files_after"] for r in once.values()) > 1
    assert {day: (r["n_rows"], r["files_before"], r["files_after"]) for day, r in again.items()} == {day: (r["n_rows"], r["files_after"], r["files_after"]) for day, r in once.items()}


def test_a_changed_row_is_an_error_and_the_table_stays(spark, landed, monkeypatch):
    days, rows = compaction._days, sorted(map(repr, spark.read.parquet(landed).collect()))

    def with_a_change(spark, path, time):
        found = days(spark, path, time)
        if path != landed:
            found[T0.date()] = found[T0.date()].asDict() | {"content": 1}
        return found

    monkeypatch.setattr(compaction, "_days", with_a_change)
    with pytest.raises(RuntimeError, match="1 days, such as 2026-11-02"):
        compact(spark, landed, run_dir(spark, "compacted"))
    assert sorted(map(repr, spark.read.parquet(landed).collect())) == rows


def test_an_existing_folder_is_not_replaced_and_an_empty_table_stays_empty(spark, landed):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        compact(spark, landed, landed)
    empty, out = run_dir(spark, "empty"), run_dir(spark, "compacted")
    spark.createDataFrame([], SILVER_SCHEMA).write.parquet(empty)
    assert compact(spark, empty, out).collect() == [] and spark.read.parquet(out).count() == 0
