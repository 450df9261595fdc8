"""Freshness checks, newest objects and data-file listings."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linkpulse.operators import health
from linkpulse.plans import jobs
from linkpulse.sources.listing import list_files

LISTING = "object_uri string, bucket string, object_key string, size_bytes bigint, modified_at timestamp"
NOW = dt.datetime(2026, 11, 2, 12, 0, 0)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(f"s3a://{b}/{k}", b, k, size, ts) for b, k, size, ts in rows], LISTING
    )


@pytest.mark.parametrize(
    "age, status",
    [(dt.timedelta(seconds=300), "ok"), (dt.timedelta(seconds=301), "stale"), (dt.timedelta(seconds=-60), "ok")],
)
def test_silver_freshness_boundaries(spark, age, status):
    listing = _listing(spark, [("silver", "kpi_windows/a.parquet", 10, NOW - age)])
    row = health.freshness(listing, "silver", "kpi_windows/", "5 minutes", NOW, "minutes").first()
    assert row["status"] == status
    assert row["age_minutes"] == pytest.approx(age.total_seconds() / 60)


def test_missing_when_nothing_qualifies(spark):
    listing = _listing(spark, [("gold", "x", 1, NOW)])
    row = health.freshness(listing, "silver", "kpi_windows/", "5 minutes", NOW).first()
    assert row["status"] == "missing" and row["newest_key"] is None and row["age_minutes"] is None
    with pytest.raises(health.StaleLayerError):
        health.assert_fresh(health.freshness(listing, "silver", "kpi_windows/", "5 minutes", NOW))


@pytest.mark.parametrize("age, status", [(dt.timedelta(hours=24), "ok"), (dt.timedelta(hours=24, seconds=1), "stale")])
def test_gold_freshness_boundaries(spark, age, status):
    listing = _listing(spark, [("gold", "client_summary/a", 0, NOW - age)])
    row = health.freshness(listing, "gold", "", "24 hours", NOW, "hours").first()
    assert row["status"] == status and row["age_hours"] == pytest.approx(age.total_seconds() / 3600)


def test_newest_file_ties_go_to_smallest_key(spark):
    listing = _listing(
        spark,
        [("b", "z", 1, NOW), ("b", "a", 0, NOW), ("b", "old", 5, NOW - dt.timedelta(days=1)), ("c", "k", 3, NOW)],
    )
    got = {r["bucket"]: r["object_key"] for r in health.newest_file(listing).collect()}
    assert got == {"b": "a", "c": "k"}


def test_data_files_leave_out_logs_markers_hidden_and_empty(spark):
    keys = [
        ("silver", "kpi_windows/part-0.parquet", 10),
        ("silver", "kpi_windows/_delta_log/0001.json", 10),
        ("silver", "kpi_windows/_SUCCESS", 0),
        ("silver", "kpi_windows/date=2026-11-02/.part-1.parquet.tmp", 10),
        ("silver", "kpi_windows/date=2026-11-02/part 2 é.parquet", 10),
        ("silver", "kpi_windows/empty.parquet", 0),
        ("silver", "other/part-0.parquet", 10),
        ("bronze", "kpi_windows/part-0.parquet", 10),
    ]
    listing = _listing(spark, [(b, k, s, NOW) for b, k, s in keys])
    got = sorted(r["object_key"] for r in health.lake_data_files(listing).collect())
    assert got == ["kpi_windows/date=2026-11-02/part 2 é.parquet", "kpi_windows/part-0.parquet"]


def test_list_files_reads_a_real_folder(spark, tmp_path):
    folder = tmp_path / "table"
    (folder / "date=1").mkdir(parents=True)
    (folder / "date=1" / "a.parquet").write_bytes(b"12345")
    (folder / "_SUCCESS").write_bytes(b"")
    (folder / ".hidden").write_bytes(b"x")
    rows = list_files(spark, str(folder)).collect()
    assert [(r["bucket"], r["object_key"], r["size_bytes"]) for r in rows] == [("table", "date=1/a.parquet", 5)]
    assert list_files(spark, os.path.join(str(tmp_path), "missing")).count() == 0
    listing = list_files(spark, str(folder), bucket="silver")
    far_future = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=1)
    assert health.freshness(listing, "silver", "date=1/", "5 minutes").first()["status"] == "ok"
    assert health.freshness(listing, "silver", "", "5 minutes", as_of=far_future).first()["status"] == "stale"
    assert health.freshness(list_files(spark, os.path.join(str(tmp_path), "missing")), "silver").first()["status"] == "missing"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_freshness_queries_match_plain_python(spark, folder, request):
    import pyarrow.parquet as pq

    from linkpulse.plans import queries

    root = request.getfixturevalue(folder)
    listing = pq.read_table(f"{root}/lake_objects.parquet").to_pylist()
    as_of = dt.datetime(2026, 11, 2, 6, 0, 0, tzinfo=dt.timezone.utc)
    cases = [
        (queries.silver_freshness, "silver", "kpi_windows/", 300, 60.0, "age_minutes"),
        (queries.gold_freshness, "gold", "", 86400, 3600.0, "age_hours"),
    ]
    for query, bucket, prefix, limit_s, unit, age_col in cases:
        objs = [o for o in listing if o["bucket"] == bucket and o["object_key"].startswith(prefix)]
        newest = min(objs, key=lambda o: (-o["modified_at"].timestamp(), o["object_key"].encode()))
        age = (as_of - newest["modified_at"]).total_seconds()
        row = query(spark, root, as_of=as_of).first()
        assert row["newest_key"] == newest["object_key"]
        assert row[age_col] == pytest.approx(age / unit)
        assert row["status"] == ("stale" if age > limit_s else "ok")


def test_health_job_names_every_layer_that_is_not_fresh(spark):
    fresh = [("silver", "kpi_windows/a", 9, NOW - dt.timedelta(minutes=5)), ("gold", "client_summary/a", 9, NOW - dt.timedelta(hours=24))]
    rows = jobs.check_health(_listing(spark, fresh), NOW)
    assert [(r["layer"], r["limit_minutes"], r["age_minutes"], r["status"]) for r in rows] == [("silver", 5, 5.0, "ok"), ("gold", 1440, 1440.0, "ok")]
    with pytest.raises(health.StaleLayerError, match="silver is stale.*gold is missing"):
        jobs.check_health(_listing(spark, [("silver", "kpi_windows/a", 9, NOW - dt.timedelta(minutes=6))]), NOW)
