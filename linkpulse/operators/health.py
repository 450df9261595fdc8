"""Lake health: data-file listings, newest objects and freshness checks.

All of these read an object listing with ``bucket, object_key, size_bytes,
modified_at`` (and ``object_uri``), such as ``sources.list_files`` produces
or a bucket inventory table provides. The whole listing counts, however
long: the newest object is a distributed ``min_by`` aggregate, not a scan of
the first page on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.timeutil import as_of_literal, duration_micros


def _newest_order() -> Column:
    # Latest modification first, then the smallest key in byte order.
    return F.struct(-F.unix_micros(F.col("modified_at")), F.col("object_key"))


def lake_data_files(listing: DataFrame, bucket: str = "silver", prefix: str = "kpi_windows/") -> DataFrame:
    """A table's data files: non-empty, and no key segment after the prefix
    starting with ``_`` or ``.`` (logs, markers, checkpoints, hidden parts)."""
    rest = F.split(F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30), "/")
    hidden = F.exists(rest, lambda s: s.startswith("_") | s.startswith("."))
    return listing.where(
        (F.col("bucket") == F.lit(bucket))
        & F.col("object_key").startswith(prefix)
        & (F.col("size_bytes") > 0)
        & ~hidden
    ).select("object_uri", "object_key", "size_bytes", "modified_at")


def newest_file(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Per bucket, the most recently modified object (ties: smallest key)."""
    picked = (
        listing.where(F.col("object_key").startswith(prefix))
        .groupBy("bucket")
        .agg(F.min_by(F.struct("object_key", "modified_at", "size_bytes"), _newest_order()).alias("_n"))
    )
    return picked.select("bucket", "_n.object_key", "_n.modified_at", "_n.size_bytes")


def freshness(
    listing: DataFrame,
    bucket: str,
    prefix: str = "",
    max_age: str | dt.timedelta = "5 minutes",
    as_of: dt.datetime | str | None = None,
    age_unit: str = "minutes",
) -> DataFrame:
    """One row: the newest object, its age and ``ok`` / ``stale`` / ``missing``.

    ``stale`` when the age exceeds ``max_age`` strictly (compared in whole
    microseconds, so exactly the limit is ``ok``); ``missing`` when no object
    qualifies. A modification after ``as_of`` gives a negative age and ``ok``.
    The age column is ``age_minutes`` or ``age_hours`` per ``age_unit``.
    """
    limit = duration_micros(max_age)
    unit = {"minutes": 60_000_000.0, "hours": 3_600_000_000.0}[age_unit]
    now = as_of_literal(as_of)
    newest = (
        listing.where((F.col("bucket") == F.lit(bucket)) & F.col("object_key").startswith(prefix))
        .agg(F.min_by(F.struct("object_key", "modified_at"), _newest_order()).alias("_n"))
    )
    age_us = F.unix_micros(now) - F.unix_micros(F.col("_n.modified_at"))
    status = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(age_us > F.lit(limit), F.lit("stale"))
        .otherwise(F.lit("ok"))
    )
    return newest.select(
        F.col("_n.object_key").alias("newest_key"),
        F.col("_n.modified_at").alias("newest_modified_at"),
        (age_us / F.lit(unit)).alias(f"age_{age_unit}"),
        status.alias("status"),
    )


def health_check(listing: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Two rows: is Silver's newest object at most 5 minutes old, and gold's at most 24 hours?

    Both ages are in minutes and taken at the same instant, ``as_of`` (default: now).
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    rows = []
    for layer, prefix, limit in [("silver", "kpi_windows/", 5), ("gold", "", 1440)]:
        row = freshness(listing, layer, prefix, f"{limit} minutes", as_of, "minutes")
        head = F.lit(layer).alias("layer"), "newest_key", "newest_modified_at", "age_minutes"
        rows.append(row.select(*head, F.lit(limit).cast("long").alias("limit_minutes"), "status"))
    return rows[0].unionByName(rows[1])


class StaleLayerError(RuntimeError):
    """A freshness check found its layer missing or stale."""


def assert_fresh(check: DataFrame) -> list[dict]:
    """Fail the check run unless every layer's status is ``ok``; names all that aren't."""
    rows = [row.asDict() for row in check.collect()]
    bad = [row for row in rows if row["status"] != "ok"]
    if bad:
        raise StaleLayerError("; ".join(f"{row.get('layer', 'layer')} is {row['status']}: {row}" for row in bad))
    return rows
