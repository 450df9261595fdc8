"""Serving tables that dashboards read: publish (replace) and read back.

A target is either a JDBC database (any driver on the classpath) or a folder
of tables in a lake format. Publishing replaces each table in full, one after
another; the number of rows written is counted while writing, with an
``Observation``, so no second pass over the data is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcTarget:
    """Tables in a JDBC database.

    ``string_type`` sets the column type used for text columns when tables
    are created (for example ``VARCHAR(1024)`` on databases whose default
    text type cannot be compared in a filter). ``write_options`` go to the
    JDBC writer, such as ``batchsize``, the rows per round trip. With
    ``connections`` a table is dealt out over so many tasks before it is
    written; what computes it still runs on the whole cluster.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    string_type: str | None = None
    write_options: dict[str, str] = field(default_factory=lambda: {"batchsize": "10000"})
    connections: int | None = None


@dataclass(frozen=True)
class FolderTarget:
    """Tables as folders ``<root>/<table>`` in a lake format."""

    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _write(df: DataFrame, table: str, target: JdbcTarget | FolderTarget) -> None:
    if isinstance(target, FolderTarget):
        df.write.mode("overwrite").format(target.fmt).save(target.path(table))
        return
    writer = df.write.mode("overwrite").options(**target.write_options)
    if target.string_type:
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if text_cols:
            spec = ", ".join(f"{c} {target.string_type}" for c in text_cols)
            writer = writer.option("createTableColumnTypes", spec)
    writer.jdbc(target.url, table, properties=dict(target.properties))


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: JdbcTarget | FolderTarget,
) -> DataFrame:
    """Replace each serving table with its DataFrame, in the given order.

    Returns ``table_name, rows_written``: one row per table, then ``total``.
    The tables are replaced one after another, not atomically as a set.
    """
    counts: list[tuple[str, int]] = []
    for name, df in tables.items():
        if isinstance(target, JdbcTarget) and target.connections:
            df = df.repartition(target.connections)
        obs = Observation(f"publish_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        _write(observed, name, target)
        counts.append((name, int(obs.get["rows"])))
    counts.append(("total", sum(n for _, n in counts)))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_serving(
    spark: SparkSession,
    target: JdbcTarget | FolderTarget,
    table: str,
    client: str | None = None,
    split_on: str = "window_start",
    tasks: int | None = None,
) -> DataFrame:
    """Read one serving table, with the optional client filter at the read.

    The equality filter on ``client_id`` is pushed into the JDBC query or the
    Parquet scan. A JDBC table with a column ``split_on``, a number, date or
    timestamp, is read by several tasks (default: as many as the cluster has
    cores), each a range of it; the ends come from the table.
    """
    if isinstance(target, FolderTarget):
        df = spark.read.format(target.fmt).load(target.path(table))
    else:
        options = {**target.properties, "url": target.url, "dbtable": table}
        df = spark.read.format("jdbc").options(**options).load()
        column = next((c for c in df.columns if c.lower() == split_on.lower()), None)
        ends = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first() if column else (None, None)
        if ends[0] is not None:
            tasks = tasks or spark.sparkContext.defaultParallelism
            split = {"partitionColumn": column, "lowerBound": ends[0], "upperBound": ends[1], "numPartitions": str(tasks)}
            df = spark.read.format("jdbc").options(**options, **split).load()
    if client is not None:
        df = df.where(F.col("client_id") == F.lit(client))
    return df
