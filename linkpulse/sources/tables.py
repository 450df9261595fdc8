"""Reading lake tables and writing snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkpulse.session import run_dir

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan a table on any Hadoop-compatible URI (local, HDFS, ``s3a://``).

    Reads the table root in the format that wrote it, so a Delta table goes
    through its log when the Delta reader is installed. Filters and column
    selections applied afterwards reach the scan.
    """
    return spark.read.format(fmt).options(**options).load(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, which may be computed from that very table.

    The rows are first written in full beside the jobs' other working files
    and copied from there. A run that fails before then leaves the table as
    it was; one that fails while copying is repeated from the complete copy,
    whose path the log names.
    """
    copy = run_dir(df.sparkSession, "replacement")
    df.write.format(fmt).save(copy)
    _log.info("replacing %s with the rows in %s", path, copy)
    write_snapshot(df.sparkSession.read.format(fmt).load(copy), path, fmt)


@dataclass(frozen=True)
class Lake:
    """A folder of tables, one ``<name>.parquet`` entry per table."""

    root: str
    fmt: str = "parquet"
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), self.fmt)

    def stream_path(self, name: str) -> str:
        """A glob naming exactly this table, usable by a file stream source.

        File stream sources list folders; a glob lets one also follow a table
        stored as a single file.
        """
        p = self.path(name)
        return f"{p[:-1]}[{p[-1]}]"
