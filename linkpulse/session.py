"""Session helpers: where jobs keep their working files."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, sinks and lineage-cutting copies there, so a
    lost executor never takes a job's state with it. The folder must be on
    storage every executor reaches (HDFS, an object store, a shared mount).
    If it isn't set, a session whose executors are threads of this process
    gets a scratch folder; on a cluster that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkpulse-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint()`` writes under the context's checkpoint folder;
    this makes it the same shared folder the jobs use.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


_SHIPPED: set[str] = set()


def write_shared_bytes(spark: SparkSession, name: str, data: bytes) -> str:
    """Write ``data`` as a new file under the shared folder; returns its URI.

    Goes through Hadoop's FileSystem API, so HDFS, object stores and local
    paths all work.
    """
    uri = f"{run_dir(spark, 'files')}/{name}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return uri


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Grouped and vectorised UDFs run this package's functions on executors.
    The package is zipped on the driver, written to the shared folder and
    added with ``addPyFile``, which distributes it to every executor, as
    ``--py-files`` would.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(write_shared_bytes(spark, "linkpulse.zip", buf.getvalue()))
    _SHIPPED.add(sc.applicationId)
