"""Session settings and shared working folders.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; a cluster sizes shuffle partitions and
# split size to its own executors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed streaming state (running sums per group) lives off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class CheckpointDirUnset(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext, else from ``spark.checkpoint.dir``; the
    context is pointed at the setting when it was not yet. A session in
    local mode that names no folder gets a scratch folder on this machine
    (all its executors are here); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointDirUnset("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        configured = tempfile.mkdtemp(prefix="meterbook-local-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


_owned: list[list[str]] = []


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/meterbook/{purpose}/{uuid.uuid4().hex}"
    if _owned:
        _owned[-1].append(folder)
    return folder


def frozen(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in a new shared folder, for plans that read them several times."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def working_folders(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that the jobs inside have made, once their results are written."""
    from meterbook.sinks.files import delete_own

    _owned.append([])
    try:
        yield
    finally:
        for folder in _owned.pop():
            delete_own(spark, folder)


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (once per SparkContext).

    Jobs that decode or write files run package code inside executor tasks.
    When the application was not submitted with the package in
    ``--py-files`` (or installed on the executors), the package's source is
    zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    import meterbook

    sc = spark.sparkContext
    if getattr(sc, "_meterbook_shipped", False):
        return
    submitted = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if "meterbook" not in submitted:
        pkg_dir = os.path.dirname(os.path.abspath(meterbook.__file__))
        base = os.path.dirname(pkg_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="meterbook-pyfiles-"), "meterbook.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, names in os.walk(pkg_dir):
                for name in names:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
    sc._meterbook_shipped = True
