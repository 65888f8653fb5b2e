"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job expects: naive UTC times, adaptive execution with skew
# handling, and Parquet pushdown of nested fields (RecordType.Name filters).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

_shipped: set[str] = set()  # applications that have the package's code


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, lineage cuts and job outputs without an explicit
    target live under it. When the setting is absent on a local master (tests,
    a laptop) a fresh folder is made and registered; on a cluster the setting
    must be given, since a machine-local folder would not survive executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="crmlens-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What queries run inside have shuffled leaves the disk as soon as they end.

    Otherwise it stays until the JVM collects garbage, so that a job of many steps holds the files of all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def ship_code(spark: SparkSession) -> None:
    """Let executors import this package without having it installed.

    Some steps run Python inside tasks. Their workers get the package as a zip,
    which Spark sends to each executor once per application. A package that was
    itself given as a zip (``--py-files``) is there already.
    """
    source, application = Path(__file__).parent, spark.sparkContext.applicationId
    if application in _shipped or not source.is_dir():
        return
    archive = f"{tempfile.mkdtemp(prefix='crmlens-code-')}/crmlens.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(source.rglob("*.py")):
            out.write(file, file.relative_to(source.parent))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
