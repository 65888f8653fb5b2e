"""Tables rewritten as numbered versions, for idempotent streaming upserts.

Without a transactional table format, a keyed upsert is written as a whole
new version ``<root>/v=<n>`` followed by a commit marker ``<root>/_commits/<n>``.
Readers take the highest committed version. A micro-batch that is replayed
after a failure rewrites the same version from the same inputs, so the result
does not depend on how often a batch ran.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_COMMIT = StructType([StructField("version", LongType())])


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist. Other failures are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def latest_version(self, below: int | None = None) -> int | None:
        """Highest committed version (strictly below ``below`` when given)."""
        commits = if_present(lambda: self.spark.read.schema(_COMMIT).json(f"{self._commits()}/*"))
        if commits is None:
            return None
        if below is not None:
            commits = commits.where(commits.version < below)
        row = commits.agg({"version": "max"}).collect()[0][0]
        return None if row is None else int(row)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        self.spark.createDataFrame([(version,)], _COMMIT).write.mode("overwrite").json(
            f"{self._commits()}/{version}"
        )


class UpsertLog:
    """A keyed table kept as a log of per-batch changes, merged on read.

    Each micro-batch writes only the rows of the keys it changed to
    ``<root>/batch=<id>``; a replayed batch overwrites its own folder with the
    same rows. Reading takes, for every key, the rows of the latest batch
    that holds the key, so one key may own several rows (a deal's report
    rows) and they are replaced together. Writes cost the size of the change,
    not of the table.

    ``compact`` writes the merged table up to a batch as a base version
    (``<root>.base/v=<id>`` plus a commit marker); later reads start from the
    newest base and scan only the batch folders after it, which partition
    pruning skips straight to.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.bases = VersionedTable(spark, f"{self.root}.base")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def _log(self) -> DataFrame | None:
        return if_present(lambda: self.spark.read.parquet(self.root))

    def has_batches_before(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and not log.where(log.batch < batch_id).select("batch").isEmpty()

    def _rows(self, upto: int | None) -> DataFrame | None:
        log = self._log()
        if log is None:
            return None
        if upto is not None:
            log = log.where(log.batch <= upto)
        base_id = self.bases.latest_version() if upto is None else self.bases.latest_version(below=upto + 1)
        if base_id is None:
            return log
        base = self.bases.read(base_id).withColumn("batch", F.lit(base_id).cast(log.schema["batch"].dataType))
        return base.unionByName(log.where(log.batch > base_id))

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The merged table over batches ``<= upto`` (all when None)."""
        rows = self._rows(upto)
        if rows is None:
            return None
        latest = rows.groupBy(*self.keys).agg(F.max("batch").alias("_latest"))
        cond = None
        for k in self.keys:
            part = rows[k].eqNullSafe(latest[k])
            cond = part if cond is None else cond & part
        cond = cond & (rows.batch == latest["_latest"])
        return rows.join(latest, cond, "left_semi").drop("batch")

    def compact(self, upto: int) -> None:
        """Write the merged table up to batch ``upto`` as the new base."""
        merged = self.read(upto)
        if merged is not None:
            self.bases.write(merged, upto)
