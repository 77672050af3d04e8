"""Session helpers: where to write checkpoints and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one that ``spark.checkpoint.dir`` names. A session without that
    setting uses a folder in its warehouse, which executors reach as well.
    """
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder, and return it."""
    folder = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Storage faults are raised, not taken for an absent path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


class ScratchTables:
    """Intermediate tables of one run, in a fresh folder under ``spark.checkpoint.dir``.

    Writing a step's result and reading it back cuts its lineage: a lost
    executor costs a re-read, not a recomputation of every earlier step.
    ``discard`` deletes tables that this object wrote, as soon as no later step
    reads them.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return it read back."""
        path = f"{self.folder}/{len(self._written)}-{name}"
        df.write.parquet(path)
        self._written[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Delete the tables written so far under these names."""
        for path, name in self._written.items():
            if name in names:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
                self._written[path] = ""
