"""Intermediate tables of one run, in the cluster's shared folder.

Writing a step's result and reading it back cuts its lineage: a lost
executor costs one re-read, never a recomputation from raw input, and a
loop's plan stays small.
"""

from __future__ import annotations

import gc
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluice.session import new_work_dir


class Scratch:
    """A fresh folder under ``spark.checkpoint.dir`` that holds one run's tables."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self.written = 0

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
        """Write ``df`` as Parquet; returns the table read back and its path."""
        self.written += 1
        path = f"{self.root}/{self.written:04d}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def release(self) -> None:
        """Let Spark remove the shuffle files of steps whose results have been saved.

        Spark's cleaner removes them once nothing refers to the step, which
        it notices only when garbage is collected.  The last job stays
        referred to until another has run, hence the small one here.
        """
        self.spark.range(1).count()
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, path: str) -> None:
        """Remove a table that this run wrote and needs no more."""
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} was not written by this run")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
