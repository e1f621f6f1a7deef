"""Writing published tables: overwrite, create-once, append, upsert.

A ``Warehouse`` is a root folder holding one Parquet dataset per
``layer/name``.  Writes are single-writer; an overwrite of a partitioned
table replaces only the partitions present in the new data when
``partitions_only`` is set (dynamic partition overwrite).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Every step of a job is written whole, so tables are packed tighter than by default.
PACKED = {"compression": "zstd"}


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        """True once anything of a table has been written (even without rows)."""
        return path_exists(self.spark, self.path(layer, name))

    def complete(self, layer: str, name: str) -> bool:
        """True once a write of a table has been committed; what an aborted one left behind does not count."""
        return path_exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        """Read a table; with ``schema`` an empty table reads back too, in column order."""
        if schema is None:
            return self.spark.read.parquet(self.path(layer, name))
        return self.spark.read.schema(schema).parquet(self.path(layer, name)).select(*schema.names)

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        partitions_only: bool = False,
    ) -> DataFrame:
        """Replace the table (or, with ``partitions_only``, the partitions written)."""
        writer = df.write.options(**PACKED).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            writer = writer.option("partitionOverwriteMode", "dynamic" if partitions_only else "static")
        writer.parquet(self.path(layer, name))
        return self.read(layer, name, df.schema)

    def create_once(self, df: DataFrame, layer: str, name: str) -> tuple[DataFrame, bool]:
        """Write only when the table is absent; returns (table, written).

        The marker of a committed write decides, so what an aborted first
        write left behind is written over.
        """
        if self.complete(layer, name):
            return self.read(layer, name, df.schema), False
        df.write.options(**PACKED).mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name, df.schema), True

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.options(**PACKED).mode("append").parquet(self.path(layer, name))

    def staging_path(self, label: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex[:10]}"

    def stage(self, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``df`` in a fresh staging folder and read it back.

        This cuts lineage at a gate: checks and the publish step read the
        same written rows instead of recomputing them, and a lost
        executor cannot force a recomputation from raw input.
        """
        path = self.staging_path(label)
        writer = df.write.options(**PACKED).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.schema.names)

    def stage_measured(self, df: DataFrame, label: str, partition_by: Sequence[str],
                       measures: Mapping[str, Column]) -> tuple[DataFrame, dict[str, int]]:
        """Stage ``df`` and count the ``measures`` (aggregates) while it is written, without another scan."""
        if not measures:
            return self.stage(df, label, partition_by), {}
        counted = Observation()
        staged = self.stage(df.observe(counted, *[c.alias(name) for name, c in measures.items()]), label, partition_by)
        return staged, counted.get


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    A matched row takes the source's value for every column in
    ``update_columns`` (all non-key columns when None), even when that
    value is NULL; its other columns keep the target's values.  Unmatched
    source rows are inserted whole and other target rows stay.  Source
    keys must be unique (see ``require_unique_keys``).  Presence flags,
    not ``coalesce``, choose the side, so a NULL can overwrite.
    """
    if target is None:
        return source
    cols = target.columns
    update = set(cols) - set(keys) if update_columns is None else set(update_columns)
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__in_s"))
    cond = [t[f"__t_{k}"] == s[f"__s_{k}"] for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t, in_s = F.coalesce(F.col("__in_t"), F.lit(False)), F.coalesce(F.col("__in_s"), F.lit(False))
    out = []
    for c in cols:
        tc, sc = F.col(f"__t_{c}"), F.col(f"__s_{c}")
        if c in keys:
            out.append(F.when(in_t, tc).otherwise(sc).alias(c))
        elif c in update:
            out.append(F.when(in_s, sc).otherwise(tc).alias(c))
        else:
            out.append(F.when(in_t, tc).otherwise(sc).alias(c))
    return j.select(*out)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail when a key repeats in ``df``; otherwise return it unchanged."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate source keys, e.g. {dup[0].asDict()}")
    return df
