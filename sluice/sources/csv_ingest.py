"""Manifest-driven ingestion of delimited text extracts into raw tables.

A manifest lists, per source table, the file to load, its type, the
target table and whether an existing target may be overwritten.  Each
accepted file is read with its header's names and every column as text,
values unchanged, and written as a Parquet table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.sinks import Warehouse

REQUIRED_FIELDS = ("file", "type", "target", "overwrite")
ACCEPTED_TYPES = ("csv",)

# Text options for landed CSV extracts: header names, every value kept
# exactly as written (no white-space trimming, no type inference).  A record
# is one line, so that a large file is read by many tasks.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

RESULT_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def validate_entry(entry: Mapping) -> str | None:
    """The reason an entry is rejected, or None when it is acceptable."""
    missing = [f for f in REQUIRED_FIELDS if entry.get(f) in (None, "")]
    if missing:
        return f"missing fields: {', '.join(missing)}"
    if str(entry["type"]).lower() not in ACCEPTED_TYPES:
        return f"unsupported type {entry['type']!r}"
    return None


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path)


def ingest_manifest(spark: SparkSession, manifest: Sequence[Mapping], wh: Warehouse,
                    layer: str = "bronze") -> DataFrame:
    """Load every accepted manifest entry; one status row per entry.

    status is 'loaded', 'skipped' (target exists and overwrite is false)
    or 'rejected' (bad entry, or a file without data rows); row_count is
    the rows now in the target, 0 when rejected.  Later entries still load.
    """
    results = []
    for entry in manifest:
        target = str(entry.get("target") or "")
        reason = validate_entry(entry)
        if reason is not None:
            results.append((target, "rejected", 0))
            continue
        overwrite = entry["overwrite"] in (True, "true", "True", 1)
        if not overwrite and wh.complete(layer, target):
            results.append((target, "skipped", wh.read(layer, target).count()))
            continue
        df = read_extract(spark, entry["file"])
        if df.isEmpty():
            results.append((target, "rejected", 0))
            continue
        written = wh.overwrite(df, layer, target)
        results.append((target, "loaded", written.count()))
    return spark.createDataFrame(results, RESULT_SCHEMA)
