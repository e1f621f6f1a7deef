"""sluice: turn raw landed extracts into trustworthy analytical tables on Spark.

Sub-packages:

* ``functions``  column expressions (text cleaning, lenient casts, brackets, hashing)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, quality
  checks, joins, roll-ups, runs, reports, keys, upserts)
* ``sources``    readers: Parquet tables, CSV manifests, HTML tables
* ``streaming``  exactly-once landing of files with Structured Streaming
* ``plans``      the housing-stability and retail star-schema jobs
* ``entrypoints`` one function per published query, ``(spark, root) -> DataFrame``
"""

__version__ = "0.1.0"
