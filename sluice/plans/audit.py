"""Run, check and metric logs of a job run.

Each log is a Parquet table of events, partitioned by ``run_id``, that only
grows; a key's latest event is its state.  A step's START is saved before
its work begins, so a run that crashes leaves a trace of where it was.  A
run's events are few (stages x years x checks) and are kept in memory until
they are saved together.  Rerunning with the same run id replaces values key
by key.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks import Warehouse

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("notebook", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("input_table", T.StringType()),
    T.StructField("output_table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("run_time", T.DoubleType()),
])
CHECK_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("notebook", T.StringType()),
    T.StructField("test_table", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])
METRIC_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("notebook", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
])

# when an event was saved; a key has at most one event of one time
EVENT = T.StructField("saved_at", T.LongType())

LOGS = {
    "run_log": (RUN_LOG_SCHEMA, ("run_id", "notebook", "stage")),
    "check_log": (CHECK_LOG_SCHEMA, ("run_id", "test_table", "test_name")),
    "metric_log": (METRIC_LOG_SCHEMA, ("run_id", "notebook", "stage", "metric_name")),
}


@dataclass
class AuditLog:
    warehouse: Warehouse
    run_id: str
    layer: str = "logs"
    rows: dict[str, dict[tuple, dict]] = field(default_factory=dict)
    started: dict[tuple, float] = field(default_factory=dict)
    unsaved: dict[str, dict[tuple, dict]] = field(default_factory=lambda: {name: {} for name in LOGS})

    def __post_init__(self):
        for name, (schema, keys) in LOGS.items():
            existing: dict[tuple, dict] = {}
            if self.warehouse.exists(self.layer, name):
                df = self.read(name).filter(F.col("run_id") == F.lit(self.run_id))
                for r in df.collect():
                    d = r.asDict()
                    existing[tuple(d[k] for k in keys)] = d
            self.rows[name] = existing

    def read(self, name: str):
        """The latest event of every key."""
        schema, keys = LOGS[name]
        events = self.warehouse.spark.read.schema(T.StructType([*schema.fields, EVENT])).parquet(
            self.warehouse.path(self.layer, name))
        latest = events.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), EVENT.name).alias("__latest"))
        return latest.select("__latest.*")

    def _put(self, name: str, row: dict) -> None:
        _, keys = LOGS[name]
        key = tuple(row[k] for k in keys)
        self.rows[name][key] = self.unsaved[name][key] = row

    def start(self, notebook: str, stage: str, input_table: str, output_table: str) -> None:
        self.started[(notebook, stage)] = time.monotonic()
        self._put("run_log", dict(run_id=self.run_id, notebook=notebook, stage=stage,
                                  input_table=input_table, output_table=output_table,
                                  status="START", error_message="", run_time=0.0))

    def finish(self, notebook: str, stage: str, failed: list[str] | None = None, error: str | None = None) -> None:
        """START becomes SUCCESS or FAILURE; only status, message and time change."""
        _, keys = LOGS["run_log"]
        key = (self.run_id, notebook, stage)
        row = dict(self.rows["run_log"].get(key) or dict(
            run_id=self.run_id, notebook=notebook, stage=stage, input_table="", output_table=""))
        elapsed = time.monotonic() - self.started.pop((notebook, stage), time.monotonic())
        message = error if error is not None else ", ".join(failed or [])
        row.update(status="FAILURE" if (failed or error) else "SUCCESS",
                   error_message=message, run_time=round(float(elapsed), 3))
        self._put("run_log", row)

    def check(self, notebook: str, test_table: str, test_name: str, status: str, message: str = "") -> None:
        self._put("check_log", dict(run_id=self.run_id, notebook=notebook, test_table=test_table,
                                    test_name=test_name, status=status, error_message=message))

    def metric(self, notebook: str, stage: str, name: str, value) -> None:
        self._put("metric_log", dict(run_id=self.run_id, notebook=notebook, stage=stage,
                                     metric_name=name, metric_value=round(float(value), 2)))

    def metrics(self, notebook: str, stage: str, names: list[str], values: list) -> None:
        if len(names) != len(values):
            raise ValueError("metric names and values differ in length")
        for n, v in zip(names, values):
            self.metric(notebook, stage, n, v)

    def flush(self) -> None:
        """Save the events since the last time."""
        spark, now = self.warehouse.spark, time.time_ns()
        for name, (schema, _) in LOGS.items():
            rows = [(*[row[f] for f in schema.names], now) for row in self.unsaved[name].values()]
            if rows:
                events = spark.createDataFrame(rows, T.StructType([*schema.fields, EVENT])).coalesce(1)
                events.write.mode("append").partitionBy("run_id").parquet(self.warehouse.path(self.layer, name))
            self.unsaved[name] = {}
