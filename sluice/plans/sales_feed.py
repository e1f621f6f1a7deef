"""A published sales fact that follows the order files as they arrive.

An order line is published while its order and product key occurs once.  A
later delivery that repeats the key withdraws the line, for good.  So each
key goes through at most two events, and the stored table only ever grows by
them: a delivery reads its own lines and the events of the keys it holds,
never the fact.

Every delivery writes its events under a batch of its own, and one log row
makes them count.  What a stopped update left behind is never read; the next
one takes that delivery again, so none is lost or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.quality import key_is_unknown
from sluice.plans.retail import FACT_COLUMNS, prepared_table
from sluice.plans.retail_specs import SALES
from sluice.sinks import Warehouse
from sluice.sources.tables import schema_of

DELIVERY, BATCH = "delivery", "batch"
EVENTS, LOG = ("feed", "sales_events"), ("feed", "sales_deliveries")
KEY = list(SALES.primary_key)
VALUE = "m_sale_value"
# what became of a key; a repeated one was never published
PUBLISHED, REPEATED, WITHDRAWN = "published", "repeated", "withdrawn"
TEXT, DATE, WHOLE, NUMBER = T.StringType(), T.DateType(), T.IntegerType(), T.LongType()
EVENT_SCHEMA = schema_of(
    dim_sales_order_number=TEXT, dim_product_key=TEXT, dim_customer_id=TEXT, dim_sales_order_id=DATE,
    dim_sales_ship_date=DATE, dim_sales_due_date=DATE, m_sale_value=WHOLE, m_sales_quantity=WHOLE,
    m_sales_price=WHOLE, event=TEXT, batch=TEXT)
LOG_SCHEMA = schema_of(delivery=WHOLE, lines=NUMBER, published=NUMBER, withdrawn=NUMBER, fact_rows=NUMBER,
                       fact_revenue=NUMBER, batch=TEXT)


def delivery_log(wh: Warehouse) -> DataFrame:
    """One row for each delivery taken: its lines, what it published and withdrew, and the fact after it."""
    if not wh.exists(*LOG):
        return wh.spark.createDataFrame([], LOG_SCHEMA).drop(BATCH)
    return wh.read(*LOG, LOG_SCHEMA).drop(BATCH)


def _taken(wh: Warehouse) -> list:
    """Log rows, oldest first: one for each delivered file."""
    return sorted(wh.read(*LOG, LOG_SCHEMA).collect(), key=lambda r: r[DELIVERY]) if wh.exists(*LOG) else []


def _events(wh: Warehouse, batches: list[str]) -> DataFrame:
    if not batches:
        return wh.spark.createDataFrame([], EVENT_SCHEMA)
    return wh.read(*EVENTS, EVENT_SCHEMA).filter(F.col(BATCH).isin(batches))


def sales_fact(wh: Warehouse) -> DataFrame:
    """The sales fact as the deliveries taken so far leave it."""
    events = _events(wh, [r[BATCH] for r in _taken(wh)])
    gone = events.filter(F.col("event") == WITHDRAWN).select(*KEY)
    return events.filter(F.col("event") == PUBLISHED).join(gone, KEY, "left_anti").select(*FACT_COLUMNS)


def update_sales_fact(raw_lines: DataFrame, wh: Warehouse) -> list[int]:
    """Take every delivery not taken yet, in order; returns their numbers.

    ``raw_lines`` are the raw order lines with the number of their
    ``delivery``; lines without one have not arrived.  A delivery is taken
    once and whole, and one that comes before the last taken is an error.  A
    rerun without new deliveries writes nothing.  Keep the lines partitioned
    by ``delivery``, so that each is read alone.
    """
    log = _taken(wh)
    known = {r[DELIVERY] for r in log}
    arrived = {r[0] for r in raw_lines.select(DELIVERY).filter(F.col(DELIVERY).isNotNull()).distinct().collect()}
    new = sorted(arrived - known)
    if new and known and new[0] < max(known):
        raise ValueError(f"delivery {new[0]} comes after {max(known)} has been taken")
    for number in new:
        log.append(_take(raw_lines.filter(F.col(DELIVERY) == number), number, log, wh))
    return new


def _take(raw_lines: DataFrame, number: int, log: list, wh: Warehouse) -> T.Row:
    # the only line of a key is its first
    line = F.struct(*[c for c in FACT_COLUMNS if c not in KEY])
    keys = wh.stage(prepared_table(raw_lines, SALES).groupBy(*KEY).agg(
        F.count("*").alias("lines"), F.first(line).alias("line")), "delivered-keys")

    # the keys of one delivery are few beside all earlier ones, which need no shuffle then
    earlier = _events(wh, [r[BATCH] for r in log]).join(keys.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(
        F.max("event").alias("last"), F.first(line).alias("old"))
    event = (F.when(F.col("last").isNull(), F.when(F.col("lines") == 1, PUBLISHED).otherwise(REPEATED))
             .when(F.col("last") == PUBLISHED, WITHDRAWN))  # in the order of their names, a later event is the greater
    batch = uuid.uuid4().hex[:12]
    (keys.filter(~key_is_unknown(KEY)).join(earlier, KEY, "left").withColumn("event", event)
     .filter(F.col("event").isNotNull()).select(*KEY, F.coalesce("old", "line").alias("line"), "event")
     .select(*KEY, "line.*", "event", F.lit(batch).alias(BATCH))
     .write.mode("append").partitionBy(BATCH).parquet(wh.path(*EVENTS)))

    kind = F.col("event")
    change = _events(wh, [batch]).agg(
        F.count_if(kind == PUBLISHED).alias(PUBLISHED), F.count_if(kind == WITHDRAWN).alias(WITHDRAWN),
        F.coalesce(F.sum(F.when(kind == PUBLISHED, F.col(VALUE)).when(kind == WITHDRAWN, -F.col(VALUE).cast("bigint"))),
                   F.lit(0)).alias("revenue")).first()
    before = (log[-1]["fact_rows"], log[-1]["fact_revenue"]) if log else (0, 0)
    row = T.Row(*LOG_SCHEMA.names)(
        number, keys.agg(F.sum("lines")).first()[0], change[PUBLISHED], change[WITHDRAWN],
        before[0] + change[PUBLISHED] - change[WITHDRAWN], before[1] + change["revenue"], batch)
    wh.append(wh.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1), *LOG)
    return row
