"""How many units of each product will be ordered in a coming quarter."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.quality import key_is_unknown
from sluice.plans.retail_specs import SALES

# how much a quarter counts beside the one after it
FADING = 0.9


def product_demand_forecast(lines: DataFrame, quarters: Sequence[datetime.date], fading: float = FADING) -> DataFrame:
    """The quantity expected in each of ``quarters`` (their first days) of every product ordered before.

    It is the mean of the product's quarters since its first order, those
    without an order included; the further back, the less a quarter counts.
    ``lines`` are clean order lines, also those whose key repeats.  A
    quarter's forecast drops only keys that had repeated by then, so nothing
    ordered later can change it.  ``last_year_quantity`` is what the sales
    fact holds for the same quarter one year before.
    """
    date, quantity = F.col("dim_sales_order_id"), F.col("m_sales_quantity")
    dated = date > F.lit("0001-01-01").cast("date")
    before = [dated & (date < F.lit(q)) for q in quarters]
    # where a key has one line before a quarter, the greatest value is that line's
    seen = F.array(*[F.struct(
        F.lit(q).alias("quarter_start"), F.col(f"n{i}").alias("n"), F.trunc(f"date{i}", "quarter").alias("ordered"),
        F.col(f"quantity{i}").alias("quantity")) for i, q in enumerate(quarters)])
    keys = lines.filter(~key_is_unknown(SALES.primary_key)).groupBy(*SALES.primary_key).agg(
        F.count("*").alias("lines"),
        *[F.count_if(b).alias(f"n{i}") for i, b in enumerate(before)],
        *[F.max(F.when(b, date)).alias(f"date{i}") for i, b in enumerate(before)],
        *[F.max(F.when(b, quantity)).alias(f"quantity{i}") for i, b in enumerate(before)])
    single = keys.select("dim_product_key", (F.col("lines") == 1).alias("in_fact"), F.inline(seen)).filter("n = 1")

    age = F.months_between("quarter_start", "ordered") / 3
    last_year = F.when(F.col("in_fact") & (age == 4), F.col("quantity"))
    products = single.groupBy("quarter_start", "dim_product_key").agg(
        F.bool_or("in_fact").alias("in_fact"), F.coalesce(F.sum(last_year), F.lit(0)).alias("last_year_quantity"),
        F.sum(F.col("quantity") * F.pow(F.lit(fading), age - 1)).alias("weighted"), F.max(age).alias("oldest"))
    weights = (1 - F.pow(F.lit(fading), "oldest")) / (1 - fading)
    return products.filter("in_fact").select(
        "quarter_start", "dim_product_key", "last_year_quantity",
        F.greatest(F.coalesce(F.col("weighted") / weights, F.lit(0.0)), F.lit(0.0)).alias("predicted_quantity"))
