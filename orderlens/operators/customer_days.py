"""Distinct customers of any span of days, from one small mergeable summary per day.

Daily distinct counts can't be added, since a customer may buy on several days.  Sketches
of the daily customers can be merged, so a span is answered without reading sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, and at most 16 KB per day.
SKETCH_BITS = 14
SPANS = (7, 30, 90)


def customer_days(fact: DataFrame) -> DataFrame:
    """Per order date of a sales fact, a sketch of its customers.

    Repeated rows change nothing, so summaries of overlapping loads can be merged too
    (``merge_days``)."""
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy("order_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customers"))


def merge_days(days: DataFrame, more: DataFrame) -> DataFrame:
    """Two tables of daily summaries as one, such as a stored one and that of a new load."""
    return days.unionByName(more).groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers(days: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Per day, the estimated distinct customers of the last so many days, that day included.

    Days are dealt into blocks as long as the longest span.  Each goes to its own block and
    to the next, whose first days look back on it; so every block is counted by itself.
    """
    number = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    length = max(spans)
    own = F.floor(number / length)
    dealt = days.select("order_date", "customers", number.alias("_day"), own.alias("_own"),
                        F.explode(F.array(own, own + 1)).alias("_block"))
    by_day = Window.partitionBy("_block").orderBy("_day")
    counts = [F.hll_sketch_estimate(F.hll_union_agg("customers").over(by_day.rangeBetween(1 - n, 0))).cast("double")
              .alias(f"customers_{n}d") for n in spans]
    return dealt.select("order_date", "_own", "_block", *counts).where("_own = _block").drop("_own", "_block")
