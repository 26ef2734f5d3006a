"""Sums of money that neither depend on row order nor lose extreme prices.

Prices are summed as decimals.  Those that no decimal here can hold (NaN, infinite or
of more than 22 digits) are summed as doubles and added at the end, so one such price
shows in every total it belongs to instead of stopping the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(28,6)"


def _total(exact: Column, beyond: Column) -> Column:
    return F.when(beyond.isNull(), exact.cast("double")).otherwise(beyond + F.coalesce(exact.cast("double"), F.lit(0.0)))


def money_parts(price: Column | str) -> Column:
    """Aggregate for sums in two steps; ``money_of_parts`` adds its results."""
    price = F.col(price) if isinstance(price, str) else price
    exact = price.try_cast(EXACT)
    return F.struct(F.sum(exact).alias("exact"), F.sum(F.when(exact.isNull(), price.cast("double"))).alias("beyond"))


def money_of_parts(parts: str) -> Column:
    """Sum (double) over rows that each hold a ``money_parts``; null without any price."""
    return _total(F.sum(f"{parts}.exact"), F.sum(f"{parts}.beyond"))


def money_sum(price: Column | str) -> Column:
    """Sum (double) of prices; null without any price."""
    parts = money_parts(price)
    return _total(parts["exact"], parts["beyond"])
