"""Exact half-up rounding of a ratio of counts, as the store codec can apply it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_up(k: Column, n: Column, places: int = 4) -> Column:
    """k / n rounded to ``places`` decimals, exact halves up, computed on integers.

    floor((2 * 10^p * k + n) / (2 * n)) / 10^p, so 1/32 gives 0.0313 and 1/160
    gives 0.0063 exactly.  Null when n is 0 or null.
    """
    scale = 10 ** places
    numerator = F.lit(2 * scale) * k.cast("bigint") + n.cast("bigint")
    denominator = F.lit(2) * n.cast("bigint")
    # Exact floor division in integers; the quotient is at most 10^p.
    whole = numerator - F.pmod(numerator, denominator)
    quotient = F.when(denominator > 0, F.round(whole / denominator).cast("bigint"))
    return quotient.cast("double") / F.lit(float(scale))
