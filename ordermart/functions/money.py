"""Fixed-point money.

Gold stores money and measures as ``decimal(18,2)``. Each double is rounded
half away from zero to two places on its own, so sums are exact and
reproducible; NaN becomes NULL instead of poisoning an average.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Double to ``decimal(18,2)``, half away from zero; NaN and overflow to NULL."""
    x = _col(c)
    return F.when(~F.isnan(x), x).try_cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Sum of per-row rounded amounts; NULL and NaN rows add nothing."""
    return F.coalesce(F.sum(money(c)), F.lit(0)).cast(MONEY_TYPE)
