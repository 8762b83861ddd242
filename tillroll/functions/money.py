"""Exact money arithmetic.

Prices are doubles in the fact, but they are decimal amounts in cents. A
double sum depends on the order rows arrive in, so whole minor units are
added up as decimals (exact and associative) and divided by the unit once at
the end. Results for amounts in cents are therefore identical on any
partitioning and match a decimal SUM. Whatever is no whole cent, or too large
to count in cents, is added as a double beside them, so no amount is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts carry two decimals (cents).
CENT_SCALE = 2


def money_sum(amount: Column | str, scale: int = CENT_SCALE, times: Column | int = 1) -> Column:
    """Sum of an amount column; NULLs ignored, NULL when all are NULL.

    Sums of sums are exact too, so totals can be added up in steps. Each
    amount counts ``times`` times, a whole number.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    unit = F.lit(10.0**scale)
    whole = F.when(amount.isNotNull(), F.coalesce(F.rint(amount * unit).try_cast("long"), F.lit(0)))
    rest = amount - whole / unit
    times = F.lit(times) if isinstance(times, int) else times
    return F.sum(whole.cast("decimal(19,0)") * times.cast("decimal(10,0)")).cast("double") / unit + F.sum(rest * times)
