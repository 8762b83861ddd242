"""Labelling and ratio rules shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Velocity class labels.
FAST = "Fast"
MEDIUM = "Medium"
SLOW = "Slow"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def velocity_class(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Fast above ``high``, Slow below ``low``, otherwise Medium.

    Bounds are strict: a value equal to a threshold, a NULL value or a
    missing threshold gives Medium.
    """
    value, low, high = _col(value), _col(low), _col(high)
    return (
        F.when(value > high, F.lit(FAST))
        .when(value < low, F.lit(SLOW))
        .otherwise(F.lit(MEDIUM))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, NULL on a NULL operand or a zero divisor, never an error."""
    return F.try_divide(_col(numerator), _col(denominator))


def lift_ratio(
    reg_sales: Column | str,
    reg_days: Column | str,
    promo_sales: Column | str,
    promo_days: Column | str,
) -> tuple[Column, Column, Column]:
    """Average per active selling time on each side and their relative change.

    Returns ``(avg_daily_reg, avg_daily_promo, lift)`` with
    ``lift = (promo - regular) / regular``; a negative baseline keeps the
    formula's sign and a zero baseline gives NULL.
    """
    avg_reg = safe_divide(reg_sales, reg_days)
    avg_promo = safe_divide(promo_sales, promo_days)
    return avg_reg, avg_promo, safe_divide(avg_promo - avg_reg, avg_reg)


def promotion_order(promotion_id: Column | str) -> Column:
    """Sort key giving the numeric order of the digits after ``PROMO``.

    IDs are zero-padded to a minimum width only, so text order breaks past
    ``PROMO999``; comparing (digit count without leading zeros, digits, id)
    orders numbers of any length without overflow.
    """
    pid = _col(promotion_id)
    digits = F.regexp_replace(F.regexp_extract(pid, r"(\d+)$", 1), r"^0+", "")
    return F.struct(
        F.length(digits).alias("n_digits"),
        digits.alias("digits"),
        pid.alias("promotion_id"),
    )
