"""Parsing of till text: sale times, prices and cart entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale time is exactly "yyyy-MM-dd HH:mm:ss"; other layouts are rejected
# even where Spark's cast would accept them (ISO 'T', fractions, short dates).
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A price is a plain decimal number: optional sign, digits, optional fraction.
# "12,50", "1.2.3", "free", "--" and "" are not numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(text: Column | str) -> Column:
    """Zoneless timestamp from ``yyyy-MM-dd HH:mm:ss`` text, NULL when invalid.

    ``try_cast`` to ``timestamp_ntz`` checks the calendar (no 2024-02-30, no
    25:61) without consulting the session time zone, so a sale keeps its
    local wall-clock time on any cluster.
    """
    text = _col(text)
    return F.when(text.rlike(SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_price(text: Column | str) -> Column:
    """Price text as a double, NULL when missing or not a decimal number."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def entry_product(entry: Column | str) -> Column:
    """First element of a cart entry; NULL for a NULL or empty entry."""
    return F.get(_col(entry), 0)


def entry_price_text(entry: Column | str) -> Column:
    """Second element of a cart entry as sent; NULL for a short entry."""
    return F.get(_col(entry), 1)


def entry_price(entry: Column | str) -> Column:
    """Second element of a cart entry as a number; NULL when short or bad."""
    return parse_price(entry_price_text(entry))
