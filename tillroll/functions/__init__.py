"""Column expressions: parsing, money, calendar and labelling rules.

All are built-in Spark expressions, so they run inside whole-stage codegen
and never raise on malformed input, whatever the session's ANSI setting.
"""

from tillroll.functions.calendar import WEEK_ORIGIN, week_start, weekday_label
from tillroll.functions.labels import (
    FAST,
    MEDIUM,
    SLOW,
    lift_ratio,
    promotion_order,
    safe_divide,
    velocity_class,
)
from tillroll.functions.money import CENT_SCALE, money_sum
from tillroll.functions.parsing import (
    entry_price,
    entry_price_text,
    entry_product,
    is_decimal_text,
    parse_price,
    parse_sale_time,
)

__all__ = [
    "CENT_SCALE",
    "FAST",
    "MEDIUM",
    "SLOW",
    "WEEK_ORIGIN",
    "entry_price",
    "entry_price_text",
    "entry_product",
    "is_decimal_text",
    "lift_ratio",
    "money_sum",
    "parse_price",
    "parse_sale_time",
    "promotion_order",
    "safe_divide",
    "velocity_class",
    "week_start",
    "weekday_label",
]
