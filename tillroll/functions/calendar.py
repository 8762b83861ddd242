"""Calendar rules: sale weeks and weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weeks are 7-day periods counted from the Unix epoch, so each starts on a
# Thursday at 00:00 (1970-01-01 was a Thursday).
WEEK_ORIGIN = "1970-01-01 00:00:00"

# Three-letter English day names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def week_start(ts: Column | str) -> Column:
    """Start of the 7-day period holding ``ts``; NULL for a NULL time.

    A tumbling ``window`` is planned as plain arithmetic on the timestamp;
    on a zoneless timestamp the boundaries never move with the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, "7 days").start


def weekday_label(ts: Column | str) -> Column:
    """``Mon`` .. ``Sun`` of the zoneless time itself; NULL for NULL.

    ``get`` (0-based) is used rather than ``element_at``: on a literal array
    ``element_at`` with a NULL index yields the last element instead of NULL.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.dayofweek(ts) - 1)
