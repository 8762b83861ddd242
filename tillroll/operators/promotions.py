"""Promotions: interval join to sales, lift, expected till prices and checks.

Interval joins are planned as equi-joins on (product_id, sale day) plus a
residual range test. Each promotion is expanded into the days of its range
(3 to 14 for a normal promotion), and each line falls on exactly one day, so
a line meets every covering promotion exactly once. Compared with joining on
the product alone this bounds each join group by the promotions running on
one day, and spreads a best-selling product's lines over its days instead of
sending them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import FAST, SLOW, lift_ratio, money_sum, promotion_order, safe_divide, two_sided_p_value

# Width of the join buckets, in days. Expected-price lookup relies on
# one-day buckets (a promotion's activity within a day is then decided by
# whether the sale is at midnight).
BUCKET_DAYS = 1


def _day_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / F.lit(BUCKET_DAYS))


def line_bucket(ts: Column | str) -> Column:
    """Join bucket of a sale time (NULL for NULL)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _day_bucket(F.to_date(ts))


# Rows whose join key is NULL can never match; they get one of this many
# salt values (the other side always carries 0) so that they spread over
# many tasks instead of landing in the single partition of the NULL key.
NULL_KEY_SALTS = 64


def zero_salt(key: Column) -> Column:
    """Salt 0 for the side whose keys are never NULL.

    Written as an expression of the key (always 0) rather than a literal, so
    the optimizer keeps the salt as a join key instead of folding it away.
    """
    return F.pmod(F.xxhash64(key), F.lit(1)).cast("int")


def null_key_salt(df: DataFrame, *keys: str) -> Column:
    """0 for rows with all keys present, else a deterministic salt in 1..N.

    The salt hashes the whole row, and is only computed for rows with a
    missing key, so retried tasks give the same salt.
    """
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.lit(1) + F.pmod(row_hash, F.lit(NULL_KEY_SALTS)).cast("int")
    return F.when(missing, salt).otherwise(F.lit(0))


def valid_intervals(promotions: DataFrame) -> DataFrame:
    """Promotions whose day range is usable: both bounds present, end >= start."""
    return promotions.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    )


def promotion_buckets(promotions: DataFrame) -> DataFrame:
    """One row per promotion and join bucket its [start, end] day range touches."""
    return valid_intervals(promotions).withColumn(
        "_bucket",
        F.explode(F.sequence(_day_bucket(F.col("start_date")), _day_bucket(F.col("end_date")))),
    )


def _active(line_time: Column, start_date: Column, end_date: Column) -> Column:
    """A promotion runs from 00:00 on its start date to 00:00 on its end date."""
    return (line_time >= start_date.cast("timestamp_ntz")) & (line_time <= end_date.cast("timestamp_ntz"))


def flag_promotions(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each line once per matching promotion row with ``is_promo`` 1, else once with 0.

    A line under k promotions (overlaps or repeated rows) appears k times.
    """
    promo = promotion_buckets(promotions).select(
        F.col("product_id").alias("_p_product"),
        "_bucket",
        zero_salt(F.col("product_id")).alias("_p_salt"),
        F.col("start_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
        F.lit(True).alias("_p_hit"),
    )
    lines = sales.withColumn("_l_bucket", line_bucket("date"))
    lines = lines.withColumn("_l_salt", null_key_salt(lines, "product_id", "_l_bucket"))
    cond = (
        (lines["product_id"] == promo["_p_product"])
        & (lines["_l_bucket"] == promo["_bucket"])
        & (lines["_l_salt"] == promo["_p_salt"])
        & _active(lines["date"], promo["_p_start"], promo["_p_end"])
    )
    joined = lines.join(promo, cond, "left")
    return joined.select(
        *sales.columns,
        F.when(F.col("_p_hit"), F.lit(1)).otherwise(F.lit(0)).alias("is_promo"),
    )


def promo_period_stats(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and flag: exact net sales and distinct sale times.

    ``days_active`` counts distinct non-NULL sale timestamps, so two sales at
    different times of one day count twice.
    """
    return flagged.groupBy(*keys, "is_promo").agg(
        money_sum("price_paid").alias("total_sales"),
        F.count_distinct("date").alias("days_active"),
    )


def count_promotions(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``promotion_rows``, the number of promotion rows each line falls under.

    Unlike :func:`flag_promotions` this keeps one row per line. Within a day a
    promotion's activity depends only on whether the sale is at midnight, so
    each line meets one row per product and day with both counts.
    """
    before_end = F.col("_bucket") < _day_bucket(F.col("end_date"))
    counts = (
        promotion_buckets(promotions)
        .groupBy(F.col("product_id").alias("_p_product"), "_bucket")
        .agg(F.count("*").alias("_at_midnight"), F.count_if(before_end).alias("_after_midnight"))
        .withColumn("_p_salt", zero_salt(F.col("_p_product")))
    )
    keyed = lines.withColumn("_l_bucket", line_bucket("date"))
    keyed = keyed.withColumn("_l_salt", null_key_salt(keyed, "product_id", "_l_bucket"))
    cond = (
        (keyed["product_id"] == counts["_p_product"])
        & (keyed["_l_bucket"] == counts["_bucket"])
        & (keyed["_l_salt"] == counts["_p_salt"])
    )
    at_midnight = F.col("date") == F.to_date("date").cast("timestamp_ntz")
    active = F.when(at_midnight, F.col("_at_midnight")).otherwise(F.col("_after_midnight"))
    return keyed.join(counts, cond, "left").select(*lines.columns, F.coalesce(active, F.lit(0)).alias("promotion_rows"))


def sales_summary(lines: DataFrame, promotions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with its sales in and out of promotions and by week.

    Regular and promoted totals and distinct sale times are those of
    :func:`promo_period_stats`. ``week_sales`` adds up the weekly totals of
    dated lines and ``weeks`` counts those that are not NULL. Lines are added
    up by sale time, then by week, then by key, so a best seller or a large
    shop is shared out over its sale times.
    """
    counted = count_promotions(lines, promotions)
    regular, price = F.col("promotion_rows") == 0, F.col("price_paid")
    by_time = counted.groupBy(*keys, "date").agg(
        F.max(regular.cast("int")).alias("has_regular"),
        F.max((~regular).cast("int")).alias("has_promo"),
        money_sum(F.when(regular, price)).alias("reg_sales"),
        money_sum(F.when(~regular, price), times=F.col("promotion_rows")).alias("promo_sales"),
        money_sum(F.when(F.col("date").isNotNull(), price)).alias("week_sales"),
    )
    dated = F.col("date").isNotNull()
    sums = ["reg_sales", "promo_sales", "week_sales"]
    week = F.floor(F.unix_date(F.to_date("date")) / 7).alias("_week")
    by_week = by_time.groupBy(*keys, week).agg(
        F.max("has_regular").alias("has_regular"),
        F.max("has_promo").alias("has_promo"),
        F.count_if(dated & (F.col("has_regular") == 1)).alias("reg_days"),
        F.count_if(dated & (F.col("has_promo") == 1)).alias("promo_days"),
        *[money_sum(s).alias(s) for s in sums],
    )
    return by_week.groupBy(*keys).agg(
        *[F.max(flag).alias(flag) for flag in ("has_regular", "has_promo")],
        *[F.sum(days).alias(days) for days in ("reg_days", "promo_days")],
        *[money_sum(s).alias(s) for s in sums],
        F.count("week_sales").alias("weeks"),
        F.max(F.col("_week").isNotNull()).alias("is_dated"),
    )


def lift_of_summary(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`promotion_lift` from :func:`sales_summary`: the keys and ``lift``.

    A key without regular lines has no row; a NULL in a key gives a NULL lift.
    """
    promoted = F.col("has_promo") == 1
    for key in keys:
        promoted = promoted & F.col(key).isNotNull()
    lift = lift_ratio("reg_sales", "reg_days", F.when(promoted, F.col("promo_sales")), F.when(promoted, F.col("promo_days")))[2]
    return summary.where(F.col("has_regular") == 1).select(*keys, lift.alias("lift"))


def promotion_lift(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regular and promoted averages side by side, and their relative change.

    One row per key with a regular (``is_promo`` 0) row; keys sold only under
    promotion are absent. Promoted values come from the promoted row of the
    same key only when every key column is non-NULL. Written as one
    conditional aggregation over the small stats table instead of a self-join.
    """
    reg = F.col("is_promo") == 0
    promo = F.col("is_promo") == 1
    keys_present = F.lit(True)
    for k in keys:
        keys_present = keys_present & F.col(k).isNotNull()
    paired = stats.groupBy(*keys).agg(
        F.max(F.when(reg, 1)).alias("_has_reg"),
        F.max(F.when(reg, F.col("total_sales"))).alias("reg_sales"),
        F.max(F.when(reg, F.col("days_active"))).alias("reg_days"),
        F.max(F.when(promo, F.col("total_sales"))).alias("_promo_sales"),
        F.max(F.when(promo, F.col("days_active"))).alias("_promo_days"),
    )
    paired = paired.where(F.col("_has_reg") == 1).select(
        *keys,
        "reg_sales",
        "reg_days",
        F.when(keys_present, F.col("_promo_sales")).alias("promo_sales"),
        F.when(keys_present, F.col("_promo_days")).alias("promo_days"),
    )
    avg_reg, avg_promo, lift = lift_ratio("reg_sales", "reg_days", "promo_sales", "promo_days")
    return paired.select(
        *keys,
        "reg_sales",
        "reg_days",
        "promo_sales",
        "promo_days",
        avg_reg.alias("avg_daily_reg"),
        avg_promo.alias("avg_daily_promo"),
        lift.alias("lift"),
    )


def attach_class(lift: DataFrame, classes: DataFrame, id_col: str) -> DataFrame:
    """Pair lift rows with class rows of the same non-NULL id, ignoring names."""
    return lift.select(id_col, "lift").join(classes.select(id_col, "classification"), id_col, "inner")


def mean_lift_by_class(paired: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL lifts per class (NULL when all are NULL)."""
    return paired.groupBy("classification").agg(F.avg("lift").alias("avg_lift"))


def compare_classes(paired: DataFrame, entity: str) -> DataFrame:
    """Welch's t-test of the lifts of Fast against Slow members, as one row.

    Pairs without a lift take no part. The t value, its degrees of freedom
    and the two-sided p-value are NULL when a class has fewer than two lifts
    or no lift differs from its class mean.
    """
    sides = {"fast": FAST, "slow": SLOW}
    lifts = {side: F.when(F.col("classification") == label, F.col("lift")) for side, label in sides.items()}
    stats = paired.agg(
        *[F.count(lift).alias(f"{side}_count") for side, lift in lifts.items()],
        *[F.avg(lift).alias(f"{side}_avg_lift") for side, lift in lifts.items()],
        *[F.try_divide(F.var_samp(lift), F.count(lift)).alias(f"_{side}") for side, lift in lifts.items()],
    )
    spread = F.col("_fast") + F.col("_slow")
    part = lambda side: safe_divide(F.col(f"_{side}") * F.col(f"_{side}"), F.col(f"{side}_count") - 1)
    enough = (F.col("fast_count") > 1) & (F.col("slow_count") > 1) & (spread > 0)
    return stats.select(
        F.lit(entity).alias("entity"),
        "fast_count",
        "slow_count",
        "fast_avg_lift",
        "slow_avg_lift",
        F.when(enough, safe_divide(F.col("fast_avg_lift") - F.col("slow_avg_lift"), F.sqrt(spread))).alias("t_value"),
        F.when(enough, safe_divide(spread * spread, part("fast") + part("slow"))).alias("degrees_of_freedom"),
    ).withColumn("p_value", two_sided_p_value("t_value", "degrees_of_freedom"))


def first_active_promotion(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Attach the first applying promotion (in promotion-number order) to each line.

    Within one day a promotion's activity depends only on whether the sale
    is exactly at 00:00:00: on its end day a promotion counts only at that
    instant, on every earlier day of its range all day long. So each
    (product, day) has two candidate sets, and the first promotion of each
    is a plain ``min`` aggregation over the promotion days (partial before
    the shuffle). Each line then joins to one (product, day) row and picks
    the midnight or the rest-of-day winner: constant work per line, however
    many promotions overlap. One row out per line in; ``_promotion_id`` and
    ``_discount`` are NULL without one.
    """
    days = promotion_buckets(promotions.where(F.col("discount_percentage").isNotNull()))
    candidate = F.struct(
        promotion_order("promotion_id").alias("order"),
        F.col("discount_percentage").alias("discount"),
    )
    before_end = F.col("_bucket") < _day_bucket(F.col("end_date"))
    winners = days.groupBy(F.col("product_id").alias("_p_product"), "_bucket").agg(
        F.min(candidate).alias("_at_midnight"),
        F.min(F.when(before_end, candidate)).alias("_after_midnight"),
    ).withColumn("_p_salt", zero_salt(F.col("_p_product")))
    keyed = lines.withColumn("_l_bucket", line_bucket("date"))
    keyed = keyed.withColumn("_l_salt", null_key_salt(keyed, "product_id", "_l_bucket"))
    cond = (
        (keyed["product_id"] == winners["_p_product"])
        & (keyed["_l_bucket"] == winners["_bucket"])
        & (keyed["_l_salt"] == winners["_p_salt"])
    )
    joined = keyed.join(winners, cond, "left")
    at_midnight = F.col("date") == F.to_date("date").cast("timestamp_ntz")
    first = F.when(at_midnight, F.col("_at_midnight")).otherwise(F.col("_after_midnight"))
    return joined.select(
        *lines.columns,
        first["order"]["promotion_id"].alias("_promotion_id"),
        first["discount"].alias("_discount"),
    )


def discounted_price(base_price: Column, discount: Column) -> Column:
    """Base price in cents times (1 - discount), exact, rounded half away from zero.

    Prices outside the decimal range are discounted as doubles.
    """
    base = base_price.try_cast("decimal(18,2)")
    factor = F.lit(1).cast("decimal(1,0)") - discount.try_cast("decimal(18,6)")
    exact = F.round(base * factor, 2).cast("double")
    return F.coalesce(exact, base_price.cast("double") * (1 - discount.cast("double")))


def promo_price_lines(lines: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """The till's expected price for each cart line and products row.

    Lines without a products row are left out; a product listed twice gives
    two rows. Without an applying promotion the list price is the base price.
    """
    priced = first_active_promotion(lines.select("transaction_id", "date", "product_id"), promotions)
    dim = products.select(F.col("product_id").alias("_d_product"), "base_price")
    joined = priced.join(dim, priced["product_id"] == dim["_d_product"], "inner")
    list_price = F.when(
        F.col("_promotion_id").isNull(), F.col("base_price")
    ).otherwise(discounted_price(F.col("base_price"), F.col("_discount")))
    return joined.select(
        "transaction_id",
        "date",
        "product_id",
        "base_price",
        F.col("_promotion_id").alias("promotion_id"),
        list_price.alias("list_price"),
    )


def price_deviations(
    lines: DataFrame, products: DataFrame, promotions: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Cart lines whose paid price strays from the till's expected price.

    The expected price is the list price under the first applying promotion
    (as in :func:`promo_price_lines`); returns carry negative prices, so the
    paid amount is compared without its sign. A line is reported when it
    differs from the expected price by more than ``tolerance`` of it plus
    one cent of rounding. Lines without a products row, price or expected
    price are not checked.
    """
    priced = first_active_promotion(lines, promotions)
    dim = products.select(F.col("product_id").alias("_d_product"), "base_price")
    joined = priced.join(dim, priced["product_id"] == dim["_d_product"], "inner")
    expected = F.when(F.col("_promotion_id").isNull(), F.col("base_price")).otherwise(
        discounted_price(F.col("base_price"), F.col("_discount"))
    )
    checked = joined.select(
        "transaction_id",
        "date",
        "product_id",
        "price_paid",
        expected.alias("list_price"),
        F.col("_promotion_id").alias("promotion_id"),
    )
    gap = F.abs(F.abs(F.col("price_paid")) - F.col("list_price"))
    return checked.where(
        F.col("price_paid").isNotNull()
        & F.col("list_price").isNotNull()
        & (gap > F.abs(F.col("list_price")) * F.lit(tolerance) + F.lit(0.01))
    ).withColumn("deviation", safe_divide(F.abs(F.col("price_paid")), F.col("list_price")) - F.lit(1.0))


def overlapping_pairs(promotions: DataFrame) -> DataFrame:
    """Pairs of promotions of one product whose day ranges share a day.

    Identical rows count once. The self-join runs per (product, day), so it
    only ever pairs promotions that both run on that day (every pair it
    forms overlaps), and a pair is kept only on its first shared day, so each
    overlapping pair appears once.
    """
    base = promotion_buckets(valid_intervals(promotions).distinct()).select(
        "product_id",
        "promotion_id",
        "start_date",
        "end_date",
        "_bucket",
        promotion_order("promotion_id").alias("_order"),
    )
    a = base.alias("a")
    b = base.alias("b")
    shared_start = F.greatest(F.col("a.start_date"), F.col("b.start_date"))
    shared_end = F.least(F.col("a.end_date"), F.col("b.end_date"))
    cond = (
        (F.col("a.product_id") == F.col("b.product_id"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col("a._order") < F.col("b._order"))
        & (F.col("a.promotion_id") != F.col("b.promotion_id"))
        & (shared_start <= shared_end)
        & (F.col("a._bucket") == _day_bucket(shared_start))
    )
    return a.join(b, cond, "inner").select(
        F.col("a.product_id").alias("product_id"),
        F.col("a.promotion_id").alias("first_promotion_id"),
        F.col("b.promotion_id").alias("second_promotion_id"),
        (F.datediff(shared_end, shared_start) + 1).alias("overlap_days"),
    )


# Promotion validation rules, in ascending order of their names.
PROMOTION_RULES = [
    "discount_out_of_range",
    "end_before_start",
    "missing_discount",
    "missing_end",
    "unknown_product",
]


def promotion_problems(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Promotion rows that cannot price or flag sales, with sorted reasons.

    Every row is kept with its multiplicity; the product check is a join to
    the distinct product ids, so duplicate products do not multiply rows.
    """
    known = products.select(F.col("product_id").alias("_known")).distinct()
    joined = promotions.join(known, promotions["product_id"] == known["_known"], "left")
    d = F.col("discount_percentage")
    checks = {
        "discount_out_of_range": d.isNotNull() & ~((d > 0) & (d < 1)),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "missing_discount": d.isNull(),
        "missing_end": F.col("end_date").isNull(),
        "unknown_product": F.col("_known").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in PROMOTION_RULES]),
        lambda r: r.isNotNull(),
    )
    return (
        joined.select("promotion_id", "product_id", F.array_sort(reasons).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def period_effect(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Daily sales of a product during each promotion and as long before it.

    Lines are added up per product and day first. A promotion ends at 00:00
    on its end date, so of that day only sales at midnight count.
    """
    days = F.date_diff("end_date", "start_date")
    periods = (
        promotions.filter(days > 0)
        .select("promotion_id", "product_id", "start_date", "end_date", days.alias("days"))
        .distinct()
    )
    day = F.to_date("date")
    at_midnight = F.col("date") == day.cast("timestamp_ntz")
    daily = (
        lines.filter(F.col("date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("_product"), day.alias("_day"))
        .agg(money_sum("price_paid").alias("_all"), money_sum(F.when(at_midnight, F.col("price_paid"))).alias("_midnight"))
    )
    near = (
        (F.col("product_id") == F.col("_product"))
        & (F.date_diff("start_date", "_day") <= F.col("days"))
        & (F.col("_day") <= F.col("end_date"))
    )
    before = F.when(F.col("_day") < F.col("start_date"), F.col("_all"))
    during = F.when(F.col("_day") == F.col("end_date"), F.col("_midnight")).when(
        F.col("_day") >= F.col("start_date"), F.col("_all")
    )
    sums = (
        periods.join(daily, near, "left")
        .groupBy("promotion_id", "product_id", "days")
        .agg(
            (F.coalesce(money_sum(before), F.lit(0.0)) / F.col("days")).alias("daily_before"),
            (F.coalesce(money_sum(during), F.lit(0.0)) / F.col("days")).alias("daily_during"),
        )
    )
    change = F.col("daily_during") - F.col("daily_before")
    return sums.withColumn("lift", safe_divide(change, F.col("daily_before")))
