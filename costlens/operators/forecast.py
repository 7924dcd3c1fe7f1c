"""Spend forecasting and daily anomaly flags.

Both work on small per-group series (months or days of one payer and product
code) built by aggregation, so their windows partition by group and never
gather line items.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import exact
from costlens.session import materialize


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


# Ways to carry past months forward, as (weight of the newest month, whether spend per
# day is carried instead of spend per month). The first is "same as last month".
FORECASTS = ((1.0, False), (0.7, False), (0.5, False), (1.0, True), (0.7, True), (0.5, True))


def _carried(series: Column, weight: float, per_day: bool) -> Column:
    """What a forecast carries forward after `series` (cost and days of each month), and how
    far it was off in all months before, each forecast from those before it.
    """
    def take(so_far: Column, month: Column) -> Column:
        length = month["days"] if per_day else F.lit(1)
        value, level = month["cost"] / length, so_far["level"]
        return F.struct(
            F.coalesce(weight * value + (1 - weight) * level, value).alias("level"),
            (so_far["off"] + F.coalesce(F.abs(level * length - month["cost"]), F.lit(0.0))).alias("off"),
        )

    return F.aggregate(series, F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("off")), take)


def forecast_monthly_cost(items: DataFrame, forecasts=FORECASTS) -> DataFrame:
    """Next month's spend per payer and product code, as the group's past months are best foretold.

    Every way in `forecasts` first foretells the group's own months, each from those
    before it; the one that was off least then gives the forecast, the first of
    equals. So groups that are billed by the hour, by the month or irregularly each
    get what suits them. A group's series runs from its first billing month to the
    latest one in the data, and months without rows are zero. Without line items
    there are no rows.
    """
    keys = ["payer_account_id", "product_code"]
    monthly = items.where(F.col("billing_period").isNotNull()).groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_product_code").alias("product_code"),
        "billing_period",
    ).agg(F.sum(exact("line_item_unblended_cost")).cast("double").alias("cost"))
    monthly = materialize(monthly, "monthly-cost")
    last = monthly.agg(F.max("billing_period")).first()[0] or date(1970, 1, 1)
    target = date(last.year + last.month // 12, last.month % 12 + 1, 1)
    age = F.lit(last.year * 12 + last.month - 1) - _month_index(F.col("billing_period"))
    # A series has one entry a month, so it stays short however much was billed.
    per_group = monthly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(age, "cost"))).alias("costs"),
        F.max_by("cost", "billing_period").alias("last_cost"),
        (F.max(age) + 1).cast("bigint").alias("months_in_series"),
        F.count(F.lit(1)).alias("months_observed"),
    )
    months = F.sequence(F.col("months_in_series").cast("int") - 1, F.lit(0), F.lit(-1))
    series = F.transform(
        months,
        lambda ago: F.struct(
            F.coalesce(F.try_element_at("costs", ago), F.lit(0.0)).alias("cost"),
            F.dayofmonth(F.last_day(F.add_months(F.lit(last), -ago))).alias("days"),
        ),
    )
    days = monthrange(target.year, target.month)[1]
    tried = per_group.withColumn("series", series).select(
        "*", *[_carried(F.col("series"), *way).alias(f"way{n}") for n, way in enumerate(forecasts)]
    )
    best = F.array_min(
        F.array(
            *[
                F.struct(F.round(f"way{n}.off", 6), F.lit(n), (F.col(f"way{n}.level") * (days if way[1] else 1)).alias("cost"))
                for n, way in enumerate(forecasts)
            ]
        )
    )
    return tried.select(
        *keys,
        F.lit(target).alias("forecast_month"),
        best["cost"].alias("forecast_cost"),
        "last_cost",
        "months_in_series",
        "months_observed",
    )


# Charges that accrue day by day; the others (fees, tax, credits, refunds) are
# booked once a month.
DAILY_CHARGES = ("Usage", "DiscountedUsage")


def daily_cost_anomalies(
    items: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    z_limit: float = 3.0,
    min_change: float = 1.0,
    monthly_change: float = 0.5,
) -> DataFrame:
    """Flag days whose spend departs from the normal pattern of their group.

    Per (payer, product code) the daily series covers every day from its first
    to its last usage date (no rows means zero spend). A day's usage is compared
    with the mean and standard deviation of the `history_days` days before it; it
    is an anomaly when at least `min_history` days precede it, its z-score
    exceeds `z_limit` and it differs from the mean by at least `min_change`.

    Charges booked once a month are compared with those of the same day of the
    month before: they are an anomaly when they differ by at least `min_change`
    and by more than the share `monthly_change` of the earlier amount.
    """
    keys = ["payer_account_id", "product_code"]
    daily = F.coalesce(F.col("line_item_line_item_type").isin(*DAILY_CHARGES), F.lit(True))
    cost = F.coalesce(exact("line_item_unblended_cost"), F.lit(0))
    per_day = items.where(F.col("line_item_usage_start_date").isNotNull()).groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_product_code").alias("product_code"),
        F.to_date("line_item_usage_start_date").alias("own_date"),
    ).agg(
        F.sum(F.when(daily, cost).otherwise(0)).cast("double").alias("usage"),
        F.sum(F.when(daily, 0).otherwise(cost)).cast("double").alias("monthly"),
    )
    in_time = Window.partitionBy(*keys).orderBy("own_date")
    until = F.coalesce(F.date_sub(F.lead("own_date").over(in_time), 1), F.col("own_date"))
    own = F.col("usage_date") == F.col("own_date")
    series = per_day.withColumn("until", until).select(
        "*", F.explode(F.sequence("own_date", "until")).alias("usage_date")
    ).select(
        *keys,
        "usage_date",
        *[F.when(own, F.col(c)).otherwise(0.0).alias(c) for c in ("usage", "monthly")],
    )
    past = Window.partitionBy(*keys).orderBy("usage_date").rowsBetween(-history_days, -1)
    same_day = Window.partitionBy(*keys, F.dayofmonth("usage_date")).orderBy("usage_date")
    stats = series.select(
        "*",
        F.avg("usage").over(past).alias("usual"),
        F.stddev_pop("usage").over(past).alias("stddev"),
        F.count("usage").over(past).alias("history"),
        F.lag("monthly").over(same_day).alias("month_before"),
    )
    deviation = F.col("usage") - F.col("usual")
    z = F.when(F.col("stddev") > 0, deviation / F.col("stddev"))
    unusual_usage = (
        (F.col("history") >= min_history)
        & (F.abs(deviation) >= min_change)
        & F.coalesce(F.abs(z) > z_limit, F.col("stddev") == 0)
    )
    change = F.abs(F.col("monthly") - F.col("month_before"))
    unusual_charge = (change >= min_change) & (change > monthly_change * F.abs("month_before"))
    return stats.select(
        *keys,
        "usage_date",
        (F.col("usage") + F.col("monthly")).alias("cost"),
        (F.col("usual") + F.coalesce("month_before", F.lit(0.0))).alias("expected_cost"),
        "stddev",
        z.alias("z_score"),
        (F.coalesce(unusual_usage, F.lit(False)) | F.coalesce(unusual_charge, F.lit(False))).alias("is_anomaly"),
    )
