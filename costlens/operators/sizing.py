"""Reservation sizing from a demand duration curve.

For whole-number hourly demand d(h) over a window of H hours and an offer
whose break-even fraction is b, the k-th reservation pays off when demand
reaches k in at least b * H hours, so the quantity to buy is

    q = max { k >= 1 : #{h : d(h) >= k} >= b * H }, or 0 when there is none.

The count on the left is the duration curve. It only changes at observed
demand levels, so the curve is kept at those levels: a grouped count per
(group, level) and a running sum over a window whose partition holds one row
per distinct level of one group. Idle hours never reach k >= 1, so they only
enter through H.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tolerance for the threshold b * H, so that 0.55 * 720 still means 396 hours.
THRESHOLD_SLACK = 1e-9

BREAKEVEN = "breakeven"
PEAK = "peak"


def whole_units(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c).cast("bigint")


def demand_duration_curve(demand: DataFrame, keys, level: str) -> DataFrame:
    """For each observed level k > 0: hours with demand of exactly and of at least k."""
    keys = list(keys)
    counts = (
        demand.select(*keys, whole_units(level).alias("level"))
        .where(F.col("level") > 0)
        .groupBy(*keys, "level")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    down = Window.partitionBy(*keys).orderBy(F.col("level").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select(*keys, "level", "hours", F.sum("hours").over(down).alias("hours_at_least"))


def demand_duration_curves(demand: DataFrame, keys, levels: dict) -> DataFrame:
    """Several duration curves from one pass over `demand`, tagged by column `m`.

    `levels` maps a tag to a demand column; each hourly row yields one level
    per tag, so the grouped count and the running-sum window run once for all
    curves.
    """
    keys = list(keys)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("m"), whole_units(c).alias("level")) for m, c in levels.items()])
    )
    counts = (
        demand.select(*keys, pairs.alias("p"))
        .select(*keys, "p.m", "p.level")
        .where(F.col("level") > 0)
        .groupBy(*keys, "m", "level")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    down = Window.partitionBy(*keys, "m").orderBy(F.col("level").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select(*keys, "m", "level", F.sum("hours").over(down).alias("hours_at_least"))


def quantity(level: Column, hours_at_least: Column, b: Column, hours: int, rule: str) -> Column:
    """Aggregate expression: the quantity for one (group, offer) over its curve rows."""
    if rule == BREAKEVEN:
        ok = hours_at_least >= b * F.lit(hours) - F.lit(THRESHOLD_SLACK)
    elif rule == PEAK:
        ok = b <= 1
    else:
        raise ValueError(f"rule must be {BREAKEVEN!r} or {PEAK!r}, not {rule!r}")
    return F.coalesce(F.max(F.when(b.isNotNull() & ok, level)), F.lit(0)).cast("bigint")


def covered_hours(level: Column, hours: Column, bought: Column) -> Column:
    """Aggregate over a curve: hours of demand that `bought` reservations serve."""
    return F.coalesce(F.sum(hours * F.least(level, bought)), F.lit(0)).cast("bigint")


def level_at_rank(curve_level: Column, hours_at_least: Column, hours: int, p: float) -> Column:
    """Aggregate: the demand value at ascending rank ceil(p * hours), idle hours 0.

    Hours with demand below k number hours - hours_at_least(k), so the value at
    rank r is the greatest level whose hours_at_least exceeds hours - r.
    """
    rank = max(1, math.ceil(p * hours))
    return F.coalesce(F.max(F.when(hours_at_least > hours - rank, curve_level)), F.lit(0)).cast("bigint")
