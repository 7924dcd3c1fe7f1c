"""Reservation sizing: hand-computed cases and a brute-force property."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlens.operators import sizing

KEYS = ["g"]


def _curve(spark, demand):
    df = spark.createDataFrame([("x", i, d) for i, d in enumerate(demand)], "g string, h int, d bigint")
    return sizing.demand_duration_curve(df, KEYS, "d")


def _size(spark, demand, bs, rule=sizing.BREAKEVEN, hours=None):
    hours = hours or len(demand)
    curve = _curve(spark, demand)
    offers = spark.createDataFrame([("x", i, b) for i, b in enumerate(bs)], "g string, o int, b double")
    joined = offers.join(curve, "g", "left")
    out = joined.groupBy("o").agg(
        sizing.quantity(F.col("level"), F.col("hours_at_least"), F.col("b"), hours, rule).alias("q")
    )
    return [r.q for r in out.orderBy("o").collect()]


def test_breakeven_quantities(spark):
    demand = [5, 5, 4, 3, 3, 3, 2, 1, 0, 0]
    bs = [0.2, 0.3, 0.6, 0.75, 0.9, 1.2]
    assert _size(spark, demand, bs) == [5, 4, 3, 1, 0, 0]
    assert _size(spark, demand, bs, sizing.PEAK) == [5, 5, 5, 5, 5, 0]


def test_threshold_rounding(spark):
    demand = [1] * 396 + [0] * 324
    assert _size(spark, demand, [0.55]) == [1]


def test_null_breakeven_buys_nothing(spark):
    assert _size(spark, [3, 3, 3], [None]) == [0]


def test_curve_is_non_increasing(spark):
    rows = _curve(spark, [1, 4, 2, 2, 0, 3]).orderBy("level").collect()
    assert [(r.level, r.hours_at_least) for r in rows] == [(1, 5), (2, 4), (3, 2), (4, 1)]


def _brute_force(demand, b):
    # The k-th reservation costs b * H hours of on-demand and saves one hour for
    # every hour with demand >= k; buy while it does not cost more.
    hours = len(demand)
    best_q, best_cost = 0, sum(demand)
    for q in range(1, max(demand + [0]) + 1):
        cost = q * b * hours + sum(max(d - q, 0) for d in demand)
        if cost <= best_cost + 1e-9:
            best_q, best_cost = q, cost
    return best_q


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40),
    st.sampled_from([0.1, 0.25, 0.5, 0.6, 0.75, 0.9, 1.0]),
)
def test_quantity_equals_cost_minimizer(spark, demand, b):
    assert _size(spark, demand, [b]) == [_brute_force(demand, b)]
