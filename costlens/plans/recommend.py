"""Reservation recommendations: instance reservations and capacity blocks.

Both pipelines size every (purchase group, offer) pair from the group's demand
duration curve. The curve is built once per group, before the offer join, so
the work per offer is proportional to the group's distinct demand levels, not
to the window's hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.billing import exact, hour_of, on_demand_reservable, reservable
from costlens.operators import demand as dm
from costlens.operators import sizing
from costlens.operators.joins import join_keys
from costlens.operators.reports import scope_line_items
from costlens.session import materialize

INSTANCE_OFFER_COLUMNS = (
    "offertermcode",
    "leaseterm",
    "purchaseoption",
    "offeringclass",
    "platform",
    "operatingsystem",
    "instancetype",
    "ondemandhourlycost",
    "upfrontfee",
    "adjustedpriceperunit",
    "reservedinstancecost",
    "ondemandcostforterm",
    "costsavings",
    "percentsavings",
    "breakevenpercentage",
)


def window_hour_count(start: str, end: str) -> int:
    """Hours in the half-open window [start, end)."""
    delta = datetime.fromisoformat(end) - datetime.fromisoformat(start)
    return int(delta.total_seconds() // 3600)


def _both_curves(fleet: DataFrame, keys) -> DataFrame:
    """Instance-count and whole-usage curves, tagged 0 and 1, from one pass."""
    return sizing.demand_duration_curves(fleet, keys, {0: "instances", 1: "usage"})


def _priced_groups(
    fleet: DataFrame, groups: DataFrame, offers: DataFrame, keys, columns=INSTANCE_OFFER_COLUMNS
) -> DataFrame:
    """Each demand group with its resource ids and every offer for its SKU."""
    present = fleet.select(*keys).distinct()
    ids = dm.group_resource_ids(groups)
    ids = join_keys(ids, present, keys, "left_semi")
    offer_side = offers.select("sku", *columns)
    return ids.join(offer_side, "sku", "left").select(*keys, *columns, "resource_ids")


def size_instance_offers(
    fleet: DataFrame, priced: DataFrame, keys, hours: int, rule: str
) -> DataFrame:
    """Both quantities for every (group, offer) row of `priced`."""
    curves = _both_curves(fleet, keys)
    joined = join_keys(priced, curves, keys, "left")
    b = F.col("breakevenpercentage")

    def qty(m: int):
        level = F.when(F.col("m") == m, F.col("level"))
        return sizing.quantity(level, F.col("hours_at_least"), b, hours, rule)

    # Offer term codes are unique per SKU, so (group, offer term) identifies a
    # row of `priced`. Only the sizing inputs are aggregated (a hash
    # aggregate); the other offer columns and resource ids join back after.
    ident = [*keys, "offertermcode"]
    sized = joined.groupBy(*ident).agg(
        qty(0).alias("qty_by_instances"), qty(1).alias("qty_by_usage")
    )
    return join_keys(priced, sized, ident)


def recommend_instances(
    items: DataFrame,
    offers: DataFrame,
    start: str,
    end: str,
    scope: str = dm.REGIONAL,
    rule: str = sizing.BREAKEVEN,
    payer: str | None = None,
) -> DataFrame:
    """How many reservations to buy per purchase group and offer.

    The rows of one group are alternatives, one per offer, and must not be
    summed. Offer money is per reservation. A group whose SKU has no offer
    keeps one row with NULL offer columns and quantities 0.
    """
    keys = list(dm.GROUP_KEYS)
    hours = window_hour_count(start, end)
    groups, fleet = dm.demand(items, start, end, scope, payer, reuse=True)
    priced = _priced_groups(fleet, groups, offers, keys)
    sized = size_instance_offers(fleet, priced, keys, hours, rule)
    return sized.select(
        *keys,
        F.lit(scope).alias("scope"),
        *INSTANCE_OFFER_COLUMNS,
        "qty_by_instances",
        "qty_by_usage",
        "resource_ids",
    )


def busiest_payer(items: DataFrame, start: str, end: str) -> str | None:
    """The payer with the most reservable usage rows in the window; the least id of equals."""
    rows = dm.eligible_resource_rows(items, start, end).where(
        F.col("line_item_usage_amount").isNotNull() & F.col("bill_payer_account_id").isNotNull()
    )
    counts = rows.groupBy("bill_payer_account_id").count()
    top = counts.orderBy(F.col("count").desc(), "bill_payer_account_id").first()
    return top and top[0]


def recommend_instances_for_payer(
    items: DataFrame,
    offers: DataFrame,
    start: str,
    end: str,
    payer: str | None = None,
    scope: str = dm.REGIONAL,
    rule: str = sizing.BREAKEVEN,
) -> DataFrame:
    """`recommend_instances` for one payer, with the hourly demand behind each quantity.

    Without a `payer`, the busiest one of the window. `hourly_instances` holds
    the running instances of every hour of the window in time order.
    """
    keys = list(dm.GROUP_KEYS)
    payer = payer or busiest_payer(items, start, end) or ""  # no payer has an empty id
    groups, fleet = dm.demand(items, start, end, scope, payer, reuse=True)
    columns = [*INSTANCE_OFFER_COLUMNS[:4], "termtype", *INSTANCE_OFFER_COLUMNS[4:]]
    priced = _priced_groups(fleet, groups, offers, keys, columns)
    sized = size_instance_offers(fleet, priced, keys, window_hour_count(start, end), rule)
    zones = groups.groupBy(*keys).agg(F.max("availability_zone").alias("availability_zone"))
    series = dm.fill_hours(fleet.drop("usage"), keys, "instances", start, end)
    in_order = F.array_sort(F.collect_list(F.struct("hour", "instances")))
    hourly = series.groupBy(*keys).agg(in_order.getField("instances").alias("hourly_instances"))
    return join_keys(join_keys(sized, zones, keys), hourly, keys).select(
        *keys,
        F.lit(scope).alias("scope"),
        "availability_zone",
        *columns,
        "qty_by_instances",
        "qty_by_usage",
        "resource_ids",
        "hourly_instances",
    )


def plan_reservation_renewals(
    items: DataFrame,
    offers: DataFrame,
    start: str,
    end: str,
    lapse_from: str,
    lapse_to: str,
    rule: str = sizing.BREAKEVEN,
) -> DataFrame:
    """How many of the reservations that end in [lapse_from, lapse_to) are worth renewing.

    Once they end, their usage costs on-demand prices. A group is therefore sized twice
    from the usage window: with its on-demand usage as it is (`quantity_now`), and with
    the lapsing reservations' usage added (`quantity_then`). The difference is what to
    renew. Rows of one group are alternatives, one per offer.
    """
    keys = list(dm.GROUP_KEYS)
    ends = F.col("reservation_end_time")
    lapsing = (
        (F.col("line_item_line_item_type") == "DiscountedUsage")
        & reservable()
        & (ends >= F.to_timestamp_ntz(F.lit(lapse_from)))
        & (ends < F.to_timestamp_ntz(F.lit(lapse_to)))
    )
    rows = (
        scope_line_items(items, start=start, end=end)
        .where(F.col("line_item_usage_amount").isNotNull() & F.col("line_item_resource_id").isNotNull())
        .withColumn("on_demand", F.coalesce(on_demand_reservable(), F.lit(False)))
        .withColumn("lapses", F.when(lapsing, ends))
        .where(F.col("on_demand") | F.col("lapses").isNotNull())
    )
    groups = materialize(dm.purchase_groups(dm.latest_resource_configuration(rows)), "purchase-groups")
    hourly = (
        rows.groupBy(
            F.col("bill_payer_account_id").alias("payer_account_id"),
            F.col("line_item_resource_id").alias("resource_id"),
            hour_of("line_item_usage_start_date").alias("hour"),
        )
        .agg(F.max("on_demand").alias("on_demand"), F.min("lapses").alias("lapses"))
        .join(groups, list(dm.RESOURCE_KEYS))
    )
    fleet = materialize(
        hourly.groupBy(*keys, "hour").agg(
            F.count("*").alias("then"), F.count_if("on_demand").alias("now"), F.min("lapses").alias("lapses")
        ),
        "renewal-demand",
    )
    ending = fleet.groupBy(*keys).agg(F.to_date(F.min("lapses")).alias("first_end")).where("first_end IS NOT NULL")
    columns = ("offertermcode", "leaseterm", "purchaseoption", "offeringclass", "percentsavings", "breakevenpercentage")
    priced = ending.join(offers.select("sku", *columns), "sku", "left")
    # The two demands take the places of the two that a group is usually sized by.
    demands = fleet.withColumnsRenamed({"then": "instances", "now": "usage"})
    sized = size_instance_offers(demands, priced, keys, window_hour_count(start, end), rule)
    now, then = F.col("qty_by_usage"), F.col("qty_by_instances")
    return sized.select(
        *keys,
        "first_end",
        *columns[:-1],
        now.alias("quantity_now"),
        then.alias("quantity_then"),
        F.greatest(then - now, F.lit(0)).cast("bigint").alias("renewals"),
    )


def backtest_recommendations(
    items: DataFrame, offers: DataFrame, start: str, windows: int = 12, hours: int = 240
) -> DataFrame:
    """What each window's recommended quantities would have saved in the window after it.

    `windows` windows of `hours` hours follow one another from `start`. Each is
    sized from its own usage alone; the purchase is then judged on the next
    one, where idle hours and groups that are gone count as no demand. All
    windows are built together, in one pass over the line items.
    """
    keys = list(dm.GROUP_KEYS)
    begin = datetime.fromisoformat(start)
    end = (begin + timedelta(hours=windows * hours)).isoformat(sep=" ")
    elapsed = F.timestamp_diff(
        "HOUR", F.to_timestamp_ntz(F.lit(start)), F.col("line_item_usage_start_date")
    )
    eligible = dm.eligible_resource_rows(items, start, end).withColumn(
        "window", F.floor(elapsed / hours).cast("int")
    )
    fleet = dm.running_fleet(dm.assigned_hours(eligible, within=["window"]), within=["window"])
    curves = materialize(
        sizing.demand_duration_curve(fleet, ["window", *keys], "instances"), "window-curves"
    )
    terms = offers.where(F.col("breakevenpercentage").isNotNull()).select(
        "sku", "offertermcode", "ondemandhourlycost", "breakevenpercentage"
    )
    share, rate = F.col("breakevenpercentage"), F.col("ondemandhourlycost")
    best = sizing.quantity(F.col("level"), F.col("hours_at_least"), share, hours, sizing.BREAKEVEN)
    offer = ["offertermcode", "ondemandhourlycost", "breakevenpercentage"]
    bought = (
        curves.where(F.col("window") < windows - 1)
        .join(terms, "sku")
        .groupBy("window", *keys, *offer)
        .agg(best.alias("quantity"))
    )
    later = curves.withColumn("window", F.col("window") - 1)
    covered = sizing.covered_hours(F.col("level"), F.col("hours"), F.col("quantity"))
    judged = (
        join_keys(bought, later, ["window", *keys], "left")
        .groupBy("window", *keys, *offer, "quantity")
        .agg(best.alias("hindsight_quantity"), covered.alias("covered_hours"))
    )
    first_hour = F.timestamp_add("HOUR", F.col("window") * hours, F.to_timestamp_ntz(F.lit(start)))
    return judged.select(
        first_hour.cast("date").alias("window_start"),
        *keys,
        "offertermcode",
        "quantity",
        "hindsight_quantity",
        "covered_hours",
        (rate * (F.col("covered_hours") - F.col("quantity") * share * hours)).alias("savings"),
    )


def breakeven_sensitivity(
    items: DataFrame, start: str, end: str, levels=None, payer=None
) -> DataFrame:
    """Quantities each group would buy at a range of break-even fractions."""
    levels = levels or [round(0.05 * i, 2) for i in range(1, 21)]
    keys = list(dm.GROUP_KEYS)
    hours = window_hour_count(start, end)
    _, fleet = dm.demand(items, start, end, dm.REGIONAL, payer)
    curves = _both_curves(fleet, keys).withColumn(
        "breakeven", F.explode(F.array(*[F.lit(float(b)) for b in levels]))
    )
    b = F.col("breakeven")

    def qty(m: int):
        level = F.when(F.col("m") == m, F.col("level"))
        return sizing.quantity(level, F.col("hours_at_least"), b, hours, sizing.BREAKEVEN)

    return curves.groupBy(*keys, "breakeven").agg(
        qty(0).alias("quantity"), qty(1).alias("quantity_usage")
    )


def recommendation_savings(
    items: DataFrame, offers: DataFrame, start: str, end: str, payer=None
) -> DataFrame:
    """Window savings had each recommended instance quantity been bought."""
    keys = list(dm.GROUP_KEYS)
    hours = window_hour_count(start, end)
    groups, fleet = dm.demand(items, start, end, dm.REGIONAL, payer, reuse=True)
    priced = _priced_groups(fleet, groups, offers, keys)
    sized = size_instance_offers(fleet, priced, keys, hours, sizing.BREAKEVEN).where(
        F.col("offertermcode").isNotNull() & (F.col("qty_by_instances") > 0)
    )
    plan = sized.select(
        *keys, "offertermcode", "ondemandhourlycost", "breakevenpercentage",
        F.col("qty_by_instances").alias("quantity"),
    )
    curve = sizing.demand_duration_curve(fleet, keys, "instances")
    covered = sizing.covered_hours(F.col("level"), F.col("hours"), F.col("quantity"))
    agg = join_keys(plan, curve, keys).groupBy(*plan.columns).agg(covered.alias("covered_hours"))
    rate = F.col("ondemandhourlycost")
    savings = rate * F.col("covered_hours") - F.col("quantity") * F.col(
        "breakevenpercentage"
    ) * rate * F.lit(hours)
    return agg.select(
        *keys,
        "offertermcode",
        "quantity",
        "covered_hours",
        savings.alias("savings"),
    )


def unpriced_usage_skus(
    items: DataFrame, offers: DataFrame, start: str, end: str, payer=None
) -> DataFrame:
    """Reservable instance usage whose SKU has no reservation offer."""
    keys = list(dm.GROUP_KEYS)
    hours = dm.assigned_hours(dm.eligible_resource_rows(items, start, end, payer))
    unpriced = hours.where(F.col("service_code") != schemas.CAPACITY_SERVICE).join(
        offers.select("sku").distinct(), "sku", "left_anti"
    )
    hourly = unpriced.groupBy(*keys, "hour").agg(
        F.count_if(F.col("amounts") > 0).alias("instances"), F.sum("cost").alias("cost")
    )
    per_group = hourly.groupBy(*keys).agg(
        F.count_if(F.col("instances") > 0).alias("hours"),
        F.max("instances").alias("peak_instances"),
        F.sum("cost").cast("double").alias("cost"),
    )
    return per_group.where(F.col("hours") > 0)


def approx_demand_percentiles(
    items: DataFrame, start: str, end: str, percentiles=(0.5, 0.9, 0.99), payer=None
) -> DataFrame:
    """Percentiles of hourly instance demand per group, idle hours as 0.

    Read off the duration curve: exact, and without a dense hour grid.
    """
    keys = list(dm.GROUP_KEYS)
    hours = window_hour_count(start, end)
    _, fleet = dm.demand(items, start, end, dm.REGIONAL, payer)
    curve = sizing.demand_duration_curve(fleet, keys, "instances")
    names = [f"p{round(p * 100)}" for p in percentiles]
    return curve.groupBy(*keys).agg(
        *[
            sizing.level_at_rank(F.col("level"), F.col("hours_at_least"), hours, p).alias(n)
            for p, n in zip(percentiles, names)
        ]
    )


def purchase_plan_across_offers(
    items: DataFrame, offers: DataFrame, start: str, end: str, payer=None
) -> DataFrame:
    """Cheapest mix of offers and on-demand per purchase group.

    Demand is layered: the k-th unit is needed in hours_at_least(k) hours. Each
    layer is bought from whichever option costs least over the window: on
    demand (rate x hours used) or an offer (its break-even fraction x rate x
    window hours, the term cost pro-rated to the window). Consecutive levels
    with the same hours form one segment, so work stays per distinct level. A
    group without a usable offer stays on demand, with its costs unknown.
    """
    keys = list(dm.GROUP_KEYS)
    hours = window_hour_count(start, end)
    groups, fleet = dm.demand(items, start, end, dm.REGIONAL, payer, reuse=True)
    curve = sizing.demand_duration_curve(fleet, keys, "instances")
    up = Window.partitionBy(*keys).orderBy("level")
    segments = curve.select(
        *keys,
        "level",
        "hours_at_least",
        (F.col("level") - F.coalesce(F.lag("level").over(up), F.lit(0))).alias("units"),
    )
    usable = F.col("breakevenpercentage").isNotNull() & F.col("ondemandhourlycost").isNotNull()
    offer_side = offers.where(usable).select(
        "sku", "offertermcode", "key", "ondemandhourlycost", "breakevenpercentage"
    )
    rate = F.col("ondemandhourlycost")
    options = segments.join(offer_side, "sku", "left").select(
        *keys,
        "level",
        "units",
        "hours_at_least",
        F.struct(
            (F.col("breakevenpercentage") * rate * F.lit(hours)).alias("unit_cost"),
            F.col("offertermcode"),
            F.col("key"),
            (rate * F.col("hours_at_least")).alias("on_demand_unit_cost"),
        ).alias("o"),
    )
    best = options.groupBy(*keys, "level", "units", "hours_at_least").agg(
        F.min("o").alias("best")
    )
    reserve = F.col("best.unit_cost") < F.col("best.on_demand_unit_cost")
    choice = best.select(
        *keys,
        "units",
        "hours_at_least",
        F.when(reserve, F.col("best.offertermcode")).alias("offertermcode"),
        F.when(reserve, F.col("best.key")).otherwise(F.lit("OnDemand")).alias("option"),
        F.when(reserve, F.col("best.unit_cost"))
        .otherwise(F.col("best.on_demand_unit_cost"))
        .alias("unit_cost"),
        F.col("best.on_demand_unit_cost").alias("on_demand_unit_cost"),
    )
    return choice.groupBy(*keys, "option", "offertermcode").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.col("units") * F.col("hours_at_least")).cast("bigint").alias("unit_hours"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("plan_cost"),
        F.sum(F.col("units") * F.col("on_demand_unit_cost")).alias("on_demand_cost"),
    ).withColumn("savings", F.col("on_demand_cost") - F.col("plan_cost"))


CAPACITY_MONEY = (
    ("ondemandhourlycost", "on_demand_rate"),
    ("upfrontfee", "upfront_fee"),
    ("adjustedpriceperunit", "recurring_rate"),
    ("reservedinstancecost", "reserved_cost"),
    ("ondemandcostforterm", "on_demand_cost"),
    ("costsavings", "savings"),
)


def recommend_capacity(
    items: DataFrame,
    capacity_offers: DataFrame,
    start: str,
    end: str,
    block_size: int = 100,
    rule: str = sizing.BREAKEVEN,
    account: str | None = None,
) -> DataFrame:
    """Capacity blocks to buy per account, region, usage type and offer.

    Demand is whole units per hour (split and sub-hour lines summed, tables of
    one usage type added together). Money columns are per block.
    """
    keys = list(dm.CAPACITY_KEYS)
    hours = window_hour_count(start, end)
    # Per (group, sku, resource, hour) first, with text values as hash keys, and
    # written once: units per hour, the group's greatest SKU and its id list
    # all come from those rows.
    resource_hours = materialize(
        dm.capacity_rows(items, start, end, account)
        .groupBy(
            F.col("line_item_usage_account_id").alias("usage_account_id"),
            F.col("product_region").alias("region"),
            F.col("product_usage_type").alias("usage_type"),
            F.col("product_sku").alias("sku"),
            F.col("line_item_resource_id").alias("resource_id"),
            hour_of("line_item_usage_start_date").alias("hour"),
        )
        .agg(F.sum(exact("line_item_usage_amount")).alias("units")),
        "capacity-hours",
    )
    units = resource_hours.groupBy(*keys, "hour").agg(F.sum("units").alias("units"))
    per_resource = resource_hours.groupBy(*keys, "sku", "resource_id").agg(F.sum("units").alias("total"))
    info = per_resource.groupBy(*keys).agg(
        F.max("sku").alias("sku"),
        F.array_sort(F.collect_set("resource_id")).alias("resource_ids"),
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(38,10)")).alias("total"),
    )
    offer_cols = [
        "offertermcode",
        "region",
        "service",
        "platform",
        "leaseterm",
        "purchaseoption",
        "offeringclass",
        "percentsavings",
        "breakevenpercentage",
        *[m for m, _ in CAPACITY_MONEY],
    ]
    offer_side = capacity_offers.select("sku", *[F.col(c).alias(f"o_{c}") for c in offer_cols])
    priced = info.join(offer_side, "sku", "left")
    curve = sizing.demand_duration_curve(units, keys, "units")
    joined = join_keys(priced, curve, keys, "left")
    ident = [*keys, "o_offertermcode", "o_leaseterm", "o_purchaseoption"]
    quantities = joined.groupBy(*ident).agg(
        sizing.quantity(
            F.col("level"), F.col("hours_at_least"), F.col("o_breakevenpercentage"), hours, rule
        ).alias("q")
    )
    sized = join_keys(priced, quantities, ident)
    scale = F.lit(block_size)
    return sized.select(
        *keys,
        "sku",
        F.col("o_offertermcode").alias("offertermcode"),
        F.coalesce(F.col("o_region"), F.col("region")).alias("location"),
        F.col("o_service").alias("service"),
        F.col("o_platform").alias("platform"),
        F.col("o_leaseterm").cast("int").alias("lease_term"),
        F.col("o_purchaseoption").alias("purchase_option"),
        F.col("o_offeringclass").alias("offering_class"),
        F.col("o_percentsavings").alias("percent_savings"),
        F.col("o_breakevenpercentage").alias("breakeven"),
        *[(F.col(f"o_{m}") * scale).alias(n) for m, n in CAPACITY_MONEY],
        F.col("total").cast("double").alias("total_usage"),
        F.floor(F.col("q") / scale).cast("bigint").alias("blocks"),
        (F.col("total").cast("double") / F.lit(float(hours))).alias("average_usage"),
        "resource_ids",
    )
