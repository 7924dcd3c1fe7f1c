"""Spend, transfer and footprint reports over canonical line items.

Every report is a filter plus a grouped aggregation, so Spark runs a partial
aggregate before the shuffle and a hot key (one bucket holding a large share
of the rows) collapses to one row per map task. Money is summed as an exact
decimal so a total does not depend on how rows were partitioned, then returned
as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import (
    exact,
    hour_of,
    region_of_prefix,
    region_prefix,
    reservable,
)


def _payer() -> Column:
    return F.col("bill_payer_account_id").alias("payer_account_id")

COST = "line_item_unblended_cost"


def _cost(name: str = "cost") -> Column:
    return F.sum(exact(COST)).cast("double").alias(name)


def scope_line_items(
    items: DataFrame,
    payer: str | None = None,
    account: str | None = None,
    start: str | None = None,
    end: str | None = None,
    periods: list[str] | None = None,
) -> DataFrame:
    """Restrict by payer, usage account, half-open usage window or billing months.

    Payer, account and billing month are partition keys of the written table,
    so on a partitioned scan these predicates prune whole folders.
    """
    cond = F.lit(True)
    if payer is not None:
        cond = cond & (F.col("bill_payer_account_id") == payer)
    if account is not None:
        cond = cond & (F.col("line_item_usage_account_id") == account)
    if start is not None:
        cond = cond & (F.col("line_item_usage_start_date") >= F.to_timestamp_ntz(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("line_item_usage_start_date") < F.to_timestamp_ntz(F.lit(end)))
    if periods is not None:
        cond = cond & F.col("billing_period").isin([F.to_date(F.lit(p)) for p in periods])
    return items.where(cond)


def _ranked(df: DataFrame, cols) -> DataFrame:
    """Dearest first, then the larger count, then the keys; NULL cost last."""
    return df.orderBy(
        F.col("cost").desc_nulls_last(),
        F.col("line_item_count").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in cols],
    )


def cost_by_service(items: DataFrame, start=None, end=None, payer=None) -> DataFrame:
    """Spend per payer and product code, dearest first, labelled by service name."""
    scoped = scope_line_items(items, payer=payer, start=start, end=end)
    # Spend per (payer, code, service name) first: the name is a hash key, so
    # the text max below only sees the few names of each product code.
    per_name = scoped.groupBy(
        _payer(),
        F.col("line_item_product_code").alias("product_code"),
        F.col("product_service_name").alias("name"),
    ).agg(F.sum(exact(COST)).alias("cost"))
    return (
        per_name.groupBy("payer_account_id", "product_code")
        .agg(F.max("name").alias("name"), F.sum("cost").cast("double").alias("cost"))
        .select(
            "payer_account_id",
            "product_code",
            F.coalesce(F.col("name"), F.col("product_code")).alias("service"),
            "cost",
        )
        .orderBy(F.col("cost").desc_nulls_last(), "payer_account_id", "product_code")
    )


def _transfers() -> Column:
    return F.col("product_product_family") == "Data Transfer"


def external_transfers() -> Column:
    """Line items of data sent to the internet."""
    return _transfers() & (F.col("product_to_location") == "External")


def inter_region_transfers() -> Column:
    """Line items of data sent between two known, different regions."""
    frm, to = F.col("product_from_location"), F.col("product_to_location")
    return _transfers() & (frm != to) & (frm != "External") & (to != "External")


def has_vcpus() -> Column:
    return F.col("product_vcpu").isNotNull() & (F.col("product_vcpu") != 0)


def external_transfer_cost(items: DataFrame, payer=None, periods=None) -> DataFrame:
    """Internet egress cost per payer, month, service and source location."""
    scoped = scope_line_items(items, payer=payer, periods=periods)
    keys = ["payer_account_id", "billing_period", "service", "region"]
    out = (
        scoped.where(external_transfers())
        .groupBy(
            _payer(),
            "billing_period",
            F.col("line_item_product_code").alias("service"),
            F.col("product_from_location").alias("region"),
        )
        .agg(_cost(), F.count(F.lit(1)).alias("line_item_count"))
    )
    return _ranked(out, keys)


def inter_region_routes(items: DataFrame, start=None, end=None, payer=None) -> DataFrame:
    """Transfer rows between two known, different regions (directional)."""
    return scope_line_items(items, payer=payer, start=start, end=end).where(inter_region_transfers())


def inter_region_transfer_cost(items: DataFrame, start=None, end=None, payer=None) -> DataFrame:
    """Directional inter-region transfer cost per payer, service and route."""
    keys = ["payer_account_id", "service", "from_location", "to_location"]
    out = (
        inter_region_routes(items, start, end, payer)
        .groupBy(
            _payer(),
            F.col("line_item_product_code").alias("service"),
            F.col("product_from_location").alias("from_location"),
            F.col("product_to_location").alias("to_location"),
        )
        .agg(_cost(), F.count(F.lit(1)).alias("line_item_count"))
    )
    return _ranked(out, keys)


def vcpu_by_region(items: DataFrame, payer=None, periods=None) -> DataFrame:
    """vCPUs of distinct resources per payer, month, service and region.

    Each resource counts once at its greatest vCPU; rows without a resource id
    in a group act as one resource. Not time-weighted.
    """
    scoped = scope_line_items(items, payer=payer, periods=periods).where(has_vcpus())
    per_resource = scoped.groupBy(
        "bill_payer_account_id",
        "billing_period",
        "line_item_resource_id",
        "line_item_product_code",
        "product_region",
    ).agg(F.max("product_vcpu").alias("vcpu"))
    return per_resource.groupBy(
        _payer(),
        "billing_period",
        F.col("line_item_product_code").alias("service"),
        F.col("product_region").alias("region"),
    ).agg(F.sum("vcpu").cast("bigint").alias("vcpus"))


def vcpu_hours_by_region(items: DataFrame) -> DataFrame:
    """Time-weighted vCPU hours of usage rows billed by the hour."""
    rows = items.where(
        F.col("line_item_line_item_type").isin("Usage", "DiscountedUsage")
        & (F.col("pricing_unit") == "Hrs")
        & (F.col("product_vcpu") > 0)
        & F.col("line_item_usage_amount").isNotNull()
    )
    return rows.groupBy(
        _payer(),
        "billing_period",
        F.col("line_item_product_code").alias("service"),
        F.col("product_region").alias("region"),
    ).agg(
        F.sum(  # ten places of the amount survive the product
            F.col("line_item_usage_amount").cast("decimal(28,10)") * F.col("product_vcpu").cast("decimal(9,0)")
        )
        .cast("double")
        .alias("vcpu_hours")
    )


def cost_by_account_month(items: DataFrame) -> DataFrame:
    return items.groupBy(
        _payer(),
        "billing_period",
        F.col("line_item_usage_account_id").alias("usage_account_id"),
        F.col("line_item_product_code").alias("product_code"),
    ).agg(_cost(), F.count(F.lit(1)).alias("line_item_count"))


def cost_by_region_service(items: DataFrame) -> DataFrame:
    return items.groupBy(
        _payer(),
        "billing_period",
        F.col("product_region").alias("region"),
        F.col("line_item_product_code").alias("product_code"),
    ).agg(_cost())


def daily_cost_by_service(items: DataFrame) -> DataFrame:
    return items.groupBy(
        _payer(),
        F.to_date("line_item_usage_start_date").alias("usage_date"),
        F.col("line_item_product_code").alias("product_code"),
    ).agg(_cost())


def cost_by_line_item_type(items: DataFrame) -> DataFrame:
    return items.groupBy(
        _payer(), "billing_period", F.col("line_item_line_item_type").alias("line_item_type")
    ).agg(_cost(), F.count(F.lit(1)).alias("line_item_count"))


def monthly_cost_change(items: DataFrame) -> DataFrame:
    """Month-over-month spend change per payer and product code.

    The window runs over one row per month of a (payer, product) pair, so its
    partitions stay tiny however many line items there are.
    """
    monthly = items.groupBy(
        _payer(), F.col("line_item_product_code").alias("product_code"), "billing_period"
    ).agg(F.sum(exact(COST)).alias("cost"))
    w = Window.partitionBy("payer_account_id", "product_code").orderBy("billing_period")
    prev_period = F.lag("billing_period").over(w)
    prev_cost = F.when(
        prev_period == F.add_months(F.col("billing_period"), -1), F.lag("cost").over(w)
    )
    return monthly.select(
        "payer_account_id",
        "product_code",
        "billing_period",
        F.col("cost").cast("double").alias("cost"),
        prev_cost.cast("double").alias("previous_cost"),
        (F.col("cost") - prev_cost).cast("double").alias("change"),
    )


def top_resources_by_cost(items: DataFrame, k: int = 10) -> DataFrame:
    """The k dearest resources per payer and billing month.

    `row_number() <= k` lets Spark insert a per-partition group limit before
    the shuffle, so only k rows per month leave each task.
    """
    per_resource = (
        items.where(F.col("line_item_resource_id").isNotNull())
        .groupBy(_payer(), "billing_period", F.col("line_item_resource_id").alias("resource_id"))
        .agg(F.sum(exact(COST)).alias("cost"))
    )
    w = Window.partitionBy("payer_account_id", "billing_period").orderBy(
        F.col("cost").desc_nulls_last(), F.col("resource_id").asc()
    )
    return (
        per_resource.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "payer_account_id",
            "billing_period",
            F.col("rank").cast("int"),
            "resource_id",
            F.col("cost").cast("double"),
        )
    )


def top_transfer_routes(items: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    """The k dearest inter-region routes per payer, over all services."""
    routes = (
        inter_region_routes(items, start, end)
        .groupBy(
            _payer(),
            F.col("product_from_location").alias("from_location"),
            F.col("product_to_location").alias("to_location"),
        )
        .agg(F.sum(exact(COST)).alias("cost"))
    )
    w = Window.partitionBy("payer_account_id").orderBy(
        F.col("cost").desc_nulls_last(), "from_location", "to_location"
    )
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "payer_account_id",
            F.col("rank").cast("int"),
            "from_location",
            "to_location",
            F.col("cost").cast("double"),
        )
    )


def late_charges(items: DataFrame) -> DataFrame:
    """Charges whose usage started before their billing period."""
    late = items.where(
        F.col("line_item_usage_start_date") < F.col("bill_billing_period_start_date")
    )
    return late.groupBy(
        _payer(),
        "billing_period",
        F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("usage_month"),
    ).agg(F.count(F.lit(1)).alias("line_item_count"), _cost())


def resource_lifetimes(items: DataFrame) -> DataFrame:
    """Lifetime, active hours and cost of every billed resource."""
    return (
        items.where(F.col("line_item_resource_id").isNotNull())
        .groupBy(_payer(), F.col("line_item_resource_id").alias("resource_id"))
        .agg(
            F.min("line_item_usage_start_date").alias("first_start"),
            F.max("line_item_usage_end_date").alias("last_end"),
            F.count_distinct(hour_of("line_item_usage_start_date")).alias("active_hours"),
            _cost(),
            F.count(F.lit(1)).alias("line_item_count"),
        )
    )


def approx_distinct_resources(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct resources per payer, month and product."""
    return items.groupBy(
        _payer(), "billing_period", F.col("line_item_product_code").alias("product_code")
    ).agg(F.approx_count_distinct("line_item_resource_id", rsd).cast("double").alias("resources"))


def reservation_coverage(items: DataFrame) -> DataFrame:
    """Share of reservable usage already covered by reservations."""
    rows = items.where(reservable())
    amount = exact("line_item_usage_amount")
    covered = F.coalesce(F.sum(F.when(F.col("pricing_term") == "Reserved", amount)), F.lit(0))
    on_demand = F.coalesce(F.sum(F.when(F.col("pricing_term") == "OnDemand", amount)), F.lit(0))
    agg = rows.groupBy(
        _payer(),
        "billing_period",
        F.col("product_service_code").alias("service_code"),
        F.col("product_region").alias("region"),
    ).agg(covered.alias("covered"), on_demand.alias("on_demand"))
    total = F.col("covered") + F.col("on_demand")
    ratio = F.col("covered").cast("double") / total.cast("double")
    return agg.select(
        "payer_account_id",
        "billing_period",
        "service_code",
        "region",
        F.col("covered").cast("double").alias("covered"),
        F.col("on_demand").cast("double").alias("on_demand"),
        F.when(total != 0, ratio).alias("coverage"),
    )


def region_from_usage_type(items: DataFrame) -> DataFrame:
    """Region of each distinct usage type, from its prefix code."""
    types = items.select(F.col("line_item_usage_type").alias("usage_type")).where(
        F.col("usage_type").isNotNull()
    ).distinct()
    prefix = region_prefix("usage_type")
    return types.select("usage_type", prefix.alias("prefix"), region_of_prefix(prefix).alias("region"))


# What reservations cost, by charge type.


def _amount(name: str):
    """Money as an exact decimal that leaves room for sums; missing is 0."""
    return F.coalesce(F.col(name).cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))


def _unused_reservation():
    return _amount("reservation_unused_amortized_upfront_fee_for_billing_period") + _amount(
        "reservation_unused_recurring_fee"
    )


def _total(amount, name: str):
    return F.sum(amount).cast("double").alias(name)


def amortized_cost_by_account(items: DataFrame) -> DataFrame:
    """Spend with reservation fees spread over the hours that used them.

    Usage under a reservation counts at its effective cost, and its unused part
    where the monthly fee is charged. The upfront purchase itself counts as
    nothing, since it is in both. Other charges count as billed.
    """
    charge = F.col("line_item_line_item_type")
    unblended = _amount("line_item_unblended_cost")
    unused = F.when(charge == "RIFee", _unused_reservation()).otherwise(F.lit(0))
    amortized = (
        F.when(charge == "DiscountedUsage", _amount("reservation_effective_cost"))
        .when(charge == "RIFee", _unused_reservation())
        .when((charge == "Fee") & (F.col("pricing_term") == "Reserved"), F.lit(0))
        .otherwise(unblended)
    )
    return items.groupBy(
        _payer(),
        "billing_period",
        F.col("line_item_usage_account_id").alias("usage_account_id"),
        F.col("line_item_product_code").alias("product_code"),
    ).agg(
        _total(unblended, "unblended_cost"),
        _total(amortized, "amortized_cost"),
        _total(unused, "unused_cost"),
    )


def reservation_payoff(items: DataFrame) -> DataFrame:
    """On-demand price of the usage that reservations covered, against what they cost."""
    charge = F.col("line_item_line_item_type")
    used, fee = charge == "DiscountedUsage", charge == "RIFee"

    def total(condition, amount):
        return F.sum(F.when(condition, amount).otherwise(F.lit(0)))

    on_demand = total(used, _amount("pricing_public_on_demand_cost"))
    spent = total(used, _amount("reservation_effective_cost"))
    unused = total(fee, _unused_reservation())
    net = total(
        used | fee,
        F.when(used, _amount("pricing_public_on_demand_cost") - _amount("reservation_effective_cost"))
        .otherwise(-_unused_reservation()),
    )
    return items.where(used | fee).groupBy(
        _payer(),
        "billing_period",
        F.col("line_item_product_code").alias("product_code"),
        F.col("product_region").alias("region"),
    ).agg(
        on_demand.cast("double").alias("on_demand_cost"),
        spent.cast("double").alias("used_cost"),
        unused.cast("double").alias("unused_cost"),
        net.cast("double").alias("net_savings"),
    )


def charge_back_payer_costs(items: DataFrame) -> DataFrame:
    """What every account of a bill owes once the payer account's own costs are shared out.

    Members share them in proportion to their own positive costs. Per payer and
    month, the charges add up to the whole bill.
    """
    own = items.groupBy(
        _payer(), "billing_period", F.col("line_item_usage_account_id").alias("usage_account_id")
    ).agg(F.coalesce(F.sum(exact(COST)), F.lit(0)).cast("double").alias("own_cost"))
    bill = Window.partitionBy("payer_account_id", "billing_period")
    pays = F.col("usage_account_id").eqNullSafe(F.col("payer_account_id"))
    share = F.when(~pays & (F.col("own_cost") > 0), F.col("own_cost")).otherwise(0.0)
    members = F.sum(share).over(bill)
    shared = F.sum(F.when(pays, F.col("own_cost")).otherwise(0.0)).over(bill)
    allocated = F.when(members > 0, F.when(pays, -F.col("own_cost")).otherwise(shared * share / members)).otherwise(0.0)
    return own.withColumn("allocated_cost", allocated).withColumn(
        "charged_cost", F.col("own_cost") + F.col("allocated_cost")
    )
