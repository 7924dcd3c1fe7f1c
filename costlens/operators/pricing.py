"""Reservation price lists: derive capacity offers and search instance offers.

Price lists are small dimension tables (thousands of rows). They are still
processed as DataFrames so they join the usage side without a driver round
trip, and every lookup that pairs them with usage is size-checked before it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.billing import offer_key, region_from_usage_type
from costlens.functions.parse import parse_double
from costlens.operators.joins import join_keys


def _years(c: Column) -> Column:
    return c * F.lit(schemas.HOURS_PER_YEAR)


def capacity_on_demand_rates(prices: DataFrame) -> DataFrame:
    """Billable on-demand unit rate of each SKU.

    Only open-ended tiers count (`endingrange` is `Inf`), and free-tier prices
    are ignored; the greatest remaining price is the rate.
    """
    rows = prices.where(
        (F.col("termtype") == "OnDemand")
        & (F.col("endingrange") == "Inf")
        & ~F.coalesce(F.col("pricedescription").contains("(free tier)"), F.lit(False))
    )
    return rows.groupBy("sku").agg(
        F.max(parse_double("priceperunit")).alias("on_demand_rate"),
        F.count(F.lit(1)).alias("rate_rows"),
    )


def pivot_offer_fees(prices: DataFrame) -> DataFrame:
    """One row per reserved offer with its upfront fee and recurring rate."""
    reserved = prices.where(F.col("termtype") == "Reserved").select(
        "*",
        parse_double("priceperunit").alias("price"),
        F.regexp_extract(F.col("leasecontractlength"), r"^\s*([0-9]+)", 1)
        .try_cast("int")
        .alias("leaseterm"),
    )
    upfront = F.col("pricedescription") == "Upfront Fee"
    return reserved.groupBy(
        "sku", "usagetype", "leaseterm", "purchaseoption", "location", "servicename"
    ).agg(
        F.max("offertermcode").alias("offertermcode"),
        F.max("ratecode").alias("ratecode"),
        F.max("group").alias("platform"),
        F.max("offeringclass").alias("offeringclass"),
        F.max(F.when(upfront, F.col("price"))).alias("upfrontfee"),
        F.max(F.when(~upfront, F.col("price"))).alias("adjustedpriceperunit"),
    )


def offer_economics(df: DataFrame) -> DataFrame:
    """Term costs, break-even fraction, savings and the offer key.

    A missing fee leaves the derived columns NULL; a zero on-demand rate
    leaves break-even and percent savings NULL.
    """
    years = F.col("leaseterm")
    reserved = F.col("upfrontfee") + _years(F.col("adjustedpriceperunit") * years)
    on_demand = _years(F.col("ondemandhourlycost") * years)
    savings = on_demand - reserved
    return df.withColumns(
        {
            "reservedinstancecost": reserved,
            "ondemandcostforterm": on_demand,
            "breakevenpercentage": F.try_divide(reserved, on_demand),
            "costsavings": savings,
            "percentsavings": F.try_divide(savings * 100, on_demand),
            "key": offer_key(years, F.col("purchaseoption"), F.col("offeringclass")),
        }
    )


CAPACITY_OFFER_COLUMNS = (
    "sku",
    "offertermcode",
    "ratecode",
    "platform",
    "usagetype",
    "region",
    "service",
    "purchaseoption",
    "offeringclass",
    "key",
    "leaseterm",
    "adjustedpriceperunit",
    "ondemandhourlycost",
    "breakevenpercentage",
    "upfrontfee",
    "reservedinstancecost",
    "ondemandcostforterm",
    "costsavings",
    "percentsavings",
)


def build_capacity_offers(prices: DataFrame) -> DataFrame:
    """Raw capacity price list to comparable reserved-capacity offers.

    On-demand rates are reduced to one row per SKU before they meet the
    reserved rows, so the pairing is a one-to-many equi-join.
    """
    rates = capacity_on_demand_rates(prices).select(
        "sku", F.col("on_demand_rate").alias("ondemandhourlycost")
    )
    offers = pivot_offer_fees(prices).join(rates, "sku")
    offers = offers.withColumns(
        {
            "region": region_from_usage_type("usagetype"),
            "service": F.col("servicename"),
        }
    )
    return offer_economics(offers).select(*CAPACITY_OFFER_COLUMNS)


def _cheapest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("reservedinstancecost").asc_nulls_last(),
        F.col("percentsavings").desc_nulls_last(),
        "sku",
        "offertermcode",
    )


def best_offers(
    offers: DataFrame,
    service: str = "AmazonEC2",
    operating_system: str = "Linux",
    tenancy: str = "Shared",
    offering_class: str = "STANDARD",
    years: int = 1,
    min_vcpu: float = 8,
    min_memory: float = 32,
    exclude_types: str = "t2",
    exclude_regions: str = "us-gov",
) -> DataFrame:
    """Offers meeting hardware minimums, cheapest term first."""
    rows = offers.where(
        (F.col("service") == service)
        & (F.col("operatingsystem") == operating_system)
        & (F.col("tenancy") == tenancy)
        & (F.col("offeringclass") == offering_class)
        & (F.col("leaseterm") == years)
        & (F.col("vcpu") >= min_vcpu)
        & (F.col("memory") >= min_memory)
        & ~F.col("instancetype").startswith(exclude_types)
        & ~F.col("region").startswith(exclude_regions)
    )
    return _cheapest_first(
        rows.select(
            "sku",
            "offertermcode",
            "instancetype",
            "vcpu",
            "memory",
            "region",
            "upfrontfee",
            F.col("adjustedpriceperunit").alias("recurringhourlyfee"),
            "ondemandhourlycost",
            "reservedinstancecost",
            "percentsavings",
            "leaseterm",
            "purchaseoption",
            "offeringclass",
        )
    )


def compare_offers(
    offers: DataFrame,
    instance_type: str = "p2.8xlarge",
    service: str = "AmazonEC2",
    platform: str = "Windows with SQL Ent",
    tenancy: str = "Shared",
    offering_class: str = "STANDARD",
    years: int = 1,
) -> DataFrame:
    """One instance type's offers across regions and purchase options."""
    rows = offers.where(
        (F.col("instancetype") == instance_type)
        & (F.col("service") == service)
        & (F.col("platform") == platform)
        & (F.col("tenancy") == tenancy)
        & (F.col("offeringclass") == offering_class)
        & (F.col("leaseterm") == years)
    )
    return _cheapest_first(
        rows.select(
            "sku",
            "offertermcode",
            "instancetype",
            "region",
            "upfrontfee",
            F.col("adjustedpriceperunit").alias("recurringhourlyfee"),
            "ondemandhourlycost",
            "reservedinstancecost",
            "percentsavings",
            "leaseterm",
            "purchaseoption",
            "offeringclass",
        )
    )


def _close(actual: Column, expected: Column, rel: float) -> Column:
    both_null = actual.isNull() & expected.isNull()
    near = F.abs(actual - expected) <= F.lit(rel) * F.greatest(F.abs(actual), F.abs(expected))
    return both_null | F.coalesce(near, F.lit(False))


def validate_offers(offers: DataFrame, rel: float = 1e-6) -> DataFrame:
    """Recompute each offer's derived money columns and flag inconsistencies."""
    years = F.col("leaseterm")
    expected_reserved = F.col("upfrontfee") + _years(F.col("adjustedpriceperunit") * years)
    expected_on_demand = _years(F.col("ondemandhourlycost") * years)
    od_ok = F.col("expected_on_demand").isNotNull() & (F.col("expected_on_demand") != 0)
    with_expected = offers.withColumns(
        {"expected_reserved": expected_reserved, "expected_on_demand": expected_on_demand}
    ).withColumns(
        {
            "expected_breakeven": F.when(
                od_ok, F.col("expected_reserved") / F.col("expected_on_demand")
            ),
            "expected_savings": F.col("expected_on_demand") - F.col("expected_reserved"),
        }
    )
    expected_percent = F.when(
        od_ok, F.col("expected_savings") * 100 / F.col("expected_on_demand")
    )
    key = F.concat(
        years.cast("string"),
        F.lit("::"),
        F.upper(F.regexp_replace("purchaseoption", " ", "")),
        F.lit("::"),
        F.col("offeringclass"),
    )
    consistent = (
        _close(F.col("reservedinstancecost"), F.col("expected_reserved"), rel)
        & _close(F.col("ondemandcostforterm"), F.col("expected_on_demand"), rel)
        & _close(F.col("costsavings"), F.col("expected_savings"), rel)
        & _close(F.col("breakevenpercentage"), F.col("expected_breakeven"), rel)
        & _close(F.col("percentsavings"), expected_percent, rel)
        & F.coalesce(F.col("key") == key, F.lit(False))
    )
    return with_expected.select(
        "sku",
        "offertermcode",
        "expected_reserved",
        "expected_on_demand",
        "expected_breakeven",
        consistent.alias("consistent"),
    )


def cheapest_region(offers: DataFrame) -> DataFrame:
    """Per instance configuration and term, the region where it costs least."""
    config = [
        "service",
        "instancetype",
        "platform",
        "tenancy",
        "leaseterm",
        "purchaseoption",
        "offeringclass",
    ]
    best = F.min(F.struct("reservedinstancecost", "region"))
    return (
        offers.where(F.col("reservedinstancecost").isNotNull())
        .groupBy(*config)
        .agg(best.alias("best"), F.count_distinct("region").alias("region_count"))
        .select(*config, "best.region", "best.reservedinstancecost", "region_count")
    )


def best_offer_per_sku(offers: DataFrame) -> DataFrame:
    """Per SKU, the offer with the greatest percent savings.

    Ties go to the least reserved cost (NULL last), then the least offer term
    code. A min over a struct sort key keeps it a single partial aggregation.
    """
    order = F.struct(
        (-F.col("percentsavings")).alias("p"),
        F.col("reservedinstancecost").isNull().alias("n"),
        F.col("reservedinstancecost").alias("c"),
        F.col("offertermcode").alias("o"),
    )
    pick = F.min_by(F.struct("offertermcode", "key", "percentsavings", "reservedinstancecost"), order)
    return (
        offers.where(F.col("percentsavings").isNotNull())
        .groupBy("sku")
        .agg(pick.alias("best"))
        .select("sku", "best.*")
    )


def offer_savings_distribution(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of percent savings per service, lease and option."""
    q = F.percentile_approx("percentsavings", [0.25, 0.5, 0.75], accuracy)
    return (
        offers.where(F.col("percentsavings").isNotNull())
        .groupBy("service", "leaseterm", "purchaseoption")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("offers"))
        .select(
            "service",
            "leaseterm",
            "purchaseoption",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
            "offers",
        )
    )


def list_prices(offers: DataFrame, prices: DataFrame) -> DataFrame:
    """The published on-demand price of each SKU: sku, list_price.

    Instance offers state it; for SKUs that have none there, the capacity price list does.
    """
    instances = offers.groupBy("sku").agg(F.max("ondemandhourlycost").alias("instance_price"))
    capacity = capacity_on_demand_rates(prices).select("sku", "on_demand_rate")
    both = instances.join(capacity, "sku", "full")
    return both.select("sku", F.coalesce("instance_price", "on_demand_rate").alias("list_price")).where(
        "list_price IS NOT NULL"
    )


def audit_billed_rates(items: DataFrame, listed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """On-demand usage of each payer, month and SKU at its billed cost and at its list price.

    A line item deviates if both differ by more than `tolerance`; the overcharge
    counts deviating line items only and is negative where too little was billed.
    """
    cost, amount = F.col("line_item_unblended_cost"), F.col("line_item_usage_amount")
    checked = items.where(
        (F.col("pricing_term") == "OnDemand")
        & (F.col("line_item_line_item_type") == "Usage")
        & cost.isNotNull()
        & amount.isNotNull()
    ).join(listed, F.col("product_sku") == F.col("sku"))
    at_list = amount * F.col("list_price")
    deviates = F.abs(cost - at_list) > tolerance

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("decimal(38,10)")), F.lit(0)).cast("double")

    return checked.groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"), "billing_period", "sku", "list_price"
    ).agg(
        F.count("*").alias("line_item_count"),
        total(cost).alias("billed_cost"),
        total(at_list).alias("list_cost"),
        F.count_if(deviates).alias("deviating_items"),
        total(F.when(deviates, cost - at_list)).alias("overcharge"),
    )


# What makes instances of two regions the same.
CONFIGURATION = ("service", "instancetype", "operatingsystem", "platform", "tenancy", "operation")


def cheaper_regions(usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Other regions where the same configuration costs less on demand, and what moving there saves.

    `usage` has payer_account_id, sku and usage_amount. Each used SKU has a row for
    every cheaper region; the rows are alternatives. Government regions are no targets.
    """
    skus = offers.groupBy("sku").agg(
        F.max("ondemandhourlycost").alias("price"), F.max("region").alias("region"), *[F.max(c).alias(c) for c in CONFIGURATION]
    )
    targets = (
        skus.where((F.col("price") > 0) & ~F.col("region").startswith("us-gov"))
        .groupBy(*CONFIGURATION, F.col("region").alias("target_region"))
        .agg(F.min("price").alias("target_price"))
    )
    cheaper = join_keys(skus, targets, CONFIGURATION).where(
        (F.col("target_region") != F.col("region")) & (F.col("target_price") < F.col("price"))
    )
    hours = (
        usage.groupBy("payer_account_id", "sku")
        .agg(F.sum(F.col("usage_amount").cast("decimal(38,10)")).cast("double").alias("usage_hours"))
        .where("usage_hours IS NOT NULL")
    )
    return hours.join(cheaper, "sku").select(
        "payer_account_id",
        "sku",
        "region",
        "target_region",
        "usage_hours",
        "price",
        "target_price",
        (F.col("usage_hours") * (F.col("price") - F.col("target_price"))).alias("savings"),
    )
