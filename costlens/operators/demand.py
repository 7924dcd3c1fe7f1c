"""Hourly demand for reservations, built from eligible line items.

The chain is: eligible rows -> each resource's latest configuration and its
usage per clock hour -> demand per purchase group and hour. Every step is a
grouped aggregation (with map-side partial aggregation) or an equi-join on
(payer, resource), so no group's history is ever gathered into one value.
Hours without usage are not materialized: sizing only needs hours with demand,
and the window length is known from its bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.billing import exact, hour_of, on_demand_reservable, tenancy_or_shared
from costlens.operators.joins import join_keys
from costlens.operators.reports import scope_line_items
from costlens.session import materialize

# Columns that identify a reservation purchase group.
GROUP_KEYS = (
    "payer_account_id",
    "location",
    "sku",
    "usage_type",
    "operation",
    "tenancy",
    "service_code",
)

RESOURCE_KEYS = ("payer_account_id", "resource_id")

REGIONAL = "Regional"
ZONAL = "Zonal"


def reservable_usage(items: DataFrame) -> DataFrame:
    """On-demand line items that a reservation or reserved capacity can cover."""
    return items.where(on_demand_reservable())


def reservable_usage_rows(items: DataFrame) -> DataFrame:
    """The eligible rows with the columns a reader of them needs."""
    return reservable_usage(items).select(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_usage_account_id").alias("usage_account_id"),
        F.col("line_item_resource_id").alias("resource_id"),
        F.col("line_item_usage_start_date").alias("usage_start"),
        F.col("product_sku").alias("sku"),
        F.col("product_usage_type").alias("usage_type"),
        F.col("product_service_code").alias("service_code"),
        F.col("line_item_usage_amount").alias("usage_amount"),
    )


def eligible_resource_rows(items: DataFrame, start: str, end: str, payer=None) -> DataFrame:
    """Eligible rows of identified resources inside the half-open window."""
    scoped = scope_line_items(items, payer=payer, start=start, end=end)
    return reservable_usage(scoped).where(F.col("line_item_resource_id").isNotNull())


# Attributes that make up a resource's configuration, as (output name, column),
# compared in this order after the usage start when picking the latest.
CONFIG_ATTRIBUTES = (
    ("sku", "product_sku"),
    ("usage_type", "product_usage_type"),
    ("operation", "product_operation"),
    ("tenancy", "product_tenancy"),
    ("availability_zone", "line_item_availability_zone"),
    ("region", "product_region"),
    ("service_code", "product_service_code"),
)
CONFIG_NAMES = tuple(name for name, _ in CONFIG_ATTRIBUTES)


def _config_columns() -> list[Column]:
    return [F.col(src).alias(name) for name, src in CONFIG_ATTRIBUTES]


def _latest_config(start: str = "latest_start") -> Column:
    # Latest usage start wins; ties go to the greatest attributes, NULL lowest
    # (struct ordering compares field by field with NULL first). Applied only
    # to rows already reduced to one per configuration variant.
    return F.max(F.struct(F.col(start).alias("latest_start"), *[F.col(n) for n in CONFIG_NAMES]))


def config_variants(eligible: DataFrame) -> DataFrame:
    """One row per (payer, resource, configuration variant) with its latest start.

    A hash aggregate with string keys and a timestamp buffer: it collapses the
    line items to the few configurations each resource ever had before any
    struct comparison runs.
    """
    return eligible.groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_resource_id").alias("resource_id"),
        *_config_columns(),
    ).agg(F.max("line_item_usage_start_date").alias("latest_start"))


def latest_resource_configuration(eligible: DataFrame) -> DataFrame:
    """Each resource's latest eligible configuration; its whole history counts there."""
    latest = config_variants(eligible).groupBy(*RESOURCE_KEYS).agg(_latest_config().alias("c"))
    return latest.select(
        "payer_account_id",
        "resource_id",
        "c.latest_start",
        "c.sku",
        "c.usage_type",
        "c.operation",
        tenancy_or_shared(F.col("c.tenancy")).alias("tenancy"),
        "c.availability_zone",
        "c.region",
        "c.service_code",
    )


def resource_hourly_usage(eligible: DataFrame) -> DataFrame:
    """Exact usage per resource and clock hour; split and sub-hour lines summed."""
    return (
        eligible.where(F.col("line_item_usage_amount").isNotNull())
        .groupBy(
            F.col("bill_payer_account_id").alias("payer_account_id"),
            F.col("line_item_resource_id").alias("resource_id"),
            hour_of("line_item_usage_start_date").alias("hour"),
        )
        .agg(F.sum(exact("line_item_usage_amount")).alias("usage"))
    )


def purchase_groups(config: DataFrame, scope: str = REGIONAL) -> DataFrame:
    """Resource -> purchase group; zonal scope locates by zone, else region."""
    if scope == REGIONAL:
        location = F.col("region")
    elif scope == ZONAL:
        location = F.coalesce(F.col("availability_zone"), F.col("region"))
    else:
        raise ValueError(f"scope must be {REGIONAL!r} or {ZONAL!r}, not {scope!r}")
    return config.select(
        "payer_account_id",
        "resource_id",
        location.alias("location"),
        "sku",
        "usage_type",
        "operation",
        "tenancy",
        "service_code",
    )


def fleet_hourly_demand(hourly: DataFrame, groups: DataFrame) -> DataFrame:
    """Per purchase group and hour: resources running and usage capped at one.

    Capacity units are summed uncapped. `usage` stays an exact decimal here so
    whole-unit sizing does not depend on summation order.
    """
    joined = hourly.join(groups, list(RESOURCE_KEYS))
    capped = F.when(
        (F.col("service_code") == schemas.CAPACITY_SERVICE) | (F.col("usage") <= 1), F.col("usage")
    ).otherwise(F.lit(1).cast("decimal(38,10)"))
    return joined.groupBy(*GROUP_KEYS, "hour").agg(
        F.count(F.lit(1)).alias("instances"), F.sum(capped).alias("usage")
    )


def group_resource_ids(groups: DataFrame) -> DataFrame:
    """Sorted distinct resource ids of each purchase group."""
    return groups.groupBy(*GROUP_KEYS).agg(
        F.array_sort(F.collect_set("resource_id")).alias("resource_ids")
    )


def assigned_hours(eligible: DataFrame, scope: str = REGIONAL, within=()) -> DataFrame:
    """Per (payer, resource, hour): exact usage, cost and the resource's purchase group.

    `within` names columns of `eligible`, such as a period: each of their values
    is then looked at alone, also for the latest configuration.

    A hash aggregate per (resource, hour, configuration variant) keeps numeric
    buffers only; the resource's latest configuration is then the max over its
    variant rows, taken by a window whose partition is one resource (at most a
    few rows per hour of the window). The final per-hour sum reuses the
    window's partitioning, so it adds no shuffle. This replaces a second scan
    of the line items and a join.
    """
    owner = [*within, *RESOURCE_KEYS]
    per_variant = eligible.groupBy(
        *within,
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_resource_id").alias("resource_id"),
        hour_of("line_item_usage_start_date").alias("hour"),
        *_config_columns(),
    ).agg(
        F.sum(exact("line_item_usage_amount")).alias("usage"),
        F.count("line_item_usage_amount").alias("amounts"),
        F.sum(exact("line_item_unblended_cost")).alias("cost"),
        F.max("line_item_usage_start_date").alias("latest_start"),
    )
    latest = F.max(
        F.struct(F.col("latest_start"), *[F.col(n) for n in CONFIG_NAMES])
    ).over(Window.partitionBy(*owner))
    region = latest.getField("region")
    if scope == REGIONAL:
        location = region
    elif scope == ZONAL:
        location = F.coalesce(latest.getField("availability_zone"), region)
    else:
        raise ValueError(f"scope must be {REGIONAL!r} or {ZONAL!r}, not {scope!r}")
    assigned = per_variant.select(
        *owner,
        "hour",
        "usage",
        "amounts",
        "cost",
        location.alias("location"),
        latest.getField("sku").alias("sku"),
        latest.getField("usage_type").alias("usage_type"),
        latest.getField("operation").alias("operation"),
        tenancy_or_shared(latest.getField("tenancy")).alias("tenancy"),
        latest.getField("service_code").alias("service_code"),
        latest.getField("availability_zone").alias("availability_zone"),
    )
    return assigned.groupBy(*owner, "hour", *GROUP_KEYS[1:], "availability_zone").agg(
        F.sum("usage").alias("usage"), F.sum("amounts").alias("amounts"), F.sum("cost").alias("cost")
    )


def running_fleet(hours: DataFrame, within=()) -> DataFrame:
    """Per purchase group and hour of `assigned_hours`: resources running and capped usage."""
    capped = F.when(
        (F.col("service_code") == schemas.CAPACITY_SERVICE) | (F.col("usage") <= 1), F.col("usage")
    ).otherwise(F.lit(1).cast("decimal(38,10)"))
    return (
        hours.where(F.col("amounts") > 0)
        .groupBy(*within, *GROUP_KEYS, "hour")
        .agg(F.count(F.lit(1)).alias("instances"), F.sum(capped).alias("usage"))
    )


def demand(
    items: DataFrame,
    start: str,
    end: str,
    scope: str = REGIONAL,
    payer=None,
    reuse: bool = False,
):
    """(groups, hourly demand) of the eligible usage in [start, end).

    With `reuse`, the per-resource-hour table is written once to the shared
    checkpoint folder, so callers that read demand several times (curves,
    resource ids, savings) scan the line items once.
    """
    hours = assigned_hours(eligible_resource_rows(items, start, end, payer), scope).drop("cost")
    if reuse:
        hours = materialize(hours, "resource-hours")
    groups = hours.select(*RESOURCE_KEYS, *GROUP_KEYS[1:], "availability_zone").distinct()
    return groups, running_fleet(hours)


def capacity_rows(items: DataFrame, start: str, end: str, account=None) -> DataFrame:
    """Eligible provisioned-capacity rows in the window."""
    scoped = scope_line_items(items, account=account, start=start, end=end)
    return reservable_usage(scoped).where(F.col("product_service_code") == schemas.CAPACITY_SERVICE)


CAPACITY_KEYS = ("usage_account_id", "region", "usage_type")


def capacity_hourly_units(rows: DataFrame) -> DataFrame:
    """Units per (account, region, usage type) and hour; only hours with rows."""
    return rows.groupBy(
        F.col("line_item_usage_account_id").alias("usage_account_id"),
        F.col("product_region").alias("region"),
        F.col("product_usage_type").alias("usage_type"),
        hour_of("line_item_usage_start_date").alias("hour"),
    ).agg(F.sum(exact("line_item_usage_amount")).alias("units"))


def fill_hours(series: DataFrame, keys, value: str, start: str, end: str) -> DataFrame:
    """Give each group every hour of the half-open window, 0 where it has no value.

    Each row yields its own hour and the empty ones up to the next row; a group's
    first row also yields those before it. No hour grid is joined.
    """
    step = F.expr("INTERVAL 1 HOUR")
    in_time = Window.partitionBy(*keys).orderBy("hour")
    first = F.to_timestamp_ntz(F.lit(start))
    last = F.to_timestamp_ntz(F.lit(end)) - step
    spans = series.select(
        *keys,
        value,
        F.col("hour").alias("own_hour"),
        F.when(F.lag("hour").over(in_time).isNull(), first).otherwise(F.col("hour")).alias("since"),
        F.coalesce(F.lead("hour").over(in_time) - step, last).alias("until"),
    )
    hours = spans.withColumn("hour", F.explode(F.sequence("since", "until", step)))
    own = (F.col("hour") == F.col("own_hour")) & F.col(value).isNotNull()
    return hours.select(*keys, "hour", F.when(own, F.col(value)).otherwise(F.lit(0)).alias(value))


def capacity_hourly_demand(items: DataFrame, start: str, end: str, account=None) -> DataFrame:
    units = capacity_hourly_units(capacity_rows(items, start, end, account))
    dense = fill_hours(units, CAPACITY_KEYS, "units", start, end)
    return dense.select(*CAPACITY_KEYS, "hour", F.col("units").cast("double"))


def resized_resources(eligible: DataFrame) -> DataFrame:
    """Resources whose eligible usage changed SKU, with first and last SKU.

    Works on configuration variants (one row per resource and configuration,
    from hash aggregates), so the struct comparisons only see those rows.
    """
    variants = eligible.groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("line_item_resource_id").alias("resource_id"),
        *_config_columns(),
    ).agg(
        F.min("line_item_usage_start_date").alias("first_start"),
        F.max("line_item_usage_start_date").alias("latest_start"),
    )
    # The earliest start of each resource, by a window over its variant rows;
    # the grouping below keeps the window's partitioning.
    earliest = F.min("first_start").over(Window.partitionBy(*RESOURCE_KEYS))
    per_resource = variants.withColumn("earliest", earliest).groupBy(*RESOURCE_KEYS).agg(
        # Among the rows at the earliest start, the greatest SKU.
        F.max(F.when(F.col("first_start") == F.col("earliest"), F.col("sku"))).alias("first_sku"),
        _latest_config().getField("sku").alias("last_sku"),
        F.count_distinct("sku").alias("sku_count"),
        F.min("first_start").alias("first_seen"),
        F.max("latest_start").alias("last_seen"),
    )
    return per_resource.where(F.col("sku_count") > 1).select(
        *RESOURCE_KEYS,
        "first_sku",
        "last_sku",
        "sku_count",
        "first_seen",
        "last_seen",
    )


def normalized_unit_demand(items: DataFrame, start: str, end: str) -> DataFrame:
    """Hourly size-normalized compute units per family, region and platform."""
    rows = reservable_usage(scope_line_items(items, start=start, end=end)).where(
        (F.col("product_service_code") == "AmazonEC2")
        & F.col("product_usage_type").contains("BoxUsage")
        & F.col("line_item_normalized_usage_amount").isNotNull()
    )
    return rows.groupBy(
        F.col("bill_payer_account_id").alias("payer_account_id"),
        F.col("product_region").alias("region"),
        F.substring_index("product_instance_type", ".", 1).alias("family"),
        F.col("product_operation").alias("operation"),
        hour_of("line_item_usage_start_date").alias("hour"),
    ).agg(F.sum(exact("line_item_normalized_usage_amount")).cast("double").alias("normalized_units"))
