"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and the folder holding the input tables (see
`costlens.sources.tables`) and returns a DataFrame; some write intermediate
tables when called. Reports and recommendations read the line items that
`ingest_reports` yields: both raw layouts, each month's newest delivery only.
They also take `items` (other line items, such as the written table, whose
folders are then pruned), `payer` and `periods` (billing months) as keywords,
and those over a usage window its `start` and `end`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators import deliveries, demand, forecast, normalize, pricing, reports, sizing
from costlens.plans import recommend
from costlens.plans.ingest import ingest_reports
from costlens.sources import tables
from costlens.sources.sinks import read_line_items, register_line_items, save_offers, write_line_items
from costlens.session import work_dir

# The default usage window, January to April 2024.
WINDOW_START = "2024-01-01"
WINDOW_END = "2024-05-01"


def _items(
    spark: SparkSession, data_dir: str, items: DataFrame | None = None, payer=None, periods=None
) -> DataFrame:
    """The line items that a job reads, of one payer and some billing months if asked."""
    items = ingest_reports(spark, data_dir) if items is None else items
    return reports.scope_line_items(items, payer=payer, periods=periods)


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.INSTANCE_OFFERS)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CAPACITY_PRICES)


# Spend and footprint reports.


def cost_by_service(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Spend per payer and product code over the report window, dearest first, labelled by the
    greatest service name.
    """
    return reports.cost_by_service(_items(spark, data_dir, **source), start, end)


def external_transfer_cost(spark, data_dir, **source):
    """Internet egress cost and line count per payer, billing month, service and source location,
    dearest first.
    """
    return reports.external_transfer_cost(_items(spark, data_dir, **source))


def inter_region_transfer_cost(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Directional transfer cost between two known, different regions per payer and service,
    dearest first.
    """
    return reports.inter_region_transfer_cost(_items(spark, data_dir, **source), start, end)


def vcpu_by_region(spark, data_dir, **source):
    """vCPU footprint per payer, month, service and region: distinct resources at their greatest
    vCPU.
    """
    return reports.vcpu_by_region(_items(spark, data_dir, **source))


def vcpu_hours_by_region(spark, data_dir, **source):
    """Time-weighted vCPU hours of hourly usage rows per payer, month, service and region."""
    return reports.vcpu_hours_by_region(_items(spark, data_dir, **source))


def cost_by_account_month(spark, data_dir, **source):
    """Spend and line count per payer, billing month, usage account and product code."""
    return reports.cost_by_account_month(_items(spark, data_dir, **source))


def cost_by_region_service(spark, data_dir, **source):
    """Spend per payer, billing month, region ('global' for none) and product code."""
    return reports.cost_by_region_service(_items(spark, data_dir, **source))


def daily_cost_by_service(spark, data_dir, **source):
    """Spend per payer, usage date and product code: the daily trend."""
    return reports.daily_cost_by_service(_items(spark, data_dir, **source))


def monthly_cost_change(spark, data_dir, **source):
    """Spend per payer, product code and month with the previous calendar month's spend and the
    change.
    """
    return reports.monthly_cost_change(_items(spark, data_dir, **source))


def top_resources_by_cost(spark, data_dir, **source):
    """The ten dearest resources per payer and billing month, ranked."""
    return reports.top_resources_by_cost(_items(spark, data_dir, **source))


def top_transfer_routes(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """The five dearest inter-region routes per payer over all services, ranked."""
    return reports.top_transfer_routes(_items(spark, data_dir, **source), start, end)


def cost_by_line_item_type(spark, data_dir, **source):
    """Spend and line count per payer, billing month and charge type (usage, tax, credit, ...)."""
    return reports.cost_by_line_item_type(_items(spark, data_dir, **source))


def late_charges(spark, data_dir, **source):
    """Charges billed in a later month than their usage, per payer, billing month and usage
    month.
    """
    return reports.late_charges(_items(spark, data_dir, **source))


def resource_lifetimes(spark, data_dir, **source):
    """First start, last end, active hours, spend and line count of every billed resource."""
    return reports.resource_lifetimes(_items(spark, data_dir, **source))


def approx_distinct_resources(spark, data_dir, **source):
    """Estimated distinct resources per payer, billing month and product code (HyperLogLog)."""
    return reports.approx_distinct_resources(_items(spark, data_dir, **source))


def reservation_coverage(spark, data_dir, **source):
    """Reserved versus on-demand usage of reservable services per payer, month, service and
    region.
    """
    return reports.reservation_coverage(_items(spark, data_dir, **source))


def region_from_usage_type(spark, data_dir, **source):
    """The region code prefix of each usage type and the region it names."""
    return reports.region_from_usage_type(_items(spark, data_dir, **source))


def amortized_cost_by_account(spark, data_dir, items: DataFrame | None = None, **source):
    """Spend per payer, month, account and product code with reservation fees spread over the
    hours that used them, from the written line-item table.
    """
    items = written_line_items(spark, data_dir) if items is None else items
    return reports.amortized_cost_by_account(_items(spark, data_dir, items, **source))


def charge_back_payer_costs(spark, data_dir, **source):
    """Every account's part of the bill once the payer account's own costs are shared out."""
    return reports.charge_back_payer_costs(_items(spark, data_dir, **source))


def reservation_payoff(spark, data_dir, **source):
    """On-demand price of the usage that reservations covered against their cost, per payer,
    month, product code and region.
    """
    return reports.reservation_payoff(_items(spark, data_dir, **source))


# Demand.


def reservable_usage(spark, data_dir, **source):
    """On-demand line items that a reservation or reserved capacity can cover."""
    return demand.reservable_usage_rows(_items(spark, data_dir, **source))


def _eligible(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    return demand.eligible_resource_rows(_items(spark, data_dir, **source), start, end)


def latest_resource_configuration(spark, data_dir, **source):
    """Each resource's latest eligible configuration, under which its whole history is sized."""
    return demand.latest_resource_configuration(_eligible(spark, data_dir, **source))


def resource_hourly_usage(spark, data_dir, **source):
    """Eligible usage per resource and clock hour, split and sub-hour lines summed."""
    hourly = demand.resource_hourly_usage(_eligible(spark, data_dir, **source))
    return hourly.withColumn("usage", F.col("usage").cast("double"))


def fleet_hourly_demand(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Running resources and capped usage per purchase group and hour: the series sizing reads."""
    _, fleet = demand.demand(_items(spark, data_dir, **source), start, end)
    return fleet.withColumn("usage", F.col("usage").cast("double"))


def demand_duration_curve(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Per purchase group and observed instance level, the hours with at least that many
    instances.
    """
    _, fleet = demand.demand(_items(spark, data_dir, **source), start, end)
    return sizing.demand_duration_curve(fleet, demand.GROUP_KEYS, "instances").drop("hours")


def capacity_hourly_demand(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Capacity units per usage account, region and usage type for every hour of the window."""
    return demand.capacity_hourly_demand(_items(spark, data_dir, **source), start, end)


def resized_resources(spark, data_dir, **source):
    """Resources whose eligible usage changed SKU, with first and last SKU."""
    return demand.resized_resources(_eligible(spark, data_dir, **source))


def normalized_unit_demand(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Hourly size-normalized compute units per instance family, region and platform."""
    return demand.normalized_unit_demand(_items(spark, data_dir, **source), start, end)


def approx_demand_percentiles(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Median, 90th and 99th percentile of hourly instance demand per purchase group, idle hours
    as 0.
    """
    return recommend.approx_demand_percentiles(_items(spark, data_dir, **source), start, end)


# Recommendations.


def recommend_instances(
    spark, data_dir, start=WINDOW_START, end=WINDOW_END,
    scope=demand.REGIONAL, rule=sizing.BREAKEVEN, **source
):
    """Regional reservations to buy per purchase group and offer, sized at each offer's break-
    even point.
    """
    return recommend.recommend_instances(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, end, scope, rule
    )


def recommend_instances_zonal(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """The instance recommendation with groups located by availability zone."""
    return recommend.recommend_instances(
        _items(spark, data_dir, **source),
        _offers(spark, data_dir),
        start,
        end,
        scope=demand.ZONAL,
    )


def recommend_instances_peak_rule(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """The instance recommendation under the peak rule: buy the peak whenever break-even is at
    most one.
    """
    return recommend.recommend_instances(
        _items(spark, data_dir, **source),
        _offers(spark, data_dir),
        start,
        end,
        rule=sizing.PEAK,
    )


def breakeven_sensitivity(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Quantities each purchase group would buy at break-even fractions 0.05 to 1.00."""
    return recommend.breakeven_sensitivity(_items(spark, data_dir, **source), start, end)


def recommend_instances_for_payer(
    spark, data_dir, payer=None, start="2024-01-01", end="2024-01-11",
    scope=demand.REGIONAL, rule=sizing.BREAKEVEN, **source
):
    """Reservations for one payer (the busiest by default) from ten days of usage, with the
    hourly demand as proof.
    """
    return recommend.recommend_instances_for_payer(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, end, payer, scope, rule
    )


def backtest_recommendations(spark, data_dir, start=WINDOW_START, windows=12, hours=240, **source):
    """What ten days' recommendations would have saved over the next ten days."""
    return recommend.backtest_recommendations(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, windows, hours
    )


def recommendation_savings(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Hours covered and savings over the window had each recommended quantity been bought."""
    return recommend.recommendation_savings(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, end
    )


def unpriced_usage_skus(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """Reservable instance usage whose SKU has no reservation offer."""
    return recommend.unpriced_usage_skus(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, end
    )


def purchase_plan_across_offers(spark, data_dir, start=WINDOW_START, end=WINDOW_END, **source):
    """The cheapest mix of offers and on-demand capacity per purchase group."""
    return recommend.purchase_plan_across_offers(
        _items(spark, data_dir, **source), _offers(spark, data_dir), start, end
    )


def recommend_capacity_blocks(
    spark, data_dir, block_size: int = 100, start=WINDOW_START, end=WINDOW_END, **source
):
    """Blocks of reserved capacity units to buy per account, region, usage type and capacity
    offer.
    """
    offers = pricing.build_capacity_offers(_prices(spark, data_dir))
    return recommend.recommend_capacity(
        _items(spark, data_dir, **source), offers, start, end, block_size=block_size
    )


def recommend_capacity_peak_rule(
    spark, data_dir, block_size: int = 100, start=WINDOW_START, end=WINDOW_END, **source
):
    """The capacity recommendation under the peak rule."""
    offers = pricing.build_capacity_offers(_prices(spark, data_dir))
    return recommend.recommend_capacity(
        _items(spark, data_dir, **source),
        offers,
        start,
        end,
        block_size=block_size,
        rule=sizing.PEAK,
    )


def plan_reservation_renewals(
    spark, data_dir, start="2024-04-21", end=WINDOW_END, lapse_from=WINDOW_END, lapse_to="2025-05-01", **source
):
    """How many of the reservations that end within a year are worth renewing, judged by the last
    ten days.
    """
    items = _items(spark, data_dir, **source)
    return recommend.plan_reservation_renewals(items, _offers(spark, data_dir), start, end, lapse_from, lapse_to)


# Price lists.


def audit_billed_rates(spark, data_dir, **source):
    """On-demand usage billed at another price than the published one, per payer, month and SKU."""
    listed = pricing.list_prices(_offers(spark, data_dir), _prices(spark, data_dir))
    return pricing.audit_billed_rates(_items(spark, data_dir, **source), listed)


def cheaper_regions_for_usage(spark, data_dir, **source):
    """Regions where used instances would have cost less, with the savings of moving there."""
    usage = demand.reservable_usage_rows(_items(spark, data_dir, **source))
    return pricing.cheaper_regions(usage, _offers(spark, data_dir))


def build_capacity_offers(spark, data_dir, table: str = "capacity_offers"):
    """Derive capacity offers and save them as a catalog table; read it back."""
    offers = pricing.build_capacity_offers(_prices(spark, data_dir))
    return save_offers(offers, table, work_dir(spark, table))


def capacity_on_demand_rates(spark, data_dir):
    """The billable on-demand unit rate of each capacity SKU."""
    return pricing.capacity_on_demand_rates(_prices(spark, data_dir))


def best_one_year_offers(spark, data_dir):
    """One-year standard Linux shared-tenancy compute offers with enough vCPU and memory,
    cheapest first.
    """
    return pricing.best_offers(_offers(spark, data_dir))


def compare_instance_type_offers(spark, data_dir):
    """One instance type's one-year offers across regions and purchase options, cheapest first."""
    return pricing.compare_offers(_offers(spark, data_dir))


def validate_instance_offers(spark, data_dir):
    """Each published offer's derived money columns recomputed and checked."""
    return pricing.validate_offers(_offers(spark, data_dir))


def cheapest_region_per_instance_type(spark, data_dir):
    """Per instance configuration and term, the region where the reservation costs least."""
    return pricing.cheapest_region(_offers(spark, data_dir))


def best_offer_per_sku(spark, data_dir):
    """Per SKU, the offer with the greatest percent savings."""
    return pricing.best_offer_per_sku(_offers(spark, data_dir))


def offer_savings_distribution(spark, data_dir):
    """Approximate quartiles of percent savings per service, lease and purchase option."""
    return pricing.offer_savings_distribution(_offers(spark, data_dir))


# Deliveries and raw-report health.


def latest_delivery_rows(spark, data_dir):
    """Raw columnar report rows of each payer and month's newest delivery."""
    raw = tables.read_table(spark, data_dir, tables.CUR_PARQUET)
    newest = deliveries.latest_delivery(
        raw, ["bill_payer_account_id", "bill_billing_period_start_date"]
    )
    return newest.select(
        "identity_line_item_id",
        "bill_payer_account_id",
        "bill_billing_period_start_date",
        "delivery_id",
        "line_item_unblended_cost",
        "source_key",
    )


def delivery_diff(spark, data_dir):
    """Charges each delivery added, removed or re-priced against the month's previous delivery."""
    return deliveries.delivery_diff(tables.read_table(spark, data_dir, tables.CUR_PARQUET))


def delivery_inventory(spark, data_dir):
    """Every report delivery with its files, versions, bytes and arrival span; the month's newest
    flagged.
    """
    return deliveries.delivery_inventory(tables.read_table(spark, data_dir, tables.REPORT_FILES))


def report_cast_failures(spark, data_dir):
    """Per raw report table and canonical column, non-blank values and those the parse rules
    reject.
    """
    parts = [
        normalize.cast_failure_counts(tables.read_table(spark, data_dir, name), name)
        for name in tables.RAW_REPORTS
    ]
    return parts[0].unionByName(parts[1])


def report_column_drift(spark, data_dir):
    """Per raw report table, canonical columns it lacks and its columns that map to nothing."""
    return normalize.column_drift(
        {name: tables.read_table(spark, data_dir, name) for name in tables.RAW_REPORTS}
    )


# Written table.


def register_line_item_tables(spark, data_dir, table: str = "line_items", **source):
    """Write the line items, declare them in the catalog, count rows per partition."""
    path = work_dir(spark, table)
    write_line_items(_items(spark, data_dir, **source), path, mode="errorifexists")
    registered = register_line_items(spark, table, path)
    return registered.groupBy(
        "bill_payer_account_id",
        "billing_period",
        "line_item_usage_account_id",
        "product_region",
    ).agg(F.count(F.lit(1)).alias("rows"))


# Forecasts and anomalies.


def forecast_monthly_cost(spark, data_dir, **source):
    """Next month's spend per payer and product code from its daily rate of the months so far."""
    return forecast.forecast_monthly_cost(_items(spark, data_dir, **source))


def daily_cost_anomalies(spark, data_dir, **source):
    """Daily spend per payer and product code with its trailing normal range and an anomaly flag.
    """
    return forecast.daily_cost_anomalies(_items(spark, data_dir, **source))


# The written table.

INGESTED_COLUMNS = (
    "bill_payer_account_id billing_period line_item_usage_account_id product_region bill_invoice_id "
    "line_item_line_item_type line_item_usage_start_date line_item_usage_end_date line_item_product_code "
    "line_item_usage_type line_item_operation line_item_resource_id line_item_usage_amount "
    "line_item_unblended_rate line_item_unblended_cost product_description product_service_code product_sku "
    "product_tenancy product_vcpu pricing_term reservation_start_time reservation_effective_cost"
).split()


def main_columns(items: DataFrame) -> DataFrame:
    """The main columns of the line-item table."""
    return items.select(
        *INGESTED_COLUMNS,
        F.col("line_item_line_item_description").alias("item_description"),
        F.col("reservation_unused_normalized_unit_quantity").cast("bigint").alias("unused_units"),
    )


def written_line_items(spark, data_dir, **source) -> DataFrame:
    """The line-item table, read back after writing it in folders by payer, billing period,
    usage account and region.
    """
    path = work_dir(spark, "line-items")
    write_line_items(_items(spark, data_dir, **source), path)
    return read_line_items(spark, path)


def ingested_line_items(spark, data_dir, **source):
    """The main columns of the written line-item table."""
    return main_columns(written_line_items(spark, data_dir, **source))
