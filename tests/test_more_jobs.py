"""Jobs without reference SQL, checked by brute force, exact cases or tolerance.

Rows built here are made up for the tests.
"""

import math
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from builders import hour, line_items
from costlens.operators import deliveries, forecast, normalize
from costlens.plans import jobs, recommend
from costlens.plans.ingest import ingest_reports
from costlens.session import materialize
from costlens.sources import tables


def test_column_drift_lists_missing_and_unmapped(spark):
    raw = spark.createDataFrame([], "lineitem_usagestartdate string, accountid string, extra_col string")
    (r,) = normalize.column_drift({"t": raw}).collect()
    assert "line_item_usage_start_date" not in r.missing and "product_sku" in r.missing
    assert r.unmapped == ["accountid", "extra_col"]


def test_cast_failures_count_only_non_blank_losses(spark):
    raw = spark.createDataFrame(
        [("1.5",), ("1,024.50",), ("",), (None,), (" 3.0 ",), ("N/A",)], "lineitem_usageamount string")
    (r,) = normalize.cast_failure_counts(raw, "t").collect()
    assert (r.column_name, r.nonempty, r.failures) == ("line_item_usage_amount", 4, 2)


def test_approx_distinct_resources_within_tolerance(spark, small_dir):
    from costlens.plans.ingest import ingest_reports

    items = ingest_reports(spark, small_dir)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in items.groupBy("bill_payer_account_id", "billing_period", "line_item_product_code")
        .agg(F.count_distinct("line_item_resource_id")).collect()
    }
    for r in jobs.approx_distinct_resources(spark, small_dir).collect():
        true = exact[(r.payer_account_id, r.billing_period, r.product_code)]
        assert abs(r.resources - true) <= 0.05 * true


def test_savings_quartiles_are_near_their_ranks(spark, small_dir):
    offers = tables.read_table(spark, small_dir, tables.INSTANCE_OFFERS).where(F.col("percentsavings").isNotNull())
    values = {}
    for r in offers.select("service", "leaseterm", "purchaseoption", "percentsavings").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in jobs.offer_savings_distribution(spark, small_dir).collect():
        vals = sorted(values[(r.service, r.leaseterm, r.purchaseoption)])
        n = len(vals)
        assert r.offers == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def _monthly(product, *costs, kind="Usage"):
    """One charge on the first day of each month from January on."""
    return [{"billing_period": date(2024, m, 1), "line_item_unblended_cost": cost, "line_item_product_code": product,
             "bill_billing_period_start_date": datetime(2024, m, 1), "line_item_line_item_type": kind,
             "line_item_usage_start_date": datetime(2024, m, 1)} for m, cost in enumerate(costs, 1) if cost is not None]


def test_forecast_follows_what_foretold_each_group_best(spark):
    rows = _monthly("AmazonEC2", 31.0, 29.0, 31.0) + _monthly("AmazonS3", None, 29.0)  # by the day; once
    rows += _monthly("AmazonRDS", 31.0, 58.0, 93.0) + _monthly("Support", 50.0, 50.0, 50.0)  # growing; a monthly fee
    rows += _monthly("Swings", 10.0, 90.0, 10.0)
    out = {r.product_code: r for r in forecast.forecast_monthly_cost(line_items(spark, rows)).collect()}
    assert out["AmazonEC2"].forecast_month == date(2024, 4, 1)
    expected = {"AmazonEC2": 30.0, "AmazonS3": 0.0, "AmazonRDS": 90.0, "Support": 50.0, "Swings": (10 + (90 + 10) / 2) / 2}
    for product, cost in expected.items():
        assert abs(out[product].forecast_cost - cost) < 1e-9, product
    assert out["AmazonS3"].months_in_series == 2 and out["AmazonS3"].months_observed == 1
    assert forecast.forecast_monthly_cost(line_items(spark, [])).collect() == []


def test_forecasts_beat_the_last_month_repeated(spark, data_root):
    items = materialize(ingest_reports(spark, os.path.join(data_root, "sf0.01")), "items")
    costs = {(r[0], r[1], r[2].month): r[3] or 0.0 for r in items.groupBy(
        "bill_payer_account_id", "line_item_product_code", "billing_period").agg(F.sum("line_item_unblended_cost")).collect()}
    off = last_month_off = 0.0
    for month in (2, 3, 4):
        for r in forecast.forecast_monthly_cost(items.where(F.month("billing_period") < month)).collect():
            last, actual = (costs.get((r.payer_account_id, r.product_code, m), 0.0) for m in (month - 1, month))
            off += abs(r.forecast_cost - actual)
            last_month_off += abs(last - actual)
    assert off <= last_month_off


def test_monthly_fee_is_flagged_when_it_changes_but_not_when_it_recurs(spark):
    rows = [{"line_item_usage_start_date": datetime(2024, m, d), "line_item_unblended_cost": 10.0 + d % 2}
            for m in range(1, 6) for d in range(1, 29)]
    rows += _monthly("AmazonEC2", 300.0, 300.0, 310.0, 300.0, 900.0, kind="Fee")
    out = forecast.daily_cost_anomalies(line_items(spark, rows)).where("is_anomaly and day(usage_date) = 1").collect()
    assert [r.usage_date.month for r in out] == [5]


def test_anomaly_flags_a_spike_after_steady_days(spark):
    rows = [{"line_item_usage_start_date": datetime(2024, 1, d), "line_item_unblended_cost": 10.0 + (d % 2)}
            for d in range(1, 21)]
    rows.append({"line_item_usage_start_date": datetime(2024, 1, 21), "line_item_unblended_cost": 500.0})
    out = forecast.daily_cost_anomalies(line_items(spark, rows)).orderBy("usage_date").collect()
    flagged = [r.usage_date.day for r in out if r.is_anomaly]
    assert flagged == [21] and len(out) == 21


def test_delivery_inventory_counts_versions_and_latest(spark):
    t = datetime(2024, 1, 2)
    notices = spark.createDataFrame(
        [(1, t, "k1", 10, t, "e1", "p", date(2024, 1, 1), "d1", "parquet", "data"),
         (1, t, "k1", 10, t, "e1", "p", date(2024, 1, 1), "d1", "parquet", "data"),
         (2, t, "k1", 12, datetime(2024, 1, 3), "e2", "p", date(2024, 1, 1), "d1", "parquet", "data"),
         (3, t, "k2", 5, t, "e3", "p", date(2024, 1, 1), "d2", "parquet", "data"),
         (4, t, "m", 1, t, "e4", "p", date(2024, 1, 1), "d2", "parquet", "manifest"),
         (5, t, "x", 1, t, "e5", None, None, None, None, "other")],
        "notice_id long, noticed_at timestamp_ntz, object_key string, object_size long, "
        "modified_at timestamp_ntz, etag string, payer_account_id string, billing_period date, "
        "delivery_id string, report_layout string, file_kind string")
    out = {r.delivery_id: r for r in deliveries.delivery_inventory(notices).collect()}
    assert (out["d1"].files, out["d1"].versions, out["d1"].bytes, out["d1"].is_latest) == (1, 2, 12, False)
    assert (out["d2"].files, out["d2"].is_latest) == (1, True)


def test_purchase_plan_is_no_dearer_than_any_single_offer(spark):
    rows = [{"line_item_resource_id": f"i-{k}", "line_item_usage_start_date": hour(h)}
            for h in range(24) for k in range(1 + (h % 3))]
    offers = spark.createDataFrame(
        [("SKU-A", "T1", "1::NOUPFRONT::STANDARD", 1.0, 0.5), ("SKU-A", "T2", "1::ALLUPFRONT::STANDARD", 1.0, 0.7)],
        "sku string, offertermcode string, key string, ondemandhourlycost double, breakevenpercentage double")
    plan = recommend.purchase_plan_across_offers(line_items(spark, rows), offers, "2024-01-01", "2024-01-02").collect()
    plan_cost = sum(r.plan_cost for r in plan)
    demand = [1 + (h % 3) for h in range(24)]
    best_single = min(
        q * b * 24 + sum(max(d - q, 0) for d in demand) for b in (0.5, 0.7) for q in range(0, 4)
    )
    assert plan_cost <= best_single + 1e-9
    assert sum(r.units for r in plan) == 3


def test_sensitivity_never_rises_with_breakeven(spark, small_dir):
    rows = jobs.breakeven_sensitivity(spark, small_dir).collect()
    peaks = {}
    for r in jobs.fleet_hourly_demand(spark, small_dir).collect():
        key = (r.payer_account_id, r.location, r.sku, r.usage_type, r.operation, r.tenancy, r.service_code)
        peaks[key] = max(peaks.get(key, 0), r.instances)
    by_group = {}
    for r in rows:
        key = (r.payer_account_id, r.location, r.sku, r.usage_type, r.operation, r.tenancy, r.service_code)
        by_group.setdefault(key, []).append((r.breakeven, r.quantity))
    assert by_group
    for key, series in by_group.items():
        qs = [q for _, q in sorted(series)]
        assert len(qs) == 20 and all(x >= y for x, y in zip(qs, qs[1:])) and qs[0] <= peaks[key]
