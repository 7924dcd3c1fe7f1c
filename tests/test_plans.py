"""Physical plans: pruning, pushdown, no Python evaluation, no cartesian products."""

import pytest
from costlens.plans import jobs
from costlens.plans.ingest import ingest_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recommend_instances", "cost_by_service", "recommend_capacity_blocks",
                                  "delivery_diff", "breakeven_sensitivity", "purchase_plan_across_offers"])
def test_no_python_or_cartesian_nodes(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.external_transfer_cost(spark, small_dir))
    assert "ReadSchema" in plan
    assert "line_item_line_item_description" not in plan
    assert "reservation_upfront_value" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.top_resources_by_cost(spark, small_dir))
    below_exchange = plan.split("Exchange hashpartitioning(payer_account_id", 1)[1]
    assert "WindowGroupLimit" in below_exchange


@pytest.mark.parametrize("name", ["fleet_hourly_demand", "recommend_instances", "breakeven_sensitivity",
                                  "external_transfer_cost", "top_resources_by_cost", "delivery_diff"])
def test_line_items_never_reach_a_sort_aggregate(spark, small_dir, name):
    # A max over text or structs cannot use a hash aggregate; such maxima must
    # only run after the line items were reduced by hash aggregates.
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for line in plan.splitlines():
        if "SortAggregate" in line:
            assert "line_item_" not in line and "bill_payer_account_id" not in line, line


def test_usage_window_reaches_the_columnar_report_scan(spark, small_dir):
    plan = _plan(jobs.inter_region_transfer_cost(spark, small_dir))
    assert "GreaterThanOrEqual(line_item_usage_start_date" in plan


@pytest.mark.parametrize("name", ["cost_by_account_month", "vcpu_by_region", "resource_lifetimes",
                                  "daily_cost_by_service", "late_charges", "cost_by_line_item_type"])
def test_reports_combine_before_every_shuffle(spark, small_dir, name):
    # A hot key (one bucket holding a large share of the rows) is collapsed by
    # a partial aggregate in each task before any row is shuffled.
    lines = [l.strip() for l in _plan(getattr(jobs, name)(spark, small_dir)).splitlines()]
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            child = lines[i + 1]
            assert ("HashAggregate" in child and "partial_" in child) or "WindowGroupLimit" in child, child


@pytest.mark.parametrize("name", ["capacity_hourly_demand", "unpriced_usage_skus", "daily_cost_anomalies"])
def test_line_items_are_scanned_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for table in ("cur_parquet", "cur_csv"):
        assert plan.count(f"/{table}.parquet") == 1
