"""Demand construction on hand-built line items (made up for the tests)."""

from datetime import datetime

from pyspark.sql import functions as F

from builders import hour, line_items
from costlens.operators import demand as dm
from costlens.plans import recommend
from costlens.plans.ingest import ingest_reports
from costlens.sources import tables

START, END = "2024-01-01", "2024-01-02"


def _fleet(spark, rows, scope=dm.REGIONAL):
    _, fleet = dm.demand(line_items(spark, rows), START, END, scope)
    return fleet


def test_hourly_cap_counts_every_running_resource(spark):
    rows = [
        {"line_item_resource_id": f"i-{i}", "line_item_usage_start_date": hour(3), "line_item_usage_amount": a}
        for i, a in enumerate([0.5, 1.5, 0.0])
    ]
    (r,) = _fleet(spark, rows).collect()
    assert r.instances == 3 and float(r.usage) == 1.5


def test_split_hour_is_summed(spark):
    rows = [
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(10), "line_item_usage_amount": 0.25},
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(10, 30), "line_item_usage_amount": 0.5},
    ]
    (r,) = _fleet(spark, rows).collect()
    assert r.instances == 1 and float(r.usage) == 0.75


def test_resized_resource_counts_under_latest_sku(spark):
    rows = [
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(h), "product_sku": "Z" if h < 5 else "A"}
        for h in range(10)
    ]
    out = _fleet(spark, rows).groupBy("sku").count().collect()
    assert [(r.sku, r["count"]) for r in out] == [("A", 10)]


def test_missing_keys_form_one_group_at_the_region(spark):
    rows = [
        {"line_item_resource_id": f"i-{i}", "line_item_usage_start_date": hour(1),
         "product_tenancy": t, "line_item_availability_zone": None}
        for i, t in enumerate([None, "Shared", None])
    ]
    out = _fleet(spark, rows, dm.ZONAL).collect()
    assert len(out) == 1 and out[0].location == "us-east-1" and out[0].tenancy == "Shared"


def test_rows_without_resource_id_are_not_demand(spark):
    rows = [{"line_item_resource_id": None, "line_item_usage_start_date": hour(1)}]
    assert _fleet(spark, rows).count() == 0


def test_window_is_half_open(spark):
    rows = [
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": datetime(2024, 1, 2)},
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(0)},
    ]
    assert _fleet(spark, rows).count() == 1
    assert recommend.window_hour_count("2024-01-01", "2024-01-11") == 240


def test_capacity_blocks(spark):
    rows = [
        {"line_item_resource_id": f"table/{name}", "line_item_usage_start_date": hour(h),
         "line_item_usage_amount": amount, "product_service_code": "AmazonDynamoDB",
         "line_item_product_code": "AmazonDynamoDB", "product_usage_type": "WriteCapacityUnit-Hrs",
         "product_sku": "CAP"}
        for h in range(24) for name, amount in [("a", 150.0), ("b", 120.5)]
    ]
    offers = spark.createDataFrame(
        [("CAP", "T1", "us-east-1", "AmazonDynamoDB", "DDB", 1, "Heavy Utilization", "standard",
          10.0, 0.6, 0.001, 1.0, 0.1, 0.2, 0.1)],
        "sku string, offertermcode string, region string, service string, platform string, "
        "leaseterm int, purchaseoption string, offeringclass string, percentsavings double, "
        "breakevenpercentage double, ondemandhourlycost double, upfrontfee double, "
        "adjustedpriceperunit double, reservedinstancecost double, ondemandcostforterm double",
    ).withColumn("costsavings", F.lit(0.1))
    (r,) = recommend.recommend_capacity(line_items(spark, rows), offers, START, END).collect()
    assert r.blocks == 2 and r.average_usage == 270.5 and r.resource_ids == ["table/a", "table/b"]
    assert r.on_demand_rate == 0.1


def test_unpriced_group_keeps_one_row(spark):
    rows = [{"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(1), "product_sku": "NOPE"}]
    offers = spark.createDataFrame([], ", ".join(
        ["sku string"] + [f"{c} {'double' if c not in ('offertermcode','purchaseoption','offeringclass','platform','operatingsystem','instancetype') else 'string'}"
                          for c in recommend.INSTANCE_OFFER_COLUMNS if c != "leaseterm"] + ["leaseterm bigint"]))
    (r,) = recommend.recommend_instances(line_items(spark, rows), offers, START, END).collect()
    assert r.offertermcode is None and r.qty_by_instances == 0 and r.qty_by_usage == 0


def test_capacity_units_are_not_capped_and_zero_usage_runs(spark):
    rows = [
        {"line_item_resource_id": "table/t", "line_item_usage_start_date": hour(2), "line_item_usage_amount": 150.0,
         "product_service_code": "AmazonDynamoDB", "product_usage_type": "ReadCapacityUnit-Hrs"},
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(2), "line_item_usage_amount": 0.0},
    ]
    out = {r.service_code: r for r in _fleet(spark, rows).collect()}
    assert float(out["AmazonDynamoDB"].usage) == 150.0
    assert out["AmazonEC2"].instances == 1 and float(out["AmazonEC2"].usage) == 0.0


def test_rows_without_amount_set_configuration_but_not_usage(spark):
    rows = [
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(1), "product_sku": "A"},
        {"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(5), "product_sku": "B",
         "line_item_usage_amount": None},
    ]
    out = _fleet(spark, rows).collect()
    assert [(r.sku, r.hour, r.instances) for r in out] == [("B", hour(1), 1)]


def _steady_and_part_time(spark):
    """One instance runs all 24 hours and another one 6; two offers break even at 50% and 20%."""
    rows = [{"line_item_resource_id": "i-1", "line_item_usage_start_date": hour(h),
             "line_item_availability_zone": "us-east-1a"} for h in range(24)]
    rows += [{"line_item_resource_id": "i-2", "line_item_usage_start_date": hour(h),
              "line_item_availability_zone": "us-east-1a"} for h in range(6)]
    text = {"offertermcode", "purchaseoption", "offeringclass", "platform", "operatingsystem", "instancetype"}
    columns = ["sku", *recommend.INSTANCE_OFFER_COLUMNS]
    schema = ", ".join(
        f"{c} {'bigint' if c == 'leaseterm' else 'string' if c in text or c == 'sku' else 'double'}" for c in columns
    )
    offers = []
    for code, breakeven in (("half", 0.5), ("fifth", 0.2)):
        known = {"sku": "SKU-A", "offertermcode": code, "breakevenpercentage": breakeven, "ondemandhourlycost": 0.1}
        offers.append(tuple(known.get(c) for c in columns))
    return line_items(spark, rows), spark.createDataFrame(offers, schema)


def test_recommended_quantities_follow_the_break_even(spark):
    items, offers = _steady_and_part_time(spark)
    for scope in (dm.REGIONAL, dm.ZONAL):
        found = recommend.recommend_instances(items, offers, START, END, scope=scope).collect()
        assert {r.offertermcode: r.qty_by_instances for r in found} == {"half": 1, "fifth": 2}
    levels = recommend.breakeven_sensitivity(items, START, END, levels=[0.25, 0.26, 1.0]).collect()
    assert {r.breakeven: r.quantity for r in levels} == {0.25: 2, 0.26: 1, 1.0: 1}


def test_savings_of_recommended_quantities(spark):
    items, offers = _steady_and_part_time(spark)
    found = {r.offertermcode: r for r in recommend.recommendation_savings(items, offers, START, END).collect()}
    assert {code: r.covered_hours for code, r in found.items()} == {"half": 24, "fifth": 30}
    assert abs(found["half"].savings - (2.4 - 0.5 * 2.4)) < 1e-9
    assert abs(found["fifth"].savings - (3.0 - 2 * 0.2 * 2.4)) < 1e-9


def test_unpriced_usage_lists_skus_without_an_offer(spark):
    items, offers = _steady_and_part_time(spark)
    assert recommend.unpriced_usage_skus(items, offers, START, END).collect() == []
    (row,) = recommend.unpriced_usage_skus(items, offers.limit(0), START, END).collect()
    assert (row.hours, row.peak_instances, row.cost) == (24, 2, 30.0)


def test_every_hour_of_the_window_is_filled(spark):
    series = spark.createDataFrame([("a", hour(2), 5), ("a", hour(4), None), ("b", hour(0), 7)],
                                   "g string, hour timestamp_ntz, n int")
    out = dm.fill_hours(series, ["g"], "n", START, "2024-01-01 06:00:00").orderBy("g", "hour").collect()
    assert [r.n for r in out] == [0, 0, 5, 0, 0, 0, 7, 0, 0, 0, 0, 0]
    assert [r.hour for r in out] == [hour(h) for h in range(6)] * 2


def test_busiest_payer_gets_its_recommendation_with_hourly_demand(spark):
    items, offers = _steady_and_part_time(spark)
    other = items.limit(3).withColumn("bill_payer_account_id", F.lit("000000000000"))
    offers = offers.withColumn("termtype", F.lit("Reserved"))
    found = recommend.recommend_instances_for_payer(items.unionByName(other), offers, START, END).collect()
    assert {r.offertermcode: r.qty_by_instances for r in found} == {"half": 1, "fifth": 2}
    for r in found:
        assert r.payer_account_id == "000000000001" and r.availability_zone == "us-east-1a"
        assert r.hourly_instances == [2] * 6 + [1] * 18
    assert recommend.recommend_instances_for_payer(items.limit(0), offers, START, END).collect() == []


def test_backtest_equals_sizing_each_window_alone(spark, small_dir):
    items = ingest_reports(spark, small_dir)
    offers = tables.read_table(spark, small_dir, tables.INSTANCE_OFFERS)
    edges = ["2024-01-01", "2024-01-11", "2024-01-21", "2024-01-31"]
    keys = dm.GROUP_KEYS
    sized, running = [], []
    for start, end in zip(edges, edges[1:]):
        rows = recommend.recommend_instances(items, offers, start, end).where("breakevenpercentage is not null")
        sized.append({(*[r[k] for k in keys], r.offertermcode): r for r in rows.collect()})
        hourly = {}
        for r in dm.demand(items, start, end)[1].collect():
            hourly.setdefault(tuple(r[k] for k in keys), []).append(r.instances)
        running.append(hourly)
    expected = {}
    for w in range(2):
        for key, r in sized[w].items():
            covered = sum(min(n, r.qty_by_instances) for n in running[w + 1].get(key[:-1], []))
            later = sized[w + 1].get(key)
            expected[edges[w], key] = (r.qty_by_instances, later.qty_by_instances if later else 0, covered)
    found = recommend.backtest_recommendations(items, offers, edges[0], windows=3).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        key = (r.window_start.isoformat(), (*[r[k] for k in keys], r.offertermcode))
        assert (r.quantity, r.hindsight_quantity, r.covered_hours) == expected[key]


def test_backtest_judges_a_purchase_on_the_next_window(spark):
    items, offers = _steady_and_part_time(spark)
    found = recommend.backtest_recommendations(items, offers, START, windows=2, hours=12).collect()
    by_offer = {r.offertermcode: r for r in found}
    assert (by_offer["half"].quantity, by_offer["half"].hindsight_quantity, by_offer["half"].covered_hours) == (2, 1, 12)
    assert abs(by_offer["half"].savings - 0.1 * (12 - 2 * 0.5 * 12)) < 1e-9
