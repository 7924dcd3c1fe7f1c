"""Reports, pricing and parsing on hand-built rows (made up for the tests)."""

from datetime import datetime

from pyspark.sql import functions as F

from builders import hour, line_items
from costlens.functions import parse
from costlens.functions.billing import region_from_usage_type
from costlens.operators import pricing, reports


def test_vcpu_footprint_counts_resources_once(spark):
    rows = [
        {"line_item_resource_id": "i-1", "product_vcpu": 2, "line_item_usage_start_date": hour(h)}
        for h in range(3)
    ] + [
        {"line_item_resource_id": "i-2", "product_vcpu": 2, "line_item_usage_start_date": hour(1)},
        {"line_item_resource_id": "i-3", "product_vcpu": 4, "line_item_usage_start_date": hour(1)},
    ]
    (r,) = reports.vcpu_by_region(line_items(spark, rows)).collect()
    assert r.vcpus == 8


def test_transfer_direction_and_egress(spark):
    def t(frm, to, cost):
        return {"product_product_family": "Data Transfer", "product_from_location": frm,
                "product_to_location": to, "line_item_unblended_cost": cost,
                "line_item_usage_start_date": hour(1), "line_item_product_code": "AWSDataTransfer"}

    items = line_items(spark, [t("A", "B", 1.0), t("B", "A", 2.0), t("A", "A", 4.0),
                               t("A", "External", 8.0), t("External", "A", 16.0), t(None, "B", 32.0)])
    egress = reports.external_transfer_cost(items).collect()
    assert [(r.region, r.cost) for r in egress] == [("A", 8.0)]
    routes = reports.inter_region_transfer_cost(items, "2024-01-01", "2024-02-01").collect()
    assert [(r.from_location, r.to_location, r.cost) for r in routes] == [("B", "A", 2.0), ("A", "B", 1.0)]


def test_top_resources_ties_and_limit(spark):
    rows = [{"line_item_resource_id": f"r{i:02d}", "line_item_unblended_cost": float(i % 4),
             "line_item_usage_start_date": hour(1)} for i in range(15)]
    out = reports.top_resources_by_cost(line_items(spark, rows)).orderBy("rank").collect()
    assert len(out) == 10 and out[0].resource_id == "r03" and out[1].resource_id == "r07"


def test_offer_economics(spark):
    df = spark.createDataFrame(
        [(1, 438.0, 0.01, 0.10, "All Upfront", "standard")],
        "leaseterm int, upfrontfee double, adjustedpriceperunit double, ondemandhourlycost double, "
        "purchaseoption string, offeringclass string",
    )
    (r,) = pricing.offer_economics(df).collect()
    assert abs(r.reservedinstancecost - 525.6) < 1e-9 and abs(r.ondemandcostforterm - 876) < 1e-9
    assert abs(r.breakevenpercentage - 0.6) < 1e-12 and abs(r.costsavings - 350.4) < 1e-9
    assert abs(r.percentsavings - 40.0) < 1e-9 and r.key == "1::ALLUPFRONT::STANDARD"


def test_zero_rate_and_regions(spark):
    df = spark.createDataFrame(
        [("ReadCapacityUnit-Hrs",), ("EU-ReadCapacityUnit-Hrs",), ("APS3-ReadCapacityUnit-Hrs",),
         ("ZZ9-ReadCapacityUnit-Hrs",)], "u string")
    got = [r.r for r in df.select(region_from_usage_type("u").alias("r")).collect()]
    assert got == ["us-east-1", "eu-west-1", "ap-south-1", None]
    zero = spark.createDataFrame([(1, 1.0, 0.1, 0.0, "No Upfront", "standard")],
                                 "leaseterm int, upfrontfee double, adjustedpriceperunit double, "
                                 "ondemandhourlycost double, purchaseoption string, offeringclass string")
    (r,) = pricing.offer_economics(zero).collect()
    assert r.breakevenpercentage is None and r.percentsavings is None


def test_on_demand_rate_compares_numbers_not_text(spark):
    rows = [("S", "OnDemand", "$9 per unit", "Inf", "9.0"), ("S", "OnDemand", "$10 per unit", "Inf", "10.0"),
            ("S", "OnDemand", "$99 (free tier)", "Inf", "99.0"), ("S", "OnDemand", "$50 first", "100", "50.0")]
    df = spark.createDataFrame(rows, "sku string, termtype string, pricedescription string, endingrange string, priceperunit string")
    (r,) = pricing.capacity_on_demand_rates(df).collect()
    assert r.on_demand_rate == 10.0 and r.rate_rows == 2


def test_parse_rules(spark):
    df = spark.createDataFrame(
        [("1e-05", " 3.0 ", "1,024.50", "N/A", "0.12.5", "8.0", "8.5",
          "2024-01-01T05:00Z", "2024-01-01T05:00:00.000000Z", "2023-11-02T00:00:00.000000.000Z", "junk")],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string, k string")
    r = df.select(
        parse.parse_double("a").alias("a"), parse.parse_double("b").alias("b"),
        parse.parse_double("c").alias("c"), parse.parse_double("d").alias("d"),
        parse.parse_double("e").alias("e"), parse.parse_bigint("f").alias("f"),
        parse.parse_bigint("g").alias("g"), parse.parse_timestamp("h").alias("h"),
        parse.parse_timestamp("i").alias("i"), parse.parse_timestamp("j").alias("j"),
        parse.parse_timestamp("k").alias("k"),
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.g) == (1e-05, 3.0, None, None, None, 8, None)
    assert r.h == datetime(2024, 1, 1, 5) and r.i == datetime(2024, 1, 1, 5)
    assert r.j == datetime(2023, 11, 2) and r.k is None


def test_cost_by_service_adds_up_to_scoped_total(spark, small_dir):
    from costlens.plans import jobs
    from costlens.plans.ingest import ingest_reports

    items = ingest_reports(spark, small_dir)
    scoped = reports.scope_line_items(items, start=jobs.WINDOW_START, end=jobs.WINDOW_END)
    total = scoped.agg(F.sum(F.col("line_item_unblended_cost").cast("decimal(38,10)"))).first()[0]
    by_service = jobs.cost_by_service(spark, small_dir).agg(F.sum("cost")).first()[0]
    assert abs(float(total) - by_service) < 1e-6


def test_short_usage_keeps_its_digits(spark):
    second = {"line_item_usage_amount": 1 / 3600, "product_vcpu": 2, "pricing_unit": "Hrs",
              "line_item_usage_start_date": hour(1)}
    (row,) = reports.vcpu_hours_by_region(line_items(spark, [second] * 1000)).collect()
    assert abs(row.vcpu_hours - 2000 / 3600) < 1e-6
