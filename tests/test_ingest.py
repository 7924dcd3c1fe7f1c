"""Ingest: layouts, deliveries, month replacement and catalog registration."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import hour
from costlens.operators.deliveries import latest_delivery
from costlens.operators.normalize import column_mapping, normalize_report
from costlens.plans.ingest import ingest_changed_files, ingest_csv_report, ingest_parquet_report
from costlens.plans import jobs


def test_layouts_normalize_to_the_same_columns(spark, small_dir):
    p = ingest_parquet_report(spark, small_dir)
    c = ingest_csv_report(spark, small_dir)
    assert p.schema == c.schema and len(p.columns) == 66
    assert c.where(F.col("line_item_usage_start_date").isNull()).count() == 0


def test_drifted_names_match_and_collisions_raise():
    mapping = column_mapping(["product_servicecode", "lineitem_usagestartdate", "reservation_endtime"])
    assert mapping["product_service_code"] == "product_servicecode"
    assert mapping["line_item_usage_start_date"] == "lineitem_usagestartdate"
    try:
        column_mapping(["product_sku", "product/sku"])
    except ValueError:
        pass
    else:
        raise AssertionError("collision not detected")


def test_blank_region_becomes_global_and_ids_keep_zeros(spark):
    raw = spark.createDataFrame(
        [("001", "", "2024-01-01T00:00:00Z", "d1")],
        "bill_payeraccountid string, product_region string, bill_billingperiodstartdate string, delivery_id string",
    )
    (r,) = normalize_report(raw).collect()
    assert r.product_region == "global" and r.bill_payer_account_id == "001"
    assert r.billing_period == date(2024, 1, 1)


def test_newest_cumulative_delivery_wins_and_keeps_repeats(spark):
    rows = [("p", "m", "v1", d) for d in range(10)] + [("p", "m", "v2", d) for d in range(20)] + [("p", "m", "v2", 0)]
    df = spark.createDataFrame(rows, "payer string, month string, delivery_id string, day int")
    out = latest_delivery(df, ["payer", "month"]).collect()
    assert len(out) == 21 and {r.delivery_id for r in out} == {"v2"}


def test_failed_incremental_run_leaves_the_ledger_unchanged(spark, small_dir, tmp_path):
    from costlens.plans.ingest import ingest_changed_files, read_ledger
    from costlens.sources import tables

    notices = tables.read_table(spark, small_dir, tables.REPORT_FILES)
    good = {"parquet": tables.read_table(spark, small_dir, tables.CUR_PARQUET),
            "csv": tables.read_table(spark, small_dir, tables.CUR_CSV)}
    target, ledger = str(tmp_path / "items"), str(tmp_path / "ledger")
    early = notices.where(F.col("noticed_at") < F.to_timestamp_ntz(F.lit("2024-02-15")))
    ingest_changed_files(spark, early, good, target, ledger, 1)
    before = read_ledger(spark, ledger).count()
    broken = dict(good, csv=good["csv"].withColumn("lineitem_unblendedcost", F.raise_error(F.lit("bad"))))
    with pytest.raises(Exception):
        ingest_changed_files(spark, notices, broken, target, ledger, 2)
    assert read_ledger(spark, ledger).count() == before
    reloaded = ingest_changed_files(spark, notices, good, target, ledger, 2)
    assert reloaded.count() > 0


def test_both_layouts_normalize_to_equal_rows(spark, small_dir):
    from costlens.sources import tables

    raw = tables.read_table(spark, small_dir, tables.CUR_PARQUET).limit(300)
    # The same charges as the text layout: every value as text, names without
    # underscores inside the field, timestamps in ISO form with a zone letter.
    text_cols = []
    for f in raw.schema.fields:
        family, _, field = f.name.partition("_")
        if f.name.startswith("line_item_"):
            family, field = "lineitem", f.name[len("line_item_"):]
        name = f"{family}_{field.replace('_', '')}" if field else f.name
        if f.name in ("delivery_id", "source_key"):
            name = f.name
        value = F.col(f.name)
        if f.dataType.simpleString().startswith("timestamp"):
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        text_cols.append(value.cast("string").alias(name))
    text = raw.select(*text_cols)
    a = normalize_report(raw).drop("product_description")
    b = normalize_report(text).drop("product_description")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


RAW = "bill_payeraccountid string, bill_billingperiodstartdate string, lineitem_unblendedcost string, delivery_id string"
FILES = (
    "object_key string, etag string, payer_account_id string, billing_period date, "
    "report_layout string, file_kind string"
)


def _raw(spark, *rows):
    return spark.createDataFrame([("001", "2024-01-01T00:00:00Z", *row) for row in rows], RAW)


def test_written_line_items_read_back_whole(spark, small_dir):
    found = jobs.ingested_line_items(spark, small_dir)
    expected = ingest_parquet_report(spark, small_dir).unionByName(ingest_csv_report(spark, small_dir))
    same = [c for c in jobs.INGESTED_COLUMNS if c in expected.columns]
    assert len(same) == len(jobs.INGESTED_COLUMNS) and len(found.columns) == 25
    assert found.select(same).exceptAll(expected.select(same)).count() == 0
    assert found.count() == expected.count()
