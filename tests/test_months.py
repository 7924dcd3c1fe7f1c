"""Months replaced by their folders: stopped reloads, totals, streams and drifting text.

All report rows here are made up for the tests.
"""

import gzip
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from builders import hour, line_items
from costlens.functions.parse import parse_timestamp
from costlens.operators.normalize import may_be_billed_in
from costlens.plans.ingest import report_line_items
from costlens.sources import months

PAYERS = ("001", "002", "a/b=c d%")


def _month(number):
    start = datetime(2024, number, 1)
    return {"billing_period": start.date(), "bill_billing_period_start_date": start}


def _items(spark, cost, regions=("X",), numbers=(1, 2), payers=PAYERS):
    return line_items(spark, [
        {"bill_payer_account_id": payer, "product_region": region, "line_item_usage_start_date": hour(1),
         "line_item_unblended_cost": cost, **_month(number)}
        for payer in payers for number in numbers for region in regions
    ])


class Stopped(Exception):
    """Stands for a run that ends without warning."""


def _stop_after(monkeypatch, moves):
    """Let a reload end without warning after some folder moves."""
    move, done = months.Store.move, []

    def stop(store, source, target):
        if len(done) == moves:
            raise Stopped
        done.append(target)
        move(store, source, target)

    monkeypatch.setattr(months, "MOVES", 1)
    monkeypatch.setattr(months.Store, "move", stop)


RAW = (
    "bill_payer_account_id string, bill_billing_period_start_date timestamp_ntz, product_region string, "
    "line_item_unblended_cost double, delivery_id string"
)


def test_changed_months_reach_the_scan(spark, tmp_path):
    days = [datetime(2024, n, 1) for n in (1, 2, 3)]
    rows = [("001", day, "r", 1.0, "d1") for day in days]
    spark.createDataFrame(rows, RAW).write.parquet(str(tmp_path / "typed"))
    text = spark.createDataFrame(
        [("001", day.strftime(" %Y-%m-%dT00:00:00Z" if day.month == 2 else "%Y-%m-%dT00:00Z"), day.date()) for day in days]
        + [("002", "", date(2024, 2, 1)), ("003", None, date(2024, 3, 1))],
        "bill_payeraccountid string, bill_billingperiodstartdate string, billingperiod date",
    )
    text.write.parquet(str(tmp_path / "text"))
    changed = spark.createDataFrame([(p, date(2024, 2, 1)) for p in ("001", "002")], "bill_payer_account_id string, billing_period date")
    for name, many, pushed in (("typed", 1, "GreaterThanOrEqual(bill_billing_period_start_date"), ("text", 2, "EqualTo(billingperiod,2024-02-01)")):
        raw = spark.read.parquet(str(tmp_path / name))
        assert report_line_items(raw, months=changed).count() == many
        plan = raw.where(may_be_billed_in(raw, [date(2024, 2, 1)]))._jdf.queryExecution().executedPlan().toString()
        assert pushed in plan.split("PushedFilters: ")[1].split("\n")[0]


METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_times_are_read_alike_in_every_form(spark):
    forms = {
        "2024-01-01T05:00:00.000000Z": "2024-01-01 05:00:00", "2024-01-01T05:00Z": "2024-01-01 05:00:00",
        "2024-01-01 05:00:00": "2024-01-01 05:00:00", " 2024-01-01T05:00:00.12Z ": "2024-01-01 05:00:00.12",
        "2024-01-01T05:00:00.000000.000Z": "2024-01-01 05:00:00", "2024-01-01": "2024-01-01 00:00:00",
        "2024-01-01T05:00:00+01:00": None, "2024-02-30T05:00Z": None, "2024-01-01T24:00:00Z": None,
    }
    rows = spark.createDataFrame([(text,) for text in forms], "text string")
    assert dict(rows.select("text", parse_timestamp("text").cast("string")).collect()) == forms
