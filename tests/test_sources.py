"""Raw report readers on made-up files (the charges are invented for the test)."""

import gzip
from datetime import date

import pytest
from costlens.plans.ingest import drifting_line_items

HEADER = "lineitem/usagestartdate,lineitem/unblendedcost,lineitem/lineitemdescription,bill/payeraccountid\n"


def test_reports_with_other_columns_and_types_become_one_table(spark):
    a = spark.createDataFrame([("001", "2024-01-01T00:00:00Z", 1.5, "EC2")],
                              "bill_payeraccountid string, bill_billingperiodstartdate string, "
                              "lineitem_unblendedcost double, product_servicecode string")
    b = spark.createDataFrame([("S3", " 2.5 ", "2024-02-01T00:00:00Z", "001", "x")],
                              "product_service_code string, line_item_unblended_cost string, "
                              "bill_billing_period_start_date string, bill_payer_account_id string, new_field string")
    rows = sorted((r.billing_period.month, r.line_item_unblended_cost, r.product_service_code)
                  for r in drifting_line_items([a, b]).collect())
    assert rows == [(1, 1.5, "EC2"), (2, 2.5, "S3")]
