"""Build small canonical line-item frames for hand-computed cases.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from costlens import schemas

BASE = {
    "bill_payer_account_id": "000000000001",
    "bill_billing_period_start_date": datetime(2024, 1, 1),
    "billing_period": date(2024, 1, 1),
    "line_item_usage_account_id": "000000000100",
    "line_item_line_item_type": "Usage",
    "line_item_product_code": "AmazonEC2",
    "product_service_code": "AmazonEC2",
    "product_usage_type": "BoxUsage:m5.large",
    "product_operation": "RunInstances",
    "product_region": "us-east-1",
    "product_sku": "SKU-A",
    "pricing_term": "OnDemand",
    "line_item_unblended_cost": 1.0,
    "line_item_usage_amount": 1.0,
}


def line_items(spark, rows):
    names = [f.name for f in schemas.LINE_ITEMS.fields]
    data = []
    for r in rows:
        merged = {**BASE, **r}
        start = merged.get("line_item_usage_start_date")
        if start is not None and "line_item_usage_end_date" not in r:
            merged["line_item_usage_end_date"] = start + timedelta(hours=1)
        data.append(tuple(merged.get(n) for n in names))
    return spark.createDataFrame(data, schemas.LINE_ITEMS)


def hour(h: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=h, minutes=minute)
