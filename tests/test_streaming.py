"""Streaming jobs across restarts, on made-up report rows written as files."""

import os
from datetime import date, datetime
from costlens.streaming.notices import (
    dedupe_notices_stream,
    delivery_status,
    delivery_status_stream,
)

SCHEMA = (
    "bill_payer_account_id string, bill_billing_period_start_date timestamp_ntz, "
    "line_item_usage_start_date timestamp_ntz, line_item_product_code string, "
    "line_item_unblended_cost double, product_product_family string, product_to_location string, "
    "product_from_location string, delivery_id string"
)


def _delivery(spark, delivery, rows):
    jan = datetime(2024, 1, 1)
    data = [("001", jan, datetime(2024, 1, 2), code, cost, fam, to, "A", delivery) for code, cost, fam, to in rows]
    return spark.createDataFrame(data, SCHEMA)


NOTICES = (
    "notice_id long, noticed_at timestamp_ntz, object_key string, payer_account_id string, "
    "billing_period date, delivery_id string, file_kind string"
)


def _notice(number, day, key, delivery, kind="data"):
    return (number, datetime(2024, 3, day), key, "001", date(2024, 2, 1), delivery, kind)


def _notice_stream(spark, source, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, NOTICES).coalesce(1).write.parquet(os.path.join(source, str(n)))
    reader = spark.readStream.schema(NOTICES).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", 1).parquet(source)


def test_first_notice_counts_however_late(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    late = (3, datetime(2024, 1, 1), "c", "001", date(2024, 1, 1), "d0", "data")
    first = _notice(1, 10, "a", "d1")
    stream = _notice_stream(spark, source, [[first], [_notice(2, 20, "b", "d1"), first], [late, first]])
    dedupe_notices_stream(stream, sink, ckpt)
    found = spark.read.schema(NOTICES).parquet(sink).collect()
    assert sorted(r.notice_id for r in found) == [1, 2, 3]


def test_manifest_alone_makes_a_delivery_the_newest(spark, tmp_path):
    source, log, ckpt = (str(tmp_path / n) for n in ("source", "log", "ckpt"))
    batches = [
        [_notice(1, 1, "a", "d1"), _notice(2, 2, "b", "d1"), _notice(1, 1, "a", "d1")],
        [_notice(3, 3, "a", "d1"), _notice(4, 4, "m", "d2", "manifest")],
    ]
    stream = _notice_stream(spark, source, batches)
    delivery_status_stream(stream, log, ckpt)
    (row,) = delivery_status(spark, log).collect()
    assert (row.latest_delivery_id, row.data_files, row.has_manifest) == ("d2", 0, True)
    assert row.last_noticed == datetime(2024, 3, 4)
