"""Raw cost reports to canonical line items.

`report_line_items` is the heart of ingest: keep each (payer, billing month)'s
newest cumulative delivery, then normalize it. `ingest_reports` does that for
both delivery layouts of a data folder and is what every report and
recommendation reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.operators.deliveries import latest_delivery
from costlens.operators.joins import join_keys
from costlens.operators.normalize import may_be_billed_in, normalize_report
from costlens.session import materialize
from costlens.sources import tables
from costlens.sources.months import MONTH_KEYS, Store
from costlens.sources.sinks import finish_reload, replace_billing_periods

# Identifies one cumulative delivery of a month.
DELIVERY_COLUMN = "delivery_id"


def report_line_items(
    raw: DataFrame, version: str = DELIVERY_COLUMN, months: DataFrame | None = None
) -> DataFrame:
    """Canonical line items of a raw report, newest delivery of each month only.

    With `months` (payer and billing period), only these are looked at, and the
    scan skips other billing months. A raw report without a delivery column is
    taken to hold one delivery.
    """
    keep = (version,) if version in raw.columns else ()
    if months is not None:
        periods = [row.billing_period for row in months.select("billing_period").distinct().collect()]
        raw = raw.where(may_be_billed_in(raw, periods))
    items = normalize_report(raw, keep=keep)
    if months is not None:
        items = join_keys(items, months, MONTH_KEYS, "left_semi")
    return latest_delivery(items, MONTH_KEYS, version).drop(version) if keep else items


def drifting_line_items(reports: list[DataFrame], version: str = DELIVERY_COLUMN) -> DataFrame:
    """Canonical line items of reports whose column names, order or types differ.

    Each report (a month's table, or a folder of deliveries) is normalized by
    itself, so a value never lands in another column; a column that a report
    lacks is NULL there. The newest delivery counts, in whichever report it is.
    """
    items = None
    for raw in reports:
        if version not in raw.columns:
            raw = raw.withColumn(version, F.lit(None).cast("string"))
        part = normalize_report(raw, keep=(version,))
        items = part if items is None else items.unionByName(part)
    return latest_delivery(items, MONTH_KEYS, version).drop(version)


def ingest_parquet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items of the columnar report layout."""
    return report_line_items(tables.read_table(spark, data_dir, tables.CUR_PARQUET))


def ingest_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items of the text report layout."""
    return report_line_items(tables.read_table(spark, data_dir, tables.CUR_CSV))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items of every raw report layout in the data folder.

    A month that both layouts deliver keeps the rows of both.
    """
    return ingest_parquet_report(spark, data_dir).unionByName(ingest_csv_report(spark, data_dir))


# Incremental reload driven by report-file notices.

LEDGER_SCHEMA = (
    "object_key string, etag string, payer_account_id string, billing_period date, "
    "report_layout string, run int"
)


def file_versions(notices: DataFrame) -> DataFrame:
    """Distinct data-file versions (key, etag) with the month they belong to."""
    data = notices.where(
        (F.col("file_kind") == "data") & F.col("payer_account_id").isNotNull()
    )
    return data.select(
        "object_key", "etag", "payer_account_id", "billing_period", "report_layout"
    ).distinct()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """File versions loaded by earlier runs; empty before the first run."""
    if not Store(spark, ledger).exists(ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def ingest_changed_files(
    spark: SparkSession,
    notices: DataFrame,
    reports: dict[str, DataFrame],
    target: str,
    ledger: str,
    run: int,
    totals: str | None = None,
) -> DataFrame:
    """Reload only the months that have file versions the ledger has not seen.

    `reports` maps a report layout (`parquet`, `csv`) to its raw report. Each
    affected month is re-read whole, from its newest delivery in every layout,
    and replaces the month in the line-item table at `target` (and its report
    totals, if `totals` names their folder). Without a new version the reports are
    not read at all; a reload that was stopped is finished either way. The new
    versions are appended to the ledger only after every month was replaced, so a
    failed run is redone in full by the next one. Returns the reloaded months with
    their count of new versions, already computed (the ledger write does not
    change it).
    """
    finish_reload(spark, target, totals)
    # The unseen versions are written out before anything else is, so the
    # ledger append below cannot re-read a ledger that already holds them.
    seen = read_ledger(spark, ledger).select("object_key", "etag")
    new = file_versions(notices).join(seen, ["object_key", "etag"], "left_anti")
    new = materialize(new, "new-file-versions")
    result = (
        new.groupBy("payer_account_id", "billing_period")
        .agg(F.count(F.lit(1)).alias("new_versions"))
        .select(F.lit(run).cast("int").alias("run"), "*")
    )
    if not new.head(1):
        return result
    changed = materialize(
        new.select(F.col("payer_account_id").alias("bill_payer_account_id"), "billing_period").distinct(),
        "changed-months",
    )
    items = None
    for raw in reports.values():
        part = report_line_items(raw, months=changed)
        items = part if items is None else items.unionByName(part)
    replace_billing_periods(items, target, totals)
    result = materialize(result, "reloaded-months")
    new.select(
        "object_key", "etag", "payer_account_id", "billing_period", "report_layout",
        F.lit(run).cast("int").alias("run"),
    ).write.mode("append").parquet(ledger)
    return result


def ingest_report(raw: DataFrame, target: str, totals: str | None = None) -> DataFrame:
    """Load a raw report of either layout into the line-item table at `target`.

    Each (payer, billing month) in the report is replaced whole by its newest
    delivery, so loading the same report twice leaves the same table.
    Returns the replaced months.
    """
    return replace_billing_periods(report_line_items(raw), target, totals)
