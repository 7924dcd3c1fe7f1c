"""Report deliveries: pick the newest cumulative delivery, compare deliveries,
and inventory the delivered files.

Deliveries are cumulative: each (payer, billing month) is re-delivered whole,
and only its newest delivery is the truth. Equal rows inside one delivery are
separate charges, so nothing here deduplicates charge rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import exact
from costlens.operators.joins import join_keys
from costlens.session import materialize


def _newest(df: DataFrame, keys, version: str) -> DataFrame:
    """Greatest `version` per group of `keys`.

    The distinct (keys, version) pairs come first, from a hash aggregate with
    the text version as a key; the text max then runs on those few rows only
    (a max over text cannot use a hash aggregate and would sort every row).
    """
    pairs = df.select(*keys, version).distinct()
    return pairs.groupBy(*keys).agg(F.max(version).alias(version))


def latest_delivery(df: DataFrame, keys, version: str = "delivery_id") -> DataFrame:
    """Rows of the greatest `version` within each group of `keys`.

    The newest version per group (one row per payer and month) is written once;
    knowing its size, Spark broadcasts it if it is small, so that the rows
    themselves are not shuffled.
    """
    keys = list(keys)
    newest = materialize(_newest(df, keys, version), "newest-deliveries")
    return join_keys(df, newest, [*keys, version], "left_semi")


def delivery_diff(
    raw: DataFrame,
    payer: str = "bill_payer_account_id",
    period: str = "bill_billing_period_start_date",
    charge: str = "identity_line_item_id",
    cost: str = "line_item_unblended_cost",
    version: str = "delivery_id",
) -> DataFrame:
    """What each delivery added, removed or re-priced against the one before it.

    Each charge is followed through the deliveries that hold it. Counts per
    (delivery, the charge's deliveries before and after it) are few; comparing
    them with the order of the month's deliveries gives the result.
    """
    month = [payer, period]
    charges = raw.groupBy(*month, version, charge).agg(F.sum(exact(cost)).alias("cost"))
    follow = Window.partitionBy(*month, charge).orderBy(version)
    steps = charges.select(
        *month,
        version,
        F.lag(version).over(follow).alias("held_before"),
        F.lead(version).over(follow).alias("held_after"),
        "cost",
        (~F.col("cost").eqNullSafe(F.lag("cost").over(follow))).alias("repriced"),
    )
    counts = materialize(
        steps.groupBy(*month, version, "held_before", "held_after").agg(
            F.count(F.lit(1)).alias("charges"),
            F.count_if("repriced").alias("repriced"),
            F.sum("cost").alias("cost"),
        ),
        "charge-steps",
    )
    in_month = Window.partitionBy(*month).orderBy(version)
    totals = counts.groupBy(*month, version).agg(F.sum("cost").alias("total"))
    order = totals.select(
        *month,
        version,
        F.lag(version).over(in_month).alias("previous"),
        F.lead(version).over(in_month).alias("next"),
        (F.col("total") - F.lag("total").over(in_month)).alias("cost_delta"),
    )
    stayed = F.col("held_before").eqNullSafe(F.col("previous"))
    stays = F.col("held_after").eqNullSafe(F.col("next"))
    per_delivery = (
        join_keys(order, counts, [*month, version])
        .groupBy(*month, version, "previous", "cost_delta")
        .agg(
            F.sum(F.when(stayed, 0).otherwise(F.col("charges"))).alias("added"),
            F.sum(F.when(stayed, F.col("repriced")).otherwise(0)).alias("changed"),
            F.sum(F.when(stays, 0).otherwise(F.col("charges"))).alias("dropped_next"),
        )
    )
    return per_delivery.select(
        F.col(payer).alias("payer_account_id"),
        F.col(period).alias("billing_period_start"),
        F.col(version).alias("delivery_id"),
        F.col("previous").alias("previous_delivery_id"),
        "added",
        F.lag("dropped_next").over(in_month).alias("removed"),
        "changed",
        F.col("cost_delta").cast("double").alias("cost_delta"),
    ).where(F.col("previous_delivery_id").isNotNull())


def data_notices(notices: DataFrame) -> DataFrame:
    """Notices of report data files that belong to a payer's delivery."""
    return notices.where((F.col("file_kind") == "data") & F.col("payer_account_id").isNotNull())


def delivery_inventory(notices: DataFrame) -> DataFrame:
    """Every delivery with its files, versions, bytes and arrival span.

    Repeated notices are identical rows, and every measure here is a distinct
    count, an extreme or a per-key latest value, so they need no dedupe pass.
    Notices are first reduced per file version by a hash aggregate; a key's
    latest version is then picked by a window over its few versions.
    """
    month = ["payer_account_id", "billing_period", "delivery_id"]
    per_version = data_notices(notices).groupBy(*month, "object_key", "modified_at", "etag").agg(
        F.max("object_size").alias("object_size"),
        F.min("noticed_at").alias("first_noticed"),
        F.max("noticed_at").alias("last_noticed"),
    )
    newest_first = Window.partitionBy(*month, "object_key").orderBy(
        F.col("modified_at").desc(), F.col("etag").desc()
    )
    ranked = per_version.withColumn("rank", F.row_number().over(newest_first))
    per_delivery = ranked.groupBy(*month).agg(
        F.count_distinct("object_key").alias("files"),
        F.count_distinct("object_key", "etag").alias("versions"),
        F.sum(F.when(F.col("rank") == 1, F.col("object_size"))).alias("bytes"),
        F.min("first_noticed").alias("first_noticed"),
        F.max("last_noticed").alias("last_noticed"),
    )
    newest = Window.partitionBy("payer_account_id", "billing_period")
    return per_delivery.select(
        *month,
        "files",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("bytes").cast("bigint").alias("bytes"),
        "first_noticed",
        "last_noticed",
        (F.col("delivery_id") == F.max("delivery_id").over(newest)).alias("is_latest"),
    )
