"""Streams of report-file notices: dedupe them and track delivery status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.streaming.changelog import log_aggregates, read_log, run_to_end


def dedupe_notices_stream(notices: DataFrame, sink: str, checkpoint: str) -> None:
    """Write each notice once to the Parquet folder `sink`, however late it arrives.

    The state is one id for each notice ever seen; sessions with many notices
    should keep it in the RocksDB state store. The file sink and the checkpoint
    make a restarted run continue without repeating output.
    """
    query = (
        notices.dropDuplicates(["notice_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


DELIVERY = ("payer_account_id", "billing_period", "delivery_id")


def _files(notices: DataFrame) -> DataFrame:
    """One row for each file of a delivery; repeated and rewritten files add none."""
    return notices.groupBy(*DELIVERY, "file_kind", "object_key").agg(F.max("noticed_at").alias("noticed_at"))


def delivery_status_stream(notices: DataFrame, log: str, checkpoint: str) -> None:
    """Log the files of each delivery as their notices stream in."""
    log_aggregates(notices.where(F.col("payer_account_id").isNotNull()), _files, log, checkpoint)


def delivery_status(spark: SparkSession, log: str) -> DataFrame:
    """Per (payer, month) with data: its newest delivery and how complete it is.

    The newest delivery counts as soon as any of its files is noticed, also if
    only its manifest is there yet.
    """
    deliveries = (
        _files(read_log(spark, log))
        .groupBy(*DELIVERY)
        .agg(
            F.count_if(F.col("file_kind") == "data").alias("data_files"),
            (F.count_if(F.col("file_kind") == "manifest") > 0).alias("has_manifest"),
            F.max("noticed_at").alias("last_noticed"),
        )
    )
    month = Window.partitionBy("payer_account_id", "billing_period")
    return (
        deliveries.withColumn("newest", F.max("delivery_id").over(month))
        .withColumn("month_files", F.sum("data_files").over(month))
        .where((F.col("delivery_id") == F.col("newest")) & (F.col("month_files") > 0))
        .select(
            "payer_account_id",
            "billing_period",
            F.col("delivery_id").alias("latest_delivery_id"),
            "data_files",
            "has_manifest",
            "last_noticed",
        )
    )
