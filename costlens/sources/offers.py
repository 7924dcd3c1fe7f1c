"""The instance price list as pipe-delimited text.

The list is read by position with its declared 25-column schema: the header
line is skipped whatever it says, fields are not quoted, and an empty field is
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens import schemas


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(schemas.INSTANCE_OFFERS)
        .option("sep", "|")
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
