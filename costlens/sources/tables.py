"""Named input tables inside a data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`:
the raw cost reports of both layouts, the report-file notices and the two
price lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CUR_PARQUET = "cur_parquet"
CUR_CSV = "cur_csv"
REPORT_FILES = "report_files"
INSTANCE_OFFERS = "instance_offers"
CAPACITY_PRICES = "capacity_prices"

# The raw cost report tables, one per delivery layout.
RAW_REPORTS = (CUR_PARQUET, CUR_CSV)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))
