"""Tables in folders by payer and billing month, of which whole months are replaced.

New rows are first written beside the table. Then the months' old folders move out
and the new ones in, one month after another. The list of months, written between
the two steps, is a redo record: if a run is stopped while it moves folders, the next
one finishes the replacement from it. Replacing months costs as much as they hold
and never looks at other months.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.operators.joins import join_keys
from costlens.session import small_methods

MONTH_KEYS = ("bill_payer_account_id", "billing_period")
# Beside the months; Spark's readers skip names that begin so.
WORK_FOLDER = "_replacement"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Folder moves that are under way at a time.
MOVES = 16
# Rows that a writing task sorts by folder: about 200 MB of line items.
TASK_ROWS = 150_000
# Fewer are not worth a task of their own.
MIN_TASK_ROWS = 5_000


class Store:
    """The file system that holds `path`, as Spark sees it."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.path_of = self.jvm.org.apache.hadoop.fs.Path
        self.files = self.path_of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.files.exists(self.path_of(path))

    def folders(self, table: str) -> list[str]:
        """The partition folders two levels below `table`, relative to it."""
        found = self.files.globStatus(self.path_of(f"{table}/*=*/*=*")) or []
        return ["/".join(status.getPath().toUri().getPath().rsplit("/", 2)[1:]) for status in found]

    def write_lines(self, path: str, lines: list[str]) -> None:
        """Write a small text file; it appears whole or not at all."""
        out = self.files.create(self.path_of(f"{path}.part"))
        out.write(bytearray("\n".join(lines), "utf-8"))
        out.close()
        if not self.files.rename(self.path_of(f"{path}.part"), self.path_of(path)):
            raise OSError(f"cannot write {path}")

    def read_lines(self, path: str) -> list[str]:
        file = self.files.open(self.path_of(path))
        text = self.jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        file.close()
        return text.split("\n") if text else []

    def move(self, source: str, target: str) -> None:
        parent = self.path_of(target).getParent()
        if not (self.files.mkdirs(parent) and self.files.rename(self.path_of(source), self.path_of(target))):
            raise OSError(f"cannot move {source} to {target}")


def month_folder(spark: SparkSession, month: tuple, names=MONTH_KEYS) -> str:
    """The relative folder that a table keeps the rows of one (payer, period) in."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join(
        f"{name}={NO_VALUE if value in (None, '') else escape(str(value))}" for name, value in zip(names, month, strict=True)
    )


def folder_values(folder: str) -> tuple[str | None, ...]:
    """The values that a folder's relative path names, as text."""
    values = (unquote(part.split("=", 1)[1]) for part in folder.split("/"))
    return tuple(None if value == NO_VALUE else value for value in values)


def months_frame(spark: SparkSession, folders: list[str], keys=MONTH_KEYS) -> DataFrame:
    """The months of `folders` as rows."""
    text = spark.createDataFrame([folder_values(folder) for folder in folders], f"{keys[0]} string, {keys[1]} string")
    return text.selectExpr(keys[0], f"CAST({keys[1]} AS DATE) AS {keys[1]}")


def read_months(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """The rows of some months of the table at `path`; only their folders are listed."""
    store = Store(spark, path)
    held = [f"{path}/{folder}" for folder in folders if store.exists(f"{path}/{folder}")]
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*held)


def deal_by_folder(df: DataFrame, folders=MONTH_KEYS) -> DataFrame:
    """Deal the rows of `df` to equal tasks, each with as few folders as possible.

    A task that writes folders first sorts its rows by them. Here the folders lie one
    after another and are cut every TASK_ROWS rows at most, so that memory and files
    stay small however large a folder is. Only the folders' sizes reach the driver.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*folders).agg(F.count("*").alias("_rows")).toArrow()
    total = pc.sum(sizes["_rows"]).as_py() or 0
    share = min(TASK_ROWS, max(MIN_TASK_ROWS, -(-total // spark.sparkContext.defaultParallelism)))
    if total <= share:
        return df.repartition(1)
    before = pc.subtract(pc.cumulative_sum(sizes["_rows"]), sizes["_rows"])
    places = spark.createDataFrame(sizes.append_column("_before", before))
    # Copies of a row from different input tasks go to different places.
    place = F.col("_before") + F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_rows"))
    dealt = join_keys(df, F.broadcast(places), folders).select(*df.columns, (place / share).cast("int").alias("_task"))
    return dealt.repartitionById(-(-total // share), "_task").drop("_task")


def replace_months(
    df: DataFrame, path: str, folders=MONTH_KEYS, then: Callable[[list[str]], None] | None = None
) -> list[str]:
    """Replace every month that `df` holds in the table at `path`; leave others alone.

    The tasks of `df` write its rows as they hold them (see `deal_by_folder`). `folders` are the partition columns, the month's payer and period first. `then`
    gets the replaced months' folders and does what belongs to the replacement; it
    runs again if it was stopped. A replacement stopped earlier is finished first.
    One run at a time may replace months of a table. Returns the replaced folders.
    """
    spark = df.sparkSession
    finish_replacement(spark, path, then)
    stage_months(df, path, folders)
    return finish_replacement(spark, path, then)


def stage_months(df: DataFrame, path: str, folders=MONTH_KEYS) -> None:
    """Write the new rows beside the table, then the list of their months."""
    store, work = Store(df.sparkSession, path), f"{path}/{WORK_FOLDER}"
    with small_methods(df.sparkSession):
        df.write.partitionBy(*folders).mode("overwrite").parquet(f"{work}/new")
    store.write_lines(f"{work}/months", store.folders(f"{work}/new"))


def finish_replacement(
    spark: SparkSession, path: str, then: Callable[[list[str]], None] | None = None
) -> list[str]:
    """Bring the staged months into the table at `path`; without any, do nothing.

    A stopped run may have moved some of them already. Rows that were staged without
    their list of months are incomplete and are dropped. Returns the months' folders.
    """
    store, work = Store(spark, path), f"{path}/{WORK_FOLDER}"
    months: list[str] = []
    if store.exists(f"{work}/months"):
        months = store.read_lines(f"{work}/months")

        def swap(month: str) -> None:
            if store.exists(f"{work}/new/{month}"):
                if store.exists(f"{path}/{month}"):
                    store.move(f"{path}/{month}", f"{work}/old/{month}")
                store.move(f"{work}/new/{month}", f"{path}/{month}")

        with ThreadPoolExecutor(MOVES) as pool:
            list(pool.map(swap, months))
        if then is not None and months:
            then(months)
    if store.exists(f"{work}/new") or store.exists(f"{work}/months"):
        # Overwriting the work folder drops the old months and the record together.
        spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(work)
    return months
