"""A training corpus from raw documents, in four stages.

Toxic documents go, one document of every group of near copies stays, sources
are mixed to their target weights, and what is left is packed into sequences.
Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.jobs import END_ID, TOXIC, toxicity_model
from costlens.llm.mixing import mix_sources
from costlens.llm.packing import pack_documents
from costlens.llm.simhash import near_duplicates
from costlens.llm.toxicity import with_toxicity
from costlens.session import materialize
from costlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = with_toxicity(docs, toxicity_model(spark, docs, data_dir), name="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest doc_id, null last."""
    # Rows have numbers of their own, as several may share a doc_id or have none.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = materialize(near_duplicates(rows, key="_row").select("_row", "component_id"), "groups")
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "_row")
    first = (
        groups.join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(F.min(order).alias("first"))
        .select("first._row")
    )
    copies = groups.join(first, "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    taken = mix_sources(docs, keep_rows=True).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in sequences of 1024 tokens."""
    return pack_documents(docs, END_ID, capacity=1024, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
