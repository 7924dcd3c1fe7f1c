"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

They read the tables `documents`, `labels`, `embeddings`, `pages`, `benchmark`
and `conversations` whole, and run an operator of this package on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.alignment import align_tokenizers
from costlens.llm.chat import rotate_perspectives
from costlens.llm.extraction import extract_text
from costlens.llm.mixing import mix_sources
from costlens.llm.neighbours import nearest_neighbours
from costlens.llm.packing import pack_documents
from costlens.llm.resampling import resample
from costlens.llm.secret_scan import LITERAL, scan_secrets
from costlens.llm.simhash import near_duplicates
from costlens.llm.token_counts import count_tokens
from costlens.llm.topk import top_k
from costlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from costlens.llm.warc import archive_folder, read_archives, write_archives
from costlens.sources.tables import read_table

# The token that ends a document in a packed sequence.
END_ID = 2
# The score from which on a text counts as toxic.
TOXIC = 0.5


def held_out(key: str = "doc_id") -> Column:
    """Documents whose labels no classifier may learn from: a fifth, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel | None:
    """A classifier fitted to the labels of `docs` that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, from 0 to 1."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), limit=512)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), END_ID, capacity=1024)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once per participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    pages, folder = read_table(spark, data_dir, "pages"), archive_folder(spark)
    kind = pages.schema["page_id"].dataType
    return read_archives(write_archives(pages, folder), folder).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of each known pattern."""

    def places(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda x: x["kind"] == kind)

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(places(F.filter("secrets", lambda x: x["kind"] != LITERAL)), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the rank of those drawn for it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens align between two tokenizers."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))
