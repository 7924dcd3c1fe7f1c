"""Token counts of whole texts, without shuffling a single pre-token.

Two tiers answer for a pre-token's length in tokens: a compact table of the
frequent ones, built from a bounded sample of texts and broadcast to every
task, and behind it a cache in each worker that encodes what the table lacks.
The table only saves work; counts are exact whatever it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.pretokens import tokenizer_file, worker_encoder, worker_lengths

# Entries of the broadcast table: about 2 MB at usual word lengths.
TABLE_ENTRIES = 50_000
# About so many texts are the sample that the frequent pre-tokens are taken from.
SAMPLE_TEXTS = 2_000
# Longer pre-tokens are not frequent, and leaving them out bounds the table.
TABLE_CHARS = 32


class TwoTiers(dict):
    """The table's lengths, and behind it those of the worker's cache."""

    def __init__(self, table: dict[str, int], cache: dict[str, int]):
        super().__init__(table)
        self.cache = cache

    def __missing__(self, piece: str) -> int:
        return self.cache[piece]


def frequent_pretokens(
    docs: DataFrame, text: str = "text", path: str | None = None, entries: int = TABLE_ENTRIES
) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a random sample of whole texts.

    The sample is spread over the table; tasks count its pre-tokens, and only the
    `entries` most frequent ones reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = worker_encoder(tokenizer_file(path)), Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(p for p in encoder.split(value.as_py() or "") if len(p) <= TABLE_CHARS)
        tokens = [len(encoder.ids(piece)) for piece in seen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(tokens, pa.int64()), pa.array(seen.values(), pa.int64())],
            names=["piece", "tokens", "many"],
        )

    share = min(1.0, SAMPLE_TEXTS / max(docs.count(), 1))
    counted = docs.select(text).sample(share, seed=7).mapInArrow(count, "piece string, tokens long, many long")
    most = counted.groupBy("piece", "tokens").agg(F.sum("many").alias("many")).orderBy(F.desc("many"), "piece")
    return {row.piece: row.tokens for row in most.limit(entries).collect()}


def count_tokens(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    limit: int = 512,
    path: str | None = None,
) -> DataFrame:
    """Per row of `docs`: its key, UTF-8 bytes, tokens, and whether it is over `limit` tokens.

    Counts are those of the tokenizer library without added special tokens,
    truncation or padding; a special string inside a text counts as one token.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows and null keys
    are kept as they come; other columns are not read. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(frequent_pretokens(docs, text, path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_file(path)
        encoder, lengths = worker_encoder(file), TwoTiers(table.value, worker_lengths(file))
        for batch in batches:
            tokens = [
                sum(map(lengths.__getitem__, encoder.split(value.as_py() or "")))
                for value in batch.column(2)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["key", "n_bytes", "n_tokens"],
            )

    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("text"),
    )
    counted = rows.mapInArrow(
        count, f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    )
    return counted.select(
        F.col("key").alias(key),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
