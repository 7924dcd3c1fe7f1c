"""Importance resampling: a draw of documents that resemble a target corpus.

Texts are split into lower-case words, and runs of up to three words are counted
in hashed buckets, once over all documents and once over the target. A bucket's
gain is the log ratio of its share in the target to its share in the documents.
A document weighs the sum of its features' gains, and weights plus Gumbel noise,
taken from the top, are a draw without replacement in proportion to importance.

Words are found once: documents keep the bucket numbers of their features, two
bytes each, for the histogram and the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from costlens.llm.ranking import number_rows
from costlens.session import materialize

# Lower-case letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000
PERCENT = 5
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
SEED = 42


def word_splitter() -> Split:
    """A pre-tokenizer that keeps the words and drops what lies between them."""
    return Split(Regex(WORD), behavior="removed", invert=True)


def bucket_numbers(splitter: Split, text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of `text`, and the bucket of every run of up to three of them."""
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "replace")
    words = [word for word, _ in splitter.pre_tokenize_str(lowered)]
    if not words:
        return 0, np.empty(0, "<u2")
    # Each run of words is a pair of offsets into the words joined by single spaces.
    line = " ".join(words).encode()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(line)]
    sums = [
        crc32(line[start:end])
        for more in range(min(LONGEST_RUN, len(words)))
        for start, end in zip(starts, ends[more:], strict=False)
    ]
    return len(words), (np.array(sums, np.int64) % buckets).astype("<u2")


def hashed_features(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """`docs` with n_words and features (bucket numbers, two bytes each) in place of `text`."""
    kept = [name for name in docs.columns if name != text]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in batches:
            found = [bucket_numbers(splitter, value.as_py(), buckets) for value in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(kept)],
                    pa.array([words for words, _ in found], pa.int64()),
                    pa.array([numbers.tobytes() for _, numbers in found], pa.binary()),
                ],
                names=[*kept, "n_words", "features"],
            )

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept]
    return docs.select(*kept, text).mapInArrow(hashed, ", ".join([*kinds, "n_words long", "features binary"]))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket.

    A task hands on at most one row a bucket, and so does the whole job.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=buckets)
        (found,) = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "many"])

    counted = features.select("features").mapInArrow(count, "bucket long, many long")
    table = counted.groupBy("bucket").agg(F.sum("many").alias("many")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[table["bucket"].to_numpy()] = table["many"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of every bucket's smoothed shares, as whole numbers."""
    buckets, of_documents, of_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (of_documents + buckets) / ((s + 1) * (of_target + buckets))))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def gumbel_noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends on the key and seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Per row of `docs`: its key, n_features, weight, score, and rank if it is drawn.

    Drawn are the `percent` of the documents with at least `least_words` words
    whose scores are highest, ties to the smaller key; rank counts them from 1.
    Both tables have a column `text`; others are not read, but for the key. A
    null or empty text has no feature and weight 0. Rows without a key share
    one noise and come last among equal scores; of repeated rows, each is
    drawn by itself. Equal input gives equal results. With an empty target,
    every bucket's share there is the same.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    features = materialize(hashed_features(rows, "text", buckets), "features")
    wanted = hashed_features(target.select(F.col(text).alias("text")), "text", buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    table = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_py(), "<u2") for value in batch.column(2)]
            columns = [
                batch.column(0),
                pa.array([words >= least_words for words in batch.column(1).to_pylist()], pa.bool_()),
                pa.array([len(numbers) for numbers in found], pa.int64()),
                pa.array([int(table.value[numbers].sum()) for numbers in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "long_enough", "n_features", "weight"])

    kind = rows.schema["key"].dataType.simpleString()
    weighed = features.select("key", "n_words", "features").mapInArrow(
        weigh, f"key {kind}, long_enough boolean, n_features long, weight long"
    )
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("key", seed))
    drawn = features.where(F.col("n_words") >= least_words).count() * percent // 100
    placed = number_rows(scored, F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("key"))
    return placed.select(
        F.col("key").alias(key),
        "n_features",
        "weight",
        "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"),
    )
