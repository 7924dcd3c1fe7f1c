"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: nobody has to confirm that a text is
harmless. The loss on harmless texts is estimated as the loss on all texts less
the share that toxic ones have in it (the class prior times the loss on the
confirmed ones). That estimate cannot truly be negative; where it becomes so,
the classifier has begun to learn single texts by heart and the step is undone.

The classifier is linear over words and word beginnings, whose weights add up
per word, so scoring is one lookup for each word of a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.session import materialize

WORD = re.compile(r"\w+")
# Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = range(3, 9)
# Texts that a classifier is fitted on, at most about this many of each kind.
MAX_CONFIRMED = 10_000
MAX_UNLABELLED = 20_000
# Features kept: those that tell confirmed from unlabelled texts best.
FEATURES = 1024
MIN_CONFIRMED_TEXTS = 3
EPOCHS = 300
CACHE_ENTRIES = 400_000


def word_features(word: str) -> list[str]:
    """A word, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) > n)]


class WordFeatures(dict):
    """Numbers of the known features that each word has, remembered up to a bound."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.numbers[f] for f in word_features(word) if f in self.numbers)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def count(self, text: str | None) -> tuple[Counter[int], int]:
        """How often each feature occurs in `text`, and the text's words."""
        words = WORD.findall((text or "").lower())
        return Counter(n for found in map(self.__getitem__, words) if found for n in found), len(words)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic weights of log-scaled feature counts, of text length, and a bias."""

    features: list[str]
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, counts: Counter[int], words: int) -> float:
        at = list(counts)
        many = np.log1p(np.fromiter(counts.values(), float, len(at)))
        z = float(self.weights[at] @ many) + self.length_weight * _length(words) + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _length(words):
    return np.log1p(words) - 6.0


def non_negative_fit(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    words: np.ndarray,
    confirmed: np.ndarray,
    prior: float,
    features: int,
    epochs: int = EPOCHS,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> tuple[np.ndarray, float, float]:
    """Weights, length weight and bias that minimize the non-negative risk.

    `rows`, `columns` and `counts` list the feature counts of all texts;
    `words` and `confirmed` have one entry per text. Texts that are not
    confirmed are a sample of all texts, toxic ones included.
    """
    values, lengths, n = np.log1p(counts), _length(words), len(words)
    toxic, mixed = np.flatnonzero(confirmed), np.flatnonzero(~confirmed)
    theta = np.zeros(features + 2)
    theta[-1] = -2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, epochs + 1):
        z = np.bincount(rows, values * theta[columns], n) + theta[-2] * lengths + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless_risk = np.logaddexp(0, z[mixed]).mean() - prior * np.logaddexp(0, z[toxic]).mean()
        pull = np.zeros(n)
        pull[mixed] = p[mixed] / len(mixed)
        pull[toxic] = -prior * p[toxic] / len(toxic)
        if harmless_risk < 0:
            pull = -pull
        else:
            pull[toxic] += prior * (p[toxic] - 1) / len(toxic)
        slope = np.append(np.bincount(columns, values * pull[rows], features), [pull @ lengths, pull.sum()])
        slope[:-2] += decay * theta[:-2]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-2], float(theta[-2]), float(theta[-1])


def _telling_features(examples: DataFrame, features: int) -> list[str]:
    """Features that are commoner in confirmed than in unlabelled texts, by likelihood ratio."""

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, confirmed in zip(batch.column(0), batch.column(1), strict=True):
                words = set(WORD.findall((text.as_py() or "").lower()))
                seen[confirmed.as_py()].update({f for word in words for f in word_features(word)})
        names = list(seen[0].keys() | seen[1].keys())
        numbers = [pa.array([side[f] for f in names], pa.int64()) for side in seen]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *numbers], names=["f", "u", "p"])

    counted = (
        examples.select("text", "confirmed")
        .mapInArrow(document_frequencies, "f string, u long, p long")
        .groupBy("f")
        .agg(F.sum("u").alias("u"), F.sum("p").alias("p"))
        .where(F.col("p") >= MIN_CONFIRMED_TEXTS)
    )
    sizes = {r.confirmed: r.n for r in examples.groupBy("confirmed").agg(F.count("*").alias("n")).collect()}
    toxic, mixed = (F.lit(float(sizes.get(side, 0))) for side in (True, False))
    share = (F.col("p") + F.col("u")) / (toxic + mixed)

    def term(seen, expected):
        return F.coalesce(seen * (F.ln(seen) - F.ln(expected)), F.lit(0.0))

    evidence = (
        term(F.col("p"), toxic * share)
        + term(toxic - F.col("p"), toxic * (1 - share))
        + term(F.col("u"), mixed * share)
        + term(mixed - F.col("u"), mixed * (1 - share))
    )
    best = (
        counted.where(F.col("p") * mixed > F.col("u") * toxic)
        .orderBy(evidence.desc(), "f")
        .limit(features)
    )
    return [r.f for r in best.select("f").collect()]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    text: str = "text",
    key: str = "doc_id",
    max_confirmed: int = MAX_CONFIRMED,
    max_unlabelled: int = MAX_UNLABELLED,
    features: int = FEATURES,
) -> ToxicityModel | None:
    """Fit a classifier to the texts of `docs` that `labels` confirms as toxic.

    `labels` has the key and `toxic` (1: confirmed). `prior` is the share of
    toxic texts among all; by default the share among the labelled ones. All
    other texts serve as unlabelled. Samples are chosen by hashes of the keys
    and hold about `max_confirmed` and `max_unlabelled` texts at most. Returns
    None if no text of `docs` is confirmed.
    """
    marked = (
        docs.select(F.col(key).alias("key"))
        .distinct()
        .join(labels.groupBy(F.col(key).alias("key")).agg(F.max("toxic").alias("toxic")), "key", "left")
        .select("key", "toxic")
    )
    total = marked.agg(
        F.count("*").alias("texts"),
        F.count("toxic").alias("labelled"),
        F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("confirmed"),
    ).first()
    if not total.confirmed:
        return None
    prior = total.confirmed / total.labelled if prior is None else prior

    # Keys are hashed to [0, 1); each kind keeps the part that its bound allows.
    place = F.shiftrightunsigned(F.xxhash64("key", F.lit("sample")), 11) / float(1 << 53)
    confirmed = marked.where((F.col("toxic") == 1) & (place < max_confirmed / total.confirmed))
    mixed = marked.where(place < max_unlabelled / total.texts)
    chosen = confirmed.select("key", F.lit(True).alias("confirmed")).unionByName(
        mixed.select("key", F.lit(False).alias("confirmed"))
    )
    examples = materialize(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")  # bounded by the two sample sizes
        .groupBy("key", "confirmed")
        .agg(F.min("text").alias("text"))
        .select("text", "confirmed"),
        "toxicity-examples",
    )
    names = _telling_features(examples, features)
    numbers = {name: n for n, name in enumerate(names)}

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures(numbers)
        for batch in batches:
            counted = [known.count(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    pa.array([words for _, words in counted], pa.int64()),
                    pa.array([list(counts) for counts, _ in counted], pa.list_(pa.int32())),
                    pa.array([list(counts.values()) for counts, _ in counted], pa.list_(pa.int32())),
                ],
                names=["confirmed", "words", "columns", "counts"],
            )

    table = examples.mapInArrow(
        matrix, "confirmed boolean, words long, columns array<int>, counts array<int>"
    ).toArrow()
    lists = table["columns"].combine_chunks()
    weights, length_weight, bias = non_negative_fit(
        np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
        table["counts"].combine_chunks().flatten().to_numpy(),
        table["words"].to_numpy(),
        table["confirmed"].to_numpy(),
        prior,
        len(names),
    )
    return ToxicityModel(names, weights, length_weight, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with how toxic each row's whole text is, from 0 to 1, as a last column `name`.

    Null and empty texts score by their length alone. Without a model, as no text
    was ever confirmed as toxic, every score is 0.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        known = WordFeatures({name: n for n, name in enumerate(fitted.features)})
        for batch in batches:
            scores = [fitted.score(*known.count(text.as_py())) for text in batch.column(place)]
            yield batch.append_column(name, pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The key and toxicity score of every row of `docs`. Repeated rows and null keys are kept."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return with_toxicity(rows, model).select(F.col("key").alias(key), "score")
