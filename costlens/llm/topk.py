"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector's score is the sum of partial scores, one for each of a few parts of
its components. Each part gives a list of partial scores per query.

1. Every task gathers the heads of its lists and scores them in full. The k-th
   best score found anywhere is a safe cutoff: no worse vector can be a result.
2. The cutoff is broadcast. A vector whose parts all stay below an equal share
   of it cannot reach it, so only entries at or above that share are collected.
3. What is collected gets its remaining partial scores, and those that reach the
   cutoff compete for the k places.

Vectors never leave the task that reads them; k rows per task and query do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.vectors import QueryChunk, query_chunks, usable

PARTS = 2
# Scores held at a time while a task compares vectors with the queries.
TILE_SCORES = 4_000_000
TILE_QUERIES = 1024
# Components are rounded down to whole multiples of 1 / SCALE.
SCALE = 1024
# Sums of products below this bound are exact in double precision.
EXACT = 2**53
# Scores are long integers; what lies beyond their range counts as its end.
LEAST, MOST = 1 - 2**63, 2**63 - 1


def is_large(whole: np.ndarray) -> np.ndarray:
    """Rows with components whose products may need more than double precision."""
    return np.abs(whole).max(axis=1, initial=0) >= (EXACT / max(1, whole.shape[1])) ** 0.5


def whole_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, a row per query.

    Those that double precision may not hold are Python's whole numbers.
    """
    if not (is_large(queries).any() or is_large(vectors).any()):
        return (queries @ vectors.T).astype(np.int64)
    exact = [np.array([[int(x) for x in row] for row in side], object) for side in (queries, vectors)]
    return exact[0] @ exact[1].T


def best_entries(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of each query, ties to the smaller id; an id counts once."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    again = (query[1:] == query[:-1]) & (ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1])
    new = np.r_[True, ~again][: len(query)]
    query, ids, scores = query[new], ids[new], scores[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def _by_size(chunk: QueryChunk) -> Iterator[QueryChunk]:
    """The queries of `chunk` with large components apart from the others."""
    large = is_large(np.floor(chunk.matrix * SCALE))
    for some in (~large, large):
        if some.any():
            yield QueryChunk(chunk.ids[some], chunk.matrix[some])


def _scored(vectors: DataFrame, chunk: QueryChunk, k: int, parts: int, cutoff: np.ndarray | None) -> DataFrame:
    """Each task's k best entries per query: among its lists' heads, or with `cutoff` among all."""
    queries = np.floor(chunk.matrix * SCALE)
    shared = vectors.sparkSession.sparkContext.broadcast((chunk.ids, queries, cutoff))
    cuts = [queries.shape[1] * i // parts for i in range(parts + 1)]

    def compare(queries: np.ndarray, tile: np.ndarray, cutoff: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """Query, place in the tile and score of what may be among the best."""
        lists = np.stack([whole_scores(queries[:, a:b], tile[:, a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
        if cutoff is None:
            # One place more than k, as the query itself may hold one.
            heads = np.argpartition(-lists, min(k, len(tile) - 1), axis=2)[:, :, : k + 1]
            query = np.broadcast_to(np.arange(len(queries))[:, None], heads.shape).ravel()
            place = heads.ravel()
        else:
            # A score reaches the cutoff only if one of its parts reaches its share.
            query, place = np.nonzero((lists >= -(-cutoff[:, None] // parts)).any(axis=0))
        scores = np.clip(lists[:, query, place].sum(axis=0), LEAST, MOST).astype(np.int64)
        return query, place, scores

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries, cutoff = shared.value
        step = max(1, TILE_SCORES // (min(len(queries), TILE_QUERIES) * parts))
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        # What an entry must score to be among its query's best so far.
        bar = np.full(len(queries), LEAST, np.int64) if cutoff is None else cutoff.copy()
        for batch in filter(len, batches):
            ids = batch.column(0).to_numpy()
            flat = batch.column(1).flatten().to_numpy().astype(np.float64)
            table = np.floor(flat.reshape(len(ids), queries.shape[1]) * SCALE)
            # Large components are rare; the others need not pay for them.
            large = is_large(table)
            order = np.argsort(large, kind="stable")
            ids, table, usual = ids[order], table[order], int((~large).sum())
            starts = [*range(0, usual, step), *range(usual, len(ids), step)]
            for at, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                found = [best]
                for first in range(0, len(queries), TILE_QUERIES):
                    some = slice(first, first + TILE_QUERIES)
                    query, place, scores = compare(queries[some], table[at:end], None if cutoff is None else cutoff[some])
                    query = query + first
                    keep = (own[query] != ids[at + place]) & (scores >= bar[query])
                    found.append((query[keep], ids[at + place[keep]], scores[keep]))
                best = best_entries(*map(np.concatenate, zip(*found, strict=True)), k)
                many = np.bincount(best[0], minlength=len(queries))
                full = many == k
                bar[full] = np.maximum(bar[full], best[2][np.cumsum(many)[full] - 1])
        yield pa.RecordBatch.from_arrays([*map(pa.array, best)], names=["query", "vec_id", "score"])

    return vectors.mapInArrow(search, "query long, vec_id long, score long")


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
) -> DataFrame | None:
    """The k vectors with the highest inner product for each row of `queries`.

    Components count as floor(1024 * x), so scores are whole numbers. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id. A row
    is never its own result. Vectors that are null, empty or hold null or
    non-finite components take no part, and only vectors of one length are
    compared. A query with fewer than k candidates gets them all.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(vector)).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
        ).where("id IS NOT NULL")

    every, found = clean(vectors), None
    places = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    for chunk in (some for chunk in query_chunks(clean(queries)) for some in _by_size(chunk)):
        same = every.where(F.size("vector") == chunk.matrix.shape[1])
        heads = _scored(same, chunk, k, parts, None).distinct()
        last = heads.withColumn("rank", F.row_number().over(places)).where(F.col("rank") == k)
        cutoff = np.full(len(chunk.ids), LEAST, np.int64)
        for row in last.select("query", "score").collect():  # a number per query of the chunk
            cutoff[row["query"]] = row["score"]
        ranked = (
            _scored(same, chunk, k, parts, cutoff)
            .withColumn("rank", F.row_number().over(places))
            .where(F.col("rank") <= k)
        )
        names = spark.createDataFrame([(n, int(i)) for n, i in enumerate(chunk.ids)], "query long, query_id long")
        part = ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found
