"""Helpers for searches over a table of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers in the query vectors that are broadcast at a time (8 bytes each).
CHUNK_NUMBERS = 4_000_000


def usable(vector: str, zero: bool = True) -> Column:
    """Whether a vector can be compared: no null, not empty, all components finite.

    With `zero` false, vectors of zeros only are left out too.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))
    return found if zero else found & F.exists(vector, lambda x: x != 0)


@dataclass(frozen=True)
class QueryChunk:
    """Some query vectors of one dimension: ids, and a matrix with a row for each."""

    ids: np.ndarray
    matrix: np.ndarray


def query_chunks(queries: DataFrame, numbers: int = CHUNK_NUMBERS) -> Iterator[QueryChunk]:
    """All rows (id, vector) of `queries`, in chunks of about `numbers` components at most.

    Only one chunk is on the driver at a time, so its memory does not grow with
    the number of queries.
    """
    sizes = queries.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    for row in sizes:
        chunks = -(-row["size"] * row["count"] // numbers)
        same = queries.where(F.size("vector") == row["size"])
        for chunk in range(chunks):
            table = same.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow()
            if len(table):
                flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
                yield QueryChunk(table["id"].to_numpy(), flat.reshape(len(table), row["size"]))
