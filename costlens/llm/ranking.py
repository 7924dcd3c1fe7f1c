"""Places of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.session import materialize

# Bits of a row's number that count rows inside a partition.
PLACE_BITS = 33


def number_rows(rows: DataFrame, *order: str | Column) -> DataFrame:
    """`rows` with `place`, their place (from 0) in the given order.

    The rows are dealt out by ranges and numbered inside each; only the number of
    rows in each range is added up, so no task sees them all.
    """
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(numbered.withColumn("_row", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_row", PLACE_BITS)
    before, offsets = 0, []
    for at, many in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((at, before))
        before += many
    starts = rows.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("place", F.col("_before") + F.col("_row").bitwiseAND((1 << PLACE_BITS) - 1))
        .drop("_row", "_part", "_before")
    )
