"""Joins on the content that copies share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contents held by more than this share of all rows are fewer than its inverse.
HOT_SHARE = 0.001


def join_copies(rows: DataFrame, facts: DataFrame, total: int, on: str = "digest") -> DataFrame:
    """Left join of `rows` with `facts`, which has one row for each content and its `copies` among the rows.

    All rows of one content meet in one task of a shuffled join. The very common
    ones of `total` rows are few, so these are broadcast instead.
    """
    hot = F.col("copies") > F.lit(HOT_SHARE * total)
    common = rows.join(F.broadcast(facts.where(hot)), on, "left")
    rest = common.where("copies IS NULL").select(rows.columns).join(facts.where(~hot), on, "left")
    return common.where("copies IS NOT NULL").unionByName(rest)
