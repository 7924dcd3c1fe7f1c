"""Equi-joins on keys that may be NULL.

Purchase-group keys such as operation or tenancy can be NULL, and a NULL key
must still match itself. Spark plans `<=>` conditions as ordinary hash or
sort-merge equi-joins. The right side's keys are renamed before joining, so
frames derived from the same source join without ambiguous columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def join_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL matching NULL; the result has each key once."""
    keys = list(keys)
    renamed = right.selectExpr(
        *[f"{_q(c)} AS {_q('__r_' + c)}" if c in keys else _q(c) for c in right.columns]
    )
    cond = F.expr(" AND ".join(f"{_q(k)} <=> {_q('__r_' + k)}" for k in keys))
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("inner", "left", "left_outer", "leftouter"):
        key_cols = [_q(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [f"{_q('__r_' + k)} AS {_q(k)}" for k in keys]
    else:
        key_cols = [f"coalesce({_q(k)}, {_q('__r_' + k)}) AS {_q(k)}" for k in keys]
    rest_left = [_q(c) for c in left.columns if c not in keys]
    rest_right = [_q(c) for c in right.columns if c not in keys]
    return joined.selectExpr(*key_cols, *rest_left, *rest_right)
