"""Normalize raw cost reports of either layout into canonical line items.

Raw deliveries name the same field differently (`lineitem_usagestartdate`,
`line_item_usage_start_date`, `product_servicecode`) and carry numbers and
times as text. Columns are matched on their lower-cased letters and digits,
then converted by the rules in `costlens.functions.parse`. The whole
conversion is one projection, so it fuses with the scan.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import schemas
from costlens.functions import parse


def match_name(name: str) -> str:
    """Comparison form of a column name: lower-case letters and digits only."""
    return re.sub(r"[^a-z0-9]", "", name.lower())


_CANONICAL_BY_MATCH = {match_name(f.name): f for f in schemas.LINE_ITEM_DATA.fields}


def column_mapping(columns: list[str]) -> dict[str, str]:
    """Canonical column name -> raw column name for the raw `columns`.

    Raises when two raw columns match the same canonical column.
    """
    mapping: dict[str, str] = {}
    for raw in columns:
        field = _CANONICAL_BY_MATCH.get(match_name(raw))
        if field is None:
            continue
        if field.name in mapping:
            raise ValueError(
                f"columns {mapping[field.name]!r} and {raw!r} both match {field.name!r}"
            )
        mapping[field.name] = raw
    return mapping


def unmapped_columns(columns: list[str]) -> list[str]:
    """Raw columns that match no canonical column, as written."""
    return sorted(c for c in columns if match_name(c) not in _CANONICAL_BY_MATCH)


def missing_columns(columns: list[str]) -> list[str]:
    """Canonical data columns that no raw column matches."""
    mapped = column_mapping(columns)
    return sorted(f.name for f in schemas.LINE_ITEM_DATA.fields if f.name not in mapped)


def canonical_columns(raw: DataFrame) -> list[str]:
    """The 65 canonical data columns as SQL expressions over `raw`."""
    mapping = column_mapping(raw.columns)
    types = {f.name: f.dataType for f in raw.schema.fields}
    out = []
    for field in schemas.LINE_ITEM_DATA.fields:
        src = mapping.get(field.name)
        if src is None:
            expr = f"CAST(NULL AS {field.dataType.simpleString()})"
        else:
            expr = parse.convert_sql(parse.quote(src), types[src], field.dataType)
        folder = schemas.FOLDER_FALLBACKS.get(field.name)
        if folder in types:
            expr = f"coalesce({expr}, {parse.blank_to_null_sql(f'CAST({parse.quote(folder)} AS STRING)')})"
        if field.name == "product_region":
            expr = f"coalesce({expr}, '{schemas.GLOBAL_REGION}')"
        out.append(f"{expr} AS {field.name}")
    return out


def normalize_report(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical 66-column line items from a raw report of either layout.

    Columns in `keep` (for example a delivery id) are carried through after
    the canonical ones. The conversion is one projection, planned from SQL
    text in a single call.
    """
    folder = schemas.FOLDER_FALLBACKS["billing_period"]
    exprs = canonical_columns(raw)
    extra = [parse.quote(k) for k in keep]
    if folder in raw.columns:
        extra.append(f"CAST({parse.quote(folder)} AS DATE) AS __folder_period")
        period = "coalesce(to_date(bill_billing_period_start_date), __folder_period)"
    else:
        period = "to_date(bill_billing_period_start_date)"
    typed = raw.selectExpr(*exprs, *extra)
    names = [f.name for f in schemas.LINE_ITEM_DATA.fields]
    return typed.selectExpr(*names, f"{period} AS billing_period", *extra[: len(keep)])


def may_be_billed_in(raw: DataFrame, periods: list[date]) -> Column:
    """Whether a raw row may belong to one of the billing months `periods`.

    It reads raw columns as they are stored, so that the scan can skip the rest;
    `normalize_report` decides which month a row belongs to.
    """
    start = column_mapping(raw.columns).get("bill_billing_period_start_date")
    folder = schemas.FOLDER_FALLBACKS["billing_period"]
    found = []
    if folder in raw.columns:
        found.append(F.col(folder).isin(periods))
    if start is not None and isinstance(raw.schema[start].dataType, T.StringType):
        text = F.col(start)
        found += [text.startswith(" "), *(text.startswith(period.isoformat()) for period in periods)]
    elif start is not None:
        kind = raw.schema[start].dataType
        for period in periods:
            after = F.lit(period + timedelta(days=1)).cast(kind)
            found.append((F.col(start) >= F.lit(period).cast(kind)) & (F.col(start) < after))
    return reduce(Column.__or__, found) if found else F.lit(True)


def cast_failure_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Per canonical column parsed from text: non-blank values and failures.

    One aggregation over the raw rows computes every counter at once.
    """
    mapping = column_mapping(raw.columns)
    types = {f.name: f.dataType for f in raw.schema.fields}
    targets = {f.name: f.dataType for f in schemas.LINE_ITEM_DATA.fields}
    checked = [
        (canon, src)
        for canon, src in mapping.items()
        if parse.converts_text(types[src], targets[canon])
    ]
    if not checked:
        return raw.sparkSession.createDataFrame(
            [], "table_name string, column_name string, nonempty bigint, failures bigint"
        )
    aggs = []
    for i, (canon, src) in enumerate(checked):
        c = parse.quote(src)
        aggs.append(f"count_if(trim(CAST({c} AS STRING)) != '') AS n{i}")
        aggs.append(f"count_if({parse.failed_sql(c, types[src], targets[canon])}) AS f{i}")
    counts = raw.selectExpr(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(canon).alias("column_name"),
                F.col(f"n{i}").alias("nonempty"),
                F.col(f"f{i}").alias("failures"),
            )
            for i, (canon, _) in enumerate(checked)
        ]
    )
    return (
        counts.select(F.explode(rows).alias("r"))
        .select(
            F.lit(table_name).alias("table_name"),
            "r.column_name",
            "r.nonempty",
            "r.failures",
        )
        .where(F.col("nonempty") > 0)
    )


def column_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: canonical columns it lacks and its columns that map to nothing."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, missing_columns(df.columns), unmapped_columns(df.columns))
        for name, df in tables.items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, missing array<string>, unmapped array<string>"
    )
