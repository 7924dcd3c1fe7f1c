"""Rules that turn raw report text into typed values, as Spark SQL expressions.

Every rule is a plain built-in expression, so conversion runs inside
whole-stage codegen. Rules are written as SQL text: a report has dozens of
columns, and one `selectExpr` over all of them is planned in a single call
instead of thousands of small ones. A value that does not follow its rule
becomes NULL; `failed_sql` flags the non-blank values that were lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally signed and with an exponent: `12`, `-0.5`,
# `1e-05`. Thousands separators, words such as `N/A` and doubled points are not
# numbers. Surrounding white space is ignored.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number, optionally written with a zero fraction (`8`, `8.0`).
WHOLE_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"

# An ISO-8601 UTC time: date, `T` or space, hours and minutes, optional
# seconds and fraction, optional trailing `Z`. Deliveries write
# `2024-01-01T05:00:00.000000Z`, `2024-01-01T05:00Z` and, for reservation
# times, a doubled fraction `...00.000000.000Z`; all name the same instant.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?([.][0-9]+)*)?Z?$"
)
FRACTION_PATTERN = r"^[^.]*:[0-9]{2}([.][0-9]{1,6})"
# What nearly all deliveries write; without its `Z`, a cast reads it as it is.
USUAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?Z?$"


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(c: str) -> str:
    return f"trim(CAST({c} AS STRING))"


def blank_to_null_sql(c: str) -> str:
    """NULL for a missing value: NULL, empty or white space only."""
    return f"CASE WHEN trim({c}) != '' THEN {c} END"


def double_sql(c: str) -> str:
    s = _text(c)
    return f"CASE WHEN {s} RLIKE {_lit(NUMBER_PATTERN)} THEN try_cast({s} AS DOUBLE) END"


def bigint_sql(c: str) -> str:
    s = _text(c)
    whole = f"regexp_extract({s}, {_lit('^([+-]?[0-9]+)')}, 1)"
    return f"CASE WHEN {s} RLIKE {_lit(WHOLE_PATTERN)} THEN try_cast({whole} AS BIGINT) END"


def timestamp_sql(c: str) -> str:
    s = _text(c)
    p = _lit(TIMESTAMP_PATTERN)
    day = f"regexp_extract({s}, {p}, 1)"
    hm = f"regexp_extract({s}, {p}, 2)"
    sec = f"regexp_extract({s}, {p}, 3)"
    frac = f"regexp_extract({s}, {_lit(FRACTION_PATTERN)}, 1)"
    text = (
        f"concat({day}, ' ', CASE WHEN {hm} = '' THEN '00:00' ELSE {hm} END, "
        f"CASE WHEN {sec} = '' THEN ':00' ELSE {sec} END, {frac})"
    )
    return (
        f"CASE WHEN {s} RLIKE {_lit(USUAL_TIMESTAMP_PATTERN)} THEN try_cast(replace({s}, 'Z') AS TIMESTAMP_NTZ) "
        f"WHEN {s} RLIKE {p} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


_TEXT_RULES = {
    T.DoubleType: double_sql,
    T.LongType: bigint_sql,
    T.TimestampNTZType: timestamp_sql,
    T.TimestampType: timestamp_sql,
}


def convert_sql(c: str, source: T.DataType, target: T.DataType) -> str:
    """SQL bringing the raw column `c` of type `source` to the canonical `target`."""
    if isinstance(target, T.StringType):
        return blank_to_null_sql(f"CAST({c} AS STRING)")
    if isinstance(source, T.StringType):
        if isinstance(target, T.DateType):
            return f"CAST({timestamp_sql(c)} AS DATE)"
        rule = _TEXT_RULES.get(type(target))
        if rule is not None:
            return rule(c)
    if isinstance(target, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN {c} = floor({c}) THEN try_cast({c} AS BIGINT) END"
    return f"try_cast({c} AS {target.simpleString()})"


def converts_text(source: T.DataType, target: T.DataType) -> bool:
    """True when `convert_sql` parses text into a number or timestamp."""
    return isinstance(source, T.StringType) and isinstance(
        target, (T.DoubleType, T.LongType, T.TimestampNTZType, T.TimestampType, T.DateType)
    )


def failed_sql(c: str, source: T.DataType, target: T.DataType) -> str:
    """True for a non-blank raw value that `convert_sql` turns into NULL."""
    return f"(trim(CAST({c} AS STRING)) != '' AND ({convert_sql(c, source, target)}) IS NULL)"


def parse_double(name: str) -> Column:
    """Text column `name` to double by NUMBER_PATTERN."""
    return F.expr(double_sql(quote(name)))


def parse_bigint(name: str) -> Column:
    """Text column `name` to bigint by WHOLE_PATTERN."""
    return F.expr(bigint_sql(quote(name)))


def parse_timestamp(name: str) -> Column:
    """Text column `name` to a zone-less UTC timestamp by TIMESTAMP_PATTERN."""
    return F.expr(timestamp_sql(quote(name)))


def blank_to_null(name: str) -> Column:
    return F.expr(blank_to_null_sql(quote(name)))
