"""Reference SQL for the jobs in `costlens.plans.jobs`, written for DuckDB.

Each `sql/<job>.sql` file states what one job returns, over the raw tables
registered as views under their table names. Shared common table expressions
live in `sql/line_items.sql` (canonical line items), `sql/demand.sql` (hourly
demand and duration curves) and `sql/capacity_offers.sql` (offers derived from
the capacity price list); a job's SQL is prefixed with the ones it reads. The
tests run each job on Spark and its SQL on DuckDB and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared CTE files, in dependency order, and the names that mark a use.
SHARED = (
    ("line_items", ("line_items", "parquet_latest", "csv_latest")),
    (
        "demand",
        (
            "reservable_items",
            "eligible",
            "config",
            "hourly",
            "fleet",
            "ids",
            "curve_",
            "capacity_rows",
            "capacity_units",
        ),
    ),
    ("capacity_offers", ("capacity_offers", "capacity_rates", "capacity_price_rows")),
)
SHARED_NAMES = {name for name, _ in SHARED}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _uses(body: str, markers) -> bool:
    return any(re.search(rf"\b{re.escape(m)}", body) for m in markers)


def compose(body: str) -> str:
    """A job's SQL with the shared CTEs it needs in front of it."""
    body = _strip_comments(body).strip()
    needed = []
    for name, markers in SHARED:
        if _uses(body, markers):
            needed.append(name)
    if "demand" in needed and "line_items" not in needed:
        needed.insert(0, "line_items")
    if not needed:
        return body
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{n}.sql").read_text()).strip() for n in needed)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in SHARED_NAMES:
            continue
        out[path.stem] = compose(path.read_text())
    return out
