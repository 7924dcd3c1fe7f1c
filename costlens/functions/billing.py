"""Billing-domain column expressions: eligibility, regions, purchase keys."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens import schemas


def reservable(
    service_code: Column | str = "product_service_code",
    usage_type: Column | str = "product_usage_type",
    rules=schemas.RESERVABLE_RULES,
) -> Column:
    """True when (service code, usage type) matches one of the reservation rules."""
    service_code = F.col(service_code) if isinstance(service_code, str) else service_code
    usage_type = F.col(usage_type) if isinstance(usage_type, str) else usage_type
    cond = F.lit(False)
    for service, pattern in rules:
        cond = cond | ((service_code == service) & usage_type.rlike(pattern))
    return F.coalesce(cond, F.lit(False))


def on_demand_reservable() -> Column:
    """Eligible usage: on-demand pricing and a matching reservation rule."""
    return (F.col("pricing_term") == "OnDemand") & reservable()


def region_prefix(usage_type: Column | str) -> Column:
    """The region code at the start of a usage type, or '' when there is none."""
    usage_type = F.col(usage_type) if isinstance(usage_type, str) else usage_type
    return F.regexp_extract(usage_type, schemas.REGION_PREFIX_PATTERN, 1)


def region_of_prefix(prefix: Column, codes=schemas.REGION_CODES) -> Column:
    """Region for a prefix code; NULL for a code outside the table.

    The table is a fixed literal of a few dozen entries, so it travels inside
    the expression as a map instead of being joined.
    """
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes))
    return F.try_element_at(lookup, prefix)


def region_from_usage_type(usage_type: Column | str) -> Column:
    return region_of_prefix(region_prefix(usage_type))


def tenancy_or_shared(c: Column | str = "product_tenancy") -> Column:
    """Missing tenancy means shared tenancy."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.when(F.trim(c) != "", c), F.lit("Shared"))


def hour_of(c: Column | str) -> Column:
    """Clock hour a usage start falls in."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", c).cast(schemas.TIMESTAMP)


def exact(c: Column | str) -> Column:
    """Money or usage as an exact decimal, so sums do not depend on partitioning."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(38,10)")


def offer_key(years: Column, option: Column, offering_class: Column) -> Column:
    """Offer key `years::OPTION::CLASS`: option upper-cased without spaces."""
    return F.concat(
        years.cast("string"),
        F.lit("::"),
        F.upper(F.regexp_replace(option, " ", "")),
        F.lit("::"),
        F.upper(offering_class),
    )
