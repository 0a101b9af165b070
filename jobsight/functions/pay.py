"""Pay normalisation to hourly figures.

Two rules exist side by side and both are kept:

* ``hourly_pay_range`` converts each bound on its own by the upper-cased,
  untrimmed unit, with multiplying factors.
* ``hourly_pay_midpoint`` gives one figure per posting by the trimmed,
  lower-cased unit, with dividing hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.functions.text import strip_ws

# Upper-cased pay unit -> factor turning an amount into an hourly amount.
RANGE_FACTORS = {
    "HOURLY": 1.0,
    "HOUR": 1.0,
    "DAILY": 1.0 / 8,
    "DAY": 1.0 / 8,
    "WEEKLY": 1.0 / 40,
    "WEEK": 1.0 / 40,
    "BIWEEKLY": 1.0 / 80,
    "MONTHLY": 1.0 / 173.3333,
    "MONTH": 1.0 / 173.3333,
    "YEARLY": 1.0 / 2080,
    "YEAR": 1.0 / 2080,
    "ANNUAL": 1.0 / 2080,
}

# Trimmed, lower-cased pay unit -> hours in that period.
MIDPOINT_DIVISORS = {
    "hour": 1.0,
    "hourly": 1.0,
    "hr": 1.0,
    "h": 1.0,
    "day": 8.0,
    "daily": 8.0,
    "d": 8.0,
    "week": 40.0,
    "weekly": 40.0,
    "wk": 40.0,
    "w": 40.0,
    "month": 4.33 * 40,
    "monthly": 4.33 * 40,
    "mo": 4.33 * 40,
    "m": 4.33 * 40,
    "year": 2080.0,
    "annual": 2080.0,
    "annually": 2080.0,
    "yr": 2080.0,
    "y": 2080.0,
}


def _lookup(mapping: dict[str, float], key: Column) -> Column:
    # A CASE over literals: constant-folded, stays in generated code.
    expr = None
    for unit, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(key == F.lit(unit), F.lit(value))
    return expr


def range_factor(unit: Column) -> Column:
    return _lookup(RANGE_FACTORS, F.upper(unit))


def hourly_bound(amount: Column, unit: Column) -> Column:
    """One pay bound in hourly terms; null for a null amount or unknown unit."""
    return amount.cast("double") * range_factor(unit)


def hourly_pay_midpoint(low: Column, high: Column, unit: Column) -> Column:
    """Mean of both bounds, or the one present, per hour; never below 0."""
    divisor = _lookup(MIDPOINT_DIVISORS, F.lower(strip_ws(unit)))
    amount = F.coalesce((low + high) / F.lit(2.0), low, high).cast("double")
    hourly = amount / divisor
    return F.when(hourly < 0, F.lit(0.0)).otherwise(hourly)
