"""Occupation-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def onet_raw(newer: Column, older: Column) -> Column:
    """The newer code when it is not null, else the older one; null is ''.

    An empty newer code does not fall back to the older one.
    """
    return F.coalesce(newer, older, F.lit(""))


def onet_norm(raw: Column) -> Column:
    """Keep only digits, '.' and '-' (' 15-1234.00x' gives '15-1234.00')."""
    return F.regexp_replace(raw, r"[^0-9.\-]", "")


def soc_code(norm: Column) -> Column:
    """The part before the first '.', or all of it; '' stays ''."""
    return F.substring_index(norm, ".", 1)


def clean_soc_code(col: Column) -> Column:
    """Lookup SOC codes keep only digits and '-' (' 15-1234*' gives '15-1234')."""
    return F.regexp_replace(col, r"[^0-9\-]", "")


def compact_occupation_code(col: Column) -> Column:
    """Digits and dots only, trailing dots removed; kept if it looks valid.

    Valid means exactly six digits, or longer than six characters.  The
    hyphen is lost, so the result is not a join key.
    """
    compact = F.regexp_replace(F.regexp_replace(col, r"[^0-9.]", ""), r"\.+$", "")
    valid = compact.rlike(r"^[0-9]{6}$") | (F.length(compact) > 6)
    return F.when(valid, compact)
