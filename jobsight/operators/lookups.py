"""Lookup cleaning, cohort filters and lookup joins.

Lookups (STEM groups, job zones, state FIPS, map areas) are small fixed
dimensions.  Joins against them are written as plain equi-joins without
hints: Spark broadcasts a side only when its measured or estimated size is
below ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
adaptive execution) and falls back to a shuffle join beyond it, so a lookup
that grows stays correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.functions.codes import clean_soc_code

# STEM-group labels that mean "not STEM", compared lower-cased.
NON_STEM_LABELS = ["non-stem", "non stem"]


def clean_stem_lookup(lookup: DataFrame) -> DataFrame:
    """Cleaned SOC codes plus ``is_stem`` and ``is_educator``.

    Repeated codes are kept.  A null group is not STEM.
    """
    group = F.col("stem_group")
    return lookup.select(
        clean_soc_code(F.col("soc_code")).alias("soc_code"),
        group,
        F.col("education"),
        (group.isNotNull() & ~F.lower(group).isin(NON_STEM_LABELS)).alias("is_stem"),
        F.col("education").isNotNull().alias("is_educator"),
    )


def _matchable(lookup: DataFrame, key: str) -> DataFrame:
    # '' and null keys never match a posting.
    return lookup.filter(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def stem_cohort(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings whose SOC code is in a STEM group; each posting kept once."""
    codes = _matchable(clean_stem_lookup(lookup).filter("is_stem"), "soc_code")
    return postings.join(codes.select("soc_code"), "soc_code", "left_semi")


def educator_cohort(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings whose SOC code carries an educator category, STEM or not."""
    codes = _matchable(clean_stem_lookup(lookup).filter("is_educator"), "soc_code")
    return postings.join(codes.select("soc_code"), "soc_code", "left_semi")


def stem_or_educator_cohort(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Postings in either cohort (each kept once): the union the STEM and
    educator reports draw from."""
    clean = clean_stem_lookup(lookup)
    codes = _matchable(clean.filter("is_stem OR is_educator"), "soc_code")
    return postings.join(codes.select("soc_code"), "soc_code", "left_semi")


def join_stem_groups(
    postings: DataFrame, lookup: DataFrame, how: str = "left", stem_only: bool = False
) -> DataFrame:
    """Add ``stem_group`` and ``education`` by SOC code.

    A posting matching k lookup rows gives k rows; with ``how='left'`` an
    unmatched posting keeps one row with nulls.
    """
    dim = clean_stem_lookup(lookup)
    if stem_only:
        dim = dim.filter("is_stem")
    dim = _matchable(dim, "soc_code").select("soc_code", "stem_group", "education")
    return postings.join(dim, "soc_code", how)


def join_job_zones(postings: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Add ``job_zone`` by the full occupation code, suffix included."""
    dim = _matchable(zones, "code").select(
        F.col("code").alias("onet_norm"), F.col("job_zone")
    )
    return postings.join(dim, "onet_norm", how)


def labels_by_code(lookup: DataFrame, code: str, label: str) -> DataFrame:
    """(code, labels): all labels that the lookup gives a code, repeats included."""
    return _matchable(lookup, code).groupBy(code).agg(F.collect_list(label).alias("labels"))


def join_state_fips(postings: DataFrame, fips: DataFrame) -> DataFrame:
    """Add ``fips_code`` by exact state abbreviation; null when unmatched."""
    dim = fips.select(F.col("state_abbr").alias("state"), F.col("fips_code"))
    return postings.join(dim, "state", "left")


def category_values(frame: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a lookup's ``column``, sorted."""
    rows = frame.filter(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def stem_groups(lookup: DataFrame) -> list[str]:
    """Distinct STEM-group labels, sorted (pivot values, collected once)."""
    return category_values(clean_stem_lookup(lookup).filter("is_stem"), "stem_group")


def educator_categories(lookup: DataFrame) -> list[str]:
    """Distinct educator categories, sorted (pivot values)."""
    return category_values(lookup, "education")


def job_zones(zones: DataFrame) -> list[str]:
    """Distinct non-null job zones, sorted (pivot values)."""
    return category_values(zones, "job_zone")
