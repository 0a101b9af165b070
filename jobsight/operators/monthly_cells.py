"""The monthly summaries' counts in a form that can be added up.

A cell says how many postings of a month share some attributes: a place and a job
zone, say, or an occupation and an age in days.  Cells of different files add up to
the cells of all files, and every monthly table follows from them, exact medians
included, since ages are counted and not averaged.  So a month that arrives in many
files is summarised without reading its earlier files again.

Each posting is read once and gives all of its cells in one pass; they are counted
before the shuffle, which therefore grows with the number of different cells and
not with the number of postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import utc_day
from jobsight.operators import lookups
from jobsight.operators.geography import GEO_LEVELS, LEVEL_KEYS, PLACE_COLUMNS, every_category
from jobsight.operators.hard_to_fill import AGE_THRESHOLD, MIN_POSTINGS
from jobsight.operators.summaries import CREDENTIAL_COLUMNS, TOP_N_DIMENSIONS, UNSPECIFIED

_ATTRIBUTES = {
    "geo_level": "string",
    "state": "string",
    "city": "string",
    "zip": "string",
    "month": "date",
    "onet_norm": "string",
    "category_type": "string",
    "category": "string",
    "age": "bigint",
}
CELL_KEYS = ["period", "part", *_ATTRIBUTES]
CELL_SCHEMA = "period date, part string, " + ", ".join(f"{k} {t}" for k, t in _ATTRIBUTES.items()) + ", n bigint"

COVERED = "covered"
"""Part that counts all postings of a month, also those outside the cohort."""


def _cell(part: str, **values: Column) -> Column:
    """A cell of one table (``part``); attributes not given are null."""
    given = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _ATTRIBUTES.items()]
    return F.struct(F.lit(part).alias("part"), *given)


def _known(cells: list[tuple[Column, Column]]) -> Column:
    """The cells whose condition holds."""
    return F.filter(F.array(*[F.when(condition, cell) for condition, cell in cells]), lambda c: c.isNotNull())


def _cells_of_posting() -> Column:
    """All cells of a posting, from its own columns and its ``groups`` and ``zones``."""
    occupation, age = F.col("onet_norm"), F.col("post_age")
    places = {level: {key: F.col(key) for key in keys} for level, keys in LEVEL_KEYS.items()}
    complete = {level: F.col("state").isNotNull() & F.col(level).isNotNull() for level in GEO_LEVELS}
    seen = [(complete[lv], _cell("geo_postings", geo_level=F.lit(lv), **places[lv])) for lv in GEO_LEVELS]

    def by_category(part: str, kind: str, values: Column) -> list[Column]:
        one = lambda lv: lambda v: _cell(part, geo_level=F.lit(lv), category_type=F.lit(kind), category=v, **places[lv])
        return [F.when(complete[lv], F.transform(values, one(lv))) for lv in GEO_LEVELS]

    zones = F.transform(
        "zones", lambda v: _cell("occupation_job_zone_pivot", onet_norm=occupation, category_type=F.lit("job_zone"), category=v)
    )
    credentials = [
        (F.lit(True), _cell("credential_counts", category_type=F.lit(kind), category=F.coalesce(F.nullif(column, F.lit("")), F.lit(UNSPECIFIED))))
        for kind, column in ((k, F.col(c)) for k, c in CREDENTIAL_COLUMNS.items())
    ]
    late = age >= AGE_THRESHOLD
    hard = [(late, _cell("hard_to_fill", onet_norm=occupation, age=age))] + [
        # A city or ZIP stands alone here, whatever its state.
        (late & F.col(lv).isNotNull(), _cell("hard_to_fill_by_geo", geo_level=F.lit(lv), onet_norm=occupation, age=age, **{lv: F.col(lv)}))
        for lv in GEO_LEVELS
    ]
    acquired = F.trunc(utc_day(F.col("acquired_ts")), "month")
    trend = [(age.isNotNull() & acquired.isNotNull(), _cell("posting_age_trends", month=acquired, age=age))]
    top = [(F.col(c).isNotNull(), _cell("top_n", category_type=F.lit(c), category=F.col(c))) for c in TOP_N_DIMENSIONS]
    single = _known([*seen, (F.lit(True), _cell("occupation_counts", onet_norm=occupation)), *credentials, *hard, *trend, *top])
    listed = [*by_category("geo_stem_pivot", "stem_group", F.col("groups")), *by_category("geo_job_zone_pivot", "job_zone", F.col("zones")), zones]
    return F.flatten(F.filter(F.array(single, *listed), lambda part: part.isNotNull()))


def count_cells(postings: DataFrame, stem_lookup: DataFrame, job_zone_lookup: DataFrame, stem_only: bool = True) -> DataFrame:
    """Cells (``CELL_SCHEMA``) of postings with their months, codes, places and ages.

    Postings outside the STEM cohort only count as covered, unless ``stem_only``
    is off.
    """
    groups = lookups.labels_by_code(lookups.clean_stem_lookup(stem_lookup).filter("is_stem"), "soc_code", "stem_group")
    zones = lookups.labels_by_code(job_zone_lookup, "code", "job_zone")
    rows = postings.join(groups.toDF("soc_code", "groups"), "soc_code", "left")
    rows = rows.join(zones.toDF("onet_norm", "zones"), "onet_norm", "left")
    counted = F.col("groups").isNotNull() if stem_only else F.lit(True)
    covered = F.array(_cell(COVERED))
    cells = F.when(counted, F.concat(_cells_of_posting(), covered)).otherwise(covered)
    return rows.select("period", F.inline(cells)).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("n"))


def add_cells(cells: DataFrame) -> DataFrame:
    """Cells counted apart, added up."""
    return cells.groupBy(*CELL_KEYS).agg(F.sum("n").alias("n"))


def _ages(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    weighted = F.sum(F.col("age") * F.col("n")) / F.sum("n")
    return cells.groupBy(*keys).agg(
        F.sum("n").alias("rows"), weighted.alias("mean"), F.percentile("age", 0.5, F.col("n")).alias("median")
    )


def tables_of_cells(cells: DataFrame, groups: Sequence[str], zones: Sequence[str], top: int = 10) -> dict[str, DataFrame]:
    """The ten monthly tables, each as the job of that name returns it, from added-up cells."""
    part = lambda name: cells.filter(F.col("part") == name)
    place = ["period", *PLACE_COLUMNS]

    def pivot(name: str, keys: list[str], category: str, values: Sequence[str]) -> DataFrame:
        rows = part(name).withColumnRenamed("category", category).filter(F.col(category).isin(list(values)))
        return every_category(rows, keys, category, values, {"postings": "n"}, F.lit(0).cast("bigint"))

    def hard(name: str, keys: list[str]) -> DataFrame:
        stats = _ages(part(name).withColumn("geo", F.coalesce("state", "city", "zip")), keys)
        return stats.filter(F.col("rows") >= MIN_POSTINGS).select(
            *keys,
            F.col("rows").alias("hard_to_fill_count"),
            F.col("mean").alias("avg_posting_age"),
            F.col("median").alias("median_posting_age"),
        )

    order = Window.partitionBy("period", "dimension").orderBy(F.desc("postings"), F.asc("value"))
    ranked = part("top_n").select("period", F.col("category_type").alias("dimension"), F.col("category").alias("value"), F.col("n").alias("postings"))
    return {
        "geo_postings": part("geo_postings").select(*place, F.col("n").alias("postings_seen")),
        "geo_stem_pivot": pivot("geo_stem_pivot", place, "stem_group", groups),
        "geo_job_zone_pivot": pivot("geo_job_zone_pivot", place, "job_zone", zones),
        "occupation_counts": part("occupation_counts").select("period", "onet_norm", F.col("n").alias("postings")),
        "occupation_job_zone_pivot": pivot("occupation_job_zone_pivot", ["period", "onet_norm"], "job_zone", zones),
        "credential_counts": part("credential_counts").select(
            "period", F.col("category_type").alias("credential"), F.col("category").alias("value"), F.col("n").alias("postings")
        ),
        "hard_to_fill": hard("hard_to_fill", ["period", "onet_norm"]),
        "hard_to_fill_by_geo": hard("hard_to_fill_by_geo", ["period", "geo_level", "geo", "onet_norm"]),
        "posting_age_trends": _ages(part("posting_age_trends"), ["period", "month"]).select(
            "period",
            "month",
            F.col("mean").alias("avg_posting_age"),
            F.col("median").alias("median_posting_age"),
            F.col("rows").alias("postings_count"),
        ),
        "top_n": ranked.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("period", "dimension", "rank", "value", "postings"),
    }
