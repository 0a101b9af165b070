"""Consolidation of monthly summary files into time series.

Summary files arrive as long cells: one row per (file path, data line,
header, cell text).  Keeping them long lets files whose headers differ line
up by name without one scan per header variant; rows are reassembled only
where a job needs several cells of the same summary row, with one shuffle
keyed by (file, line) whose groups are bounded by the header width.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import period_of_path
from jobsight.functions.numbers import decimal_value, is_blank
from jobsight.functions.text import CURLY_SINGLE_QUOTES, fold_apostrophes, strip_ws

log = logging.getLogger(__name__)

PLACE_KEYS = ["state", "city", "zip"]

# Columns that are never measures: places, occupation, and time.
TIME_COLUMNS = ["year", "month", "date", "period", "day"]
NON_MEASURES = [*PLACE_KEYS, "onet_norm", *TIME_COLUMNS]

# Header spellings folded into one conformed name (after trimming,
# lower-casing and replacing spaces by '_').
HEADER_ALIASES = {
    "place": "city",
    "zipcode": "zip",
    "zip_code": "zip",
    "postal_code": "zip",
}


def source_of_path(col: Column) -> Column:
    """The file name without its folder and without '.csv'; for a part file
    Spark wrote below ``<family>/period=<date>/``, the family folder's name."""
    name = F.regexp_replace(F.regexp_extract(col, r"([^/]*)$", 1), r"\.csv$", "")
    family = F.regexp_extract(col, r"([^/]+)/period=[^/]+/part-[^/]*$", 1)
    return F.when(family != F.lit(""), family).otherwise(name)


def dated_cells(cells: DataFrame) -> DataFrame:
    """Cells of files dated by the first valid 20YY-MM in their path."""
    return (
        cells.withColumn("period", period_of_path(F.col("source_path")))
        .filter(F.col("period").isNotNull())
        .withColumn("source", source_of_path(F.col("source_path")))
    )


def undated_files(cells: DataFrame) -> DataFrame:
    """Paths whose folder carries no valid year-month (reported, not failed)."""
    return (
        cells.select("source_path")
        .filter(period_of_path(F.col("source_path")).isNull())
        .distinct()
    )


def report_undated(cells: DataFrame) -> list[str]:
    """Log and return the undated paths (a file list, small by nature)."""
    paths = sorted(r[0] for r in undated_files(cells).collect())
    if paths:
        log.warning("skipping %d undated summary file(s): %s", len(paths), paths)
    return paths


def conform_name(col: Column) -> Column:
    """Trim, lower-case, spaces to '_', then fold place and ZIP aliases."""
    base = F.replace(F.lower(strip_ws(col)), F.lit(" "), F.lit("_"))
    expr = None
    for alias, target in HEADER_ALIASES.items():
        expr = (F.when if expr is None else expr.when)(base == F.lit(alias), F.lit(target))
    return expr.otherwise(base)


def conform_columns(cells: DataFrame) -> DataFrame:
    """One row per distinct header with its conformed name."""
    names = cells.select("column_name").distinct()
    return names.withColumn("conformed", conform_name(F.col("column_name")))


def stack_families(cells: DataFrame) -> DataFrame:
    """Dated cells with conformed headers, tagged by ``source`` (family).

    Files of one family whose headers differ line up by conformed name; a
    column missing from a file is simply absent.  All months and runs stay.
    """
    return dated_cells(cells).select(
        "source",
        "period",
        "source_path",
        "line_no",
        conform_name(F.col("column_name")).alias("column"),
        "cell",
    )


def select_measures(stacked: DataFrame) -> DataFrame:
    """Measure columns per family: not a place, occupation or time column, and
    every non-empty cell reads as a decimal number."""
    cell = F.col("cell")
    return (
        stacked.filter(~F.col("column").isin(NON_MEASURES))
        .groupBy("source", "column")
        .agg(F.bool_and(is_blank(cell) | F.coalesce(decimal_value(cell).isNotNull(), F.lit(False))).alias("ok"))
        .filter("ok")
        .drop("ok")
    )


def summary_rows(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reassemble summary rows: one row per (file, line) with the ``keys``
    cells as columns (null when the file lacks the column) and the other
    cells as an array of (column, cell)."""
    column = F.col("column")
    return stacked.groupBy("source", "period", "source_path", "line_no").agg(
        *[F.max(F.when(column == F.lit(k), F.col("cell"))).alias(k) for k in keys],
        F.collect_list(
            F.when(~column.isin(list(keys)), F.struct(column.alias("column"), F.col("cell")))
        ).alias("cells"),
    )


def _key_text(col: Column) -> Column:
    # Trimmed text, '' as null, no padding.
    trimmed = strip_ws(col)
    return F.when(trimmed != F.lit(""), trimmed)


def monthly_panel(stacked: DataFrame, measures: DataFrame) -> DataFrame:
    """Mean of each measure and summary-row count per family, month and place.

    Keys are the file's state, city and zip cells (null when absent or '').
    ``row_count`` counts summary rows of the key group, not postings.
    Null keys are kept as their own groups, and a group without a number for a
    measure has a null mean.
    """
    keys = ["source", "period", *PLACE_KEYS]
    rows = (
        summary_rows(stacked.filter(F.col("source").startswith("by_")), PLACE_KEYS)
        .withColumns({k: _key_text(F.col(k)) for k in PLACE_KEYS})
    )
    listed = measures.groupBy("source").agg(F.collect_list("column").alias("measures"))

    def numbers(measure: Column) -> Column:
        cells = F.filter("cells", lambda c: c["column"] == measure)
        found = F.filter(F.transform(cells, lambda c: decimal_value(c["cell"])), lambda x: x.isNotNull())
        return F.struct(measure.alias("measure"), found.alias("numbers"))

    # Each row counts for every measure of its family, also for those that its file lacks.
    total = F.sum(F.aggregate("numbers", F.lit(0.0), lambda a, x: a + x))
    return (
        rows.join(listed, "source")
        .select(*keys, F.inline(F.transform("measures", numbers)))
        .groupBy(*keys, "measure")
        .agg(
            F.try_divide(total, F.sum(F.size("numbers"))).alias("mean_value"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


# Postings-seen families and the level each one reports.
LEVEL_SOURCES = {
    "by_state_postings_seen": "state",
    "by_city_postings_seen": "city",
    "by_zip_postings_seen": "zip",
}


def monthly_level_means(stacked: DataFrame) -> DataFrame:
    """Mean ``postings_seen`` and row count per month, level and place."""
    rows = summary_rows(
        stacked.filter(F.col("source").isin(list(LEVEL_SOURCES))), [*PLACE_KEYS, "postings_seen"]
    ).withColumns(
        {
            "level": F.create_map(
                *[x for kv in LEVEL_SOURCES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]
            )[F.col("source")],
            "state": _key_text(F.col("state")),
            "city": F.when(F.col("source") == "by_city_postings_seen", _key_text(F.col("city"))),
            "zip": F.when(F.col("source") == "by_zip_postings_seen", _key_text(F.col("zip"))),
        }
    )
    return rows.groupBy("period", "level", "state", "city", "zip").agg(
        F.avg(decimal_value(F.col("postings_seen"))).alias("mean_postings_seen"),
        F.count(F.lit(1)).alias("row_count"),
    )


def location_timeseries(stacked: DataFrame, source: str = "by_state_STEM_groups") -> DataFrame:
    """Sum of each group measure per month and state, plus TOTAL and AVG rows.

    TOTAL sums over states; AVG is the mean over states with a value.
    """
    rows = summary_rows(stacked.filter(F.col("source") == source), ["state"])
    per_state = (
        rows.select("period", strip_ws(F.col("state")).alias("location"), F.inline("cells"))
        .filter(F.col("location").isNotNull() & ~F.col("column").isin(NON_MEASURES))
        .groupBy(F.col("column").alias("metric"), "location", "period")
        .agg(F.sum(decimal_value(F.col("cell"))).alias("value"))
    )
    across = per_state.groupBy("metric", "period").agg(
        F.sum("value").alias("TOTAL"), F.avg("value").alias("AVG")
    )
    extra = across.select(
        "metric",
        F.inline(
            F.array(
                F.struct(F.lit("TOTAL").alias("location"), F.col("TOTAL").alias("value")),
                F.struct(F.lit("AVG").alias("location"), F.col("AVG").alias("value")),
            )
        ),
        "period",
    )
    return per_state.select("metric", "location", "period", "value").unionByName(
        extra.select("metric", "location", "period", "value")
    )


def totals_and_averages(stacked: DataFrame, source: str = "by_state_postings_seen") -> DataFrame:
    """Detail rows plus a TOTAL and an AVERAGE row per month."""
    rows = summary_rows(stacked.filter(F.col("source") == source), ["state", "postings_seen"])
    detail = rows.select(
        F.lit("detail").alias("summary_type"),
        "period",
        strip_ws(F.col("state")).alias("state"),
        decimal_value(F.col("postings_seen")).alias("postings_seen"),
    )
    per_month = detail.groupBy("period").agg(
        F.sum("postings_seen").alias("TOTAL"), F.avg("postings_seen").alias("AVERAGE")
    )
    summary = per_month.select(
        "period",
        F.inline(
            F.array(
                F.struct(F.lit("TOTAL").alias("summary_type"), F.col("TOTAL").alias("postings_seen")),
                F.struct(F.lit("AVERAGE").alias("summary_type"), F.col("AVERAGE").alias("postings_seen")),
            )
        ),
    ).select("summary_type", "period", F.lit(None).cast("string").alias("state"), "postings_seen")
    return detail.unionByName(summary)


EDUCATION_SOURCE = "credentials_education_counts"
EDUCATION_LABEL = "requirements_min_education"
UNSPECIFIED = "Unspecified"


def education_timeseries(stacked: DataFrame) -> DataFrame:
    """Postings per month and education label (trimmed, quotes straightened)."""
    rows = summary_rows(
        stacked.filter(F.col("source") == EDUCATION_SOURCE), [EDUCATION_LABEL, "postings"]
    )
    label = fold_apostrophes(strip_ws(F.col(EDUCATION_LABEL)), CURLY_SINGLE_QUOTES)
    return (
        rows.select("period", label.alias("label"), decimal_value(F.col("postings")).alias("n"))
        .filter(F.col("label").isNotNull())
        .groupBy("period", "label")
        .agg(F.sum("n").alias("postings"))
    )


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` places, halves to even on the scaled double."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def education_shares(series: DataFrame) -> DataFrame:
    """Each label's share of its month's total, leaving out Unspecified."""
    kept = series.filter(F.col("label") != F.lit(UNSPECIFIED))
    total = F.sum("postings").over(Window.partitionBy("period"))
    share = F.when(total != F.lit(0), F.col("postings") * F.lit(100.0) / total)
    return kept.select("period", "label", round_half_even(share).alias("pct"))


def national_monthly_totals(stacked: DataFrame, measures: DataFrame) -> DataFrame:
    """Sum of each measure of each state-level family per month."""
    state_level = stacked.filter(F.col("source").startswith("by_state_"))
    return (
        state_level.join(measures, ["source", "column"])
        .groupBy("source", "period", F.col("column").alias("measure"))
        .agg(F.sum(decimal_value(F.col("cell"))).alias("total"))
    )


def national_monthly_coverage(dated: DataFrame) -> DataFrame:
    """Summary rows (distinct file and line) of state-level families per month."""
    return (
        dated.filter(F.col("source").startswith("by_state_"))
        .select("period", "source_path", "line_no")
        .distinct()
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
