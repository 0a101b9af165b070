"""Posting files and lookup files as they land on storage.

Monthly posting files do not always carry the same columns (a month may
lack ``remote_flag``, another may store a number as text).  They are read
as one multi-path scan with merged schemas (or, where types disagree, one
scan per layout), cast to the declared posting types and unioned by name,
so one job covers every month and a missing column reads as null.  File
selection by name works on the listing Spark makes of the tree, so only the
selected files are opened.  A month written by Spark is a folder of part
files, so a file's name is taken as its path below the scanned root: the
month's folder name counts as part of the name of each of its part files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.codes import clean_soc_code
from jobsight.sources.tables import (
    POSTINGS_SCHEMA,
    STANDARD_POSTING_COLUMNS,
    empty_postings,
    read_lookup_csv,
)


def _conformed(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The declared posting columns in order; absent ones are typed nulls."""
    present = set(frame.columns)
    return frame.select(
        *[
            (F.col(n) if n in present else F.lit(None)).cast(POSTINGS_SCHEMA[n].dataType).alias(n)
            for n in columns
        ]
    )


def union_posting_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Posting rows of every file in ``paths``, matched by column name.

    Repeated rows are kept.  ``source_file`` is the file's own name when the
    file does not carry it (the month folder's name for a Spark part file).  No paths give an empty table with the columns.
    When files disagree on a column's type, they are grouped by layout and
    each layout is one scan, cast to the declared types.
    """
    wanted = list(columns or [*STANDARD_POSTING_COLUMNS, "remote_flag", "source_file"])
    if not paths:
        return empty_postings(spark).select(*wanted)
    # One scan; Spark merges the footers' schemas (in a distributed job when
    # there are many files).  Absent columns read as null.
    merged = _merged_scan(spark, paths)
    scans = [merged] if merged is not None else _layout_scans(spark, paths)
    parts = [_conformed(_with_source(scan), wanted) for scan in scans]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _merged_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """One scan of ``paths`` with merged schemas; None when types conflict."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except (AnalysisException, Py4JJavaError) as err:
        # Spark reports a type conflict as an analysis error or, when the
        # footers are merged on the driver, as a raw Java error.
        if not any(m in str(err) for m in ("CANNOT_MERGE", "Failed to merge", "failedMergingSchema")):
            raise
        return None


def _layout_scans(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One scan per distinct column layout among ``paths``.

    Files of one folder (a month written by Spark) usually agree, so each
    folder's schema is merged in one step; only a folder whose own files
    conflict is split file by file.  Folders and files with the same layout
    then share one scan.
    """
    by_folder: dict[str, list[str]] = {}
    for path in paths:
        by_folder.setdefault(path.rsplit("/", 1)[0], []).append(path)
    by_layout: dict[str, list[str]] = {}
    for files in by_folder.values():
        merged = _merged_scan(spark, files)
        units = [(merged, files)] if merged is not None else [
            (spark.read.parquet(f), [f]) for f in files
        ]
        for scan, members in units:
            by_layout.setdefault(scan.schema.simpleString(), []).extend(members)
    return [
        spark.read.option("mergeSchema", "true").parquet(*group) for group in by_layout.values()
    ]


def _file_label(path: Column, name: Column) -> Column:
    """A file's name, or for a Spark part file its folder's name (less a
    ``column=`` prefix): the folder is the month Spark wrote."""
    folder = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    folder = F.url_decode(F.replace(F.regexp_replace(folder, r"^[^=]*=", ""), F.lit("+"), F.lit("%2B")))
    return F.when(name.startswith("part-") & (folder != F.lit("")), folder).otherwise(name)


def _with_source(frame: DataFrame) -> DataFrame:
    name = _file_label(F.col("_metadata.file_path"), F.col("_metadata.file_name"))
    if "source_file" in frame.columns:
        return frame.withColumn("source_file", F.coalesce(F.col("source_file"), name))
    return frame.withColumn("source_file", name)


def read_postings(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """A posting dataset read with the declared types, only ``columns``
    (all declared columns when None).  Only those columns are read from
    the files; a declared column the files lack reads as null.
    """
    names = list(columns or POSTINGS_SCHEMA.fieldNames())
    unknown = [n for n in names if n not in POSTINGS_SCHEMA.fieldNames()]
    if unknown:
        raise ValueError(f"unknown posting column(s) {unknown}")
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path).select(*names)


def _root_part(root: str) -> str:
    """The root's path without scheme, host or leading and trailing '/'.

    Files are matched to it as whole path components, so a relative root
    (resolved by Spark against its working folder) is found as well.
    """
    return unquote(urlparse(root).path).strip("/")


def _below(root: str, file: str) -> str:
    """The path of ``file`` below ``root``, decoded; its name if not below."""
    path = unquote(urlparse(file).path)
    marker = "/" + _root_part(root) + "/"
    at = ("/" + path.lstrip("/")).find(marker)
    if at < 0:
        return path.rsplit("/", 1)[-1]
    return ("/" + path.lstrip("/"))[at + len(marker):]


def entry_name(path: str) -> str:
    """A file's name, or for a part file the name of the month folder that Spark wrote."""
    *_, folder, name = ["", *unquote(urlparse(path).path).split("/")]
    return folder.split("=", 1)[-1] if name.startswith("part-") and folder else name


def list_files(spark: SparkSession, root: str) -> list[str]:
    """All files below ``root``, whatever they hold; hidden ones and markers left out."""
    return sorted(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).inputFiles())


def list_posting_files(spark: SparkSession, root: str, name_contains: str | None = None) -> list[str]:
    """Parquet files anywhere below ``root`` whose path below ``root``
    contains ``name_contains`` (literal, case-sensitive), sorted; all when
    None.  The part files of a folder named for a month match that month.

    Spark lists the tree (in parallel for large trees); only the list of
    names reaches the driver, never file contents.
    """
    listing = (
        spark.read.schema("_unused string")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    files = sorted(listing.inputFiles())
    if name_contains is None:
        return files
    return [f for f in files if name_contains in _below(root, f)]


def scan_posting_tree(
    spark: SparkSession,
    root: str,
    name_contains: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Postings of every Parquet file below ``root`` whose file name contains
    ``name_contains``; all files when it is None.  Selected files are read
    as in ``union_posting_files``, so months whose columns differ line up
    by name; unselected files are never opened.
    """
    return union_posting_files(spark, list_posting_files(spark, root, name_contains), columns)


def select_posting_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Parquet files of the entries directly in ``folder`` whose name has a
    match of the regular expression ``pattern`` (a search, not a full match).

    An entry is a file directly in the folder, or a folder directly in it
    (a month written by Spark), which contributes all of its part files.
    Deeper folder names are not matched.  Sorted; only names reach the
    driver.
    """
    search = re.compile(pattern).search
    return [
        f for f in list_posting_files(spark, folder) if search(_below(folder, f).split("/", 1)[0])
    ]


def scan_posting_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Postings of the entries directly in ``folder`` whose name matches
    ``pattern`` (see ``select_posting_files``), unioned by column name."""
    return union_posting_files(spark, select_posting_files(spark, folder, pattern), columns)


# Runs of text that may hold quoted parts: a record up to its line end, a field up to its comma.
_RECORD = r'((?:[^"\n]++|"[^"]*+"|")++)'
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def _csv_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))


def _csv_field(col: Column) -> Column:
    """A CSV field's text: surrounding quotes removed, '""' read as '"'."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    inner = F.replace(col.substr(F.lit(2), F.length(col) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(col)


def read_summary_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV file below ``root`` as long cells: ``source_path`` (the
    path below ``root``), ``line_no`` (1 = first line under the header),
    ``column_name`` (the header text) and ``cell`` (the text, '' when empty).

    Files may have different headers; each line is matched to its own
    file's header by position.  Summary files are aggregates, so each is
    read whole by one task (files are spread over tasks) and split into
    records and fields on the JVM.  Quoted fields may hold commas, doubled
    quotes and line breaks; blank lines are skipped.  Fields beyond the header
    have a null ``column_name``; missing trailing fields read as null.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(root, wholetext=True)
        .select(
            # '+' is a literal in a path, not an encoded space.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
            F.regexp_extract_all("value", F.lit(_RECORD), F.lit(1)).alias("lines"),
        )
    )
    files = files.withColumn("lines", F.filter(F.transform("lines", lambda r: F.regexp_replace(r, r"\r$", "")), lambda r: r != ""))
    relative = F.regexp_extract("path", "/" + re.escape(_root_part(root)) + "/(.*)$", 1)
    rows = files.select(
        relative.alias("source_path"),
        _csv_fields(F.get("lines", F.lit(0))).alias("header"),
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("i", "line"),
    )
    cells = rows.select(
        "source_path",
        (F.col("i") + 1).cast("bigint").alias("line_no"),
        F.inline(F.arrays_zip(F.col("header").alias("h"), _csv_fields(F.col("line")).alias("f"))),
    )
    return cells.select(
        "source_path",
        "line_no",
        _csv_field(F.col("h")).alias("column_name"),
        _csv_field(F.col("f")).alias("cell"),
    )


# Header names of the lookup files, mapped to the library's column names.
STEM_LOOKUP_HEADERS = {"SOC Code": "soc_code", "STEM Group": "stem_group", "Education": "education"}
JOB_ZONE_HEADERS = {"Code": "code", "Job Zone": "job_zone"}
STATE_FIPS_HEADERS = {"state_abbr": "state_abbr", "fips_code": "fips_code"}


def load_lookup_files(
    spark: SparkSession,
    files: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Read the lookup CSVs named in ``files`` (keys ``stem``, ``job_zone``,
    ``state_fips``), every column as text with trimmed headers.

    SOC codes keep only digits and '-'.  A missing file is an error.
    """
    headers = {"stem": STEM_LOOKUP_HEADERS, "job_zone": JOB_ZONE_HEADERS, "state_fips": STATE_FIPS_HEADERS}
    out: dict[str, DataFrame] = {}
    for kind, path in files.items():
        if kind not in headers:
            raise ValueError(f"unknown lookup {kind!r}; use stem, job_zone or state_fips")
        frame = read_lookup_csv(spark, path, headers[kind])
        if kind == "stem":
            frame = frame.withColumn("soc_code", clean_soc_code(F.col("soc_code")))
        out[kind] = frame
    return out


def stack_lookups(frames: Mapping[str, DataFrame]) -> DataFrame:
    """The lookups read by ``load_lookup_files`` as one long table.

    One row per lookup row: ``lookup`` (stem, job_zone or state_fips),
    ``code`` (SOC code, O*NET code or state abbreviation), ``label`` (STEM
    group, job zone or FIPS code) and ``education`` (stem only).
    """
    shapes = {
        "stem": ("soc_code", "stem_group", "education"),
        "job_zone": ("code", "job_zone", None),
        "state_fips": ("state_abbr", "fips_code", None),
    }
    parts = []
    for kind, frame in frames.items():
        code, label, education = shapes[kind]
        parts.append(
            frame.select(
                F.lit(kind).alias("lookup"),
                F.col(code).alias("code"),
                F.col(label).alias("label"),
                (F.col(education) if education else F.lit(None).cast("string")).alias("education"),
            )
        )
    if not parts:
        raise ValueError("no lookups given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
