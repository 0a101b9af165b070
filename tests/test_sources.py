"""Posting files with differing columns, recursive scans by file name, and
lookup CSVs, all on small files the tests write."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsight.sources.files import (
    load_lookup_files,
    read_postings,
    read_summary_cells,
    scan_posting_folder,
    scan_posting_tree,
    stack_lookups,
    union_posting_files,
)


def _write(path: str, columns: dict) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


@pytest.fixture()
def monthly_files(scratch):
    jan = _write(
        os.path.join(scratch, "in", "2023-01.parquet"),
        {
            "job_id": pa.array([1, 2, 2], pa.int64()),
            "state": ["CA", None, None],
            "remote_flag": ["yes", None, None],
            "source_file": ["2023-01.parquet"] * 3,
        },
    )
    # February lacks remote_flag and source_file, and stores expired as text.
    feb = _write(
        os.path.join(scratch, "in", "nested", "2023-02.parquet"),
        {"job_id": pa.array([3], pa.int64()), "state": ["TX"], "expired": ["1"]},
    )
    other = _write(
        os.path.join(scratch, "in", "nested", "notes-2023-02.parquet"),
        {"job_id": pa.array([9], pa.int64()), "state": ["NY"]},
    )
    return jan, feb, other


def test_union_matches_columns_by_name_and_keeps_repeats(spark, monthly_files):
    jan, feb, _ = monthly_files
    out = union_posting_files(spark, [jan, feb])
    rows = sorted(
        (r["job_id"], r["state"], r["remote_flag"], r["expired"], r["source_file"])
        for r in out.collect()
    )
    assert rows == [
        (1, "CA", "yes", None, "2023-01.parquet"),
        (2, None, None, None, "2023-01.parquet"),
        (2, None, None, None, "2023-01.parquet"),
        (3, "TX", None, 1, "2023-02.parquet"),
    ]
    assert out.schema["expired"].dataType.simpleString() == "bigint"


def test_union_of_no_files_keeps_the_columns(spark):
    out = union_posting_files(spark, [])
    assert out.count() == 0
    assert "source_file" in out.columns and "job_id" in out.columns


def test_tree_scan_selects_files_by_literal_name(spark, scratch, monthly_files):
    root = os.path.join(scratch, "in")
    got = sorted((r["job_id"], r["expired"]) for r in scan_posting_tree(spark, root, "2023-02").collect())
    assert got == [(3, 1), (9, None)]
    assert scan_posting_tree(spark, root, "2024").count() == 0
    everything = scan_posting_tree(spark, root, None, columns=["job_id", "source_file"])
    names = sorted({r["source_file"] for r in everything.collect()})
    assert names == ["2023-01.parquet", "2023-02.parquet", "notes-2023-02.parquet"]


def test_lookup_csvs_trim_headers_and_clean_codes(spark, scratch):
    stem = os.path.join(scratch, "stem.csv")
    with open(stem, "w") as f:
        f.write(" SOC Code ,STEM Group,Education\n 15-1234*,S&E,\n25-1011,Non-STEM,Postsecondary\n")
    zones = os.path.join(scratch, "zones.csv")
    with open(zones, "w") as f:
        f.write("Code,Job Zone\n15-1234.00,4\n")
    out = load_lookup_files(spark, {"stem": stem, "job_zone": zones})
    assert sorted(tuple(r) for r in out["stem"].collect()) == [
        ("15-1234", "S&E", None),
        ("25-1011", "Non-STEM", "Postsecondary"),
    ]
    assert [tuple(r) for r in out["job_zone"].collect()] == [("15-1234.00", "4")]
    with pytest.raises(Exception):
        load_lookup_files(spark, {"stem": os.path.join(scratch, "missing.csv")})["stem"].collect()


def test_tree_scan_matches_months_written_as_spark_folders(spark, scratch):
    # Spark writes a month as a folder of part files; the folder names the month.
    rows = [(1, "2023-01.parquet"), (2, "2023-01.parquet"), (3, "2024-01.parquet")]
    frame = spark.createDataFrame(rows, "job_id bigint, source_file string")
    root = os.path.join(scratch, "tree")
    frame.withColumn("file", frame.source_file).write.partitionBy("file").parquet(root)
    got = sorted(r["job_id"] for r in scan_posting_tree(spark, root, "2023-", ["job_id"]).collect())
    assert got == [1, 2]
    # The root's own name never counts.
    assert scan_posting_tree(spark, root, "tree", ["job_id"]).count() == 0


def test_read_postings_reads_chosen_columns_with_declared_types(spark, monthly_files):
    jan, _, _ = monthly_files
    out = read_postings(spark, jan, ["job_id", "state", "title"])
    assert out.columns == ["job_id", "state", "title"]
    assert sorted((r[0], r[1], r[2]) for r in out.collect()) == [
        (1, "CA", None),
        (2, None, None),
        (2, None, None),
    ]
    with pytest.raises(ValueError):
        read_postings(spark, jan, ["no_such_column"])


def test_stacked_lookups_tag_each_row(spark, scratch):
    stem = os.path.join(scratch, "stem.csv")
    with open(stem, "w") as f:
        f.write("SOC Code,STEM Group,Education\n15-1234,S&E,Postsecondary\n")
    fips = os.path.join(scratch, "fips.csv")
    with open(fips, "w") as f:
        f.write("state_abbr,fips_code\nAL,01\n")
    out = stack_lookups(load_lookup_files(spark, {"stem": stem, "state_fips": fips}))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("state_fips", "AL", "01", None),
        ("stem", "15-1234", "S&E", "Postsecondary"),
    ]


def test_union_splits_a_folder_whose_files_disagree_on_types(spark, scratch):
    same = os.path.join(scratch, "mixed")
    a = _write(os.path.join(same, "2023-03.parquet"), {"job_id": pa.array([1], pa.int64()), "expired": pa.array([1], pa.int64())})
    b = _write(os.path.join(same, "2023-04.parquet"), {"job_id": pa.array([2], pa.int64()), "expired": ["0"]})
    c = _write(os.path.join(scratch, "other", "2023-05.parquet"), {"job_id": pa.array([3], pa.int64()), "expired": ["1"]})
    out = union_posting_files(spark, [a, b, c], ["job_id", "expired", "source_file"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 1, "2023-03.parquet"),
        (2, 0, "2023-04.parquet"),
        (3, 1, "2023-05.parquet"),
    ]


def test_folder_scan_matches_entry_names_by_regex(spark, scratch, monthly_files):
    # Files directly in the folder, plus a month written by Spark as a folder.
    root = os.path.join(scratch, "in")
    frame = spark.createDataFrame([(7, "2023-03.parquet")], "job_id bigint, source_file string")
    frame.write.parquet(os.path.join(root, "2023-03.parquet"))
    got = sorted(r["job_id"] for r in scan_posting_folder(spark, root, r"^2023-0[13]\.", ["job_id"]).collect())
    assert got == [1, 2, 2, 7]
    # 'nested' is an entry whose name does not match; the files inside it are not read.
    assert scan_posting_folder(spark, root, r"2023-02", ["job_id"]).count() == 0
    assert scan_posting_folder(spark, root, r"nest", ["job_id"]).count() == 2


def test_summary_csv_files_read_as_long_cells(spark, scratch):
    # Two months of a made-up summary family with different headers, quoted
    # fields, an empty cell, CRLF line ends and a short line.
    root = os.path.join(scratch, "runs")
    os.makedirs(os.path.join(root, "r1", "2024-01"))
    os.makedirs(os.path.join(root, "r1", "2024-02"))
    with open(os.path.join(root, "r1", "2024-01", "by_city_postings_seen.csv"), "w", newline="") as f:
        f.write('state,City,postings_seen\r\nCA,"San Jose, North",12\r\nTX,"Say ""hi""",\r\n')
    with open(os.path.join(root, "r1", "2024-02", "by_city_postings_seen.csv"), "w") as f:
        f.write(" State,place,postings_seen\nNY,Albany,3\nNY\n")
    got = sorted(tuple(r) for r in read_summary_cells(spark, root).collect())
    jan = "r1/2024-01/by_city_postings_seen.csv"
    feb = "r1/2024-02/by_city_postings_seen.csv"
    assert got == sorted([
        (jan, 1, "state", "CA"), (jan, 1, "City", "San Jose, North"), (jan, 1, "postings_seen", "12"),
        (jan, 2, "state", "TX"), (jan, 2, "City", 'Say "hi"'), (jan, 2, "postings_seen", ""),
        (feb, 1, " State", "NY"), (feb, 1, "place", "Albany"), (feb, 1, "postings_seen", "3"),
        (feb, 2, " State", "NY"), (feb, 2, "place", None), (feb, 2, "postings_seen", None),
    ], key=str)


def test_summary_cells_with_line_breaks_and_extra_fields(spark, scratch):
    # Made-up cells that a plain split on lines or commas would break.
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as f:
        f.write('name,note\r\n"5"" pipe, x","two\r\nlines"\r\n\r\n,,extra\n')
    open(os.path.join(scratch, "empty.csv"), "w").close()
    got = [tuple(r)[1:] for r in read_summary_cells(spark, scratch).orderBy("line_no").collect()]
    assert got == [
        (1, "name", '5" pipe, x'), (1, "note", "two\r\nlines"),
        (2, "name", ""), (2, "note", ""), (2, None, "extra"),
    ]


def test_monthly_output_reads_back_as_cells_of_its_tables(spark, sf_small, scratch):
    from jobsight.operators import panels
    from jobsight.plans import monthly

    out = os.path.join(scratch, "monthly")
    monthly.run_monthly_job(spark, sf_small, out)
    cells = panels.dated_cells(read_summary_cells(spark, out).filter(~F.col("source_path").startswith("_")))
    seen = cells.filter(F.col("source") == "by_state_postings_seen")
    rows = seen.groupBy("source_path", "line_no", "period").pivot("column_name", ["state", "postings_seen"]).agg(F.first("cell"))
    got = rows.select("period", "state", F.col("postings_seen").cast("bigint").alias("postings_seen"))
    from jobsight.plans import postings

    want = postings.geo_postings(spark, sf_small).filter("geo_level = 'state'").select("period", "state", "postings_seen")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_roots_given_as_uris_or_with_a_trailing_slash(spark, scratch):
    base = os.path.join(scratch, "work")
    os.makedirs(os.path.join(base, "sums", "2024-03"))
    with open(os.path.join(base, "sums", "2024-03", "by_state_postings_seen.csv"), "w") as f:
        f.write("state,postings_seen\nCA,4\n")
    _write(os.path.join(base, "tree", "m", "2023-05.parquet"), {"job_id": pa.array([5], pa.int64())})
    want = [
        ("2024-03/by_state_postings_seen.csv", 1, "postings_seen", "4"),
        ("2024-03/by_state_postings_seen.csv", 1, "state", "CA"),
    ]
    for root in ("file://" + os.path.join(base, "sums"), os.path.join(base, "sums") + "/"):
        assert sorted(tuple(r) for r in read_summary_cells(spark, root).collect()) == want
    for root in ("file://" + os.path.join(base, "tree"), os.path.join(base, "tree") + "/"):
        assert scan_posting_tree(spark, root, "m/2023", ["job_id"]).count() == 1
        # The root's own name never counts.
        assert scan_posting_tree(spark, root, "tree", ["job_id"]).count() == 0


def test_months_written_by_spark_without_source_file_take_the_folder_name(spark, scratch):
    root = os.path.join(scratch, "by_month")
    frame = spark.createDataFrame([(1, "2023-07.parquet"), (2, "2023-08.parquet")], "job_id bigint, month string")
    frame.write.partitionBy("month").parquet(root)
    got = sorted(
        (r["job_id"], r["source_file"])
        for r in scan_posting_tree(spark, root, None, ["job_id", "source_file"]).collect()
    )
    assert got == [(1, "2023-07.parquet"), (2, "2023-08.parquet")]


REQUIRED = {c: ["x"] for c in ("state", "date_compiled", "title", "ghostjob", "jobclass")}


def test_files_without_required_columns_are_set_aside(spark, scratch):
    from jobsight.sources.intake import require_columns, take_in

    good = _write(f"{scratch}/in/2024-01.parquet", {"job_id": pa.array([1], pa.int64()), **REQUIRED})
    text_ids = _write(f"{scratch}/in/2024-02.parquet", {"job_id": ["7"], **REQUIRED})
    bad = _write(f"{scratch}/in/2024-03.parquet", {"job_id": pa.array([3], pa.int64()), "state": ["x"]})
    with open(f"{scratch}/in/broken.parquet", "w") as f:
        f.write("not a Parquet file")
    got = {r.source_file: r for r in take_in(spark, f"{scratch}/in", f"{scratch}/stored").collect()}
    assert {n: (r.accepted, r.rows_stored, r.postings_stored) for n, r in got.items()} == {
        "2024-01.parquet": (True, 1, 1),
        "2024-02.parquet": (True, 1, 1),
        "2024-03.parquet": (False, 0, 0),
        "broken.parquet": (False, 0, 0),
    }
    assert got["broken.parquet"].missing_columns is None and "jobclass,parameters" in got["2024-03.parquet"].missing_columns
    stored = spark.read.parquet(f"{scratch}/stored")
    assert sorted(r.job_id for r in stored.collect()) == [1, 7]
    require_columns(spark, [good, text_ids])
    with pytest.raises(ValueError, match="2024-03.parquet has no column date_compiled, title"):
        require_columns(spark, [good, bad])
