"""The wide time-series report on a few hand-made summary files."""

from __future__ import annotations

from datetime import date

from jobsight.operators import panels
from jobsight.sources.tables import SCHEMAS

JANUARY, FEBRUARY = date(2024, 1, 1), date(2024, 2, 1)


def _cells(spark, files: dict[str, list[dict]]):
    rows = [(path, n + 1, c, v) for path, lines in files.items() for n, line in enumerate(lines) for c, v in line.items()]
    return spark.createDataFrame(rows, SCHEMAS["summary_cells"])


FILES = {
    "r/2024-01/by_zip_seen.csv": [{"zip": "501", "State": " NY ", "n": "3"}, {"zip": "00501", "State": "NJ", "n": "4"}, {"zip": "", "State": "NJ", "n": "9"}],
    "r/2024-02/by_zip_seen.csv": [{"Zip Code": "73301", "extra": "1.5"}],
    "r/misc/by_zip_seen.csv": [{"zip": "99999", "n": "1"}],
    "r/2024-01/credentials_education_counts.csv": [
        {"requirements_min_education": "Bachelor’s", "postings": "1"},
        {"requirements_min_education": "None", "postings": "2"},
        {"requirements_min_education": "Unspecified", "postings": "7"},
    ],
}


def test_places_without_a_measure_have_an_empty_mean(spark):
    stacked = panels.stack_families(_cells(spark, FILES))
    got = panels.monthly_panel(stacked, panels.select_measures(stacked)).collect()
    found = {(r.period, r.zip, r.state, r.measure): (r.mean_value, r.row_count) for r in got}
    assert found[FEBRUARY, "73301", None, "n"] == (None, 1)
    assert found[FEBRUARY, "73301", None, "extra"] == (1.5, 1)
    assert found[JANUARY, None, "NJ", "n"] == (9, 1) and len(found) == len(got) == 8
