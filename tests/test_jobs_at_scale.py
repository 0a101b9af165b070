"""Jobs checked on the medium scale folder against brute force or SQL.

Some results are empty on the smallest folder (hard-to-fill groups need ten
postings; the default year has no hard-to-fill files there), so these run
where the data reaches them.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from jobsight.plans import modeling, postings, reference_sql as sql, yearly
from oracle_compare import compare, duck


@pytest.fixture(scope="module")
def medium_con(sf_medium):
    return duck(sf_medium)


def test_approximate_pay_medians_stay_within_one_percent_of_the_middle_rank(spark, sf_medium):
    priced = postings._priced_stem(postings.as_folder(spark, sf_medium))
    values = defaultdict(lambda: ([], []))
    for r in priced.select("period", "onet_norm", "pay_min_hr", "pay_max_hr").collect():
        if r["pay_min_hr"] is None and r["pay_max_hr"] is None:
            continue
        key = (r["period"], r["onet_norm"])
        if r["pay_min_hr"] is not None:
            values[key][0].append(r["pay_min_hr"])
        if r["pay_max_hr"] is not None:
            values[key][1].append(r["pay_max_hr"])
    out = postings.approx_pay_by_occupation(spark, sf_medium).collect()
    exact = {
        (r["period"], r["onet_norm"]): r["n_with_pay"]
        for r in postings.pay_by_occupation(spark, sf_medium).collect()
    }
    assert len(out) == len(exact) == len(values)
    for r in out:
        key = (r["period"], r["onet_norm"])
        assert r["n_with_pay"] == exact[key]
        for got, vals in ((r["approx_median_min_hr"], values[key][0]), (r["approx_median_max_hr"], values[key][1])):
            if not vals:
                assert got is None
                continue
            vals = sorted(vals)
            n = len(vals)
            assert got in vals
            # Ranks (1-based) the returned value holds, against the middle rank.
            low = sum(v < got for v in vals) + 1
            high = sum(v <= got for v in vals)
            middle = math.ceil(n / 2)
            gap = 0 if low <= middle <= high else min(abs(low - middle), abs(high - middle))
            assert gap <= 0.01 * n, (key, got, vals)


@pytest.mark.parametrize(
    "name, job",
    [
        ("YEARLY_HARD_TO_FILL_SQL", yearly.yearly_hard_to_fill),
        ("LABEL_TOP_OCCUPATION_SQL", yearly.label_top_occupation),
        ("COMPLETE_GEOGRAPHIES_SQL", yearly.complete_geographies),
    ],
)
def test_yearly_jobs_on_a_year_with_data(spark, sf_medium, medium_con, name, job):
    query = getattr(sql, name).replace("year(period) = 2023", "year(period) = 2024")
    got = job(spark, sf_medium, year=2024)
    assert got.count() > 0
    assert compare(got, medium_con, query) is None


def test_regression_job_combines_fit_and_metrics(spark, sf_medium):
    row = modeling.regression_train_eval(spark, sf_medium).first()
    fit = modeling.fit_regression(spark, sf_medium).first()
    metrics = modeling.regression_metrics(spark, sf_medium).first()
    assert row["n"] == fit["n"]
    for a, b in ((row["slope"], fit["slope"]), (row["r2"], fit["r2"]), (row["mse"], metrics["mse"])):
        assert math.isclose(a, b, rel_tol=1e-9)


def test_yearly_report_maps_each_state_top_occupation(spark, sf_medium):
    labelled = yearly.label_top_occupation(spark, sf_medium, year=2024)
    tops = {
        (r["state"], r["top_onet_norm"], r["total_htf"])
        for r in labelled.filter("onet_norm = top_onet_norm").collect()
    }
    got = yearly.yearly_htf_report(spark, sf_medium, year=2024).collect()
    assert got, "a year with hard-to-fill files gives map rows"
    fips = {r["state_abbr"]: r["fips_code"] for r in spark.read.parquet(f"{sf_medium}/state_fips.parquet").collect()}
    by_fips = {}
    for state, onet, total in tops:
        by_fips.setdefault(fips.get(state), set()).add((onet, total))
    for r in got:
        assert r["area_level"] == "state"
        assert (r["onet_norm"], r["hard_to_fill_count"]) in by_fips[r["statefp"]]
