"""Properties that hold for any input, and plan shapes the jobs must keep."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airq.config import V2
from airq.operators import cleaning, summaries
from airq.operators.quantiles import distribution_summary
from airq.plans import audits, cleaning as cleaning_jobs, download, profiles, statistics
from airq.sources.tables import read_measurements, read_stations


def test_results_do_not_depend_on_partitioning(spark, odd):
    stations = cleaning.clean_stations(read_stations(spark, odd))
    measurements = read_measurements(spark, odd)
    one = summaries.monthly_exceedance(cleaning.clean_measurements(measurements.coalesce(1), stations, V2))
    many = summaries.monthly_exceedance(cleaning.clean_measurements(measurements.repartition(7, "unit"), stations, V2))
    key = ["country_code", "year", "month", "parameter"]
    a = {tuple(r[k] for k in key): r for r in one.collect()}
    b = {tuple(r[k] for k in key): r for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("median", "p25", "p75", "max", "count", "pct_above_who"):
            assert a[k][c] == b[k][c]
        assert abs(a[k]["mean"] - b[k]["mean"]) < 1e-9


def test_kept_plus_rejected_is_input(spark, odd):
    kept = cleaning_jobs.clean_measurements(spark, odd).count()
    rejected = cleaning_jobs.rejected_measurements(spark, odd).count()
    assert kept + rejected == read_measurements(spark, odd).count()
    audit = {(r["entity"], r["stage"]): r for r in audits.cleaning_audit(spark, odd).collect()}
    assert audit[("readings", "valid_station")]["rows"] == kept


def test_shares_are_percentages(spark, sf01):
    out = statistics.monthly_exceedance(spark, sf01)
    assert out.where((F.col("pct_above_who") < 0) | (F.col("pct_above_who") > 100)).count() == 0
    assert out.where(F.col("p25") > F.col("median")).count() == 0
    assert out.where(F.col("median") > F.col("p75")).count() == 0


def test_plans_stay_in_the_jvm(spark, sf001):
    jobs = [statistics.monthly_exceedance, statistics.pollution_episodes, profiles.clean_profiles,
            audits.duplicate_readings_audit, download.page_coverage, download.ingest_stations,
            cleaning_jobs.rejected_measurements]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan), job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_fences_join_back_without_a_window(spark, sf001):
    plan = cleaning_jobs.filter_iqr_outliers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert re.search(r"percentile", plan)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-50, 50), min_size=1, max_size=40), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, groups):
    # Made-up groups of small integers, with repeats, as doubles.
    rows = [(g, float(v)) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75, "top": 0.995}
    for split in (False, True):
        got = {r["g"]: r for r in distribution_summary(df, ["g"], "v", probs, split=split).collect()}
        for g, values in enumerate(groups):
            for name, q in probs.items():
                assert abs(got[g][name] - float(np.percentile(values, q * 100))) < 1e-9
            assert got[g]["n"] == len(values)
