"""Full runs: outputs, metrics, BI exports and CSV round trips."""

import glob
import os

from pyspark.sql import functions as F

from airq.plans import cleaning, outputs, profiles, runs, statistics
from airq.session import keep_table, latest_run
from airq.sources import sinks
from tests.helpers import assert_rows_equal


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_v2_run_outputs_and_metrics(spark, sf01):
    out = runs.preprocess_v2(spark, sf01)
    metrics = {r["metric"]: r["value"] for r in out["metrics"].collect()}
    assert metrics["stations_out"] == cleaning.clean_stations(spark, sf01).count()
    assert metrics["readings_out"] == cleaning.clean_measurements(spark, sf01).count()
    assert metrics["monthly_rows"] == statistics.monthly_exceedance(spark, sf01).count()
    assert metrics["extended_out"] == profiles.extended_profiles(spark, sf01).count()
    assert metrics["readings_in"] - metrics["readings_out"] == metrics["readings_removed"]
    assert_rows_equal(out["measurements_clean"], [tuple(r) for r in cleaning.clean_measurements(spark, sf01).collect()])
    rejected = spark.read.parquet(f"{out['run']}/measurements_rejected")
    assert rejected.count() + metrics["readings_out"] == metrics["readings_in"]
    for name in runs.BI_EXPORTS:
        parts = glob.glob(os.path.join(_local(out["run"]), "csv", name, "part-*.csv"))
        assert parts
        for part in parts:
            with open(part, "rb") as fh:
                assert fh.read(3) == b"\xef\xbb\xbf"
        source = out[name]
        schema = source.schema
        back = sinks.read_csv(spark, f"{out['run']}/csv/{name}", schema)
        assert_rows_equal(back, [tuple(r) for r in source.collect()])
    exports = {r["name"]: r for r in out["bi_exports"].collect()}
    assert exports["measurements_clean"]["rows"] == metrics["readings_out"]
    assert exports["measurements_clean"]["header"].split(",")[-1] == "above_who"
    for report in ("cleaning_audit", "feature_audit", "parameter_counts", "parameter_medians", "top_countries"):
        assert sinks.read_csv(spark, f"{out['run']}/report/{report}").count() > 0


def test_v1_run(spark, sf01):
    out = runs.preprocess_v1(spark, sf01)
    metrics = {r["metric"]: r["value"] for r in out["metrics"].collect()}
    assert metrics["readings_out"] == cleaning.clean_measurements_v1(spark, sf01).count()
    assert metrics["monthly_rows"] == statistics.monthly_stats_v1(spark, sf01).count()
    assert "above_who" not in out["measurements_clean"].columns


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows with the awkward text station names carry.
    rows = [(1, 'a, "b" ', "", "Jesień"), (2, None, None, " x")]
    df = spark.createDataFrame(rows, "id long, name string, city string, season string")
    path = str(tmp_path / "out")
    sinks.write_csv(df, path, bom=True)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        with open(part, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_bi_csv_export(spark, sf01):
    out = runs.bi_csv_export(spark, sf01)
    got = {r["name"]: r["rows"] for r in out.collect()}
    assert got["measurements_daily"] == cleaning.clean_measurements(spark, sf01).count()
    assert got["stations_clean"] == cleaning.clean_stations(spark, sf01).count()
    assert set(got) == {"stations_clean", "station_profiles_extended", "measurements_daily", "monthly_aggregates"}
    assert out.where(F.col("header").startswith(sinks.BOM)).count() == 0


def test_run_audit_equals_standalone_audit(spark, sf01):
    from airq.plans import audits

    out = runs.preprocess_v2(spark, sf01)
    back = sinks.read_csv(spark, f"{out['run']}/report/cleaning_audit")
    report = {(r["entity"], r["stage"]): int(r["rows"]) for r in back.collect()}
    direct = {(r["entity"], r["stage"]): r["rows"] for r in audits.cleaning_audit(spark, sf01).collect()}
    assert report == direct


def test_newest_finished_runs_are_found(spark, sf001, tmp_path):
    folder = str(tmp_path / "elsewhere")
    runs.preprocess_v1(spark, sf001, folder)
    assert latest_run(spark, "preprocess_v1") == folder
    stored = outputs.store_clean_stations(spark, sf001)
    assert_rows_equal(spark.read.parquet(f"{latest_run(spark, 'clean_stations')}/stations_clean"), [tuple(r) for r in stored.collect()])


def test_refresh_writes_only_months_that_change(spark, sf001):
    report = outputs.refresh_clean_readings(spark, sf001).collect()
    table = outputs.clean_readings_table(spark, f"{latest_run(spark, 'refresh_clean_readings')}/measurements_clean")
    clean = cleaning.clean_measurements(spark, sf001)
    assert_rows_equal(table.read().select(clean.columns), [tuple(r) for r in clean.collect()])
    new = {part for part, folder in table.live().items() if folder not in table.live(before=1).values()}
    assert new == {f"month|{r.country_code}|{r.year}|{r.month}" for r in report if r.rewritten and r.rows_after}
    assert 0 < len(new) < len(report) / 2
    assert all(r.rows_after == r.rows_before + r.added - r.removed and r.rewritten == (r.added + r.removed > 0) for r in report)
    again = table.refresh(keep_table(clean), outputs.MONTHS)
    assert again.where("rewritten or added + removed > 0").isEmpty() and table.live() == table.live(before=2)
