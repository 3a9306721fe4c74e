import os

from airq.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("monthly_exceedance", "clean_stations", "preprocess_v2_run", "page_coverage", "stream_latest_reading"):
        assert name in jobs


def test_cli_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "dates")
    assert main(["date_range", sf001, out, "--format", "csv"]) == 0
    assert any(f.endswith(".csv") for f in os.listdir(out))
