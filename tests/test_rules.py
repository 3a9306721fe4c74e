"""Edge cases of the rules, on small hand-built rows with hand-computed answers.

Every station, name and reading below is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schemas
from airq.config import V1, V2
from airq.functions import (above_limit_flag, found_is_lower_bound, normalize_parameter, parse_found_count,
                            season_label, utc_date_prefix, within_physical_limits)
from airq.functions.scalars import UNICODE_SPACE
from airq.session import cut_lineage
from airq.operators import cleaning, features, summaries
from airq.operators.quantiles import distribution_summary
from airq.sources.tables import conform_measurements

D = dt.date(2023, 5, 1)


def readings(spark, rows):
    """Rows of (location_id, parameter, value[, date]) with fixed station text."""
    full = [(r[3] if len(r) > 3 else D, r[0], "S", "C", "PL", "Poland", 50.0, 20.0, r[1], r[2], "µg/m³") for r in rows]
    return spark.createDataFrame(full, schemas.READINGS)


def kept_values(df):
    return sorted(r["value"] for r in df.collect())


@pytest.mark.parametrize("values, kept", [
    ([10, 11, 12, 13, 14, 100], [10, 11, 12, 13, 14]),
    ([10, 11, 12, 13, 19], [10, 11, 12, 13, 19]),
    ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
    ([7], [7]),
])
@pytest.mark.parametrize("method", ["hash", "ranked"])
def test_iqr_fences(spark, values, kept, method):
    df = readings(spark, [(1, "pm25", float(v)) for v in values])
    assert kept_values(cleaning.filter_iqr_outliers(df, method=method)) == [float(v) for v in kept]


def test_fence_values(spark):
    df = readings(spark, [(1, "pm25", float(v)) for v in (10, 11, 12, 13, 14, 100)])
    f = cleaning.series_fences(df).first()
    assert (f["lower"], f["upper"]) == (3.75, 21.25)


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)], "k int, v double")
    row = distribution_summary(df, ["k"], "v", {"median": 0.5, "cap": 0.995}).first()
    assert row["median"] == 2.5
    assert row["cap"] == pytest.approx(9.895)
    assert row["n"] == 4


def test_impute_then_cap(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in (1, 2, 3, 10, None)], "x double")
    filled = features.impute_median(df, ["x"])
    assert sorted(r["x"] for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    capped = features.cap_upper_quantile(filled, ["x"])
    assert max(r["x"] for r in capped.collect()) == pytest.approx(9.86)
    assert capped.count() == 5


def test_all_null_feature_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["x"] for r in features.cap_upper_quantile(features.impute_median(df, ["x"]), ["x"]).collect()] == [None, None]


def test_monthly_example(spark):
    df = readings(spark, [(1, "pm25", float(v)) for v in (10, 15, 20, 35)])
    clean = cleaning.clean_measurements(df, df.select("location_id").distinct(), V2)
    row = summaries.monthly_exceedance(clean).first()
    assert (row["mean"], row["median"], row["p25"], row["p75"], row["max"], row["count"], row["pct_above_who"]) == (
        20.0, 17.5, 13.75, 23.75, 35.0, 4, 50.0)


def test_who_flag_and_physical_limits(spark):
    df = spark.createDataFrame([("pm25", 15.0), ("pm25", 15.0001), ("so2", 9999.0), ("o3", 500.0), ("o3", 500.1),
                                ("pm10", 500.1), ("pm25", None)], "p string, v double")
    out = df.select(above_limit_flag("v", "p").alias("f"), within_physical_limits("v", "p").alias("ok")).collect()
    assert [r["f"] for r in out] == [0, 1, 0, 1, 1, 1, 0]
    assert [r["ok"] for r in out][3:6] == [True, False, True]


def test_sign_and_missing(spark):
    df = spark.createDataFrame([(0.0,), (-0.1,), (None,), (float("nan"),)], "value double")
    rows = readings(spark, [(1, "pm25", r["value"]) for r in df.collect()])
    conformed = conform_measurements(rows.withColumn("loaded_at", F.current_timestamp()), keep_loaded_at=False)
    assert kept_values(cleaning.apply_row_rules(conformed, V2)) == [0.0]


def test_bounding_box_and_station_order(spark):
    rows = [
        (1, "a", None, "PL", "Poland", 34.0, -25.0, 1), (2, "b", None, "PL", "Poland", 72.0, 45.0, 2),
        (3, "c", None, "PL", "Poland", 33.99, 0.0, 3),
        (4, "first outside", None, "PL", "Poland", 10.0, 10.0, 4), (4, "second inside", None, "PL", "Poland", 50.0, 10.0, 5),
        (5, "null first", None, "PL", "Poland", None, 10.0, 6), (5, "then inside", None, "PL", "Poland", 50.0, 10.0, 7),
    ]
    out = cleaning.clean_stations(spark.createDataFrame(rows, schemas.STATIONS))
    assert sorted((r["location_id"], r["station_name"]) for r in out.collect()) == [(1, "a"), (2, "b"), (5, "then inside")]


def test_parameter_rules_v1_v2(spark):
    df = readings(spark, [(1, " PM25 ", 10.0), (1, "pm25 ", 11.0), (1, "NO2", 12.0), (1, "pm25", 13.0)])
    v2 = cleaning.apply_row_rules(df, V2)
    v1 = cleaning.apply_row_rules(df, V1)
    assert sorted((r["parameter"], r["value"]) for r in v2.collect()) == [
        ("no2", 12.0), ("pm25", 10.0), ("pm25", 11.0), ("pm25", 13.0)]
    assert [(r["parameter"], r["value"]) for r in v1.collect()] == [("pm25", 13.0)]


def test_strip_matches_python(spark):
    # Made-up names padded with every kind of white space Python strips.
    names = [f"{UNICODE_SPACE} pm10 {UNICODE_SPACE}", "　O3 ", "no₂", "pm 10"]
    out = spark.createDataFrame([(n,) for n in names], "p string").select(normalize_parameter("p").alias("n"))
    assert [r["n"] for r in out.collect()] == [n.lower().strip() for n in names]


def test_date_window(spark):
    dates = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    df = readings(spark, [(1, "pm25", 10.0, d) for d in dates])
    assert sorted(r["date"] for r in cleaning.apply_row_rules(df, V2).collect()) == dates[1:3]
    assert len(cleaning.apply_row_rules(df, V1).collect()) == 4


def test_utc_day_season_and_bad_dates(spark):
    for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        df = spark.createDataFrame([("2021-12-31T23:00:00Z",), ("junk",), ("2022-02-30",), ("",), (None,)], "u string")
        out = df.select(utc_date_prefix("u").alias("d")).collect()
        assert [r["d"] for r in out] == [dt.date(2021, 12, 31), None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    s = spark.createDataFrame([(12,), (1,), (3,), (6,), (9,)], "m int").select(season_label("m").alias("s"))
    assert [r["s"] for r in s.collect()] == ["Zima", "Zima", "Wiosna", "Lato", "Jesień"]


def test_found_count(spark):
    docs = ['{"meta":{"found":250}}', '{"meta":{"found":">100"}}', '{"meta":{"found":"10000+"}}', '{"meta":{}}',
            '{"meta":{"found":"many"}}', '{"meta":{"found":null}}']
    df = spark.createDataFrame([(d,) for d in docs], "b string").select(
        F.try_variant_get(F.try_parse_json("b"), "$.meta.found", "variant").alias("f"))
    days = df.select(parse_found_count("f", F.lit("days")).alias("n"), found_is_lower_bound("f").alias("lb")).collect()
    assert [r["n"] for r in days] == [250, 100, 10000, 0, 9999999, 9999999]
    assert [r["lb"] for r in days] == [False, True, True, False, False, False]
    locations = df.select(parse_found_count("f", F.lit("locations")).alias("n")).collect()
    assert [r["n"] for r in locations] == [250, 100, 9999, 0, 9999, 9999]


def test_raw_profiles_threshold_and_null_city(spark):
    rows = []
    for loc, city in ((1, None), (2, "")):
        for p in ("no2", "o3", "pm10", "pm25"):
            rows.append((D, loc, "S", city, "PL", "Poland", 50.0, 20.0, p, 10.0, "µg/m³"))
    rows.append((D, 3, "S", "X", "PL", "Poland", 50.0, 20.0, "no2", 10.0, "µg/m³"))
    out = features.raw_station_profiles(spark.createDataFrame(rows, schemas.READINGS))
    assert [r["location_id"] for r in out.collect()] == [2]
    three = [r for r in rows if r[8] != "pm10"] + [(D, 3, "S", "X", "PL", "Poland", 50.0, 20.0, "o3", 1.0, "µg/m³")]
    out = features.raw_station_profiles(spark.createDataFrame(three, schemas.READINGS))
    assert sorted(r["location_id"] for r in out.collect()) == [2, 3]


def test_nanosecond_parquet(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from airq.session import RECOMMENDED_CONF
    from airq.sources.tables import read_measurements

    at = pa.array([1672531200000000000], type=pa.timestamp("ns"))
    columns = {f.name: pa.array([None], pa.string()) for f in schemas.MEASUREMENTS.fields}
    pq.write_table(pa.table({**columns, "date": at, "loaded_at": at}), str(tmp_path / "measurements_daily.parquet"))
    session = spark.newSession()
    for key, value in RECOMMENDED_CONF.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    row = read_measurements(session, str(tmp_path)).select("date", F.col("loaded_at").cast("long").alias("at")).first()
    assert (row["date"], row["at"]) == (dt.date(2023, 1, 1), 1672531200)


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("with_sums", [False, True])
def test_split_quantiles_of_many_distinct_values(spark, reuse, with_sums):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        sums = {"rows": F.count(F.lit(1))} if with_sums else None
        df = spark.range(400_000).select((F.col("id") % 3).alias("g"), (F.pow(F.rand(4), 3) * 1000 - 20).alias("v"))
        df = cut_lineage(df)
        want = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("v", F.lit(0.5)).alias("q")).collect()}
        got = {r["g"]: r["median"] for r in distribution_summary(df, ["g"], "v", {"median": 0.5}, sums, split=True).collect()}
        assert got == pytest.approx(want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_audits_of_empty_tables(spark):
    from airq.operators import audits

    stations, measurements = spark.createDataFrame([], schemas.STATIONS), spark.createDataFrame([], schemas.MEASUREMENTS)
    found = audits.cleaning_audit(stations, measurements, cleaning.clean_stations(stations)).collect()
    assert len(found) == 12 and all((r["rows"], r["removed"], r["pct_of_input"]) == (0, 0, None) for r in found)
    table = spark.createDataFrame([(1, None, 2.0)], "location_id long, no2 double, o3 double")
    found = features.feature_audit(table, table.limit(0), ["no2", "o3"], "simple").collect()
    assert sorted((r["feature"], r["rows_in"], r["rows_out"], r["filled"], r["capped"]) for r in found) == [("no2", 1, 0, 0, 0), ("o3", 1, 0, 0, 0)]


def test_latest_run_is_the_newest_finished_one(spark, tmp_path):
    from airq.session import finish_run, latest_run, new_run_dir

    first, second, broken = (new_run_dir(spark, "job", str(tmp_path)) for _ in range(3))
    finish_run(first, spark)
    finish_run(second, spark)
    assert latest_run(spark, "job", str(tmp_path)) == second != broken


def test_stddev_of_one_reading_is_null(spark):
    df = readings(spark, [(1, "pm25", 7.0)])
    clean = cleaning.clean_measurements(df, df.select("location_id").distinct(), V2)
    row = features.extended_features(clean).first()
    assert row["mean_pm25"] == 7.0 and row["std_pm25"] is None


def test_struct_types_declared():
    assert isinstance(schemas.READINGS["date"].dataType, T.DateType)


def test_pivot_and_feature_selection(spark):
    means = spark.createDataFrame([(1, "no2", 3.0), (1, "pm25", 5.0), (2, "o3", 7.0)], "location_id long, parameter string, mean double")
    wide = features.pivot_parameters(means).orderBy("location_id").collect()
    assert [tuple(r) for r in wide] == [(1, 3.0, None, None, 5.0), (2, None, 7.0, None, None)]
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "location_id long, mean_no2 double, std_no2 double, other double")
    assert features.select_feature_columns(df, prefixes=("mean_", "std_")) == ["mean_no2", "std_no2"]


def test_parse_date_lenient_and_strict(spark):
    from airq.functions import parse_date

    df = spark.createDataFrame([("2022-02-30",), ("2022-02-28",)], "t string")
    assert [r["d"] for r in df.select(parse_date("t").alias("d")).collect()] == [None, dt.date(2022, 2, 28)]
    with pytest.raises(Exception):
        df.select(parse_date("t", strict=True)).collect()


def test_split_ranks_equal_group_ranks(spark):
    # Made-up skewed groups: one group holds most rows, with repeats and a NULL.
    rows = [("big", float(v % 97)) for v in range(3000)] + [("small", 1.0), ("small", 2.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75, "top": 0.995}
    a = {r["g"]: r for r in distribution_summary(df, ["g"], "v", probs).collect()}
    b = {r["g"]: r for r in distribution_summary(df.repartition(5), ["g"], "v", probs, split=True).collect()}
    assert set(a) == set(b) == {"big", "small"}
    for g in a:
        for c in ("n", "min", "max", *probs):
            assert a[g][c] == pytest.approx(b[g][c])
    assert a["small"]["n"] == 2 and a["small"]["median"] == 1.5
