"""Approximate statistics within their stated error, and the feature audit against the profile jobs."""

import bisect

from airq.plans import cleaning, profiles, statistics


def _rank_ok(sorted_values, got, q, tolerance):
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, got), bisect.bisect_right(sorted_values, got) - 1
    target = q * n
    return lo <= hi and min(abs(r - target) for r in (lo, hi, min(max(int(target), lo), hi))) <= tolerance * n + 1


def test_approx_monthly_quantiles(spark, sf01):
    clean = cleaning.clean_measurements(spark, sf01)
    values = {}
    for r in clean.select("country_code", "year", "month", "parameter", "value").collect():
        values.setdefault((r[0], r[1], r[2], r[3]), []).append(r[4])
    for v in values.values():
        v.sort()
    for r in statistics.approx_monthly_quantiles(spark, sf01).collect():
        v = values[(r["country_code"], r["year"], r["month"], r["parameter"])]
        assert r["count"] == len(v)
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert _rank_ok(v, r[name], q, 0.01), (name, r)


def test_approx_medians_and_distinct(spark, sf01):
    clean = cleaning.clean_measurements(spark, sf01)
    values = {}
    for r in clean.select("parameter", "value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in statistics.approx_parameter_medians(spark, sf01).collect():
        v = sorted(values[r["parameter"]])
        assert r["rows"] == len(v)
        assert _rank_ok(v, r["median"], 0.5, 0.001)
    got = statistics.approx_distinct_stations(spark, sf01).collect()
    truth = {}
    for r in clean.select("country_code", "year", "month", "parameter", "location_id").collect():
        truth.setdefault((r[0], r[1], r[2], r[3]), []).append(r[4])
    for r in got:
        ids = truth[(r["country_code"], r["year"], r["month"], r["parameter"])]
        assert r["rows"] == len(ids)
        assert abs(r["stations"] - len(set(ids))) <= 0.05 * len(set(ids))


def test_feature_audit_matches_profiles(spark, sf01):
    audit = {(r["table"], r["feature"]): r for r in profiles.feature_audit(spark, sf01).collect()}
    simple = profiles.clean_profiles(spark, sf01).collect()
    extended = profiles.extended_profiles(spark, sf01).collect()
    for table, out in (("simple", simple), ("extended", extended)):
        feats = [f for (t, f) in audit if t == table]
        assert feats
        for f in feats:
            a = audit[(table, f)]
            assert a["rows_out"] == len(out)
            if a["cap"] is not None:
                assert max(r[f] for r in out if r[f] is not None) <= a["cap"] + 1e-12
                assert sum(1 for r in out if r[f] is not None and abs(r[f] - a["cap"]) < 1e-12) >= min(a["capped"], 1)
