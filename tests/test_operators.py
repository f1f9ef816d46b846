"""Aggregation and time-series operators against brute-force pandas and NumPy versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.operators import series as S
from sensorlens.operators.aggregates import box_statistics, hierarchy_rollup, histogram, join_on_keys
from sensorlens.operators.quantiles import quantiles


def _values_frame(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None]:
        n = rnd.randint(1, 60)
        for _ in range(n):
            v = rnd.choice([None, round(rnd.uniform(-5, 50), 2), 3.0, 3.0])
            rows.append((g, v))
    rows.append(("c", None))
    return spark.createDataFrame(rows, "g string, v double").repartition(5), rows


def _midpoint(vals, p):
    s = sorted(vals)
    pos = (len(s) - 1) * p
    return (s[int(np.floor(pos))] + s[int(np.ceil(pos))]) / 2


def test_quantiles_linear_and_midpoint(spark):
    df, rows = _values_frame(spark)
    lin = {r["g"]: r for r in quantiles(df, ["g"], "v", {"p50": 0.5, "p75": 0.75, "p95": 0.95}).collect()}
    mid = {r["g"]: r for r in quantiles(df, ["g"], "v", {"q1": 0.25}, "midpoint").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(lin) == set(groups)
    for g, vals in groups.items():
        for name, p in (("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert lin[g][name] == pytest.approx(np.quantile(vals, p, method="linear"))
        assert mid[g]["q1"] == pytest.approx(_midpoint(vals, 0.25))


def test_box_statistics_brute_force(spark):
    df, rows = _values_frame(spark, seed=11)
    got = {r["g"]: r for r in box_statistics(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        q1, q3 = _midpoint(vals, 0.25), _midpoint(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in vals if lo <= v <= hi]
        r = got[g]
        assert r["count"] == len(vals)
        assert r["whisker_low"] == min(inside) and r["whisker_high"] == max(inside)
        assert r["outliers"] == sorted(v for v in vals if v < lo or v > hi)


def test_histogram_covers_every_bin(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", None)], "g string, v double")
    out = histogram(df, ["g"], "v", 4).orderBy("g", "bin").collect()
    assert len(out) == 8
    a = [(r["bin"], r["count"], r["cumulative"]) for r in out if r["g"] == "a"]
    assert a == [(0, 1, 1), (1, 0, 1), (2, 0, 1), (3, 1, 2)]
    b = [r["count"] for r in out if r["g"] == "b"]
    assert b == [0, 0, 1, 0]


def test_hierarchy_rollup_shares(spark):
    df = spark.createDataFrame([("m1", "s1"), ("m1", "s1"), ("m1", "s2"), (None, "s3")], "m string, s string")
    got = {(r["level"], r["m"], r["s"]): r for r in hierarchy_rollup(df, ["m", "s"], {}).collect()}
    assert got[(0, None, None)]["readings"] == 4
    assert got[(1, "m1", None)]["share_of_parent"] == pytest.approx(0.75)
    assert got[(1, None, None)]["readings"] == 1
    assert got[(2, "m1", "s1")]["share_of_parent"] == pytest.approx(2 / 3)
    assert got[(2, None, "s3")]["share_of_total"] == pytest.approx(0.25)


def _series_frame(spark, with_gap=False):
    days = [dt.date(2019, 1, d) for d in (1, 2, 5, 7)]
    ys = [1.0, 2.0, None if with_gap else 3.0, 4.0]
    return spark.createDataFrame([("x", d, y) for d, y in zip(days, ys)], "k string, day date, y double")


def test_cumulative_null_as_zero(spark):
    out = S.cumulative(_series_frame(spark, True), ["k"], "day", {"c": ("y", "sum")}).orderBy("day")
    assert [r["c"] for r in out.collect()] == [1, 3, 3, 7]


def test_difference_ahead(spark):
    out = S.difference(_series_frame(spark), ["k"], "day", "y", -1, "d").orderBy("day")
    assert [r["d"] for r in out.collect()] == [-1, -1, -1, None]


def test_contribution_null_as_zero(spark):
    df = spark.createDataFrame([("t", 1.0), ("t", 3.0), ("t", None)], "t string, v double")
    assert sorted(r["s"] for r in S.contribution(df, ["t"], "v", "s").collect()) == [0.0, 0.25, 0.75]


def test_resample_fill_and_zero(spark):
    d = _series_frame(spark, True)
    grid = join_on_keys(S.day_grid(d, ["k"], "day"), d, ["k", "day"], "left")
    ff = S.fill_forward(grid, ["k"], "day", "y", "f").orderBy("day").collect()
    assert [r["f"] for r in ff] == [1, 2, 2, 2, 2, 2, 4]
    d2 = _series_frame(spark)
    g2 = join_on_keys(S.day_grid(d2, ["k"], "day"), d2, ["k", "day"], "left").orderBy("day")
    assert [r["y"] or 0 for r in g2.collect()] == [1, 2, 0, 0, 3, 0, 4]


def test_resample_linear(spark):
    df = spark.createDataFrame([("x", dt.date(2019, 1, d), float(d)) for d in (1, 5, 8)], "k string, day date, y double")
    grid = join_on_keys(S.day_grid(df, ["k"], "day"), df, ["k", "day"], "left")
    out = S.interpolate_linear(grid, ["k"], "day", "y", "v").orderBy("day")
    assert [r["v"] for r in out.collect()] == pytest.approx([1, 2, 3, 4, 5, 6, 7, 8])


def test_rolling_against_pandas(spark):
    rnd = random.Random(3)
    rows = [(k, i, rnd.uniform(0, 10)) for k in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(3)
    out = S.rolling(df, ["k"], "t", "v", 5, {"m": "mean", "s": "std", "md": "median"}, min_periods=3)
    got = {(r["k"], r["t"]): r for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"])
    for k, g in pdf.groupby("k"):
        roll = g.sort_values("t")["v"].rolling(5, min_periods=3)
        exp = pd.DataFrame({"t": g["t"], "m": roll.mean(), "s": roll.std(), "md": roll.median()})
        for _, e in exp.iterrows():
            if e["t"] < 2:
                assert (k, int(e["t"])) not in got
                continue
            r = got[(k, int(e["t"]))]
            assert r["m"] == pytest.approx(e["m"]) and r["s"] == pytest.approx(e["s"])
            assert r["md"] == pytest.approx(e["md"])


def test_percentile_rank_against_pandas(spark):
    vals = [3.0, 1.0, 3.0, 2.0, None, 5.0, 3.0]
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate(vals)], "k string, i int, v double")
    got = {r["i"]: r["p"] for r in S.percentile_rank(df, ["k"], "v", "p").collect()}
    exp = pd.Series(vals).rank(method="average", pct=True)
    for i, v in enumerate(vals):
        assert (got[i] is None) if v is None else got[i] == pytest.approx(exp[i])


def test_shifted_interpolation_brute_force(spark):
    base = dt.datetime(2026, 1, 1)
    pts = [(base + dt.timedelta(hours=h), float(v)) for h, v in [(0, 1), (5, 3), (24, 5), (30, 7), (47, 2), (50, 4)]]
    df = spark.createDataFrame([("m", t, v) for t, v in pts], "k string, ts timestamp, value double")
    got = {r["ts"]: r for r in S.shifted_interpolation(df, ["k"], "ts", "value", "1 DAY").collect()}
    shifted = [(t + dt.timedelta(days=1), v) for t, v in pts]

    def interp(t):
        before = [(a, b) for a, b in shifted if a <= t]
        after = [(a, b) for a, b in shifted if a >= t]
        if not before or not after:
            return None
        (t0, v0), (t1, v1) = before[-1], after[0]
        return v0 if t0 == t1 else v0 + (v1 - v0) * (t - t0).total_seconds() / (t1 - t0).total_seconds()

    expected = {t: interp(t) for t, _ in pts}
    kept = [t for t, v in expected.items() if v is not None]
    assert set(got) == {t for t in expected if min(kept) <= t <= max(kept)}
    for t, r in got.items():
        assert r["shifted_value"] == pytest.approx(expected[t])


def test_global_positions_are_consecutive(spark):
    n = 100_000
    df = spark.range(0, n).select((F.col("id") * 7919 % n).alias("v"), F.rand(1).alias("a"), F.rand(2).alias("b"), F.col("id")).repartition(7)
    out = S.global_positions(df, [F.desc("v")], partitions=5)
    assert out.where(F.col("position") != n - F.col("v")).count() == 0
    assert out.select("position").distinct().count() == n


def test_rolling_weighted(spark):
    df = spark.createDataFrame([("k", i, float(i)) for i in range(5)], "k string, t int, v double")
    out = S.rolling_weighted(df, ["k"], "t", "v", [1.0, 2.0, 3.0], "w").orderBy("t").collect()
    assert [r["w"] for r in out][:2] == [None, None]
    assert out[2]["w"] == pytest.approx((0 + 2 * 1 + 3 * 2) / 6)


def test_values_equal_to_a_whisker_are_not_beyond_it(spark):
    from sensorlens.operators.aggregates import percentile_whiskers
    values = [0.1] * 3 + [0.07 * n for n in range(1, 48)] + [99.99]  # 51 values: the percentiles fall on values
    df = spark.createDataFrame([("a", round(v, 2)) for v in values] + [(None, 5.0), ("empty", None)], "g string, v double")
    whiskers, beyond = percentile_whiskers(df, ["g"], "v", {"all": (0, 100), "2/98": (2, 98)})
    got = {(r.g, r.whisker): (r.whisker_low, r.whisker_high) for r in whiskers.collect()}
    assert got == {("a", "all"): (0.07, 99.99), ("a", "2/98"): (0.1, 3.29), (None, "all"): (5.0, 5.0), (None, "2/98"): (5.0, 5.0)}
    assert sorted((r.g, r.whisker, r.v, r.readings) for r in beyond.collect()) == [("a", "2/98", 0.07, 1), ("a", "2/98", 99.99, 1)]


def test_resampling_to_periods(spark):
    import datetime as dt

    from sensorlens.operators.series import resample
    at = lambda *t: dt.datetime(2025, *t)
    rows = [("a", at(11, 3), 2.0), ("a", at(11, 9), 4.0), ("b", at(12, 31), None), ("b", at(10, 1), 1.0), ("b", None, 9.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {(r.k, r.period_start.month): (r.value, r.value_ffill, r.value_bfill) for r in resample(df, ["k"], "t", "v", "month").collect()}
    assert got == {("a", 10): (None, None, 3.0), ("a", 11): (3.0, 3.0, 3.0), ("a", 12): (None, 3.0, None),
                   ("b", 10): (1.0, 1.0, 1.0), ("b", 11): (None, 1.0, None), ("b", 12): (None, 1.0, None)}
    assert resample(df, ["k"], "t", "v", "quarter").count() == 2 and resample(df, ["k"], "t", "v", "day").count() == 2 * 92
    assert resample(df.limit(0), ["k"], "t", "v", "hour").count() == 0
