"""Rolling moments, fills, row-wise operators, wide pivots, registry reading and location
parsing."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.geo import altitude_km, decode_polyline
from sensorlens.operators import series as S
from sensorlens.operators.aggregates import pivot_metrics
from sensorlens.operators.locations import normalize_locations
from sensorlens.sources.registry import read_registry


def test_rolling_moments_against_pandas(spark):
    rnd = random.Random(5)
    rows = [("k", i, rnd.gauss(0, 3), rnd.gauss(1, 2)) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t int, x double, y double")
    out = S.rolling(df, ["k"], "t", "x", 6, {"sk": "skew", "ku": "kurt", "q": "quantile", "c": "corr", "v": "cov"},
                    other="y", quantile=0.25)
    got = {r["t"]: r for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "x", "y"])
    roll = pdf["x"].rolling(6)
    exp = pd.DataFrame({"sk": roll.skew(), "ku": roll.kurt(), "q": roll.quantile(0.25),
                        "c": pdf["x"].rolling(6).corr(pdf["y"]), "v": pdf["x"].rolling(6).cov(pdf["y"])})
    for t in range(5, 30):
        for col in exp.columns:
            assert got[t][col] == pytest.approx(exp.loc[t, col], rel=1e-6, abs=1e-9)
    assert got[0]["sk"] is None


def test_fill_backward(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 5.0), ("k", 3, None), ("k", 4, 7.0), ("k", 5, None)],
                               "k string, t int, v double")
    out = S.fill_backward(df, ["k"], "t", "v", "b").orderBy("t").collect()
    assert [r["b"] for r in out] == [5.0, 5.0, 7.0, 7.0, None]


def test_row_wise_operators(spark):
    df = spark.createDataFrame([(1.0, 3.0, None)], "a double, b double, c double")
    shares = S.contribution_across(df, ["a", "b", "c"]).first()
    assert (shares["%a"], shares["%b"], shares["%c"]) == (0.25, 0.75, 0.0)
    diffs = S.difference_across(df, ["a", "b", "c"]).first()
    assert (diffs["a"], diffs["b"], diffs["c"]) == (None, 2.0, None)


def test_pivot_metrics(spark):
    df = spark.createDataFrame([("d1", "UK", 5, 1), ("d1", "US", 6, 2), ("d2", "UK", 7, 3), ("d2", None, 8, 4)],
                               "dttm string, country string, sum_metric long, count_metric long")
    out = pivot_metrics(df, ["dttm"], "country", {"sum_metric": F.sum("sum_metric")}, margins=True)
    got = {r["dttm"]: r.asDict() for r in out.collect()}
    assert got["d1"]["sum_metric, UK"] == 5 and got["d1"]["sum_metric, US"] == 6
    assert got["d2"]["sum_metric, <NULL>"] == 8 and got["d2"]["sum_metric, US"] is None
    assert got["d2"]["sum_metric, All"] == 15
    two = pivot_metrics(df, ["dttm"], "country", {"s": F.sum("sum_metric"), "c": F.sum("count_metric")},
                        values=["UK", "FR"], fill_value=0)
    assert "s, FR" not in two.columns and "c, UK" in two.columns


def test_read_registry_jsonl(spark, tmp_path):
    # Registry records made up for the test, one with an unknown field and one missing fields.
    lines = [{"id": 1, "name": "A", "municipality": "Vila", "latitude": -9.0, "longitude": -72.0, "extra": 1},
             {"id": 2, "municipality": "Outra"}]
    path = tmp_path / "registry.jsonl"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    got = sorted(tuple(r) for r in read_registry(spark, str(path)).collect())
    assert got == [(1, "A", "Vila", -9.0, -72.0), (2, None, "Outra", None, None)]


def test_locations_and_altitude(spark):
    df = spark.createDataFrame([("40.71277496, -74.00597306, 5.5km",), ("1, 2, 12m",), ("bad",), ("95, 10",)],
                               "g string")
    out = normalize_locations(df, geodetic="g").collect()
    assert (out[0]["lat"], out[0]["lon"], out[0]["altitude_km"], out[0]["reason"]) == (40.71277496, -74.00597306, 5.5, None)
    assert out[1]["altitude_km"] == pytest.approx(0.012)
    assert out[2]["reason"] == "missing" and out[3]["reason"] == "out_of_range"
    alts = spark.createDataFrame([("5.5km",), ("12m",), ("x",)], "a string").select(altitude_km(F.col("a")).alias("k"))
    assert [r["k"] for r in alts.collect()] == [5.5, 0.012, None]
    gh = normalize_locations(spark.createDataFrame([("dr5re",)], "h string"), geohash="h").first()
    assert abs(gh["lat"] - 40.71) < 0.03 and abs(gh["lon"] + 74.0) < 0.03


def test_decode_polyline(spark):
    df = spark.createDataFrame([("_p~iF~ps|U_ulLnnqC_mqNvxq`@",), ("_p~iF~ps|U_",), (None,)], "p string")
    out = [r["v"] for r in df.select(decode_polyline(F.col("p")).alias("v")).collect()]
    assert out[0] == [[-120.2, 38.5], [-120.95, 40.7], [-126.453, 43.252]]
    assert out[1] is None and out[2] is None


def test_cross_tab_subtotals_two_row_dims(spark):
    from sensorlens.operators.aggregates import cross_tab_subtotals
    df = spark.createDataFrame([("a", "x", "p", 1.0), ("a", "y", "p", 2.0), ("b", None, "q", 4.0)],
                               "r1 string, r2 string, c string, v double")
    out = cross_tab_subtotals(df, ["r1", "r2"], ["c"], {"n": F.count(F.lit(1)), "s": F.sum("v")})
    got = {(r["r1"], r["r2"], r["c"], r["r1_total"], r["r2_total"], r["c_total"]): (r["n"], r["s"]) for r in out.collect()}
    assert got[(None, None, None, True, True, True)] == (3, 7.0)
    assert got[("a", None, None, False, True, True)] == (2, 3.0)
    assert got[("b", None, "q", False, False, False)] == (1, 4.0)
    assert got[("b", None, "q", False, True, False)] == (1, 4.0)
    assert got[(None, None, "p", True, True, False)] == (2, 3.0)
    assert len(got) == 3 + 3 + 2 + 2 + 2 + 1


def test_positional_extremes(spark):
    from sensorlens.operators.aggregates import positional_extremes
    df = spark.createDataFrame([("g", 0, 3.0), ("g", 1, 1.0), ("g", 2, None), ("g", 3, 5.0), ("g", 4, 1.0)],
                               "k string, t int, v double")
    r = positional_extremes(df, ["k"], "t", "v").first()
    assert (r["prod"], r["argmin"], r["argmax"]) == (15.0, 1, 3)
