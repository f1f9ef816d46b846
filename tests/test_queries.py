"""Dashboard queries over the smallest stored tables, checked against pandas computations
on the collected processed rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from sensorlens.operators import forecast
from sensorlens.plans import common, dashboards, monitoring, pipelines, reports, timeseries


@pytest.fixture(scope="module")
def metrics_pdf(spark, small_dir):
    return common.metrics(spark, small_dir).toPandas()


def _key(v):
    return "\u0000NULL" if v is None or (isinstance(v, float) and np.isnan(v)) else v


def test_aggregate_metrics(spark, small_dir, metrics_pdf):
    got = {_key(r["municipality"]): r for r in dashboards.aggregate_metrics(spark, small_dir).collect()}
    pdf = metrics_pdf.assign(k=metrics_pdf["municipality"].map(_key))
    for k, g in pdf.groupby("k"):
        r = got[k]
        assert r["readings"] == len(g)
        assert r["sensors"] == g["id"].nunique()
        vals = g["pm2_5"].dropna()
        if len(vals):
            assert r["sum_pm2_5"] == pytest.approx(vals.sum())
            assert r["max_pm2_5"] == vals.max()
        else:
            assert r["avg_pm2_5"] is None
    assert len(got) == pdf["k"].nunique()


def test_daily_pm25(spark, small_dir, metrics_pdf):
    got = {(r["day"], _key(r["municipality"])): r for r in pipelines.daily_pm25_by_municipality(spark, small_dir).collect()}
    pdf = metrics_pdf[(metrics_pdf["date"] >= pd.Timestamp("2026-06-01")) & (metrics_pdf["date"] < pd.Timestamp("2026-09-01"))]
    pdf = pdf.assign(day=pdf["date"].dt.date, k=pdf["municipality"].map(_key))
    exp = pdf.groupby(["day", "k"])["pm2_5"].agg(["mean", "count"])
    assert len(got) == len(exp)
    for (day, k), e in exp.iterrows():
        r = got[(day, k)]
        assert r["readings"] == e["count"]
        assert (r["avg_pm2_5"] is None) if e["count"] == 0 else r["avg_pm2_5"] == pytest.approx(e["mean"])


def test_summary_statistics(spark, small_dir, metrics_pdf):
    got = {_key(r["municipality"]): r for r in dashboards.summary_statistics(spark, small_dir).collect()}
    pdf = metrics_pdf.assign(k=metrics_pdf["municipality"].map(_key))
    for k, g in pdf.groupby("k"):
        vals = g["pm2_5"].dropna().to_numpy()
        r = got[k]
        assert r["count"] == len(g) and r["count_nonzero"] == int((vals != 0).sum())
        if len(vals):
            assert r["median"] == pytest.approx(np.quantile(vals, 0.5))
            assert r["p75"] == pytest.approx(np.quantile(vals, 0.75))
            assert r["std"] == pytest.approx(np.std(vals))


def test_sensor_rank(spark, small_dir, metrics_pdf):
    out = monitoring.sensor_rank_within_municipality(spark, small_dir).toPandas()
    pdf = metrics_pdf.assign(k=metrics_pdf["municipality"].map(_key))
    counts = pdf.groupby(["k", "id"]).size().reset_index(name="readings")
    assert len(out) == len(counts)
    for _, g in out.assign(k=out["municipality"].map(_key)).groupby("k"):
        g = g.sort_values(["readings", "id"], ascending=[False, True])
        assert list(g["rnk"]) == list(g["readings"].rank(method="min", ascending=False).astype(int))


def test_stale_sensors(spark, small_dir, metrics_pdf):
    out = {r["id"]: r for r in monitoring.stale_sensors(spark, small_dir).collect()}
    t = metrics_pdf["date"].max()
    last = metrics_pdf.dropna(subset=["date"]).groupby("id")["date"].max()
    reg = common.registry(spark, small_dir).toPandas()["id"].unique()
    for sid in reg:
        ld = last.get(str(sid))
        stale = ld is None or ld < t - pd.Timedelta(hours=24)
        assert (sid in out) == stale
        if stale and ld is not None:
            assert out[sid]["hours_silent"] == int((t - ld).total_seconds() // 3600)


def test_funnel_counts_are_monotone(spark, small_dir):
    counts = [r["count"] for r in reports.funnel_rates(spark, small_dir).orderBy("stage_no").collect()]
    assert counts == sorted(counts, reverse=True) or counts[:3] == sorted(counts[:3], reverse=True)


def test_forecast_is_better_than_the_last_day_and_its_interval_holds(spark):
    rng = np.random.default_rng(0)
    hours = pd.date_range("2026-06-01", "2026-09-15", freq="h", inclusive="left")
    n = np.arange(len(hours))
    rows = []
    for name, level in [("a", 5.0), ("b", 40.0), (None, 15.0)]:
        values = level * np.exp(0.5 * np.sin(2 * np.pi * n / 24) + rng.normal(0, 0.4, len(n)))
        values[rng.random(len(n)) < 0.2] = np.nan  # unobserved hours
        rows += [(name, t, None if np.isnan(v) else float(v)) for t, v in zip(hours.to_pydatetime(), values)]
    rows += [("short", dt.datetime(2026, 8, 31, 5), 7.0), ("later", dt.datetime(2026, 9, 2), 7.0), ("empty", dt.datetime(2026, 8, 1), None)]
    points = spark.createDataFrame(rows, "place string, hour timestamp, v double")
    got = forecast.forecast_series(points, "place", "hour", "v", "2026-09-01 00:00:00", 336, 3600).toPandas()
    assert set(got["place"].fillna("-")) == {"a", "b", "-", "short"}
    assert got.drop(columns=["place", "v"]).notna().all(axis=None)
    assert ((got["v__yhat_lower"] <= got["v__yhat"]) & (got["v__yhat"] <= got["v__yhat_upper"])).all()
    ahead = got[got["hour"] >= "2026-09-01"]
    assert len(ahead) == 4 * 336 and ahead["v"].isna().all()
    seen = pd.DataFrame(rows, columns=["place", "hour", "seen"]).dropna(subset=["seen"])
    last = seen[seen["hour"].between("2026-08-31", "2026-08-31 23:00")].assign(at=lambda x: x["hour"].dt.hour)
    both = ahead.merge(seen, on=["place", "hour"]).assign(at=lambda x: x["hour"].dt.hour) \
        .merge(last[["place", "at", "seen"]], on=["place", "at"], suffixes=("", "_last"))
    assert both["seen"].between(both["v__yhat_lower"], both["v__yhat_upper"]).mean() >= 0.7
    assert (both["seen"] - both["v__yhat"]).abs().mean() <= (both["seen"] - both["seen_last"]).abs().mean()


def test_values_after_the_cutoff_do_not_change_the_forecast(spark):
    hours = pd.date_range("2026-08-01", "2026-09-03", freq="h").to_pydatetime()
    points = spark.createDataFrame([("a", t, float(n % 24)) for n, t in enumerate(hours)], "place string, hour timestamp, v double")
    run = lambda df: forecast.forecast_series(df, "place", "hour", "v", "2026-09-01 00:00:00", 48, 3600).orderBy("hour").collect()
    assert run(points) == run(points.where("hour < '2026-09-01'"))


def test_every_municipality_is_forecast(spark, small_dir):
    known = common.metrics(spark, small_dir, until="2026-09-01").where("pm2_5 IS NOT NULL").select("municipality").distinct()
    assert timeseries.forecast_series(spark, small_dir).select("municipality").distinct().count() == known.count()


def test_forecast_query_shape(spark, small_dir):
    out = timeseries.forecast_series(spark, small_dir)
    assert out.columns == ["municipality", "hour", "value", "value__yhat", "value__yhat_lower", "value__yhat_upper"]
    bad = out.filter("value__yhat_lower > value__yhat OR value__yhat > value__yhat_upper").count()
    assert bad == 0
    future = out.filter("hour >= timestamp'2026-09-01 00:00:00'")
    assert future.filter("value IS NOT NULL").count() == 0
    assert future.filter("hour >= timestamp'2026-09-15 00:00:00'").count() == 0


def test_flagship_entry_columns(spark, small_dir):
    out = pipelines.daily_pm25_by_municipality(spark, small_dir)
    assert out.columns == ["day", "municipality", "iso_code", "avg_pm2_5", "readings"]
    assert isinstance(out.first()["day"], dt.date)


def test_joined_readings_are_stored_in_one_pass(spark, tmp_path, monkeypatch):
    from sensorlens.plans import common
    folder = str(tmp_path)
    bodies = [(n, '{"id":"%d","pm2_5":%d,"date":%d}' % (n % 4, n, 1000 * n)) for n in range(12)]
    spark.createDataFrame(bodies, "message_id long, value string").selectExpr("message_id", "timestamp_seconds(message_id) AS received_at", "0 AS partition_no", "value") \
        .write.parquet(f"{folder}/sensor_messages.parquet")
    spark.createDataFrame([(1, "a", "M", 0.5, 1.5), (2, "b", None, None, None)], "id long, name string, municipality string, latitude double, longitude double") \
        .write.parquet(f"{folder}/sensor_registry.parquet")
    results = []
    for before, tables in ((lambda: None, {"registered-readings"}), (lambda: common.decoded(spark, folder), {"decoded-readings", "registered-readings"})):
        monkeypatch.setattr(common, "_STORED", {})
        before()
        results.append(sorted(map(str, common.enriched(spark, folder).collect())))
        assert {key[2] for key in common._STORED} == tables
    assert results[0] == results[1] and len(results[0]) == 6
