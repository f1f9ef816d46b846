"""Sensor transforms: calibration, status labels, reading age, registry join and region codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlens.functions.readings import (
    calibrate_humidity, calibrate_pm25, calibrate_temperature, channel_status_label, elapsed_seconds,
    format_duration, round_pressure, to_wall_time, wifi_strength)
from sensorlens.operators.sensors import attach_region_code, enrich_readings, metrics_pipeline


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("x, y", [(0.0, 0.0), (1.0, -0.16), (10.0, 4.34), (35.0, 16.84), (None, None)])
def test_pm25(spark, x, y):
    assert _one(spark, calibrate_pm25, x, "double") == y


@pytest.mark.parametrize("x, y", [(50, 52.0), (99, 102.96), (None, None)])
def test_humidity(spark, x, y):
    assert _one(spark, calibrate_humidity, x, "int") == y


@pytest.mark.parametrize("x, y", [(0.0, 0.0), (40.0, 0.0), (59.0, 10.56), (95.0, 30.56), (None, None)])
def test_temperature(spark, x, y):
    assert _one(spark, calibrate_temperature, x, "double") == y


def test_pressure(spark):
    assert _one(spark, round_pressure, 1002.456, "double") == 1002.46


@pytest.mark.parametrize("x, y", [(-60, 40), (-120, 0), (5, 105), (None, 0)])
def test_wifi(spark, x, y):
    assert _one(spark, wifi_strength, x, "int") == y


@pytest.mark.parametrize("x, y", [(0, "Normal"), (1, "Medidor A desativado"), (2, "Medidor B desativado"),
                                  (-1, "Desativado"), (3, "Desativado"), (None, "Desativado")])
def test_status_label(spark, x, y):
    assert _one(spark, channel_status_label, x, "int") == y


@pytest.mark.parametrize("seconds, text", [(0, "0d 0h 0m 0s"), (93784, "1d 2h 3m 4s"), (-1, "-1d 23h 59m 59s"),
                                           (-93784, "-2d 21h 56m 56s"), (None, None)])
def test_duration_format(spark, seconds, text):
    assert _one(spark, format_duration, seconds, "bigint") == text


def test_elapsed_seconds_truncates_toward_zero(spark):
    df = spark.createDataFrame([
        (dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 1, 900000)),
        (dt.datetime(2026, 1, 1, 0, 0, 2), dt.datetime(2026, 1, 1, 0, 0, 0, 500000)),
        (None, dt.datetime(2026, 1, 1))], "a timestamp, b timestamp")
    got = [r["d"] for r in df.select(elapsed_seconds(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [1, -1, None]


def test_wall_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 0),), (dt.datetime(2019, 1, 1, 2, 0),)], "t timestamp")
    got = [r["w"] for r in df.select(to_wall_time(F.col("t")).alias("w")).collect()]
    assert got == [dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2019, 1, 1, 0, 0)]


def test_registry_join_rules(spark):
    # Sensor ids made up for the test: padded, numeric text, unknown, non-numeric, NULL,
    # and one id registered twice.
    readings = spark.createDataFrame(
        [(" 13609 ", 1.0), ("13609", 2.0), ("99999", 3.0), ("abc", 4.0), (None, 5.0), ("42", 6.0), ("4.2", 7.0)],
        "id string, pm2_5 double")
    registry = spark.createDataFrame([(13609, "A"), (42, "B"), (42, "C")], "id long, municipality string")
    got = sorted((r["id"], r["pm2_5"], r["municipality"]) for r in
                 enrich_readings(readings, registry, ("municipality",)).collect())
    assert got == [("13609", 1.0, "A"), ("13609", 2.0, "A"), ("42", 6.0, "B"), ("42", 6.0, "C")]


def test_region_codes_match_exactly(spark):
    places = spark.createDataFrame([("XQ-AC-01", "Vila Açaí")], "iso_code string, municipality string")
    rows = spark.createDataFrame([("Vila Açaí",), ("Vila Açaí ",), ("VILA AÇAÍ",), ("Vila Acai",), (None,),
                                  ("Vila Açáí",)], "municipality string")
    got = [r["iso_code"] for r in attach_region_code(rows, places).orderBy(F.asc_nulls_last("municipality")).collect()]
    assert sorted(got, key=str) == sorted(["XQ-AC-01", None, None, None, None, None], key=str)


def test_metrics_pipeline_columns(spark):
    readings = spark.createDataFrame(
        [("1", 10.0, 50, 95.0, 1002.456, dt.datetime(2024, 1, 1, 2, 0))],
        "id string, pm2_5 double, humidity int, temperature double, pressure double, date timestamp")
    registry = spark.createDataFrame([(1, "Vila")], "id long, municipality string")
    row = metrics_pipeline(readings, registry).first().asDict()
    assert row == {"id": "1", "pm2_5": 4.34, "humidity": 52.0, "temperature": 30.56, "pressure": 1002.46,
                   "date": dt.datetime(2023, 12, 31, 23, 0), "municipality": "Vila"}


@pytest.mark.parametrize("x, y", [(7.47, 3.08), (5.25, 1.97), (1.95, 0.32), (0.99, -0.17), (0.001, -0.66)])
def test_pm25_half_cent_rounds_half_up_on_decimal_value(spark, x, y):
    assert _one(spark, calibrate_pm25, x, "double") == y
