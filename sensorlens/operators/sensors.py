"""Sensor transforms: registry enrichment and the metrics, status and history jobs' logic.

These are plain DataFrame -> DataFrame functions, so each runs unchanged on a batch table
and on a streaming DataFrame (a stream-static join against the registry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.readings import (
    DASHBOARD_ZONE, calibrate_humidity, calibrate_pm25, calibrate_temperature,
    channel_status_label, elapsed_seconds, format_duration, integer_id, round_pressure,
    to_wall_time, wifi_strength)

METRICS_COLUMNS = ["id", "pm2_5", "humidity", "temperature", "pressure", "date", "municipality"]
STATUS_COLUMNS = ["id", "last_reading_date", "confidence", "date", "name", "municipality",
                  "latitude", "longitude", "wifi", "status", "last_reading_time_diff"]
HISTORY_COLUMNS = ["municipality", "pm2_5", "date"]


def enrich_readings(readings: DataFrame, registry: DataFrame,
                    columns: tuple[str, ...] = ("name", "municipality", "latitude", "longitude")
                    ) -> DataFrame:
    """Inner equi-join of readings to the sensor registry on the id read as an integer.

    Unregistered, non-numeric and NULL ids give no row; an id registered twice gives one
    row per registry row. ``id`` becomes the registry id as decimal text. The registry is a
    dimension table: Spark broadcasts it while its measured size is under the broadcast
    threshold and falls back to a shuffle join (with skew splitting) beyond it.
    """
    reg = registry.select(F.col("id").alias("_reg_id"), *columns)
    joined = (readings.withColumn("_key", integer_id(F.col("id")))
              .join(reg, F.col("_key") == F.col("_reg_id"), "inner"))
    return joined.withColumn("id", F.col("_reg_id").cast("string")).drop("_key", "_reg_id")


def calibrate_metrics(df: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """PM2.5, humidity, temperature and pressure corrections, then the wall-time shift."""
    return df.withColumns({
        "pm2_5": calibrate_pm25(F.col("pm2_5")),
        "humidity": calibrate_humidity(F.col("humidity")),
        "temperature": calibrate_temperature(F.col("temperature")),
        "pressure": round_pressure(F.col("pressure")),
        "date": to_wall_time(F.col("date"), zone),
    })


def metrics_columns(enriched: DataFrame, zone: str = DASHBOARD_ZONE, keep: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Calibrated metrics rows from readings already joined to the registry."""
    return calibrate_metrics(enriched, zone).select(*METRICS_COLUMNS, *keep)


def status_columns(enriched: DataFrame, zone: str = DASHBOARD_ZONE, keep: tuple[str, ...] = ()
                   ) -> DataFrame:
    """Device status rows from readings already joined to the registry.

    The reading age is measured between the two UTC instants before any wall-time shift,
    so daylight-saving changes cannot distort it.
    """
    out = enriched.withColumns({
        "wifi": wifi_strength(F.col("rssi")),
        "status": channel_status_label(F.col("channel_status")),
        "last_reading_time_diff": format_duration(elapsed_seconds(F.col("last_seen"), F.col("date"))),
    }).withColumns({
        "last_reading_date": to_wall_time(F.col("last_seen"), zone),
        "date": to_wall_time(F.col("date"), zone),
    })
    return out.select(*STATUS_COLUMNS, *keep)


def metrics_pipeline(readings: DataFrame, registry: DataFrame, zone: str = DASHBOARD_ZONE,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded readings -> registered sensors -> calibrated metrics rows.

    Emits ``id, pm2_5, humidity, temperature, pressure, date, municipality`` (plus ``keep``).
    """
    enriched = enrich_readings(readings.select(*keep, "id", "pm2_5", "humidity", "temperature",
                                               "pressure", "date"),
                               registry, ("municipality",))
    return metrics_columns(enriched, zone, keep)


def status_pipeline(readings: DataFrame, registry: DataFrame, zone: str = DASHBOARD_ZONE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded readings -> registered sensors -> device status rows."""
    enriched = enrich_readings(readings.select(*keep, "id", "last_seen", "rssi", "channel_status",
                                               "confidence", "date"), registry)
    return status_columns(enriched, zone, keep)


def attach_region_code(df: DataFrame, place_codes: DataFrame, name_col: str = "municipality"
                       ) -> DataFrame:
    """Left join the region code whose municipality equals the row's name exactly.

    The place list is a fixed lookup (one row per municipality), so it is broadcast.
    """
    codes = place_codes.select(F.col("municipality").alias("_place"), "iso_code")
    return (df.join(codes, F.col(name_col) == F.col("_place"), "left")
            .drop("_place"))
