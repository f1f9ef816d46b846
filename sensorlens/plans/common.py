"""Shared inputs of the dashboard queries: the processed outputs derived from a data folder.

The expensive step of every sensor query is decoding the raw JSON messages and joining them
to the registry. As in a deployment, where the processing jobs land their output in a
stored table that dashboards query, that step runs once per session and data folder: the
decoded readings (and their registry join) are written as Parquet tables to the session's
shared checkpoint folder and read back by every query. The written tables also cut the
lineage, so a lost executor recomputes from them rather than from the raw topic. The
metrics and status rows are cheap projections over the stored join.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.filters import days_within
from sensorlens.operators.sensors import enrich_readings, metrics_columns, status_columns
from sensorlens.session import scratch_path
from sensorlens.sources.history import load_history_csv
from sensorlens.sources.tables import read_table, table_path
from sensorlens.sources.topic import READING_COLUMNS, ParsedMessages, parse_messages

RAW_COLUMNS = ("message_id", "received_at", "partition_no")
REGISTRY_COLUMNS = ("name", "municipality", "latitude", "longitude")

_STORED: dict[tuple, str] = {}


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_registry")


def place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_codes").select("iso_code", "municipality")


def _fingerprint(data_dir: str, names: tuple[str, ...]) -> tuple:
    parts = []
    for name in names:
        try:
            st = os.stat(table_path(data_dir, name))
            parts.append((name, st.st_mtime_ns, st.st_size))
        except OSError:
            parts.append((name, None, None))
    return tuple(parts)


def _key(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...]) -> tuple:
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return (spark.sparkContext.applicationId, folder, name, _fingerprint(data_dir, inputs))


def stored(spark: SparkSession, data_dir: str, name: str, inputs: tuple[str, ...],
           build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``build()`` written once per session, data folder and input version, then read back."""
    key = _key(spark, data_dir, name, inputs)
    path = _STORED.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)


def _decode(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file can be read only in its row groups, which may be few, so the messages are dealt out first.
    raw = raw_messages(spark, data_dir).select("message_id", "received_at", "value").repartition("message_id")
    return parse_messages(raw, ("message_id", "received_at")).readings


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message that is a JSON object as a typed reading, with its message id and
    arrival time (stored once per session)."""
    return stored(spark, data_dir, "decoded-readings", ("sensor_messages",), lambda: _decode(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("message_id",)
           ) -> ParsedMessages:
    """Decoded readings with the ``keep`` topic columns, and the undecodable messages."""
    readings = decoded(spark, data_dir).select(*keep, *READING_COLUMNS)
    quarantine = parse_messages(raw_messages(spark, data_dir).select(*keep, "value"), keep).quarantine
    return ParsedMessages(readings, quarantine)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings joined to every matching registry row (UTC, uncalibrated)."""
    # Decoded on the way unless that table is there already: most queries read only the joined rows.
    readings = decoded if _key(spark, data_dir, "decoded-readings", ("sensor_messages",)) in _STORED else _decode
    # Sorted by reading time inside each file, so Parquet row-group statistics let time-range
    # filters skip most of a large table.
    return stored(spark, data_dir, "registered-readings", ("sensor_messages", "sensor_registry"),
                  lambda: enrich_readings(readings(spark, data_dir), registry(spark, data_dir), REGISTRY_COLUMNS)
                  .sortWithinPartitions("date"))


def utc_prefilter(df: DataFrame, since: str | None, until: str | None, col: str = "date") -> DataFrame:
    """A coarse filter on the UTC reading time that reaches the Parquet scan.

    Range bounds are given in wall time, which no zone shifts by more than a day; the exact
    bound is applied afterwards on the wall-time column.
    """
    if since is not None:
        df = df.filter(F.col(col) >= F.lit(since).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    if until is not None:
        df = df.filter(F.col(col) < F.lit(until).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    return df


def metrics(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), since: str | None = None,
            until: str | None = None) -> DataFrame:
    """Rows of the metrics job (calibrated, registered, São Paulo wall time), optionally only
    those with ``since <= date < until`` (wall time)."""
    rows = metrics_columns(utc_prefilter(enriched(spark, data_dir), since, until), keep=keep)
    if since is not None:
        rows = rows.filter(F.col("date") >= F.lit(since).cast("timestamp"))
    if until is not None:
        rows = rows.filter(F.col("date") < F.lit(until).cast("timestamp"))
    return rows


def metrics_within(spark: SparkSession, data_dir: str, *ranges: tuple) -> DataFrame:
    """Rows of the metrics job with their ``day``, from a table partitioned by it. Only the days
    that touch one of the ranges (since, until) are read, None being an open end; rows outside the
    ranges may be among them."""
    rows = stored(spark, data_dir, "metrics-by-day", ("sensor_messages", "sensor_registry"),
                  lambda: metrics(spark, data_dir).withColumn("day", day_of()).hint("rebalance", "day"), ("day",))
    return rows.filter(days_within("day", *ranges))


def status(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), since: str | None = None,
           until: str | None = None) -> DataFrame:
    """Rows of the status job (wifi, channel label, reading age, wall time). ``since`` and ``until``
    leave out what lies more than a day outside them."""
    return status_columns(utc_prefilter(enriched(spark, data_dir), since, until), keep=keep)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history readings from the historical CSV lines."""
    return load_history_csv(read_table(spark, data_dir, "history_csv"))


def day_of(ts_col: str = "date"):
    """Calendar day of a stored timestamp (its UTC rendering, i.e. the stored wall time)."""
    return F.to_date(F.col(ts_col))
