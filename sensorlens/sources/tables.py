"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are lazy; the
callers select only the columns they need so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Times in this library are instants rendered in UTC (wall-time shifts are explicit
    column transforms), so day boundaries and timestamp literals are read in a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
