"""Sensor registry: sensor metadata read with a fixed schema from JSON lines or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def read_registry(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Sensor metadata with the fixed registry schema; fields absent from a record are NULL
    and unknown fields are ignored."""
    reader = spark.read.schema(REGISTRY_SCHEMA)
    return reader.json(path) if fmt == "json" else reader.format(fmt).load(path)
