"""Intermediate tables of the text jobs, written to the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlens.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: it is computed once, later steps know its size,
    and a lost executor costs only a new read of the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
