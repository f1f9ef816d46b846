"""Streaming jobs: a stream over topic files equals the batch plan, and a restart from the
checkpoint with new files neither loses nor repeats rows."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T


def _split_topic(small_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy the stored topic into ``parts`` files in a new folder (arrival order kept)."""
    table = pq.read_table(os.path.join(small_dir, "sensor_messages.parquet"))
    staging = tempfile.mkdtemp(prefix="topic-parts-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_alert_states_stream_equals_batch(spark):
    import datetime as dt

    from sensorlens.operators import alerts as Al
    staging = tempfile.mkdtemp(prefix="checks-")
    t = [dt.datetime(2026, 1, 1, h) for h in range(8)]
    fired = [True, True, True, False, True, True, False, True]
    rows = [(1, "m", ts, f) for ts, f in zip(t, fired)] + [(1, "n", ts, not f) for ts, f in zip(t, fired)]
    schema = "rule_id long, municipality string, window_start timestamp, fired boolean"
    # Two files arriving in order: each key's checks are split across micro-batches.
    spark.createDataFrame([r for r in rows if r[2].hour < 4], schema).write.parquet(f"{staging}/a")
    rules = spark.createDataFrame([(1, 7200)], "rule_id long, grace_seconds long")
    run = tempfile.mkdtemp(prefix="alert-stream-")
    stream = spark.readStream.schema(schema).parquet(f"{staging}/*")
    q = (Al.alert_states_stream(stream, rules).writeStream.format("parquet")
         .option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start(f"{run}/out"))
    q.awaitTermination()
    spark.createDataFrame([r for r in rows if r[2].hour >= 4], schema).write.parquet(f"{staging}/b")
    stream = spark.readStream.schema(schema).parquet(f"{staging}/*")
    q = (Al.alert_states_stream(stream, rules).writeStream.format("parquet")
         .option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start(f"{run}/out"))
    q.awaitTermination()
    streamed = spark.read.parquet(f"{run}/out")
    batch = Al.alert_states(spark.createDataFrame(rows, schema), rules)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)
