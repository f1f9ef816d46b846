"""Operators on reading streams: repeat removal, newest row per sensor, windowed PM2.5
aggregates and status-change paths. Each works on batch DataFrames; the streaming jobs
reuse the same aggregate expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTRY_KEY = ["id", "name", "municipality", "latitude", "longitude"]


def _drop_repeats_by_window(keyed: DataFrame, delay_seconds: int) -> DataFrame:
    # Exact form: a row is a repeat when a smaller message id arrived within the delay before
    # it (same (id, date) group), found as the smallest id over an arrival-time range frame.
    w = (Window.partitionBy("id", "date").orderBy(F.unix_micros("received_at"))
         .rangeBetween(-delay_seconds * 1_000_000, 0))
    return keyed.withColumn("_repeat", F.min("message_id").over(w) < F.col("message_id"))


def drop_repeats(rows: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Drop a row when a message with a smaller ``message_id`` has the same non-null id text
    and date and arrived at most ``delay_seconds`` before it (not after it).

    Rows are bucketed by arrival time in buckets of ``delay_seconds`` within each (id, date)
    group. When message order follows arrival order inside a group (the normal case), only
    the first message of each bucket can be kept, and it is kept unless the previous bucket's
    latest arrival lies within the delay; everything else in the bucket is a repeat. That
    needs only grouped aggregates (combined map-side), so one reading copied a very large
    number of times never lands in a single task. Groups whose order disagrees are decided
    exactly with a window over their rows.
    """
    width = delay_seconds * 1_000_000
    keyed = rows.filter(F.col("id").isNotNull() & F.col("date").isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_micros("received_at") / width))
    other = rows.filter(F.col("id").isNull() | F.col("date").isNull())
    group = ["id", "date", "_bucket"]
    buckets = keyed.groupBy(*group).agg(
        F.min("message_id").alias("_first_id"),
        F.min_by("received_at", "message_id").alias("_first_at"),
        F.min("received_at").alias("_min_at"),
        F.max("received_at").alias("_max_at"),
        F.max("message_id").alias("_max_id"))
    prev = buckets.select("id", "date", (F.col("_bucket") + 1).alias("_bucket"),
                          F.col("_max_at").alias("_prev_at"), F.col("_max_id").alias("_prev_id"))
    judged = buckets.join(prev, group, "left")
    ordered = (F.col("_first_at") == F.col("_min_at")) & (
        F.col("_prev_id").isNull() | (F.col("_prev_id") < F.col("_first_id")))
    first_is_repeat = F.col("_prev_at").isNotNull() & (
        F.col("_prev_at") >= F.col("_first_at") - F.make_dt_interval(secs=F.lit(delay_seconds)))
    judged = judged.withColumns({"_ordered": ordered, "_keep_first": ~F.coalesce(first_is_repeat, F.lit(False))})
    # Groups where any bucket breaks the order are decided by the exact window.
    disordered = judged.groupBy("id", "date").agg(F.min(F.col("_ordered").cast("int")).alias("_ok")) \
        .filter(F.col("_ok") == 0).select("id", "date")
    kept_ids = judged.filter(F.col("_keep_first")).select(F.col("_first_id").alias("message_id"))
    fast = (keyed.join(disordered, ["id", "date"], "left_anti")
            .join(kept_ids, "message_id", "left_semi"))
    slow = _drop_repeats_by_window(keyed.join(disordered, ["id", "date"], "left_semi"), delay_seconds)
    slow = slow.filter(~F.col("_repeat")).drop("_repeat")
    cols = rows.columns
    return fast.select(*cols).unionByName(slow.select(*cols)).unionByName(other.select(*cols))


def latest_per_sensor(rows: DataFrame, keys: list[str] = REGISTRY_KEY) -> DataFrame:
    """The row with the latest non-null date per sensor (and registry row), ties broken by the
    greatest ``message_id``. A ``max_by`` aggregate: combined map-side, no per-sensor sort."""
    dated = rows.filter(F.col("date").isNotNull())
    others = [c for c in rows.columns if c not in keys]
    best = dated.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("date", "message_id")).alias("_r"))
    return best.select(*keys, "_r.*")


def windowed_pm25(rows: DataFrame, window: str = "1 hour", time: str = "date") -> DataFrame:
    """PM2.5 statistics per municipality and epoch-aligned tumbling window of ``time``."""
    pm = F.col("pm2_5")
    agg = rows.filter(F.col(time).isNotNull()).groupBy("municipality", F.window(time, window).alias("w")).agg(
        F.avg(pm).alias("avg_pm2_5"), F.min(pm).alias("min_pm2_5"), F.max(pm).alias("max_pm2_5"),
        F.count(pm).alias("readings"))
    return agg.select("municipality", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "avg_pm2_5", "min_pm2_5", "max_pm2_5", "readings")


def status_paths(rows: DataFrame, max_depth: int = 3, min_count: int = 5,
                 entity: str = "id", event: str = "status", time: str = "date") -> DataFrame:
    """Entities per ordered prefix of their event sequence (consecutive repeats collapsed).

    The first ``max_depth`` runs are found with ``max_depth`` grouped ``min`` aggregates: run
    k+1 starts at the first event after run k's start whose value differs from run k. No
    per-entity sort is needed, so a very active entity is combined map-side like any other.
    """
    ev = rows.filter(F.col(time).isNotNull()).select(
        entity, F.struct(F.col(time).alias("t"), F.col(event).alias("e")).alias("k"))
    runs = ev.groupBy(entity).agg(F.min("k").alias("r1"))
    for depth in range(2, max_depth + 1):
        prev = f"r{depth - 1}"
        nxt = (ev.join(runs.select(entity, prev), entity)
               .filter((F.col("k") > F.col(prev)) & ~F.col("k.e").eqNullSafe(F.col(f"{prev}.e")))
               .groupBy(entity).agg(F.min("k").alias(f"r{depth}")))
        runs = runs.join(nxt, entity, "left")
    seq = F.array(*[F.col(f"r{d}.e") for d in range(1, max_depth + 1)])
    present = F.array(*[F.col(f"r{d}").isNotNull() for d in range(1, max_depth + 1)])
    per = runs.select(entity, seq.alias("_seq"), present.alias("_has"))
    prefixes = per.select(entity, "_seq", F.explode(F.sequence(F.lit(1), F.lit(max_depth))).alias("depth"),
                          "_has").filter(F.element_at("_has", F.col("depth")))
    paths = prefixes.select(entity, F.col("depth").cast("int").alias("depth"),
                            F.slice("_seq", F.lit(1), F.col("depth")).alias("path"))
    counted = paths.groupBy("depth", "path").agg(F.count_distinct(entity).alias("sensors"))
    return counted.filter(F.col("sensors") >= min_count)
