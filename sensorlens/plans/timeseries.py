"""Time-series dashboard queries: rolling statistics, fills, comparisons and rankings.

Series are first reduced to one row per municipality and time bucket (hour or day); the
window operators then run on those bounded aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.timegrains import epoch_bucket
from sensorlens.operators import series as S
from sensorlens.operators.aggregates import exact_mean, join_on_keys
from sensorlens.operators.quantiles import quantiles
from sensorlens.plans import common
from sensorlens.plans.pipelines import HISTORY_SQL, METRICS_SQL

M = ["municipality"]


def hourly_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series H: mean of non-null PM2.5 per municipality and hour (hours without values absent)."""
    rows = common.metrics(spark, data_dir).filter(F.col("pm2_5").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("municipality", epoch_bucket(F.col("date"), 3600).alias("hour")).agg(
        exact_mean("pm2_5").alias("value"))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series D: rows per municipality and calendar day (null dates left out)."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    return rows.groupBy("municipality", common.day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.max(F.col("pm2_5")).alias("max_pm2_5"),
        exact_mean("pm2_5").alias("avg_pm2_5"))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of non-null PM2.5 per municipality; days with rows but no values are NULL."""
    return daily_counts(spark, data_dir).select("municipality", "day", "avg_pm2_5")


def rolling_stats(spark: SparkSession, data_dir: str, window: int = 24, min_periods: int = 12) -> DataFrame:
    """Rolling mean and sample deviation of the hourly series over the last ``window`` rows."""
    out = S.rolling(hourly_pm25(spark, data_dir), M, "hour", "value", window,
                    {"rolling_mean": "mean", "rolling_std": "std"}, min_periods)
    return out.select("municipality", "hour", "value", "rolling_mean", "rolling_std")


def rolling_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted (1, 2, 3) moving mean of the hourly series over its last three points."""
    return S.rolling_weighted(hourly_pm25(spark, data_dir), M, "hour", "value", [1.0, 2.0, 3.0],
                              "weighted_mean")


def cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running readings and running maximum PM2.5 (NULL counted as 0) per municipality."""
    out = S.cumulative(daily_counts(spark, data_dir), M, "day",
                       {"cum_readings": ("readings", "sum"), "cum_max": ("max_pm2_5", "max")})
    return out.select("municipality", "day", "readings", F.col("cum_readings").cast("bigint").alias("cum_readings"),
                      F.col("cum_max").cast("double").alias("cum_max"))


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series minus its previous and its next point."""
    h = S.difference(hourly_pm25(spark, data_dir), M, "hour", "value", 1, "diff_back")
    return S.difference(h, M, "hour", "value", -1, "diff_ahead")


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each hourly value within its municipality (ties averaged)."""
    return S.percentile_rank(hourly_pm25(spark, data_dir), M, "value", "pct_rank")


def contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's share of the day's readings."""
    d = daily_counts(spark, data_dir).select("municipality", "day", "readings")
    return S.contribution(d, ["day"], "readings", "share")


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean PM2.5 against daily mean humidity: difference, percentage and ratio."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    d = rows.groupBy("municipality", common.day_of().alias("day")).agg(
        exact_mean("pm2_5").alias("avg_pm2_5"), exact_mean("humidity").alias("avg_humidity"))
    out = S.compare_metrics(d, "avg_pm2_5", "avg_humidity")
    return out.drop("avg_pm2_5", "avg_humidity")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality at every day present in any series."""
    return S.align_series(daily_counts(spark, data_dir), M, "day", ["readings"])


def resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily grid over the table's day range with forward fill and zero fill."""
    d = daily_means(spark, data_dir)
    grid = join_on_keys(S.day_grid(d, M, "day"), d, M + ["day"], "left")
    out = S.fill_forward(grid, M, "day", "avg_pm2_5", "value_ffill")
    return out.select("municipality", "day", "value_ffill",
                      F.coalesce("avg_pm2_5", F.lit(0.0)).alias("value_zero"))


def resample_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 per municipality on regular grids, gaps filled from either side: live readings by hour,
    historical ones by month and year."""
    live, past = common.metrics(spark, data_dir), common.history(spark, data_dir)
    grids = [S.resample(rows, M, "date", "pm2_5", grid).select(F.lit(grid).alias("grid"), "municipality", "period_start", "value", "value_ffill", "value_bfill")
             for grid, rows in (("hour", live), ("month", past), ("year", past))]
    return grids[0].unionByName(grids[1]).unionByName(grids[2])


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily grid with linear interpolation between known daily means."""
    d = daily_means(spark, data_dir)
    grid = join_on_keys(S.day_grid(d, M, "day"), d, M + ["day"], "left")
    return S.interpolate_linear(grid, M, "day", "avg_pm2_5", "value").select("municipality", "day", "value")


def resample_aggregate(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Mean, median and sum of PM2.5 per municipality in 7-day buckets from the first day,
    empty buckets kept (sum 0, others NULL)."""
    rows = (common.metrics(spark, data_dir).filter(F.col("pm2_5").isNotNull() & F.col("date").isNotNull())
            .withColumn("day", common.day_of()))
    start = rows.agg(F.min("day").alias("_start"))
    bucketed = rows.crossJoin(F.broadcast(start)).withColumn(
        "bucket", F.date_add("_start", (F.floor(F.datediff("day", "_start") / days) * days).cast("int")))
    stats = bucketed.groupBy("municipality", "bucket").agg(F.avg(F.col("pm2_5")).alias("mean"), F.sum(F.col("pm2_5")).alias("sum"))
    med = quantiles(bucketed, ["municipality", "bucket"], "pm2_5", {"median": 0.5}, "midpoint")
    stats = join_on_keys(stats, med, ["municipality", "bucket"], "left")
    grid = S.day_grid(bucketed.select("municipality", F.col("bucket").alias("day")), M, "day", days) \
        .withColumnRenamed("day", "bucket")
    out = join_on_keys(grid, stats, ["municipality", "bucket"], "left")
    return out.select("municipality", "bucket", "mean", "median", F.coalesce("sum", F.lit(0.0)).alias("sum"))


def normalize_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per (municipality, hour of day) cell, min-max scaled and ranked within x."""
    rows = common.metrics(spark, data_dir).filter(F.col("pm2_5").isNotNull())
    cells = rows.groupBy(F.col("municipality").alias("x"), F.hour("date").alias("y")).agg(
        exact_mean("pm2_5").alias("metric"))
    w = Window.partitionBy("x")
    lo, hi = F.min("metric").over(w), F.max("metric").over(w)
    cells = cells.withColumn("scaled", F.when(hi != lo, (F.col("metric") - lo) / (hi - lo)))
    return S.percentile_rank(cells, ["x"], "metric", "pct_rank")


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked daily readings per municipality with running stack tops and shares."""
    aligned = S.align_series(daily_counts(spark, data_dir), M, "day", ["readings"])
    return S.stack_series(aligned, "day", "municipality", "readings")


def overlay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings of every month moved onto the latest month, labelled current, -1, -2..."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    daily = rows.groupBy(common.day_of().alias("day")).agg(F.count(F.lit(1)).alias("readings"))
    latest = daily.agg(F.trunc(F.max("day"), "month").alias("_latest"))
    d = daily.crossJoin(F.broadcast(latest)).withColumn("_month", F.trunc("day", "month"))
    k = F.months_between("_latest", "_month").cast("int")
    fits = F.dayofmonth("day") <= F.dayofmonth(F.last_day("_latest"))
    return d.filter(fits).select(
        F.when(k == 0, "current").otherwise(F.concat(F.lit("-"), k.cast("string"))).alias("period"),
        F.make_date(F.year("_latest"), F.month("_latest"), F.dayofmonth("day")).alias("day"), "readings")


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings relative to each series' first day."""
    d = daily_counts(spark, data_dir).select("municipality", "day", "readings")
    return S.rebase(d, M, "day", "readings", "rebased")


def latest_with_trend(spark: SparkSession, data_dir: str, lag: int = 7) -> DataFrame:
    """Newest daily mean per municipality and its change from the point ``lag`` days earlier."""
    d = daily_means(spark, data_dir).filter(F.col("avg_pm2_5").isNotNull())
    out = S.latest_with_trend(d, M, "day", "avg_pm2_5", lag)
    return out.select("municipality", F.col("day").alias("latest_day"),
                      F.col("avg_pm2_5").alias("latest_value"), "previous_value", "change")


def series_scorecard(spark: SparkSession, data_dir: str, recent: int = 7) -> DataFrame:
    """Per municipality: newest daily count, the one before, change, share of that day's
    total and the mean of the newest ``recent`` points."""
    d = daily_counts(spark, data_dir).select("municipality", "day", "readings")
    w = Window.partitionBy("municipality").orderBy(F.desc("day"))
    ranked = d.withColumn("_rn", F.row_number().over(w))
    per = ranked.groupBy("municipality").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("day"))).alias("latest_day"),
        F.max(F.when(F.col("_rn") == 1, F.col("readings"))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col("readings"))).alias("lagged"),
        F.avg(F.when(F.col("_rn") <= recent, F.col("readings"))).alias("mean_last_7"))
    day_totals = d.groupBy(F.col("day").alias("latest_day")).agg(F.sum("readings").alias("_day_total"))
    out = per.join(day_totals, "latest_day", "left")
    v, p = F.col("latest"), F.col("lagged")
    return out.select("municipality", "latest_day", "latest", "lagged", (v - p).alias("difference"),
                      F.when(p != 0, (v - p) / p).alias("pct_change"),
                      (v / F.col("_day_total")).alias("share"), "mean_last_7")


def join_shifted_interpolated(spark: SparkSession, data_dir: str, delta: str = "1 DAY") -> DataFrame:
    """Hourly series against its copy shifted by one day, interpolated in time."""
    h = hourly_pm25(spark, data_dir).withColumnRenamed("hour", "ts")
    return S.shifted_interpolation(h, M, "ts", "value", delta)


def join_time_offsets(spark: SparkSession, data_dir: str, since: str = "2026-08-01",
                      until: str = "2026-09-01") -> DataFrame:
    """Daily mean PM2.5 in a range with the same metric one week and one calendar month back.

    Each baseline is aggregated over its own shifted range and joined on the single baseline
    day of each current day, so clamped month ends never duplicate rows.
    """
    rows = common.metrics_within(spark, data_dir, (None, None))

    def daily(lo, hi):
        return rows.filter((F.col("day") >= lo) & (F.col("day") < hi)).groupBy("municipality", "day") \
            .agg(F.avg(F.col("pm2_5")).alias("v"))

    lo, hi = F.lit(since).cast("date"), F.lit(until).cast("date")
    cur = daily(lo, hi).withColumnRenamed("v", "avg_pm2_5")
    week = daily(F.date_sub(lo, 7), F.date_sub(hi, 7)).select(
        "municipality", F.date_add("day", 7).alias("day"), F.col("v").alias("avg_pm2_5__1_week_ago"))
    month = daily(F.add_months(lo, -1), F.add_months(hi, -1)).select(
        "municipality", F.col("day").alias("_bday"), F.col("v").alias("avg_pm2_5__1_month_ago"))
    out = join_on_keys(cur, week, ["municipality", "day"], "left")
    out = out.withColumn("_bday", F.add_months("day", -1))
    out = join_on_keys(out, month, ["municipality", "_bday"], "left")
    return out.select("municipality", "day", "avg_pm2_5", "avg_pm2_5__1_week_ago", "avg_pm2_5__1_month_ago")


def top_series(spark: SparkSession, data_dir: str, n: int = 5, since: str = "2026-07-01",
               until: str = "2026-10-01") -> DataFrame:
    """Daily readings and mean PM2.5 of the ``n`` municipalities with most rows in the range.

    The ranking is a bounded top-n; its ``n`` keys are broadcast into a null-safe semi join.
    """
    rows = common.metrics(spark, data_dir, since=since, until=until)
    best = (rows.groupBy("municipality").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc_nulls_last("municipality")).limit(n).select(
                F.col("municipality").alias("_m")))
    kept = rows.join(F.broadcast(best), F.col("municipality").eqNullSafe(F.col("_m")), "left_semi")
    return kept.groupBy("municipality", common.day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col("pm2_5")).alias("avg_pm2_5"))


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality order by sum, min, max and mean of daily means, and by lower-cased name."""
    d = daily_means(spark, data_dir)
    per = d.groupBy("municipality").agg(
        F.sum("avg_pm2_5").alias("sum"), F.min("avg_pm2_5").alias("min"),
        F.max("avg_pm2_5").alias("max"), F.avg("avg_pm2_5").alias("mean"))
    parts = []
    for o in ("sum", "min", "max", "mean"):
        parts.append(per.select(F.lit(o).alias("ordering"), F.row_number().over(Window.orderBy(
            F.desc_nulls_last(o), F.asc_nulls_last("municipality"))).cast("int").alias("position"),
            "municipality"))
    parts.append(per.select(F.lit("name").alias("ordering"), F.row_number().over(Window.orderBy(
        F.asc_nulls_last(F.lower("municipality")), F.asc_nulls_last("municipality"))).cast("int").alias("position"),
        "municipality"))
    return reduce(DataFrame.unionByName, parts)


def _sorted_sensors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    per = common.metrics(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col("pm2_5")).alias("avg_pm2_5"), F.max(F.col("pm2_5")).alias("_max"))
    order = [F.desc_nulls_last("_max"), F.asc_nulls_last("readings"), F.asc_nulls_last("id")]
    return per, order


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors ordered by a hidden metric (largest PM2.5), then readings, then id."""
    per, order = _sorted_sensors(spark, data_dir)
    return S.global_positions(per, order).select("position", "id", "readings", "avg_pm2_5")


def page_rows(spark: SparkSession, data_dir: str, offset: int = 50, limit: int = 25) -> DataFrame:
    """One page (offset, limit) of the sorted sensors, as a bounded top-k."""
    per, order = _sorted_sensors(spark, data_dir)
    top = per.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("position") > offset).select("position", "id", "readings", "avg_pm2_5")


def combine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily mean PM2.5 and historical daily counts on one time axis, tagged by query."""
    a = daily_means(spark, data_dir).withColumn("query", F.lit("A"))
    hist = common.history(spark, data_dir).filter(F.col("date").isNotNull())
    b = hist.groupBy("municipality", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings")).withColumn("query", F.lit("B"))
    both = a.unionByName(b, allowMissingColumns=True)
    return both.select("query", "municipality", "day", "avg_pm2_5", "readings")


def period_over_period(spark: SparkSession, data_dir: str, since: str = "2026-08-01",
                       until: str = "2026-09-01") -> DataFrame:
    """Row count of a range against the range before it and a week, month and year earlier,
    all counted in one scan."""
    lo, hi = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")
    span = F.lit(until).cast("timestamp") - F.lit(since).cast("timestamp")
    ranges = {
        "previous range": (lo - span, lo),
        "month earlier": (F.add_months(lo, -1).cast("timestamp"), F.add_months(hi, -1).cast("timestamp")),
        "week earlier": (lo - F.expr("INTERVAL 7 DAYS"), hi - F.expr("INTERVAL 7 DAYS")),
        "year earlier": (F.add_months(lo, -12).cast("timestamp"), F.add_months(hi, -12).cast("timestamp")),
    }
    d = F.col("date")
    rows = common.metrics_within(spark, data_dir, (lo, hi), *ranges.values()).select("date")
    counts = rows.agg(F.count_if((d >= lo) & (d < hi)).alias("current"),
                      *[F.count_if((d >= a) & (d < b)).alias(f"p{i}") for i, (a, b) in enumerate(ranges.values())])
    stack = ", ".join(f"'{name}', p{i}" for i, name in enumerate(ranges))
    out = counts.selectExpr("current", f"stack({len(ranges)}, {stack}) as (against, previous)")
    c, p = F.col("current"), F.col("previous")
    change = (F.when((c == 0) & (p == 0), 0.0).when(p == 0, 1.0).when(c == 0, -1.0)
              .otherwise((c - p) / F.abs(p)))
    return out.select("against", "current", "previous", change.alias("change"))


def forecast_series(spark: SparkSession, data_dir: str, cutoff: str = "2026-09-01 00:00:00",
                    horizon_days: int = 14) -> DataFrame:
    """Hourly mean PM2.5 per municipality fitted before ``cutoff`` and forecast hourly for
    ``horizon_days`` days, with an 80% interval. Hours without values are left out of the fit."""
    from sensorlens.operators.forecast import forecast_series as fit
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    hourly = rows.groupBy("municipality", epoch_bucket(F.col("date"), 3600).alias("hour")).agg(
        exact_mean("pm2_5").alias("value"))
    return fit(hourly, "municipality", "hour", "value", cutoff, horizon_days * 24, 3600)


# Reference SQL (DuckDB dialect) for series queries over the metrics rows.
_HOURLY = f"""
SELECT municipality, make_timestamp(CAST(floor(epoch_us(date) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       CAST(avg(CAST(pm2_5 AS DECIMAL(38, 10))) AS DOUBLE) AS value
FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""

_DAILY = f"""
SELECT municipality, CAST(date AS DATE) AS day, count(*) AS readings, max(pm2_5) AS max_pm2_5,
       CAST(avg(CAST(pm2_5 AS DECIMAL(38, 10))) AS DOUBLE) AS avg_pm2_5
FROM ({METRICS_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2
"""

ROLLING_STATS_SQL = f"""
WITH h AS ({_HOURLY}),
w AS (SELECT *, count(value) OVER r AS n, avg(value) OVER r AS m, stddev_samp(value) OVER r AS s,
             row_number() OVER (PARTITION BY municipality ORDER BY hour) AS rn
      FROM h WINDOW r AS (PARTITION BY municipality ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))
SELECT municipality, hour, value, CASE WHEN n >= 12 THEN m END AS rolling_mean, CASE WHEN n >= 12 THEN s END AS rolling_std
FROM w WHERE rn >= 12
"""

DIFFERENCE_SQL = f"""
WITH h AS ({_HOURLY})
SELECT municipality, hour, value,
       value - lag(value) OVER (PARTITION BY municipality ORDER BY hour) AS diff_back,
       value - lead(value) OVER (PARTITION BY municipality ORDER BY hour) AS diff_ahead
FROM h
"""

PERCENTILE_RANK_SQL = f"""
WITH h AS ({_HOURLY})
SELECT municipality, hour, value,
       (rank() OVER (PARTITION BY municipality ORDER BY value) + (count(*) OVER (PARTITION BY municipality, value) - 1) / 2.0)
       / count(*) OVER (PARTITION BY municipality) AS pct_rank
FROM h
"""

CONTRIBUTION_SQL = f"""
WITH d AS ({_DAILY})
SELECT municipality, day, readings, readings / sum(readings) OVER (PARTITION BY day) AS share FROM d
"""

CUMULATIVE_SQL = f"""
WITH d AS ({_DAILY})
SELECT municipality, day, readings,
       sum(readings) OVER w AS cum_readings, max(COALESCE(max_pm2_5, 0.0)) OVER w AS cum_max
FROM d WINDOW w AS (PARTITION BY municipality ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COMPARE_METRICS_SQL = f"""
WITH d AS (SELECT municipality, CAST(date AS DATE) AS day, CAST(avg(CAST(pm2_5 AS DECIMAL(38, 10))) AS DOUBLE) AS s,
                  CAST(avg(CAST(humidity AS DECIMAL(38, 10))) AS DOUBLE) AS c
           FROM ({METRICS_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT municipality, day, s - c AS difference__avg_pm2_5__avg_humidity,
       CASE WHEN c <> 0 THEN round_even((s - c) / c, 4) END AS percentage__avg_pm2_5__avg_humidity,
       CASE WHEN c <> 0 THEN round_even(s / c, 4) END AS ratio__avg_pm2_5__avg_humidity
FROM d
"""

TOP_SERIES_SQL = f"""
WITH m AS (SELECT * FROM ({METRICS_SQL}) WHERE date >= TIMESTAMP '2026-07-01' AND date < TIMESTAMP '2026-10-01'),
best AS (SELECT municipality FROM m GROUP BY municipality ORDER BY count(*) DESC, municipality ASC NULLS LAST LIMIT 5)
SELECT municipality, CAST(date AS DATE) AS day, count(*) AS readings, avg(pm2_5) AS avg_pm2_5
FROM m WHERE municipality IN (SELECT municipality FROM best WHERE municipality IS NOT NULL)
   OR (municipality IS NULL AND EXISTS (SELECT 1 FROM best WHERE municipality IS NULL))
GROUP BY 1, 2
"""

PERIOD_OVER_PERIOD_SQL = f"""
WITH m AS ({METRICS_SQL}),
c AS (SELECT count(*) FILTER (WHERE date >= TIMESTAMP '2026-08-01' AND date < TIMESTAMP '2026-09-01') AS cur,
             count(*) FILTER (WHERE date >= TIMESTAMP '2026-07-01' AND date < TIMESTAMP '2026-08-01') AS prev_month,
             count(*) FILTER (WHERE date >= TIMESTAMP '2026-07-25' AND date < TIMESTAMP '2026-08-25') AS prev_week,
             count(*) FILTER (WHERE date >= TIMESTAMP '2025-08-01' AND date < TIMESTAMP '2025-09-01') AS prev_year FROM m),
p AS (SELECT 'previous range' AS against, cur, prev_month AS previous FROM c
      UNION ALL SELECT 'month earlier', cur, prev_month FROM c
      UNION ALL SELECT 'week earlier', cur, prev_week FROM c
      UNION ALL SELECT 'year earlier', cur, prev_year FROM c)
SELECT against, cur AS current, previous,
       CASE WHEN cur = 0 AND previous = 0 THEN 0.0 WHEN previous = 0 THEN 1.0 WHEN cur = 0 THEN -1.0
            ELSE (cur - previous) / abs(previous) END AS change
FROM p
"""

SERIES_SCORECARD_SQL = f"""
WITH d AS (SELECT municipality, day, readings FROM ({_DAILY})),
r AS (SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY day DESC) AS rn FROM d),
p AS (SELECT municipality, max(day) FILTER (WHERE rn = 1) AS latest_day, max(readings) FILTER (WHERE rn = 1) AS latest,
             max(readings) FILTER (WHERE rn = 2) AS lagged, avg(readings) FILTER (WHERE rn <= 7) AS mean_last_7
      FROM r GROUP BY municipality),
t AS (SELECT day, sum(readings) AS total FROM d GROUP BY day)
SELECT p.municipality, p.latest_day, p.latest, p.lagged, p.latest - p.lagged AS difference,
       CASE WHEN p.lagged <> 0 THEN (p.latest - p.lagged) / p.lagged END AS pct_change,
       p.latest / t.total AS share, p.mean_last_7
FROM p LEFT JOIN t ON t.day = p.latest_day
"""

RESAMPLE_AGGREGATE_SQL = f"""
WITH v AS (SELECT municipality, CAST(date AS DATE) AS day, pm2_5 FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL AND date IS NOT NULL),
s AS (SELECT min(day) AS start, max(day) AS stop FROM v),
b AS (SELECT municipality, CAST(start + INTERVAL (CAST(floor(date_diff('day', start, day) / 7) * 7 AS INTEGER)) DAY AS DATE) AS bucket, pm2_5 FROM v, s),
stats AS (SELECT municipality, bucket, avg(pm2_5) AS mean, quantile_cont(pm2_5, 0.5) AS median, sum(pm2_5) AS sum FROM b GROUP BY 1, 2),
grid AS (SELECT DISTINCT v.municipality, CAST(g.bucket AS DATE) AS bucket FROM v, s,
         generate_series(CAST(s.start AS TIMESTAMP), CAST(s.start + INTERVAL (CAST(floor(date_diff('day', s.start, s.stop) / 7) * 7 AS INTEGER)) DAY AS TIMESTAMP), INTERVAL 7 DAY) g(bucket))
SELECT grid.municipality, grid.bucket, stats.mean, stats.median, COALESCE(stats.sum, 0.0) AS sum
FROM grid LEFT JOIN stats ON grid.municipality IS NOT DISTINCT FROM stats.municipality AND grid.bucket = stats.bucket
"""

ALIGN_SERIES_SQL = f"""
WITH d AS ({_DAILY}),
g AS (SELECT m.municipality, t.day FROM (SELECT DISTINCT municipality FROM d) m, (SELECT DISTINCT day FROM d) t)
SELECT g.municipality, g.day, d.readings FROM g
LEFT JOIN d ON g.municipality IS NOT DISTINCT FROM d.municipality AND g.day = d.day
"""

STACK_SERIES_SQL = f"""
WITH a AS ({ALIGN_SERIES_SQL})
SELECT municipality, day, readings,
       sum(COALESCE(readings, 0)) OVER (PARTITION BY day ORDER BY municipality ASC NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stack_top,
       COALESCE(readings / sum(COALESCE(readings, 0)) OVER (PARTITION BY day), 0.0) AS share
FROM a
"""

REBASE_SERIES_SQL = f"""
WITH d AS ({_DAILY})
SELECT municipality, day, readings,
       readings / first_value(readings) OVER (PARTITION BY municipality ORDER BY day) - 1 AS rebased
FROM d
"""

RESAMPLE_FILL_SQL = f"""
WITH d AS (SELECT municipality, day, avg_pm2_5 FROM ({_DAILY})),
r AS (SELECT min(day) AS a, max(day) AS b FROM d),
g AS (SELECT m.municipality, CAST(t.day AS DATE) AS day
      FROM (SELECT DISTINCT municipality FROM d) m, r, generate_series(CAST(r.a AS TIMESTAMP), CAST(r.b AS TIMESTAMP), INTERVAL 1 DAY) t(day)),
j AS (SELECT g.municipality, g.day, d.avg_pm2_5 FROM g
      LEFT JOIN d ON g.municipality IS NOT DISTINCT FROM d.municipality AND g.day = d.day)
SELECT municipality, day,
       last_value(avg_pm2_5 IGNORE NULLS) OVER (PARTITION BY municipality ORDER BY day
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_ffill,
       COALESCE(avg_pm2_5, 0.0) AS value_zero
FROM j
"""

NORMALIZE_HEATMAP_SQL = f"""
WITH c AS (SELECT municipality AS x, CAST(hour(date) AS INTEGER) AS y,
                  CAST(avg(CAST(pm2_5 AS DECIMAL(38, 10))) AS DOUBLE) AS metric
           FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL GROUP BY 1, 2)
SELECT x, y, metric,
       CASE WHEN max(metric) OVER (PARTITION BY x) <> min(metric) OVER (PARTITION BY x)
            THEN (metric - min(metric) OVER (PARTITION BY x)) / (max(metric) OVER (PARTITION BY x) - min(metric) OVER (PARTITION BY x)) END AS scaled,
       (rank() OVER (PARTITION BY x ORDER BY metric) + (count(*) OVER (PARTITION BY x, metric) - 1) / 2.0)
         / count(*) OVER (PARTITION BY x) AS pct_rank
FROM c
"""

OVERLAY_PERIODS_SQL = f"""
WITH d AS (SELECT CAST(date AS DATE) AS day, count(*) AS readings FROM ({METRICS_SQL}) WHERE date IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', max(day)) AS DATE) AS latest FROM d),
k AS (SELECT d.*, l.latest, CAST(date_diff('month', CAST(date_trunc('month', d.day) AS DATE), l.latest) AS INTEGER) AS k FROM d, l)
SELECT CASE WHEN k = 0 THEN 'current' ELSE '-' || CAST(k AS VARCHAR) END AS period,
       make_date(year(latest), month(latest), day(day)) AS day, readings
FROM k WHERE day(day) <= day(last_day(latest))
"""

ROLLING_WEIGHTED_SQL = f"""
WITH h AS ({_HOURLY})
SELECT municipality, hour, value,
       (1 * lag(value, 2) OVER w + 2 * lag(value, 1) OVER w + 3 * value) / 6.0 AS weighted_mean
FROM h WINDOW w AS (PARTITION BY municipality ORDER BY hour)
"""

LATEST_WITH_TREND_SQL = f"""
WITH d AS (SELECT municipality, day, avg_pm2_5 FROM ({_DAILY}) WHERE avg_pm2_5 IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY day DESC) AS rn FROM d),
p AS (SELECT municipality, max(day) FILTER (WHERE rn = 1) AS latest_day, max(avg_pm2_5) FILTER (WHERE rn = 1) AS latest_value,
             max(avg_pm2_5) FILTER (WHERE rn = 8) AS previous_value FROM r GROUP BY municipality)
SELECT municipality, latest_day, latest_value, previous_value,
       CASE WHEN previous_value IS NULL OR previous_value = 0 THEN 0.0
            ELSE (latest_value - previous_value) / abs(previous_value) END AS change
FROM p
"""

_SENSOR_ORDER = f"""
SELECT id, count(*) AS readings, avg(pm2_5) AS avg_pm2_5, max(pm2_5) AS mx FROM ({METRICS_SQL}) GROUP BY id
"""

SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY mx DESC NULLS LAST, readings ASC, id ASC) AS position, id, readings, avg_pm2_5
FROM ({_SENSOR_ORDER})
"""

PAGE_ROWS_SQL = f"""
SELECT * FROM ({SORT_ROWS_SQL}) WHERE position > 50 AND position <= 75
"""

RANK_SERIES_SQL = f"""
WITH p AS (SELECT municipality, sum(avg_pm2_5) AS s, min(avg_pm2_5) AS mn, max(avg_pm2_5) AS mx, avg(avg_pm2_5) AS a
           FROM ({_DAILY}) GROUP BY municipality)
SELECT 'sum' AS ordering, CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, municipality ASC NULLS LAST) AS INTEGER) AS position, municipality FROM p
UNION ALL SELECT 'min', CAST(row_number() OVER (ORDER BY mn DESC NULLS LAST, municipality ASC NULLS LAST) AS INTEGER), municipality FROM p
UNION ALL SELECT 'max', CAST(row_number() OVER (ORDER BY mx DESC NULLS LAST, municipality ASC NULLS LAST) AS INTEGER), municipality FROM p
UNION ALL SELECT 'mean', CAST(row_number() OVER (ORDER BY a DESC NULLS LAST, municipality ASC NULLS LAST) AS INTEGER), municipality FROM p
UNION ALL SELECT 'name', CAST(row_number() OVER (ORDER BY lower(municipality) ASC NULLS LAST, municipality ASC NULLS LAST) AS INTEGER), municipality FROM p
"""

COMBINE_SERIES_SQL = f"""
SELECT 'A' AS query, municipality, day, avg_pm2_5, CAST(NULL AS BIGINT) AS readings FROM ({_DAILY})
UNION ALL
SELECT 'B', municipality, CAST(date AS DATE), NULL, count(*) FROM ({HISTORY_SQL}) WHERE date IS NOT NULL GROUP BY 2, 3
"""

JOIN_TIME_OFFSETS_SQL = f"""
WITH m AS (SELECT municipality, CAST(date AS DATE) AS day, pm2_5 FROM ({METRICS_SQL})),
cur AS (SELECT municipality, day, avg(pm2_5) AS v FROM m WHERE day >= DATE '2026-08-01' AND day < DATE '2026-09-01' GROUP BY 1, 2),
wk AS (SELECT municipality, day, avg(pm2_5) AS v FROM m WHERE day >= DATE '2026-07-25' AND day < DATE '2026-08-25' GROUP BY 1, 2),
mo AS (SELECT municipality, day, avg(pm2_5) AS v FROM m WHERE day >= DATE '2026-07-01' AND day < DATE '2026-08-01' GROUP BY 1, 2)
SELECT cur.municipality, cur.day, cur.v AS avg_pm2_5, wk.v AS avg_pm2_5__1_week_ago, mo.v AS avg_pm2_5__1_month_ago
FROM cur
LEFT JOIN wk ON wk.municipality IS NOT DISTINCT FROM cur.municipality AND wk.day = cur.day - INTERVAL 7 DAY
LEFT JOIN mo ON mo.municipality IS NOT DISTINCT FROM cur.municipality AND mo.day = CAST(cur.day - INTERVAL 1 MONTH AS DATE)
"""

RESAMPLE_LINEAR_SQL = f"""
WITH g AS (SELECT municipality, day, value_zero, avg_pm2_5 FROM (
             SELECT f.*, d.avg_pm2_5 FROM ({RESAMPLE_FILL_SQL}) f
             LEFT JOIN ({_DAILY}) d ON f.municipality IS NOT DISTINCT FROM d.municipality AND f.day = d.day)),
k AS (SELECT municipality, day, avg_pm2_5,
             last_value(CASE WHEN avg_pm2_5 IS NOT NULL THEN day END IGNORE NULLS) OVER b AS d0,
             last_value(avg_pm2_5 IGNORE NULLS) OVER b AS v0,
             last_value(CASE WHEN avg_pm2_5 IS NOT NULL THEN day END IGNORE NULLS) OVER a AS d1,
             last_value(avg_pm2_5 IGNORE NULLS) OVER a AS v1
      FROM g
      WINDOW b AS (PARTITION BY municipality ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             a AS (PARTITION BY municipality ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT municipality, day,
       CASE WHEN avg_pm2_5 IS NOT NULL THEN avg_pm2_5
            WHEN d0 IS NULL OR d1 IS NULL THEN NULL
            ELSE v0 + (v1 - v0) * date_diff('day', d0, day) / date_diff('day', d0, d1) END AS value
FROM k
"""

JOIN_SHIFTED_INTERPOLATED_SQL = f"""
WITH h AS (SELECT municipality, hour AS ts, value FROM ({_HOURLY})),
s AS (SELECT municipality, ts + INTERVAL 1 DAY AS sts, value AS sv FROM h),
b AS (SELECT h.*, s.sts AS t0, s.sv AS v0 FROM h ASOF LEFT JOIN s
      ON h.municipality IS NOT DISTINCT FROM s.municipality AND h.ts >= s.sts),
a AS (SELECT b.*, s.sts AS t1, s.sv AS v1 FROM b ASOF LEFT JOIN (SELECT municipality, sts, sv FROM s) s
      ON b.municipality IS NOT DISTINCT FROM s.municipality AND b.ts <= s.sts),
v AS (SELECT municipality, ts, value,
             CASE WHEN t0 = ts THEN v0 WHEN t1 = ts THEN v1
                  WHEN t0 IS NOT NULL AND t1 IS NOT NULL
                  THEN v0 + (v1 - v0) * (epoch_us(ts) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS shifted_value
      FROM a),
r AS (SELECT *, min(CASE WHEN shifted_value IS NOT NULL THEN ts END) OVER (PARTITION BY municipality) AS lo,
             max(CASE WHEN shifted_value IS NOT NULL THEN ts END) OVER (PARTITION BY municipality) AS hi FROM v)
SELECT municipality, ts, value, shifted_value, value - shifted_value AS diff FROM r WHERE ts >= lo AND ts <= hi
"""


def _grid_sql(grid: str, rows: str) -> str:
    return f"""
SELECT '{grid}' AS grid, g.municipality, g.period_start, v.value,
       last_value(v.value IGNORE NULLS) OVER (PARTITION BY g.municipality ORDER BY g.period_start) AS value_ffill,
       first_value(v.value IGNORE NULLS) OVER (PARTITION BY g.municipality ORDER BY g.period_start
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value_bfill
FROM (SELECT municipality, unnest(generate_series(a, b, INTERVAL 1 {grid})) AS period_start
      FROM (SELECT DISTINCT municipality FROM ({rows}) WHERE date IS NOT NULL),
           (SELECT date_trunc('{grid}', min(date)) AS a, date_trunc('{grid}', max(date)) AS b FROM ({rows}))) g
LEFT JOIN (SELECT municipality, date_trunc('{grid}', date) AS period_start, CAST(avg(CAST(pm2_5 AS DECIMAL(38, 10))) AS DOUBLE) AS value
           FROM ({rows}) GROUP BY 1, 2) v
  ON g.municipality IS NOT DISTINCT FROM v.municipality AND g.period_start = v.period_start"""


RESAMPLE_GRIDS_SQL = " UNION ALL ".join([_grid_sql("hour", METRICS_SQL), _grid_sql("month", HISTORY_SQL), _grid_sql("year", HISTORY_SQL)])
