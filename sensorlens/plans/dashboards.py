"""Dashboard queries over the processed sensor outputs: metrics, reports and statistics.

Each function answers one chart's question for a data folder and returns a lazy DataFrame.
Constants in signatures are the chart's settings; callers override them as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import pm25_band
from sensorlens.operators import aggregates as A
from sensorlens.operators.aggregates import join_on_keys
from sensorlens.operators.sensors import attach_region_code
from sensorlens.plans import common
from sensorlens.plans.pipelines import METRICS_SQL, STATUS_SQL
from sensorlens.session import scratch_path


def aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct sensors, sum, mean, min and max of PM2.5 by municipality."""
    return A.aggregate_metrics(common.metrics(spark, data_dir), ["municipality"], {
        "readings": F.count(F.lit(1)), "sensors": F.count_distinct("id"),
        "sum_pm2_5": F.sum(F.col("pm2_5")), "avg_pm2_5": F.avg(F.col("pm2_5")), "min_pm2_5": F.min(F.col("pm2_5")),
        "max_pm2_5": F.max(F.col("pm2_5"))})


def expression_metrics(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Saved SQL metrics by municipality, kept when the group has at least ``min_rows`` rows."""
    return A.expression_metrics(common.metrics(spark, data_dir), ["municipality"], {
        "unhealthy_readings": "count_if(pm2_5 >= 35.5)",
        "avg_humidity": "avg(humidity)",
        "spread": "max(pm2_5) - min(pm2_5)",
    }, having=f"count(1) >= {int(min_rows)}")


def time_series(spark: SparkSession, data_dir: str,
                grains: tuple[str, ...] = ("PT15M", "P1W_SUNDAY", "P1M")) -> DataFrame:
    """Readings and mean PM2.5 per time bucket and municipality at several grains."""
    out = A.time_series(common.metrics(spark, data_dir), "date", list(grains), ["municipality"],
                        {"readings": F.count(F.lit(1)), "avg_pm2_5": F.avg(F.col("pm2_5"))})
    return out.select("grain", "municipality", "bucket", "readings", "avg_pm2_5")


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive PM2.5 statistics per municipality with exact median and 75th percentile."""
    out = A.summary_statistics(common.metrics(spark, data_dir), ["municipality"], "pm2_5",
                               {"median": 0.5, "p75": 0.75})
    return out.select("municipality", "count", "count_nonzero", "sum", "mean", "min", "max",
                      "median", "p75", "std", "var")


def approximate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct sensors and PM2.5 quantiles per municipality (bounded memory)."""
    return common.metrics(spark, data_dir).groupBy("municipality").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("id", 0.02).alias("approx_sensors"),
        F.percentile_approx(F.col("pm2_5"), 0.5, 10000).alias("approx_median"),
        F.percentile_approx(F.col("pm2_5"), 0.95, 10000).alias("approx_p95"))


def distinct_values(spark: SparkSession, data_dir: str, search: str = "ar", limit: int = 10
                    ) -> DataFrame:
    """Filter-box values: municipalities containing ``search`` (any case), by row count."""
    pattern = "%" + search.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    vals = (common.metrics(spark, data_dir).filter(F.col("municipality").ilike(pattern))
            .groupBy("municipality").agg(F.count(F.lit(1)).alias("readings")))
    top = vals.orderBy(F.desc("readings"), F.asc("municipality")).limit(limit)
    return top.select(F.row_number().over(
        Window.orderBy(F.desc("readings"), F.asc("municipality"))).cast("int").alias("rank"),
        "municipality", "readings")


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the numeric and time columns, for range filters and extents."""
    m = common.metrics(spark, data_dir).agg(
        *[F.min(c).cast("double").alias(f"min_{c}") for c in ("pm2_5", "humidity", "temperature", "pressure")],
        *[F.max(c).cast("double").alias(f"max_{c}") for c in ("pm2_5", "humidity", "temperature", "pressure")],
        F.min(F.unix_micros("date") / 1e6).alias("min_date"), F.max(F.unix_micros("date") / 1e6).alias("max_date"))
    r = common.registry(spark, data_dir).agg(
        *[F.min(c).alias(f"min_{c}") for c in ("latitude", "longitude")],
        *[F.max(c).alias(f"max_{c}") for c in ("latitude", "longitude")])
    both = m.crossJoin(r)
    cols = ["pm2_5", "humidity", "temperature", "pressure", "date", "latitude", "longitude"]
    stack = ", ".join(f"'{c}', min_{c}, max_{c}" for c in cols)
    return both.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, min_value, max_value)")


def result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of groups and rows of the (municipality, day) grouping."""
    groups = (common.metrics(spark, data_dir).groupBy("municipality", common.day_of().alias("day"))
              .agg(F.count(F.lit(1)).alias("n")))
    return groups.agg(F.count(F.lit(1)).alias("groups"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("readings"))


def summary_table(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top municipalities by readings with percentage column and a totals row over all rows."""
    rows = common.metrics(spark, data_dir)
    groups = rows.groupBy("municipality").agg(F.count(F.lit(1)).alias("readings"),
                                              F.sum(F.col("pm2_5")).alias("sum_pm2_5"))
    order = [F.desc("readings"), F.asc_nulls_last("municipality")]
    kept = groups.orderBy(*order).limit(top)
    kept = kept.withColumn("pct_readings", F.col("readings") / F.sum("readings").over(Window.partitionBy()))
    totals = rows.agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("pm2_5")).alias("sum_pm2_5"))
    totals = totals.select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("municipality"),
                           "readings", "sum_pm2_5", F.lit(None).cast("double").alias("pct_readings"))
    return kept.select(F.lit(False).alias("is_total"), "municipality", "readings", "sum_pm2_5",
                       "pct_readings").unionByName(totals)


def drill_by(spark: SparkSession, data_dir: str, place: str = "Vila Açaí") -> DataFrame:
    """Rows of one municipality cell regrouped by sensor."""
    return (common.metrics(spark, data_dir).filter(F.col("municipality") == place)
            .groupBy("id").agg(F.count(F.lit(1)).alias("readings"), F.avg(F.col("pm2_5")).alias("avg_pm2_5")))


def _with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", pm25_band(F.col("pm2_5")))


def calculated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings by municipality, calculated PM2.5 band and calculated hour of day."""
    rows = common.metrics(spark, data_dir).withColumns({
        "band": pm25_band(F.col("pm2_5")), "hour": F.hour("date")})
    return rows.groupBy("municipality", "band", "hour").agg(F.count(F.lit(1)).alias("readings"))


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly readings per (municipality, band) series named 'readings, <municipality>, <band>'."""
    rows = _with_band(common.metrics(spark, data_dir)).filter(F.col("date").isNotNull())
    counts = rows.groupBy(F.trunc(F.to_date("date"), "month").alias("month"), "municipality", "band") \
        .agg(F.count(F.lit(1)).alias("value"))
    return counts.select("month", F.concat_ws(", ", F.lit("readings"), _escape_commas("municipality"),
                                              _escape_commas("band")).alias("series"), "value")


def _escape_commas(name: str):
    # A comma inside a series name part is written as a backslash and a comma.
    return F.replace(F.col(name), F.lit(","), F.lit("\\,"))


def pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of municipality by band with subtotals and grand total (grouping sets)."""
    rows = _with_band(common.metrics(spark, data_dir))
    out = A.cross_tab_subtotals(rows, ["municipality"], ["band"], {
        "readings": F.count(F.lit(1)), "avg_pm2_5": F.avg(F.col("pm2_5"))})
    return out.select("municipality", "band", "municipality_total", "band_total", "readings", "avg_pm2_5")


#: Column suffix of each channel status in the monthly status table.
STATUS_SUFFIXES = {"Normal": "normal", "Medidor A desativado": "a_off", "Medidor B desativado": "b_off", "Desativado": "off"}


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean wifi of each channel status side by side, per municipality and month."""
    rows = common.status(spark, data_dir).filter("date IS NOT NULL") \
        .withColumn("month", F.trunc("date", "month"))
    wide = A.pivot_metrics(rows, ["municipality", "month"], "status",
                             {"readings": F.count("status"), "avg_wifi": F.avg("wifi")},
                             values=list(STATUS_SUFFIXES), drop_missing=False)
    return wide.select("municipality", "month",
                       *[F.col(f"`{name}, {status}`").alias(f"{name}_{suffix}")
                         for name in ("readings", "avg_wifi") for status, suffix in STATUS_SUFFIXES.items()])


def pivot_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts as fractions of the grand, row and column totals."""
    rows = _with_band(common.metrics(spark, data_dir))
    cube = rows.cube("municipality", "band").agg(
        F.count(F.lit(1)).alias("readings"), F.grouping_id().alias("_gid"))
    cells = cube.filter("_gid = 0").drop("_gid")
    row_tot = cube.filter("_gid = 1").select("municipality", F.col("readings").alias("_row"))
    col_tot = cube.filter("_gid = 2").select("band", F.col("readings").alias("_col"))
    grand = cube.filter("_gid = 3").select(F.col("readings").alias("_all"))
    out = A.join_on_keys(A.join_on_keys(cells, row_tot, ["municipality"]), col_tot, ["band"])
    out = out.crossJoin(F.broadcast(grand))
    return out.select("municipality", "band", "readings",
                      (F.col("readings") / F.col("_all")).alias("of_total"),
                      (F.col("readings") / F.col("_row")).alias("of_row"),
                      (F.col("readings") / F.col("_col")).alias("of_column"))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot of PM2.5 per municipality: midpoint quartiles, Tukey whiskers, outliers."""
    return A.box_statistics(common.metrics(spark, data_dir), ["municipality"], "pm2_5")


WHISKERS = {"min/max": (0, 100), "2/98 percentiles": (2, 98), "9/91 percentiles": (9, 91)}


def box_whiskers(spark: SparkSession, data_dir: str, outliers_path: str | None = None) -> DataFrame:
    """Whiskers of PM2.5 per municipality by minimum and maximum and by percentiles, with the number of
    readings beyond them. The values beyond are written to ``outliers_path`` (by default a scratch table)."""
    whiskers, beyond = A.percentile_whiskers(common.metrics(spark, data_dir), ["municipality"], "pm2_5", WHISKERS)
    path = outliers_path or scratch_path(spark, "outliers")
    beyond.write.parquet(path)
    keys = ["municipality", "whisker"]
    counted = spark.read.schema(beyond.schema).parquet(path).groupBy(*keys).agg(F.sum("readings").alias("outliers"))
    return join_on_keys(whiskers, counted, keys, "left").select(*keys, "whisker_low", "whisker_high", F.coalesce("outliers", F.lit(0)).alias("outliers"))


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width PM2.5 histogram per municipality over the global value range."""
    return A.histogram(common.metrics(spark, data_dir), ["municipality"], "pm2_5", bins)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at every level of municipality -> sensor, with shares of parent and total."""
    out = A.hierarchy_rollup(common.metrics(spark, data_dir), ["municipality", "id"],
                             {"avg_pm2_5": F.avg(F.col("pm2_5"))})
    return out.select("level", "municipality", "id", "readings", "share_of_parent", "share_of_total",
                      "avg_pm2_5")


def _hierarchy_nodes_by_day(rows: DataFrame) -> DataFrame:
    """Row counts per hierarchy node (root, municipality, municipality+id) and day."""
    rolled = rows.rollup("day", "municipality", "id").agg(
        F.count(F.lit(1)).alias("readings"), F.grouping_id().alias("_gid"))
    rolled = rolled.filter(F.col("_gid") < 4)  # day always grouped
    level = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.withColumn("level", level.cast("int")).drop("_gid")


def hierarchy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count change of every hierarchy node between the first and last day of the data."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull()).withColumn("day", common.day_of())
    bounds = rows.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    edge = rows.crossJoin(F.broadcast(bounds)).filter(
        (F.col("day") == F.col("_first")) | (F.col("day") == F.col("_last")))
    nodes = edge.withColumns({"_is_first": F.col("day") == F.col("_first"),
                              "_is_last": F.col("day") == F.col("_last")})
    rolled = nodes.rollup("municipality", "id").agg(
        F.count_if("_is_first").alias("first_value"), F.count_if("_is_last").alias("last_value"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    f, l_ = F.col("first_value"), F.col("last_value")
    return rolled.select(level.cast("int").alias("level"), "municipality", "id", "first_value", "last_value",
                         (l_ - f).alias("difference"),
                         F.when(f != 0, l_ / f).alias("factor"),
                         F.when(f != 0, (l_ - f) / f).alias("percent"))


def hierarchy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily readings for every hierarchy node, over the data's whole day range."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull()).withColumn("day", common.day_of())
    counts = _hierarchy_nodes_by_day(rows)
    nodes = counts.select("level", "municipality", "id").distinct()
    days = rows.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    grid = nodes.crossJoin(F.broadcast(days))
    out = A.join_on_keys(grid, counts, ["level", "municipality", "id", "day"], "left")
    return out.select("level", "municipality", "id", "day",
                      F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"))


def calendar_heatmap(spark: SparkSession, data_dir: str, since: str = "2026-06-01",
                     until: str = "2026-09-01") -> DataFrame:
    """Readings and mean PM2.5 per day within each month of [since, until)."""
    rows = common.metrics(spark, data_dir, since=since, until=until)
    daily = rows.groupBy(common.day_of().alias("day")).agg(F.count(F.lit(1)).alias("readings"),
                                                            F.avg(F.col("pm2_5")).alias("avg_pm2_5"))
    return daily.select(F.trunc("day", "month").alias("month"), "day", "readings", "avg_pm2_5")


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality by band counts, with row shares and categories ranked by total."""
    rows = _with_band(common.metrics(spark, data_dir)).select(
        F.coalesce("municipality", F.lit("<NULL>")).alias("category"),
        F.coalesce("band", F.lit("<NULL>")).alias("breakdown"))
    cells = rows.groupBy("category", "breakdown").agg(F.count(F.lit(1)).alias("readings"))
    totals = cells.groupBy("category").agg(F.sum("readings").alias("_total"))
    ranked = totals.withColumn("category_rank", F.row_number().over(
        Window.orderBy(F.desc("_total"), F.asc("category"))).cast("int"))
    out = cells.join(ranked, "category")
    return out.select("category", "breakdown", "readings", (F.col("readings") / F.col("_total")).alias("share"),
                      "category_rank")


def region_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and readings per region code, for a regional map."""
    rows = attach_region_code(common.metrics(spark, data_dir), common.place_codes(spark, data_dir))
    return (rows.filter(F.col("iso_code").isNotNull()).groupBy(F.col("iso_code").alias("country_id"))
            .agg(F.avg(F.col("pm2_5")).alias("avg_pm2_5"), F.count(F.lit(1)).alias("readings")))


# Reference SQL (DuckDB dialect) for aggregates over the metrics rows.
AGGREGATE_METRICS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT municipality, count(*) AS readings, count(DISTINCT id) AS sensors, sum(pm2_5) AS sum_pm2_5,
       avg(pm2_5) AS avg_pm2_5, min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5
FROM m GROUP BY municipality
"""

EXPRESSION_METRICS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT municipality, count(*) FILTER (WHERE pm2_5 >= 35.5) AS unhealthy_readings,
       avg(humidity) AS avg_humidity, max(pm2_5) - min(pm2_5) AS spread
FROM m GROUP BY municipality HAVING count(*) >= 100
"""

CALCULATED_COLUMNS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT municipality,
       CASE WHEN pm2_5 < 12 THEN 'good' WHEN pm2_5 < 35.5 THEN 'moderate' WHEN pm2_5 >= 35.5 THEN 'unhealthy' END AS band,
       CAST(hour(date) AS INTEGER) AS hour, count(*) AS readings
FROM m GROUP BY 1, 2, 3
"""

RESULT_COUNT_SQL = f"""
WITH m AS ({METRICS_SQL}),
g AS (SELECT municipality, CAST(date AS DATE) AS day, count(*) AS n FROM m GROUP BY 1, 2)
SELECT count(*) AS groups, CAST(COALESCE(sum(n), 0) AS BIGINT) AS readings FROM g
"""

DRILL_BY_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT id, count(*) AS readings, avg(pm2_5) AS avg_pm2_5 FROM m WHERE municipality = 'Vila Açaí' GROUP BY id
"""

REGION_METRIC_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT p.iso_code AS country_id, avg(m.pm2_5) AS avg_pm2_5, count(*) AS readings
FROM m JOIN place_codes p ON m.municipality = p.municipality GROUP BY p.iso_code
"""

TIME_SERIES_SQL = f"""
WITH m AS ({METRICS_SQL} ), d AS (SELECT * FROM m WHERE date IS NOT NULL),
b AS (
  SELECT 'PT15M' AS grain, municipality, make_timestamp(CAST(floor(epoch_us(date) / 900000000) AS BIGINT) * 900000000) AS bucket, pm2_5 FROM d
  UNION ALL SELECT 'P1W_SUNDAY', municipality, date_trunc('week', date + INTERVAL 1 DAY) - INTERVAL 1 DAY, pm2_5 FROM d
  UNION ALL SELECT 'P1M', municipality, date_trunc('month', date), pm2_5 FROM d)
SELECT grain, municipality, CAST(bucket AS TIMESTAMP) AS bucket, count(*) AS readings, avg(pm2_5) AS avg_pm2_5
FROM b GROUP BY 1, 2, 3
"""

SUMMARY_TABLE_SQL = f"""
WITH m AS ({METRICS_SQL}),
g AS (SELECT municipality, count(*) AS readings, sum(pm2_5) AS sum_pm2_5 FROM m GROUP BY municipality),
top AS (SELECT * FROM g ORDER BY readings DESC, municipality ASC NULLS LAST LIMIT 10)
SELECT false AS is_total, municipality, readings, sum_pm2_5, readings / sum(readings) OVER () AS pct_readings FROM top
UNION ALL
SELECT true, NULL, count(*), sum(pm2_5), NULL FROM m
"""

DISTINCT_VALUES_SQL = f"""
WITH m AS ({METRICS_SQL}),
v AS (SELECT municipality, count(*) AS readings FROM m WHERE municipality ILIKE '%ar%' GROUP BY municipality)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, municipality ASC) AS INTEGER) AS rank, municipality, readings
FROM v ORDER BY readings DESC, municipality ASC LIMIT 10
"""

PIVOT_FRACTIONS_SQL = f"""
WITH m AS ({METRICS_SQL}),
b AS (SELECT municipality, CASE WHEN pm2_5 < 12 THEN 'good' WHEN pm2_5 < 35.5 THEN 'moderate'
                                WHEN pm2_5 >= 35.5 THEN 'unhealthy' END AS band FROM m),
c AS (SELECT municipality, band, count(*) AS readings FROM b GROUP BY municipality, band)
SELECT municipality, band, readings,
       readings / sum(readings) OVER () AS of_total,
       readings / sum(readings) OVER (PARTITION BY municipality) AS of_row,
       readings / sum(readings) OVER (PARTITION BY band) AS of_column
FROM c
"""

CALENDAR_HEATMAP_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date AS DATE) AS day, count(*) AS readings,
       avg(pm2_5) AS avg_pm2_5
FROM m WHERE date >= TIMESTAMP '2026-06-01' AND date < TIMESTAMP '2026-09-01' GROUP BY 1, 2
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH m AS ({METRICS_SQL}),
b AS (SELECT COALESCE(municipality, '<NULL>') AS category,
             COALESCE(CASE WHEN pm2_5 < 12 THEN 'good' WHEN pm2_5 < 35.5 THEN 'moderate'
                           WHEN pm2_5 >= 35.5 THEN 'unhealthy' END, '<NULL>') AS breakdown FROM m),
c AS (SELECT category, breakdown, count(*) AS readings FROM b GROUP BY 1, 2),
t AS (SELECT category, sum(readings) AS total FROM c GROUP BY 1),
r AS (SELECT category, total, CAST(row_number() OVER (ORDER BY total DESC, category ASC) AS INTEGER) AS category_rank FROM t)
SELECT c.category, c.breakdown, c.readings, c.readings / r.total AS share, r.category_rank
FROM c JOIN r ON c.category = r.category
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH m AS ({METRICS_SQL}),
n AS (
  SELECT 0 AS level, NULL AS municipality, NULL AS id, count(*) AS readings, avg(pm2_5) AS avg_pm2_5 FROM m
  UNION ALL SELECT 1, municipality, NULL, count(*), avg(pm2_5) FROM m GROUP BY municipality
  UNION ALL SELECT 2, municipality, id, count(*), avg(pm2_5) FROM m GROUP BY municipality, id),
tot AS (SELECT readings AS total FROM n WHERE level = 0)
SELECT n.level, n.municipality, n.id, n.readings,
       CASE WHEN n.level = 0 THEN 1.0
            WHEN n.level = 1 THEN n.readings / tot.total
            ELSE n.readings / (SELECT p.readings FROM n p WHERE p.level = 1 AND p.municipality IS NOT DISTINCT FROM n.municipality) END AS share_of_parent,
       n.readings / tot.total AS share_of_total, n.avg_pm2_5
FROM n, tot
"""

SUMMARY_STATISTICS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT municipality, count(*) AS count, count(pm2_5) FILTER (WHERE pm2_5 <> 0) AS count_nonzero,
       sum(pm2_5) AS sum, avg(pm2_5) AS mean, min(pm2_5) AS min, max(pm2_5) AS max,
       quantile_cont(pm2_5, 0.5) AS median, quantile_cont(pm2_5, 0.75) AS p75,
       stddev_pop(pm2_5) AS std, var_pop(pm2_5) AS var
FROM m GROUP BY municipality
"""

BOX_STATISTICS_SQL = f"""
WITH v AS (SELECT municipality, pm2_5 AS v FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL),
o AS (SELECT municipality, v, row_number() OVER (PARTITION BY municipality ORDER BY v) - 1 AS pos,
             count(*) OVER (PARTITION BY municipality) AS n FROM v),
q AS (SELECT municipality, count(*) AS count, avg(v) AS mean,
             (max(v) FILTER (WHERE pos = floor((n - 1) * 0.25)) + max(v) FILTER (WHERE pos = ceil((n - 1) * 0.25))) / 2 AS q1,
             (max(v) FILTER (WHERE pos = floor((n - 1) * 0.5)) + max(v) FILTER (WHERE pos = ceil((n - 1) * 0.5))) / 2 AS median,
             (max(v) FILTER (WHERE pos = floor((n - 1) * 0.75)) + max(v) FILTER (WHERE pos = ceil((n - 1) * 0.75))) / 2 AS q3
      FROM o GROUP BY municipality),
f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.municipality, f.count, f.mean, f.q1, f.median, f.q3,
       min(v.v) FILTER (WHERE v.v BETWEEN f.lo AND f.hi) AS whisker_low,
       max(v.v) FILTER (WHERE v.v BETWEEN f.lo AND f.hi) AS whisker_high,
       COALESCE(list_sort(list(v.v) FILTER (WHERE v.v < f.lo OR v.v > f.hi)), []) AS outliers
FROM f JOIN v ON f.municipality IS NOT DISTINCT FROM v.municipality
GROUP BY f.municipality, f.count, f.mean, f.q1, f.median, f.q3
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT municipality, pm2_5 AS v FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
binned AS (SELECT municipality,
                  CAST(least(CASE WHEN hi = lo THEN 0 ELSE floor((v - lo) / ((hi - lo) / 20)) END, 19) AS INTEGER) AS bin
           FROM v, b),
c AS (SELECT municipality, bin, count(*) AS n FROM binned GROUP BY 1, 2),
grid AS (SELECT DISTINCT municipality, CAST(range AS INTEGER) AS bin FROM v, range(20)),
g AS (SELECT grid.municipality, grid.bin, COALESCE(c.n, 0) AS count
      FROM grid LEFT JOIN c ON grid.municipality IS NOT DISTINCT FROM c.municipality AND grid.bin = c.bin)
SELECT g.municipality, g.bin, lo + g.bin * (hi - lo) / 20 AS lower, g.count,
       g.count / sum(g.count) OVER (PARTITION BY g.municipality) AS density,
       sum(g.count) OVER (PARTITION BY g.municipality ORDER BY g.bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM g, b
"""

HIERARCHY_CHANGE_SQL = f"""
WITH m AS (SELECT municipality, id, CAST(date AS DATE) AS day FROM ({METRICS_SQL}) WHERE date IS NOT NULL),
b AS (SELECT min(day) AS f, max(day) AS l FROM m),
e AS (SELECT m.*, day = f AS is_first, day = l AS is_last FROM m, b WHERE day = f OR day = l),
n AS (
  SELECT 0 AS level, NULL AS municipality, NULL AS id, count(*) FILTER (WHERE is_first) AS fv, count(*) FILTER (WHERE is_last) AS lv FROM e
  UNION ALL SELECT 1, municipality, NULL, count(*) FILTER (WHERE is_first), count(*) FILTER (WHERE is_last) FROM e GROUP BY municipality
  UNION ALL SELECT 2, municipality, id, count(*) FILTER (WHERE is_first), count(*) FILTER (WHERE is_last) FROM e GROUP BY municipality, id)
SELECT level, municipality, id, fv AS first_value, lv AS last_value, lv - fv AS difference,
       CASE WHEN fv <> 0 THEN lv / fv END AS factor, CASE WHEN fv <> 0 THEN (lv - fv) / fv END AS percent
FROM n WHERE EXISTS (SELECT 1 FROM e)
"""

HIERARCHY_SERIES_SQL = f"""
WITH m AS (SELECT municipality, id, CAST(date AS DATE) AS day FROM ({METRICS_SQL}) WHERE date IS NOT NULL),
c AS (SELECT 0 AS level, NULL AS municipality, NULL AS id, day, count(*) AS n FROM m GROUP BY day
      UNION ALL SELECT 1, municipality, NULL, day, count(*) FROM m GROUP BY municipality, day
      UNION ALL SELECT 2, municipality, id, day, count(*) FROM m GROUP BY municipality, id, day),
nodes AS (SELECT DISTINCT level, municipality, id FROM c),
r AS (SELECT min(day) AS a, max(day) AS b FROM m),
days AS (SELECT CAST(t.d AS DATE) AS day FROM r, generate_series(CAST(r.a AS TIMESTAMP), CAST(r.b AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT nodes.level, nodes.municipality, nodes.id, days.day, COALESCE(c.n, 0) AS readings
FROM nodes CROSS JOIN days
LEFT JOIN c ON c.level = nodes.level AND c.municipality IS NOT DISTINCT FROM nodes.municipality
  AND c.id IS NOT DISTINCT FROM nodes.id AND c.day = days.day
"""

FLATTEN_SERIES_SQL = f"""
WITH b AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, municipality,
                  CASE WHEN pm2_5 < 12 THEN 'good' WHEN pm2_5 < 35.5 THEN 'moderate' WHEN pm2_5 >= 35.5 THEN 'unhealthy' END AS band
           FROM ({METRICS_SQL}) WHERE date IS NOT NULL)
SELECT month, concat_ws(', ', 'readings', replace(municipality, ',', '\\,'), replace(band, ',', '\\,')) AS series,
       count(*) AS value
FROM b GROUP BY month, municipality, band
"""

PIVOT_REPORT_SQL = f"""
WITH b AS (SELECT municipality, CASE WHEN pm2_5 < 12 THEN 'good' WHEN pm2_5 < 35.5 THEN 'moderate'
                                     WHEN pm2_5 >= 35.5 THEN 'unhealthy' END AS band, pm2_5 FROM ({METRICS_SQL}))
SELECT municipality, band, false AS municipality_total, false AS band_total, count(*) AS readings, avg(pm2_5) AS avg_pm2_5 FROM b GROUP BY 1, 2
UNION ALL SELECT municipality, NULL, false, true, count(*), avg(pm2_5) FROM b GROUP BY 1
UNION ALL SELECT NULL, band, true, false, count(*), avg(pm2_5) FROM b GROUP BY 2
UNION ALL SELECT NULL, NULL, true, true, count(*), avg(pm2_5) FROM b
"""

COLUMN_BOUNDS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT 'pm2_5' AS column_name, min(pm2_5) AS min_value, max(pm2_5) AS max_value FROM m
UNION ALL SELECT 'humidity', min(humidity), max(humidity) FROM m
UNION ALL SELECT 'temperature', min(temperature), max(temperature) FROM m
UNION ALL SELECT 'pressure', min(pressure), max(pressure) FROM m
UNION ALL SELECT 'date', min(epoch_us(date)) / 1e6, max(epoch_us(date)) / 1e6 FROM m
UNION ALL SELECT 'latitude', min(latitude), max(latitude) FROM sensor_registry
UNION ALL SELECT 'longitude', min(longitude), max(longitude) FROM sensor_registry
"""

_STATUS_COLUMNS_SQL = [f"{measure} FILTER (status = '{status}') AS {name}_{suffix}"
                       for name, measure in (("readings", "count(*)"), ("avg_wifi", "avg(wifi)"))
                       for status, suffix in STATUS_SUFFIXES.items()]
PIVOT_METRICS_SQL = f"""
SELECT municipality, month, {", ".join(f"nullif({c}, 0) AS {c}" if c.startswith("readings") else c for c in
                                       (sql.rsplit(" ", 1)[1] for sql in _STATUS_COLUMNS_SQL))}
FROM (SELECT municipality, CAST(date_trunc('month', date) AS DATE) AS month, {", ".join(_STATUS_COLUMNS_SQL)}
      FROM ({STATUS_SQL}) WHERE date IS NOT NULL GROUP BY ALL)
"""

BOX_WHISKERS_SQL = f"""
WITH o AS (
  SELECT municipality, list_sort(list(CAST(round(pm2_5 * 100) AS BIGINT))) AS l, count(*) - 1 AS last
  FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL GROUP BY municipality),
k(whisker, a, b) AS (VALUES ('min/max', 0, 100), ('2/98 percentiles', 2, 98), ('9/91 percentiles', 9, 91)),
w AS (
  SELECT municipality, whisker, l,
         l[last * a // 100 + 1] * (100 - last * a % 100) + l[(last * a + 99) // 100 + 1] * (last * a % 100) AS low,
         l[last * b // 100 + 1] * (100 - last * b % 100) + l[(last * b + 99) // 100 + 1] * (last * b % 100) AS high
  FROM o, k)
SELECT municipality, whisker, low / 10000 AS whisker_low, high / 10000 AS whisker_high,
       len(list_filter(l, lambda v: v * 100 < low OR v * 100 > high)) AS outliers
FROM w
"""
