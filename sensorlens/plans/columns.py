"""Column-function queries: timestamp normalisation, numeric cleaning, calendar columns,
holiday windows, nested payload expansion and formula reference lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.timegrains import epoch_bucket
from sensorlens.plans import common
from sensorlens.plans.pipelines import METRICS_SQL
from sensorlens.sources.tables import read_table

PLAIN_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# Reference SQL (DuckDB dialect) for the poll-time normalisation; times are UTC.
NORMALIZE_TIMESTAMPS_SQL = """
SELECT poll_id,
       make_timestamp(time_stamp * 1000000) AS response_time,
       make_timestamp(data_time_stamp * 1000000) AS data_time,
       make_timestamp(data_time_stamp * 1000000) - INTERVAL 5 HOUR AS local_data_time,
       make_timestamp(data_time_stamp * 1000000) - INTERVAL 5 HOUR + INTERVAL 1 DAY AS shifted,
       time_stamp - data_time_stamp AS lag_seconds
FROM poll_responses
"""


def normalize_timestamps(spark: SparkSession, data_dir: str, offset_hours: int = -5,
                         shift: str = "1 DAY") -> DataFrame:
    """Poll envelope times as timestamps, with an hour offset and a shift applied."""
    polls = read_table(spark, data_dir, "poll_responses")
    data_time = F.timestamp_seconds("data_time_stamp")
    local = data_time + F.make_dt_interval(hours=F.lit(offset_hours))
    return polls.select("poll_id", F.timestamp_seconds("time_stamp").alias("response_time"),
                        data_time.alias("data_time"), local.alias("local_data_time"),
                        (local + F.expr(f"INTERVAL {shift}")).alias("shifted"),
                        (F.col("time_stamp") - F.col("data_time_stamp")).alias("lag_seconds"))


def clean_number(text) -> F.Column:
    """Plain decimal text ('.' separator, optional sign and exponent, spaces around) to a
    double; anything else, and infinite or NaN results, give NULL."""
    value = F.when(F.regexp_like(text, F.lit(PLAIN_DECIMAL)), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical PM2.5 text made numeric, with unparsable and infinite values as NULL."""
    lines = read_table(spark, data_dir, "history_csv")
    return lines.select("municipio", F.col("pm2_5").alias("raw_pm2_5"),
                        clean_number(F.col("pm2_5")).alias("pm2_5_value"))


def calendar_columns(spark: SparkSession, data_dir: str, since: str = "2026-01-01",
                     anniversary: str = "2017-01-01") -> DataFrame:
    """Week, month and year boundaries and whole-unit differences for each day with readings."""
    days = common.metrics(spark, data_dir).select(common.day_of().alias("day")).filter(
        F.col("day").isNotNull()).distinct()
    week_start = F.to_date(F.date_trunc("week", F.col("day")))
    return days.select(
        "day", week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        F.last_day("day").alias("month_end"), F.make_date(F.year("day"), F.lit(12), F.lit(31)).alias("year_end"),
        F.date_add("day", 30).alias("plus_30"),
        F.datediff("day", F.lit(since).cast("date")).alias("days_since"),
        F.floor(F.months_between("day", F.lit(anniversary).cast("date")) / 12).cast("int").alias("years_since"))


def filter_holiday_window(spark: SparkSession, data_dir: str, name_prefix: str = "festa do açaí",
                          before_days: int = 1, after_days: int = 2) -> DataFrame:
    """Readings within [holiday − before, holiday + after) of a named holiday, tagged with the
    earliest matching holiday.

    The holiday calendar is a small fixed table; its matching dates become one CASE
    expression (earliest first), so the readings are filtered in a single projection
    without a join.
    """
    hol = read_table(spark, data_dir, "holidays")
    matches = sorted({r["holiday_date"] for r in hol.filter(
        F.lower("name").startswith(name_prefix.lower())).select("holiday_date").collect()})
    windows = [(dt.datetime.combine(h - dt.timedelta(days=before_days), dt.time()),
                dt.datetime.combine(h + dt.timedelta(days=after_days), dt.time()), h) for h in matches]
    if not windows:
        return common.metrics(spark, data_dir).select("id", "municipality", "pm2_5", "date", F.lit(None).cast("date").alias("holiday_date")).limit(0)
    rows = common.metrics_within(spark, data_dir, *[(lo, hi) for lo, hi, _ in windows]).select("id", "municipality", "pm2_5", "date")
    tags = [F.when((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)), F.lit(h)) for lo, hi, h in windows]
    return rows.withColumn("holiday_date", F.coalesce(*tags)).filter(F.col("holiday_date").isNotNull())


def expand_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll payloads flattened to one row per data row and cell, parent values repeated."""
    polls = read_table(spark, data_dir, "poll_responses").select("poll_id", "data_time_stamp", "fields", "data")
    rows = polls.select("poll_id", "data_time_stamp", "fields",
                        F.posexplode_outer("data").alias("row_no", "_row"))
    cells = rows.select("poll_id", "data_time_stamp", "fields", "row_no",
                        F.posexplode_outer("_row").alias("cell_no", "cell"))
    field = F.when(F.col("cell_no") < F.size("fields"), F.element_at("fields", (F.col("cell_no") + 1).cast("int")))
    return cells.select("poll_id", "data_time_stamp", F.col("row_no").cast("int"), F.col("cell_no").cast("int"),
                        field.alias("field"), "cell")


def formula_series(spark: SparkSession, data_dir: str,
                   formula: str = "35.5 - (x - 1772323200000) / 86400000 * 0.01") -> DataFrame:
    """A reference line y = f(x) at every hour with readings; x is epoch milliseconds."""
    hours = common.metrics(spark, data_dir).filter(F.col("date").isNotNull()).select(
        epoch_bucket(F.col("date"), 3600).alias("hour")).distinct()
    return hours.withColumn("x", F.unix_millis("hour")).withColumn("y", F.expr(formula).cast("double"))

CLEAN_METRICS_SQL = r"""
SELECT municipio, pm2_5 AS raw_pm2_5,
       CASE WHEN regexp_matches(pm2_5, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                 AND isfinite(TRY_CAST(trim(pm2_5) AS DOUBLE)) THEN TRY_CAST(trim(pm2_5) AS DOUBLE) END AS pm2_5_value
FROM history_csv
"""

FORMULA_SERIES_SQL = f"""
WITH m AS ({METRICS_SQL}),
h AS (SELECT DISTINCT make_timestamp(CAST(floor(epoch_us(date) / 3600000000) AS BIGINT) * 3600000000) AS hour
      FROM m WHERE date IS NOT NULL)
SELECT CAST(hour AS TIMESTAMP) AS hour, CAST(epoch_ms(hour) AS BIGINT) AS x,
       35.5 - (epoch_ms(hour) - 1772323200000) / 86400000 * 0.01 AS y
FROM h
"""

CALENDAR_COLUMNS_SQL = f"""
WITH m AS ({METRICS_SQL}),
d AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM m WHERE date IS NOT NULL)
SELECT day, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) AS week_end,
       last_day(day) AS month_end, make_date(year(day), 12, 31) AS year_end, CAST(day + INTERVAL 30 DAY AS DATE) AS plus_30,
       CAST(date_diff('day', DATE '2026-01-01', day) AS INTEGER) AS days_since,
       CAST(year(day) - 2017 - CASE WHEN strftime(day, '%m-%d') < '01-01' THEN 1 ELSE 0 END AS INTEGER) AS years_since
FROM d
"""

FILTER_HOLIDAY_WINDOW_SQL = f"""
WITH h AS (SELECT DISTINCT holiday_date FROM holidays WHERE starts_with(lower(name), 'festa do açaí')),
m AS (SELECT *, row_number() OVER () AS rid FROM ({METRICS_SQL}))
SELECT any_value(m.id) AS id, any_value(m.municipality) AS municipality, any_value(m.pm2_5) AS pm2_5,
       any_value(m.date) AS date, min(h.holiday_date) AS holiday_date
FROM m JOIN h ON m.date >= CAST(h.holiday_date - INTERVAL 1 DAY AS TIMESTAMP)
             AND m.date < CAST(h.holiday_date + INTERVAL 2 DAY AS TIMESTAMP)
GROUP BY m.rid
"""

EXPAND_NESTED_SQL = """
WITH r AS (
  SELECT poll_id, data_time_stamp, fields,
         CASE WHEN data IS NULL OR len(data) = 0 THEN [NULL] ELSE data END AS rows,
         CASE WHEN data IS NULL OR len(data) = 0 THEN [NULL] ELSE range(len(data)) END AS idx
  FROM poll_responses),
e AS (SELECT poll_id, data_time_stamp, fields, unnest(rows) AS row, unnest(idx) AS row_no FROM r),
c AS (SELECT poll_id, data_time_stamp, fields, row_no,
             CASE WHEN row IS NULL OR len(row) = 0 THEN [NULL] ELSE row END AS cells,
             CASE WHEN row IS NULL OR len(row) = 0 THEN [NULL] ELSE range(len(row)) END AS cidx
      FROM e)
SELECT poll_id, data_time_stamp, CAST(row_no AS INTEGER) AS row_no, CAST(cell_no AS INTEGER) AS cell_no,
       CASE WHEN cell_no < len(fields) THEN fields[cell_no + 1] END AS field, cell
FROM (SELECT poll_id, data_time_stamp, fields, row_no, unnest(cells) AS cell, unnest(cidx) AS cell_no FROM c)
"""
