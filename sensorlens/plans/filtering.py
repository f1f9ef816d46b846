"""Dashboard queries built from the filter, projection and paging operators."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import filters as Fl
from sensorlens.plans import common
from sensorlens.plans.pipelines import HISTORY_SQL, METRICS_SQL, STATUS_SQL
from sensorlens.sources.tables import read_table

ROW_COLUMNS = ["id", "municipality", "pm2_5", "date"]
CAPITAL = "Vila Açaí"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """High PM2.5 readings after 1 August 2026 (a number on a time column is epoch ms),
    excluding saturated humidity; flags rows a municipality == NULL filter would keep."""
    after = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = common.metrics_within(spark, data_dir, (after.strftime("%Y-%m-%d"), None))
    kept = Fl.filter_compare(rows, [("pm2_5", ">=", 35), ("date", ">", int(after.timestamp() * 1000)),
                                    ("humidity", "!=", 100)])
    return kept.select("id", "pm2_5", "humidity", "date", "municipality",
                       Fl.compare(rows, "municipality", "==", None).alias("null_town"))


def filter_in(spark: SparkSession, data_dir: str,
              values: tuple = (CAPITAL, "Nova Tarumã", None)) -> DataFrame:
    """IN and NOT IN of a municipality list holding NULL, tagged by branch."""
    rows = common.metrics(spark, data_dir).select("id", "municipality", "pm2_5", "date")
    inside = Fl.in_list(rows, "municipality", list(values))
    return rows.select(F.when(inside, "in").otherwise("not_in").alias("branch"), *rows.columns)


def filter_ip_range(spark: SparkSession, data_dir: str,
                    networks: tuple = ("192.0.2.0/24", "198.51.100.0/24", "203.0.113.0/24")) -> DataFrame:
    """Gateway connections that came from one of the public ``networks``."""
    rows = read_table(spark, data_dir, "sensor_connections")
    return rows.filter(Fl.ip_range("source_ip", "IN", list(networks))) \
        .select("connection_id", "received_at", "sensor_id", "source_ip", "bytes_sent")


def filter_port(spark: SparkSession, data_dir: str, services: tuple = ("http", "https", "mqtt")) -> DataFrame:
    """Gateway connections to the ports of the services that sensors report through."""
    rows = read_table(spark, data_dir, "sensor_connections")
    return rows.filter(Fl.port_filter("target_port", "IN", list(services))) \
        .select("connection_id", "received_at", "sensor_id", "target_port", "bytes_sent")


def filter_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of IS NULL / IS NOT NULL on PM2.5 and IS TRUE / IS FALSE on rule activity."""
    m = common.metrics(spark, data_dir).agg(
        F.count_if(Fl.is_test("pm2_5", "IS NULL")).alias("a"),
        F.count_if(Fl.is_test("pm2_5", "IS NOT NULL")).alias("b"))
    r = read_table(spark, data_dir, "alert_rules").agg(
        F.count_if(Fl.is_test("active", "IS TRUE")).alias("c"),
        F.count_if(Fl.is_test("active", "IS FALSE")).alias("d"))
    return m.crossJoin(r).selectExpr(
        "stack(4, 'pm2_5 is null', a, 'pm2_5 is not null', b, 'active is true', c, "
        "'active is false', d) as (test, matched)")


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """ILIKE on municipality and LIKE on pressure's text form, tagged by branch."""
    rows = common.metrics(spark, data_dir).select("id", "municipality", "pressure", "date")
    a = rows.filter(Fl.like("municipality", "%açaí%", ignore_case=True)).select(F.lit("ilike").alias("branch"), "*")
    b = rows.filter(Fl.like("pressure", "10__.%")).select(F.lit("like").alias("branch"), "*")
    return a.unionByName(b)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw half-open range, the same range on ISO-week buckets, and an open-start range."""
    since, until = "2026-07-01 00:00:00", "2026-07-15 12:00:00"
    columns = ["id", "municipality", "pm2_5", "date"]
    parts = [("raw", since, until, None), ("week", since, until, "P1W"), ("open", None, "2026-03-02 00:00:00", None)]
    rows = common.metrics_within(spark, data_dir, (None, None))
    return reduce(DataFrame.unionByName, [
        Fl.filter_time_range(rows, "date", lo, hi, grain, "day").select(F.lit(name).alias("branch"), *columns)
        for name, lo, hi, grain in parts])


RELATIVE_RANGES = ("last day", "last week", "last month", "last quarter", "previous calendar week",
                   "previous calendar month", "previous calendar year")


def filter_relative_range(spark: SparkSession, data_dir: str,
                          anchor: dt.datetime = dt.datetime(2026, 9, 15)) -> DataFrame:
    """Relative ranges resolved against an explicit anchor, with the rows in each.

    All ranges are counted in one scan with conditional counts.
    """
    bounds = {n: Fl.relative_range(n, anchor) for n in RELATIVE_RANGES}
    rows = common.metrics_within(spark, data_dir, *bounds.values()).select("date")
    counts = rows.agg(*[F.count_if((F.col("date") >= F.lit(a)) & (F.col("date") < F.lit(b))).alias(f"c{i}")
                        for i, (a, b) in enumerate(bounds.values())])
    stack = ", ".join(f"'{n}', timestamp'{a:%Y-%m-%d %H:%M:%S}', timestamp'{b:%Y-%m-%d %H:%M:%S}', c{i}"
                      for i, (n, (a, b)) in enumerate(bounds.items()))
    return counts.selectExpr(f"stack({len(bounds)}, {stack}) as (range_name, since, until, readings)")


def filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A free-form predicate ANDed with a time filter."""
    since = "2026-06-01 00:00:00"
    rows = common.metrics_within(spark, data_dir, (since, None)).select("id", "municipality", "pm2_5", "humidity", "date")
    return Fl.filter_expression(rows, "pm2_5 > humidity / 4 OR municipality IS NULL", F.col("date") >= F.lit(since).cast("timestamp"))


def apply_row_policies(spark: SparkSession, data_dir: str,
                       roles: tuple[str, ...] = ("analista_norte",)) -> DataFrame:
    """Metrics rows visible to a user with ``roles`` under the row rules."""
    rows = common.metrics(spark, data_dir, keep=("last_seen", "rssi", "channel_status", "confidence"))
    kept = Fl.apply_row_policies(rows, read_table(spark, data_dir, "row_rules"), set(roles))
    return kept.select(*ROW_COLUMNS)


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard selection applied to the metrics, status and history datasets."""
    since, until = "2026-07-01", "2026-08-01"
    datasets = {"metrics": common.metrics_within(spark, data_dir, (since, until)), "status": common.status(spark, data_dir, since=since, until=until),
                "history": common.history(spark, data_dir)}
    selection = {"municipality": F.col("municipality").isin(CAPITAL),
                 "status": F.col("status") == "Normal"}
    applied = Fl.cross_filter(datasets, selection, "date", since, until)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("dataset"), "rows", F.lit(",".join(skipped)).alias("skipped"))
        for name, (df, skipped) in applied.items()]
    return reduce(DataFrame.unionByName, parts)


def drill_to_detail(spark: SparkSession, data_dir: str, place: str = CAPITAL, day: str = "2026-08-15",
                    page_no: int = 2, per_page: int = 20) -> DataFrame:
    """One page of the raw rows behind a (municipality, day) cell, with the cell's row count.

    The page is a bounded top-k; the total is a one-row aggregate joined to it.
    """
    next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    cell = common.metrics(spark, data_dir, since=day, until=next_day).filter(F.col("municipality") == place)
    order = [F.desc_nulls_last("date")] + [F.asc_nulls_last(c) for c in
                                          ("id", "pm2_5", "humidity", "temperature", "pressure")]
    rows = Fl.page(cell, order, per_page, (page_no - 1) * per_page)
    total = cell.agg(F.count(F.lit(1)).alias("total"))
    return rows.crossJoin(F.broadcast(total))


def select_rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, exclude and rename columns for display."""
    return Fl.select_columns(common.metrics(spark, data_dir), ["municipality", "date", "pm2_5", "humidity"],
                             exclude=["humidity"], rename={"pm2_5": "pm25", "date": "reading_time"})


def virtual_dataset(spark: SparkSession, data_dir: str, place: str = CAPITAL,
                    since: str = "2026-08-01 00:00:00") -> DataFrame:
    """A parameterised read-only SELECT used as a dataset, then grouped by sensor."""
    from sensorlens.operators.datasets import virtual_dataset as vd
    sql = ("SELECT id, municipality, pm2_5, date FROM metrics "
           "WHERE municipality = :place AND date >= :since")
    ds = vd(spark, sql, {"metrics": common.metrics_within(spark, data_dir, (since, None))},
            {"place": place, "since": dt.datetime.fromisoformat(since)})
    return ds.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), F.max("pm2_5").alias("max_pm2_5"))


# Reference SQL (DuckDB dialect) for the filter queries over the metrics rows.
FILTER_IN_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT CASE WHEN municipality IN ('Vila Açaí', 'Nova Tarumã') OR municipality IS NULL THEN 'in' ELSE 'not_in' END AS branch,
       id, municipality, pm2_5, date
FROM m
"""

FILTER_COMPARE_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT id, pm2_5, humidity, date, municipality, municipality IS NULL AS null_town
FROM m WHERE pm2_5 >= 35 AND date > TIMESTAMP '2026-08-01 00:00:00' AND humidity <> 100
"""

FILTER_EXPRESSION_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT id, municipality, pm2_5, humidity, date FROM m
WHERE (pm2_5 > humidity / 4 OR municipality IS NULL) AND date >= TIMESTAMP '2026-06-01 00:00:00'
"""

FILTER_TIME_RANGE_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT 'raw' AS branch, id, municipality, pm2_5, date FROM m
WHERE date >= TIMESTAMP '2026-07-01 00:00:00' AND date < TIMESTAMP '2026-07-15 12:00:00'
UNION ALL
SELECT 'week', id, municipality, pm2_5, date FROM m
WHERE date_trunc('week', date) >= TIMESTAMP '2026-07-01 00:00:00' AND date_trunc('week', date) < TIMESTAMP '2026-07-15 12:00:00'
UNION ALL
SELECT 'open', id, municipality, pm2_5, date FROM m WHERE date < TIMESTAMP '2026-03-02 00:00:00'
"""

SELECT_RENAME_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT municipality, date AS reading_time, pm2_5 AS pm25 FROM m
"""

FILTER_IS_SQL = f"""
SELECT 'pm2_5 is null' AS test, count(*) FILTER (WHERE pm2_5 IS NULL) AS matched FROM ({METRICS_SQL})
UNION ALL SELECT 'pm2_5 is not null', count(*) FILTER (WHERE pm2_5 IS NOT NULL) FROM ({METRICS_SQL})
UNION ALL SELECT 'active is true', count(*) FILTER (WHERE active IS TRUE) FROM alert_rules
UNION ALL SELECT 'active is false', count(*) FILTER (WHERE active IS FALSE) FROM alert_rules
"""

FILTER_RELATIVE_RANGE_SQL = f"""
WITH r(range_name, since, until) AS (VALUES
  ('last day', TIMESTAMP '2026-09-14', TIMESTAMP '2026-09-15'),
  ('last week', TIMESTAMP '2026-09-08', TIMESTAMP '2026-09-15'),
  ('last month', TIMESTAMP '2026-08-15', TIMESTAMP '2026-09-15'),
  ('last quarter', TIMESTAMP '2026-06-15', TIMESTAMP '2026-09-15'),
  ('previous calendar week', TIMESTAMP '2026-09-07', TIMESTAMP '2026-09-14'),
  ('previous calendar month', TIMESTAMP '2026-08-01', TIMESTAMP '2026-09-01'),
  ('previous calendar year', TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01'))
SELECT r.range_name, r.since, r.until, count(m.date) AS readings
FROM r LEFT JOIN ({METRICS_SQL}) m ON m.date >= r.since AND m.date < r.until
GROUP BY 1, 2, 3
"""

CROSS_FILTER_SQL = f"""
SELECT 'metrics' AS dataset, count(*) AS rows, 'status' AS skipped FROM ({METRICS_SQL})
WHERE municipality = 'Vila Açaí' AND date >= TIMESTAMP '2026-07-01' AND date < TIMESTAMP '2026-08-01'
UNION ALL
SELECT 'status', count(*), '' FROM ({STATUS_SQL})
WHERE municipality = 'Vila Açaí' AND status = 'Normal' AND date >= TIMESTAMP '2026-07-01' AND date < TIMESTAMP '2026-08-01'
UNION ALL
SELECT 'history', count(*), 'status' FROM ({HISTORY_SQL})
WHERE municipality = 'Vila Açaí' AND date >= TIMESTAMP '2026-07-01' AND date < TIMESTAMP '2026-08-01'
"""

VIRTUAL_DATASET_SQL = f"""
SELECT id, count(*) AS readings, max(pm2_5) AS max_pm2_5 FROM ({METRICS_SQL})
WHERE municipality = 'Vila Açaí' AND date >= TIMESTAMP '2026-08-01 00:00:00' GROUP BY id
"""


DRILL_TO_DETAIL_SQL = f"""
WITH c AS (SELECT * FROM ({METRICS_SQL}) WHERE municipality = 'Vila Açaí' AND CAST(date AS DATE) = DATE '2026-08-15'),
t AS (SELECT count(*) AS total FROM c)
SELECT id, pm2_5, humidity, temperature, pressure, date, municipality, total
FROM (SELECT * FROM c ORDER BY date DESC NULLS LAST, id ASC NULLS LAST, pm2_5 ASC NULLS LAST, humidity ASC NULLS LAST,
                          temperature ASC NULLS LAST, pressure ASC NULLS LAST LIMIT 20 OFFSET 20), t
"""

FILTER_LIKE_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT 'ilike' AS branch, id, municipality, pressure, date FROM m WHERE municipality ILIKE '%açaí%'
UNION ALL
SELECT 'like', id, municipality, pressure, date FROM m WHERE CAST(pressure AS VARCHAR) LIKE '10__.%'
"""

FILTER_IP_RANGE_SQL = """
SELECT connection_id, timezone('UTC', received_at) AS received_at, sensor_id, source_ip, bytes_sent FROM sensor_connections
WHERE source_ip // 256 IN (192 * 65536 + 2, 198 * 65536 + 51 * 256 + 100, 203 * 65536 + 113)
"""

FILTER_PORT_SQL = """
SELECT connection_id, timezone('UTC', received_at) AS received_at, sensor_id, target_port, bytes_sent FROM sensor_connections
WHERE target_port IN (80, 443, 1883, 8883)
"""
