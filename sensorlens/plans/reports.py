"""Indicator and flow reports: funnels, waterfalls, t-tests, thresholds, scales, bands and
trade-flow graphs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.stats import student_t_p_value
from sensorlens.operators import flows as Fw
from sensorlens.operators.aggregates import exact_mean
from sensorlens.plans import common
from sensorlens.plans.pipelines import DECODED_SQL, METRICS_SQL
from sensorlens.sources.tables import read_table

CAPITAL = "Vila Açaí"


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing funnel: messages, decoded, registered, with PM2.5, unhealthy."""
    messages = common.raw_messages(spark, data_dir).agg(F.count(F.lit(1)).alias("c1"))
    decoded = common.parsed(spark, data_dir).readings.agg(F.count(F.lit(1)).alias("c2"))
    reg = common.metrics(spark, data_dir).agg(
        F.count(F.lit(1)).alias("c3"), F.count(F.col("pm2_5")).alias("c4"), F.count_if(F.col("pm2_5") >= 35.5).alias("c5"))
    counts = messages.crossJoin(decoded).crossJoin(reg)
    stages = counts.selectExpr(
        "stack(5, 1, 'messages', c1, 2, 'decoded', c2, 3, 'registered', c3, 4, 'with_pm2_5', c4, "
        "5, 'unhealthy', c5) as (stage_no, stage, count)")
    w = Window.orderBy("stage_no")
    first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    total = F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("count").over(w)
    return stages.select(
        F.col("stage_no").cast("int").alias("stage_no"), "stage", "count",
        F.try_divide(F.col("count"), first).alias("of_first"),
        F.when(prev.isNull(), F.lit(1.0)).otherwise(F.try_divide(F.col("count"), prev)).alias("of_previous"),
        F.try_divide(F.col("count"), total).alias("of_total"))


def waterfall(spark: SparkSession, data_dir: str, baseline: float = 12.0) -> DataFrame:
    """Monthly sum of (PM2.5 − baseline) as increases, decreases, running total and a total."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    monthly = rows.groupBy(F.trunc(F.to_date("date"), "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("pm2_5"), F.lit(0.0)) - baseline).alias("value"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col("value")
    months = monthly.select(F.lit(False).alias("is_total"), "month", "value",
                            F.when(v > 0, v).otherwise(F.lit(0.0)).alias("increase"),
                            F.when(v < 0, -v).otherwise(F.lit(0.0)).alias("decrease"),
                            F.sum("value").over(w).alias("running_total"))
    total = monthly.agg(F.sum("value").alias("running_total")).select(
        F.lit(True).alias("is_total"), F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("increase"),
        F.lit(None).cast("double").alias("decrease"), "running_total")
    return months.unionByName(total)


def paired_t_test(spark: SparkSession, data_dir: str, control: str = CAPITAL, alpha: float = 0.05
                  ) -> DataFrame:
    """Paired t-test of each municipality's daily mean PM2.5 against a control municipality."""
    metrics = common.metrics(spark, data_dir)
    rows = metrics.filter(F.col("pm2_5").isNotNull() & F.col("date").isNotNull())
    daily = rows.groupBy("municipality", common.day_of().alias("day")).agg(exact_mean("pm2_5").alias("v"))
    ctrl = daily.filter(F.col("municipality") == control).select("day", F.col("v").alias("c"))
    # Every other named municipality gets a row, even without values or shared days (n 0).
    towns = metrics.select("municipality").filter(
        F.col("municipality").isNotNull() & (F.col("municipality") != control)).distinct()
    others = towns.join(daily, "municipality", "left")
    pairs = others.join(ctrl, "day", "left").withColumn("d", F.col("c") - F.col("v"))
    paired = F.col("c").isNotNull()
    g = pairs.groupBy("municipality").agg(
        F.count("c").alias("n"), F.sum(F.when(paired, F.col("v"))).alias("sv"), F.sum("c").alias("sc"),
        F.sum("d").alias("sd"), F.sum(F.col("d") * F.col("d")).alias("sd2"),
        F.min(F.round("d", 9)).alias("least"), F.max(F.round("d", 9)).alias("most"))
    n = F.col("n")
    denom = n * F.col("sd2") - F.col("sd") * F.col("sd")
    # The denominator is zero exactly when all differences are equal; sums of doubles would miss it.
    t = F.when((n >= 2) & (F.col("most") > F.col("least")) & (denom > 0), -F.abs(F.col("sd") * F.sqrt((n - 1) / denom)))
    out = g.withColumns({"lift": F.try_divide(100 * (F.col("sv") - F.col("sc")), F.col("sc")), "t": t})
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), student_t_p_value(F.col("t"), n - 1)))
    return out.select("municipality", "n", "lift", "t", "p_value",
                      F.when(F.col("p_value").isNotNull(), F.col("p_value") <= alpha).alias("significant"))


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matching threshold rules, scored by distance from the cutoff toward the extreme."""
    rows = common.metrics(spark, data_dir).filter(F.col("pm2_5").isNotNull())
    top = rows.agg(F.max(F.col("pm2_5")).alias("_max"))
    r = rows.crossJoin(F.broadcast(top))
    high = r.filter(F.col("pm2_5") > 35.5).select("id", "date", "pm2_5", F.lit("high").alias("rule"),
                                      F.try_divide(F.col("pm2_5") - 35.5, F.col("_max") - 35.5).alias("score"))
    band = r.filter((F.col("pm2_5") >= 12) & (F.col("pm2_5") <= 35.5)).select("id", "date", "pm2_5", F.lit("band").alias("rule"),
                                                      ((F.col("pm2_5") - 12) / (35.5 - 12)).alias("score"))
    return high.unionByName(band)


def scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group means placed on a 0-1 radar scale by each metric's largest group mean."""
    names = {"pm2_5": "avg_pm2_5", "humidity": "avg_humidity", "temperature": "avg_temperature"}
    per = common.metrics(spark, data_dir).groupBy("municipality").agg(
        *[F.avg(c).alias(a) for c, a in names.items()])
    tops = per.agg(*[F.max(a).alias(f"_top_{a}") for a in names.values()])
    out = per.crossJoin(F.broadcast(tops))
    return out.select("municipality", *names.values(), *[
        F.when(F.col(f"_top_{a}") != 0, F.col(a) / F.col(f"_top_{a}")).alias(f"scaled_{c}")
        for c, a in names.items()])


# PM2.5 colour band break points (µg/m³); band k holds [break k, break k+1).
PM25_BREAKS = [0.0, 12.0, 35.5, 55.5, 150.5, 250.5]


def classify_breaks(spark: SparkSession, data_dir: str, breaks: tuple[float, ...] = tuple(PM25_BREAKS)
                    ) -> DataFrame:
    """Readings per colour band of PM2.5 from given break points."""
    band = F.when(F.col("pm2_5").isNull(), F.lit(None))
    band = band.when(F.col("pm2_5") < breaks[0], F.lit(0))
    for k in range(1, len(breaks)):
        band = band.when(F.col("pm2_5") < breaks[k], F.lit(k))
    band = band.otherwise(F.lit(len(breaks)))
    return common.metrics(spark, data_dir).groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("readings"))


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade flows from supplier nation to customer nation with shares of source and target."""
    return Fw.edge_shares(_trade_edges(spark, data_dir))


def _trade_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    line = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey", "l_extendedprice")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    supp = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    src = F.broadcast(nation.select(F.col("n_nationkey").alias("_sn"), F.col("n_name").alias("source")))
    dst = F.broadcast(nation.select(F.col("n_nationkey").alias("_cn"), F.col("n_name").alias("target")))
    joined = (line.join(orders, line.l_orderkey == orders.o_orderkey)
              .join(cust, F.col("o_custkey") == cust.c_custkey)
              .join(supp, F.col("l_suppkey") == supp.s_suppkey)
              .join(src, F.col("s_nationkey") == F.col("_sn"))
              .join(dst, F.col("c_nationkey") == F.col("_cn")))
    return joined.groupBy("source", "target").agg(F.sum("l_extendedprice").alias("value"))


def node_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming and outgoing trade weight per nation, zero and null edges skipped."""
    return Fw.node_weights(_trade_edges(spark, data_dir))


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled target-by-source flow matrix in long form."""
    return Fw.flow_matrix(_trade_edges(spark, data_dir))


def find_flow_cycles(spark: SparkSession, data_dir: str, top: int = 40) -> DataFrame:
    """Edges on directed cycles among the ``top`` heaviest non-loop trade edges."""
    edges = _trade_edges(spark, data_dir).filter(F.col("source") != F.col("target"))
    heaviest = edges.orderBy(F.desc("value"), F.asc("source"), F.asc("target")).limit(top)
    return Fw.peel_to_cycles(heaviest)


def expand_tree(spark: SparkSession, data_dir: str, root: str = "r3") -> DataFrame:
    """Nodes under a root in the region -> nation -> customer hierarchy, with depth and path."""
    region = read_table(spark, data_dir, "region").select(
        F.concat(F.lit("r"), F.col("r_regionkey").cast("string")).alias("id"), F.lit(None).cast("string").alias("parent"))
    nation = read_table(spark, data_dir, "nation").select(
        F.concat(F.lit("n"), F.col("n_nationkey").cast("string")).alias("id"),
        F.concat(F.lit("r"), F.col("n_regionkey").cast("string")).alias("parent"))
    cust = read_table(spark, data_dir, "customer").select(
        F.concat(F.lit("c"), F.col("c_custkey").cast("string")).alias("id"),
        F.concat(F.lit("n"), F.col("c_nationkey").cast("string")).alias("parent"))
    nodes = reduce(DataFrame.unionByName, [region, nation, cust])
    return Fw.expand_tree(nodes, root)


# Reference SQL (DuckDB dialect, tables as views under their own names) for the trade-flow
# reports; tests compare the Spark results with these.
TRADE_EDGES_SQL = """
SELECT sn.n_name AS source, cn.n_name AS target, SUM(l.l_extendedprice) AS value
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation sn ON s.s_nationkey = sn.n_nationkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
GROUP BY sn.n_name, cn.n_name
"""

FLOW_EDGES_SQL = f"""
WITH e AS ({TRADE_EDGES_SQL})
SELECT source, target, value,
       value / SUM(value) OVER (PARTITION BY source) AS share_of_source,
       value / SUM(value) OVER (PARTITION BY target) AS share_of_target
FROM e
"""

NODE_WEIGHTS_SQL = f"""
WITH e AS ({TRADE_EDGES_SQL}),
kept AS (SELECT * FROM e WHERE value IS NOT NULL AND value <> 0),
ends AS (SELECT target AS node, value AS w_in, 0.0 AS w_out FROM kept
         UNION ALL SELECT source AS node, 0.0 AS w_in, value AS w_out FROM kept)
SELECT node, SUM(w_in) AS weight_in, SUM(w_out) AS weight_out, SUM(w_in) + SUM(w_out) AS total
FROM ends GROUP BY node
"""

FLOW_MATRIX_SQL = f"""
WITH e AS ({TRADE_EDGES_SQL}),
nodes AS (SELECT source AS n FROM e UNION SELECT target FROM e)
SELECT t.n AS target, s.n AS source, COALESCE(e.value, 0.0) AS value
FROM nodes t CROSS JOIN nodes s
LEFT JOIN e ON e.source = s.n AND e.target = t.n
"""


CLASSIFY_BREAKS_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT CASE WHEN pm2_5 IS NULL THEN NULL WHEN pm2_5 < 0 THEN 0 WHEN pm2_5 < 12 THEN 1 WHEN pm2_5 < 35.5 THEN 2
            WHEN pm2_5 < 55.5 THEN 3 WHEN pm2_5 < 150.5 THEN 4 WHEN pm2_5 < 250.5 THEN 5 ELSE 6 END AS band,
       count(*) AS readings
FROM m GROUP BY 1
"""

WATERFALL_SQL = f"""
WITH m AS ({METRICS_SQL}),
mo AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(COALESCE(pm2_5, 0.0) - 12.0) AS value
       FROM m WHERE date IS NOT NULL GROUP BY 1)
SELECT false AS is_total, month, value, CASE WHEN value > 0 THEN value ELSE 0.0 END AS increase,
       CASE WHEN value < 0 THEN -value ELSE 0.0 END AS decrease,
       sum(value) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM mo
UNION ALL SELECT true, NULL, NULL, NULL, NULL, sum(value) FROM mo
"""

SCORE_THRESHOLDS_SQL = f"""
WITH m AS (SELECT * FROM ({METRICS_SQL}) WHERE pm2_5 IS NOT NULL), top AS (SELECT max(pm2_5) AS mx FROM m)
SELECT id, date, pm2_5, 'high' AS rule, CASE WHEN mx <> 35.5 THEN (pm2_5 - 35.5) / (mx - 35.5) END AS score
FROM m, top WHERE pm2_5 > 35.5
UNION ALL
SELECT id, date, pm2_5, 'band', (pm2_5 - 12) / (35.5 - 12) FROM m WHERE pm2_5 >= 12 AND pm2_5 <= 35.5
"""

SCALE_METRICS_SQL = f"""
WITH m AS ({METRICS_SQL}),
g AS (SELECT municipality, avg(pm2_5) AS avg_pm2_5, avg(humidity) AS avg_humidity, avg(temperature) AS avg_temperature
      FROM m GROUP BY municipality),
t AS (SELECT max(avg_pm2_5) AS a, max(avg_humidity) AS b, max(avg_temperature) AS c FROM g)
SELECT municipality, avg_pm2_5, avg_humidity, avg_temperature,
       CASE WHEN a <> 0 THEN avg_pm2_5 / a END AS scaled_pm2_5,
       CASE WHEN b <> 0 THEN avg_humidity / b END AS scaled_humidity,
       CASE WHEN c <> 0 THEN avg_temperature / c END AS scaled_temperature
FROM g, t
"""

FUNNEL_RATES_SQL = f"""
WITH c AS (
  SELECT 1 AS stage_no, 'messages' AS stage, (SELECT count(*) FROM sensor_messages) AS count
  UNION ALL SELECT 2, 'decoded', (SELECT count(*) FROM ({DECODED_SQL}))
  UNION ALL SELECT 3, 'registered', (SELECT count(*) FROM ({METRICS_SQL}))
  UNION ALL SELECT 4, 'with_pm2_5', (SELECT count(pm2_5) FROM ({METRICS_SQL}))
  UNION ALL SELECT 5, 'unhealthy', (SELECT count(*) FROM ({METRICS_SQL}) WHERE pm2_5 >= 35.5))
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       count / first_value(count) OVER (ORDER BY stage_no) AS of_first,
       COALESCE(count / lag(count) OVER (ORDER BY stage_no), 1.0) AS of_previous,
       count / sum(count) OVER () AS of_total
FROM c
"""

EXPAND_TREE_SQL = """
WITH RECURSIVE nodes AS (
  SELECT 'r' || CAST(r_regionkey AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS parent FROM region
  UNION ALL SELECT 'n' || CAST(n_nationkey AS VARCHAR), 'r' || CAST(n_regionkey AS VARCHAR) FROM nation
  UNION ALL SELECT 'c' || CAST(c_custkey AS VARCHAR), 'n' || CAST(c_nationkey AS VARCHAR) FROM customer),
t(id, parent, depth, path) AS (
  SELECT id, parent, 0, [id] FROM nodes WHERE id = 'r3'
  UNION ALL
  SELECT n.id, n.parent, t.depth + 1, list_append(t.path, n.id) FROM nodes n JOIN t ON n.parent = t.id)
SELECT id, parent, CAST(depth AS INTEGER) AS depth, path FROM t
"""
