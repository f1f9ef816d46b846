"""Sensor network monitoring queries: device health, coverage, repeats, status and alerts.

Per-sensor results are computed with aggregates (``max_by``, ``min`` over ordered structs)
instead of per-sensor sorted windows wherever the semantics allow: aggregates combine rows
inside each task before the shuffle, so a sensor that sends a large share of all messages
does not end up sorted in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.readings import elapsed_seconds, integer_id
from sensorlens.operators import alerts as Al
from sensorlens.operators.sensors import attach_region_code
from sensorlens.plans import common
from sensorlens.plans.pipelines import (DECODED_SQL, HISTORY_SQL, METRICS_SQL, STATUS_ROWS_SQL, STATUS_SQL,
                                        UNPACK_POLL_RESPONSES_SQL)
from sensorlens.sources.polls import unpack_poll_responses
from sensorlens.sources.tables import read_table
from sensorlens.sources.topic import is_json_object



def sensor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, share of normal channel status, mean wifi, largest age."""
    rows = common.status(spark, data_dir).filter(F.col("date").isNotNull())
    return rows.groupBy("id", common.day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("status") == "Normal") / F.count(F.lit(1))).alias("share_normal"),
        F.avg("wifi").alias("avg_wifi"),
        F.max(elapsed_seconds(F.col("last_reading_date"), F.col("date"))).alias("max_age_seconds"))


def stale_sensors(spark: SparkSession, data_dir: str, silence_hours: int = 24) -> DataFrame:
    """Registered sensors silent for more than ``silence_hours`` before the network's newest
    reading, including sensors never heard from."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    newest = rows.agg(F.max("date").alias("_t"))
    last = rows.groupBy(F.col("id").cast("bigint").alias("id")).agg(F.max("date").alias("last_date"))
    ids = common.registry(spark, data_dir).select("id").distinct()
    out = ids.join(last, "id", "left").crossJoin(F.broadcast(newest))
    silent = F.col("last_date").isNull() | (F.col("last_date") < F.col("_t") - F.expr(f"INTERVAL {silence_hours} HOURS"))
    hours = F.floor((F.unix_micros("_t") - F.unix_micros("last_date")) / 3_600_000_000).cast("bigint")
    return out.filter(silent).select("id", "last_date", hours.alias("hours_silent"))


def message_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware and diagnostic fields beyond the reading schema, with message sizes."""
    raw = common.raw_messages(spark, data_dir).select("value")
    parsed = raw.select("value", F.from_json("value", "fw string, diag variant, _corrupt string",
                                             {"columnNameOfCorruptRecord": "_corrupt"}).alias("m"))
    objects = parsed.filter(is_json_object(F.col("value")))
    return objects.groupBy(F.col("m.fw").alias("fw"), F.col("m.diag").isNotNull().alias("has_diag")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(F.length("value")).alias("max_chars"))


def sensor_rank_within_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors ranked within their municipality by readings, with SQL window functions."""
    common.metrics(spark, data_dir).createOrReplaceTempView("sensor_metrics")
    return spark.sql("""
        WITH counts AS (
            SELECT municipality, id, count(*) AS readings FROM sensor_metrics GROUP BY municipality, id)
        SELECT municipality, id, readings,
               CAST(rank() OVER w AS INT) AS rnk,
               CAST(dense_rank() OVER w AS INT) AS dense,
               CAST(ntile(4) OVER w AS INT) AS quartile,
               lag(readings) OVER w AS prev_readings
        FROM counts
        WINDOW w AS (PARTITION BY municipality ORDER BY readings DESC, id ASC)""")


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors against sensors seen on the topic (full outer join of counts)."""
    reg = common.registry(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("registry_rows"))
    seen = (common.parsed(spark, data_dir).readings.select(integer_id(F.col("id")).alias("id"))
            .filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("messages")))
    out = reg.join(seen, "id", "full_outer")
    return out.select("id", F.coalesce("registry_rows", F.lit(0)).alias("registry_rows"),
                      F.coalesce("messages", F.lit(0)).alias("messages"))


def unregistered_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor id texts on the topic that no registry id matches (anti join)."""
    rows = common.parsed(spark, data_dir, ("message_id", "received_at")).readings
    reg = common.registry(spark, data_dir).select(F.col("id").alias("_reg_id")).distinct()
    missing = rows.withColumn("_key", integer_id(F.col("id"))).join(
        reg, F.col("_key") == F.col("_reg_id"), "left_anti")
    return missing.groupBy("id").agg(F.count(F.lit(1)).alias("messages"),
                                     F.min("received_at").alias("first_received"))


def poll_topic_sensor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids seen in poll envelopes, on the topic, or both (INTERSECT and EXCEPT)."""
    p = unpack_poll_responses(read_table(spark, data_dir, "poll_responses")).select("id").filter(
        F.col("id").isNotNull()).distinct()
    t = common.parsed(spark, data_dir).readings.select("id").filter(F.col("id").isNotNull()).distinct()
    return reduce(DataFrame.unionByName, [
        p.intersect(t).withColumn("membership", F.lit("both")),
        p.subtract(t).withColumn("membership", F.lit("poll_only")),
        t.subtract(p).withColumn("membership", F.lit("topic_only"))])


def drop_repeated_readings(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Decoded readings without the ones that reached the topic again within ``delay``."""
    from sensorlens.operators.readings import drop_repeats
    rows = common.parsed(spark, data_dir, ("message_id", "received_at")).readings
    return drop_repeats(rows, delay_seconds).drop("received_at")


def latest_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest status row of every sensor and registry row (latest date, then message id)."""
    from sensorlens.operators.readings import latest_per_sensor
    rows = common.status(spark, data_dir, keep=("message_id",))
    newest = latest_per_sensor(rows)
    # A registry row that is repeated exactly counts each time.
    place = ["name", "municipality", "latitude", "longitude"]
    repeats = common.registry(spark, data_dir).groupBy("id", *place).count().where("count > 1") \
        .select(F.col("id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in place), "count")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place), integer_id(F.col("id")) == F.col("_id"))
    each = newest.join(repeats, same, "left").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("count", F.lit(1)).cast("int"))))
    return each.select(
        "id", "message_id", "last_reading_date", "confidence", "date", "name", "municipality",
        "latitude", "longitude", "wifi", "status", "last_reading_time_diff")


def air_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 per municipality from live and historical readings, tagged by origin."""
    live = common.metrics(spark, data_dir).select(F.lit("live").alias("origin"), "municipality", "pm2_5", "date")
    hist = common.history(spark, data_dir).select(F.lit("history").alias("origin"), "municipality", "pm2_5", "date")
    rows = live.unionByName(hist).filter(F.col("date").isNotNull())
    daily = rows.groupBy("origin", "municipality", F.to_date("date").alias("day")).agg(
        F.avg(F.col("pm2_5")).alias("avg_pm2_5"), F.count(F.col("pm2_5")).alias("readings"))
    return attach_region_code(daily, common.place_codes(spark, data_dir)).select(
        "origin", "municipality", "iso_code", "day", "avg_pm2_5", "readings")


def alert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form metric values (municipality, date, metric, value) of both processed outputs."""
    m = common.metrics(spark, data_dir).select(
        "municipality", "date", F.expr("stack(4, 'pm2_5', pm2_5, 'humidity', humidity, "
                                       "'temperature', temperature, 'pressure', pressure) AS (metric, value)"))
    s = common.status(spark, data_dir).select(
        "municipality", "date", F.expr("stack(2, 'wifi', CAST(wifi AS DOUBLE), "
                                       "'confidence', CAST(confidence AS DOUBLE)) AS (metric, value)"))
    return m.unionByName(s)


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active alert rule checked per municipality and evaluation window."""
    return Al.evaluate_alerts(alert_values(spark, data_dir), read_table(spark, data_dir, "alert_rules"))


def alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification states of the alert checks with each rule's grace period."""
    rules = read_table(spark, data_dir, "alert_rules")
    return Al.alert_states(Al.evaluate_alerts(alert_values(spark, data_dir), rules), rules)


def annotate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings tagged with the annotation events and intervals that touch each day."""
    rows = common.metrics(spark, data_dir).filter(F.col("date").isNotNull())
    days = rows.groupBy(common.day_of().alias("day")).agg(F.count(F.lit(1)).alias("readings"))
    notes = read_table(spark, data_dir, "annotations").select(
        "annotation_id", "layer", "short_descr", "start_time",
        F.coalesce("end_time", "start_time").alias("_end"), "end_time")
    notes = notes.filter(F.col("end_time").isNull() | (F.col("end_time") >= F.col("start_time")))
    start = F.col("day").cast("timestamp")
    touch = (F.col("start_time") < start + F.expr("INTERVAL 1 DAY")) & (F.col("_end") >= start)
    out = days.join(notes, touch, "left")
    return out.select("day", "readings", "annotation_id", "layer", "short_descr")


# Reference SQL (DuckDB dialect) for the country lookup.
ATTACH_COUNTRY_SQL = """
SELECT c.c_custkey, COALESCE(n.n_name, 'XXX') AS country_name,
       CASE WHEN n.n_nationkey IS NOT NULL THEN r.r_name END AS region_name
FROM customer c
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their country name and region from the nation table; 'XXX' if unmatched."""
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    countries = nation.join(F.broadcast(region), nation.n_regionkey == region.r_regionkey, "left")
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    out = cust.join(countries, cust.c_nationkey == countries.n_nationkey, "left")
    return out.select("c_custkey", F.coalesce("n_name", F.lit("XXX")).alias("country_name"),
                      F.when(F.col("n_nationkey").isNotNull(), F.col("r_name")).alias("region_name"))


def event_paths(spark: SparkSession, data_dir: str, max_depth: int = 3, min_count: int = 5) -> DataFrame:
    """Sensors per ordered prefix of their status changes, rare prefixes pruned."""
    from sensorlens.operators.readings import status_paths
    rows = common.status(spark, data_dir).select("id", "status", "date")
    return status_paths(rows, max_depth, min_count).select("depth", "path", "sensors")


SENSOR_RANK_SQL = f"""
WITH m AS ({METRICS_SQL}),
c AS (SELECT municipality, id, count(*) AS readings FROM m GROUP BY municipality, id)
SELECT municipality, id, readings,
       CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense,
       CAST(ntile(4) OVER w AS INTEGER) AS quartile, lag(readings) OVER w AS prev_readings
FROM c WINDOW w AS (PARTITION BY municipality ORDER BY readings DESC, id ASC)
"""

LIVE_AIR_QUALITY_SQL = f"""
WITH m AS ({METRICS_SQL}),
w AS (SELECT municipality, make_timestamp(CAST(floor(epoch_us(date) / 3600000000) AS BIGINT) * 3600000000) AS window_start, pm2_5
      FROM m WHERE date IS NOT NULL)
SELECT municipality, CAST(window_start AS TIMESTAMP) AS window_start,
       CAST(window_start + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       avg(pm2_5) AS avg_pm2_5, min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5, count(pm2_5) AS readings
FROM w GROUP BY municipality, window_start
"""

SENSOR_HEALTH_DAILY_SQL = f"""
WITH s AS ({STATUS_SQL})
SELECT id, CAST(date AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE status = 'Normal') / count(*) AS share_normal, avg(wifi) AS avg_wifi,
       max(CAST(trunc((epoch_us(date) - epoch_us(last_reading_date)) / 1000000.0) AS BIGINT)) AS max_age_seconds
FROM s WHERE date IS NOT NULL GROUP BY id, CAST(date AS DATE)
"""

LATEST_SENSOR_STATUS_SQL = f"""
SELECT id, message_id, last_reading_date, confidence, date, name, municipality, latitude, longitude, wifi,
       status, last_reading_time_diff
FROM (SELECT *, row_number() OVER (PARTITION BY id, name, municipality, latitude, longitude
                                   ORDER BY date DESC, message_id DESC) AS rn
      FROM ({STATUS_ROWS_SQL}) WHERE date IS NOT NULL)
WHERE rn = 1
"""

UNREGISTERED_SENSORS_SQL = f"""
WITH d AS ({DECODED_SQL})
SELECT d.id, count(*) AS messages, timezone('UTC', min(d.received_at)) AS first_received
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM sensor_registry r
  WHERE regexp_matches(d.id, '^\\s*[+-]?\\d{{1,18}}\\s*$') AND TRY_CAST(trim(d.id) AS BIGINT) = r.id)
GROUP BY d.id
"""

SENSOR_COVERAGE_SQL = f"""
WITH d AS (SELECT TRY_CAST(trim(id) AS BIGINT) AS id FROM ({DECODED_SQL})
           WHERE regexp_matches(id, '^\\s*[+-]?\\d{{1,18}}\\s*$')),
seen AS (SELECT id, count(*) AS messages FROM d GROUP BY id),
reg AS (SELECT id, count(*) AS registry_rows FROM sensor_registry GROUP BY id)
SELECT COALESCE(reg.id, seen.id) AS id, COALESCE(registry_rows, 0) AS registry_rows, COALESCE(messages, 0) AS messages
FROM reg FULL OUTER JOIN seen ON reg.id = seen.id
"""

STALE_SENSORS_SQL = f"""
WITH m AS ({METRICS_SQL}),
t AS (SELECT max(date) AS t FROM m),
last AS (SELECT CAST(id AS BIGINT) AS id, max(date) AS last_date FROM m WHERE date IS NOT NULL GROUP BY 1),
ids AS (SELECT DISTINCT id FROM sensor_registry)
SELECT ids.id, last.last_date,
       CAST(floor((epoch_us(t.t) - epoch_us(last.last_date)) / 3600000000.0) AS BIGINT) AS hours_silent
FROM ids LEFT JOIN last ON ids.id = last.id, t
WHERE last.last_date IS NULL OR last.last_date < t.t - INTERVAL 24 HOUR
"""

MESSAGE_EXTRA_FIELDS_SQL = """
SELECT CASE WHEN json_type(value, '$.fw') = 'VARCHAR' THEN json_extract_string(value, '$.fw')
            WHEN json_type(value, '$.fw') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(value, '$.fw') AS VARCHAR) END AS fw,
       list_contains(json_keys(value), 'diag') AS has_diag, count(*) AS messages,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM sensor_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
GROUP BY 1, 2
"""

AIR_QUALITY_HISTORY_SQL = f"""
WITH rows AS (
  SELECT 'live' AS origin, municipality, pm2_5, date FROM ({METRICS_SQL})
  UNION ALL SELECT 'history', municipality, pm2_5, date FROM ({HISTORY_SQL})),
d AS (SELECT origin, municipality, CAST(date AS DATE) AS day, avg(pm2_5) AS avg_pm2_5, count(pm2_5) AS readings
      FROM rows WHERE date IS NOT NULL GROUP BY 1, 2, 3)
SELECT d.origin, d.municipality, p.iso_code, d.day, d.avg_pm2_5, d.readings
FROM d LEFT JOIN place_codes p ON d.municipality = p.municipality
"""

EVALUATE_ALERTS_SQL = f"""
WITH vals AS (
  SELECT municipality, date, 'pm2_5' AS metric, pm2_5 AS value FROM ({METRICS_SQL})
  UNION ALL SELECT municipality, date, 'humidity', humidity FROM ({METRICS_SQL})
  UNION ALL SELECT municipality, date, 'temperature', temperature FROM ({METRICS_SQL})
  UNION ALL SELECT municipality, date, 'pressure', pressure FROM ({METRICS_SQL})
  UNION ALL SELECT municipality, date, 'wifi', CAST(wifi AS DOUBLE) FROM ({STATUS_SQL})
  UNION ALL SELECT municipality, date, 'confidence', CAST(confidence AS DOUBLE) FROM ({STATUS_SQL})),
span AS (SELECT min(epoch_us(date)) AS lo, max(epoch_us(date)) AS hi FROM vals WHERE date IS NOT NULL),
places AS (SELECT DISTINCT municipality FROM vals WHERE municipality IS NOT NULL),
r AS (SELECT * FROM alert_rules WHERE active),
scoped AS (SELECT r.rule_id, COALESCE(r.municipality, p.municipality) AS municipality, r.operator, r.threshold, r.window_seconds
           FROM r LEFT JOIN places p ON r.municipality IS NULL),
grid AS (SELECT s.*, make_timestamp(w * 1000000) AS window_start
         FROM scoped s, span, range(CAST(floor(lo / 1e6 / s.window_seconds) * s.window_seconds AS BIGINT),
                                    CAST(floor(hi / 1e6 / s.window_seconds) * s.window_seconds AS BIGINT) + 1,
                                    s.window_seconds) t(w)),
measured AS (
  SELECT r.rule_id, v.municipality,
         make_timestamp((epoch_us(v.date) - ((epoch_us(v.date) % (r.window_seconds * 1000000)) + r.window_seconds * 1000000) % (r.window_seconds * 1000000))) AS window_start,
         avg(v.value) AS value
  FROM vals v JOIN r ON v.metric = r.metric AND (r.municipality IS NULL OR r.municipality = v.municipality)
  WHERE v.date IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.rule_id, g.municipality, CAST(g.window_start AS TIMESTAMP) AS window_start, m.value,
       CASE g.operator WHEN 'not null' THEN m.value IS NOT NULL AND m.value <> 0
            WHEN '>=' THEN COALESCE(m.value, 0) >= g.threshold WHEN '>' THEN COALESCE(m.value, 0) > g.threshold
            WHEN '<=' THEN COALESCE(m.value, 0) <= g.threshold WHEN '<' THEN COALESCE(m.value, 0) < g.threshold
            WHEN '==' THEN COALESCE(m.value, 0) = g.threshold WHEN '!=' THEN COALESCE(m.value, 0) <> g.threshold END AS fired
FROM grid g LEFT JOIN measured m ON g.rule_id = m.rule_id AND g.municipality = m.municipality AND g.window_start = m.window_start
"""

DROP_REPEATED_READINGS_SQL = f"""
WITH d AS ({DECODED_SQL}),
k AS (SELECT *, min(message_id) OVER (PARTITION BY id, date ORDER BY received_at
                                      RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW) AS first_near
      FROM d WHERE id IS NOT NULL AND date IS NOT NULL)
SELECT message_id, id, pm2_5, humidity, temperature, pressure, timezone('UTC', last_seen) AS last_seen, rssi,
       channel_status, confidence, timezone('UTC', date) AS date
FROM k WHERE first_near = message_id
UNION ALL
SELECT message_id, id, pm2_5, humidity, temperature, pressure, timezone('UTC', last_seen), rssi, channel_status,
       confidence, timezone('UTC', date)
FROM d WHERE id IS NULL OR date IS NULL
"""

ANNOTATE_SERIES_SQL = f"""
WITH d AS (SELECT CAST(date AS DATE) AS day, count(*) AS readings FROM ({METRICS_SQL}) WHERE date IS NOT NULL GROUP BY 1),
a AS (SELECT annotation_id, layer, short_descr, timezone('UTC', start_time) AS s,
             timezone('UTC', COALESCE(end_time, start_time)) AS e FROM annotations
      WHERE end_time IS NULL OR end_time >= start_time)
SELECT d.day, d.readings, a.annotation_id, a.layer, a.short_descr
FROM d LEFT JOIN a ON a.s < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AND a.e >= CAST(d.day AS TIMESTAMP)
"""

EVENT_PATHS_SQL = f"""
WITH s AS (SELECT id, status, date FROM ({STATUS_SQL}) WHERE date IS NOT NULL),
o AS (SELECT id, status, lag(status) OVER (PARTITION BY id ORDER BY date, status) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY date, status) AS rn FROM s),
runs AS (SELECT id, status, row_number() OVER (PARTITION BY id ORDER BY rn) AS k FROM o
         WHERE prev IS NULL OR prev <> status),
seq AS (SELECT id, list(status ORDER BY k) FILTER (WHERE k <= 3) AS statuses FROM runs GROUP BY id),
pre AS (SELECT id, d AS depth, statuses[1:d] AS path FROM seq, range(1, 4) t(d) WHERE d <= len(statuses))
SELECT CAST(depth AS INTEGER) AS depth, path, count(DISTINCT id) AS sensors FROM pre GROUP BY depth, path
HAVING count(DISTINCT id) >= 5
"""

POLL_TOPIC_SENSOR_SETS_SQL = f"""
WITH p AS (SELECT DISTINCT id FROM ({UNPACK_POLL_RESPONSES_SQL}) WHERE id IS NOT NULL),
t AS (SELECT DISTINCT id FROM ({DECODED_SQL}) WHERE id IS NOT NULL)
SELECT id, 'both' AS membership FROM (SELECT id FROM p INTERSECT SELECT id FROM t)
UNION ALL SELECT id, 'poll_only' FROM (SELECT id FROM p EXCEPT SELECT id FROM t)
UNION ALL SELECT id, 'topic_only' FROM (SELECT id FROM t EXCEPT SELECT id FROM p)
"""


def hourly_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and hour: status rows, share with normal channel status, mean wifi."""
    from sensorlens.functions.timegrains import epoch_bucket
    rows = common.status(spark, data_dir).filter(F.col("date").isNotNull())
    return rows.groupBy("municipality", epoch_bucket(F.col("date"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("status") == "Normal") / F.count(F.lit(1))).alias("share_normal"),
        F.avg("wifi").alias("avg_wifi"))


# Accented Latin letters and their base letters, for folding place names.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def fold_name(name):
    """Case-, space- and accent-insensitive key of a place name (combining marks dropped)."""
    stripped = F.regexp_replace(F.translate(name, ACCENTED, UNACCENTED), r"\p{M}", "")
    return F.lower(F.regexp_replace(F.trim(stripped), r"\s+", " "))


def registry_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry municipality spellings that are not a known place name exactly but match one
    after folding case, spaces and accents, with the place they stand for and their sensors."""
    places = common.place_codes(spark, data_dir).select(
        F.col("municipality").alias("place"), "iso_code", fold_name(F.col("municipality")).alias("_key"))
    reg = common.registry(spark, data_dir).filter(F.col("municipality").isNotNull())
    exact = reg.join(F.broadcast(places.select(F.col("place").alias("municipality"))), "municipality", "left_anti")
    variants = exact.withColumn("_key", fold_name(F.col("municipality"))).join(F.broadcast(places), "_key")
    return variants.groupBy(F.col("municipality").alias("spelling"), "place", "iso_code").agg(
        F.count_distinct("id").alias("sensors"))


HOURLY_SENSOR_HEALTH_SQL = f"""
SELECT municipality, make_timestamp(CAST(floor(epoch_us(date) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS readings, count(*) FILTER (WHERE status = 'Normal') / count(*) AS share_normal, avg(wifi) AS avg_wifi
FROM ({STATUS_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2
"""

REGISTRY_NAME_VARIANTS_SQL = """
WITH p AS (SELECT municipality AS place, iso_code,
                  lower(regexp_replace(trim(strip_accents(municipality)), '\\s+', ' ', 'g')) AS k FROM place_codes),
r AS (SELECT id, municipality FROM sensor_registry
      WHERE municipality IS NOT NULL AND municipality NOT IN (SELECT place FROM p))
SELECT r.municipality AS spelling, p.place, p.iso_code, count(DISTINCT r.id) AS sensors
FROM r JOIN p ON lower(regexp_replace(trim(strip_accents(r.municipality)), '\\s+', ' ', 'g')) = p.k
GROUP BY 1, 2, 3
"""
