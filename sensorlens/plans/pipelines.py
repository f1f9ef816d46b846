"""Queries over the processed readings and the history, and the reference SQL of the ingestion
and processing jobs, which ``sensorlens.plans.streams`` runs.

Each function takes a session and a data folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.sensors import attach_region_code
from sensorlens.plans import common


# Reference SQL (DuckDB dialect, tables as views under their own names) for decoded readings:
# messages that are JSON objects, each field typed by the JSON kind it holds (times kept as
# UTC instants).
DECODED_SQL = r"""
WITH objects AS (
  SELECT message_id, received_at, value FROM sensor_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
SELECT message_id, received_at,
  CASE json_type(value, '$.id') WHEN 'VARCHAR' THEN json_extract_string(value, '$.id')
       WHEN 'BIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR)
       WHEN 'UBIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR) END AS id,
  CASE WHEN json_type(value, '$.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.pm2_5') AS DOUBLE) END AS pm2_5,
  CASE WHEN json_type(value, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.humidity') AS INTEGER) END AS humidity,
  CASE WHEN json_type(value, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN json_type(value, '$.pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.pressure') AS DOUBLE) END AS pressure,
  CASE WHEN json_type(value, '$.last_seen') IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(json_extract_string(value, '$.last_seen') AS BIGINT)) END AS last_seen,
  CASE WHEN json_type(value, '$.rssi') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.rssi') AS INTEGER) END AS rssi,
  CASE WHEN json_type(value, '$.channel_status') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.channel_status') AS INTEGER) END AS channel_status,
  CASE WHEN json_type(value, '$.confidence') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.confidence') AS INTEGER) END AS confidence,
  CASE WHEN json_type(value, '$.date') = 'VARCHAR'
            AND regexp_matches(json_extract_string(value, '$.date'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$')
       THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(value, '$.date'), '(Z|[+-]\d{2}:\d{2})$')
                          THEN replace(json_extract_string(value, '$.date'), 'Z', '+00:00')
                          ELSE json_extract_string(value, '$.date') || '+00:00' END AS TIMESTAMPTZ)
       WHEN json_type(value, '$.date') IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(json_extract_string(value, '$.date') AS BIGINT)) END AS date
FROM objects
"""

PARSE_SQL = f"""
SELECT message_id, id, pm2_5, humidity, temperature, pressure, timezone('UTC', last_seen) AS last_seen, rssi,
       channel_status, confidence, timezone('UTC', date) AS date
FROM ({DECODED_SQL})
"""

# Decoded readings joined to every registry row whose id equals the reading's id read as an
# integer (surrounding white space allowed).
REGISTERED_SQL = f"""
SELECT CAST(r.id AS VARCHAR) AS id, d.message_id, d.pm2_5, d.humidity, d.temperature, d.pressure, d.last_seen,
       d.rssi, d.channel_status, d.confidence, d.date, r.name, r.municipality, r.latitude, r.longitude
FROM ({DECODED_SQL}) d JOIN sensor_registry r
  ON regexp_matches(d.id, '^\\s*[+-]?\\d{{1,18}}\\s*$') AND TRY_CAST(trim(d.id) AS BIGINT) = r.id
"""

# The metrics job's rows: calibration rounded half up on the decimal value, São Paulo wall time.
METRICS_SQL = f"""
SELECT id,
  CASE WHEN pm2_5 = 0 THEN 0.0 ELSE CAST(round(CAST(CAST(pm2_5 AS VARCHAR) AS DECIMAL(30, 10)) * 0.5 - 0.66, 2) AS DOUBLE) END AS pm2_5,
  CAST(round(CAST(humidity AS DECIMAL(12, 0)) * 1.04, 2) AS DOUBLE) AS humidity,
  CASE WHEN temperature = 0 THEN 0.0 ELSE CAST(round(CAST(CAST((temperature - 40.0) * 5.0 / 9.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS temperature,
  CAST(round(CAST(CAST(pressure AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS pressure,
  timezone('America/Sao_Paulo', date) AS date,
  municipality
FROM ({REGISTERED_SQL})
"""

# The status job's rows (with the message id of each reading): wifi strength, channel label
# and reading age, São Paulo wall time.
STATUS_ROWS_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN date IS NULL OR last_seen IS NULL THEN NULL
                 ELSE CAST(trunc((epoch_us(date) - epoch_us(last_seen)) / 1000000.0) AS BIGINT) END AS secs
  FROM ({REGISTERED_SQL}))
SELECT id, timezone('America/Sao_Paulo', last_seen) AS last_reading_date, confidence,
       timezone('America/Sao_Paulo', date) AS date, name, municipality, latitude, longitude,
       CAST(greatest(0, 100 + COALESCE(rssi, -100)) AS INTEGER) AS wifi,
       CASE channel_status WHEN 0 THEN 'Normal' WHEN 1 THEN 'Medidor A desativado'
            WHEN 2 THEN 'Medidor B desativado' ELSE 'Desativado' END AS status,
       CASE WHEN secs IS NOT NULL THEN printf('%dd %dh %dm %ds', CAST(floor(secs / 86400.0) AS BIGINT),
            CAST(floor(((secs % 86400 + 86400) % 86400) / 3600.0) AS BIGINT),
            CAST(floor(((secs % 3600 + 3600) % 3600) / 60.0) AS BIGINT), (secs % 60 + 60) % 60) END
         AS last_reading_time_diff,
       message_id
FROM a
"""

STATUS_SQL = f"""
SELECT * EXCLUDE (message_id) FROM ({STATUS_ROWS_SQL})
"""


def load_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical CSV lines as typed history readings."""
    return common.history(spark, data_dir)


def attach_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics rows with the region code of their municipality (exact name match)."""
    rows = common.metrics(spark, data_dir)
    return attach_region_code(rows, common.place_codes(spark, data_dir)).select(
        "id", "municipality", "iso_code", "pm2_5", "date")


def daily_pm25_by_municipality(spark: SparkSession, data_dir: str,
                               since: str = "2026-06-01", until: str = "2026-09-01") -> DataFrame:
    """Daily mean corrected PM2.5 per municipality in [since, until), with region codes.

    The time filter runs on the stored wall time before the aggregate; the aggregate is a
    partial (map-side) then final hash aggregate on (day, municipality), and only the small
    aggregate meets the broadcast place list.
    """
    rows = common.metrics(spark, data_dir, since=since, until=until)
    daily = rows.groupBy(common.day_of().alias("day"), "municipality").agg(
        F.avg("pm2_5").alias("avg_pm2_5"), F.count("pm2_5").alias("readings"))
    return attach_region_code(daily, common.place_codes(spark, data_dir)).select(
        "day", "municipality", "iso_code", "avg_pm2_5", "readings")


DAILY_PM25_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT CAST(m.date AS DATE) AS day, m.municipality, p.iso_code, avg(m.pm2_5) AS avg_pm2_5,
       count(m.pm2_5) AS readings
FROM m LEFT JOIN place_codes p ON m.municipality = p.municipality
WHERE m.date >= TIMESTAMP '2026-06-01' AND m.date < TIMESTAMP '2026-09-01'
GROUP BY CAST(m.date AS DATE), m.municipality, p.iso_code
"""

REGION_CODES_SQL = f"""
WITH m AS ({METRICS_SQL})
SELECT m.id, m.municipality, p.iso_code, m.pm2_5, m.date
FROM m LEFT JOIN place_codes p ON m.municipality = p.municipality
"""

# Historical CSV lines as history readings: the longest leading decimal number of the PM2.5
# text rounded half up to 2 places, and 'YYYY-MM-DD HH:MM:SS' dates read as UTC.
HISTORY_SQL = r"""
SELECT municipio AS municipality,
       CAST(round(TRY_CAST(NULLIF(regexp_extract(pm2_5, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1), '') AS DECIMAL(38, 18)), 2) AS DOUBLE) AS pm2_5,
       CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') END AS date
FROM history_csv
"""

UNPACK_POLL_RESPONSES_SQL = r"""
WITH rows AS (
  SELECT poll_id, fields, data_time_stamp, UNNEST(data) AS row, generate_subscripts(data, 1) - 1 AS row_no
  FROM poll_responses),
cells AS (
  SELECT poll_id, CAST(row_no AS INTEGER) AS row_no, data_time_stamp,
         NULLIF(CASE WHEN list_position(fields, 'sensor_index') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'sensor_index')] END, '') AS id,
         NULLIF(CASE WHEN list_position(fields, 'last_seen') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'last_seen')] END, '') AS last_seen,
         NULLIF(CASE WHEN list_position(fields, 'rssi') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'rssi')] END, '') AS rssi,
         NULLIF(CASE WHEN list_position(fields, 'channel_flags') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'channel_flags')] END, '') AS channel_status,
         NULLIF(CASE WHEN list_position(fields, 'confidence') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'confidence')] END, '') AS confidence,
         NULLIF(CASE WHEN list_position(fields, 'humidity') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'humidity')] END, '') AS humidity,
         NULLIF(CASE WHEN list_position(fields, 'temperature') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'temperature')] END, '') AS temperature,
         NULLIF(CASE WHEN list_position(fields, 'pressure') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'pressure')] END, '') AS pressure,
         NULLIF(CASE WHEN list_position(fields, 'pm2.5') BETWEEN 1 AND len(row) THEN row[list_position(fields, 'pm2.5')] END, '') AS pm2_5
  FROM rows)
SELECT poll_id, row_no, id,
  CASE WHEN regexp_matches(last_seen, '^[+-]?\d+$') THEN make_timestamp(TRY_CAST(last_seen AS BIGINT) * 1000000) END AS last_seen,
  CASE WHEN regexp_matches(rssi, '^[+-]?\d+$') THEN TRY_CAST(rssi AS INTEGER) END AS rssi,
  CASE WHEN regexp_matches(channel_status, '^[+-]?\d+$') THEN TRY_CAST(channel_status AS INTEGER) END AS channel_status,
  CASE WHEN regexp_matches(confidence, '^[+-]?\d+$') THEN TRY_CAST(confidence AS INTEGER) END AS confidence,
  CASE WHEN regexp_matches(humidity, '^[+-]?\d+$') THEN TRY_CAST(humidity AS INTEGER) END AS humidity,
  CASE WHEN regexp_matches(temperature, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(temperature AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(pressure, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(pressure AS DOUBLE) END AS pressure,
  CASE WHEN regexp_matches(pm2_5, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(pm2_5 AS DOUBLE) END AS pm2_5,
  make_timestamp(data_time_stamp * 1000000) AS date
FROM cells
"""

QUARANTINED_MESSAGES_SQL = """
SELECT message_id, value FROM sensor_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
"""
