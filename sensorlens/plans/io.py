"""Import and export queries: named tables in each write mode, materialised queries and
JSON record exports. Written files go to fresh folders under the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from sensorlens.plans import common
from sensorlens.plans.pipelines import HISTORY_SQL, METRICS_SQL
from sensorlens.session import scratch_path
from sensorlens.sources import files
from sensorlens.sources.tables import read_table


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def save_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows written year by year to a new table: fail, append, a refused fail,
    replace, append. Returns the table's final content."""
    hist = common.history(spark, data_dir)
    year = F.year("date")
    name, path = _table_name("history_years"), scratch_path(spark, "history-years")
    files.save_table(hist.filter(year == 2017), name, "fail", path)
    files.save_table(hist.filter(year == 2018), name, "append", path)
    refused = False
    try:
        files.save_table(hist.filter(year == 2019), name, "fail", path)
    except AnalysisException:
        refused = True
    if not refused:
        raise RuntimeError("fail mode wrote into an existing table")
    files.save_table(hist.filter(year == 2020), name, "replace", path)
    files.save_table(hist.filter(year == 2021), name, "append", path)
    return spark.table(name).select("municipality", "pm2_5", "date")


def materialize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and last reading time per sensor and municipality, saved as a table and as a
    view; the table is read back."""
    view = _table_name("metrics")
    common.metrics(spark, data_dir).createOrReplaceTempView(view)
    sql = (f"SELECT id, municipality, count(*) AS readings, max(date) AS last_date FROM {view} "
           "GROUP BY id, municipality")
    files.materialize_query(spark, sql, _table_name("sensor_activity_view"), as_view=True)
    return files.materialize_query(spark, sql, _table_name("sensor_activity"),
                                   path=scratch_path(spark, "sensor-activity"))


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll envelope timing columns exported as JSON records and read back."""
    polls = read_table(spark, data_dir, "poll_responses").select(
        "poll_id", "time_stamp", "data_time_stamp", "max_age", "polled_at")
    path = scratch_path(spark, "polls-json")
    files.export_json(polls, path)
    return spark.read.schema("poll_id bigint, time_stamp bigint, data_time_stamp bigint, max_age bigint, "
                             "polled_at string").json(path)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor registry exported as a spreadsheet with Portuguese labels, and read back."""
    sensors = read_table(spark, data_dir, "sensor_registry").select("id", "name", "municipality", "latitude", "longitude")
    path = scratch_path(spark, "registry-csv")
    files.export_csv(sensors, path, labels={"id": "ID", "name": "Nome", "municipality": "Município",
                                            "latitude": "Latitude", "longitude": "Longitude"})
    return spark.read.schema(sensors.schema).options(header=True, multiLine=True, escape='"').csv(path)


def history_import(spark: SparkSession, path: str) -> DataFrame:
    """Typed history rows from a ';'-delimited, quoted CSV file with a header, 'NA' and
    empty fields as NULL, and line numbers in file order."""
    out = files.import_csv(spark, path, sep=";", null_values=("", "NA"), types={"pm2_5": "double"},
                           date_columns={"date": "yyyy-MM-dd HH:mm:ss"}, row_numbers="row_no")
    return out.select("row_no", "municipio", "pm2_5", "date")


def registry_import(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Registry pieces stored as Parquet files with differing columns, concatenated by name."""
    return files.import_parquet(spark, paths).select("id", "name", "municipality", "latitude", "longitude")


# Reference SQL (DuckDB dialect) for the outputs these queries read back.
SAVE_TABLE_MODES_SQL = f"""
SELECT * FROM ({HISTORY_SQL}) WHERE year(date) IN (2020, 2021)
"""

MATERIALIZE_QUERY_SQL = f"""
SELECT id, municipality, count(*) AS readings, max(date) AS last_date FROM ({METRICS_SQL}) GROUP BY id, municipality
"""

EXPORT_JSON_RECORDS_SQL = """
SELECT poll_id, time_stamp, data_time_stamp, max_age, strftime(timezone('UTC', polled_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS polled_at
FROM poll_responses
"""

_SAFE_TEXT_SQL = """
CASE WHEN regexp_matches({0}, '^(\\s+|"")?[-@+=%|]') AND NOT regexp_full_match({0}, '-[0-9.]+')
     THEN chr(39) || replace({0}, '|', '\\|') ELSE nullif({0}, '') END AS {0}
"""
EXPORT_CSV_SQL = f"""
SELECT id, {_SAFE_TEXT_SQL.format("name")}, {_SAFE_TEXT_SQL.format("municipality")}, latitude, longitude FROM sensor_registry
"""
