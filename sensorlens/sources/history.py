"""Historical PM2.5 readings: CSV lines as read (all text) to typed history readings.

The history is replayed onto a history topic in bounded blocks (see
``sensorlens.streaming.jobs.run_history_job``); the history job only enforces the schema and
applies no calibration or time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType([
    T.StructField("municipality", T.StringType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("date", T.TimestampType()),
])

CSV_TEXT_SCHEMA = T.StructType([
    T.StructField("municipio", T.StringType()),
    T.StructField("pm2_5", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Longest leading decimal number after leading white space (sign, digits, fraction, exponent).
LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
HISTORY_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def leading_number(text: Column) -> Column:
    """The longest leading decimal number of a text, like a lenient float parse; else NULL."""
    number = F.regexp_extract(text, LEADING_NUMBER, 1)
    return F.when(number != "", number.try_cast("double"))


def round_text_number(text: Column, places: int = 2) -> Column:
    """The longest leading decimal number of a text rounded half up on its decimal value
    (exact decimal arithmetic; numbers beyond the decimal range round as doubles)."""
    number = F.regexp_extract(text, LEADING_NUMBER, 1)
    exact = F.round(number.try_cast("decimal(38,18)"), places).cast("double")
    return F.when(number != "", F.coalesce(exact, F.round(number.try_cast("double"), places)))


def history_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as a UTC instant; other forms and impossible dates give NULL."""
    return F.when(F.regexp_like(text, F.lit(HISTORY_TIME)),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def load_history_csv(lines: DataFrame) -> DataFrame:
    """Typed history readings from CSV text rows (``municipio, pm2_5, date``).

    ``municipality`` keeps the name as written; ``pm2_5`` is rounded to 2 places half up.
    No row is dropped.
    """
    return lines.select(
        F.col("municipio").alias("municipality"),
        round_text_number(F.col("pm2_5")).alias("pm2_5"),
        history_time(F.col("date")).alias("date"),
    )


def read_history_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the historical CSV file(s) as text columns, header included."""
    return (spark.read.schema(CSV_TEXT_SCHEMA).option("header", True).option("sep", sep)
            .option("encoding", "UTF-8").csv(path))


def history_pipeline(messages: DataFrame) -> DataFrame:
    """History messages (JSON bodies in ``value``) to typed history readings.

    Missing or mistyped fields become NULL; no message is dropped.
    """
    parsed = messages.select(F.from_json("value", HISTORY_SCHEMA, {"mode": "PERMISSIVE"}).alias("h"))
    return parsed.select("h.municipality", "h.pm2_5", "h.date")
