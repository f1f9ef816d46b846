"""Column expressions for sensor readings: calibration, health labels and reading age.

Every function maps Columns to a Column and stays inside Spark's generated code, so the
same expressions serve batch tables and streaming micro-batches.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone the processed outputs are rendered in (the dashboards' wall time).
DASHBOARD_ZONE = "America/Sao_Paulo"

# Channel status codes and their labels (0 normal, 1 and 2 one channel off, else off).
CHANNEL_STATUS_LABELS = {0: "Normal", 1: "Medidor A desativado", 2: "Medidor B desativado"}
CHANNEL_STATUS_OTHER = "Desativado"


def calibrate_pm25(x: Column) -> Column:
    """LRAPA correction: 0 stays 0, otherwise round(0.5·x − 0.66, 2); not clamped.

    Computed in decimal from the reading's decimal value, so half-cent results round half up
    exactly (in binary floating point 0.5·7.47 − 0.66 is 3.0749999…, not 3.075). Values beyond the
    decimal's range, where cents no longer count, are computed in floating point.
    """
    exact = x.try_cast("decimal(30,10)") * F.lit(Decimal("0.5")) - F.lit(Decimal("0.66"))
    return F.when(x == 0, F.lit(0.0)).otherwise(F.coalesce(F.round(exact, 2).cast("double"), x * 0.5 - 0.66))


def calibrate_humidity(x: Column) -> Column:
    """round(1.04·x, 2), computed in decimal so ties round half up exactly; may exceed 100."""
    return F.round(x.cast("decimal(12,0)") * F.lit(Decimal("1.04")), 2).cast("double")


def calibrate_temperature(x: Column) -> Column:
    """Fahrenheit with an 8 °F sensor offset to Celsius: 0 stays 0, else round((x − 40)·5/9, 2)."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.round((x - 40.0) * 5.0 / 9.0, 2))


def round_pressure(x: Column) -> Column:
    return F.round(x, 2)


def to_wall_time(ts: Column, zone: str = DASHBOARD_ZONE) -> Column:
    """Shift a UTC instant so that its UTC rendering shows the wall time of ``zone``."""
    return F.from_utc_timestamp(ts, zone)


def wifi_strength(rssi: Column) -> Column:
    """max(0, 100 + rssi); a NULL rssi gives 0; the only upper bound is the largest int."""
    return F.least(F.greatest(F.lit(0), rssi.cast("bigint") + 100), F.lit(2**31 - 1)).cast("int")


def channel_status_label(code: Column) -> Column:
    expr = None
    for value, label in CHANNEL_STATUS_LABELS.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    return expr.otherwise(CHANNEL_STATUS_OTHER)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` truncated toward zero; NULL if either is NULL."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)).cast("bigint")


def format_duration(seconds: Column) -> Column:
    """'Dd Hh Mm Ss' with floored days and floored remainders (−1 s → '-1d 23h 59m 59s')."""
    days = F.floor(seconds / 86400)
    rest = F.pmod(seconds, F.lit(86400))
    return F.when(seconds.isNotNull(), F.format_string(
        "%dd %dh %dm %ds", days, F.floor(rest / 3600), F.floor(F.pmod(rest, F.lit(3600)) / 60),
        F.pmod(rest, F.lit(60))))


def pm25_band(pm25: Column) -> Column:
    """Air quality band of a corrected PM2.5 value: good < 12 <= moderate < 35.5 <= unhealthy."""
    return (F.when(pm25 < 12, "good").when(pm25 < 35.5, "moderate")
            .when(pm25 >= 35.5, "unhealthy"))


def integer_id(text: Column) -> Column:
    """A sensor id text read as an integer, surrounding white space allowed; else NULL."""
    return F.regexp_extract(text, r"^\s*([+-]?\d+)\s*$", 1).try_cast("bigint")
