"""Time grains: bucket a timestamp to the start of its period.

Sub-day grains are epoch-aligned multiples; calendar grains use ``date_trunc``. Weeks start
on Monday unless the grain says otherwise. All results are timestamps in the session's
(UTC) rendering, i.e. the stored wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_SECONDS = {
    "PT1S": 1, "PT5S": 5, "PT30S": 30, "PT1M": 60, "PT5M": 300, "PT10M": 600, "PT15M": 900,
    "PT30M": 1800, "PT1H": 3600, "PT6H": 21600,
}
_CALENDAR = {"P1D": "day", "P1W": "week", "P1M": "month", "P3M": "quarter", "P1Y": "year"}
GRAINS = sorted(list(_FIXED_SECONDS) + list(_CALENDAR) + [
    "P1W_SUNDAY", "P1W_MONDAY", "P1W_ENDING_SATURDAY", "P1W_ENDING_SUNDAY"])


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` length holding ``ts``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def time_bucket(ts: Column, grain: str) -> Column:
    """Start of the ``grain`` period holding ``ts`` (ISO-8601 duration names)."""
    if grain in _FIXED_SECONDS:
        return epoch_bucket(ts, _FIXED_SECONDS[grain])
    if grain in _CALENDAR:
        return F.date_trunc(_CALENDAR[grain], ts)
    if grain == "P1W_MONDAY":
        return F.date_trunc("week", ts)
    if grain == "P1W_SUNDAY":
        return F.date_trunc("week", ts + F.expr("INTERVAL 1 DAY")) - F.expr("INTERVAL 1 DAY")
    if grain == "P1W_ENDING_SATURDAY":
        return F.date_trunc("week", ts + F.expr("INTERVAL 1 DAY")) + F.expr("INTERVAL 5 DAYS")
    if grain == "P1W_ENDING_SUNDAY":
        return F.date_trunc("week", ts) + F.expr("INTERVAL 6 DAYS")
    raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
