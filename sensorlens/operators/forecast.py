"""Per-series forecasts with trend and daily, weekly and yearly seasonality.

An additive model in the spirit of Taylor and Letham, "Forecasting at Scale" (2018): a
piecewise-linear trend with evenly spaced changepoints plus Fourier terms for each
seasonality, fitted by ridge regression (changepoint slopes shrunk hardest).

Values are fitted on an inverse hyperbolic sine scale: near zero it is plain, further out it is
logarithmic, as the noise of measured concentrations grows with their level.

The interval comes from errors on held-out data. Each series is forecast again from several
earlier moments, and these forecasts are compared with what was then observed. The size of the
errors, over all series, gives the interval for every day ahead, so it widens as far as forecasts
really get worse. It counts errors in both directions alike, since a rise in one season is the fall
of the next.

Fitting runs per series with ``applyInPandas`` on already aggregated points (one row per series
and time step), so a group's size is bounded by the time span, not by the number of readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86400.0
SEASONS = {"daily": (DAY, 4), "weekly": (7 * DAY, 3), "yearly": (365.25 * DAY, 2)}

#: Earlier moments that each series is forecast from to learn how far forecasts are off.
ORIGINS = 6


def _design(t: np.ndarray, t0: float, span: float, changepoints: np.ndarray) -> np.ndarray:
    x = (t - t0) / span
    cols = [np.ones_like(x), x]
    cols += [np.maximum(0.0, x - c) for c in changepoints]
    for period, order in SEASONS.values():
        for k in range(1, order + 1):
            w = 2 * np.pi * k * t / period
            cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols)


def fit_predict(times: np.ndarray, values: np.ndarray, at: np.ndarray, n_changepoints: int = 10,
                recent_days: float = 56.0) -> np.ndarray:
    """Fit on (times in epoch seconds, values), one point or more, and predict at ``at``. Values
    and predictions are on the scale of the fit."""
    # Weight recent history more: the forecast horizon cares about the current regime.
    last = times.max()
    t0, span = times.min(), max(last - times.min(), DAY)
    cps = np.linspace(0, 0.8, n_changepoints + 2)[1:-1]
    root = np.sqrt(np.exp(-(last - times) / DAY / recent_days))
    rows = _design(times, t0, span, cps) * root[:, None]
    penalty = np.full(rows.shape[1], 1.0)
    penalty[0] = 0.0
    penalty[2:2 + len(cps)] = 50.0
    coef = np.linalg.solve(rows.T @ rows + np.diag(penalty), rows.T @ (values * root))
    # Beyond the last point the trend is held at its final level, so a short-lived slope is
    # not extrapolated over the horizon; the seasonal terms continue.
    ahead = _design(at, t0, span, cps)
    trend = slice(1, 2 + len(cps))
    ahead[at > last, trend] = _design(np.array([last]), t0, span, cps)[0, trend]
    return ahead @ coef


def _seconds(ts: pd.Series | pd.DatetimeIndex) -> np.ndarray:
    return np.asarray(ts, dtype="datetime64[ns]").astype("int64") / 1e9


def _day_ahead(ts: Column, origin: Column) -> Column:
    """Which day after ``origin`` a time lies in, from 0; times before count as 0."""
    return F.greatest(F.floor((F.unix_seconds(ts) - F.unix_seconds(origin)) / int(DAY)), F.lit(0))


def held_out_errors(points: DataFrame, cutoff: pd.Timestamp, horizon: pd.Timedelta) -> DataFrame:
    """Observed minus forecast value for every point (key, ts, scaled) after one of ``ORIGINS``
    moments half a horizon apart, forecast from the points before it: ts, origin, error."""
    origins = [cutoff - horizon * (n / 2 + 1) for n in range(ORIGINS)]

    def work(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ts")
        out = []
        for origin in origins:
            past = series[series["ts"] < origin]
            future = series[(series["ts"] >= origin) & (series["ts"] < origin + horizon)]
            if len(past) and len(future):
                guess = fit_predict(_seconds(past["ts"]), past["scaled"].to_numpy(), _seconds(future["ts"]))
                out.append(pd.DataFrame({"ts": future["ts"], "origin": origin, "error": future["scaled"] - guess}))
        return pd.concat(out) if out else pd.DataFrame(columns=["ts", "origin", "error"])

    return points.groupBy("key").applyInPandas(work, "ts timestamp, origin timestamp, error double")


def forecast_series(points: DataFrame, key: str, time: str, value: str, cutoff: str,
                    horizon_steps: int, step_seconds: int, interval: float = 0.8) -> DataFrame:
    """Fit every series on its points before ``cutoff`` and forecast ``horizon_steps`` steps
    from ``cutoff``. Points without a value or time are unobserved and left out.

    Output columns: key, time, value (observed; NULL in the future) and ``<value>__yhat``,
    ``__yhat_lower``, ``__yhat_upper``. Fitted points have the interval of the first day ahead.
    """
    cut, step = pd.Timestamp(cutoff), pd.Timedelta(seconds=step_seconds)
    future = pd.date_range(cut, periods=horizon_steps, freq=step)
    # A NULL key is a series of its own; inside a struct it groups like any other.
    known = points.select(F.struct(F.col(key).alias("name")).alias("key"), F.col(time).alias("ts"), F.col(value).cast("double").alias("value")) \
        .where(F.col("value").isNotNull() & (F.col("ts") < F.lit(cutoff).cast("timestamp"))).withColumn("scaled", F.asinh("value"))

    def work(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ts")
        at = pd.DatetimeIndex(series["ts"]).append(future)
        return pd.DataFrame({"key": [series["key"].iloc[0]] * len(at), "ts": at, "value": [*series["value"], *[None] * len(future)],
                             "guess": fit_predict(_seconds(series["ts"]), series["scaled"].to_numpy(), _seconds(at))})

    widths = held_out_errors(known, cut, horizon_steps * step) \
        .groupBy(_day_ahead(F.col("ts"), F.col("origin")).alias("day")).agg(F.percentile_approx(F.abs("error"), interval, 10_000).alias("width"))
    fitted = known.groupBy("key").applyInPandas(work, "key struct<name:string>, ts timestamp, value double, guess double") \
        .withColumn("day", _day_ahead(F.col("ts"), F.lit(cutoff).cast("timestamp")))
    # Where no series reaches back far enough to be held out, the whole range of values is possible.
    spread = known.agg(F.max("scaled") - F.min("scaled")).first()[0] or 0.0
    width = F.coalesce("width", F.lit(spread))
    return fitted.join(widths, "day", "left").select(
        F.col("key.name").alias(key), F.col("ts").alias(time), F.col("value").alias(value), F.sinh("guess").alias(f"{value}__yhat"),
        F.sinh(F.col("guess") - width).alias(f"{value}__yhat_lower"), F.sinh(F.col("guess") + width).alias(f"{value}__yhat_upper"))
