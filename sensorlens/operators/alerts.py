"""Alert evaluation and notification states.

Rules are a small, fixed table of definitions; readings are the large side. Evaluation is a
join of readings to rules on the metric name, an epoch-aligned window aggregate, and a
left join from a (rule, municipality, window) grid so that windows without rows count as 0.
The grace-period state machine is inherently sequential per rule and municipality; it runs
per group on that group's window checks only (one row per window, not per reading).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATORS = (">=", ">", "<=", "<", "==", "!=", "not null")

STATE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("state", T.StringType()),
])


def fired(value: Column, operator: Column, threshold: Column) -> Column:
    """Whether a check fires: ``not null`` means neither NULL nor 0; otherwise NULL reads as 0
    and is compared with the threshold (== and != exact)."""
    v = F.coalesce(value, F.lit(0.0))
    return (F.when(operator == "not null", value.isNotNull() & (value != 0))
            .when(operator == ">=", v >= threshold).when(operator == ">", v > threshold)
            .when(operator == "<=", v <= threshold).when(operator == "<", v < threshold)
            .when(operator == "==", v == threshold).when(operator == "!=", v != threshold))


def evaluate_alerts(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Check every active rule per municipality and evaluation window.

    ``values`` is long form ``(municipality, date, metric, value)``. Windows run from the
    window of the earliest to that of the latest dated row; a rule without a municipality
    covers every non-null municipality of ``values``.
    """
    active = F.broadcast(rules.filter(F.col("active")).select(
        "rule_id", F.col("metric").alias("_metric"), F.col("municipality").alias("_scope"),
        "operator", "threshold", "window_seconds"))
    dated = values.filter(F.col("date").isNotNull())
    secs = F.unix_micros("date") / 1_000_000
    span = dated.agg(F.min(secs).alias("_lo"), F.max(secs).alias("_hi"))
    places = values.filter(F.col("municipality").isNotNull()).select("municipality").distinct()
    w = F.col("window_seconds")
    scoped = active.crossJoin(F.broadcast(span))
    per_rule_places = (scoped.filter(F.col("_scope").isNull()).crossJoin(places)
                       .unionByName(scoped.filter(F.col("_scope").isNotNull())
                                    .withColumn("municipality", F.col("_scope"))))
    grid = per_rule_places.withColumn("_ws", F.explode(F.sequence(
        (F.floor(F.col("_lo") / w) * w).cast("bigint"), (F.floor(F.col("_hi") / w) * w).cast("bigint"),
        w.cast("bigint")))).select("rule_id", "municipality", "operator", "threshold",
                                   F.timestamp_seconds("_ws").alias("window_start"))
    joined = dated.join(active, F.col("metric") == F.col("_metric")).filter(
        F.col("_scope").isNull() | (F.col("_scope") == F.col("municipality")))
    micros = F.unix_micros("date")
    width = F.col("window_seconds") * 1_000_000
    measured = joined.groupBy("rule_id", "municipality", F.timestamp_micros(
        micros - F.pmod(micros, width)).alias("window_start")).agg(F.avg("value").alias("value"))
    out = grid.join(measured, ["rule_id", "municipality", "window_start"], "left")
    return out.select("rule_id", "municipality", "window_start", "value",
                      fired(F.col("value"), F.col("operator"), F.col("threshold")).alias("fired"))


def _grace_states(pdf: pd.DataFrame) -> pd.DataFrame:
    """Grace-period states of checks, series by series in time order."""
    pdf = pdf.sort_values(["municipality", "window_start"], na_position="first", kind="stable")
    towns = pdf["municipality"].to_numpy()
    starts = pdf["window_start"].to_numpy(dtype="datetime64[us]").astype("int64")
    fires = pdf["fired"].fillna(False).to_numpy(dtype=bool)
    graces = pdf["grace_seconds"].to_numpy(dtype="int64") * 1_000_000
    states = np.empty(len(pdf), dtype=object)
    last, prev_town, first = 0, None, True
    for i in range(len(pdf)):
        if first or towns[i] != prev_town:
            last_set, prev_town, first = False, towns[i], False
        if last_set and starts[i] < last + graces[i]:
            states[i] = "grace"
        elif fires[i]:
            states[i] = "fired"
            last, last_set = starts[i], True
        else:
            states[i] = "ok"
    return pd.DataFrame({"rule_id": pdf["rule_id"].to_numpy(), "municipality": towns,
                         "window_start": pdf["window_start"].to_numpy(), "state": states})


def alert_states(checks: DataFrame, rules: DataFrame) -> DataFrame:
    """Notification state of every check: 'fired', 'grace' (within ``grace_seconds`` after
    the last fired check, whatever its value) or 'ok'. Grace checks never extend the period.

    The checks of one rule and municipality (one row per window, so bounded by the time span, not
    by the number of readings) are processed in one pandas call.
    """
    with_grace = checks.join(rules.select("rule_id", "grace_seconds"), "rule_id")
    return with_grace.groupBy("rule_id", "municipality").applyInPandas(_grace_states, STATE_SCHEMA)


STREAM_STATE_SCHEMA = T.StructType([T.StructField("last_fired", T.TimestampType())])


def _grace_stream(key, batches, state):
    """Streaming grace states per (rule, municipality): the last fired time is the state."""
    last = state.get[0] if state.exists else None
    out = []
    for pdf in batches:
        for row in pdf.sort_values("window_start").itertuples(index=False):
            ws = pd.Timestamp(row.window_start)
            if last is not None and ws < pd.Timestamp(last) + pd.Timedelta(seconds=int(row.grace_seconds)):
                st = "grace"
            elif bool(row.fired):
                st, last = "fired", ws
            else:
                st = "ok"
            out.append((row.rule_id, row.municipality, ws, st))
    if last is not None:
        state.update((pd.Timestamp(last).to_pydatetime(),))
    if out:
        yield pd.DataFrame(out, columns=["rule_id", "municipality", "window_start", "state"])


def alert_states_stream(checks: DataFrame, rules: DataFrame) -> DataFrame:
    """Streaming form of ``alert_states``: checks arrive in window order per rule and
    municipality; the last fired time per key is kept in state between micro-batches."""
    with_grace = checks.join(rules.select("rule_id", "grace_seconds"), "rule_id")
    return with_grace.groupBy("rule_id", "municipality").applyInPandasWithState(
        _grace_stream, STATE_SCHEMA, STREAM_STATE_SCHEMA, "append", "NoTimeout")
