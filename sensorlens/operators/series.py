"""Time-series operators over long-form series ``(keys..., order, values...)``.

Windows are partitioned by the series keys and ordered by an explicit column, so each
series is processed in one task after a shuffle by key. The inputs here are aggregates
(one row per series and time bucket), whose size is bounded by the number of series times
the number of buckets, not by the raw row count. Backward-looking fills use ``last`` over
an ascending frame and forward-looking ones ``last`` over a descending frame, so no frame
ever runs to the unbounded end (which would be quadratic).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.session import scratch_path

from sensorlens.operators.aggregates import join_on_keys


def _series(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _running(keys: list[str], order: list[Column] | str) -> Window:
    order = [order] if isinstance(order, str) else order
    return _series(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling(df: DataFrame, keys: list[str], order: str, column: str, window: int,
            funcs: dict[str, str], min_periods: int | None = None, center: bool = False,
            other: str | None = None, quantile: float = 0.5) -> DataFrame:
    """Row-count rolling statistics in sample form: ``mean, sum, count, min, max, std, var,
    median, quantile, skew, kurt``, and with ``other`` (a second column) ``corr`` and ``cov``.

    Below ``min_periods`` values (default: the window) the result is NULL; an explicit
    ``min_periods`` also drops the first ``min_periods − 1`` rows of each series.
    """
    lo, hi = (-(window // 2), (window - 1) // 2) if center else (-(window - 1), 0)
    w = _series(keys).orderBy(order).rowsBetween(lo, hi)
    need = window if min_periods is None else min_periods
    x = F.col(column)
    n = F.count(x).over(w)
    # Spark's moments are population forms; convert to the sample (bias-corrected) forms.
    g1, g2 = F.skewness(x).over(w), F.kurtosis(x).over(w)
    makers = {
        "mean": F.avg(x).over(w), "sum": F.sum(x).over(w), "count": n, "min": F.min(x).over(w),
        "max": F.max(x).over(w), "std": F.stddev_samp(x).over(w), "var": F.var_samp(x).over(w),
        "median": F.percentile(x, 0.5).over(w), "quantile": F.percentile(x, quantile).over(w),
        "skew": F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2)),
        "kurt": F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))),
    }
    if other is not None:
        makers["corr"] = F.corr(x, F.col(other)).over(w)
        makers["cov"] = F.covar_samp(x, F.col(other)).over(w)
    enough = n >= need
    out = df.withColumns({name: F.when(enough, makers[f]) for name, f in funcs.items()})
    if min_periods is not None and min_periods > 1:
        out = (out.withColumn("_rn", F.row_number().over(_series(keys).orderBy(order)))
               .filter(F.col("_rn") >= min_periods).drop("_rn"))
    return out


def rolling_weighted(df: DataFrame, keys: list[str], order: str, column: str, weights: list[float],
                     name: str) -> DataFrame:
    """Weighted moving mean: sum of lag(x, i)·w over the last len(weights) rows / sum(w).

    ``weights`` run from the oldest row to the current one; NULL until the window is full.
    """
    w = _series(keys).orderBy(order)
    n = len(weights)
    terms = [F.lag(column, n - 1 - i).over(w) * wt for i, wt in enumerate(weights)]
    return df.withColumn(name, reduce(lambda a, b: a + b, terms) / float(sum(weights)))


def cumulative(df: DataFrame, keys: list[str], order: str, columns: dict[str, tuple[str, str]]
               ) -> DataFrame:
    """Running ``sum``, ``product``, ``min`` or ``max``; NULL becomes 0 first.

    ``columns`` maps an output name to (input column, operation).
    """
    w = _running(keys, order)
    ops = {"sum": F.sum, "min": F.min, "max": F.max, "product": F.product}
    return df.withColumns({name: ops[op](F.coalesce(F.col(c), F.lit(0))).over(w)
                           for name, (c, op) in columns.items()})


def difference(df: DataFrame, keys: list[str], order: str, column: str, periods: int, name: str
               ) -> DataFrame:
    """Value minus the value ``periods`` rows earlier (negative: later) in the same series."""
    w = _series(keys).orderBy(order)
    other = F.lag(column, periods).over(w) if periods >= 0 else F.lead(column, -periods).over(w)
    return df.withColumn(name, F.col(column) - other)


def difference_across(df: DataFrame, columns: list[str], periods: int = 1) -> DataFrame:
    """Row-wise difference of each column from the column ``periods`` places before it
    (NULL for the first ``periods`` columns)."""
    return df.withColumns({c: (F.col(c) - F.col(columns[i - periods])) if i - periods >= 0 and
                           i - periods < len(columns) else F.lit(None).cast("double")
                           for i, c in enumerate(columns)})


def percentile_rank(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Average 1-based rank of each value (ties share the mean of their ranks) divided by the
    group's count of values. NULL values get NULL and are not counted."""
    w = _series(keys).orderBy(F.asc_nulls_last(column))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*keys, column))
    avg_rank = F.rank().over(w) + (ties - 1) / 2.0
    return df.withColumn(name, F.when(F.col(column).isNotNull(),
                                      avg_rank / F.count(column).over(_series(keys))))


def contribution(df: DataFrame, group: list[str], column: str, name: str) -> DataFrame:
    """Share of each value in its group's total (NULL counts as 0; a zero total gives NULL)."""
    total = F.sum(F.coalesce(F.col(column), F.lit(0))).over(_series(group))
    return df.withColumn(name, F.try_divide(F.coalesce(F.col(column), F.lit(0)), total))


def contribution_across(df: DataFrame, columns: list[str], prefix: str = "%") -> DataFrame:
    """Each column's share of the row total over ``columns`` (NULL counts as 0)."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in columns])
    return df.withColumns({f"{prefix}{c}": F.try_divide(F.coalesce(F.col(c), F.lit(0)), total)
                           for c in columns})


def compare_metrics(df: DataFrame, source: str, baseline: str, kinds: tuple[str, ...] = (
        "difference", "percentage", "ratio"), precision: int = 4) -> DataFrame:
    """``s − c``, ``(s − c)/c`` and ``s/c`` named ``<kind>__<s>__<c>``; the last two are
    rounded half to even; a zero or NULL denominator gives NULL."""
    s, c = F.col(source), F.col(baseline)
    exprs = {"difference": s - c,
             "percentage": F.bround(F.try_divide(s - c, c), precision),
             "ratio": F.bround(F.try_divide(s, c), precision)}
    return df.withColumns({f"{k}__{source}__{baseline}": exprs[k] for k in kinds})


def align_series(df: DataFrame, keys: list[str], time: str, values: list[str]) -> DataFrame:
    """Every series gets a row at every time point seen in any series (NULL values there)."""
    grid = df.select(*keys).distinct().crossJoin(df.select(time).distinct())
    return join_on_keys(grid, df.select(*keys, time, *values), keys + [time], "left")


def day_grid(df: DataFrame, keys: list[str], day: str, step_days: int = 1) -> DataFrame:
    """Every series crossed with every ``step_days``-th day from the table's first to last day."""
    days = df.agg(F.min(day).alias("_a"), F.max(day).alias("_b")).select(
        F.explode(F.sequence("_a", "_b", F.expr(f"INTERVAL {step_days} DAYS"))).alias(day))
    return df.select(*keys).distinct().crossJoin(F.broadcast(days))


def resample(df: DataFrame, keys: list[str], time: str, value: str, period: str) -> DataFrame:
    """Mean of ``value`` per series on a regular grid of ``period`` (minute, hour, day, week, month,
    quarter or year), with gaps filled from the value before and after.

    The grid runs from the first to the last period of the whole table, for every series. Rows without a
    time are left out. Returns ``keys``, period_start, value, value_ffill and value_bfill.
    """
    dated = df.where(F.col(time).isNotNull()).select(*keys, F.date_trunc(period, time).alias("period_start"), F.col(value).alias("value"))
    means = dated.groupBy(*keys, "period_start").agg(F.avg(F.col("value").cast("decimal(38,10)")).cast("double").alias("value"))
    step = "INTERVAL 3 MONTHS" if period == "quarter" else f"INTERVAL 1 {period.upper()}"
    bounds = means.agg(F.min("period_start").alias("_a"), F.max("period_start").alias("_b"))  # one row
    grid = means.select(*keys).distinct().crossJoin(F.broadcast(bounds)).select(*keys, F.explode(F.sequence("_a", "_b", F.expr(step))).alias("period_start"))
    full = join_on_keys(grid, means, [*keys, "period_start"], "left")
    return fill_backward(fill_forward(full, keys, "period_start", "value", "value_ffill"), keys, "period_start", "value", "value_bfill")


def fill_forward(df: DataFrame, keys: list[str], order: str, column: str, name: str) -> DataFrame:
    """The latest non-null value at or before each row."""
    return df.withColumn(name, F.last(column, ignorenulls=True).over(_running(keys, order)))


def fill_backward(df: DataFrame, keys: list[str], order: str, column: str, name: str) -> DataFrame:
    """The earliest non-null value at or after each row (``last`` over a descending frame)."""
    ahead = _series(keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.last(column, ignorenulls=True).over(ahead))


def interpolate_linear(df: DataFrame, keys: list[str], order: str, column: str, name: str) -> DataFrame:
    """Linear interpolation in the order position between the nearest non-null values;
    NULL before the first and after the last non-null value of a series."""
    pos = F.unix_date(F.col(order)) if dict(df.dtypes)[order] == "date" else F.unix_micros(F.col(order))
    d = (df.withColumn("_pos", pos)
         .withColumn("_kv", F.when(F.col(column).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(column).alias("v")))))
    back = _running(keys, order)
    ahead = _series(keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({"_prev": F.last("_kv", ignorenulls=True).over(back),
                       "_next": F.last("_kv", ignorenulls=True).over(ahead)})
    p0, v0, p1, v1 = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    val = F.when(F.col(column).isNotNull(), F.col(column)).when(
        p1 == p0, v0).otherwise(v0 + (v1 - v0) * (F.col("_pos") - p0) / (p1 - p0))
    return d.withColumn(name, F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), val)) \
        .drop("_pos", "_kv", "_prev", "_next")


def stack_series(df: DataFrame, time: str, key: str, column: str) -> DataFrame:
    """Stack totals per time point (series in ascending key order, NULL key last) and
    100% shares (0 where the value is NULL)."""
    w = Window.partitionBy(time).orderBy(F.asc_nulls_last(key)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(F.col(column), F.lit(0))
    total = F.sum(v).over(Window.partitionBy(time))
    return df.withColumns({"stack_top": F.sum(v).over(w),
                           "share": F.coalesce(F.try_divide(F.col(column), total), F.lit(0.0))})


def rebase(df: DataFrame, keys: list[str], order: str, column: str, name: str) -> DataFrame:
    """value / value at the series' first point − 1 (NULL when the base is 0 or NULL)."""
    first = F.first(column).over(_running(keys, order))
    return df.withColumn(name, F.try_divide(F.col(column), first) - 1)


def latest_with_trend(df: DataFrame, keys: list[str], order: str, column: str, lag: int) -> DataFrame:
    """Newest point of each series and its change from the point ``lag`` rows before it:
    (v − p)/|p|, 0 when p is 0 or missing."""
    w = _series(keys).orderBy(F.desc(order))
    ranked = df.withColumn("_rn", F.row_number().over(w))
    newest = ranked.filter("_rn = 1").drop("_rn")
    prior = ranked.filter(F.col("_rn") == lag + 1).select(*keys, F.col(column).alias("previous_value"))
    out = join_on_keys(newest, prior, keys, "left")
    p = F.col("previous_value")
    return out.withColumn("change", F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise(
        (F.col(column) - p) / F.abs(p)))


def shifted_interpolation(df: DataFrame, keys: list[str], time: str, column: str,
                          delta: str) -> DataFrame:
    """Align a copy of each series shifted by ``delta`` (an interval literal such as
    ``'1 day'``) to the series' own timestamps by time-weighted interpolation.

    Adds ``shifted_value`` and ``diff``; drops the leading and trailing points of each
    series where the shifted copy has no value.
    """
    cur = df.select(*keys, time, column, F.lit(1).alias("_kind"),
                    F.lit(None).cast("double").alias("_sv"))
    shifted = df.select(*keys, (F.col(time) + F.expr(f"INTERVAL {delta}")).alias(time),
                        F.lit(None).cast("double").alias(column), F.lit(0).alias("_kind"),
                        F.col(column).cast("double").alias("_sv"))
    both = cur.unionByName(shifted).withColumn(
        "_kv", F.when(F.col("_kind") == 0, F.struct(F.unix_micros(time).alias("t"), F.col("_sv").alias("v"))))
    back = _series(keys).orderBy(F.asc(time), F.asc("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = _series(keys).orderBy(F.desc(time), F.asc("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumns({"_prev": F.last("_kv", ignorenulls=True).over(back),
                             "_next": F.last("_kv", ignorenulls=True).over(ahead)})
    pts = both.filter(F.col("_kind") == 1)
    t = F.unix_micros(time)
    t0, v0, t1, v1 = F.col("_prev.t"), F.col("_prev.v"), F.col("_next.t"), F.col("_next.v")
    sv = F.when(t0 == t, v0).when(t1 == t, v1).when(
        F.col("_prev").isNotNull() & F.col("_next").isNotNull(), v0 + (v1 - v0) * (t - t0) / (t1 - t0))
    pts = pts.withColumn("shifted_value", sv).withColumn("diff", F.col(column) - F.col("shifted_value"))
    has = F.when(F.col("shifted_value").isNotNull(), F.col(time))
    pts = pts.withColumns({"_lo": F.min(has).over(_series(keys)), "_hi": F.max(has).over(_series(keys))})
    return pts.filter((F.col(time) >= F.col("_lo")) & (F.col(time) <= F.col("_hi"))).select(
        *keys, time, column, "shifted_value", "diff")


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a single-task global window.

    Rows are range-partitioned by the order and stored with the number of their range: ranges are
    chosen from a sample, so computing them twice could place rows differently. The stored rows are
    then numbered inside each range and offset by the row counts of the preceding ranges (a table
    with one row per range).
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    path = scratch_path(df.sparkSession, "ranges")
    df.repartitionByRange(int(n), *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
    out = local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_off")
