"""Aggregations and reshaping for dashboard charts.

Group keys follow SQL rules: a NULL key is a group of its own and NULL values are skipped by
value aggregates. Every grouped aggregate is a partial (map-side) plus final aggregate, so
a hot key is combined inside each task before the shuffle. Joins between aggregates use
null-safe equality so NULL groups keep their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.timegrains import time_bucket
from sensorlens.operators.quantiles import order_statistics, value_counts


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; keeps one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    out = left.join(r, cond, how)
    if how in ("right", "full", "full_outer", "outer"):
        out = out.withColumns({k: F.coalesce(F.col(k), F.col(f"_r_{k}")) for k in keys})
    return out.drop(*[f"_r_{k}" for k in keys])


def exact_mean(col: str | Column) -> Column:
    """Mean summed in decimal, so it does not depend on the order rows reach the aggregate
    (floating-point sums do, which would make ties between means vary with partitioning)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("decimal(38,10)")).cast("double")


def aggregate_metrics(df: DataFrame, dims: list[str], metrics: dict[str, Column]) -> DataFrame:
    """Named aggregate Columns by zero or more dimensions."""
    aggs = [c.alias(n) for n, c in metrics.items()]
    return df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)


def expression_metrics(df: DataFrame, dims: list[str], metrics: dict[str, str],
                       having: str | None = None) -> DataFrame:
    """Saved SQL aggregate expressions by dimension, then an optional HAVING predicate.

    The HAVING text may use any aggregate over the input; it is evaluated as a hidden
    aggregate column and dropped afterwards.
    """
    aggs = [F.expr(sql).alias(name) for name, sql in metrics.items()]
    if having:
        aggs.append(F.expr(having).alias("_having"))
    out = df.groupBy(*dims).agg(*aggs)
    if having:
        out = out.filter(F.coalesce(F.col("_having"), F.lit(False))).drop("_having")
    return out


def time_series(df: DataFrame, time: str, grains: list[str], dims: list[str],
                metrics: dict[str, Column]) -> DataFrame:
    """Metrics per time bucket at each grain; one row per grain, dims and bucket."""
    parts = []
    for grain in grains:
        bucketed = df.filter(F.col(time).isNotNull()).withColumn("bucket", time_bucket(F.col(time), grain))
        parts.append(bucketed.groupBy(*dims, "bucket").agg(*[c.alias(n) for n, c in metrics.items()])
                     .withColumn("grain", F.lit(grain)))
    return reduce(DataFrame.unionByName, parts)


def summary_statistics(df: DataFrame, dims: list[str], value: str, probs: dict[str, float]
                       ) -> DataFrame:
    """count (rows), count_nonzero, sum, mean, min, max, population std and var, and exact
    linear-interpolated quantiles of ``value`` per group."""
    v = F.col(value)
    base = df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(v != 0, v)).alias("count_nonzero"),
        F.sum(v).alias("sum"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.stddev_pop(v).alias("std"), F.var_pop(v).alias("var"))
    qs = order_statistics(value_counts(df, dims, value), dims, value, probs)
    return join_on_keys(base, qs, dims, "left")


def box_statistics(df: DataFrame, dims: list[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Box plot statistics: midpoint quartiles, Tukey whiskers and the outliers beyond them.

    Works on the (group, value, count) table: whiskers and outliers come from distinct values
    with their multiplicities, so a hot group never materialises its raw rows in one task.
    """
    counts = value_counts(df, dims, value)
    quarts = order_statistics(counts, dims, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, "midpoint")
    moments = (df.filter(F.col(value).isNotNull()).groupBy(*dims)
               .agg(F.count(value).alias("count"), F.avg(value).alias("mean")))
    fenced = join_on_keys(counts, quarts, dims).withColumns({
        "_lo": F.col("q1") - whisker * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + whisker * (F.col("q3") - F.col("q1"))})
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    fences = fenced.groupBy(*dims).agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
        F.sort_array(F.flatten(F.collect_list(F.when(~inside, F.array_repeat(v, F.col("cnt").cast("int"))))))
        .alias("outliers"))
    out = join_on_keys(join_on_keys(moments, quarts, dims), fences, dims)
    return out.select(*dims, "count", "mean", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.coalesce("outliers", F.array().cast("array<double>")).alias("outliers"))


def percentile_whiskers(df: DataFrame, dims: list[str], value: str, whiskers: dict[str, tuple[int, int]],
                        decimals: int = 2) -> tuple[DataFrame, DataFrame]:
    """Whiskers of a box plot at given pairs of percentiles (0 and 100: minimum and maximum), and the
    values beyond them.

    Values have ``decimals`` decimal places. Positions and whiskers are counted in whole numbers, so a
    value that equals a whisker is never beyond it. Returns ``dims``, whisker, whisker_low and
    whisker_high; and ``dims``, whisker, value and readings for each different value beyond.
    """
    unit = 10**decimals
    counts = value_counts(df.select(*dims, F.round(F.col(value) * unit).cast("bigint").alias("_v")), dims, "_v")
    kinds = F.explode(F.array(*[F.struct(F.lit(name).alias("whisker"), F.lit(low).alias("low"), F.lit(high).alias("high"))
                                for name, (low, high) in whiskers.items()])).alias("k")

    def at(percent: str, up: int) -> Column:
        position = F.floor(((F.col("n") - 1) * F.col(f"k.{percent}") + up) / 100)
        return F.max(F.when((F.col("start") <= position) & (position < F.col("stop")), F.col("_v")))

    def hundredfold(percent: str) -> Column:
        return at(percent, 0) * 100 + (at(percent, 99) - at(percent, 0)) * F.max((F.col("n") - 1) * F.col(f"k.{percent}") % 100)

    bounds = counts.select("*", kinds).groupBy(*dims, "k.whisker").agg(hundredfold("low").alias("_low"), hundredfold("high").alias("_high"))
    beyond = join_on_keys(counts.select(*dims, "_v", "cnt"), bounds, dims).where("_v * 100 < _low OR _v * 100 > _high")
    return (bounds.select(*dims, "whisker", (F.col("_low") / (100 * unit)).alias("whisker_low"), (F.col("_high") / (100 * unit)).alias("whisker_high")),
            beyond.select(*dims, "whisker", (F.col("_v") / unit).alias(value), F.col("cnt").alias("readings")))


def histogram(df: DataFrame, dims: list[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over the global [min, max] of ``value``; every bin for every group.

    The bounds are one global aggregate (a single row) crossed in; the bins are a fixed
    ``bins``-row table. Counts, density and cumulative counts per group and bin.
    """
    vals = df.filter(F.col(value).isNotNull())
    bounds = vals.agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    raw_bin = F.when(width == 0, F.lit(0)).otherwise(F.floor((F.col(value) - F.col("_min")) / width))
    binned = vals.crossJoin(F.broadcast(bounds)).withColumn(
        "bin", F.least(raw_bin, F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*dims, "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = vals.select(*dims).distinct()
    grid = groups.crossJoin(F.broadcast(vals.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin")))).crossJoin(F.broadcast(bounds))
    full = join_on_keys(grid, counts, dims + ["bin"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("bigint"))
    part = Window.partitionBy(*dims) if dims else Window.partitionBy(F.lit(0))
    return full.select(
        *dims, "bin", (F.col("_min") + F.col("bin") * (F.col("_max") - F.col("_min")) / bins).alias("lower"),
        "count", (F.col("count") / F.sum("count").over(part)).alias("density"),
        F.sum("count").over(part.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cumulative"))


def hierarchy_rollup(df: DataFrame, levels: list[str], metrics: dict[str, Column],
                     count_name: str = "readings") -> DataFrame:
    """Metrics at every prefix of ``levels`` (rollup), with shares of parent and of total.

    ``level`` is the prefix length; ``grouping_id`` tells a subtotal from a real NULL key.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)] + [c.alias(n) for n, c in metrics.items()]
    rolled = df.rollup(*levels).agg(*aggs, F.grouping_id().alias("_gid"))
    n = len(levels)
    level_expr = F.lit(n)
    for i in range(n):
        # grouping_id bit for levels[i] is 1 when that column is aggregated away.
        level_expr = level_expr - F.shiftright("_gid", n - 1 - i).bitwiseAND(1)
    rolled = rolled.withColumn("level", level_expr.cast("int"))
    # Children of a node partition its rows, so a parent's count is the sum over its children:
    # a window keyed by (level, parent prefix) with the keys below the prefix masked out.
    prefix = [F.when(F.col("level") > i + 1, F.col(k)).alias(f"_pk{i}") for i, k in enumerate(levels)]
    rolled = rolled.select("*", *prefix)
    siblings = Window.partitionBy("level", *[f"_pk{i}" for i in range(n)])
    root = rolled.filter(F.col("level") == 0).select(F.col(count_name).alias("_total"))
    out = rolled.crossJoin(F.broadcast(root))
    return out.withColumns({
        "share_of_parent": F.when(F.col("level") == 0, F.lit(1.0)).otherwise(
            F.col(count_name) / F.sum(count_name).over(siblings)),
        "share_of_total": F.col(count_name) / F.col("_total"),
    }).drop("_gid", "_total", *[f"_pk{i}" for i in range(n)])


NULL_LABEL = "<NULL>"


def pivot_metrics(df: DataFrame, index: list[str], column: str, aggregates: dict[str, Column],
                  values: list | None = None, fill_value=None, drop_missing: bool = True,
                  margins: bool = False) -> DataFrame:
    """Wide pivot: one row per ``index`` key, one column per (aggregate, ``column`` value)
    named ``<aggregate>, <value>``. NULL column keys are labelled ``<NULL>``.

    Pass ``values`` explicitly when they are known; otherwise they are discovered with one
    distinct query (every value becomes a column, so there should not be very many). With
    ``drop_missing`` columns that are NULL in every row are dropped; ``margins`` adds an
    ``All`` column per aggregate computed from the records.
    """
    keyed = df.withColumn("_pv", F.coalesce(F.col(column).cast("string"), F.lit(NULL_LABEL)))
    if values is None:
        found = keyed.select("_pv").distinct().collect()
        labels = sorted(r["_pv"] for r in found)
    else:
        labels = [NULL_LABEL if v is None else str(v) for v in values]
    aggs = [c.alias(n) for n, c in aggregates.items()]
    wide = keyed.groupBy(*index).pivot("_pv", labels).agg(*aggs)
    rename = {}
    for lab in labels:
        for n in aggregates:
            src = f"{lab}_{n}" if len(aggregates) > 1 else lab
            rename[src] = f"{n}, {lab}"
    wide = wide.withColumnsRenamed({k: v for k, v in rename.items() if k in wide.columns})
    if margins:
        totals = keyed.groupBy(*index).agg(*[c.alias(f"{n}, All") for n, c in aggregates.items()])
        wide = join_on_keys(wide, totals, index, "left") if index else wide.crossJoin(totals)
    value_cols = [c for c in wide.columns if c not in index]
    if drop_missing and value_cols:
        present = wide.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in value_cols]).first()
        keep = [c for c in value_cols if present[c]]
        wide = wide.select(*index, *[F.col(f"`{c}`") for c in keep])
    if fill_value is not None:
        wide = wide.fillna(fill_value)
    return wide


def cross_tab_subtotals(df: DataFrame, rows: list[str], cols: list[str], aggregates: dict[str, Column]
                        ) -> DataFrame:
    """Cross-tab cells plus subtotals at every prefix of the row and column dimensions, and
    the grand total, in one grouping-sets aggregate computed from the records.

    ``<dim>_total`` flags mark the dimensions aggregated away, so a real NULL key stays apart
    from a subtotal.
    """
    dims = rows + cols
    sets = [rows[:i] + cols[:j] for i in range(len(rows) + 1) for j in range(len(cols) + 1)]
    flags = [F.grouping(d).alias(f"_g_{d}") for d in dims]
    out = df.groupingSets(sets, *dims).agg(*[c.alias(n) for n, c in aggregates.items()], *flags)
    return out.select(*dims, *[(F.col(f"_g_{d}") == 1).alias(f"{d}_total") for d in dims],
                      *aggregates)


def positional_extremes(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Per group: the product of the values and the 0-based positions (in ``order``) of the
    smallest and largest value (first position on ties); NULL values are skipped."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
    ranked = df.withColumn("_pos", pos).filter(F.col(value).isNotNull())
    return ranked.groupBy(*keys).agg(
        F.product(value).alias("prod"),
        F.min_by("_pos", F.struct(F.col(value), F.col("_pos"))).alias("argmin"),
        F.max_by("_pos", F.struct(F.col(value), -F.col("_pos"))).alias("argmax"))
