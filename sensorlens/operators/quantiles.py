"""Exact order statistics without buffering a whole group in one task.

Values are first reduced to a table of (group, value, count) with a partial aggregate, so a
group holding a large share of all rows shrinks to its distinct values before any shuffle
by group. Positions of order statistics are then found from running counts over that much
smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., value, cnt, start, stop, n): value counts with 0-based position ranges.

    Rows with a NULL value are left out. ``start`` is the position of the value's first copy
    in ascending order and ``stop`` one past its last; ``n`` is the group's value count.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("cnt")))
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("stop", F.sum("cnt").over(ordered))
            .withColumn("start", F.col("stop") - F.col("cnt"))
            .withColumn("n", F.sum("cnt").over(part)))


def _value_at(position: Column, value: str) -> Column:
    # The value whose position range holds ``position``; one row of the group matches.
    return F.max(F.when((F.col("start") <= position) & (position < F.col("stop")), F.col(value)))


def order_statistics(counts: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float], method: str = "linear") -> DataFrame:
    """Quantiles per group from a ``value_counts`` table.

    ``method`` is ``linear`` (interpolate between the order statistics around (n − 1)·p) or
    ``midpoint`` (their mean).
    """
    aggs = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * p
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [_value_at(lo, value).alias(f"_{name}_lo"), _value_at(hi, value).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    stats = counts.groupBy(*keys).agg(*aggs)
    out = []
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        if method == "midpoint":
            out.append(((lo_v + hi_v) / 2).alias(name))
        else:
            out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return stats.select(*keys, *out)


def quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
              method: str = "linear") -> DataFrame:
    """Exact quantiles of ``value`` per group (NULL values ignored; groups without values absent)."""
    return order_statistics(value_counts(df, keys, value), keys, value, probs, method)
