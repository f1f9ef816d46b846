"""Query filters: typed comparisons, lists, null and boolean tests, patterns, time ranges,
free-form predicates, row-level policies and dashboard cross-filters.

Filters are plain ``DataFrame.filter`` calls on bare columns with literal bounds, so Catalyst
pushes them into the Parquet scan (and partition pruning applies to partition columns).
A predicate that evaluates to NULL drops the row, as in SQL.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.timegrains import time_bucket

COMPARISONS = ("==", "!=", ">", "<", ">=", "<=")
# Filter values that stand for NULL and for the empty string in dashboard requests.
NULL_SENTINEL = "<NULL>"
EMPTY_SENTINEL = "<empty string>"


def _typed_literal(df: DataFrame, col: str, value) -> Column:
    """A literal in the column's type; a number against a time column is epoch milliseconds."""
    dtype = df.schema[col].dataType
    if value == EMPTY_SENTINEL:
        value = ""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) and isinstance(value, (int, float)) \
            and not isinstance(value, bool):
        return F.timestamp_millis(F.lit(int(value))).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, (int, float)) and not isinstance(value, bool):
        return F.to_date(F.timestamp_millis(F.lit(int(value))))
    return F.lit(value).cast(dtype)


def compare(df: DataFrame, col: str, op: str, value) -> Column:
    """Predicate ``col op value``. Equality with NULL is a null test; ordering against NULL raises."""
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    is_null = value is None or value == NULL_SENTINEL
    if is_null:
        if op == "==":
            return F.col(col).isNull()
        if op == "!=":
            return F.col(col).isNotNull()
        raise ValueError(f"cannot compare {col} {op} NULL")
    lit = _typed_literal(df, col, value)
    c = F.col(col)
    return {"==": c == lit, "!=": c != lit, ">": c > lit, "<": c < lit, ">=": c >= lit,
            "<=": c <= lit}[op]


def filter_compare(df: DataFrame, conditions: list[tuple[str, str, object]]) -> DataFrame:
    """AND of typed comparisons ``(col, op, value)``."""
    return df.filter(reduce(lambda a, b: a & b, [compare(df, *c) for c in conditions]))


def in_list(df: DataFrame, col: str, values: list, negate: bool = False) -> Column:
    """``col IN values``; a NULL in the list also matches NULL values (before negation)."""
    if not values:
        raise ValueError("IN needs at least one value")
    has_null = any(v is None or v == NULL_SENTINEL for v in values)
    real = [_typed_literal(df, col, v) for v in values if v is not None and v != NULL_SENTINEL]
    cond = F.col(col).isin(*real) if real else F.lit(False)
    cond = F.coalesce(cond, F.lit(False))
    if has_null:
        cond = cond | F.col(col).isNull()
    return ~cond if negate else cond


def is_test(col: str, state: str) -> Column:
    """IS NULL, IS NOT NULL, IS TRUE or IS FALSE."""
    c = F.col(col)
    tests = {"IS NULL": c.isNull(), "IS NOT NULL": c.isNotNull(),
             "IS TRUE": c.eqNullSafe(F.lit(True)), "IS FALSE": c.eqNullSafe(F.lit(False))}
    return tests[state.upper()]


def like(col: str, pattern: str, ignore_case: bool = False) -> Column:
    """LIKE / ILIKE; non-text columns are compared through their text form."""
    text = F.col(col).cast("string")
    return text.ilike(pattern) if ignore_case else text.like(pattern)


def time_range(col: str, since: str | dt.datetime | None = None, until: str | dt.datetime | None = None,
               grain: str | None = None) -> Column:
    """``since <= t < until`` on the column, or on its ``grain`` bucket; either bound optional."""
    t = time_bucket(F.col(col), grain) if grain else F.col(col)
    cond = F.col(col).isNotNull()
    if since is not None:
        cond = cond & (t >= F.lit(since).cast("timestamp"))
    if until is not None:
        cond = cond & (t < F.lit(until).cast("timestamp"))
    return cond


#: Days that a time bucket spans at most, by the start of its grain; shorter ones span one.
GRAIN_DAYS = {"P1W": 7, "P1M": 31, "P3M": 92, "P1Y": 366}


def days_within(day: str, *ranges: tuple, grain: str | None = None) -> Column:
    """Whether rows of a calendar ``day`` can lie in one of the ranges [since, until), with None
    for an open end. On a table partitioned by day this decides which partitions are read."""
    span = GRAIN_DAYS.get(grain[:3], 1) if grain else 0
    before = span if "ENDING" in (grain or "") else 0  # such buckets bear the name of their last day

    def within(since, until) -> Column:
        cond = F.col(day).isNotNull()
        if since is not None:
            cond = cond & (F.col(day) >= F.date_sub(F.lit(since).cast("timestamp").cast("date"), before))
        if until is not None:
            cond = cond & (F.col(day) <= F.date_add(F.lit(until).cast("timestamp").cast("date"), span))
        return cond

    return reduce(Column.__or__, (within(since, until) for since, until in ranges))


def filter_time_range(df: DataFrame, col: str, since=None, until=None, grain: str | None = None,
                      partition_col: str | None = None) -> DataFrame:
    """Keep rows in [since, until). With ``partition_col`` (a date column the table is
    partitioned by), only matching partitions are read."""
    out = df.filter(time_range(col, since, until, grain))
    return out.filter(days_within(partition_col, (since, until), grain=grain)) if partition_col else out


def relative_range(name: str, anchor: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a relative range name against an explicit anchor (usually today's midnight)."""
    def add_months(d: dt.datetime, months: int) -> dt.datetime:
        y, m = divmod(d.month - 1 + months, 12)
        year, month = d.year + y, m + 1
        last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
        return d.replace(year=year, month=month, day=min(d.day, last))

    m = re.fullmatch(r"last (\d+ )?(day|week|month|quarter|year)s?", name)
    if m:
        n = int(m.group(1) or 1)
        unit = m.group(2)
        if unit in ("day", "week"):
            return anchor - dt.timedelta(days=n * (7 if unit == "week" else 1)), anchor
        months = {"month": 1, "quarter": 3, "year": 12}[unit] * n
        return add_months(anchor, -months), anchor
    midnight = anchor.replace(hour=0, minute=0, second=0, microsecond=0)
    if name == "previous calendar week":
        monday = midnight - dt.timedelta(days=midnight.weekday())
        return monday - dt.timedelta(days=7), monday
    if name == "previous calendar month":
        first = midnight.replace(day=1)
        return add_months(first, -1), first
    if name == "previous calendar quarter":
        first = midnight.replace(month=(midnight.month - 1) // 3 * 3 + 1, day=1)
        return add_months(first, -3), first
    if name == "previous calendar year":
        first = midnight.replace(month=1, day=1)
        return first.replace(year=first.year - 1), first
    raise ValueError(f"unknown relative range {name!r}")


def filter_expression(df: DataFrame, sql: str, *others: Column) -> DataFrame:
    """AND a free-form SQL predicate (parenthesised first) with other filters."""
    cond = F.expr(f"({sql})")
    for o in others:
        cond = cond & o
    return df.filter(cond)


def row_policy_predicate(rules: list[dict], roles: set[str]) -> str | None:
    """Combined predicate of the row rules that apply to a user with ``roles``.

    Regular rules apply to users holding a listed role; Base rules to everyone else. Clauses
    with the same group key are ORed; groups and ungrouped clauses are ANDed. ``None`` means
    no rule applies.
    """
    groups: dict[str, list[str]] = {}
    ungrouped: list[str] = []
    for r in sorted(rules, key=lambda r: r["rule_id"]):
        listed = bool(set(r["roles"] or []) & roles)
        applies = listed if r["filter_type"] == "Regular" else not listed
        if not applies:
            continue
        if r["group_key"]:
            groups.setdefault(r["group_key"], []).append(r["clause"])
        else:
            ungrouped.append(r["clause"])
    parts = ["(" + " OR ".join(f"({c})" for c in cs) + ")" for _, cs in sorted(groups.items())]
    parts += [f"({c})" for c in ungrouped]
    return " AND ".join(parts) if parts else None


def apply_row_policies(df: DataFrame, rules: DataFrame, roles: set[str]) -> DataFrame:
    """Rows the user's roles may see. The rule table is small policy metadata, so it is read
    to the driver to build one predicate; the data itself is filtered in place."""
    rows = [r.asDict() for r in rules.select("rule_id", "filter_type", "roles", "group_key", "clause")
            .collect()]
    pred = row_policy_predicate(rows, roles)
    return df if pred is None else df.filter(F.coalesce(F.expr(pred), F.lit(False)))


def cross_filter(datasets: dict[str, DataFrame], selection: dict[str, Column],
                 time_col: str | None = None, since=None, until=None
                 ) -> dict[str, tuple[DataFrame, list[str]]]:
    """Apply one dashboard selection to several datasets.

    ``selection`` maps a column name to its predicate. Predicates on columns a dataset lacks
    are skipped and reported. Returns, per dataset, the filtered rows and the skipped columns.
    """
    out = {}
    for name, df in datasets.items():
        skipped = sorted(c for c in selection if c not in df.columns)
        conds = [p for c, p in selection.items() if c in df.columns]
        if time_col is not None:
            if time_col in df.columns:
                conds.append(time_range(time_col, since, until))
            else:
                skipped = sorted(skipped + [time_col])
        filtered = df.filter(reduce(lambda a, b: a & b, conds)) if conds else df
        out[name] = (filtered, skipped)
    return out


def ipv4_to_int(text: Column) -> Column:
    """Dotted IPv4 text to its integer value; malformed text gives NULL."""
    parts = F.split(text, r"\.")
    ok = F.regexp_like(text, F.lit(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"))
    octets = [F.element_at(parts, i + 1).cast("bigint") for i in range(4)]
    valid = reduce(lambda a, b: a & b, [o <= 255 for o in octets])
    value = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.when(ok & valid, value)


def _cidr_bounds(cidr: str) -> tuple[int, int]:
    addr, _, bits = cidr.partition("/")
    octets = [int(x) for x in addr.split(".")]
    if len(octets) != 4 or any(not 0 <= o <= 255 for o in octets):
        raise ValueError(f"invalid IPv4 address {addr!r}")
    value = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    prefix = int(bits) if bits else 32
    if not 0 <= prefix <= 32:
        raise ValueError(f"invalid prefix length in {cidr!r}")
    size = 1 << (32 - prefix)
    start = value - value % size
    return start, start + size - 1


def ip_range(col: str, op: str, cidrs: list[str]) -> Column:
    """Integer IPv4 column against addresses or CIDR blocks.

    ``==`` and ``IN`` mean containment in any block, ``!=`` and ``NOT IN`` its negation;
    ``>``/``>=`` compare with a block's end, ``<``/``<=`` with its start.
    """
    c = F.col(col)
    bounds = [_cidr_bounds(x) for x in cidrs]
    if not bounds:
        raise ValueError("need at least one address or block")
    inside = reduce(lambda a, b: a | b, [c.between(lo, hi) for lo, hi in bounds])
    if op in ("==", "IN"):
        return inside
    if op in ("!=", "NOT IN"):
        return ~inside
    lo, hi = bounds[0]
    return {">": c > hi, ">=": c >= hi, "<": c < lo, "<=": c <= lo}[op]


# Service names and the ports they stand for (a name can mean several ports).
PORT_SERVICES = {
    "http": [80], "https": [443], "ssh": [22], "ftp": [21], "smtp": [25, 587], "dns": [53],
    "pop3": [110], "imap": [143], "ntp": [123], "snmp": [161], "ldap": [389], "mysql": [3306],
    "postgresql": [5432], "redis": [6379], "kafka": [9092], "mqtt": [1883, 8883],
}


def resolve_ports(values: list) -> list[int]:
    """Port numbers (1-65535) and service names to a sorted list of port numbers."""
    ports: set[int] = set()
    for v in values:
        if isinstance(v, int) or (isinstance(v, str) and v.strip().isdigit()):
            p = int(v)
            if not 1 <= p <= 65535:
                raise ValueError(f"port out of range: {v}")
            ports.add(p)
        elif isinstance(v, str) and v.strip().lower() in PORT_SERVICES:
            ports.update(PORT_SERVICES[v.strip().lower()])
        else:
            raise ValueError(f"unknown port or service {v!r}")
    return sorted(ports)


def port_filter(col: str, op: str, values: list) -> Column:
    """Port column against numbers or service names: ==/IN, !=/NOT IN, or an ordering."""
    ports = resolve_ports(values)
    c = F.col(col)
    if op in ("==", "IN"):
        return c.isin(*ports)
    if op in ("!=", "NOT IN"):
        return ~c.isin(*ports)
    return {">": c > ports[0], ">=": c >= ports[0], "<": c < ports[0], "<=": c <= ports[0]}[op]


def select_columns(df: DataFrame, columns: list[str] | None = None, exclude: list[str] | None = None,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Select, then exclude, then rename. Unknown selected columns raise."""
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        df = df.select(*columns)
    if exclude:
        df = df.drop(*exclude)
    if rename:
        if rename and all(new in df.columns for new in rename.values()) and \
                not any(old in df.columns for old in rename):
            raise ValueError("all new labels already exist")
        df = df.withColumnsRenamed(rename)
    return df


def page(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """One page of an ordered result (a top-k with offset; no global sort of all rows)."""
    return df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
