"""Datasets defined by SQL: parameterised read-only SELECTs and calculated columns."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_WORDS = re.compile(
    r"\b(insert|update|delete|merge|drop|create|alter|truncate|replace|grant|revoke|refresh|"
    r"cache|uncache|set|reset|add|load|msck|use|call)\b(?!\s*\()", re.IGNORECASE)  # replace(...) is a function


def _without_literals(sql: str) -> str:
    sql = re.sub(r"'(?:[^'\\]|\\.|'')*'", "''", sql)
    sql = re.sub(r"`[^`]*`", "``", sql)
    sql = re.sub(r"--[^\n]*", " ", sql)
    return re.sub(r"/\*.*?\*/", " ", sql, flags=re.DOTALL)


def check_read_only(sql: str) -> str:
    """Return the statement if it is one SELECT (optionally with a WITH clause); else raise.

    ``spark.sql`` runs DDL and DML eagerly, so this check must come before the call.
    """
    text = sql.strip().rstrip(";").strip()
    bare = _without_literals(text)
    if ";" in bare:
        raise ValueError("only one statement is allowed")
    if not re.match(r"^\s*(\(\s*)*(select|with)\b", bare, re.IGNORECASE):
        raise ValueError("only a SELECT statement is allowed")
    if _WRITE_WORDS.search(bare):
        raise ValueError("the statement must not write or change session state")
    return text


def virtual_dataset(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                    params: dict | None = None) -> DataFrame:
    """A read-only, parameterised SELECT over named tables, usable like any DataFrame.

    Parameters are bound as typed literals (``:name`` markers), never spliced into the text.
    """
    text = check_read_only(sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})


def calculated_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add named SQL expressions as columns, usable as dimensions, filters and metric inputs."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
