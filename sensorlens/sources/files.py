"""File and table import/export: delimited text, Parquet sets, named tables, materialised
queries, JSON records, CSV exports and partitioned JDBC scans."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.operators.datasets import check_read_only

PLAIN_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
PLAIN_INTEGER = r"^\s*[+-]?\d+\s*$"
# Largest integer a JavaScript number holds exactly (2^53 − 1).
MAX_SAFE_INTEGER = 9007199254740991


def with_row_numbers(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Consecutive 1-based numbers in the DataFrame's current partition and row order.

    Each partition's rows are counted once; the counts (one row per partition) give each
    partition's offset, so no single task sees all rows.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns({"_part": F.shiftright("_mid", 33),
                                 "_pos": F.col("_mid").bitwiseAND((1 << 33) - 1)})
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_off")


def _typed(text: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return F.when(F.regexp_like(text, F.lit(PLAIN_DECIMAL)), F.trim(text).try_cast(dtype))
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return F.when(F.regexp_like(text, F.lit(PLAIN_INTEGER)), F.trim(text).try_cast(dtype))
    return text.try_cast(dtype)


def _java_to_regex(fmt: str) -> str:
    # Digit-shape check for a datetime pattern made of y M d H m s letters and separators.
    return "^" + re.sub(r"[yMdHms]", r"\\d", re.escape(fmt).replace("\\ ", " ")) + "$"


def import_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
               columns: list[str] | None = None, null_values: tuple[str, ...] = ("",),
               types: dict[str, str] | None = None, date_columns: dict[str, str] | None = None,
               row_numbers: str | None = None, limit: int | None = None, skip: int = 0) -> DataFrame:
    """Read delimited text into a typed table.

    Every field is read as text first; fields equal to a null marker become NULL; typed
    columns keep only values of their exact kind (else NULL); date columns parse with the
    given pattern as UTC and are NULL when the text does not fit or the date is impossible.
    ``row_numbers`` names a 1-based line number column in file order.
    """
    raw = (spark.read.option("header", header).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("encoding", "UTF-8").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "\u0000null\u0000").option("emptyValue", "").csv(path))
    if row_numbers:
        raw = with_row_numbers(raw, row_numbers)
    if columns:
        raw = raw.select(*([row_numbers] if row_numbers else []), *columns)
    cols = {}
    for c in raw.columns:
        if c == row_numbers:
            continue
        text = F.when(~F.col(c).isin(*null_values), F.col(c)) if null_values else F.col(c)
        if date_columns and c in date_columns:
            fmt = date_columns[c]
            text = F.when(F.regexp_like(text, F.lit(_java_to_regex(fmt))),
                          F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "XXX")))
        elif types and c in types:
            text = _typed(text, types[c])
        cols[c] = text
    out = raw.withColumns(cols)
    if skip:
        out = out.filter(F.col(row_numbers) > skip) if row_numbers else out.offset(skip)
    return out.limit(limit) if limit is not None else out


def import_parquet(spark: SparkSession, paths: list[str], columns: list[str] | None = None) -> DataFrame:
    """Read several Parquet files and concatenate them by column name; columns absent from a
    file are NULL for its rows."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    return df.select(*columns) if columns else df


def save_table(df: DataFrame, name: str, if_exists: str = "fail", path: str | None = None) -> None:
    """Write a named table in ``fail``, ``replace`` or ``append`` mode.

    ``fail`` raises when the table exists and writes nothing; ``replace`` drops the old
    content; ``append`` keeps it. ``path`` stores the table's files at an explicit location.
    """
    modes = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
    if if_exists not in modes:
        raise ValueError(f"if_exists must be one of {sorted(modes)}")
    writer = df.write.mode(modes[if_exists]).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def materialize_query(spark: SparkSession, sql: str, name: str, as_view: bool = False,
                      path: str | None = None) -> DataFrame:
    """Save the result of a read-only SELECT as a table (or a view), with no row cap, and
    return it read back."""
    text = check_read_only(sql)
    if as_view:
        spark.sql(text).createOrReplaceTempView(name)
        return spark.table(name)
    save_table(spark.sql(text), name, "replace", path)
    return spark.table(name)


def _integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) or (
        isinstance(dtype, T.DecimalType) and dtype.scale == 0)


def json_safe(df: DataFrame) -> DataFrame:
    """Integer columns with any value beyond ±(2^53 − 1) become text in every row, so
    JavaScript readers see them exactly. One aggregate finds the affected columns."""
    ints = [f.name for f in df.schema.fields if _integral(f.dataType)]
    if not ints:
        return df
    flags = df.agg(*[F.max(F.abs(F.col(c).cast("decimal(38,0)")) > MAX_SAFE_INTEGER).alias(c)
                     for c in ints]).first()
    too_big = [c for c in ints if flags[c]]
    return df.withColumns({c: F.col(c).cast("string") for c in too_big}) if too_big else df


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON records (one object per line); times as ISO-8601 UTC with microseconds."""
    (json_safe(df).write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", False).json(path))


# Leading characters that make spreadsheet programs evaluate a cell as a formula.
FORMULA_PREFIX = r'^(?:\s+|"")?[-@+=%|]'


def defuse_formulas(df: DataFrame) -> DataFrame:
    """Text cells that a spreadsheet would run as formulas get a leading quote and escaped
    pipes; negative numbers stay as they are. Headers are escaped the same way."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            risky = F.regexp_like(c, F.lit("(?U)" + FORMULA_PREFIX)) & ~F.regexp_like(c, F.lit(r"^-[0-9.]+\z"))
            c = F.when(risky, F.concat(F.lit("'"), F.replace(c, F.lit("|"), F.lit("\\|")))).otherwise(c)
        name = f.name
        if re.match(FORMULA_PREFIX, name):
            name = "'" + name.replace("|", "\\|")
        cols.append(c.alias(name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, labels: dict[str, str] | None = None, sep: str = ",",
               mode: str = "errorifexists") -> None:
    """Write CSV with display labels and formula-safe text. Text is kept as it is otherwise, spaces
    and line breaks included; nulls and NaN become empty fields."""
    df = df.withColumns({f.name: F.nanvl(f.name, F.lit(None)) for f in df.schema.fields
                         if isinstance(f.dataType, (T.DoubleType, T.FloatType))})
    if labels:
        df = df.withColumnsRenamed(labels)
    defuse_formulas(df).write.mode(mode).option("header", True).option("sep", sep) \
        .options(escape='"', quoteAll=True, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_database(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Scan an external SQL table in parallel ranges of a numeric column, so it can be joined
    with the sensor tables. Filters and column selections on the result are pushed to the
    database by the JDBC source."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
