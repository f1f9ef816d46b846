"""Allow and block rules for urls, looked up by their rarest literal token.

A rule such as ``example.net/en/`` fits that host and its subdomains where the path starts alike.
Every rule is indexed under the one of its host labels and whole path segments that is rarest in
the urls at hand. The tokens of a url fetch its candidate rules, and only their patterns are run.
The longest fitting rule decides (of equally long ones, the first by name); urls that no rule fits
get the default verdict.

A null url, or one without ``://``, has an empty host and path. Each row is judged, repeated or not.
Null rules are ignored; with no rules at all every url gets the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels and whole path segments, marked as what they are."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host "), t))
    parts = F.split(path, "/", -1)
    segments = F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda t: F.concat(F.lit("path "), t))
    return F.array_distinct(F.concat(labels, segments))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row's ``url`` by ``rules`` (columns rule, verdict): page_id, host, path, rule
    (null where none fits) and verdict."""
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = split.select("host", "path").distinct().withColumn("tokens", _tokens(F.col("host"), F.col("path")))
    rules = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select("rule", "verdict").distinct()
    rule_tokens = rules.withColumn("at", F.locate("/", "rule")) \
        .select("rule", "verdict", F.explode(_tokens(F.expr("if(at > 0, left(rule, at - 1), rule)"), F.expr("if(at > 0, substring(rule, at), '')"))).alias("token"))
    frequency = urls.select(F.explode("tokens").alias("token")) \
        .join(rule_tokens.select("token").distinct(), "token").groupBy("token").count()
    index = rule_tokens.join(frequency, "token", "left").groupBy("rule", "verdict") \
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?\Q"), F.col("rule"), F.lit(r"\E"))
    fitting = urls.select("host", "path", F.explode("tokens").alias("token")).join(index, "token") \
        .where(F.regexp(F.concat("host", "path"), pattern)).groupBy("host", "path") \
        .agg(F.min(F.struct((-F.length("rule")).alias("shorter"), "rule", "verdict")).alias("best"))
    return split.join(fitting, ["host", "path"], "left") \
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
