"""Personal data in texts, and the words that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other words of
the same texts may reveal them as well: a name that the corpus shows only together with one address
is as telling as the address. For every term of a document with an item of personal data the corpus
tells how often the term occurs at all, and how often together with that item. From this follows
the share of the item's information that the term discloses (1: whoever reads the term knows the
item). Terms above ``DISCLOSES_FROM`` are found too, in every document, with the item or without.

Null and empty texts hold nothing. Copies of a text count once towards ``LEAST_TEXTS``, so copying
a text makes none of its words telling. Positions count code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.secrets import span_report
from sensorlens.llm.storage import written

#: Kinds in the order in which they are listed at equal starts, with what replaces them.
KINDS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}

# A search starts where the last match ended or where no letter of the same run stands before it:
# any other start inside a run can only fail like the first. Possessive groups keep no way back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Different texts that a term must share with an item before it can count as telling.
LEAST_TEXTS = 3
DISCLOSES_FROM = 0.8

_WORD_ENDS = r"[^\p{L}\p{N}]+"


def _matches(text: Column, pattern: Column | str, kind: int) -> Column:
    """(start, kind, end, value) of all matches. The texts between the matches give the places."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    kind_type = "array<struct<start:int,kind:int,end:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind_type).alias("found"))

    def add(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), s["found"]).otherwise(F.array_append(s["found"], one)).alias("found"))

    return F.aggregate(both, start, add, lambda s: s["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice."""
    value = lambda d, n: F.when(n % 2 == 1, F.floor(d * 2 / 10) + d * 2 % 10).otherwise(d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, n: value(d.cast("int"), n).cast("int"))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_part(part: Column) -> Column:
    digits = F.regexp_replace(part, "^0+", "")
    return (F.length(digits) <= 3) & (F.coalesce(digits.try_cast("int"), F.lit(0)) <= 255)


def base_findings(text: Column) -> Column:
    """Sorted (start, kind, end, value) of the personal data that the patterns find."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = lambda able, pattern, kind, right: F.when(able, F.filter(_matches(text, pattern, kind), lambda s: right(s["value"]))).otherwise(none)
    size = lambda v: F.length(_digits(v))
    return F.array_sort(F.concat(
        found(text.contains("@"), EMAIL, 0, lambda v: F.lit(True)),
        found(F.regexp(text, F.lit(r"[0-9]\.[0-9]")), IP, 1, lambda v: F.forall(F.split(v, r"\."), _small_part)),
        found(F.regexp(text, F.lit(r"(?:[0-9][\x20-]?){14}")), CARD, 2, lambda v: size(v).between(14, 19) & _luhn(_digits(v))),
        found(text.contains("+"), PHONE, 3, lambda v: size(v).between(10, 15))))


def _words(text: str) -> Column:
    return F.explode(F.filter(F.array_distinct(F.split(F.lower(text), _WORD_ENDS)), lambda word: F.length(word) >= 3)).alias("term")


def telling_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that disclose an item of personal data (``term``), from rows with a ``row_key``.

    A term that stands in far more documents than an item can't disclose it. Such pairs are
    left out before terms and items are brought together.
    """
    items = found.select("row_key", "text_key", F.explode(F.array_distinct(F.col("findings.value"))).alias("value")) \
        .groupBy("text_key", F.xxhash64("value").alias("item")).agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"))
    items = written(items, "items")
    rarity = F.greatest(F.log(F.lit(float(max(docs.count(), 2))) / F.col("holding")), F.lit(1e-9))
    holders = items.groupBy("item").agg(F.count("*").alias("texts"), F.sum("copies").alias("holding")).where(F.col("texts") >= LEAST_TEXTS) \
        .select("item", "holding", rarity.alias("rarity"))
    most = F.col("holding") * F.exp((1 - DISCLOSES_FROM) * F.col("rarity")) * (1 + 1e-9)
    items = written(items.join(holders.withColumn("most", most), "item").select("row_key", "item", "copies", "most"), "shared-items")
    frequency = docs.select(_words("text")).groupBy("term").agg(F.count("*").alias("documents"))
    holding = docs.join(items.groupBy("row_key").agg(F.max("most").alias("row_most")), "row_key").dropDuplicates(["row_key"])
    rare = holding.select("row_key", "row_most", _words("text")).join(frequency, "term").where(F.col("documents") <= F.col("row_most"))
    pairs = rare.join(items, "row_key").where(F.col("documents") <= F.col("most")).groupBy("item", "term") \
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("together"), F.first("documents").alias("documents")).where(F.col("texts") >= LEAST_TEXTS)
    disclosed = 1 + F.log(F.least(F.col("together") / F.col("documents"), F.lit(1.0))) / F.col("rarity")
    return pairs.join(holders, "item").where(disclosed >= DISCLOSES_FROM).select("term").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with sorted ``findings`` (start, kind, end): doc_id, text_key, findings."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumns({"text_key": F.xxhash64("text"), "row_key": F.xxhash64("doc_id", "text")})
    found = written(docs.select("doc_id", "text_key", "row_key", base_findings(F.col("text")).alias("findings")), "personal-data")
    terms = written(telling_terms(docs, found), "telling-terms")
    of_doc = docs.select("row_key", _words("text")).join(terms, "term").groupBy("row_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    revealing = docs.join(of_doc, "row_key").dropDuplicates(["row_key"]).select("row_key", _matches(F.col("text"), pattern, 4).alias("more"))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    free = F.filter(F.coalesce("more", F.expr("array()").cast("array<struct<start:int,kind:int,end:int,value:string>>")),
                    lambda t: ~F.exists("findings", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.join(revealing, "row_key", "left").select("doc_id", "text_key", F.array_sort(F.concat(bare("findings"), bare(free))).alias("findings"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data generalised to its kind and telling terms removed."""
    found = personal_data(docs).select("doc_id", F.col("text_key").alias("_key"), F.col("findings").alias("_found")).dropDuplicates(["doc_id", "_key"])
    names = F.array(*map(F.lit, KINDS.values()))
    keyed = docs.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit("")))).alias("d")
    joined = keyed.join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._key") == F.col("f._key")), "left")

    def replace(s: Column, x: Column) -> Column:  # of overlapping findings the first is replaced
        gap = F.substring(F.col("d.text"), s["at"] + 1, x["start"] - s["at"])
        return F.when(x["start"] < s["at"], s).otherwise(F.struct(x["end"].alias("at"), F.concat(s["text"], gap, F.get(names, x["kind"])).alias("text")))

    clean = F.aggregate("_found", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                        lambda s: F.concat(s["text"], F.substring(F.col("d.text"), s["at"] + 1, F.length("d.text"))))
    return joined.select(*(F.when(F.size("_found") > 0, clean).otherwise(F.col("d.text")).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data in every document: doc_id, n_email, n_ip, n_card,
    n_phone, n_term, base_sha256 (digest of the spans without the terms) and spans."""
    return span_report(personal_data(docs), tuple(KINDS), 4)
