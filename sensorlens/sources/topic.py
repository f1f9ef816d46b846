"""The raw reading topic: decoding JSON message bodies and encoding processed rows.

A raw message body is one JSON object per sensor and poll. Decoding is a single
``from_json`` pass with a fixed schema, so it runs inside the JVM for batch and streaming
inputs alike; only bodies without an id or a date are looked at once more. Mistyped fields
become NULL while the rest of the object is kept; bodies that are not JSON objects (NULL,
empty, truncated, arrays, scalars) are routed to a quarantine output with their
``message_id`` and text instead of being dropped silently.

The topic itself is a message log: on a cluster it is a Kafka topic, here any streaming
or batch DataFrame with a ``value`` text column (Parquet or JSON files work the same way).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed reading columns in output order, as decoded from a message body.
READING_COLUMNS = ["id", "pm2_5", "humidity", "temperature", "pressure", "last_seen", "rssi",
                   "channel_status", "confidence", "date"]

# Wire schema of a message body. ``id`` and ``date`` are kept as variants so that text, numbers
# and other kinds can be told apart exactly; ``last_seen`` is integral epoch seconds.
MESSAGE_WIRE_SCHEMA = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("last_seen", T.LongType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("channel_status", T.IntegerType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("date", T.VariantType()),
])

# Schema of the decoded reading (what parse_messages emits besides pass-through columns).
READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pm2_5", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("channel_status", T.IntegerType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
])

# Raw topic layout when stored as files.
TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_INTEGRAL_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Epoch seconds that Spark timestamps can hold (years 1 to 9999).
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


@dataclass
class ParsedMessages:
    """Decoded readings plus the messages that could not be decoded."""
    readings: DataFrame
    quarantine: DataFrame


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 'YYYY-MM-DD[T ]HH:MM:SS[.fff][Z|±HH:MM]' to an instant; no zone means UTC.

    Any other form, and impossible calendar dates, give NULL.
    """
    zoned = F.when(text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(F.regexp_like(text, F.lit(ISO_INSTANT)), zoned.try_cast("timestamp"))


def epoch_seconds(value: Column) -> Column:
    """Integral epoch seconds to a timestamp; values outside Spark's range give NULL."""
    return F.when(value.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(value))


def _finite(x: Column) -> Column:
    # A JSON number is never NaN or infinite; those only come from quoted special words.
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def _decoded_date(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (F.when(kind == "STRING", parse_iso_instant(F.try_variant_get(v, "$", "string")))
            .when(kind.isin(*_INTEGRAL_VARIANTS),
                  epoch_seconds(F.try_variant_get(v, "$", "bigint"))))


def _objects(value: Column, schema: T.DataType) -> Column:
    """The objects in a body, which is read as the only element of an array: text after the object,
    a second object, single-quoted names, or numbers such as NaN, which a plain decode lets pass, break
    the array."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_json_object(value: Column) -> Column:
    """Whether a body is exactly one JSON object."""
    one = F.exists(F.array(_objects(value, T.MapType(T.StringType(), T.StringType()))), lambda found: (F.size(found) == 1) & F.get(found, F.lit(0)).isNotNull())
    return F.coalesce(F.regexp_like(value, F.lit(r"^\s*\{")) & one, F.lit(False))


def _decoded_id(value: Column, v: Column) -> Column:
    """An id given as text, or as a number in the digits of the body; other kinds give NULL."""
    kind, text = F.schema_of_variant(v), F.try_variant_get(v, "$", "string")
    numbers = F.regexp_extract_all(value, F.lit(r'"id"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda n: n.try_cast("double") == text.try_cast("double"))  # not those of nested objects
    number = F.coalesce(F.try_element_at(same, F.lit(-1)), text)
    return F.when(kind == "STRING", text).when(kind.isin(*_INTEGRAL_VARIANTS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL"), number)


def decode_messages(raw: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Each message with ``keep``, its typed fields, and ``value``: the body if it can't be decoded,
    else NULL. ``decoded`` tells the two apart."""
    # Exploding the one message of each body keeps Spark from decoding it again for every filter on it.
    message = F.transform(F.array(_objects(F.col("value"), MESSAGE_WIRE_SCHEMA)), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    wire = raw.select(*keep, "value", F.explode_outer(message).alias("m"))
    # A variant is also NULL if the body is broken inside it, so a body without one of them is looked at again.
    variants = F.col("m.id").isNotNull() & F.col("m.date").isNotNull()
    sound = F.regexp_like("value", F.lit(r"^\s*\{")) & F.col("m").isNotNull() & (variants | is_json_object(F.col("value")))
    wire = wire.withColumn("decoded", F.coalesce(sound, F.lit(False)))
    return wire.select(
        *keep, "decoded", F.when(~F.col("decoded"), F.col("value")).alias("value"),
        _decoded_id(F.col("value"), F.col("m.id")).alias("id"),
        _finite(F.col("m.pm2_5")).alias("pm2_5"),
        F.col("m.humidity").alias("humidity"),
        _finite(F.col("m.temperature")).alias("temperature"),
        _finite(F.col("m.pressure")).alias("pressure"),
        epoch_seconds(F.col("m.last_seen")).alias("last_seen"),
        F.col("m.rssi").alias("rssi"),
        F.col("m.channel_status").alias("channel_status"),
        F.col("m.confidence").alias("confidence"),
        _decoded_date(F.col("m.date")).alias("date"),
    )


def split_decoded(messages: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> ParsedMessages:
    """The two outputs of decoded messages."""
    return ParsedMessages(messages.filter("decoded").select(*keep, *READING_COLUMNS),
                          messages.filter(~F.col("decoded")).select(*keep, "value"))


def parse_messages(raw: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> ParsedMessages:
    """Decode message bodies into typed readings and a quarantine of undecodable ones.

    ``keep`` lists columns of ``raw`` copied to both outputs (the message id by default).
    Works on batch and streaming DataFrames.
    """
    return split_decoded(decode_messages(raw, keep), keep)


# Timestamps in message bodies keep microseconds, so a decode of the body is exact.
LOSSLESS_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row in a ``value`` column, NULL fields written out."""
    return df.select(F.to_json(F.struct(*df.columns), {
        "ignoreNullFields": "false", "timestampFormat": LOSSLESS_TIME}).alias("value"))


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw topic stored as files, as a batch or as a stream from its first message.

    With Kafka on the classpath, ``fmt="kafka"`` subscribes to a topic from the earliest
    offset instead (``path`` is then the topic name; the broker list comes from the
    ``sensorlens.kafka.bootstrap`` session setting) and ``value`` is cast to text.
    """
    if fmt == "kafka":
        servers = spark.conf.get("sensorlens.kafka.bootstrap")
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", path).option("startingOffsets", "earliest").load())
        # Offsets restart in every partition; the partition number in the high bits keeps
        # message ids unique across the topic.
        return df.select((F.shiftleft(F.col("partition").cast("bigint"), 44) + F.col("offset")).alias("message_id"),
                         F.col("timestamp").alias("received_at"),
                         F.col("partition").alias("partition_no"),
                         F.col("value").cast("string").alias("value"))
    if streaming:
        reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).load(path)
