"""The telemetry topic: readings as keyless UTF-8 JSON messages.

Messages are frames with ``topic, partition, offset, timestamp, key, value``
as Spark's Kafka source gives them.  Decoding runs Spark's JSON reader on
the value; a message that is not UTF-8 text of one JSON object is set aside
with its reason instead of stopping the consumer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import as_written, is_object_parse, is_plain_object, is_valid_json, numbers_as_text, parse_object
from ..schema import RAW_READING, READING_KEYS, TOPIC


# The columns of a topic frame as Spark's Kafka source gives them.
TOPIC_FRAME = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


def value_text(value: Column) -> Column:
    """The message value as text (bytes taken as they are)."""
    return value.cast("string")


def undecodable_reason(value: Column) -> Column:
    """Why a message value does not decode, or null when it does.

    ``empty`` (null or zero bytes), ``not_utf8``, ``not_json`` (not one
    complete JSON value) or ``not_object`` (null, array, number, string or
    boolean).
    """
    text = value_text(value)
    parsed = parse_object(text, RAW_READING)
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(is_plain_object(text), F.lit(None).cast("string"))
            .when(is_object_parse(parsed, text), F.lit(None).cast("string"))
            .when(~is_valid_json(text), F.lit("not_json"))
            .otherwise(F.lit("not_object")))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                    whole: str | None = None) -> DataFrame:
    """Messages that are one JSON object, as ``keep`` plus the nine reading keys as text.

    A JSON string gives its characters; another JSON value gives its JSON
    text, a number as it was written; missing keys and JSON null give null; extra keys are ignored.  With
    ``whole``, a column of that name holds the message's whole text.  A message is
    parsed once for all its keys.
    """
    text = value_text(F.col("value"))
    parsed = parse_object(text, RAW_READING)
    valid = F.is_valid_utf8(text)
    plain = F.array(F.from_json(text, RAW_READING))
    texts = [text.alias(whole)] if whole else []
    reading = F.transform(F.array(F.from_json(numbers_as_text(text), RAW_READING)), lambda quoted: as_written(quoted, parsed))
    found = F.when(valid & is_plain_object(text), plain).when(valid & is_object_parse(parsed, text), reading)
    return (messages.select(*keep, *texts, F.inline(found))
            .select(*keep, *READING_KEYS, *([whole] if whole else [])))


def whole_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages that are one JSON object, as ``keep`` plus their text as it came, in ``message``."""
    value = F.col("value")
    # A filter would move ahead of the caller's shuffle, and run again wherever its input is sampled.
    return messages.select(*keep, F.explode(F.when(undecodable_reason(value).isNull(), F.array(value_text(value)))).alias("message"))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages set aside: ``partition, offset, timestamp, reason``."""
    return (messages.select("partition", "offset", "timestamp", undecodable_reason(F.col("value")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def encode_messages(readings: DataFrame, keys: tuple[str, ...] = READING_KEYS) -> Column:
    """Each reading as one JSON object text with exactly ``keys``; null cells map to JSON null."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


def to_messages(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frames ready for a topic: ``value`` as UTF-8 bytes and no key."""
    return readings.select(*keep, encode_messages(readings).cast("binary").alias("value"))


def publish(readings: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Send each reading to the topic as one keyless message (Kafka sink)."""
    (to_messages(readings).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def subscribe(spark: SparkSession, servers: str, topic: str = TOPIC, starting: str = "earliest") -> DataFrame:
    """Stream the topic from ``starting`` offsets; offsets live in the query's checkpoint."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("failOnDataLoss", "true").load())


def publish_to_folder(messages: DataFrame, folder: str, topic: str = TOPIC) -> None:
    """Append keyless messages to a folder that stands in for a topic.

    ``messages`` holds ``partition, offset, timestamp, value``.
    """
    given = {"topic": F.lit(topic), **{c: F.col(c) for c in ("partition", "offset", "timestamp", "value")}}
    frames = messages.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_FRAME])
    frames.write.mode("append").parquet(folder)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a stand-in topic folder as a table."""
    return spark.read.schema(TOPIC_FRAME).parquet(folder)


def subscribe_to_folder(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages of a stand-in topic folder: all that wait at once, or so many files at a time."""
    reader = spark.readStream.schema(TOPIC_FRAME).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
