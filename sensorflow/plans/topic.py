"""Jobs over the telemetry topic (``topic_messages``): decoding, quarantine, batching."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batching import assign_batches
from ..operators.routing import route_files
from ..operators.scoring import predict_for_tier
from ..session import read_table, spread_small, store_dir
from ..sources.batch_files import batch_bodies, batch_number, read_batch_folder, write_batch_files
from ..sources.topic import decode_messages, quarantine_messages, whole_messages
from .batches import file_counts, fit_tiers, tier_readings


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small(read_table(spark, folder, "topic_messages"))


def topic_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages as reading columns under the all-text schema."""
    return decode_messages(topic(spark, folder))


def message_quarantine_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set messages aside that cannot be decoded, with the reason, in a table of their own.

    The table is replaced; it is at ``out``, by default ``set_aside_messages`` in the session's warehouse.
    """
    out = out or store_dir(spark, "set_aside_messages")
    found = quarantine_messages(topic(spark, folder))
    found.write.mode("overwrite").parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def count_or_time_batches_by_device_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's messages cut into batches of 1000 messages or 300 seconds."""
    decoded = decode_messages(topic(spark, folder), keep=("partition", "offset", "timestamp"))
    batched = assign_batches(decoded.select("partition", "offset", "timestamp", "device"), "timestamp",
                             order=("partition", "offset"), keys=("device",))
    return batched.select("partition", "offset", "device", "batch_id", "batch_rows")


def batch_messages(messages: DataFrame, decode: Callable[..., DataFrame] = whole_messages, **kwargs) -> DataFrame:
    """Messages that ``decode`` keeps, cut into count-or-time batches; they are decoded once they are in their order."""
    place = ("partition", "offset", "timestamp")
    return assign_batches(messages.select(*place, "value"), "timestamp",
                          prepare=lambda rows, keep: decode(rows, keep=(*place, *keep)), **kwargs)


def topic_batches(spark: SparkSession, folder: str, decode: Callable[..., DataFrame] = decode_messages) -> DataFrame:
    """All decodable messages as one sequence, cut into count-or-time batches."""
    return batch_messages(read_table(spark, folder, "topic_messages"), decode, order=("partition", "offset"))


def topic_to_batch_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch number and batch size of every decodable message of the topic."""
    return topic_batches(spark, folder, whole_messages).select("partition", "offset", "batch_id", "batch_rows")


def topic_tier_training_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Train the tiers from the backlog topic: batch files, whole files to tiers, a clustering per tier.

    Set-aside messages, batch files, models and scored readings are stored
    under ``out_root``, by default the folder ``topic_training`` of the
    session's warehouse.  Each run writes its batch files to a folder of its
    own; the rest is replaced.
    """
    root = out_root or store_dir(spark, "topic_training")
    messages = spread_small(read_table(spark, folder, "topic_backlog"))
    quarantine_messages(messages).write.mode("overwrite").parquet(f"{root}/set_aside")
    order = ("partition", "offset")
    written = f"{root}/batches-{uuid.uuid4().hex[:12]}"
    cached: list = []
    batched = batch_messages(messages, order=order, cached=cached)
    write_batch_files(batch_bodies(batched, order=("timestamp", *order)), written)
    for frame in cached:
        frame.unpersist()

    files = spread_small(read_batch_folder(spark, written))
    counts = file_counts(files).withColumn("batch_id", batch_number("path"))
    routed = route_files(counts, order=("batch_id",))
    models = [{"tier": tier, "centers": model.centers}
              for tier, model in fit_tiers(files, routed, out_root=root).items() if model is not None]
    rows = tier_readings(files, routed, [m["tier"] for m in models])
    return rows.select("tier", batch_number("path").alias("batch_id"), "element", "features",
                       predict_for_tier(F.col("features"), F.col("tier"), models).alias("prediction"))


def consumer_group_training_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Train the tiers from the files of one consumer per partition, taken by close time, then path.

    The partitions are batched side by side.  A file's name holds the second in which its batch closed, so the order
    does not depend on when files were written.  What is stored where: see ``topic_tier_training_job``; the
    default folder is ``group_training``.
    """
    root = out_root or store_dir(spark, "group_training")
    messages = spread_small(read_table(spark, folder, "topic_backlog"))
    quarantine_messages(messages).write.mode("overwrite").parquet(f"{root}/set_aside")
    written = f"{root}/batches-{uuid.uuid4().hex[:12]}"
    cached: list = []
    batched = batch_messages(messages, order=("offset",), keys=("partition",), cached=cached)
    bodies = batch_bodies(batched, order=("timestamp", "offset"), keys=("partition",))
    write_batch_files(bodies.withColumn("key", F.col("partition").cast("string")), written)
    for frame in cached:
        frame.unpersist()

    files = spread_small(read_batch_folder(spark, written, relative_to=written)).withColumn(
        "path", F.regexp_replace("path", r"from_\d+/", ""))
    closed = F.regexp_extract("path", r"_(\d{8}_\d{6})\.json$", 1)
    routed = route_files(file_counts(files).withColumn("closed", closed), order=("closed", "path"))
    fitted = [(tier, model.centers) for tier, model in fit_tiers(files, routed, out_root=root).items() if model is not None]
    centers = spark.createDataFrame(fitted, "tier string, centers array<array<double>>")
    return routed.join(centers, "tier", "left").select("path", "valid_rows", "running_total", "tier", "centers")


def count_or_time_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """All decodable messages cut into batches, with each batch's size and close time."""
    return topic_batches(spark, folder, whole_messages).select("partition", "offset", "timestamp", "batch_id", "batch_rows",
                                                               "closed_at")


# Reference SQL (DuckDB, tables registered as views by name).  Batching is a
# recursive walk over the ordered messages, one message per step.
_DECODED = """
texts AS (
  SELECT partition, "offset", timestamp, value, try(decode(value)) AS txt FROM topic_messages
), decoded AS (
  SELECT partition, "offset", timestamp, txt FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)"""

TOPIC_DECODE_SQL = f"""WITH {_DECODED}
SELECT partition, "offset" AS offset,
  json_extract_string(txt, '$.ts') AS ts, json_extract_string(txt, '$.device') AS device,
  json_extract_string(txt, '$.co') AS co, json_extract_string(txt, '$.humidity') AS humidity,
  json_extract_string(txt, '$.light') AS light, json_extract_string(txt, '$.lpg') AS lpg,
  json_extract_string(txt, '$.motion') AS motion, json_extract_string(txt, '$.smoke') AS smoke,
  json_extract_string(txt, '$.temp') AS temp
FROM decoded
"""

MESSAGE_QUARANTINE_SQL = """
SELECT partition, "offset" AS offset, timestamp, reason FROM (
  SELECT partition, "offset", timestamp,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN try(decode(value)) IS NULL THEN 'not_utf8'
         WHEN NOT json_valid(decode(value)) THEN 'not_json'
         WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM topic_messages
) WHERE reason IS NOT NULL
"""


def _batched_sql(key: str) -> str:
    return f"""WITH RECURSIVE {_DECODED}, seq AS (
  SELECT {key} AS k, partition, "offset", epoch_us(timestamp) AS t,
         row_number() OVER (PARTITION BY {key} ORDER BY timestamp, partition, "offset") AS rn
  FROM decoded
), walk AS (
  SELECT k, rn, partition, "offset", t, 1 AS batch_id, 1 AS cnt, t AS clock, false AS closed
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.k, s.rn, s.partition, s."offset", s.t,
         CASE WHEN w.closed THEN w.batch_id + 1 ELSE w.batch_id END,
         CASE WHEN w.closed THEN 1 ELSE w.cnt + 1 END,
         CASE WHEN w.closed THEN w.t ELSE w.clock END,
         (CASE WHEN w.closed THEN 1 ELSE w.cnt + 1 END) >= 1000
           OR s.t - (CASE WHEN w.closed THEN w.t ELSE w.clock END) >= 300000000
  FROM walk w JOIN seq s ON s.k IS NOT DISTINCT FROM w.k AND s.rn = w.rn + 1
)"""


TOPIC_TO_BATCH_FILES_SQL = f"""{_batched_sql("0")}
SELECT partition, "offset" AS offset, batch_id::BIGINT AS batch_id,
       (count(*) OVER (PARTITION BY batch_id))::INTEGER AS batch_rows
FROM walk
"""

COUNT_OR_TIME_BATCHES_BY_DEVICE_SQL = f"""{_batched_sql("json_extract_string(txt, '$.device')")}
SELECT partition, "offset" AS offset, k AS device, batch_id::BIGINT AS batch_id,
       (count(*) OVER (PARTITION BY k, batch_id))::INTEGER AS batch_rows
FROM walk
"""
