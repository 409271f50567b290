"""Hourly figures per device, kept up to date as messages arrive.

Each micro-batch is summed by device and hour, and its sums are written to a
partition named by the micro-batch; one that runs again replaces its own
sums.  Reading the table adds them up.  So a reading counts in the hour it
was taken however late it arrives, and no state is kept for open hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import NUMBER_TEXT, float32_from_text, is_finite
from ..sources.topic import decode_messages

AVERAGED = ("temp", "humidity")
SUMS = ("device string, hour timestamp, readings long, "
        + ", ".join(f"{c}_sum double, {c}_n long" for c in AVERAGED) + ", epoch long")
YEAR_10000 = 253_402_300_800


def reading_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a time in epoch seconds, given as text.

    Null for text that is no number and for times outside the years 1970 to 9999.
    """
    text = F.trim(ts)
    seconds = F.when(text.rlike(NUMBER_TEXT), text.try_cast("decimal(38,18)"))
    hour = F.floor(seconds / 3600).cast("long") * 3600
    return F.when((seconds >= 0) & (seconds < YEAR_10000), F.timestamp_seconds(hour))


def hourly_sums(messages: DataFrame) -> DataFrame:
    """Count of readings, and sum and count of each averaged measurement, per device and hour."""
    rows = decode_messages(messages, keep=()).withColumn("hour", reading_hour("ts")).where("hour IS NOT NULL")
    values = {c: float32_from_text(c) for c in AVERAGED}
    finite = {c: F.when(is_finite(v), v.cast("double")) for c, v in values.items()}
    parts = [f(v).alias(f"{c}_{name}") for c, v in finite.items() for name, f in (("sum", F.sum), ("n", F.count))]
    return rows.groupBy("device", "hour").agg(F.count(F.lit(1)).alias("readings"), *parts)


def start_hourly(frames: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start summing a stream of topic frames by device and hour into the table at ``out``."""
    def add(batch: DataFrame, epoch: int) -> None:
        (hourly_sums(batch).withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out))

    writer = frames.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """One row per device and hour: count of readings, mean temperature and mean humidity."""
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(f"mean_{c}") for c in AVERAGED]
    return (spark.read.schema(SUMS).parquet(out).groupBy("device", "hour")
            .agg(F.sum("readings").alias("readings"), *means))
