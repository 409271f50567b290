"""Each device's latest reading, kept up to date while messages arrive from several topics.

The latest reading per device is an aggregation in the query's state store, so a late message
never replaces a newer reading and a restarted query carries on with every device's status.
Each trigger writes the whole status, one row per device, to one of two folders in turn; then a small
file names that folder.  A reader looks that up once and sees the status of one trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json import once, string_member
from ..functions.text import all_finite, device_name, double_from_text, float32_from_text
from ..schema import MEASUREMENTS
from ..sources.storage import file_system, write_file
from ..sources.topic import decode_messages

CURRENT = "_current"
LAST_SECOND = 253_402_300_799
#: What decides between readings of one device: the latest wins, of equals the last message.
ORDER = ("ts", "timestamp", "topic", "partition", "offset")
STATUS = "device string, ts double, " + ", ".join(f"{c} float" for c in MEASUREMENTS)


def latest_readings(frames: DataFrame) -> DataFrame:
    """The latest valid reading of each device in topic frames: ``device, ts`` and the measurements."""
    rows = decode_messages(frames, keep=ORDER[1:], whole="message").withColumns({
        "device": once(string_member(F.col("message"), "device"), device_name), "ts": double_from_text("ts"),
        **{c: float32_from_text(c) for c in MEASUREMENTS}})
    valid = rows.where(F.col("device").isNotNull() & F.col("ts").between(0, LAST_SECOND) & all_finite(MEASUREMENTS))
    latest = valid.groupBy("device").agg(F.max(F.struct(*ORDER, *MEASUREMENTS)).alias("last"))
    return latest.select("device", *[F.col("last")[c].alias(c) for c in ("ts", *MEASUREMENTS)])


def start_status(frames: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the status of all devices in a stream of topic frames at ``out``."""
    def write(status: DataFrame, epoch: int) -> None:
        folder = f"status-{epoch % 2}"
        status.write.mode("overwrite").parquet(f"{out}/{folder}")
        store, root = file_system(out)
        write_file(store, f"{root}/{CURRENT}", folder.encode())

    writer = (latest_readings(frames).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """The latest reading of every device, as of the last trigger."""
    store, root = file_system(out)
    with store.open_input_stream(f"{root}/{CURRENT}") as named:
        folder = named.read().decode()
    return spark.read.schema(STATUS).parquet(f"{out}/{folder}")
