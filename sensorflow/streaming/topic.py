"""Consuming the telemetry topic into numbered batch files.

The consumer is a ``foreachBatch`` handler over a stream of topic frames
(Spark's Kafka source, subscribed from the earliest offsets, or any stream
with the same columns).  For each micro-batch it:

1. sets aside the messages that do not decode, with partition and offset;
2. continues each key's open batch: the rows still open after the earlier
   micro-batches are read back and batched again together with the new
   decoded messages, starting from each key's clock and closed-batch count;
3. writes every batch closed by the count or time rule as one JSON array
   file named by batch number and close time, and records which batch each
   message went to;
4. keeps the rows of batches still open, and the per-key state, for the
   next micro-batch.

Every table is written to a partition named by the step, so a replayed
micro-batch rewrites the same rows and batch numbers never change; batch
files are replaced by name.  Micro-batch ``n`` is step ``2n``.  A step reads the state and
open rows of the one before it alone, by name, and older ones are removed, so a trigger costs the
same however many came before.  State is joined to the messages by key and never leaves Spark.
``close_open`` closes the open batches when consumption stops, as the last
batch closes at the end; it is the odd step after the last micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.batching import assign_batches, key_text
from ..schema import BATCH_MAX_ROWS, BATCH_MAX_SECONDS
from ..sources.batch_files import batch_bodies, write_batch_files
from ..sources.storage import remove_own_folder
from ..sources.topic import decode_messages, quarantine_messages, whole_messages

ORDER = ("partition", "offset")
# Per key: the clock of its open batch (µs) and the batches it has closed.
STATE = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("clock", T.LongType()),
    T.StructField("closed", T.LongType()),
])
# Decoded messages of batches still open.
PENDING = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("message", T.StringType()),
])


class TopicConsumer:
    """``foreachBatch`` handler that cuts decoded messages into batch files under ``root``."""

    def __init__(self, root: str, keys: Sequence[str] = (), max_rows: int = BATCH_MAX_ROWS,
                 max_seconds: float = BATCH_MAX_SECONDS):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.max_rows, self.max_seconds = max_rows, max_seconds
        # Steps of this run whose state is still there.
        self.steps: list[int] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _kept(self, spark: SparkSession, name: str, step: int, schema: T.StructType) -> DataFrame | None:
        """A table as a step left it, or None if there was no such step."""
        try:
            return spark.read.schema(schema).parquet(self.path(f"{name}/epoch={step}"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _before(self, spark: SparkSession, step: int) -> tuple[DataFrame | None, DataFrame | None]:
        """State and open rows from before a step: of the closing step between two micro-batches, if there was one."""
        for earlier in range(step - 1, step - 2 - (step % 2 == 0), -1):
            state = self._kept(spark, "state", earlier, STATE) if earlier >= 0 else None
            if state is not None:
                return state, self._kept(spark, "pending", earlier, PENDING)
        return None, None

    def _keep(self, state: DataFrame, pending: DataFrame, step: int) -> None:
        """Leave state and open rows for the next step; the state comes last, as it tells that a step is complete."""
        self._write(pending, "pending", step)
        self._write(state, "state", step)
        # A step that runs again needs the one before it; of the others, those of this run can go.
        if step not in self.steps:
            self.steps.append(step)
        while len(self.steps) > 2:
            old = self.steps.pop(0)
            for name in ("state", "pending"):
                remove_own_folder(self.path(f"{name}/epoch={old}"))

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path(name)))

    def __call__(self, frames: DataFrame, epoch_id: int) -> None:
        spark, epoch = frames.sparkSession, int(epoch_id)
        msgs = frames.select("partition", "offset", "timestamp", "value").persist()
        try:
            self._write(quarantine_messages(msgs), "quarantine", epoch)
            self._batch(spark, msgs, 2 * epoch)
        finally:
            msgs.unpersist()

    def _decoded(self, messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Decodable messages: place, time, keys, whole text and the columns ``keep``; other values are not read out."""
        place = (*ORDER, "timestamp")
        if set(self.keys) <= set(place):
            return whole_messages(messages, keep=(*place, *keep))
        return decode_messages(messages, keep=place, whole="message").select(*place, *self.keys, "message")

    def _batch(self, spark: SparkSession, messages: DataFrame | None, step: int) -> None:
        """Batch the open rows and the new messages; without new ones (None), close every batch."""
        state, pending = self._before(spark, step)
        if messages is None and pending is None:  # the last message closed its batch; only the clocks have to start anew
            self._keep(state.withColumn("clock", F.lit(None).cast("long")), spark.createDataFrame([], PENDING), step)
            return
        if pending is not None:
            pending = pending.select(*ORDER, "timestamp", F.col("message").cast("binary").alias("value"))
        rows = pending if messages is None else messages if pending is None else messages.unionByName(pending)
        prepare = self._decoded
        if not set(self.keys) <= set(rows.columns):  # keys that are in the readings have to be known first
            rows, prepare = self._decoded(rows), None
        cached: list = []
        batched = assign_batches(rows, "timestamp", order=ORDER, keys=self.keys, max_rows=self.max_rows,
                                 max_seconds=self.max_seconds, start=state, with_closed=True, cached=cached, prepare=prepare)
        if messages is None:
            batched = batched.withColumn("closed", F.lit(True))
        # Label the rows once for all tables below, and release the batching cache.
        batched = batched.withColumn("_key", key_text(self.keys)).checkpoint(eager=True)
        for frame in cached:
            frame.unpersist()
        try:
            closed = batched.where("closed")
            write_batch_files(batch_bodies(closed, order=("timestamp", *ORDER), keys=tuple(self.keys)),
                              self.path("batches"))
            self._write(closed.select(*ORDER, "timestamp", *self.keys, "batch_id", "batch_rows", "closed_at"), "assigned", step)
            state = self._next_state(batched, state)
            if messages is None:  # the next message starts the clock
                state = state.withColumn("clock", F.lit(None).cast("long"))
            self._keep(state, batched.where(~F.col("closed")).select(*PENDING.names), step)
        finally:
            batched.unpersist()

    def _next_state(self, batched: DataFrame, state: DataFrame | None) -> DataFrame:
        """Per key: the clock of its open batch and the number of batches it has closed."""
        closes = batched.where("closed").groupBy("_key").agg(
            F.max(F.unix_micros("closed_at")).alias("c_clock"), F.max("batch_id").alias("c_closed"))
        firsts = batched.groupBy("_key").agg(F.min(F.unix_micros("timestamp")).alias("f_clock"))
        seen = firsts.join(closes, "_key", "left")
        if state is not None:
            seen = seen.join(state, "_key", "left")
        else:
            seen = seen.withColumn("clock", F.lit(None).cast("long")).withColumn("closed", F.lit(None).cast("long"))
        updated = seen.select(
            "_key",
            F.coalesce("c_clock", "clock", "f_clock").alias("clock"),
            F.coalesce("c_closed", "closed", F.lit(0).cast("long")).alias("closed"),
        )
        if state is None:
            return updated
        return updated.unionByName(state.join(updated.select("_key"), "_key", "left_anti"))

    def close_open(self, spark: SparkSession) -> None:
        """Close every open batch, as at the end of consumption.

        This is a step of its own after the last micro-batch: consuming can
        resume, and the next message then starts a new batch and its clock.  If it fails,
        call it again before consuming resumes.
        """
        try:
            steps = spark.read.schema("epoch long").option("basePath", self.path("state")).parquet(self.path("state"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        last = steps.agg(F.max("epoch")).first()[0]
        if last is not None and last % 2 == 0:
            self._batch(spark, None, last + 1)

    def assignments(self, spark: SparkSession) -> DataFrame:
        """Time, batch number, batch size and close time of every message written to a batch file."""
        return spark.read.parquet(self.path("assigned")).drop("epoch")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Messages that did not decode: partition, offset, timestamp and reason."""
        return (spark.read.schema("partition int, offset long, timestamp timestamp, reason string")
                .parquet(self.path("quarantine")))


def start_consumer(frames: DataFrame, root: str, checkpoint: str, keys: Sequence[str] = (),
                   available_now: bool = True, **kwargs) -> tuple[StreamingQuery, TopicConsumer]:
    """Start consuming a stream of topic frames into batch files under ``root``."""
    consumer = TopicConsumer(root, keys, **kwargs)
    writer = frames.writeStream.foreachBatch(consumer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), consumer

