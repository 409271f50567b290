"""Live scoring: one streaming query scores arriving readings with every tier's model.

Each micro-batch reads the model log afresh, so a newly saved model takes
effect at the next trigger, and scores the batch's valid readings against
the latest usable model of every tier.  Output rows name the tier and the
model version.  The output is written to ``out/epoch=<id>`` with partition
overwrite, so a replayed micro-batch rewrites its own rows and the
checkpoint keeps committed files from being scored again after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.models import collect_latest
from ..operators.scoring import score_all_tiers
from .files import stream_batch_files
from .training import prepared_readings


class LiveScoring:
    """``foreachBatch`` handler scoring readings with the latest model of each tier."""

    def __init__(self, models: Callable[[SparkSession], DataFrame], out: str):
        self.models = models
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        latest = collect_latest(self.models(spark))
        scored = score_all_tiers(prepared_readings(batch).select("path", "element", "features"), latest)
        (scored.select("path", "element", "tier", "model_version", "prediction")
         .withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(self.out))


def start_scoring(spark: SparkSession, folder: str, models: Callable[[SparkSession], DataFrame], out: str,
                  checkpoint: str, relative_to: str | None = None, files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the one scoring query for all tiers over a folder of batch files.

    ``models`` returns the model log (``tier, version, centers``) when
    called with the session; it is called once per micro-batch.  By
    default a trigger takes every file that has arrived since the last.
    """
    writer = (stream_batch_files(spark, folder, files_per_trigger, relative_to).writeStream
              .foreachBatch(LiveScoring(models, out)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """All scored rows written so far."""
    return spark.read.parquet(out).drop("epoch")
