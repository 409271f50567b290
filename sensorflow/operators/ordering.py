"""Running totals over a global order without funnelling rows into one task.

A window ``sum(...) over (order by ...)`` with no partition keys moves every
row into a single partition.  Here the rows are range-partitioned on the
order, each partition sums its own rows in one streaming pass, the
per-partition totals (one number per partition) become offsets, and each
row adds its partition's offset.  Both passes are fully parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def running_total(df: DataFrame, order: Sequence[str], value: str, out: str = "running_total",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must identify rows uniquely, so the totals do not depend on
    arrival order and a lost partition recomputes to the same numbers.
    Null values count as 0.  The partial sums are persisted (memory, then
    disk) so that the second pass does not repeat the range shuffle.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField("_local", T.LongType(), False)])

    def local_sums(batches):
        carry = 0
        for pdf in batches:
            pdf["_local"] = pdf[value].fillna(0).astype("int64").cumsum() + carry
            if len(pdf):
                carry = int(pdf["_local"].iloc[-1])
            yield pdf

    local = ranged.mapInPandas(local_sums, schema).persist(StorageLevel.MEMORY_AND_DISK)
    totals = local.groupBy("_part").agg(F.coalesce(F.sum(value), F.lit(0)).alias("t")).collect()
    offsets, acc = [], 0
    for r in sorted(totals, key=lambda r: r["_part"]):
        offsets += [F.lit(r["_part"]), F.lit(acc).cast("long")]
        acc += int(r["t"])
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0).cast("long")
    return local.withColumn(out, F.col("_local") + offset).drop("_part", "_local")
