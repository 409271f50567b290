"""Analytics over the log of saved clustering models.

Each save is a row: ``tier``, ``version`` (1, 2, ... per tier), ``saved_at``,
the model parameters and ``centers`` (index = stored cluster number; null
when lost, possibly fewer than k).  The log is small and does not grow with
the readings; still, every step is a column expression or a per-tier window,
and only the latest model per tier is ever gathered to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import euclidean_distance


def has_centers(centers: Column | None = None) -> Column:
    """True when a save still holds at least one centre."""
    centers = F.col("centers") if centers is None else centers
    return centers.isNotNull() & (F.size(centers) > 0)


def latest_models(models: DataFrame) -> DataFrame:
    """Each tier's model in force: its highest version with usable centres.

    Columns: ``tier, model_id, version, saved_at, n_centers, centers``.
    """
    usable = models.where(has_centers())
    w = Window.partitionBy("tier").orderBy(F.col("version").desc())
    head = [c for c in ("tier", "model_id", "version", "saved_at") if c in models.columns]
    rest = [c for c in models.columns if c not in (*head, "centers")]
    return (usable.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*head, F.size("centers").cast("int").alias("n_centers"), "centers", *rest))


def collect_latest(models: DataFrame, max_tiers: int = 1000) -> list[dict]:
    """The latest model per tier as plain values, for scoring with literal centres.

    Bounded by the number of tiers; refuses more than ``max_tiers``.
    """
    rows = latest_models(models).select("tier", "version", "centers").limit(max_tiers + 1).collect()
    if len(rows) > max_tiers:
        raise ValueError(f"more than {max_tiers} tiers with models")
    return [{"tier": r["tier"], "version": r["version"], "centers": [list(c) for c in r["centers"]]}
            for r in rows]


def save_gaps(models: DataFrame) -> DataFrame:
    """Seconds between consecutive saves of each tier (null for the first)."""
    w = Window.partitionBy("tier").orderBy("version")
    prev = F.lag("saved_at").over(w)
    return models.select(
        "tier", "version", "saved_at",
        ((F.unix_micros("saved_at") - F.unix_micros(prev)) / F.lit(1e6)).alias("gap_seconds"),
    )


def ranked_centers(centers: Column) -> Column:
    """The centres sorted lexicographically, each with its stored index.

    ``array<struct<center, stored_index>>``; the position in the array is
    the stable cluster number.  Sorting is done inside the row, so no
    shuffle is involved.
    """
    indexed = F.transform(centers, lambda c, i: F.struct(c.alias("center"), i.alias("stored_index")))
    return F.array_sort(indexed)


def center_numbers(models: DataFrame) -> DataFrame:
    """Every stored centre with its stable cluster number (rank in lexicographic order)."""
    return (models.where(F.col("centers").isNotNull())
            .select("model_id", "tier", "version", F.posexplode(ranked_centers(F.col("centers"))).alias("cluster", "_c"))
            .select("model_id", F.col("_c.stored_index").cast("int").alias("stored_index"), "tier", "version",
                    F.col("cluster").cast("int").alias("cluster"), F.col("_c.center").alias("center")))


def center_drift(models: DataFrame) -> DataFrame:
    """How far each numbered centre moved since the tier's previous usable save.

    Columns: ``tier, version, cluster, prev_version, shift`` (Euclidean).
    Only clusters present in both saves are compared.
    """
    usable = models.where(has_centers()).select(
        "tier", "version", F.transform(ranked_centers(F.col("centers")), lambda x: x["center"]).alias("cs"))
    w = Window.partitionBy("tier").orderBy("version")
    paired = usable.select("tier", "version", "cs", F.lag("version").over(w).alias("prev_version"),
                           F.lag("cs").over(w).alias("prev_cs")).where(F.col("prev_version").isNotNull())
    n = F.least(F.size("cs"), F.size("prev_cs"))
    return paired.select(
        "tier", "version", F.explode(F.sequence(F.lit(0), n - 1)).alias("cluster"), "prev_version", "cs", "prev_cs",
    ).select(
        "tier", "version", F.col("cluster").cast("int").alias("cluster"), "prev_version",
        euclidean_distance(F.element_at("cs", F.col("cluster") + 1), F.element_at("prev_cs", F.col("cluster") + 1))
        .alias("shift"),
    )
