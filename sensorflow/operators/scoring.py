"""Scoring readings against the latest saved model of every tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import nearest_fixed_center, squared_distance_to


def score_all_tiers(df: DataFrame, models: list[dict], features: str = "features") -> DataFrame:
    """One row per input row and tier with a model: adds ``tier, model_version, prediction``.

    ``models`` holds ``tier``, ``version`` and ``centers`` per tier (see
    ``collect_latest``).  The centres become literals, so the nearest-centre
    search is unrolled arithmetic per tier; the fan-out over tiers is an
    ``explode`` of a literal array, not a join.
    """
    if not models:
        return (df.limit(0).withColumn("tier", F.lit(None).cast("string"))
                .withColumn("model_version", F.lit(None).cast("int"))
                .withColumn("prediction", F.lit(None).cast("int")))
    feats = F.col(features)
    scored = F.array(*[
        F.struct(F.lit(m["tier"]).alias("tier"), F.lit(m["version"]).cast("int").alias("model_version"),
                 nearest_fixed_center(feats, m["centers"]).alias("prediction"))
        for m in models
    ])
    return df.withColumn("_s", F.explode(scored)).select(
        *[c for c in df.columns], F.col("_s.tier").alias("tier"), F.col("_s.model_version").alias("model_version"),
        F.col("_s.prediction").alias("prediction"))


def predict_for_tier(features: Column, tier: Column, models: list[dict]) -> Column:
    """Cluster of each row under its own tier's model (null for tiers without one)."""
    expr = None
    for m in models:
        p = nearest_fixed_center(features, m["centers"])
        expr = F.when(tier == F.lit(m["tier"]), p) if expr is None else expr.when(tier == F.lit(m["tier"]), p)
    return expr if expr is not None else F.lit(None).cast("int")


def distance_for_tier(features: Column, tier: Column, models: list[dict]) -> Column:
    """Euclidean distance to the nearest centre of each row's own tier (null for tiers without a model)."""
    expr = F.lit(None).cast("double")
    for m in models:
        nearest = F.array_min(F.array(*[squared_distance_to(features, c) for c in m["centers"]]))
        expr = F.when(tier == F.lit(m["tier"]), F.sqrt(nearest)).otherwise(expr)
    return expr


def version_for_tier(tier: Column, models: list[dict]) -> Column:
    """Model version in force for each row's tier (null without one)."""
    expr = None
    for m in models:
        v = F.lit(m["version"]).cast("int")
        expr = F.when(tier == F.lit(m["tier"]), v) if expr is None else expr.when(tier == F.lit(m["tier"]), v)
    return expr if expr is not None else F.lit(None).cast("int")
