"""Jobs that refit and compare saved models on the readings stored with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import item, nearest_center
from ..operators.clustering import ClusterModel
from ..operators.models import has_centers, latest_models
from ..operators.scoring import predict_for_tier
from ..schema import KMEANS_MAX_ITER, KMEANS_TOL, MEASUREMENTS
from ..session import read_table, store_dir
from ..sources.models import MODEL_COLUMNS, model_frame, save_models
from ..sources.results import write_results
from .results import stored_rows


def refine(rows: DataFrame, models: list[dict], tol: float = KMEANS_TOL, max_passes: int = KMEANS_MAX_ITER) -> None:
    """Move each tier's centres to the means of their nearest rows, starting where they are.

    ``rows`` has ``tier`` and ``features``; ``models`` holds ``tier`` and ``centers``, which are
    updated and keep their order, so a cluster's number keeps its meaning.  A tier is done after the first
    pass that moves no centre by more than ``tol``.  Each pass is one aggregation for all tiers left, with a row per centre.
    """
    left = models
    for _ in range(max_passes):
        if not left:
            return
        sums = _by_centre(rows, left, *[F.sum(item(F.col("features"), i)).alias(f"y{i}") for i in range(len(MEASUREMENTS))])
        moving = []
        for m in left:
            before, m["centers"] = m["centers"], [
                [s[f"y{i}"] / s["n"] for i in range(len(c))] if (s := sums.get((m["tier"], j))) else c
                for j, c in enumerate(m["centers"])]
            if any(sum((a - b) ** 2 for a, b in zip(c, d)) > tol ** 2 for c, d in zip(before, m["centers"])):
                moving.append(m)
        left = moving


def _by_centre(rows: DataFrame, models: list[dict], *sums) -> dict:
    """Row count and sums by tier and nearest centre."""
    found = (rows.where(F.col("tier").isin([m["tier"] for m in models]))
             .groupBy("tier", predict_for_tier(F.col("features"), F.col("tier"), models).alias("cluster"))
             .agg(F.count(F.lit(1)).alias("n"), *sums).collect())
    return {(r["tier"], r["cluster"]): r for r in found}


def warm_tier_refit_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Refit each tier's latest model on all its stored readings, starting from its saved centres.

    The refitted models become the latest under ``out_root`` (by default ``warm_refits`` in
    the session's warehouse), with their tiers' readings scored anew.
    """
    root = out_root or store_dir(spark, "warm_refits")
    rows = stored_rows(spark, folder).where("features is not null").persist()
    try:
        tiers = {r["tier"] for r in rows.select("tier").distinct().collect()}
        saved = [r.asDict() for r in latest_models(read_table(spark, folder, "model_versions")).collect() if r["tier"] in tiers]
        models = [{"tier": m["tier"], "centers": m["centers"]} for m in saved]
        refine(rows, models)
        sizes = _by_centre(rows, models) if models else {}
        for old, new in zip(saved, models):
            fitted = ClusterModel(centers=new["centers"], **{k: old[k] for k in ("k", "seed", "max_iter", "tol", "init_mode",
                                                                               "init_steps", "distance")})
            fitted.uid = f"{old['uid']}-refit"
            save_models(model_frame(spark, new["tier"], old["version"] + 1, fitted), f"{root}/models")
        _store_scored(rows, models, root)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(new["tier"], j, old["centers"][j], c, sizes[new["tier"], j]["n"] if (new["tier"], j) in sizes else 0)
         for old, new in zip(saved, models) for j, c in enumerate(new["centers"])],
        "tier string, cluster int, saved_center array<double>, center array<double>, readings long")


def _store_scored(rows: DataFrame, models: list[dict], root: str) -> None:
    """Replace the stored results of the tiers that have a model."""
    scored = rows.where(F.col("tier").isin([m["tier"] for m in models])).withColumn(
        "prediction", predict_for_tier(F.col("features"), F.col("tier"), models))
    write_results(scored, f"{root}/results", tiers=[m["tier"] for m in models])


def compare_versions(rows: DataFrame, models: DataFrame) -> DataFrame:
    """How well every saved model fits its tier's rows: ``tier, version, cost, sizes, chosen``.

    ``cost`` is the mean squared distance to the nearest centre; the tier's version with the least (of equals,
    the highest version) is chosen.  Saved models are few, and each row meets those of its own tier alone.
    """
    usable = models.where(has_centers()).select("tier", "version", "centers")
    fitted = rows.select("tier", "features").join(usable, "tier").withColumn(
        "cluster", nearest_center(F.col("features"), F.col("centers")))
    squared = F.aggregate(F.zip_with(F.get("centers", F.col("cluster")), "features", lambda a, b: (a - b) * (a - b)),
                          F.lit(0.0), lambda total, x: total + x)
    by_centre = fitted.groupBy("tier", "version", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(squared).alias("cost"))
    summed = by_centre.groupBy("tier", "version").agg(
        (F.sum("cost") / F.sum("n")).alias("cost"), F.map_from_entries(F.collect_list(F.struct("cluster", "n"))).alias("found"))
    sizes = F.transform("centers", lambda c, i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("long")))
    best = F.row_number().over(Window.partitionBy("tier").orderBy("cost", F.col("version").desc())) == 1
    return summed.join(usable, ["tier", "version"]).select("tier", "version", "cost", sizes.alias("sizes"), best.alias("chosen"))


def model_rollback_job(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Put each tier's best-fitting saved model back in force, with its readings scored by it.

    The chosen models and the results go under ``out_root``, by default ``rollbacks`` in the
    session's warehouse.  The log of saves stays as it is.
    """
    root = out_root or store_dir(spark, "rollbacks")
    log = read_table(spark, folder, "model_versions")
    rows = stored_rows(spark, folder).where("features is not null").persist()
    try:
        compared = compare_versions(rows, log)
        # One row per saved model: small, and needed again for the answer.
        compared = spark.createDataFrame(compared.collect(), compared.schema)
        chosen = log.join(compared.where("chosen").select("tier", "version"), ["tier", "version"], "left_semi")
        save_models(chosen.select(*MODEL_COLUMNS), f"{root}/models")
        _store_scored(rows, [{"tier": r["tier"], "centers": r["centers"]} for r in chosen.select("tier", "centers").collect()], root)
        return compared
    finally:
        rows.unpersist()
