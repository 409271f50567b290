"""Jobs over the log of saved clustering models (``model_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.models import center_drift, center_numbers, latest_models, save_gaps
from ..session import read_table


def model_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def latest_model_per_tier_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model in force per tier: its latest save with usable centres."""
    return latest_models(model_log(spark, folder)).select("tier", "model_id", "version", "saved_at", "n_centers")


def model_save_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between consecutive saves of each tier."""
    return save_gaps(model_log(spark, folder))


def center_renumbering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored centre with its stable cluster number."""
    return center_numbers(model_log(spark, folder))


def center_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numbered centre moved between consecutive usable saves."""
    return center_drift(model_log(spark, folder)).select("tier", "version", "cluster", "prev_version", "shift")


# Reference SQL (DuckDB, tables registered as views by name).
LATEST_MODEL_PER_TIER_SQL = """
SELECT tier, model_id, version, saved_at, len(centers)::INTEGER AS n_centers
FROM model_versions
WHERE centers IS NOT NULL AND len(centers) > 0
QUALIFY row_number() OVER (PARTITION BY tier ORDER BY version DESC) = 1
"""

MODEL_SAVE_GAPS_SQL = """
SELECT tier, version, saved_at,
       (epoch_us(saved_at) - epoch_us(lag(saved_at) OVER (PARTITION BY tier ORDER BY version))) / 1e6 AS gap_seconds
FROM model_versions
"""

CENTER_RENUMBERING_SQL = """
WITH c AS (
  SELECT model_id, tier, version, unnest(centers) AS center, generate_subscripts(centers, 1) - 1 AS stored_index
  FROM model_versions WHERE centers IS NOT NULL
)
SELECT model_id, stored_index::INTEGER AS stored_index, tier, version,
       (row_number() OVER (PARTITION BY model_id ORDER BY center, stored_index) - 1)::INTEGER AS cluster, center
FROM c
"""

CENTER_DRIFT_SQL = """
WITH usable AS (
  SELECT tier, version, list_sort(centers) AS cs FROM model_versions
  WHERE centers IS NOT NULL AND len(centers) > 0
), paired AS (
  SELECT tier, version, cs, lag(version) OVER w AS prev_version, lag(cs) OVER w AS prev_cs
  FROM usable WINDOW w AS (PARTITION BY tier ORDER BY version)
), numbered AS (
  SELECT tier, version, prev_version, cs, prev_cs, unnest(range(1, least(len(cs), len(prev_cs)) + 1)) AS i
  FROM paired WHERE prev_version IS NOT NULL
)
SELECT tier, version, (i - 1)::INTEGER AS cluster, prev_version,
       sqrt(list_sum(list_transform(list_zip(cs[i], prev_cs[i]), lambda p: (p[1] - p[2]) ^ 2))) AS shift
FROM numbered
"""
