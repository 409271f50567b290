"""Jobs over stored scored readings (``result_files``): scans and the query service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clustering import silhouette
from ..operators.models import collect_latest
from ..operators.query import filter_ranges, recommend, select_tier
from ..operators.scoring import distance_for_tier, predict_for_tier, version_for_tier
from ..schema import RESULT_COLUMNS, TIERS
from ..session import read_table, spread_small
from ..sources.results import parse_result_files, scan_result_files

# The standing range question over tier model_1.
TIER1_RANGES = {"temp": {"min": 19.8, "max": 22.3}, "humidity": {"min": 50.7, "max": 76.2}}

# The standing weather question over all tiers.
WEATHER_BOUNDS = {"temperature_min": 20, "temperature_max": 25, "humidity_max": 60}

RESULT_ROW = ["ts", "device", "co", "humidity", "lpg", "smoke", "temp", "light", "motion", "prediction"]


def result_files(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small(read_table(spark, folder, "result_files"))


def stored_rows(spark: SparkSession, folder: str, on_corrupt: str = "drop_file", tiers=None) -> DataFrame:
    return scan_result_files(result_files(spark, folder), on_corrupt, tiers)


def results_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows; a file with any bad line gives none."""
    return stored_rows(spark, folder).select(*RESULT_COLUMNS)


def results_scan_drop_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows, keeping the good lines of damaged files."""
    return stored_rows(spark, folder, "drop_row").select(*RESULT_COLUMNS)


def range_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every tier-1 reading within the standing temperature and humidity ranges."""
    rows = select_tier(stored_rows(spark, folder, tiers=["model_1"]), "model_1")
    return filter_ranges(rows, TIER1_RANGES, select=("prediction",), unknown="infinite")


def weather_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device, humidity and temperature of every stored reading within the weather bounds."""
    return recommend(stored_rows(spark, folder), **WEATHER_BOUNDS)


def results_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """All of tier model_3's rows, labelled with the stem of their file."""
    rows = select_tier(stored_rows(spark, folder, tiers=["model_3"]), "model_3")
    return rows.select("source", *RESULT_ROW)


def results_by_file_nested_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tier model_1's results as one record per file, lines in order.

    Each file's lines are already one array on the file row, so the nesting
    is a projection of that array; no grouping or shuffle.
    """
    files = parse_result_files(result_files(spark, folder), "drop_file", tiers=["model_1"])
    rows = F.transform(F.filter("lines", lambda x: x["ok"]),
                       lambda x: F.struct(*[x["line"][c].alias(c) for c in RESULT_ROW]))
    return files.select("source", rows.alias("rows")).where(F.size("rows") > 0)


def cluster_sizes_by_tier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tier and stored cluster: rows and mean temperature and humidity."""
    return stored_rows(spark, folder).groupBy("tier", "prediction").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("temp").alias("mean_temp"), F.avg("humidity").alias("mean_humidity"))


def device_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tier and device: how the device's stored rows spread over clusters."""
    counts = stored_rows(spark, folder).groupBy("tier", "device", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("tier", "device"))
    return counts.select("tier", "device", "prediction", "rows", (F.col("rows") / total).alias("share"))


def silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of each tier's stored clustering."""
    return silhouette(stored_rows(spark, folder), by=("tier",)).select("tier", "rows", "silhouette")


def prediction_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions checked against each tier's latest model: rows and mismatches."""
    models = collect_latest(read_table(spark, folder, "model_versions"))
    tiers = [m["tier"] for m in models]
    rows = stored_rows(spark, folder).where(F.col("tier").isin(tiers))
    expected = predict_for_tier(F.col("features"), F.col("tier"), models)
    return rows.select("tier", version_for_tier(F.col("tier"), models).alias("model_version"),
                       F.coalesce(F.col("prediction") != expected, F.lit(True)).alias("_miss")
                       ).groupBy("tier", "model_version").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_miss"), F.lit(1))).alias("mismatches"))


def distant_readings_job(spark: SparkSession, folder: str, places: int = 100) -> DataFrame:
    """Each tier's stored readings farthest from every centre of its latest model, to find faulty sensors.

    Readings at equal distance share a place, so ties at the last place are
    all listed.  Spark keeps only the leading places of each task before the
    shuffle, so a tier's rows never meet in one task.
    """
    models = collect_latest(read_table(spark, folder, "model_versions"))
    rows = stored_rows(spark, folder, tiers=None).select(
        "tier", "device", "ts", distance_for_tier(F.col("features"), F.col("tier"), models).alias("distance"))
    farthest_first = Window.partitionBy("tier").orderBy(F.col("distance").desc())
    return (rows.where(F.col("distance").isNotNull()).withColumn("place", F.rank().over(farthest_first))
            .where(F.col("place") <= places)
            .select("tier", F.col("place").cast("long").alias("place"), "device", "ts", "distance"))


def tier_select_job(spark: SparkSession, folder: str, tier: str = "model_1") -> DataFrame:
    """One tier's stored rows (an unknown tier name is an error); the scan reads only that tier."""
    return select_tier(stored_rows(spark, folder, tiers=[tier]), tier).select(*RESULT_COLUMNS)


def union_tiers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows of all tiers in one scan, each with its tier."""
    return stored_rows(spark, folder, tiers=TIERS).select(*RESULT_COLUMNS)


# Reference SQL (DuckDB, tables registered as views by name).  Stored lines:
# the lines of ``.json`` result files (a final line break adds no line); a
# file with any blank or non-object line gives none under the service's rule.
_LINES = r"""
files AS (
  SELECT path, tier, regexp_extract(path, '([^/]+?)(\.[^./]*)?$', 1) AS source,
         CASE WHEN body = '' THEN []
              WHEN suffix(body, chr(10)) THEN string_split(left(body, length(body) - 1), chr(10))
              ELSE string_split(body, chr(10)) END AS lines
  FROM result_files WHERE suffix(path, '.json')
), lines AS (
  SELECT path, tier, source, u.line, u.n,
         CASE WHEN json_valid(u.line) THEN json_type(u.line) = 'OBJECT' ELSE false END AS ok
  FROM files, unnest(lines) WITH ORDINALITY AS u(line, n)
), good AS (SELECT path FROM lines GROUP BY path HAVING bool_and(ok))
"""

_VALUES = """tier, source, json_extract_string(line, '$.ts') AS ts, json_extract_string(line, '$.device') AS device,
  json_extract(line, '$.co')::DOUBLE AS co, json_extract(line, '$.humidity')::DOUBLE AS humidity,
  json_extract(line, '$.light')::INTEGER AS light, json_extract(line, '$.lpg')::DOUBLE AS lpg,
  json_extract(line, '$.motion')::INTEGER AS motion, json_extract(line, '$.smoke')::DOUBLE AS smoke,
  json_extract(line, '$.temp')::DOUBLE AS temp, json_extract(line, '$.features.values')::DOUBLE[] AS features,
  json_extract(line, '$.prediction')::INTEGER AS prediction"""

STORED_ROWS_SQL = f"WITH {_LINES}, stored AS (SELECT path, n, {_VALUES} FROM lines WHERE ok AND path IN (SELECT path FROM good))"

RESULTS_SCAN_SQL = f"""{STORED_ROWS_SQL}
SELECT tier, source, ts, device, co, humidity, light, lpg, motion, smoke, temp, features, prediction FROM stored
"""

RESULTS_SCAN_DROP_ROW_SQL = f"""WITH {_LINES}
SELECT {_VALUES} FROM lines WHERE ok
"""

RANGE_FILTER_SQL = f"""{STORED_ROWS_SQL}
SELECT prediction FROM stored
WHERE tier = 'model_1' AND coalesce(temp, 'inf'::DOUBLE) BETWEEN 19.8 AND 22.3
  AND coalesce(humidity, 'inf'::DOUBLE) BETWEEN 50.7 AND 76.2
"""

WEATHER_RECOMMENDATIONS_SQL = f"""{STORED_ROWS_SQL}
SELECT device, humidity, temp FROM stored
WHERE coalesce(temp, 'inf'::DOUBLE) BETWEEN 20 AND 25 AND coalesce(humidity, 'inf'::DOUBLE) <= 60
"""

RESULTS_BY_FILE_SQL = f"""{STORED_ROWS_SQL}
SELECT source, ts, device, co, humidity, lpg, smoke, temp, light, motion, prediction FROM stored
WHERE tier = 'model_3'
"""

CLUSTER_SIZES_BY_TIER_SQL = f"""{STORED_ROWS_SQL}
SELECT tier, prediction, count(*) AS rows, avg(temp) AS mean_temp, avg(humidity) AS mean_humidity
FROM stored GROUP BY tier, prediction
"""

DEVICE_CLUSTERS_SQL = f"""{STORED_ROWS_SQL}
SELECT tier, device, prediction, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY tier, device) AS share
FROM stored GROUP BY tier, device, prediction
"""

SILHOUETTE_SQL = f"""{STORED_ROWS_SQL}, pts AS (
  SELECT tier, prediction AS c, features AS x, row_number() OVER () AS id FROM stored
), pairs AS (
  SELECT a.id, a.tier, a.c AS own, b.c AS other,
         sum(list_sum(list_transform(list_zip(a.x, b.x), lambda p: (p[1] - p[2]) ^ 2))) AS dsum, count(*) AS n
  FROM pts a JOIN pts b ON a.tier = b.tier GROUP BY a.id, a.tier, a.c, b.c
), per_row AS (
  SELECT id, tier,
         max(CASE WHEN own = other THEN n END) AS n_own,
         max(CASE WHEN own = other THEN dsum END) AS a_sum,
         min(CASE WHEN own <> other THEN dsum / n END) AS b,
         count(*) AS k
  FROM pairs GROUP BY id, tier
), scored AS (
  SELECT tier, k, CASE WHEN n_own = 1 THEN 0.0
                       WHEN a_sum = 0 AND b = 0 THEN 0.0
                       ELSE (b - a_sum / (n_own - 1)) / greatest(a_sum / (n_own - 1), b) END AS s
  FROM per_row
)
SELECT tier, count(*) AS rows, CASE WHEN max(k) > 1 THEN avg(s) END AS silhouette FROM scored GROUP BY tier
"""

DISTANT_READINGS_SQL = f"""{STORED_ROWS_SQL}, latest AS (
  SELECT tier, centers FROM model_versions
  WHERE centers IS NOT NULL AND len(centers) > 0
  QUALIFY row_number() OVER (PARTITION BY tier ORDER BY version DESC) = 1
), far AS (
  SELECT s.tier, s.device, s.ts,
         sqrt(list_min(list_transform(l.centers, lambda c: list_sum(list_transform(list_zip(c, s.features),
                                                                                lambda p: (p[1] - p[2]) ^ 2))))) AS distance
  FROM stored s JOIN latest l USING (tier)
)
SELECT tier, place, device, ts, distance
FROM (SELECT *, rank() OVER (PARTITION BY tier ORDER BY distance DESC NULLS LAST) AS place FROM far)
WHERE place <= 100 AND distance IS NOT NULL
"""

PREDICTION_CONSISTENCY_SQL = f"""{STORED_ROWS_SQL}, latest AS (
  SELECT tier, version, centers FROM model_versions
  WHERE centers IS NOT NULL AND len(centers) > 0
  QUALIFY row_number() OVER (PARTITION BY tier ORDER BY version DESC) = 1
), scored AS (
  SELECT s.tier, l.version, s.prediction,
         list_transform(l.centers, lambda c: list_sum(list_transform(list_zip(c, s.features),
                                                                       lambda p: (p[1] - p[2]) ^ 2))) AS d
  FROM stored s JOIN latest l USING (tier)
)
SELECT tier, version AS model_version, count(*) AS rows,
       count(*) FILTER (WHERE prediction IS NULL OR prediction <> list_position(d, list_min(d)) - 1) AS mismatches
FROM scored GROUP BY tier, version
"""
