"""Jobs that answer the logged query requests (``api_requests``) in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.requests import answer_all_results, answer_filters, answer_weather, classify
from ..session import read_table
from .results import stored_rows


def requests_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def request_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request with its kind, tier and the service's answer status."""
    return classify(requests_log(spark, folder))


def filter_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matching stored rows per answerable filter request and cluster."""
    return answer_filters(requests_log(spark, folder), stored_rows(spark, folder)).select(
        "request_id", "prediction", "matches")


def weather_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows within bounds per answerable weather request and device."""
    return answer_weather(requests_log(spark, folder), stored_rows(spark, folder)).select(
        "request_id", "device", "matches")


def all_results_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files and their row counts per answerable all-results request."""
    return answer_all_results(requests_log(spark, folder), stored_rows(spark, folder))


# Reference SQL (DuckDB, tables registered as views by name).
_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"

_CLASSIFIED = rf"""
routed AS (
  SELECT request_id, body,
    CASE WHEN method = 'POST' AND regexp_full_match(route, '/results/[^/]+/filter') THEN 'filter'
         WHEN method = 'GET' AND regexp_full_match(route, '/results/[^/]+') THEN 'all'
         WHEN method = 'POST' AND route = '/recommendations/weather' THEN 'weather'
         ELSE 'unknown' END AS kind,
    CASE WHEN method = 'POST' AND regexp_full_match(route, '/results/[^/]+/filter')
           THEN regexp_extract(route, '^/results/([^/]+)/filter$', 1)
         WHEN method = 'GET' AND regexp_full_match(route, '/results/[^/]+')
           THEN regexp_extract(route, '^/results/([^/]+)$', 1) END AS tier
  FROM api_requests
), checked AS (
  SELECT *, coalesce(json_valid(body), false) AS valid_json,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT'
                   AND len(json_keys(body)) > 0 ELSE false END AS is_object
  FROM routed
), bad AS (
  SELECT request_id FROM checked, json_each(body) AS e
  WHERE is_object AND (
    (kind = 'filter' AND (json_type(e.value) <> 'OBJECT'
       OR (json_exists(e.value, '$.min') AND json_type(e.value, '$.min') NOT IN {_NUMBER})
       OR (json_exists(e.value, '$.max') AND json_type(e.value, '$.max') NOT IN {_NUMBER})))
    OR (kind = 'weather' AND e.key IN ('temperature_min', 'temperature_max', 'humidity_min', 'humidity_max')
        AND json_type(e.value) NOT IN {_NUMBER}))
), classified AS (
  SELECT request_id, kind, tier, body,
    CASE WHEN kind = 'unknown' THEN 'unknown_route'
         WHEN tier IS NOT NULL AND tier NOT IN ('model_1', 'model_2', 'model_3') THEN 'unknown_tier'
         WHEN kind IN ('filter', 'weather') AND (body IS NULL OR trim(body) = '') THEN 'no_criteria'
         WHEN kind IN ('filter', 'weather') AND NOT valid_json THEN 'bad_json'
         WHEN kind IN ('filter', 'weather') AND NOT is_object THEN 'no_criteria'
         WHEN request_id IN (SELECT request_id FROM bad) THEN 'bad_bound'
         ELSE 'ok' END AS status
  FROM checked
)"""

REQUEST_VALIDATION_SQL = f"""WITH {_CLASSIFIED}
SELECT request_id, kind, tier, status FROM classified
"""


def _with_stored() -> str:
    from .results import _LINES, _VALUES

    return (f"WITH {_LINES}, stored AS (SELECT row_number() OVER () AS row_id, path, n, {_VALUES} "
            f"FROM lines WHERE ok AND path IN (SELECT path FROM good)), {_CLASSIFIED}")


FILTER_REQUESTS_SQL = f"""{_with_stored()}, criteria AS (
  SELECT c.request_id, c.tier, e.key AS name,
         CASE WHEN json_exists(e.value, '$.min') THEN json_extract(e.value, '$.min')::DOUBLE END AS lo,
         CASE WHEN json_exists(e.value, '$.max') THEN json_extract(e.value, '$.max')::DOUBLE END AS hi
  FROM classified c, json_each(c.body) AS e WHERE c.kind = 'filter' AND c.status = 'ok'
), tested AS (
  SELECT k.request_id, s.row_id, s.prediction,
         bool_and((k.lo IS NULL OR v >= k.lo) AND (k.hi IS NULL OR v <= k.hi)) AS hit
  FROM criteria k JOIN stored s ON s.tier = k.tier,
  LATERAL (SELECT coalesce(CASE k.name WHEN 'co' THEN s.co WHEN 'humidity' THEN s.humidity
                  WHEN 'light' THEN s.light WHEN 'lpg' THEN s.lpg WHEN 'motion' THEN s.motion
                  WHEN 'smoke' THEN s.smoke WHEN 'temp' THEN s.temp WHEN 'prediction' THEN s.prediction
                  END, 'inf'::DOUBLE) AS v)
  GROUP BY k.request_id, s.row_id, s.prediction
)
SELECT request_id, prediction, count(*) AS matches FROM tested WHERE hit GROUP BY request_id, prediction
"""

WEATHER_REQUESTS_SQL = f"""{_with_stored()}, bounds AS (
  SELECT request_id,
    CASE WHEN json_exists(body, '$.temperature_min') THEN json_extract(body, '$.temperature_min')::DOUBLE END AS tmin,
    CASE WHEN json_exists(body, '$.temperature_max') THEN json_extract(body, '$.temperature_max')::DOUBLE END AS tmax,
    CASE WHEN json_exists(body, '$.humidity_min') THEN json_extract(body, '$.humidity_min')::DOUBLE END AS hmin,
    CASE WHEN json_exists(body, '$.humidity_max') THEN json_extract(body, '$.humidity_max')::DOUBLE END AS hmax
  FROM classified WHERE kind = 'weather' AND status = 'ok'
)
SELECT b.request_id, s.device, count(*) AS matches
FROM bounds b, stored s
WHERE (b.tmin IS NULL OR coalesce(s.temp, 'inf'::DOUBLE) >= b.tmin)
  AND (b.tmax IS NULL OR coalesce(s.temp, 'inf'::DOUBLE) <= b.tmax)
  AND (b.hmin IS NULL OR coalesce(s.humidity, 'inf'::DOUBLE) >= b.hmin)
  AND (b.hmax IS NULL OR coalesce(s.humidity, 'inf'::DOUBLE) <= b.hmax)
GROUP BY b.request_id, s.device
"""

ALL_RESULTS_REQUESTS_SQL = f"""{_with_stored()}
SELECT c.request_id, s.source, count(*) AS rows
FROM classified c JOIN stored s ON s.tier = c.tier
WHERE c.kind = 'all' AND c.status = 'ok'
GROUP BY c.request_id, s.source
"""
