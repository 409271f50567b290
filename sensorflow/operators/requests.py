"""The log of query requests: routing, validation and batch answering.

A request is ``method``, ``route`` and a JSON ``body``.  Routes are
``POST /results/<tier>/filter`` (range filter), ``GET /results/<tier>``
(all results) and ``POST /recommendations/weather``.  Bodies are checked
with Spark's variant type (``try_parse_json``), so malformed text never
fails a job.

Answering many logged requests at once: each answerable request becomes one
row of bounds, and these rows go to every task.  Stored rows are parsed once
and counted by the values that any request asks for, so work grows with the
distinct values, not with the rows, times the requests.  The plan is the same for any number of requests up to
``REQUESTS_PER_PASS``; more are answered in blocks of that size, so what is
broadcast has a fixed bound.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import is_valid_json
from ..functions.text import is_blank
from ..operators.query import POS_INF, RANGE_COLUMNS
from ..schema import TIERS

FILTER_ROUTE = r"^/results/([^/]+)/filter$"
ALL_ROUTE = r"^/results/([^/]+)$"
WEATHER_ROUTE = "/recommendations/weather"
WEATHER_KEYS = ("temperature_min", "temperature_max", "humidity_min", "humidity_max")
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Requests answered per pass over the stored rows: at 16 bounds each, about 20 MB in every executor.
REQUESTS_PER_PASS = 100_000


def request_kind(method: Column, route: Column) -> Column:
    """``filter``, ``all``, ``weather`` or ``unknown`` (route text is exact)."""
    return (F.when((method == "POST") & route.rlike(FILTER_ROUTE), F.lit("filter"))
            .when((method == "GET") & route.rlike(ALL_ROUTE), F.lit("all"))
            .when((method == "POST") & (route == WEATHER_ROUTE), F.lit("weather"))
            .otherwise(F.lit("unknown")))


def request_tier(kind: Column, route: Column) -> Column:
    """The tier named in the route, as written; null for other routes."""
    return (F.when(kind == "filter", F.regexp_extract(route, FILTER_ROUTE, 1))
            .when(kind == "all", F.regexp_extract(route, ALL_ROUTE, 1)))


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def request_status(kind: Column, tier: Column, body: Column, tiers: Sequence[str] = TIERS) -> Column:
    """Whether a request is answerable, or the error the service gives it.

    ``unknown_route``, ``unknown_tier``, then for filter and weather
    requests ``no_criteria`` (null, blank or not a non-empty JSON object),
    ``bad_json`` and ``bad_bound`` (a criterion that is not an object or a
    bound that is not a JSON number); else ``ok``.
    """
    v = F.try_parse_json(body)
    obj = _as_object(v)
    has_body = kind.isin("filter", "weather")
    bad_filter = F.exists(
        F.map_values(obj),
        lambda c: _as_object(c).isNull()
        | (F.try_element_at(_as_object(c), F.lit("min")).isNotNull()
           & ~_is_number(F.try_element_at(_as_object(c), F.lit("min"))))
        | (F.try_element_at(_as_object(c), F.lit("max")).isNotNull()
           & ~_is_number(F.try_element_at(_as_object(c), F.lit("max")))),
    )
    bad_weather = F.exists(
        F.array(*[F.lit(k) for k in WEATHER_KEYS]),
        lambda k: F.try_element_at(obj, k).isNotNull() & ~_is_number(F.try_element_at(obj, k)),
    )
    return (F.when(kind == "unknown", F.lit("unknown_route"))
            .when(tier.isNotNull() & ~tier.isin(list(tiers)), F.lit("unknown_tier"))
            .when(has_body & is_blank(body), F.lit("no_criteria"))
            .when(has_body & (v.isNull() | ~is_valid_json(body)), F.lit("bad_json"))
            .when(has_body & (obj.isNull() | (F.size(obj) == 0)), F.lit("no_criteria"))
            .when((kind == "filter") & bad_filter, F.lit("bad_bound"))
            .when((kind == "weather") & bad_weather, F.lit("bad_bound"))
            .otherwise(F.lit("ok")))


def _last_values(body: str | None) -> str | None:
    """JSON text in which a repeated key is left with its last value; any other text as it is."""
    repeated = []

    def pairs(members: list[tuple]) -> dict:
        found = dict(members)
        repeated.append(len(found) < len(members))
        return found

    try:
        value = json.loads(body or "", object_pairs_hook=pairs)
    except (ValueError, RecursionError):
        return body
    return json.dumps(value) if any(repeated) else body


@F.pandas_udf(T.StringType())
def with_last_values(bodies: pd.Series) -> pd.Series:
    """``_last_values`` of request bodies; Spark's own parser rejects objects that repeat a key."""
    return bodies.map(_last_values)


def _classified(requests: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Every logged request with ``kind``, ``tier``, ``status`` and its body."""
    kind = request_kind(F.col("method"), F.col("route"))
    staged = requests.select("request_id", with_last_values("body").alias("body"), kind.alias("kind"), "route")
    staged = staged.withColumn("tier", request_tier(F.col("kind"), F.col("route")))
    return staged.select("request_id", "kind", "tier", "body",
                         request_status(F.col("kind"), F.col("tier"), F.col("body"), tiers).alias("status"))


def classify(requests: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """``request_id, kind, tier, status`` for every logged request."""
    return _classified(requests, tiers).select("request_id", "kind", "tier", "status")


def _answerable(requests: DataFrame, kind: str) -> DataFrame:
    """The requests of one kind that get an answer, with their body as a map ``asked``."""
    ok = _classified(requests).where((F.col("kind") == kind) & (F.col("status") == "ok"))
    return ok.select("request_id", "tier", _as_object(F.try_parse_json(F.col("body"))).alias("asked"))


def filter_bounds(requests: DataFrame) -> DataFrame:
    """Answerable filter requests: ``request_id``, ``asked_tier`` and ``bounds`` per stored column.

    An unknown name counts as a missing value, which fails any maximum, so
    requests that bound one from above match nothing and are left out.
    """
    def bound(value: Column, end: str) -> Column:
        return F.try_variant_get(value, f"$.{end}", "double")

    known = F.struct(*[
        F.struct(*[bound(F.try_element_at("asked", F.lit(c)), end).alias(end) for end in ("min", "max")]).alias(c)
        for c in RANGE_COLUMNS])
    hopeless = F.exists(F.map_entries("asked"),
                        lambda e: ~e["key"].isin(list(RANGE_COLUMNS)) & bound(e["value"], "max").isNotNull())
    return _answerable(requests, "filter").where(~hopeless).select(
        "request_id", F.col("tier").alias("asked_tier"), known.alias("bounds"))


def weather_bounds(requests: DataFrame) -> DataFrame:
    """Answerable weather requests: ``request_id`` and ``bounds`` of temperature and humidity."""
    return _answerable(requests, "weather").select("request_id", F.struct(*[
        F.struct(*[F.try_variant_get(F.try_element_at("asked", F.lit(f"{name}_{end}")), "$", "double").alias(end)
                   for end in ("min", "max")]).alias(c)
        for c, name in (("temp", "temperature"), ("humidity", "humidity"))]).alias("bounds"))


def _within(columns: Sequence[str]) -> Column:
    """Whether a stored row lies in a request's bounds; a missing value counts as +infinity."""
    test = F.lit(True)
    for c in columns:
        value, bound = F.coalesce(F.col(c).cast("double"), F.lit(POS_INF)), F.col("bounds")[c]
        test = (test & (bound["min"].isNull() | ((value >= bound["min"]) & ~F.isnan(value)))
                & (bound["max"].isNull() | (value <= bound["max"])))
    return test


def _matches(rows: DataFrame, asked: DataFrame, test: Column, columns: Sequence[str], keys: Sequence[str],
             per_pass: int) -> DataFrame:
    """Count, per request and ``keys``, the rows that pass ``test`` with the request's bounds on ``columns``."""
    counted = rows.groupBy(*dict.fromkeys([*columns, *keys])).agg(F.count(F.lit(1)).alias("alike"))
    blocks = max(1, -(-asked.count() // per_pass))
    parts = []
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == i) if blocks > 1 else asked
        parts.append(counted.join(F.broadcast(block), test).groupBy("request_id", *keys)
                     .agg(F.sum("alike").alias("matches")))
    return reduce(DataFrame.unionByName, parts)


def _asked_columns(bounds: DataFrame) -> list[str]:
    """The stored columns that at least one request bounds."""
    asked = bounds.agg(*[F.count(F.coalesce(F.col("bounds")[c]["min"], F.col("bounds")[c]["max"])).alias(c)
                         for c in RANGE_COLUMNS]).first()
    return [c for c in RANGE_COLUMNS if asked[c]]


def answer_filters(requests: DataFrame, rows: DataFrame, per_pass: int = REQUESTS_PER_PASS) -> DataFrame:
    """Per answerable filter request and stored cluster: the count of matching rows."""
    bounds = filter_bounds(requests)
    columns = _asked_columns(bounds)
    test = (F.col("tier") == F.col("asked_tier")) & _within(columns)
    return _matches(rows, bounds, test, ["tier", *columns], ["prediction"], per_pass)


def answer_weather(requests: DataFrame, rows: DataFrame, per_pass: int = REQUESTS_PER_PASS) -> DataFrame:
    """Per answerable weather request and device: the count of stored rows in bounds."""
    columns = ("temp", "humidity")
    return _matches(rows, weather_bounds(requests), _within(columns), columns, ["device"], per_pass)


def answer_all_results(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per answerable all-results request: each source stored in its tier and its row count."""
    asked = classify(requests).where((F.col("kind") == "all") & (F.col("status") == "ok")).select("request_id", "tier")
    per_file = rows.groupBy("tier", "source").agg(F.count(F.lit(1)).alias("rows"))
    return asked.join(per_file, "tier").select("request_id", "source", "rows")
