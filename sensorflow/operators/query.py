"""The query service's operators over stored scored readings.

A request becomes one ``Column`` predicate, so Catalyst can push it to the
scan; absent bounds add no term.  A missing value counts as +infinity: it
passes any lower bound and fails any finite upper bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import TIERS

POS_INF = float("inf")

# Stored columns a range request may name (numbers in the stored lines).
RANGE_COLUMNS = ("co", "humidity", "light", "lpg", "motion", "smoke", "temp", "prediction")


def select_tier(df: DataFrame, tier: str, tiers: Sequence[str] = TIERS) -> DataFrame:
    """The rows of one tier; an unknown tier name is an error."""
    if tier not in tiers:
        raise ValueError(f"unknown tier {tier!r}; expected one of {', '.join(tiers)}")
    return df.where(F.col("tier") == F.lit(tier))


def _bounds(spec) -> tuple:
    if isinstance(spec, Mapping):
        return spec.get("min"), spec.get("max")
    lo, hi = spec
    return lo, hi


def range_term(value: Column, lo, hi) -> Column:
    """Inclusive bounds on one value, missing value = +infinity."""
    term = F.lit(True)
    if lo is not None:
        term = term & (value.isNull() | (value >= F.lit(float(lo))))
    if hi is not None:
        term = term & value.isNotNull() & (value <= F.lit(float(hi)))
    return term


def range_predicate(ranges: Mapping, columns: Sequence[str] | None = None, unknown: str = "error") -> Column:
    """AND of the inclusive range terms of a request.

    ``ranges`` maps a column to ``{"min": x, "max": y}`` (either optional)
    or a ``(min, max)`` pair.  An empty request is an error.  A name that
    is not a column is an error (``unknown="error"``) or a missing value
    (``unknown="infinite"``: passes a min, fails a max).  Bounds must be
    numbers, and NaN never passes.
    """
    if not ranges:
        raise ValueError("no filter criteria given")
    pred = F.lit(True)
    for name, spec in ranges.items():
        lo, hi = _bounds(spec)
        for b in (lo, hi):
            if b is not None and (isinstance(b, bool) or not isinstance(b, (int, float))):
                raise ValueError(f"bound {b!r} for {name!r} is not a number")
        if columns is not None and name not in columns:
            if unknown == "error":
                raise ValueError(f"unknown column {name!r}")
            value = F.lit(None).cast("double")
        else:
            value = F.col(name)
        pred = pred & range_term(value, lo, hi) & (value.isNull() | ~F.isnan(value))
    return pred


def between_ranges(ranges: Mapping) -> Column:
    """Inclusive ranges on present values (rows with a gap fail)."""
    pred = F.lit(True)
    for name, spec in ranges.items():
        lo, hi = _bounds(spec)
        if lo is not None:
            pred = pred & (F.col(name) >= F.lit(float(lo)))
        if hi is not None:
            pred = pred & (F.col(name) <= F.lit(float(hi)))
    return pred


def filter_ranges(df: DataFrame, ranges: Mapping, select: Sequence[str] = ("prediction",),
                  unknown: str = "error") -> DataFrame:
    """Rows inside every given range, projected to ``select``; duplicates stay."""
    pred = range_predicate(ranges, [c for c in df.columns if c in RANGE_COLUMNS], unknown)
    return df.where(pred).select(*select)


def weather_predicate(temperature_min=None, temperature_max=None, humidity_min=None,
                      humidity_max=None) -> Column:
    """Temperature and humidity bounds of a weather request as one predicate."""
    return range_term(F.col("temp"), temperature_min, temperature_max) & range_term(
        F.col("humidity"), humidity_min, humidity_max)


def recommend(df: DataFrame, temperature_min=None, temperature_max=None, humidity_min=None,
              humidity_max=None) -> DataFrame:
    """``device, humidity, temp`` of every stored reading within the bounds.

    No ranking and no de-duplication: a reading stored in several tiers
    appears once per tier.
    """
    pred = weather_predicate(temperature_min, temperature_max, humidity_min, humidity_max)
    return df.where(pred).select("device", "humidity", "temp")


def results_by_file(df: DataFrame, nested: bool = False) -> DataFrame:
    """A tier's rows labelled by the stem of their file.

    ``nested=True`` gives one row per file holding its rows in line order;
    it needs the ``line`` numbers that the whole-file scan
    (``scan_result_files``) provides.  The list of a file is bounded by the
    file's lines, which the writer caps; such files are read whole anyway.
    """
    cols = ["ts", "device", "co", "humidity", "lpg", "smoke", "temp", "light", "motion", "prediction"]
    if not nested:
        return df.select("source", *cols)
    return (df.groupBy("path", "source")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("line").alias("_line"), *cols))).alias("_rows"))
            .select("source", F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in cols])).alias("rows")))
