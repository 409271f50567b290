"""Routing whole batch files to tiers by the running count of valid readings.

Files are taken in order of ``modified_at`` then ``path``.  A file's
``running_total`` is the number of valid readings up to and including it;
tier i takes the files whose running total is within its limit.  Files are
never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import TIER_LIMITS, TIERS
from .ordering import running_total

ORDER = ("modified_at", "path")


def tier_of(total: Column, valid_rows: Column, limits: Sequence[int] = TIER_LIMITS,
            tiers: Sequence[str] = TIERS, overflow: str = "drop") -> Column:
    """The tier for a running total: the first whose limit covers it.

    ``overflow="drop"`` gives null past the last limit; ``"last"`` sends
    such files to the last tier.  Files without valid readings get null.
    """
    if overflow not in ("drop", "last"):
        raise ValueError("overflow must be 'drop' or 'last'")
    expr = None
    for lim, t in zip(limits, tiers):
        expr = F.when(total <= lim, F.lit(t)) if expr is None else expr.when(total <= lim, F.lit(t))
    if overflow == "last":
        expr = expr.otherwise(F.lit(tiers[-1]))
    return F.when(valid_rows > 0, expr)


def route_files(files: DataFrame, limits: Sequence[int] = TIER_LIMITS, tiers: Sequence[str] = TIERS,
                overflow: str = "drop", order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``running_total`` and ``tier`` to a frame of files with ``valid_rows``.

    Input columns: those of ``order``, ``valid_rows`` (and any other).
    The running total is a distributed prefix sum, not a single-task window.
    """
    with_total = running_total(files, order, "valid_rows")
    return with_total.withColumn(
        "tier", tier_of(F.col("running_total"), F.col("valid_rows"), limits, tiers, overflow))


def cumulative_membership(routed: DataFrame, limits: Sequence[int] = TIER_LIMITS,
                          tiers: Sequence[str] = TIERS) -> DataFrame:
    """One row per file and every tier it belongs to when tiers nest.

    Tier i holds every file with readings whose running total is within
    limit i, so each tier contains all files of the tiers before it.
    """
    member = F.filter(
        F.array(*[F.struct(F.lit(t).alias("t"), F.lit(lim).alias("lim")) for t, lim in zip(tiers, limits)]),
        lambda x: (F.col("running_total") <= x["lim"]) & (F.col("valid_rows") > 0),
    )
    return routed.withColumn("_m", F.explode(member)).withColumn("tier", F.col("_m.t")).drop("_m")