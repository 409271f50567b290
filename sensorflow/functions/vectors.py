"""Column expressions on feature vectors stored as ``array<double>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def features_array(cols: Sequence[str]) -> Column:
    """The measurements as one ``array<double>``, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def dense_values(vector: Column) -> Column:
    """The dense values of a vector stored as Spark ML writes it to JSON.

    Dense vectors keep ``values``; sparse ones are expanded to ``size``
    entries with zeros where no index is given.
    """
    sparse = F.transform(
        F.sequence(F.lit(0), vector["size"] - 1),
        lambda i: F.coalesce(
            F.when(F.array_position(vector["indices"], i) > 0,
                   F.element_at(vector["values"], F.array_position(vector["indices"], i).cast("int"))),
            F.lit(0.0),
        ),
    )
    return F.when(vector.isNull(), F.lit(None)).when(
        (vector["type"] == 0) & (vector["size"] > 0), sparse
    ).otherwise(vector["values"])


def item(features: Column, i: int) -> Column:
    """The i-th (0-based) value of a vector, null when the vector is shorter."""
    return F.try_element_at(features, F.lit(i + 1))


def squared_distance_to(features: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from each row's features to one fixed centre."""
    terms = [(item(features, i) - F.lit(float(v))) * (item(features, i) - F.lit(float(v)))
             for i, v in enumerate(center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_fixed_center(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest of a few fixed centres; ties go to the lower index.

    The centres are literals, so the distances unroll into plain arithmetic
    that whole-stage code generation compiles.
    """
    if not centers:
        return F.lit(None).cast("int")
    dists = [squared_distance_to(features, c) for c in centers]
    if len(dists) == 1:
        return F.when(dists[0].isNotNull(), F.lit(0))
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def nearest_center(features: Column, centers: Column) -> Column:
    """Index of the nearest centre in a per-row ``array<array<double>>``.

    Used when each row carries its own model's centres (for example after a
    join on tier).  Ties go to the lower index.
    """
    dists = F.transform(
        centers,
        lambda c: F.aggregate(
            F.zip_with(c, features, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        ),
    )
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two ``array<double>`` columns of equal length."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x))
