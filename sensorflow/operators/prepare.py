"""Preparation of raw readings: casts, flags, feature vectors, gap filling.

Each step is one projection over the input, so Catalyst collapses the whole
chain into a single code-generated stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import all_finite, flag_as_int, float32_from_text
from ..functions.vectors import features_array
from ..schema import FLAGS, MEASUREMENTS


def cast_measurements(df: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Cast text measurements to 32-bit floats; bad text becomes null, never an error."""
    return df.withColumns({c: float32_from_text(c) for c in cols})


def encode_flags(df: DataFrame, cols: Sequence[str] = FLAGS) -> DataFrame:
    """Encode text flags as 1 for exactly "true" and 0 for anything else."""
    return df.withColumns({c: flag_as_int(c) for c in cols})


def fill_missing(df: DataFrame, cols: Sequence[str] = MEASUREMENTS, value: float = 0.0) -> DataFrame:
    """Replace null and NaN measurements by ``value``; infinities stay."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | F.isnan(c), F.lit(value).cast(df.schema[c].dataType)).otherwise(F.col(c))
         for c in cols}
    )


def assemble_features(df: DataFrame, cols: Sequence[str] = MEASUREMENTS, out: str = "features") -> DataFrame:
    """Keep rows whose measurements are all finite and add them as one vector.

    The vector is ``array<double>`` in the order of ``cols``, unscaled.
    Rows with a null, NaN or infinite measurement are dropped.
    """
    return df.where(all_finite(cols)).withColumn(out, features_array(cols))


def prepare_readings(df: DataFrame, missing: str = "drop", cols: Sequence[str] = MEASUREMENTS,
                     flags: Sequence[str] = FLAGS) -> DataFrame:
    """Cast, encode flags and build features in one pass.

    ``missing="drop"`` drops readings with a gap; ``missing="zero"`` fills
    null and NaN measurements with 0.0 first, so such readings are kept.
    """
    out = encode_flags(cast_measurements(df, cols), flags)
    if missing == "zero":
        out = fill_missing(out, cols)
    elif missing != "drop":
        raise ValueError(f"missing must be 'drop' or 'zero', not {missing!r}")
    return assemble_features(out, cols)