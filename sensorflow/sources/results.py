"""Stored scored readings: JSON lines per tier, one folder per tier.

Two readers share one line parser.  ``parse_result_files`` works on a
frame of whole files (``path``, ``tier``, ``body``): each body is split and
parsed inside its own row, so judging a file by its worst line needs no
shuffle.  ``read_results`` reads a results folder line by line (splittable
files of any size) and drops bad files with an anti join on the short list
of bad file paths.

Damaged files are handled as ``on_corrupt``: ``drop_file`` (the query
service's rule: one blank or non-object line discards the whole file),
``drop_row`` (keep the good lines) or ``fail``.

Written results go to a folder of their own, ``versions/<id>/tier=<tier>``, and then become
the tier's current ones in one step: the small file ``tier=<tier>/_current`` names the version.  A
reader looks that up once, so it sees a tier's old rows or its new ones, never a mix.  A tier
without such a file has its lines in ``tier=<tier>`` itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.json import is_object_parse, parse_object
from ..functions.text import file_stem
from ..functions.vectors import dense_values
from ..schema import SCORED_LINE, TIERS
from .storage import file_system, write_file

CURRENT, VERSIONS = "_current", "versions"
ON_CORRUPT = ("drop_file", "drop_row", "fail")


def _check_mode(on_corrupt: str) -> None:
    if on_corrupt not in ON_CORRUPT:
        raise ValueError(f"on_corrupt must be one of {ON_CORRUPT}")


def body_lines(body: Column) -> Column:
    """Lines of a file body; the break that ends the last line adds no blank line."""
    trimmed = F.when(body.endswith("\n"), body.substr(F.lit(1), F.length(body) - 1)).otherwise(body)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n"))


def parse_line(text: Column) -> Column:
    """``struct<ok, line>`` for one line: whether it is a JSON object, and its values."""
    parsed = parse_object(text, SCORED_LINE)
    return F.struct(is_object_parse(parsed, text).alias("ok"), parsed.alias("line"))


def line_columns(line: Column) -> list[Column]:
    """The stored values of a parsed line, in scan order."""
    return [
        line["ts"].alias("ts"), line["device"].alias("device"), line["co"].alias("co"),
        line["humidity"].alias("humidity"), line["light"].alias("light"), line["lpg"].alias("lpg"),
        line["motion"].alias("motion"), line["smoke"].alias("smoke"), line["temp"].alias("temp"),
        dense_values(line["features"]).alias("features"), line["prediction"].alias("prediction"),
    ]


def parse_result_files(files: DataFrame, on_corrupt: str = "drop_file", tiers=TIERS) -> DataFrame:
    """File-level rows of result files: ``path, tier, source, lines``.

    ``lines`` is ``array<struct<ok, line>>`` in line order.  Only ``.json``
    files of the given tiers are kept (the tier filter reaches the scan).
    With ``drop_file`` a file with any bad line keeps an empty array.
    """
    _check_mode(on_corrupt)
    df = files.where(F.col("path").endswith(".json"))
    if tiers is not None:
        df = df.where(F.col("tier").isin(list(tiers)))
    lines = F.transform(body_lines(F.col("body")), parse_line)
    df = df.select("path", "tier", file_stem("path").alias("source"), lines.alias("lines"))
    if on_corrupt == "drop_file":
        df = df.withColumn("lines", F.when(F.forall("lines", lambda x: x["ok"]), F.col("lines"))
                           .otherwise(F.array().cast(df.schema["lines"].dataType)))
    elif on_corrupt == "fail":
        df = df.withColumn("lines", F.when(F.forall("lines", lambda x: x["ok"]), F.col("lines"))
                           .otherwise(F.raise_error(F.concat(F.lit("bad line in "), F.col("path")))))
    return df


def explode_results(parsed_files: DataFrame) -> DataFrame:
    """One row per good line: ``tier, source, path, line`` (0-based) and the stored values."""
    return (parsed_files.select("tier", "source", "path", F.posexplode("lines").alias("line", "_l"))
            .where(F.col("_l.ok"))
            .select("tier", "source", "path", "line", *line_columns(F.col("_l.line"))))


def scan_result_files(files: DataFrame, on_corrupt: str = "drop_file", tiers=TIERS) -> DataFrame:
    """Stored rows from a frame of result files, with ``tier`` and ``source``."""
    return explode_results(parse_result_files(files, on_corrupt, tiers))


def current_folders(root: str, tiers: Sequence[str] | None = None) -> list[str]:
    """The folders that hold the current rows of each tier, or of ``tiers`` alone."""
    store, base = file_system(root)
    found = []
    for entry in store.get_file_info(fs.FileSelector(base)):
        tier = entry.base_name.removeprefix("tier=")
        if tier == entry.base_name or (tiers is not None and tier not in tiers):
            continue
        pointer = f"{entry.path}/{CURRENT}"
        if store.get_file_info(pointer).type == fs.FileType.NotFound:
            found.append(f"{root.rstrip('/')}/tier={tier}")
            continue
        with store.open_input_stream(pointer) as named:
            version = named.read().decode()
        if version:
            found.append(f"{root.rstrip('/')}/{VERSIONS}/{version}/tier={tier}")
    return found


def read_results(spark: SparkSession, root: str, on_corrupt: str = "drop_file", tiers=TIERS) -> DataFrame:
    """The current stored rows of a results folder, ``*.json`` files per tier.

    Lines are read with Spark's splittable text source; the bad lines'
    file paths are gathered and removed with an anti join (Spark
    broadcasts the list when it is small).
    """
    _check_mode(on_corrupt)
    folders = current_folders(root, tiers)
    if folders:
        lines = (spark.read.format("text").option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
                 .load(folders))
        raw = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
    else:
        raw = spark.createDataFrame([], "path string, text string")
    parsed = raw.select(F.regexp_extract("path", "/tier=([^/]+)/[^/]*$", 1).alias("tier"), "path",
                        file_stem("path").alias("source"), parse_line(F.col("text")).alias("_l"))
    if on_corrupt != "drop_row":
        bad = parsed.where(~F.col("_l.ok")).select("path").distinct()
        if on_corrupt == "fail":
            bad_paths = bad.limit(1).collect()
            if bad_paths:
                raise ValueError(f"bad line in {bad_paths[0]['path']}")
        else:
            parsed = parsed.join(bad, "path", "left_anti")
    return (parsed.where(F.col("_l.ok"))
            .select("tier", "source", "path", *line_columns(F.col("_l.line"))))


def _replace_tiers(df: DataFrame, root: str, kind: str, tiers: Sequence[str], **options) -> None:
    """Replace the folders of the tiers present in ``df`` and of those named in ``tiers``; other tiers stay.

    Dynamic partition overwrite leaves a tier without rows as it was, so a
    named tier that turns out to have none is replaced by an empty table.
    Rows are counted while they are written.
    """
    seen = Observation()
    counted = df.observe(seen, *[F.count(F.when(F.col("tier") == t, 1)).alias(t) for t in tiers]) if tiers else df
    (counted.write.mode("overwrite").format(kind).option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy("tier").save(root))
    rows = seen.get if tiers else {}
    nothing = df.sparkSession.createDataFrame([], df.drop("tier").schema)
    for tier in tiers:
        if not rows.get(tier):
            nothing.write.mode("overwrite").format(kind).save(f"{root.rstrip('/')}/tier={tier}")


def write_results(df: DataFrame, root: str, max_records_per_file: int = 1_000_000,
                  tiers: Sequence[str] = ()) -> str:
    """Replace the results of the tiers present in ``df`` or named in ``tiers``; other tiers stay.

    Writes JSON lines per tier; ``features`` is written as a dense vector
    object ``{"type":1,"values":[...]}``.  Returns the new version's folder.  Earlier versions stay
    for those who still read them.
    """
    cols = [c for c in ("ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp") if c in df.columns]
    out = df.select(
        *cols,
        F.struct(F.lit(1).alias("type"), F.col("features").alias("values")).alias("features"),
        "prediction", "tier",
    )
    version = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/{VERSIONS}/{version}"
    out.write.format("json").option("maxRecordsPerFile", max_records_per_file).partitionBy("tier").save(folder)
    store, base = file_system(root)
    written = {f.base_name for f in store.get_file_info(fs.FileSelector(f"{base}/{VERSIONS}/{version}"))
               if f.type == fs.FileType.Directory}
    for tier in written | {f"tier={t}" for t in tiers}:
        write_file(store, f"{base}/{tier}/{CURRENT}", (version if tier in written else "").encode())
    return folder


def to_parquet(df: DataFrame, root: str, tiers: Sequence[str] = ()) -> None:
    """Store scanned results as a typed Parquet table partitioned by tier.

    Only the tiers present in ``df`` or named in ``tiers`` are replaced, so
    a tier whose files changed can be rewritten alone.  Name it, so that it
    is emptied if none of its files can be read any more.
    """
    _replace_tiers(df, root, "parquet", tiers)
