"""Batch files: one JSON array of raw readings per file.

A consumer writes each closed batch as ``batch_<n>_<YYYYMMDD>_<HHMMSS>.json``
holding one JSON array.  The functions here take a frame of files
(``path``, ``body`` and file metadata), parse each body once with Spark's
JSON reader and keep the parsed array on the file row, so per-file counts
need no shuffle and rows are exploded only for the files that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import array_elements, is_valid_json, reading_elements
from ..functions.text import all_finite, float32_from_text, is_blank
from ..schema import MEASUREMENTS, READING_KEYS
from .storage import file_system, plain_path, write_file

# Batch numbers that share a folder.
FILES_PER_FOLDER = 10_000

# The columns of Spark's binary-file source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def read_batch_folder(spark: SparkSession, folder: str, glob: str = "*.json", relative_to: str | None = None,
                      streaming: bool = False, files_per_trigger: int | None = 1) -> DataFrame:
    """Read a folder of batch files as ``path, modified_at, size_bytes, body``.

    Each file is one row; Spark's file source passes over files of zero bytes.  With ``streaming=True``
    the folder is a stream source taking ``files_per_trigger`` new files
    per micro-batch (all new files when None), oldest modification time
    first; the query's checkpoint
    records which files were taken.  ``path`` is made relative to
    ``relative_to`` when given.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True))
    if streaming:
        # A file counts however much older it is than the newest one seen.
        reader = reader.schema(BINARY_FILE).option("maxFileAge", "36500d")
        if files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return file_columns(reader.load(folder), relative_to)


def file_columns(df: DataFrame, relative_to: str | None = None) -> DataFrame:
    """``path, modified_at, size_bytes, body`` from a binary-file frame."""
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    if relative_to:
        prefix = plain_path(relative_to) + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return df.select(
        path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def with_readings(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``readings``: the parsed elements of each body (see ``reading_elements``)."""
    return files.withColumn("readings", reading_elements(F.col(body)))


def is_valid_element(e: Column) -> Column:
    """True for an object element whose five measurements are all finite."""
    return e["ok"] & all_finite([float32_from_text(e["reading"][c]) for c in MEASUREMENTS])


def with_valid_rows(files: DataFrame) -> DataFrame:
    """Add ``valid_rows``: the count of valid readings of each file (0 for broken bodies).

    Counted on the parsed array of the file row, so no rows are exploded
    and nothing is shuffled.
    """
    return files.withColumn(
        "valid_rows",
        F.coalesce(F.size(F.filter(F.col("readings"), is_valid_element)).cast("long"), F.lit(0).cast("long")),
    )


def explode_readings(files: DataFrame, keep: tuple[str, ...] = ("path",), objects_only: bool = True) -> DataFrame:
    """One row per array element that is a JSON object: ``keep``, ``element`` and the nine text keys."""
    exploded = files.select(*keep, F.posexplode(F.col("readings")).alias("element", "_e"))
    if objects_only:
        exploded = exploded.where(F.col("_e.ok"))
    return exploded.select(
        *keep, F.col("element").cast("int").alias("element"),
        *[F.col("_e.reading")[k].alias(k) for k in READING_KEYS],
    )


def quarantine_reason(body: Column) -> Column:
    """Why a batch body is not one JSON array of objects, or null when it is.

    ``empty`` for blank text, ``not_json`` for cut-off or invalid JSON,
    ``not_array`` for valid JSON that is not an array and ``bad_element``
    for an array with an element that is not an object.  ``[]`` is fine.
    """
    elements = array_elements(body)
    bad_element = F.exists(elements, lambda e: e.isNull() | ~e.rlike(r"^\s*\{"))
    return (
        F.when(is_blank(body), F.lit("empty"))
        .when(elements.isNotNull(), F.when(bad_element, F.lit("bad_element")))
        .when(~is_valid_json(body), F.lit("not_json"))
        .when(F.trim(body).startswith("["), F.lit("not_json"))
        .otherwise(F.lit("not_array"))
    )


def quarantine(files: DataFrame) -> DataFrame:
    """Broken or half-written batch files with the reason: ``path, size_bytes, reason``."""
    return (files.select("path", "size_bytes", quarantine_reason(F.col("body")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp's UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def batch_bodies(batched: DataFrame, order: tuple[str, ...], keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per batch: ``file`` (``batch_<n>_<YYYYMMDD>_<HHMMSS>.json``) and ``body``.

    ``batched`` holds the nine reading keys plus ``batch_id`` and
    ``closed_at`` (see ``assign_batches``); ``order`` gives the readings'
    order inside a batch.  A batch holds at most the batch row limit, so
    gathering one batch's readings into its body is bounded.  A column
    ``message`` with each reading's whole JSON object can take the place of the nine keys, and is written as it is.
    """
    obj = F.col("message") if "message" in batched.columns else F.to_json(
        F.struct(*[F.col(k) for k in READING_KEYS]), {"ignoreNullFields": "false"})
    name = F.concat(F.lit("batch_"), F.col("batch_id").cast("string"), F.lit("_"),
                    utc_text(F.col("closed_at"), "yyyyMMdd_HHmmss"), F.lit(".json"))
    grouped = batched.groupBy(*keys, "batch_id", "closed_at").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], obj.alias("_json")))).alias("_items"))
    body = F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["_json"]), ", "), F.lit("]"))
    out = grouped.select(*keys, "batch_id", name.alias("file"), body.alias("body"))
    if keys:
        # Batches are numbered per key: a folder per key keeps names apart.
        out = out.withColumn("key", F.substring(F.sha1(F.to_json(F.struct(*[F.col(k) for k in keys]))), 1, 16))
    return out


def write_batch_files(bodies: DataFrame, out: str) -> None:
    """Write each batch body as one file ``<out>/from_<n>/batch_<n>_<YYYYMMDD>_<HHMMSS>.json``.

    A folder covers ``FILES_PER_FOLDER`` batch numbers, so none grows without
    bound.  Per-key batches (see ``batch_bodies``) have a folder per key
    above it.  The task that holds a body writes its file, so names never
    pass through one place; writing the same batches again replaces them.
    The writing is spread over ``spark.sql.shuffle.partitions`` tasks; a
    fixed count keeps adaptive execution from merging all writers into one
    task when the bodies are small.  Files written together have no set
    order of modification times.
    """
    n = int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.floor((F.col("batch_id") - 1) / FILES_PER_FOLDER) * FILES_PER_FOLDER + 1
    name = F.concat_ws("/", *(["key"] if "key" in bodies.columns else []),
                       F.concat(F.lit("from_"), first.cast("string")), "file")

    def write(rows):
        store, root = file_system(out)
        for row in rows:
            write_file(store, f"{root}/{row['name']}", row["body"].encode("utf-8"))

    store, root = file_system(out)
    store.create_dir(root, recursive=True)
    bodies.select(name.alias("name"), "body").repartition(n, "name").foreachPartition(write)


def batch_number(path: Column | str) -> Column:
    """The batch number in a batch file's name."""
    return F.regexp_extract(path, r"batch_(\d+)_[^/]*$", 1).cast("long")


def read_written_batches(spark: SparkSession, out: str) -> DataFrame:
    """Batch files written by ``write_batch_files``: ``path`` (key folder, if any, and file name) and ``body``."""
    files = read_batch_folder(spark, out, relative_to=out)
    return files.select(F.regexp_replace("path", r"from_\d+/", "").alias("path"), "body")
