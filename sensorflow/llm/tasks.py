"""Shared pieces of the text jobs: per-row work in Arrow batches, and tables that cut lineage."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorflow.session import new_work_dir

#: Rows, and characters of text, in one batch that a task hands back to Spark.
ROWS_OUT, CHARS_OUT = 2000, 8_000_000


def map_rows(frame: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Run a Python function over every row, in Arrow batches.

    ``start()`` runs once in each task and returns the function.  That takes
    a row's values in column order and returns any number of output rows.
    Only one row at a time is turned into Python objects.  If the function
    has a method ``end``, that gives the rows to add after a task's last one.
    """
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            rows, chars = [], 0
            for values in zip(*((v.as_py() for v in column) for column in batch.columns)):
                for row in each(*values):
                    rows.append(row)
                    chars += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
                if len(rows) >= ROWS_OUT or chars >= CHARS_OUT:
                    yield as_batch(rows, arrow)
                    rows, chars = [], 0
            if rows:
                yield as_batch(rows, arrow)
        if hasattr(each, "end") and (rows := list(each.end())):
            yield as_batch(rows, arrow)
        del each
        give_back_memory()

    return frame.mapInArrow(run, fields)


def where_text(frame: DataFrame, start: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows whose ``text`` passes a Python test, with all their columns; ``start()`` runs once in each task and returns the test.

    Rows stay in their Arrow batches, and only one text at a time is turned into a Python object.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for batch in batches:
            for start_row in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start_row, ROWS_OUT)
                texts = part.column(part.schema.get_field_index("text"))
                yield part.filter(pa.array([test(text.as_py()) for text in texts], pa.bool_()))
        give_back_memory()

    return frame.mapInArrow(run, frame.schema)


def give_back_memory() -> None:
    """Return freed memory to the system: Spark's Python workers live on after a task, next to those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def hashed_sample(frame: DataFrame, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows, the same ones each time, by a hash of key columns that tell rows apart; all rows if there are fewer."""
    share = size / max(frame.count(), 1)
    return frame if share >= 1 else frame.where(F.xxhash64(*keys) < int(share * (1 << 64)) - (1 << 63))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that lost executors cost no recomputation."""
    spark = frame.sparkSession
    ensure_shared_folder(spark)
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ensure_shared_folder(spark: SparkSession) -> None:
    """Give a local session a checkpoint folder if it has none; on a cluster the session must name one."""
    context = spark.sparkContext
    if context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
