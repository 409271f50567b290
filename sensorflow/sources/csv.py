"""The CSV export of readings: a header line, then one reading per line.

Every column is read as text under a fixed schema; nothing is inferred, so
values such as "1e50", " 19.8 " or "True" reach the preparation step as
written.  Quoting follows RFC 4180 (a quote inside a value is doubled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import READING_KEYS

# The export's columns: the line number, then the nine reading keys as text.
EXPORT_SCHEMA = T.StructType([T.StructField("line_no", T.LongType(), True)] +
                             [T.StructField(k, T.StringType(), True) for k in READING_KEYS])


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA,
             multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header and a fixed schema.

    Spaces, case, quotes, commas and Unicode are kept as written; an empty
    field may read as null.  ``multi_line=True`` allows line breaks inside
    quoted values at the cost of reading each file in one task.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multi_line).option("mode", "PERMISSIVE").option("enforceSchema", True)
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write readings as CSV with a header, keeping spaces and quoting by RFC 4180."""
    (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).mode("overwrite").csv(path))
