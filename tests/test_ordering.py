"""Edge cases of the distributed running total."""

from __future__ import annotations

import datetime as dt

from sensorflow.operators.ordering import running_total

T0 = dt.datetime(2025, 3, 3)
SCHEMA = "path string, modified_at timestamp, valid_rows long"


def test_empty_input_gives_no_rows(spark):
    assert running_total(spark.createDataFrame([], SCHEMA), ("modified_at", "path"), "valid_rows").count() == 0


def test_null_values_count_as_zero_and_more_partitions_than_rows(spark):
    rows = [("b", T0, None), ("a", T0, 5), ("c", T0 + dt.timedelta(seconds=1), 2)]
    got = {r["path"]: r["running_total"] for r in
           running_total(spark.createDataFrame(rows, SCHEMA), ("modified_at", "path"), "valid_rows",
                         partitions=16).collect()}
    assert got == {"a": 5, "b": 5, "c": 7}
