"""The CSV export round trip: text comes back as written."""

from __future__ import annotations

from sensorflow.sources.csv import EXPORT_SCHEMA, read_csv, write_csv

# Made-up export lines for the test, with quotes, commas, padding, Unicode and gaps.
LINES = [
    (1, "1.7409600004130845E9", "02:ff:3c:9a:10:e7", " 0.004 ", "70.5", "true", "0.006", "false", "0.016", "19.8"),
    (2, "1740960000.413", "02:00:AA:00:00:01 ", "n/a", "", "True", "1e50", "1", "NaN", "-"),
    (3, "1.7E9", 'dev "quoted", with comma', "Infinity", None, None, "0.0065", "FALSE", " ", "température"),
    (4, None, "", "2.5E-3", "19.799999237060547", "", "x\\y", "", "0,5", '"'),
]


def test_export_reads_back_unchanged(spark, tmp_path):
    out = str(tmp_path / "export")
    write_csv(spark.createDataFrame(LINES, EXPORT_SCHEMA), out)
    got = {r["line_no"]: tuple(r) for r in read_csv(spark, out).collect()}
    assert set(got) == {1, 2, 3, 4}
    for line in LINES:
        for a, b in zip(got[line[0]], line):
            assert a == b or (a in (None, "") and b in (None, "")), (line[0], a, b)
