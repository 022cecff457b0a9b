"""Sources and sinks on small files the tests write: CSV by header name, NDJSON, topic messages."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from streamfit.operators.records import decode_text_column
from streamfit.plans import history
from streamfit.plans.feed import read_ndjson_lines
from streamfit.sources.csv import _numbered_cells, _with_places, read_csv_cells, typed_cells
from streamfit.sources.kafka import as_messages
from streamfit.spec import VEHICLE


def test_csv_binds_by_header_name_and_keeps_odd_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # An export made up for the test, with the columns in reverse order and dirty cells.
    header = list(reversed(VEHICLE.fields))
    lines = [",".join(header),
             "False,False,False,False,True,230.0,8.9,7.0,10.5, 6.0 ,2.4",
             ",".join(header),
             ",,,,,,,,,,",
             'FALSE,false,false,false,true,230.0,8.9,7.0,10.5,"6,0",2.4']
    with open(os.path.join(folder, "vehicles_1.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    cells = read_csv_cells(spark, folder)
    rows = cells.select("file_name", *typed_cells()).collect()
    assert len(rows) == 4
    assert rows[0]["Engine_Size"] == 2.4 and rows[0]["Cylinders"] == 6.0 and rows[0]["Fuel_Type_D"] is True
    assert rows[0]["Fuel_Type_Z"] is False
    assert all(rows[1][f] is None for f in VEHICLE.fields)
    assert all(rows[2][f] is None for f in VEHICLE.fields)
    assert rows[3]["Cylinders"] is None and rows[3]["Fuel_Type_D"] is True and rows[3]["Fuel_Type_Z"] is False
    assert rows[0]["file_name"] == "vehicles_1.csv"


def test_missing_csv_file_fails(spark):
    with pytest.raises(AnalysisException):
        read_csv_cells(spark, "/tmp/no-such-folder-for-streamfit/vehicles.csv").count()


def test_ndjson_export_reads_back_to_the_parsed_fields(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ndjson"
    written = history.export_history_ndjson(spark, sf0001, out)
    back = read_ndjson_lines(spark, out)
    assert back.count() == written.count()
    decoded = decode_text_column(back.select("file_name", "line"), F.col("line"), ("file_name",))
    parsed = history.parse_history_csv(spark, sf0001)
    fields = list(VEHICLE.fields)

    def bag(df):
        from collections import Counter
        return Counter(tuple(str(r[f]) for f in ["file_name"] + fields) for r in df.select("file_name", *fields).collect())
    assert bag(decoded) == bag(parsed)
    assert back.filter(F.col("line").contains("\n")).count() == 0


def test_topic_messages_are_keyless_utf8(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("ü",)], "value string")
    rows = as_messages(df).collect()
    assert [r["key"] for r in rows] == [None, None]
    assert bytes(rows[1]["value"]).decode("utf-8") == "ü"


def test_ndjson_export_keeps_line_order_across_part_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ndjson"
    lines = history.export_history_ndjson(spark, sf001, out)
    want = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        want.setdefault(r["file_name"], []).append(r["line"])
    for name, expected in want.items():
        folder = os.path.join(out, f"file_name={name}")
        parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        got = []
        for part in parts:
            with open(os.path.join(folder, part), encoding="utf-8") as f:
                got.extend(f.read().splitlines())
        assert got == expected


def test_lines_with_fewer_cells_than_columns_are_no_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n3\n")
    strict = _numbered_cells(spark.read, 4).option("mode", "FAILFAST").csv(str(tmp_path))
    assert [r["__cells"] for r in _with_places(strict).collect()] == [["1", "2", None, None], ["3", None, None, None]]
