"""Files with odd contents come back as they were written."""

import datetime as dt
from tidewater.session import configure, work_dir
from tidewater.sinks import files
from tidewater.sources.lines import scan_lines


def test_odd_strings_survive_csv(spark):
    path = f"{work_dir(configure(spark), 'csv')}/out"
    values = ["\x00", "", None, "a,\"b\"\n", " x ", "null"]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "n int, v string")
    files.write_csv(rows, path)
    assert [r["v"] for r in files.read_csv(spark, path, rows.schema).orderBy("n").collect()] == values


def test_file_names_with_blanks_and_signs(spark, tmp_path):
    folder = tmp_path / "a b+c"
    folder.mkdir()
    (folder / "x%1.jsonl").write_bytes(b"one\r\n\xef\xbb\xbftwo\n")
    found = {(r["file_name"], r["line_no"], r["value"]) for r in scan_lines(configure(spark), str(tmp_path), keep_cr=True).collect()}
    assert found == {("a b+c/x%1.jsonl", 1, "one\r"), ("a b+c/x%1.jsonl", 2, "﻿two")}
