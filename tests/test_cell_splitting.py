"""Cells of one line, with expected values written out by hand."""

from __future__ import annotations

import pytest

from restock.functions.times import naive_time
from restock.sources.drops import split_cells


@pytest.mark.parametrize("line, cells", [
    (",3,10,5,1", ["", "3", "10", "5", "1"]),
    (",,,", ["", "", "", ""]),
    ("", [""]),
    (",1,2,3,4,5", ["", "1", "2", "3", "4", "5"]),
    ('a,"b,c",d', ["a", '"b,c"', "d"]),
    ('"say ""yes"", then no",2', ['"say ""yes"", then no"', "2"]),
])
def test_cells(spark, line, cells):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_cells(df["line"])).first()[0] == cells


def test_long_quoted_cell(spark):
    cell = '"' + "x," * 50_000 + '"'
    df = spark.createDataFrame([(f"1,{cell},2",)], "line string")
    assert df.select(split_cells(df["line"])).first()[0] == ["1", cell, "2"]


def test_times_do_not_move_with_the_host_zone(spark, monkeypatch):
    import time
    from datetime import datetime
    now = datetime(2026, 3, 8, 2, 30)
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert spark.range(1).select(naive_time(now).cast("string")).first()[0] == "2026-03-08 02:30:00"
    monkeypatch.undo()
    time.tzset()
