"""Ingestion of real CSV files in a folder."""

import os
from datetime import datetime

from conftest import CORE_HEADER, csv_text, distinct_rows, drop_tables
from restock.plans.ingest import ingest_drops, ingest_folder, zone_files


def test_folder_equals_the_table_job_and_runs_once(spark, tmp_path):
    files = {"good.csv": csv_text(CORE_HEADER, [distinct_rows(1), distinct_rows(2)]),
             "half.csv": csv_text(CORE_HEADER, [distinct_rows(3), "5,9,1,1.0,0"]),
             "bad.csv": csv_text(CORE_HEADER, ["5,9,1,1.0,0"]), "head.csv": CORE_HEADER + "\n", "empty.csv": "", "a.txt": "x"}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    now = datetime(2026, 4, 1)
    want = zone_files(ingest_drops(spark, *drop_tables(spark, files), f"{tmp_path}/tables", now)).collect()
    assert sorted(map(tuple, want)) == [
        ("bad", "bad.csv", "bad.csv", 1), ("bad", "empty.csv", "empty.csv", 0), ("bad", "half.csv", "bad_half.csv", 1),
        ("bad", "head.csv", "head.csv", 0), ("good", "good.csv", "good.csv", 2), ("good", "half.csv", "good_half.csv", 1)]
    for day in (1, 1, 2):                                   # a repeated run, then a later one that finds nothing new
        got = ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", datetime(2026, 4, day)).collect()
        assert sorted(got) == sorted(want)
        assert spark.read.parquet(f"{tmp_path}/out/ingestion_stats").count() == 5
    written = spark.read.text(f"{tmp_path}/out/zones/zone=good/output_name=good_half.csv").collect()
    assert [r.value for r in written] == [CORE_HEADER, distinct_rows(3)]
