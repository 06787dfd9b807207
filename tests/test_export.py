"""Rendered good and bad outputs parse back to the rows they came from."""

from pyspark.sql import functions as F

from conftest import CLEAN_ROW, CORE_HEADER, csv_text, drop_tables
from restock.plans.ingest import export_rows_csv_at


def test_exported_lines_are_rendered_once(spark, tmp_path):
    listing, lines = drop_tables(spark, {"a.csv": csv_text(CORE_HEADER, [CLEAN_ROW, "2,9,14,7.0,1", "3,2,14,7.0,1"])})
    listing.write.parquet(f"{tmp_path}/drop_files.parquet")
    lines.write.parquet(f"{tmp_path}/drop_lines.parquet")
    exported = export_rows_csv_at(spark, str(tmp_path))
    assert "Window" not in exported._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.output_name, r.line_no, r.line) for r in exported.collect()) == [
        ("bad_a.csv", 1, CORE_HEADER), ("bad_a.csv", 2, "2,9,14,7.0,1"),
        ("good_a.csv", 1, CORE_HEADER), ("good_a.csv", 2, CLEAN_ROW), ("good_a.csv", 3, "3,2,14,7.0,1")]
