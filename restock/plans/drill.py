"""Quality drills: chunk the labelled export, corrupt a share of the chunks and
land them as raw drop files, then check that validation catches every fault.

Drill files are produced as ``(file_name, line_no, line)`` rows, the same
shape as raw drops, so they are graded by exactly the ingestion parser and
rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.cells import csv_cell
from restock.operators import chunking as K
from restock.operators import corruption as X
from restock.operators import quality as Q
from restock.profiles import EXTENDED
from restock.session import job_folder, stage
from restock.sources import sinks
from restock.sources.drops import parse_drops
from restock.sources.tables import read_table

FIXED_FILES = 50
FIXED_BASE = "order_lines"
NOISE_LEVEL = 0.1
GAP_SOURCE = {"days_since_prior_order": "days_since_prior"}


def chunked(order_lines: DataFrame, size: int = K.CHUNK_ROWS) -> tuple[DataFrame, int]:
    n = order_lines.count()
    return X.with_chunk_rows(K.chunk_by_size(order_lines, size), n, size), n


def extended_cells(order_lines: DataFrame) -> DataFrame:
    chunks, _ = chunked(order_lines)
    return X.text_cells(chunks, X.EXTENDED_COLUMNS, GAP_SOURCE)


def core_cells(order_lines: DataFrame) -> DataFrame:
    chunks, _ = chunked(order_lines)
    return X.text_cells(chunks, X.CORE_COLUMNS)


def file_lines(files: DataFrame) -> DataFrame:
    """Render corrupted files, whose cells are in header order, as headed CSV lines ``(file_name, line_no, line)``."""
    head = F.struct(F.lit(1).cast("long").alias("line_no"), F.concat_ws(",", F.transform("header", csv_cell)).alias("line"))
    data = F.struct((F.col("row_idx") + 2).alias("line_no"),
                    F.concat_ws(",", F.transform(F.map_values("cells"), csv_cell)).alias("line"))
    both = F.when(F.col("row_idx") == 0, F.array(head, data)).otherwise(F.array(data))
    return files.select("file_name", F.explode(both).alias("_l")).select("file_name", "_l.*")


def drill_files(order_lines: DataFrame, share: float = X.FAULT_SHARE) -> DataFrame:
    """Corrupted chunk files: file_name, row_idx, fault, hit, header, cells."""
    return X.corrupt_files(extended_cells(order_lines), None, share)


def drill_drops(order_lines: DataFrame, landing_dir: str, share: float = X.FAULT_SHARE) -> DataFrame:
    """Land every chunk as a headed CSV file (faulted ones renamed) and list the files."""
    files = drill_files(order_lines, share)
    lines = file_lines(files)
    sinks.write_text_files(lines, landing_dir, ["file_name"], ["line_no"])
    return files.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.first("fault").alias("fault"))


def fault_detection(order_lines: DataFrame, share: float = X.FAULT_SHARE) -> DataFrame:
    """Grade the drill files with the extended rules and compare with their clean chunks."""
    cells = extended_cells(order_lines)
    files = X.corrupt_files(cells, None, share)
    faulted = stage(files.filter(F.col("fault").isNotNull()), "drill_faulted")
    clean = X.apply_faults(cells, F.lit(None).cast("string")) \
        .join(faulted.select("chunk_name").distinct(), "chunk_name", "left_semi") \
        .withColumn("file_name", F.col("chunk_name"))

    def graded(f: DataFrame) -> DataFrame:
        # The drill lands real files; grading reads the landed lines, not the corruption plan.
        lines = stage(file_lines(f), "drill_lines")
        parsed = parse_drops(lines.select("file_name").distinct(), lines)
        return Q.flag_rows(parsed.rows, EXTENDED).select("file_name", "row_idx", "is_bad", "reasons")

    bad = graded(faulted).join(faulted.select("file_name", "row_idx", "hit", "fault", "chunk_name"),
                               ["file_name", "row_idx"])
    per_file = bad.groupBy("file_name", "chunk_name", "fault").agg(
        F.count_if("is_bad").alias("rows_bad"),
        F.max(F.array_contains("reasons", "missing_column")).alias("missing_column"),
        F.bool_and(F.when(F.col("hit"), F.col("is_bad"))).alias("hit_row_bad"))
    clean_bad = graded(clean).groupBy(F.col("file_name").alias("chunk_name")) \
        .agg(F.count_if("is_bad").alias("clean_rows_bad"))
    out = per_file.join(clean_bad, "chunk_name", "left")
    return out.select("file_name", "fault", "rows_bad", F.coalesce("clean_rows_bad", F.lit(0)).alias("clean_rows_bad"),
                      F.coalesce("missing_column", F.lit(False)).alias("missing_column"),
                      F.when(F.col("fault") != "schema", F.col("hit_row_bad")).alias("hit_row_bad"))


# ---- entry points over a data folder -------------------------------------------------


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def chunk_by_size_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.chunk_by_size(_orders(spark, data_dir)).select("ordinal", "line_id", "chunk_no", "chunk_name")


def chunk_fixed_count_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.chunk_fixed_count(_orders(spark, data_dir), FIXED_FILES, FIXED_BASE).select("file_name", "j", "line_id")


def write_chunks_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk as a headed CSV of all export columns, written one file per chunk."""
    orders = _orders(spark, data_dir)
    chunks, n = chunked(orders)
    lines = K.chunk_csv_lines(chunks, orders.columns, n)
    out = job_folder(spark, "chunks", data_dir)
    sinks.write_text_files(lines, f"{out}/files", ["chunk_name"], ["line_no"])
    return lines


def _inject(spark: SparkSession, data_dir: str, fault: str) -> DataFrame:
    out = X.apply_faults(extended_cells(_orders(spark, data_dir)), F.lit(X.check_fault(fault)))
    return out.select("chunk_name", "row_idx", *X.EXTENDED_COLUMNS)


def inject_null_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "null")


def inject_range_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "range")


def inject_category_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "category")


def inject_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "type")


def inject_duplicate_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "duplicate")


def inject_outlier_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inject(spark, data_dir, "outlier")


def inject_schema_drift_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = X.apply_faults(extended_cells(_orders(spark, data_dir)), F.lit("schema"))
    return out.select("chunk_name", "row_idx", "cells")


def corrupt_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return drill_files(_orders(spark, data_dir)).select("file_name", "row_idx", "fault", "cells")


def gap_in_hours(rows: DataFrame) -> DataFrame:
    """A fault of exports that give the gap between orders in hours instead of days."""
    return rows.withColumn("days_since_prior_order", F.col("days_since_prior_order").cast("double") * 24)


def custom_faults_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corruption drill with gaps in hours among its faults."""
    files = X.corrupt_files(extended_cells(_orders(spark, data_dir)), own_faults={"gap_in_hours": gap_in_hours})
    return files.select("file_name", "row_idx", "fault", "cells")


def noise_drop_column_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = X.inject_noise(core_cells(_orders(spark, data_dir)), NOISE_LEVEL, ("drop",))
    return out.filter(F.col("row_idx") == 0).select("chunk_name", "dropped")


def noise_cells_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.inject_noise(core_cells(_orders(spark, data_dir)), NOISE_LEVEL, ("cells",)) \
        .select("chunk_name", "row_idx", "cells")


def noise_duplicates_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.inject_noise(core_cells(_orders(spark, data_dir)), NOISE_LEVEL, ("duplicates",)) \
        .select("chunk_name", "row_idx", "cells")


def noise_bad_id_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.inject_noise(core_cells(_orders(spark, data_dir)), NOISE_LEVEL, ("bad_id",)) \
        .select("chunk_name", "row_idx", "cells")


def inject_noise_at(spark: SparkSession, data_dir: str, p: float = NOISE_LEVEL) -> DataFrame:
    return X.inject_noise(core_cells(_orders(spark, data_dir)), p).select("chunk_name", "row_idx", "cells")


def drill_drops_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "drill", data_dir)
    return drill_drops(_orders(spark, data_dir), f"{out}/raw")


def fault_detection_check_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return fault_detection(_orders(spark, data_dir))
