"""Batch ingestion of raw CSV drops and the queries built on its stages.

``ingest_drops`` parses every pending ``.csv`` drop under its own header,
flags bad rows, grades each file, then writes: one ingestion-stats row per
file, alerts for Medium and High files, the routed good and bad rows, and a
consumed record per raw file.  All sinks are partitioned by run id and
overwritten per run, so a repeated run changes nothing.

The ``*_at(spark, data_dir)`` functions run one stage over the tables of a
data folder and return its result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions.times import naive_time
from restock.operators import quality as Q
from restock.operators.export import routed_csv_lines
from restock.operators.ordinal import global_positions
from restock.profiles import CORE, EXTENDED
from restock.session import job_folder, stage
from restock.sources import sinks
from restock.sources.drops import ParsedDrops, drop_file_manifest, infer_column_types, parse_drops, preview_rows
from restock.sources.landing import landed_files, landed_lines
from restock.sources.tables import read_table

STATS_CHECK_TIME = datetime(2026, 4, 1, 0, 0, 0)


def run_id_of(now: datetime) -> str:
    """The run id: ``now`` (naive UTC) as epoch seconds in decimal text."""
    return str(now.replace(tzinfo=timezone.utc).timestamp())


def run_partition(run_id: str) -> str:
    """Partition value of a run; the prefix keeps partition discovery from reading it as a number."""
    return f"run-{run_id}"


def parsed_at(spark: SparkSession, data_dir: str, materialize: bool = False) -> ParsedDrops:
    return parse_drops(read_table(spark, data_dir, "drop_files"), read_table(spark, data_dir, "drop_lines"),
                       materialize=materialize)


def pending_files(drop_files: DataFrame, consumed: DataFrame | None, run_part: str) -> DataFrame:
    """Listing rows not consumed by an earlier run (a repeat of the same run sees them again)."""
    if consumed is None:
        return drop_files
    earlier = consumed.filter(F.col("run") != run_part).select("file_name")
    return drop_files.join(earlier, "file_name", "left_anti")


def ingestion_stats_rows(stats: DataFrame, run_id: str, now: datetime, id_base: int, few: bool = False) -> DataFrame:
    """Ingestion log rows with ids after ``id_base`` in file-name order; ``few`` of them are numbered in one task."""
    ranked = stats.withColumn("_pos", F.row_number().over(Window.orderBy("file_name")) - 1) if few \
        else global_positions(stats, ["file_name"], "_pos")
    return ranked.select(
        (F.col("_pos") + F.lit(id_base + 1)).cast("long").alias("id"),
        F.lit(run_id).alias("run_id"),
        "file_name", "rows_total", "rows_valid", "rows_invalid",
        F.struct(F.col("criticality"), F.col("missing_column")).alias("error_summary"),
        naive_time(now).alias("ingested_at"),
    )


def ingest_drops(spark: SparkSession, drop_files: DataFrame, drop_lines: DataFrame, out_dir: str,
                 now: datetime, rules: tuple[Q.RowRule, ...] = (), run_key: str | None = None,
                 materialize: bool = True, id_base: int | None = None, skip_consumed: bool = True) -> DataFrame:
    """Ingest every pending ``.csv`` drop and return one graded row per file.

    Writes under ``out_dir``: ``ingestion_stats``, ``alerts``, ``routed_rows``
    (partitioned by zone: the good and bad row tables) and, last, ``consumed``
    (one record per raw file, the run's completion record).  ``run_key``
    names the run's partition (default: derived from ``now``); writing the
    same run again replaces its partitions.  Stats ids follow ``id_base``
    (default: the largest id of earlier runs).  Without ``materialize`` rows
    are kept in memory instead of stored, for a handful of files at a time.  ``skip_consumed`` leaves out
    files an earlier run consumed; a caller whose source already yields each
    file once (the file stream) may turn it off.
    """
    run_id = run_id_of(now)
    part = run_key or run_partition(run_id)
    run = F.lit(part).alias("run")
    consumed = sinks.read_if_exists(spark, f"{out_dir}/consumed") if skip_consumed else None
    listing = pending_files(drop_files, consumed, part)
    lines = drop_lines.join(listing.select("file_name"), "file_name", "left_semi") if consumed is not None \
        else drop_lines
    parsed = parse_drops(listing, lines)
    if materialize:
        flags, stats = Q.grade(parsed, CORE, rules)
    else:
        flags = Q.flag_rows(parsed.rows, CORE, rules).persist(StorageLevel.MEMORY_AND_DISK)
        stats = Q.file_quality_stats(parsed, flags)
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if id_base is None:
            existing = sinks.read_if_exists(spark, f"{out_dir}/ingestion_stats")
            base = sinks.max_id_excluding(existing, "id", "run", part)
        else:
            base = id_base
        sinks.overwrite_partitions(ingestion_stats_rows(stats, run_id, now, base, few=not materialize).select("*", run),
                                   f"{out_dir}/ingestion_stats", ["run"])
        sinks.overwrite_partitions(Q.quality_alerts(stats).select("*", F.lit(run_id).alias("run_id"), run),
                                   f"{out_dir}/alerts", ["run"])
        routed = Q.route_rows(flags, stats).select(
            "zone", "output_name", "file_name", "row_idx", "header", "vals", "reasons",
            F.lit(run_id).alias("run_id"), run)
        sinks.overwrite_partitions(routed, f"{out_dir}/routed_rows", ["zone", "run"])
        sinks.overwrite_partitions(
            stats.select("file_name", "route", naive_time(now).alias("consumed_at"),
                         F.lit(run_id).alias("run_id"), run),
            f"{out_dir}/consumed", ["run"])
    finally:
        stats.unpersist()
        flags.unpersist()
    return ingested_files(spark, out_dir, part)


def ingested_files(spark: SparkSession, out_dir: str, run: str | None = None) -> DataFrame:
    """One graded row per file that has been ingested into ``out_dir``, by one run or by all."""
    stats, consumed = (spark.read.parquet(f"{out_dir}/{table}") for table in ("ingestion_stats", "consumed"))
    if run is not None:
        stats, consumed = stats.filter(F.col("run") == run), consumed.filter(F.col("run") == run)
    return stats.join(consumed.select("file_name", "run", "route"), ["file_name", "run"]).select(
        "file_name", "rows_total", "rows_valid", "rows_invalid",
        F.col("error_summary.missing_column").alias("missing_column"),
        F.col("error_summary.criticality").alias("criticality"), "route")


def zone_files(result: DataFrame) -> DataFrame:
    """The files that arrive in each zone, from the rows that ``ingest_drops`` returns: zone, file_name, output_name, rows."""
    split = F.col("route") == "split"

    def arrival(zone: str, rows: str) -> Column:
        name = F.when(split, F.concat(F.lit(f"{zone}_"), "file_name")).otherwise(F.col("file_name"))
        return F.when(split | (F.col("route") == zone),
                      F.struct(F.lit(zone).alias("zone"), "file_name", name.alias("output_name"), F.col(rows).alias("rows")))

    both = F.array_compact(F.array(arrival("good", "rows_valid"), arrival("bad", "rows_invalid")))
    return result.select(F.explode(both).alias("f")).select("f.*")


def ingest_folder(spark: SparkSession, folder: str, out_dir: str, now: datetime) -> DataFrame:
    """Ingest the ``.csv`` files that have landed in ``folder`` and return every file that is in a zone by now.

    Besides the tables of ``ingest_drops``, each good and bad file is written as
    headed CSV under ``zones``.  Files that an earlier run has consumed are left
    alone, so a second run over the same folder changes nothing.
    """
    part = run_partition(run_id_of(now))
    ingest_drops(spark, landed_files(spark, folder), landed_lines(spark, folder), out_dir, now)
    routed = spark.read.parquet(f"{out_dir}/routed_rows").filter(F.col("run") == part)
    sinks.write_text_files(routed_csv_lines(routed), f"{out_dir}/zones", ["zone", "output_name"], ["line_no"])
    return zone_files(ingested_files(spark, out_dir))


# ---- entry points over a data folder -------------------------------------------------


def ingest_drops_at(spark: SparkSession, data_dir: str, now: datetime = STATS_CHECK_TIME) -> DataFrame:
    out = job_folder(spark, "ingest", data_dir, run_id_of(now))
    return ingest_drops(spark, read_table(spark, data_dir, "drop_files"),
                        read_table(spark, data_dir, "drop_lines"), out, now)


def ingestion_stats_rows_at(spark: SparkSession, data_dir: str, now: datetime = STATS_CHECK_TIME) -> DataFrame:
    out = job_folder(spark, "ingest", data_dir, run_id_of(now))
    ingest_drops(spark, read_table(spark, data_dir, "drop_files"), read_table(spark, data_dir, "drop_lines"),
                 out, now)
    return spark.read.parquet(f"{out}/ingestion_stats").filter(F.col("run") == run_partition(run_id_of(now))) \
        .select("id", "run_id", "file_name", "rows_total", "rows_valid", "rows_invalid",
                "error_summary", "ingested_at")


def parse_drop_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_at(spark, data_dir).rows.select("file_name", "row_idx", "cells")


def drop_file_manifest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_file_manifest(parsed_at(spark, data_dir))


def infer_column_types_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_column_types(parsed_at(spark, data_dir))


def missing_required_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_required_columns(parsed_at(spark, data_dir))


def require_feature_columns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.require_feature_columns(parsed_at(spark, data_dir))


def null_required_cells_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_required_cells(parsed_at(spark, data_dir).rows)


def non_numeric_cells_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.non_numeric_cells(parsed_at(spark, data_dir).rows)


def out_of_range_cells_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.out_of_range_cells(parsed_at(spark, data_dir).rows)


def duplicate_rows_in_file_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(parsed_at(spark, data_dir).rows)


def flag_bad_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flag_rows(parsed_at(spark, data_dir).rows).select("file_name", "row_idx", "reasons", "is_bad")


def flag_bad_rows_extended_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flag_rows(parsed_at(spark, data_dir).rows, EXTENDED).select("file_name", "row_idx", "reasons", "is_bad")


def custom_rules_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flag_rows(parsed_at(spark, data_dir).rows, CORE, (Q.label_is_binary(),)) \
        .select("file_name", "row_idx", "reasons", "is_bad")


def rule_suite_results_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rule_suite_results(parsed_at(spark, data_dir))


def custom_suite_rules_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule suite with a rule of our own: an export of fewer than ten rows was probably cut off."""
    return Q.rule_suite_results(parsed_at(spark, data_dir), rules=[Q.FileRule("enough_rows", F.count(F.lit(1)) >= 10)])


def file_grades_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of each file, from counts alone: no row is stored on the way."""
    parsed = parsed_at(spark, data_dir)
    return Q.file_quality_stats(parsed, Q.flag_rows(parsed.rows))


def file_quality_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_grades_at(spark, data_dir).select("file_name", "rows_total", "rows_valid", "rows_invalid",
                                                 "invalid_pct")


def file_criticality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_grades_at(spark, data_dir).select("file_name", "missing_column", "rows_total", "rows_invalid",
                                                 "criticality")


def quality_alerts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_alerts(file_grades_at(spark, data_dir))


def route_drop_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    flags, stats = Q.grade(parsed_at(spark, data_dir, materialize=True))
    return Q.route_rows(flags, stats).select("file_name", "row_idx", "zone", "output_name")


def preview_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(parsed_at(spark, data_dir))


def export_rows_csv_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then render every routed output as a headed CSV file and return its lines."""
    now = STATS_CHECK_TIME
    out = job_folder(spark, "ingest", data_dir, run_id_of(now))
    ingest_drops(spark, read_table(spark, data_dir, "drop_files"), read_table(spark, data_dir, "drop_lines"),
                 out, now)
    routed = spark.read.parquet(f"{out}/routed_rows").filter(F.col("run") == run_partition(run_id_of(now)))
    lines = stage(routed_csv_lines(routed), "exported-lines")          # written to files and returned
    sinks.write_text_files(lines, f"{out}/exported_csv", ["zone", "output_name"], ["line_no"])
    return lines.select("zone", "output_name", "line_no", "line")
