"""Jobs of the extended profile: scored uploads and the ingestion log with failed expectations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import cells as C
from restock.functions.times import naive_time
from restock.operators import quality as Q
from restock.operators import scoring as S
from restock.operators.ordinal import global_positions
from restock.plans import train as PT
from restock.plans.ingest import STATS_CHECK_TIME, parsed_at, run_id_of, run_partition
from restock.plans.score import SCORING_TIME
from restock.profiles import EXTENDED
from restock.session import job_folder, stage
from restock.sources import sinks
from restock.sources.drops import ParsedDrops
from restock.sources.tables import read_table

GAP = "days_since_prior_order"        # the one feature that keeps its fraction
FEATURES_TYPE = "struct<" + ",".join(f"{c}:{'double' if c == GAP else 'int'}" for c in EXTENDED.features) + ">"


def upload_features(parsed: ParsedDrops) -> DataFrame:
    """Rows of files that have all extended features: their cells, the values read and whether all are in range."""
    names = F.array(*map(F.lit, EXTENDED.features))
    rows = parsed.rows.filter(F.size(F.array_except(names, "header")) == 0)
    values, fits = [], F.lit(True)
    for name, low, high in EXTENDED.domains:
        cell = F.try_element_at("cells", F.lit(name))
        value = C.to_number(cell) if name == GAP else C.truncate_to_int(cell).cast("double")
        values.append(value.alias(name))
        fits = fits & F.coalesce(value.between(low, high), F.lit(False))
    return rows.select("file_name", "row_idx", F.map_filter("cells", lambda k, v: F.array_contains(names, k)).alias("cells"),
                       *values, fits.alias("fits"))


def score_extended_uploads(parsed: ParsedDrops, tm: PT.TrainedModel, out_dir: str, now: datetime) -> DataFrame:
    """Score every upload that has the six features, all of them readable and in range.

    One other value refuses the whole upload.  Writes under ``out_dir``:
    ``refused`` (each refused upload with the columns it lacks, in order; none
    if a value is at fault), ``prediction_log`` and ``download`` (one headed
    CSV file per accepted upload).
    """
    part = run_partition(run_id_of(now))
    rows = stage(upload_features(parsed), "uploads")
    faulty = rows.filter("not fits").select("file_name").distinct()
    lacking = Q.require_feature_columns(parsed, EXTENDED).filter("not ok").select("file_name", "missing")
    refused = lacking.unionByName(faulty.withColumn("missing", F.array().cast("array<string>")))
    sinks.overwrite_partitions(refused.withColumn("run", F.lit(part)), f"{out_dir}/refused", ["run"])

    accepted = rows.join(faulty, "file_name", "left_anti").drop("fits")
    positive, probability = S.decide(F.col("p1"))
    scored = stage(PT.score_rows(tm, accepted), "scored-uploads")
    asked = scored.withColumn("features", F.struct(*EXTENDED.features)).withColumn("user_id", F.lit(0)) \
        .withColumn("source", F.lit(S.DEFAULT_SOURCE))
    earlier = sinks.read_if_exists(rows.sparkSession, f"{out_dir}/prediction_log", "id long, run string")
    base = sinks.max_id_excluding(earlier, "id", "run", part)
    log = S.log_rows(asked, ["file_name", "row_idx"], base, tm.meta["version"], naive_time(now), FEATURES_TYPE)
    sinks.overwrite_partitions(log.withColumn("run", F.lit(part)), f"{out_dir}/prediction_log", ["run"])

    result = scored.select("file_name", "row_idx", "cells", positive.alias("reordered"), probability.alias("probability"))
    line = C.csv_line([*[F.try_element_at("cells", F.lit(c)) for c in EXTENDED.features],
                       F.col("reordered").cast("int"), F.col("probability")])
    header = ",".join([*EXTENDED.features, "reordered", "probability"])
    heads = result.select("file_name").distinct().select("file_name", F.lit(-1).alias("row_idx"), F.lit(header).alias("line"))
    sinks.write_text_files(result.select("file_name", "row_idx", line.alias("line")).unionByName(heads),
                           f"{out_dir}/download", ["file_name"], ["row_idx"])
    return result


def extended_stats(parsed: ParsedDrops) -> DataFrame:
    """Per ``.csv`` file: row counts, whether it passed, and the names of the rules it failed, in order.

    A file that cannot be read fails every rule.
    """
    every = sorted(f"{rule}:{c}" for rule in ("exists", "not_null", "between") for c in EXTENDED.required)
    failed = Q.rule_suite_results(parsed, EXTENDED).filter("not success").groupBy("file_name") \
        .agg(F.array_join(F.sort_array(F.collect_list("rule")), ",").alias("_failed"))       # at most 18 names
    counts = Q.file_quality_stats(parsed, Q.flag_rows(parsed.rows, EXTENDED), EXTENDED)
    names = F.when(F.col("readable"), F.col("_failed")).otherwise(F.lit(",".join(every)))
    return counts.join(parsed.files.select("file_name", "readable"), "file_name").join(failed, "file_name", "left").select(
        "file_name", F.col("rows_total").alias("total_rows"), F.col("rows_valid").alias("valid_rows"),
        F.col("rows_invalid").alias("invalid_rows"), names.isNull().alias("passed"), names.alias("failed_expectations"))


def log_extended_stats(parsed: ParsedDrops, out_dir: str, now: datetime) -> DataFrame:
    """Append the extended stats of a run to the log under ``out_dir`` and return them.

    Ids follow those of earlier runs in file-name order; writing the same run
    again replaces its rows.
    """
    part = run_partition(run_id_of(now))
    path = f"{out_dir}/ingestion_stats_extended"
    base = sinks.max_id_excluding(sinks.read_if_exists(parsed.files.sparkSession, path), "id", "run", part)
    rows = global_positions(extended_stats(parsed), ["file_name"], "_pos").select(
        (F.col("_pos") + F.lit(base + 1)).cast("long").alias("id"), naive_time(now).alias("ingested_at"), "file_name",
        "total_rows", "valid_rows", "invalid_rows", "passed", "failed_expectations", F.lit(part).alias("run"))
    sinks.overwrite_partitions(rows, path, ["run"])
    return sinks.read_written(rows, path).filter(F.col("run") == part).drop("run")


# ---- entry points over a data folder -------------------------------------------------


def score_extended_uploads_at(spark: SparkSession, data_dir: str, now: datetime = SCORING_TIME) -> DataFrame:
    tm = PT.model_for(spark, read_table(spark, data_dir, "order_lines"), EXTENDED)
    return score_extended_uploads(parsed_at(spark, data_dir, materialize=True), tm,
                                  job_folder(spark, "extended_uploads", data_dir), now)


def ingestion_stats_extended_at(spark: SparkSession, data_dir: str, now: datetime = STATS_CHECK_TIME) -> DataFrame:
    return log_extended_stats(parsed_at(spark, data_dir, materialize=True), job_folder(spark, "ingest_extended", data_dir), now)
