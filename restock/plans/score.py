"""Scoring jobs: new good-zone files, posted request batches and uploads, which all append to one prediction log.

What the log already holds is not scored again, so a retried job adds no row.
Other sinks are partitioned by run and overwritten per run.  The ledger of
scored files is written only after the log has committed their rows, so a
failed run adds no name and its files are picked up again next time.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions.cells import csv_cell
from restock.functions.times import naive_time
from restock.operators import quality as Q
from restock.operators import scoring as S
from restock.operators.history import history_dashboard
from restock.plans import train as PT
from restock.plans.ingest import file_grades_at, parsed_at, run_id_of, run_partition
from restock.profiles import CORE
from restock.session import job_folder, stage
from restock.sources import prediction_log as PL
from restock.sources import sinks
from restock.sources.drops import ParsedDrops, parse_drops
from restock.sources.prediction_log import PredictionLog
from restock.sources.tables import read_table

SCORING_TIME = datetime(2026, 4, 1, 0, 0, 0)


def routed_rows(parsed: ParsedDrops) -> DataFrame:
    flags, stats = Q.grade(parsed)
    return Q.route_rows(flags, stats)


def good_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.good_zone_rows(routed_rows(parsed_at(spark, data_dir, materialize=True)))


def score_built(tm: PT.TrainedModel, built: DataFrame) -> DataFrame:
    """Score request rows that were built; adds the unrounded probability ``p1``."""
    return PT.score_rows(tm, S.model_input(built.filter(~F.col("rejected"))))


def log_scored(log: PredictionLog, scored: DataFrame, origin: str, run: str, tm: PT.TrainedModel,
               created_at: Column) -> DataFrame:
    """Append scored rows, in one commit, and return what ``run`` has logged from ``origin``, this time or before."""
    own = ["request_id", "item_idx"] if origin == "request" else ["file_name", "item_idx"]
    rows = S.log_rows(scored, own, 0, tm.meta["version"], created_at)
    log.append(rows.withColumns({"origin": F.lit(origin), "run": F.lit(run)}))
    return log.rows().filter((F.col("origin") == origin) & (F.col("run") == run))


def score_new_files(spark: SparkSession, good_rows: DataFrame, ledger: DataFrame | None, tm: PT.TrainedModel,
                    log: PredictionLog, out_dir: str, now: datetime) -> DataFrame:
    """Score the rows of good-zone files missing from the ledger, log them, then update the ledger.

    ``good_rows`` come from ``by_output_file``.  Writes ``quarantine``,
    ``run_summary`` and finally ``ledger`` under ``out_dir``, all in this run's
    partition.  Returns the scored rows.  Files that another run has entered in
    its ledger under ``out_dir`` or in the log are not scored again, also if
    that run ended between the two.
    """
    part = run_partition(run_id_of(now))
    names = S.ledger_names(ledger)
    sources = good_rows.select("file_name", "source_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    logged = log.rows().filter("origin = 'scheduled'").select(F.col("file_name").alias("source_file"), "run").distinct()
    done = sources.join(logged.filter(F.col("run") != part), "source_file", "left_semi").select("file_name")
    earlier = sinks.read_if_exists(spark, f"{out_dir}/ledger", "file_name string, run string")
    if earlier is not None:
        done = done.union(earlier.filter(F.col("run") != part).select("file_name"))
    names = done.distinct() if names is None else names.union(done).distinct()
    pending = S.unscored_files(sources.select("file_name"), names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.isEmpty():
            empty = "file_name string, row_idx long, user_id long, prediction_result int, probability double, source string"
            return spark.createDataFrame([], empty)
        built = S.build_requests(S.scorable_rows(good_rows, pending), S.SCHEDULED_SOURCE) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        sinks.overwrite_partitions(built.filter("rejected").select("file_name", "row_idx", "reason", "cells",
                                                                   F.lit(part).alias("run")),
                                   f"{out_dir}/quarantine", ["run"])
        new = built.join(logged.filter(F.col("run") == part), "source_file", "left_anti")
        scored = score_built(tm, new).drop("file_name") \
            .withColumnsRenamed({"source_file": "file_name", "row_idx": "item_idx"})
        rows = log_scored(log, scored, "scheduled", part, tm, naive_time(now))
        built.unpersist()
        result = rows.withColumnsRenamed({"file_name": "source_file", "item_idx": "row_idx"}).join(sources, "source_file") \
            .select("file_name", "row_idx", "user_id", "prediction_result", "probability", "source")
        result = stage(result, "scored-files")
        sinks.overwrite_partitions(S.run_summary(result).withColumn("run", F.lit(part)), f"{out_dir}/run_summary", ["run"])
        # The ledger follows the committed log write.
        sinks.overwrite_partitions(S.mark_scored(names, pending).withColumn("run", F.lit(part)),
                                   f"{out_dir}/ledger", ["run"])
        return result
    finally:
        pending.unpersist()
        sources.unpersist()


def predict_batch(spark: SparkSession, requests: DataFrame, tm: PT.TrainedModel, log: PredictionLog,
                  out_dir: str, run_label: str) -> DataFrame:
    """Score every item of accepted request batches and append them to the log.

    A request that is in the log already is not logged again.  Each item's log
    row takes its request's ``received_at``.  Returns one row per item that
    this run has logged; ``batch_summary`` under ``out_dir`` has one per request.
    """
    part = run_partition(run_label)
    known = log.rows().filter("origin = 'request'").select("request_id").distinct()
    items = S.accepted_items(requests).join(known, "request_id", "left_anti")
    scored = PT.score_rows(tm, S.model_input(items))
    logged = log_scored(log, scored, "request", part, tm, F.col("received_at"))
    summary = logged.groupBy("request_id").agg(F.count(F.lit(1)).alias("count"),
                                               F.first("model_version").alias("model_version"))
    sinks.overwrite_partitions(summary.withColumn("run", F.lit(part)), f"{out_dir}/batch_summary", ["run"])
    return logged.select("request_id", F.col("item_idx").cast("int").alias("item_idx"), "user_id",
                         (F.col("prediction_result") == 1).alias("reordered"), "probability", "model_version", "source")


def acceptable_uploads(parsed: ParsedDrops) -> DataFrame:
    """The built rows of every upload that can be scored whole.

    An upload needs all feature columns and at least one row, and each row must
    be buildable with features in their ranges; else none of its rows stay.
    """
    complete = Q.require_feature_columns(parsed).filter("ok").select("file_name")
    rows = parsed.rows.select("file_name", "row_idx", "header", "cells").join(complete, "file_name", "left_semi")
    inside = F.lit(True)
    for name, low, high in CORE.domains:
        inside = inside & F.col("features")[name].between(low, high)
    built = stage(S.build_requests(rows, S.DEFAULT_SOURCE)
                  .withColumn("refused", F.col("rejected") | ~F.coalesce(inside, F.lit(False))).drop("cells"), "upload-requests")
    return built.join(built.filter("refused").select("file_name").distinct(), "file_name", "left_anti").drop("refused")


def score_uploads(parsed: ParsedDrops, tm: PT.TrainedModel, log: PredictionLog, now: datetime) -> DataFrame:
    """Score every acceptable upload and append its rows to the log; returns the rows that this run has logged.

    Repeating a run logs no upload again, while a file uploaded again at a later time is a new upload.
    """
    part = run_partition(run_id_of(now))
    known = log.rows().filter((F.col("origin") == "upload") & (F.col("run") == part)).select("file_name").distinct()
    built = acceptable_uploads(parsed).join(known, "file_name", "left_anti")
    scored = score_built(tm, built).withColumnRenamed("row_idx", "item_idx")
    return log_scored(log, scored, "upload", part, tm, naive_time(now))


def score_upload(spark: SparkSession, drop_lines: DataFrame, file_name: str, tm: PT.TrainedModel,
                 log: PredictionLog, out_dir: str, now: datetime) -> DataFrame:
    """Score one uploaded CSV: require the features, score every row, log it and export it."""
    lines = drop_lines.filter(F.col("file_name") == file_name)
    listing = lines.select("file_name").distinct()
    parsed = parse_drops(listing, lines)
    need = Q.require_feature_columns(parsed).first()
    if need is None:
        raise ValueError(f"no such upload: {file_name}")
    if not need["ok"]:
        raise ValueError(f"missing required columns: {', '.join(need['missing'])}")
    built = S.build_requests(parsed.rows.select("file_name", "row_idx", "header", "cells"), S.DEFAULT_SOURCE) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    bad = built.filter("rejected").select("row_idx", "reason").orderBy("row_idx").first()
    if bad is not None:
        built.unpersist()
        raise ValueError(f"row {bad['row_idx']} cannot be scored: {bad['reason']}")
    scored = score_built(tm, built).persist(StorageLevel.MEMORY_AND_DISK)
    built.unpersist()
    part = f"{run_partition(run_id_of(now))}-{hashlib.sha1(file_name.encode()).hexdigest()[:12]}"   # of this upload
    if log.rows().filter((F.col("origin") == "upload") & (F.col("run") == part)).isEmpty():
        log_scored(log, scored.withColumnRenamed("row_idx", "item_idx"), "upload", part, tm, naive_time(now))
    result = S.attach_predictions(scored)
    sinks.overwrite_partitions(result.withColumn("run", F.lit(part)), f"{out_dir}/result", ["run"])
    saved = spark.read.parquet(f"{out_dir}/result").filter(F.col("run") == part)
    header = parsed.rows.select("header").first()["header"]
    names = [c for c in header if c != "reordered"] + ["reordered", "probability"]
    csv = saved.select(
        (F.col("row_idx") + 2).alias("line_no"),
        F.concat_ws(",", *[csv_cell(F.col("probability") if c == "probability" else
                                    F.try_element_at("cells", F.lit(c))) for c in names]).alias("line"))
    head = spark.createDataFrame([(1, ",".join(names))], "line_no long, line string")
    sinks.write_text_files(head.unionByName(csv).withColumn("file", F.lit(file_name)), f"{out_dir}/download",
                           ["file"], ["line_no"])
    scored.unpersist()
    return saved.select("row_idx", "cells", "reordered", "probability").orderBy("row_idx")


# ---- entry points over a data folder -------------------------------------------------


def _log(spark: SparkSession, data_dir: str, out_dir: str) -> PredictionLog:
    """The log of one job, with ids behind those of the folder's own log."""
    return PredictionLog(spark, f"{out_dir}/prediction_log", after=read_table(spark, data_dir, "prediction_log"))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def unscored_files_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unscored_files(S.good_file_names(file_grades_at(spark, data_dir)), S.ledger_names(_ledger(spark, data_dir)))


def mark_scored_at(spark: SparkSession, data_dir: str) -> DataFrame:
    names = S.ledger_names(_ledger(spark, data_dir))
    return S.mark_scored(names, S.unscored_files(S.good_file_names(file_grades_at(spark, data_dir)), names))


def scorable_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    good = S.by_output_file(good_rows_at(spark, data_dir))
    pending = S.unscored_files(good.select("file_name"), S.ledger_names(_ledger(spark, data_dir)))
    return S.scorable_rows(good, pending).select("file_name", "row_idx", "cells")


def build_requests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.build_requests(good_rows_at(spark, data_dir)).drop("cells")


def attach_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    built = S.build_requests(good_rows_at(spark, data_dir))
    return S.attach_predictions(score_built(PT.core_model_at(spark, data_dir), built))


def _score_files(spark: SparkSession, data_dir: str, now: datetime) -> tuple[str, DataFrame]:
    out = job_folder(spark, "score_files", data_dir, run_id_of(now))
    result = score_new_files(spark, S.by_output_file(good_rows_at(spark, data_dir)), _ledger(spark, data_dir),
                             PT.core_model_at(spark, data_dir), _log(spark, data_dir, out), out, now)
    return out, result


def score_new_files_at(spark: SparkSession, data_dir: str, now: datetime = SCORING_TIME) -> DataFrame:
    return _score_files(spark, data_dir, now)[1]


def scoring_run_summary_at(spark: SparkSession, data_dir: str, now: datetime = SCORING_TIME) -> DataFrame:
    out, result = _score_files(spark, data_dir, now)
    got = sinks.read_if_exists(spark, f"{out}/run_summary")
    if got is None:
        return S.run_summary(result)
    return got.filter(F.col("run") == run_partition(run_id_of(now))).select("file_name", "rows_scored", "positives")


def validate_requests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.validate_requests(read_table(spark, data_dir, "scoring_requests"))


def predict_batch_at(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "predict_batch", data_dir)
    return predict_batch(spark, read_table(spark, data_dir, "scoring_requests"), PT.core_model_at(spark, data_dir),
                         _log(spark, data_dir, out), out, "requests")


def prediction_log_append_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log after appending every accepted request item."""
    existing = read_table(spark, data_dir, "prediction_log")
    out = job_folder(spark, "predict_batch", data_dir)
    log = _log(spark, data_dir, out)
    predict_batch(spark, read_table(spark, data_dir, "scoring_requests"), PT.core_model_at(spark, data_dir), log, out, "requests")
    return existing.select(*PL.COLUMNS).unionByName(log.rows().select(*PL.COLUMNS))


def shared_prediction_log_at(spark: SparkSession, data_dir: str, now: datetime = SCORING_TIME) -> DataFrame:
    """The folder's prediction log after requests, uploads and new files have been scored into it.

    The history page as of ``now`` is then written from the same log.
    """
    out = job_folder(spark, "shared_log", data_dir, run_id_of(now))
    log = PredictionLog(spark, f"{out}/prediction_log")
    log.start_from(read_table(spark, data_dir, "prediction_log"))
    tm, parsed = PT.core_model_at(spark, data_dir), parsed_at(spark, data_dir, materialize=True)
    predict_batch(spark, read_table(spark, data_dir, "scoring_requests"), tm, log, out, "requests")
    score_uploads(parsed, tm, log, now)
    good = S.by_output_file(S.good_zone_rows(routed_rows(parsed)))
    score_new_files(spark, good, _ledger(spark, data_dir), tm, log, out, now)
    history_dashboard(log.rows(), now).write.mode("overwrite").parquet(f"{out}/dashboard")
    return log.rows().select("id", "origin", "request_id", "file_name", "item_idx", *PL.COLUMNS[1:])


def first_scorable_upload(spark: SparkSession, data_dir: str) -> str:
    """The first ``.csv`` drop (by name) that has every feature column and only buildable rows."""
    parsed = parsed_at(spark, data_dir)
    ok = Q.require_feature_columns(parsed).filter("ok").select("file_name")
    built = S.build_requests(parsed.rows.join(ok, "file_name", "left_semi"), S.DEFAULT_SOURCE)
    bad = built.filter("rejected").select("file_name").distinct()
    with_rows = parsed.files.filter(F.col("row_count") > 0).select("file_name")
    row = ok.join(with_rows, "file_name", "left_semi").join(bad, "file_name", "left_anti") \
        .agg(F.min("file_name")).first()
    if row is None or row[0] is None:
        raise ValueError("no drop file can be scored as an upload")
    return row[0]


def score_upload_at(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    name = file_name or first_scorable_upload(spark, data_dir)
    out = job_folder(spark, "upload", data_dir, name)
    return score_upload(spark, read_table(spark, data_dir, "drop_lines"), name, PT.core_model_at(spark, data_dir),
                        _log(spark, data_dir, out), out, SCORING_TIME)
