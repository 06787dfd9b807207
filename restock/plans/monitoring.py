"""Monitoring reports and retraining over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import cells as C
from restock.operators import monitoring as M
from restock.operators import training as T
from restock.plans import train as PT
from restock.plans.ingest import file_quality_stats_at
from restock.plans.score import good_rows_at
from restock.profiles import CORE
from restock.session import job_folder, stage
from restock.sources.tables import read_table


def file_quality_trend_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.file_quality_trend(file_quality_stats_at(spark, data_dir), read_table(spark, data_dir, "drop_files"))


def prediction_drift_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.prediction_drift(read_table(spark, data_dir, "prediction_log"))


def feature_drift_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_drift(T.assemble_rows(read_table(spark, data_dir, "order_lines")),
                           read_table(spark, data_dir, "prediction_log"))


def predicted_vs_actual_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predicted_vs_actual(read_table(spark, data_dir, "prediction_log"), read_table(spark, data_dir, "order_lines"))


def repeated_log_batches_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.repeated_log_batches(read_table(spark, data_dir, "prediction_log"))


def labelled_good_rows(good: DataFrame) -> DataFrame:
    """Good-zone rows whose label reads as 0 or 1, in the layout of the labelled export."""
    def number(c: str):
        return C.to_number(F.try_element_at("cells", F.lit(c)))

    return good.select(F.xxhash64("file_name", "row_idx").alias("line_id"), *[number(c).alias(c) for c in CORE.features],
                       number(CORE.label).alias(CORE.label)).filter(F.col(CORE.label).isin(0.0, 1.0))


def retrain_from_drops(labelled: DataFrame, current: PT.TrainedModel, path: str) -> DataFrame:
    """Train a core model on ``labelled``, store it at ``path`` and compare it with ``current`` on its hold-out.

    The current model is only read.  Without labelled rows nothing is trained
    and both areas are null.
    """
    n_train, n_val, new_auc, current_auc = 0, 0, None, None
    if not labelled.isEmpty():
        new = PT.train_model(labelled, CORE, path)
        n_train, n_val, new_auc = new.meta["n_train"], new.meta["n_val"], new.meta["roc_auc"]
        area = T.roc_auc(PT.validation_scores(current, labelled))
        current_auc = None if area is None else round(area, 4)
    return labelled.sparkSession.createDataFrame(
        [(n_train, n_val, new_auc, current_auc)], "n_train long, n_val long, new_roc_auc double, current_roc_auc double")


def retrain_from_drops_at(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = stage(labelled_good_rows(good_rows_at(spark, data_dir)), "labelled-drops")
    return retrain_from_drops(labelled, PT.core_model_at(spark, data_dir), job_folder(spark, "retrained", data_dir))
