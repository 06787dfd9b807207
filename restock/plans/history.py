"""History page jobs over the prediction log, as entry points over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import display
from restock.operators import history as H
from restock.session import job_folder
from restock.sources import sinks
from restock.sources.tables import read_table

# The page is checked as of the end of the log's last day.
PAGE_NOW = datetime(2026, 3, 31, 23, 59, 59, 999999)
# A one-week slice of the scheduled history of the "no known user" id.
FILTER_USER = 0
FILTER_START = datetime(2026, 2, 1, 0, 0, 0)
FILTER_END = datetime(2026, 2, 7, 23, 59, 59, 999999)
FILTER_SOURCE = "scheduled"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def filter_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.filter_predictions(_log(spark, data_dir), FILTER_USER, FILTER_START, FILTER_END, FILTER_SOURCE)


def latest_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_predictions(_log(spark, data_dir)).select(
        "rank", "id", "user_id", "prediction_result", "probability", "source", "model_version", "created_at")


def prediction_kpis_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.prediction_kpis(H.latest_predictions(_log(spark, data_dir)))


def daily_reorder_rate_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_reorder_rate(H.latest_predictions(_log(spark, data_dir)))


def predictions_by_date_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.predictions_by_date(_log(spark, data_dir), FILTER_START.date(), FILTER_END.date(), source="webapp")


def clean_prediction_log_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log stored by day, each prediction once although its batch was retried."""
    return H.store_by_day(H.without_repeated_batches(_log(spark, data_dir)), job_folder(spark, "clean_log", data_dir))


def history_dashboard_at(spark: SparkSession, data_dir: str, now: datetime = PAGE_NOW, user_id: int | None = None,
                         source: str = "all") -> DataFrame:
    """The page as of ``now``; also writes the page rows as a headed CSV download."""
    log = _log(spark, data_dir)
    start, end = H.page_window(now)
    page = H.latest_predictions(H.filter_predictions(log, user_id, start, end, source))
    out = job_folder(spark, "history", data_dir, now.isoformat(), str(user_id), source)
    sinks.write_text_files(H.history_csv_lines(page).withColumn("file", F.lit("page")),
                           f"{out}/page_csv", ["file"], ["line_no"])
    return H.history_dashboard(log, now, user_id, source)


def history_dashboard_source_filter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of the scheduled predictions for no known user."""
    return history_dashboard_at(spark, data_dir, PAGE_NOW, FILTER_USER, FILTER_SOURCE)


def history_export_csv_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest log rows (no filters, limit 500) as headed CSV lines, also written as one file."""
    lines = H.history_csv_lines(H.latest_predictions(_log(spark, data_dir)))
    out = job_folder(spark, "history", data_dir, "export")
    sinks.write_text_files(lines.withColumn("file", F.lit("latest")), f"{out}/latest_csv", ["file"], ["line_no"])
    return lines


def json_fields_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.json_fields(_log(spark, data_dir))


def time_fields_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.time_fields(_log(spark, data_dir))


def display_labels_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.display_labels(_log(spark, data_dir))
