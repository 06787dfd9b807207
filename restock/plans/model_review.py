"""Judging models around a release: which depth to use, which logged decisions would change, which stock to expect."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import forecast
from restock.operators import training as T
from restock.plans import train as PT
from restock.profiles import CORE, EXTENDED, Profile
from restock.session import job_folder, stage
from restock.sources.tables import read_table

DEPTHS = (4, 6, 8, 10)
FOLDS = 3
FITS_AT_ONCE = 4


def fold_areas(train: DataFrame, profile: Profile, depths: tuple[int, ...], folds: int = FOLDS) -> dict[int, float | None]:
    """Per depth the mean area under the ROC curve over the folds, each judged by a forest of the other folds.

    A fold with a single class has no area and is left out; without any area
    the mean is None.
    """
    rows = stage(T.stratified_folds(train, folds), "folds")

    def area(job: tuple[int, int]) -> float | None:
        depth, fold = job
        model, _ = T.fit_forest(rows.filter(F.col("fold") != fold), profile, depth)
        return T.roc_auc(T.class_one_probability(model, rows.filter(F.col("fold") == fold)))

    jobs = [(depth, fold) for depth in depths for fold in range(folds)]
    with ThreadPool(FITS_AT_ONCE) as pool:           # small fits leave most of a cluster idle
        areas = dict(zip(jobs, pool.map(inheritable_thread_target(rows.sparkSession)(area), jobs)))
    means = {}
    for depth in depths:
        known = [areas[depth, fold] for fold in range(folds) if areas[depth, fold] is not None]
        means[depth] = sum(known) / len(known) if known else None
    return means


def tune_depth(order_lines: DataFrame, profile: Profile, path: str, depths: tuple[int, ...] = DEPTHS) -> DataFrame:
    """Choose a forest's depth by cross-validation, store its model at ``path`` and judge it on the hold-out.

    The hold-out is that of ``train.train_model`` and takes no part in the
    choice.  One row per depth; equal means choose the smaller depth.
    """
    split = stage(T.stratified_split(T.assemble_rows(order_lines, profile)), "tuning-split")
    train, held_out = split.filter("not is_validation"), split.filter("is_validation")
    means = fold_areas(train, profile, depths)
    best = min(depths, key=lambda depth: (-(means[depth] or 0.0), depth))
    model, fitted = T.fit_forest(train, profile, best)
    area = T.roc_auc(T.class_one_probability(model, held_out))
    PT.save_model(model, path, {
        "profile": profile.name, "version": T.MODEL_VERSION[profile.name], "features": list(profile.features),
        "scaler": [{"feature": c, "mean": m, "scale": s} for c, m, s in fitted],
        "max_depth": best, "mean_roc_auc": means[best], "holdout_roc_auc": area})
    return order_lines.sparkSession.createDataFrame(
        [(depth, means[depth], depth == best, area if depth == best else None) for depth in depths],
        "max_depth int, mean_roc_auc double, chosen boolean, holdout_roc_auc double")


def rescore_history(log: DataFrame, tm: PT.TrainedModel, path: str) -> DataFrame:
    """Score the log again with ``tm``, write each scored row to ``path`` and count the decisions that would change.

    The log is only read.
    """
    rescored = forecast.rescored_log(log, tm.model)
    rescored.write.mode("overwrite").parquet(path)
    return forecast.changed_decisions(log, log.sparkSession.read.schema(rescored.schema).parquet(path))


# ---- entry points over a data folder -------------------------------------------------


def tune_core_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_depth(read_table(spark, data_dir, "order_lines"), CORE, job_folder(spark, "tuned_core_model", data_dir))


def rescore_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return rescore_history(read_table(spark, data_dir, "prediction_log"), PT.core_model_at(spark, data_dir),
                           job_folder(spark, "rescored_log", data_dir))


def expected_reorders_by_aisle_at(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "order_lines")
    return forecast.expected_reorders(orders, PT.model_for(spark, orders, EXTENDED).model)
