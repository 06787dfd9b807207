"""What a reorder model says of rows at hand: the whole prediction log again, and the stock that aisles will need."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.scoring import decide
from restock.operators.training import class_one_probability, feature_rows
from restock.profiles import CORE, EXTENDED


def rescored_log(log: DataFrame, model: PipelineModel) -> DataFrame:
    """Each log row without a null feature, with its logged result and probability and those of ``model``.

    Rows are scored where they lie, without a shuffle.
    """
    rows = log.select("id", "model_version", "prediction_result", "probability",
                      *[F.col("input_features")[c].cast("double").alias(c) for c in CORE.features])
    known = rows.dropna(subset=list(CORE.features)).withColumnRenamed("probability", "logged_probability")
    positive, _ = decide(F.col("p1"))
    return class_one_probability(model, known).select(
        "id", "model_version", "prediction_result", "logged_probability", positive.cast("int").alias("new_result"),
        F.col("p1").alias("new_probability"))


def changed_decisions(log: DataFrame, rescored: DataFrame) -> DataFrame:
    """Per model version and logged result: log rows, those scored again, and those whose result changed.

    ``rescored`` is what ``rescored_log`` made of ``log``.  Both mean
    probabilities are over the rows scored again.
    """
    group = ["model_version", "prediction_result"]
    complete = F.lit(True)
    for c in CORE.features:
        complete = complete & F.col("input_features")[c].isNotNull()
    unscored = log.filter(~complete).select(*group)
    return rescored.unionByName(unscored, allowMissingColumns=True).groupBy(*group).agg(
        F.count(F.lit(1)).alias("log_rows"), F.count("new_result").alias("scored"),
        F.count_if(F.col("new_result") != F.col("prediction_result")).alias("changed"),
        F.avg("logged_probability").alias("mean_logged_probability"),
        F.avg("new_probability").alias("mean_new_probability"))


def expected_reorders(order_lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Per department and aisle: order lines, those that cannot be scored, expected and actual reorders.

    ``model`` takes the extended features.  Repeated rows of a line count
    once.  A line with a null feature cannot be scored and adds to neither
    kind of reorders.
    """
    names = list(EXTENDED.features)
    lines = feature_rows(order_lines, EXTENDED).dropDuplicates(["line_id"])
    complete = F.lit(True)
    for c in names:
        complete = complete & F.col(c).isNotNull()
    # Every line goes through the model once; what it says of the gaps filled here is not used.
    scored = class_one_probability(model, lines.withColumn("complete", complete).fillna(0.0, names))
    counted = F.col("complete")
    return scored.groupBy(F.col("department_id").cast("int").alias("department_id"), F.col("aisle_id").cast("int").alias("aisle_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~counted).alias("unscored"),
        F.sum(F.when(counted, F.col("p1")).otherwise(0.0)).alias("expected_reorders"),
        F.count_if(counted & (F.col("label") == 1)).alias("actual_reorders"))
