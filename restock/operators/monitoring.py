"""Watching the service over time: drop quality, logged predictions, feature drift and repeated batches.

Every report aggregates before it joins, so what is joined has one row per
day, feature value, customer or batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.profiles import CORE

NO_USER = 0


def file_quality_trend(stats: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Per arrival day: files, their rows and the share of invalid rows (0 on a day without rows)."""
    daily = stats.join(drop_files.select("file_name", F.to_date("arrived_at").alias("date")), "file_name") \
        .groupBy("date").agg(F.count(F.lit(1)).alias("files"), F.sum("rows_total").alias("rows_total"),
                             F.sum("rows_invalid").alias("rows_invalid"))
    share = F.coalesce(F.try_divide(F.col("rows_invalid").cast("double"), F.col("rows_total").cast("double")), F.lit(0.0))
    return daily.withColumn("invalid_share", share)


def prediction_drift(log: DataFrame) -> DataFrame:
    """Per day and model version: predictions, their mean probability and the share of positive ones."""
    return log.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("probability").alias("mean_probability"),
        (F.count_if(F.col("prediction_result") == 1) / F.count(F.lit(1))).alias("positive_share"))


def _value_counts(rows: DataFrame, count_name: str) -> DataFrame:
    """(feature, value, count) of whole feature values; distinct combinations are counted before they are spread out."""
    whole = [F.floor(F.col(c)).cast("int").alias(c) for c in CORE.features]
    combined = rows.select(*whole).groupBy(*CORE.features).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CORE.features])
    return combined.select(F.explode(pairs).alias("p"), "n").groupBy("p.feature", "p.value").agg(F.sum("n").alias(count_name))


def feature_drift(training: DataFrame, log: DataFrame) -> DataFrame:
    """How often each feature value was trained on and asked for, and the distance of the two distributions.

    ``training`` holds the core features; rows of ``log`` with a null feature
    are left out.  The distance is half the sum of absolute differences
    between the shares: 0 for equal distributions, 1 for disjoint ones.
    """
    logged = log.select(*[F.col("input_features")[c].alias(c) for c in CORE.features]).dropna()
    feature = Window.partitionBy("feature")           # a feature has a few dozen values
    both = _value_counts(training, "training_rows").join(_value_counts(logged, "logged_rows"), ["feature", "value"], "full") \
        .fillna(0, ["training_rows", "logged_rows"])
    for side in ("training", "logged"):
        share = F.try_divide(F.col(f"{side}_rows"), F.sum(f"{side}_rows").over(feature)).cast("double")
        both = both.withColumn(f"{side}_share", F.coalesce(share, F.lit(0.0)))
    apart = F.abs(F.col("training_share") - F.col("logged_share"))
    return both.withColumn("distance", F.sum(apart).over(feature) / 2)


def predicted_vs_actual(log: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per known customer with predictions and orders: what was predicted and how often lines were reorders.

    Repeated rows of an order line count once.
    """
    predicted = log.filter(F.col("user_id") != NO_USER).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("probability").alias("mean_probability"),
        (F.count_if(F.col("prediction_result") == 1) / F.count(F.lit(1))).alias("positive_share"))
    lines = order_lines.groupBy("line_id", "user_id").agg(F.max("reordered").alias("reordered"))
    actual = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), (F.count_if(F.col("reordered") == 1) / F.count(F.lit(1))).alias("reordered_share"))
    return predicted.join(actual, "user_id")


def repeated_log_batches(log: DataFrame) -> DataFrame:
    """Batches (rows of one ``created_at``) that hold the same rows as an earlier batch.

    Rows are compared by user, features, result and probability.  A batch is
    known by its row count and two sums of row hashes, so its rows need
    neither sorting nor collecting.
    """
    features = [F.col("input_features")[c] for c in CORE.features]
    values = ["user_id", *features, *[f.isNull() for f in features], "prediction_result", "probability"]

    def total(salt: int):
        return F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)"))

    batches = log.filter(F.col("created_at").isNotNull()).groupBy("created_at").agg(
        F.count(F.lit(1)).alias("row_count"), total(1).alias("sum_a"), total(2).alias("sum_b"))
    same = ["row_count", "sum_a", "sum_b"]
    first = batches.groupBy(*same).agg(F.min("created_at").alias("first_created_at"))
    return batches.join(first, same).filter(F.col("created_at") > F.col("first_created_at")) \
        .select("created_at", "row_count", "first_created_at")
