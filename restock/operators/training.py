"""Training set preparation, the reorder forest and its evaluation.

* ``assemble_rows`` selects a profile's features (as doubles) and label;
  rows with a null feature are left out, repeated rows stay.
* ``stratified_split`` holds out ceil(20%) of rows with exact class quotas.
  Membership is a seeded hash order inside each class, positioned with a
  range-partitioned global order so neither class goes to one task.
* ``fit_scaler`` computes mean and population deviation on the fit set and
  freezes them into a SQL stage, so the scaler is saved, loaded and applied
  with the model.
* ``fit_forest`` is MLlib's random forest with the profile's settings.  Of a
  large export it learns from weighted rows, each standing for some that agree
  in all features and the label, so every row counts but few are kept apart.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.ordinal import global_positions
from restock.profiles import CORE, EXTENDED, Profile
from restock.session import stage

SEED = 42
VALIDATION_SHARE = 0.2
ROWS_APART = 250_000      # training rows up to which each is learned from on its own
TASK_ROWS = 100_000       # weighted rows in one task; MLlib keeps half a kilobyte for each


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int
    max_depth: int
    min_leaf_rows: int
    features_per_split: str
    max_bins: int = 136       # at least the largest id domain (134 aisles) so every id can split


FOREST = {
    "core": ForestSettings(num_trees=100, max_depth=6, min_leaf_rows=5, features_per_split="1"),
    "extended": ForestSettings(num_trees=100, max_depth=8, min_leaf_rows=10, features_per_split="2"),
}
MODEL_VERSION = {"core": "v1.0", "extended": "1.0.0"}

# Where each model feature comes from in the labelled export.
SOURCE_COLUMN = {"days_since_prior_order": "days_since_prior"}


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> None:
    """Fail naming, in declared order, the required columns the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def feature_rows(order_lines: DataFrame, profile: Profile = CORE) -> DataFrame:
    """line_id, the profile's features as doubles (named as in the profile) and label; nulls stay."""
    require_columns(order_lines, [SOURCE_COLUMN.get(c, c) for c in profile.features] + [profile.label])
    feats = [F.col(SOURCE_COLUMN.get(c, c)).cast("double").alias(c) for c in profile.features]
    return order_lines.select("line_id", *feats, F.col(profile.label).cast("int").alias("label"))


def assemble_rows(order_lines: DataFrame, profile: Profile = CORE) -> DataFrame:
    """The rows that a model can learn from: those of ``feature_rows`` without a null feature."""
    return feature_rows(order_lines, profile).dropna(subset=list(profile.features))


def feature_vectors(rows: DataFrame, profile: Profile = CORE) -> DataFrame:
    """One row per training row: the feature values as an ordered double array, and the label."""
    return rows.select("line_id", F.array(*[F.col(c) for c in profile.features]).alias("features"), "label")


def class_quotas(counts: dict[int, int], share: float = VALIDATION_SHARE) -> dict[int, int]:
    """Validation rows per class: ceil(share × n) shared by largest remainder, ties to the smaller label.

    A class with at least two rows keeps at least one row on each side.
    """
    n = sum(counts.values())
    if n == 0:
        return {}
    v = math.ceil(Fraction(str(share)) * n)
    base = {k: (v * c) // n for k, c in counts.items()}
    rest = v - sum(base.values())
    order = sorted(counts, key=lambda k: (-((v * counts[k]) % n), k))
    for k in order[:rest]:
        base[k] += 1
    for k, c in counts.items():
        if c >= 2 and base[k] == 0:
            donor = max((j for j in base if base[j] > 1), key=lambda j: base[j], default=None)
            if donor is not None:
                base[donor] -= 1
                base[k] = 1
        if c >= 2 and base[k] == c:
            taker = max((j for j in base if counts[j] - base[j] > 1), key=lambda j: counts[j] - base[j], default=None)
            if taker is not None:
                base[k] -= 1
                base[taker] += 1
    return base


def stratified_split(rows: DataFrame, share: float = VALIDATION_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``is_validation``: exact class quotas, seeded uniform choice inside each class."""
    counts = {int(r["label"]): int(r["count"]) for r in rows.groupBy("label").count().collect()}
    quotas = class_quotas(counts, share)
    key = F.xxhash64(F.lit(seed), F.lit("split"), F.col("line_id"))
    ranked = global_positions(rows.withColumn("_key", key), ["label", "_key", "line_id"], "_pos")
    offset = quota = None
    start = 0
    for label in sorted(counts):
        cond = F.col("label") == label
        offset = F.when(cond, F.lit(start)) if offset is None else offset.when(cond, F.lit(start))
        quota = F.when(cond, F.lit(quotas[label])) if quota is None else quota.when(cond, F.lit(quotas[label]))
        start += counts[label]
    if offset is None:
        return rows.withColumn("is_validation", F.lit(False))
    return ranked.withColumn("is_validation", (F.col("_pos") - offset) < quota).drop("_key", "_pos")


def stratified_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, 0 to folds - 1: a seeded choice with equal sizes and equal class shares, give or take a row."""
    key = F.xxhash64(F.lit(seed), F.lit("fold"), F.col("line_id"))
    ranked = global_positions(rows.withColumn("_key", key), ["label", "_key", "line_id"], "_pos")
    return ranked.withColumn("fold", F.pmod("_pos", F.lit(folds)).cast("int")).drop("_key", "_pos")


def fit_scaler(train: DataFrame, features: tuple[str, ...]) -> tuple[SQLTransformer, list[tuple[str, float, float]]]:
    """Mean and population deviation (1 when 0) per feature, frozen into a SQL stage."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    r = train.agg(*aggs).first()
    fitted = []
    for i, c in enumerate(features):
        mean = float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0
        sd = float(r[f"s{i}"]) if r[f"s{i}"] is not None else 0.0
        fitted.append((c, mean, sd if sd > 0 else 1.0))
    exprs = ", ".join(
        f"(`{c}` - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS `{c}__z`" for c, m, s in fitted)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"), fitted


def forest_pipeline(scaler: SQLTransformer, profile: Profile, seed: int = SEED, max_depth: int | None = None) -> Pipeline:
    """Scaler, assembler and forest of weighted rows with the profile's settings, or with another depth limit."""
    s = FOREST[profile.name]
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in profile.features], outputCol="features_vec",
                                handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="features_vec", labelCol="label", weightCol="weight", numTrees=s.num_trees,
                                    maxDepth=max_depth or s.max_depth, minInstancesPerNode=s.min_leaf_rows,
                                    featureSubsetStrategy=s.features_per_split, maxBins=s.max_bins, seed=seed)
    return Pipeline(stages=[scaler, assembler, forest])


def weighted_rows(train: DataFrame, profile: Profile, apart: int = ROWS_APART) -> DataFrame:
    """The training rows with their ``weight``, 1 each if there are at most ``apart``.

    Of more rows, those that agree in all features and the label are put
    together in bundles of equal weight.  A bundle stands for no more rows than
    it takes to have about ``apart`` bundles, so that the forest's trees still
    draw many times from a frequent combination.
    """
    size = -(-train.count() // apart)
    if size <= 1:
        return train.withColumn("weight", F.lit(1.0))
    keys = [*profile.features, "label"]
    bundles = F.ceil(F.col("n") / size)
    rows = stage(train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                 .select(*keys, (F.col("n") / bundles).alias("weight"),
                         F.explode(F.sequence(F.lit(1).cast("long"), bundles)).alias("bundle")), "training-rows")
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    return rows.repartition(tasks, *keys, "bundle")


def fit_forest(train: DataFrame, profile: Profile, max_depth: int | None = None
               ) -> tuple[PipelineModel, list[tuple[str, float, float]]]:
    """Scaler and forest fitted on these rows alone, and the scaler's values as ``fit_scaler`` gives them."""
    scaler, fitted = fit_scaler(train, profile.features)
    return forest_pipeline(scaler, profile, max_depth=max_depth).fit(weighted_rows(train, profile)), fitted


def class_one_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows; ``p1`` is the unrounded class-1 probability."""
    scored = model.transform(rows)
    extra = [c for c in scored.columns if c not in rows.columns]
    return scored.withColumn("p1", vector_to_array("probability").getItem(1)).drop(*extra)


def accuracy_counts(scored: DataFrame) -> tuple[int, int]:
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if((F.col("p1") > 0.5).cast("int") == F.col("label")).alias("ok")).first()
    return int(r["n"]), int(r["ok"] or 0)


def roc_auc(scored: DataFrame) -> float | None:
    """Area under ROC of ``p1`` (ties count half); None with fewer than two classes."""
    labels = scored.agg(F.countDistinct("label")).first()[0]
    if labels < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col("p1"), F.col("label").cast("double"))))


def classification_report(scored: DataFrame) -> list[tuple]:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    Works from the four confusion counts; a ratio with a zero denominator is 0.
    """
    cells = {(int(r["label"]), int(r["pred"])): int(r["n"]) for r in
             scored.groupBy("label", (F.col("p1") > 0.5).cast("int").alias("pred"))
                   .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(cells.values())
    out = []
    per = []
    for label, name in ((0, "Not Reordered"), (1, "Reordered")):
        tp = cells.get((label, label), 0)
        predicted = sum(v for (a, b), v in cells.items() if b == label)
        support = sum(v for (a, b), v in cells.items() if a == label)
        p = tp / predicted if predicted else 0.0
        r = tp / support if support else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        per.append((p, r, f, support))
        out.append((name, p, r, f, support))
    correct = cells.get((0, 0), 0) + cells.get((1, 1), 0)
    out.append(("accuracy", None, None, correct / total if total else 0.0, total))
    out.append(("macro avg", sum(x[0] for x in per) / 2, sum(x[1] for x in per) / 2,
                sum(x[2] for x in per) / 2, total))
    w = [x[3] / total if total else 0.0 for x in per]
    out.append(("weighted avg", sum(a * x[0] for a, x in zip(w, per)), sum(a * x[1] for a, x in zip(w, per)),
                sum(a * x[2] for a, x in zip(w, per)), total))
    return out


__all__ = ["CORE", "EXTENDED"]
