"""Training, storing and evaluating the reorder models.

``train_model`` runs the whole offline job for a profile: require columns,
assemble, split, scale, fit, evaluate and store.  The stored artifact is the
fitted pipeline (scaler stage, assembler, forest) plus a metadata record with
feature list, version and metrics.  Models are stored under a fingerprint of
the training input, so jobs that need "the model trained on this export"
fit it once and load it afterwards.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from restock.operators import training as T
from restock.operators.scoring import decide
from restock.profiles import CORE, EXTENDED, Profile, get_profile
from restock.session import workspace
from restock.sources.tables import read_table


class ModelNotFoundError(FileNotFoundError):
    """No stored model at the given path."""


@dataclass
class TrainedModel:
    profile: Profile
    model: PipelineModel
    meta: dict
    path: str


def input_fingerprint(df: DataFrame) -> str:
    """Row count and an order-independent hash sum of every row: identifies a training input."""
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return f"{int(r['n'])}-{int(r['h'] or 0) % (1 << 63):x}"


def save_model(model: PipelineModel, path: str, meta: dict) -> None:
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """Load a stored model; a path without one is an error."""
    try:
        stored = spark.read.text(f"{path}/metadata")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotFoundError(f"no stored model at {path}") from exc
    meta = json.loads(stored.first()[0])
    model = PipelineModel.load(f"{path}/pipeline")
    return TrainedModel(get_profile(meta["profile"]), model, meta, path)


def train_model(order_lines: DataFrame, profile: Profile, path: str) -> TrainedModel:
    """Fit, evaluate on the stratified hold-out and store a model for ``profile``."""
    split = T.stratified_split(T.assemble_rows(order_lines, profile))
    train, val = split.filter(~F.col("is_validation")), split.filter(F.col("is_validation"))
    model, fitted = T.fit_forest(train, profile)
    scored = T.class_one_probability(model, val).select("label", "p1").cache()
    try:
        n_val, correct = T.accuracy_counts(scored)
        auc = T.roc_auc(scored)
        report = T.classification_report(scored)
        n_train = train.count()
    finally:
        scored.unpersist()
    meta = {
        "profile": profile.name, "version": T.MODEL_VERSION[profile.name], "features": list(profile.features),
        "scaler": [{"feature": c, "mean": m, "scale": s} for c, m, s in fitted],
        "n_train": n_train, "n_val": n_val, "correct": correct,
        "accuracy": round(correct / n_val, 4) if n_val else None,
        "roc_auc": round(auc, 4) if auc is not None else None,
        "report": report,
    }
    save_model(model, path, meta)
    return TrainedModel(profile, model, meta, path)


_MEMO: dict[str, TrainedModel] = {}
# Part of every stored model's key; raised whenever training changes what it produces.
STORE_FORMAT = 3


def model_for(spark: SparkSession, order_lines: DataFrame, profile: Profile) -> TrainedModel:
    """The model trained on exactly this input: loaded when stored, else trained and stored."""
    key = f"{profile.name}-f{STORE_FORMAT}-{input_fingerprint(order_lines)}"
    path = f"{workspace(spark)}/restock/models/{key}"
    if path in _MEMO:
        return _MEMO[path]
    try:
        tm = load_model(spark, path)
    except ModelNotFoundError:
        tm = train_model(order_lines, profile, path)
    _MEMO[path] = tm
    return tm


def validation_scores(tm: TrainedModel, order_lines: DataFrame) -> DataFrame:
    rows = T.assemble_rows(order_lines, tm.profile)
    val = T.stratified_split(rows).filter(F.col("is_validation"))
    return T.class_one_probability(tm.model, val)


def score_rows(tm: TrainedModel, rows: DataFrame) -> DataFrame:
    """Add ``p1``, the unrounded class-1 probability, to rows holding the model's features."""
    return T.class_one_probability(tm.model, rows)


# ---- entry points over a data folder -------------------------------------------------


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def core_model_at(spark: SparkSession, data_dir: str) -> TrainedModel:
    return model_for(spark, _orders(spark, data_dir), CORE)


def train_core_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    m = core_model_at(spark, data_dir).meta
    return spark.createDataFrame([(m["n_train"], m["n_val"], m["accuracy"], m["roc_auc"])],
                                 "n_train long, n_val long, accuracy double, roc_auc double")


def train_extended_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_for(spark, _orders(spark, data_dir), EXTENDED).meta
    return spark.createDataFrame([(m["n_train"], m["n_val"], m["roc_auc"])],
                                 "n_train long, n_val long, roc_auc double")


def classification_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_for(spark, _orders(spark, data_dir), EXTENDED).meta
    return spark.createDataFrame([tuple(r) for r in m["report"]],
                                 "class_name string, precision double, recall double, f1 double, support long")


def eval_accuracy_at(spark: SparkSession, data_dir: str) -> DataFrame:
    m = core_model_at(spark, data_dir).meta
    return spark.createDataFrame([(m["n_val"], m["correct"], m["accuracy"])],
                                 "n_val long, correct long, accuracy double")


def eval_roc_auc_at(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    rows = []
    for p in (CORE, EXTENDED):
        m = model_for(spark, orders, p).meta
        rows.append((p.name, m["n_val"], m["roc_auc"]))
    return spark.createDataFrame(rows, "profile string, n_val long, roc_auc double")


def label_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _orders(spark, data_dir)
    return o.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reordered") == 1).alias("positives")) \
        .withColumn("positive_rate", F.try_divide(F.col("positives"), F.col("rows")).cast("double"))


def assemble_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.feature_vectors(T.assemble_rows(_orders(spark, data_dir), EXTENDED), EXTENDED)


def stratified_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the core split; the per-row assignment is written beside them."""
    from restock.session import job_folder
    split = T.stratified_split(T.assemble_rows(_orders(spark, data_dir), CORE))
    out = job_folder(spark, "split", data_dir)
    split.select("line_id", "label", "is_validation").write.mode("overwrite").parquet(f"{out}/assignment")
    a = spark.read.parquet(f"{out}/assignment")
    return a.groupBy("label").agg(F.count_if(~F.col("is_validation")).alias("n_train"),
                                  F.count_if(F.col("is_validation")).alias("n_val"))


def standard_scale_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler fitted on every core training row (the check's fit set)."""
    _, fitted = T.fit_scaler(T.assemble_rows(_orders(spark, data_dir), CORE), CORE.features)
    return spark.createDataFrame([(c, i, m, s) for i, (c, m, s) in enumerate(fitted)],
                                 "feature string, position int, mean double, scale double")


def forest_shape(tm: TrainedModel) -> tuple[int, int, int]:
    """Number of trees, deepest leaf and fewest training rows in a leaf, from the stored forest."""
    spark = SparkSession.getActiveSession()
    forest = tm.model.stages[-1]
    depth = max(t.depth for t in forest.trees)
    stage_dirs = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .option("recursiveFileLookup", "true").load(f"{tm.path}/pipeline/stages").select("path")
    data_files = [r.path for r in stage_dirs.collect() if "RandomForest" in r.path and "/data/" in r.path]
    nodes = spark.read.parquet(*data_files)
    held = F.aggregate("nodeData.impurityStats", F.lit(0.0), lambda total, weight: total + weight)    # weights of both classes
    min_leaf = nodes.filter(F.col("nodeData.leftChild") == -1).agg(F.min(held)).first()[0]
    return forest.getNumTrees, depth, round(min_leaf)


def fit_forest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    rows = []
    for p in (CORE, EXTENDED):
        n, d, leaf = forest_shape(model_for(spark, orders, p))
        rows.append((p.name, n, d, leaf))
    return spark.createDataFrame(rows, "profile string, num_trees int, max_depth_seen int, min_leaf_rows long")


def scorable_order_rows(order_lines: DataFrame) -> DataFrame:
    """One row per distinct line_id with non-null core features (repeats are identical)."""
    return T.assemble_rows(order_lines, CORE).dropDuplicates(["line_id"])


def score_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    return score_rows(core_model_at(spark, data_dir), scorable_order_rows(orders)) \
        .select("line_id", F.col("p1").alias("probability"))


def decide_reorder_at(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders(spark, data_dir)
    scored = score_rows(core_model_at(spark, data_dir), scorable_order_rows(orders))
    reordered, prob = decide(F.col("p1"))
    return scored.select("line_id", reordered.alias("reordered"), prob.alias("probability"))


def model_round_trip_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the freshly fitted model and with a copy loaded from storage."""
    orders = _orders(spark, data_dir)
    tm = core_model_at(spark, data_dir)
    loaded = load_model(spark, tm.path)
    rows = scorable_order_rows(orders)
    a = score_rows(tm, rows).select("line_id", F.col("p1").alias("p_saved"))
    b = score_rows(loaded, rows).select("line_id", F.col("p1").alias("p_loaded"))
    return a.join(b, "line_id").withColumn("version", F.lit(loaded.meta["version"]))
