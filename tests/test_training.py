"""Split, scaling, forest and metrics on generated order rows with planted signal."""

import uuid

import pytest
from pyspark.sql import functions as F

from restock.operators import training as T
from restock.plans import train as PT
from restock.profiles import CORE
from restock.session import workspace


def _orders(spark, n=3000):
    # Generated rows: reorders are likely with short gaps and in the morning.
    rows = []
    for i in range(n):
        gap = float((i * 7) % 31)
        hour = (i * 5) % 24
        dow = i % 7
        score = (30 - gap) / 30 * 0.7 + (0.3 if hour < 12 else 0.0)
        label = 1 if ((i * 2654435761) % 1000) / 1000 < score else 0
        rows.append((i, i // 3, i % 97, dow, hour, None if i % 50 == 0 else gap, 1 + i % 20, 1 + i % 21,
                     1 + i % 134, label))
    rows += rows[:30]   # repeated export rows
    schema = ("line_id long, order_id long, user_id long, order_dow int, order_hour_of_day int, "
              "days_since_prior double, add_to_cart_order int, department_id int, aisle_id int, reordered int")
    return spark.createDataFrame(rows, schema)


def test_class_quotas_largest_remainder():
    assert T.class_quotas({0: 7158, 1: 10170}) == {0: 1432, 1: 2034}
    assert sum(T.class_quotas({0: 3, 1: 4}).values()) == 2
    q = T.class_quotas({0: 2, 1: 98})
    assert q[0] >= 1 and sum(q.values()) == 20


def test_split_is_exact_and_keeps_classes(spark):
    rows = T.assemble_rows(_orders(spark), CORE)
    n = rows.count()
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    split = T.stratified_split(rows)
    got = {r.label: (r.n_train, r.n_val) for r in split.groupBy("label").agg(
        F.count_if(~F.col("is_validation")).alias("n_train"), F.count_if("is_validation").alias("n_val")).collect()}
    assert sum(v for _, v in got.values()) == -(-n // 5)
    assert got == {k: (counts[k] - q, q) for k, q in T.class_quotas(counts).items()}
    again = T.stratified_split(rows.repartition(7))
    a = sorted(r.line_id for r in split.filter("is_validation").collect())
    b = sorted(r.line_id for r in again.filter("is_validation").collect())
    assert a == b


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stage, fitted = T.fit_scaler(df, ("a", "b"))
    assert fitted == [("a", 2.0, 1.0), ("b", 5.0, 1.0)]
    out = stage.transform(df).select("a__z", "b__z").collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_forest_learns_and_round_trips(spark):
    orders = _orders(spark)
    path = f"{workspace(spark)}/restock/test-models/{uuid.uuid4().hex}"
    tm = PT.train_model(orders, CORE, path)
    m = tm.meta
    assert m["n_train"] + m["n_val"] == T.assemble_rows(orders, CORE).count()
    assert m["roc_auc"] >= 0.62 and m["accuracy"] >= 0.58
    n, depth, leaf = PT.forest_shape(tm)
    assert n == 100 and depth <= 6 and leaf >= 5
    rows = PT.scorable_order_rows(orders)
    a = {r.line_id: r.p1 for r in PT.score_rows(tm, rows).collect()}
    b = {r.line_id: r.p1 for r in PT.score_rows(PT.load_model(spark, path), rows).collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())
    with pytest.raises(PT.ModelNotFoundError):
        PT.load_model(spark, path + "-missing")


def test_metrics_on_fixed_scores(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.5), (0, 0.6)], "label int, p1 double")
    n, ok = T.accuracy_counts(scored)
    assert (n, ok) == (6, 3)
    # Positives 0.9, 0.4, 0.5 against negatives 0.4, 0.1, 0.6, ties counting half.
    assert T.roc_auc(scored) == pytest.approx((3 + 1.5 + 2) / 9)
    assert T.roc_auc(scored.filter("label = 1")) is None
    rep = {r[0]: r for r in T.classification_report(scored)}
    assert rep["Reordered"][4] == 3 and rep["accuracy"][3] == pytest.approx(0.5)
    with pytest.raises(ValueError):
        T.assemble_rows(scored, CORE)


def test_rows_that_agree_are_learned_from_together(spark):
    train = T.assemble_rows(_orders(spark), CORE)
    copies = train.crossJoin(spark.range(40)).drop("id")
    rows = T.weighted_rows(copies, CORE, apart=5_000)
    assert rows.count() < 5_000 + train.count()
    keys = [*CORE.features, "label"]
    weights = {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*keys).agg(F.sum("weight")).collect()}
    counts = {tuple(r)[:-1]: r[-1] for r in copies.groupBy(*keys).count().collect()}
    assert {key: round(weight, 6) for key, weight in weights.items()} == counts
    assert T.weighted_rows(train, CORE).agg(F.count("*"), F.sum("weight")).first() == (train.count(), train.count())
