"""Rescoring the log, choosing a depth and expected reorders, on rows made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from restock.operators import forecast
from restock.operators import training as T
from restock.plans import model_review as R
from restock.plans import train as PT
from restock.profiles import CORE, EXTENDED
from restock.session import workspace


@pytest.fixture(scope="module")
def orders(spark):
    """Reorders are likelier after short gaps; every 40th line has no gap and the first 30 lines repeat."""
    rows = [(i, i % 7, (i * 5) % 24, None if i % 40 == 0 else float(i * 7 % 31), 1 + i % 20, 1 + i % 3, 1 + i % 5,
             int((i * 2654435761) % 1000 < 30 * (30 - i * 7 % 31))) for i in range(2000)]
    return spark.createDataFrame(
        rows + rows[:30], "line_id long, order_dow int, order_hour_of_day int, days_since_prior double, "
        "add_to_cart_order int, department_id int, aisle_id int, reordered int")


def _folder(spark):
    return f"{workspace(spark)}/restock/test-review/{uuid.uuid4().hex}"


def test_folds_are_equal_and_keep_classes(spark, orders):
    rows = T.assemble_rows(orders)
    folds = T.stratified_folds(rows, 3)
    sizes = folds.groupBy("label").pivot("fold", [0, 1, 2]).count().collect()
    assert len(sizes) == 2 and all(max(r[1:]) - min(r[1:]) <= 1 for r in sizes)
    again = T.stratified_folds(rows.repartition(5), 3)
    unique = F.col("line_id") >= 30
    assert folds.filter(unique).exceptAll(again.filter(unique)).isEmpty()


def test_depth_is_chosen_on_training_rows_and_stored(spark, orders):
    path = _folder(spark)
    rows = R.tune_depth(orders, CORE, path, depths=(2, 1)).collect()
    best = max(rows, key=lambda r: (r.mean_roc_auc, -r.max_depth))
    assert [r.max_depth for r in rows if r.chosen] == [best.max_depth]
    assert [r.holdout_roc_auc is not None for r in rows] == [r.chosen for r in rows]
    stored = PT.load_model(spark, path)
    assert stored.meta["max_depth"] == best.max_depth == max(t.depth for t in stored.model.stages[-1].trees)
    assert T.roc_auc(PT.validation_scores(stored, orders)) == pytest.approx(best.holdout_roc_auc)


def test_rescored_log_counts_changed_decisions(spark, orders):
    tm = PT.train_model(orders, CORE, _folder(spark))
    log = spark.createDataFrame(
        [(1, (1, 9, 1.0), 0, 0.2, "v1"), (2, (1, 9, 1.0), 1, 0.9, "v1"), (3, (1, 9, 1.0), 1, 0.7, "v1"),
         (4, (1, 9, 30.0), 0, 0.1, "v1"), (5, (1, None, 1.0), 1, 0.8, "v1"), (6, None, 1, 0.8, "v2")],
        "id long, input_features struct<order_dow int, order_hour_of_day int, days_since_prior double>, "
        "prediction_result int, probability double, model_version string")
    path = _folder(spark)
    got = {(r.model_version, r.prediction_result): r for r in R.rescore_history(log, tm, path).collect()}
    written = {r.id: r for r in spark.read.parquet(path).collect()}
    assert set(written) == {1, 2, 3, 4}
    assert written[1].new_probability == written[2].new_probability > 0.5 > written[4].new_probability
    assert [tuple(got["v1", k])[2:5] for k in (0, 1)] == [(2, 2, 1), (3, 2, 0)]
    assert got["v1", 1].mean_logged_probability == pytest.approx(0.8)
    assert got["v1", 1].mean_new_probability == pytest.approx(written[2].new_probability)
    assert tuple(got["v2", 1])[2:] == (1, 0, 0, None, None)
    assert R.rescore_history(log.limit(0), tm, _folder(spark)).count() == 0


def test_expected_reorders_add_up(spark, orders):
    tm = PT.train_model(orders, EXTENDED, _folder(spark))
    got = forecast.expected_reorders(orders, tm.model).collect()
    plain = {}
    scores = {r.line_id: r.p1 for r in PT.score_rows(tm, T.assemble_rows(orders, EXTENDED)).collect()}
    for r in orders.distinct().collect():
        sums = plain.setdefault((r.department_id, r.aisle_id), [0, 0, 0.0, 0])
        sums[0] += 1
        sums[1] += r.line_id not in scores
        sums[2] += scores.get(r.line_id, 0.0)
        sums[3] += r.reordered if r.line_id in scores else 0
    assert {(r.department_id, r.aisle_id): list(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in plain.items()}
    none_known = forecast.expected_reorders(orders.filter("days_since_prior is null"), tm.model).agg(
        F.sum("expected_reorders"), F.sum("actual_reorders"), F.sum("unscored")).first()
    assert tuple(none_known) == (0.0, 0, 50)
