"""Monitoring reports on small logs made up for the tests, with results worked out by hand."""

from datetime import date, datetime

import pytest
from restock.operators import monitoring as M

LOG = ("id long, user_id long, input_features struct<order_dow:int,order_hour_of_day:int,days_since_prior:double>, "
       "prediction_result int, probability double, source string, model_version string, created_at timestamp_ntz")


def log_of(spark, *rows):
    """Rows given as (user, features, result, probability, time)."""
    return spark.createDataFrame([(i, user, features, result, p, "webapp", "v1.0", at)
                                  for i, (user, features, result, p, at) in enumerate(rows, 1)], LOG)


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2026, 1, day, hour, minute)


def test_batches_logged_again_are_found(spark):
    a, b = (7, (1, 2, 3.0), 1, 0.7), (8, (1, 2, 3.0), 0, 0.2)
    log = log_of(spark, (*a, at(1)), (*b, at(1)), (*a, at(1)),
                 (*a, at(2)), (*a, at(2)), (*b, at(2)),            # the same rows in another order
                 (*a, at(3)), (*b, at(3)),                         # only a part
                 (*a, at(4)), (*b, at(4)), (*b, at(4)),            # another row repeats
                 (7, (None, 5, 1.0), 1, 0.7, at(5)), (7, (5, None, 1.0), 1, 0.7, at(6)), (*a, None))
    got = [tuple(r) for r in M.repeated_log_batches(log).collect()]
    assert got == [(at(2), 3, at(1))]


def test_feature_distance_spans_equal_to_disjoint(spark):
    training = spark.createDataFrame([(0, 5, 7.5), (1, 5, 7.0)], "order_dow int, order_hour_of_day int, days_since_prior double")
    log = log_of(spark, (1, (0, 9, 7.0), 1, 0.5, at(1)), (1, (0, 9, None), 1, 0.5, at(1)))
    got = {(r.feature, r.value): r for r in M.feature_drift(training, log).collect()}
    assert {k: r.distance for k, r in got.items()} == {
        ("order_dow", 0): 0.5, ("order_dow", 1): 0.5, ("order_hour_of_day", 5): 1.0, ("order_hour_of_day", 9): 1.0,
        ("days_since_prior", 7): 0.0}
    assert (got["order_dow", 1].training_rows, got["order_dow", 1].logged_rows) == (1, 0)


def test_repeated_order_lines_count_once(spark):
    log = log_of(spark, (1, (0, 0, 0.0), 1, 0.5, None), (1, (0, 0, 0.0), 0, 0.25, at(1)), (0, (0, 0, 0.0), 1, 0.9, at(1)),
                 (3, (0, 0, 0.0), 1, 0.9, at(1)))
    lines = spark.createDataFrame([(10, 1, 1), (10, 1, 1), (11, 1, 0), (12, 0, 1), (13, 2, 1)],
                                  "line_id long, user_id long, reordered int")
    assert [tuple(r) for r in M.predicted_vs_actual(log, lines).collect()] == [(1, 2, 0.375, 0.5, 2, 0.5)]


def test_a_day_without_rows_has_no_invalid_share(spark):
    stats = spark.createDataFrame([("a.csv", 10, 1), ("b.csv", 30, 9), ("c.csv", 0, 0)],
                                  "file_name string, rows_total long, rows_invalid long")
    files = spark.createDataFrame([("a.csv", at(1)), ("b.csv", at(1, 23, 59)), ("c.csv", at(2)), ("d.txt", at(3))],
                                  "file_name string, arrived_at timestamp_ntz")
    got = sorted(tuple(r) for r in M.file_quality_trend(stats, files).collect())
    assert got == [(date(2026, 1, 1), 2, 40, 10, 0.25), (date(2026, 1, 2), 1, 0, 0, 0.0)]


def test_prediction_drift_per_day_and_version(spark):
    log = log_of(spark, (1, (0, 0, 0.0), 1, 0.5, at(1)), (1, (0, 0, 0.0), 0, 0.25, at(1, 23)), (1, (0, 0, 0.0), 0, 0.1, None))
    assert [tuple(r) for r in M.prediction_drift(log).collect()] == [(date(2026, 1, 1), "v1.0", 2, 0.375, 0.5)]
