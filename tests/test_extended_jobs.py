"""Extended uploads, requests and stats, row identity of split files, and retraining, on small made-up drops."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import CLEAN_ROW, CORE_HEADER, csv_text, drop_tables
from restock.operators import scoring as S
from restock.plans import extended as E
from restock.plans import monitoring as PM
from restock.plans import score as PS
from restock.plans import train as PT
from restock.profiles import EXTENDED
from restock.session import workspace
from restock.sources.drops import parse_drops

HEADER = "order_dow,order_hour_of_day,days_since_prior_order,add_to_cart_order,department_id,aisle_id"
GOOD = "1,2,3.5,4,5,6"
NOW = datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def out(spark):
    return f"{workspace(spark)}/restock/test-out/{uuid.uuid4().hex}"


def test_uploads_are_scored_whole_or_refused(spark, out):
    rows = [(i, i % 7, i % 24, float(i % 31), i % 20 + 1, i % 21 + 1, i % 134 + 1, int(i % 31 < 12)) for i in range(400)]
    orders = spark.createDataFrame(rows, "line_id long, order_dow int, order_hour_of_day int, days_since_prior double, "
                                         "add_to_cart_order int, department_id int, aisle_id int, reordered int")
    tm = PT.train_model(orders, EXTENDED, f"{out}/model")
    drops = drop_tables(spark, {
        "ok.csv": csv_text(HEADER + ",reordered", [GOOD + ",0", GOOD + ",1", "1.9,2,3.5,4,5,6,"]),
        "bad_value.csv": csv_text(HEADER, [GOOD, "1,2,30.5,4,5,6"]),
        "core.csv": csv_text(CORE_HEADER, [CLEAN_ROW])})
    got = E.score_extended_uploads(parse_drops(*drops), tm, f"{out}/uploads", NOW).orderBy("row_idx").collect()
    assert [(r.file_name, r.row_idx) for r in got] == [("ok.csv", 0), ("ok.csv", 1), ("ok.csv", 2)]
    assert got[2].cells == dict(zip(HEADER.split(","), ["1.9", "2", "3.5", "4", "5", "6"]))
    assert len({r.probability for r in got}) == 1
    refused = {r.file_name: r.missing for r in spark.read.parquet(f"{out}/uploads/refused").collect()}
    assert refused == {"bad_value.csv": [], "core.csv": HEADER.split(",")[2:]}
    log = spark.read.parquet(f"{out}/uploads/prediction_log").orderBy("id").collect()
    assert [(r.id, r.input_features.aisle_id, r.model_version, r.source) for r in log] == \
        [(i, 6, "1.0.0", "webapp") for i in (1, 2, 3)]
    lines = [r.value for r in spark.read.text(f"{out}/uploads/download").select("value").collect()]
    assert lines[0] == HEADER + ",reordered,probability" and len(lines) == 4


def test_extended_stats_name_failed_rules_and_keep_ids(spark, out):
    parsed = parse_drops(*drop_tables(spark, {
        "a.csv": csv_text(HEADER, [GOOD, GOOD]), "b.csv": csv_text(HEADER, [GOOD, ",2,3.5,4,5,200"]), "c.csv": None}))
    first = E.log_extended_stats(parsed, f"{out}/stats", NOW).orderBy("file_name").collect()
    assert [(r.id, r.total_rows, r.invalid_rows, r.passed) for r in first] == [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 0, False)]
    assert first[0].failed_expectations is None
    assert first[1].failed_expectations == "between:aisle_id,not_null:order_dow"
    assert len(first[2].failed_expectations.split(",")) == 18
    assert E.log_extended_stats(parsed, f"{out}/stats", NOW).orderBy("file_name").collect() == first
    later = E.log_extended_stats(parsed, f"{out}/stats", datetime(2026, 4, 2)).collect()
    assert {r.id for r in later} == {4, 5, 6}


@pytest.mark.parametrize("change, bad", [
    ({}, 0), ({"order_dow": "6"}, 0), ({"order_dow": 2.0}, 0), ({"order_dow": 2.5}, 1), ({"order_dow": 7}, 1),
    ({"days_since_prior_order": 30.5}, 1), ({"days_since_prior_order": "7.5"}, 0), ({"aisle_id": 135}, 1),
    ({"department_id": None}, 1), ({"add_to_cart_order": 0}, 1)])
def test_extended_request_items(spark, change, bad):
    item = dict(zip(HEADER.split(","), [1, 2, 3.5, 4, 5, 6]))
    requests = spark.createDataFrame([(1, json.dumps({"features": [item, item | change]}))], "request_id long, body string")
    assert tuple(S.validate_extended_requests(requests).first()) == (1, not bad, 2, bad)


def test_extended_request_bodies_without_items(spark):
    bodies = ['{"features": []}', '{"features": {"order_dow": 1}}', "{", None, '{"features": [null]}']
    got = S.validate_extended_requests(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string"))
    assert [tuple(r) for r in got.orderBy("request_id").collect()] == [
        (0, False, 0, 0), (1, False, None, None), (2, False, None, None), (3, False, None, None), (4, False, 1, 1)]


def test_good_rows_of_a_split_file_keep_their_place(spark):
    drops = drop_tables(spark, {"s.csv": csv_text(CORE_HEADER, ["1,9,14,7.0,1", "2,2,14,7.0,1", "x,2,14,7.0,1", "4,2,1,7.0,2"])})
    good = S.good_zone_rows(PS.routed_rows(parse_drops(*drops, materialize=True)))
    built = S.build_requests(good).filter("not rejected").orderBy("row_idx").collect()
    assert [(r.file_name, r.row_idx, r.user_id) for r in built] == [("s.csv", 1, 2), ("s.csv", 3, 4)]
    assert {r.file_name for r in S.by_output_file(good).collect()} == {"good_s.csv"}
    assert [r.reordered for r in PM.labelled_good_rows(good.filter("row_idx <> 2")).collect()] == [1.0]


def test_retraining_without_labels_trains_nothing(spark, out):
    none = spark.createDataFrame([], "line_id long, reordered double")
    assert tuple(PM.retrain_from_drops(none, None, f"{out}/none").first()) == (0, 0, None, None)
