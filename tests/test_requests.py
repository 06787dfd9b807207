"""Strict request validation and building requests from good rows."""

import json

from pyspark.sql import functions as F

from conftest import CORE_HEADER, csv_text, drop_tables
from restock.operators import scoring as S
from restock.sources.drops import parse_drops


def _item(dow=2, hour=14, gap=7.0, user=1, source=None, drop=None):
    feats = {"order_dow": dow, "order_hour_of_day": hour, "days_since_prior": gap}
    item = {"user_id": user, "features": feats}
    if source is not None:
        item["source"] = source
    if drop:
        feats.pop(drop, None)
    return item


def _bodies(spark, bodies):
    rows = [(i, None, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")


def test_validation_cases(spark):
    bodies = [
        {"predictions": [_item(0, 0, 0.0), _item(6, 23, 30.0)]},          # 0 bounds accepted
        {"predictions": [_item(dow=7)]},                                   # 1
        {"predictions": [_item(dow=-1)]},                                  # 2
        {"predictions": [_item(hour=24)]},                                 # 3
        {"predictions": [_item(gap=31)]},                                  # 4
        {"predictions": [_item(drop="days_since_prior")]},                 # 5
        {"predictions": []},                                               # 6 empty
        {"predictions": [_item(), _item(dow=99)]},                         # 7 one bad rejects all
        {"predictions": [_item(user="14", dow=2.0, hour="14", gap="7.5")]},  # 8 lax integers accepted
        {"predictions": [_item(dow=2.5)]},                                 # 9
        {"predictions": [_item(user="abc")]},                              # 10
        {"predictions": [_item(user=None)]},                               # 11
        '{"predictions": [{"user_id": 1, "feat',                           # 12 truncated
        _item(),                                                           # 13 bare item
        {"predictions": [_item(source="Web äpp with a very long name"), _item(source=" x ")]},  # 14 free text
        {"predictions": [dict(_item(), extra_field=1)]},                   # 15 unknown field ignored
        {"predictions": [_item(gap=30.5)]},                                # 16
    ]
    got = {r.request_id: (r.accepted, r.items, r.bad_items) for r in S.validate_requests(_bodies(spark, bodies)).collect()}
    assert got[0] == (True, 2, 0)
    for i in (1, 2, 3, 4, 5, 9, 10, 11, 16):
        assert got[i] == (False, 1, 1), i
    assert got[6] == (False, 0, 0)
    assert got[7] == (False, 2, 1)
    assert got[8] == (True, 1, 0)
    assert got[12] == (False, None, None) and got[13] == (False, None, None)
    assert got[14] == (True, 2, 0) and got[15] == (True, 1, 0)


def test_accepted_items_default_source_and_long_source_batch(spark):
    bodies = [{"predictions": [_item(user="14", dow=2.0), _item(source="scheduled")]},
              {"predictions": [_item(source="x" * 21)]}]
    items = S.accepted_items(_bodies(spark, bodies)).orderBy("request_id", "item_idx").collect()
    assert [(r.request_id, r.item_idx, r.user_id, r.source, r.features.order_dow) for r in items] == \
        [(0, 0, 14, "webapp", 2), (0, 1, 1, "scheduled", 2)]


def test_build_requests_truncates_and_rejects(spark):
    files = {
        "g.csv": csv_text(CORE_HEADER, ["7.9,2.5,14.0,7.5,1", "invalid_user@id,1,1,1.0,0", "3,1,1,,0"]),
        "nouser.csv": csv_text("order_dow,order_hour_of_day,days_since_prior", ["1,2,3.0"]),
        "nogap.csv": csv_text("user_id,order_dow,order_hour_of_day", ["1,2,3"]),
    }
    df, dl = drop_tables(spark, files)
    rows = parse_drops(df, dl).rows
    got = {(r.file_name, r.row_idx): r for r in S.build_requests(rows).collect()}
    ok = got[("g.csv", 0)]
    assert (ok.user_id, tuple(ok.features), ok.rejected, ok.source) == (7, (2, 14, 7.5), False, "scheduled")
    assert got[("g.csv", 1)].rejected and got[("g.csv", 1)].user_id is None and got[("g.csv", 1)].reason
    assert got[("g.csv", 2)].rejected
    assert got[("nouser.csv", 0)].user_id == 0 and not got[("nouser.csv", 0)].rejected
    assert got[("nogap.csv", 0)].rejected


def test_ledger_pending_and_marking(spark):
    good = spark.createDataFrame([("b.csv",), ("a.csv",), ("good_c.csv",), ("a.csv",)], "file_name string")
    ledger = spark.createDataFrame([(1, "  a.csv "), (2, ""), (3, "   "), (4, "gone.csv"), (5, "a.csv")],
                                   "line_no long, line string")
    names = S.ledger_names(ledger)
    pending = S.unscored_files(good, names)
    assert [(r.file_name, r.position) for r in pending.orderBy("position").collect()] == [("b.csv", 1),
                                                                                       ("good_c.csv", 2)]
    marked = S.mark_scored(names, pending)
    assert sorted(r.file_name for r in marked.collect()) == ["a.csv", "b.csv", "gone.csv", "good_c.csv"]
    again = S.unscored_files(good, marked)
    assert again.count() == 0
    assert S.unscored_files(good, None).count() == 3
