"""History filters, newest-first limits, KPIs, daily rates and labels."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from restock.functions import display

LOG_SCHEMA = ("id long, user_id long, input_features struct<order_dow:int,order_hour_of_day:int,"
              "days_since_prior:double>, prediction_result int, probability double, source string, "
              "model_version string, created_at timestamp_ntz")


def _log(spark):
    t = datetime
    rows = [
        (1, 0, (0, 9, 1.0), 1, 0.5759, "scheduled", "v1.0", t(2026, 2, 1, 0, 0, 0)),
        (2, 0, (6, 23, 30.0), 0, 0.4999, "scheduled ", "v1.0", t(2026, 2, 7, 23, 59, 59, 999999)),
        (3, 5, (3, 12, 7.5), 1, 1.0, "webapp", "v1.0", t(2026, 2, 8, 0, 0, 0)),
        (4, 0, (1, 1, 0.0), 0, 0.0625, "Webapp", "v1.1", t(2026, 2, 3, 10, 0, 0)),
        (5, 0, (2, 2, 2.0), 1, 0.6, "scheduled", "v1.1", t(2026, 2, 3, 10, 0, 0)),
        (6, 7, (4, 4, 4.0), 0, 0.1, "scheduled", "v1.1", None),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_labels_and_time_fields(spark):
    log = _log(spark)
    lab = {r.id: (r.day_name, r.pct_text) for r in display.display_labels(log).collect()}
    assert lab[1] == ("Sun", "57.6%") and lab[3] == ("Wed", "100.0%") and lab[4] == ("Mon", "6.2%")
    tf = {r.id: r for r in display.time_fields(log).collect()}
    assert tf[1].date_text == "2026-02-01" and str(tf[1].week_before) == "2026-01-25"
    assert tf[2].epoch_seconds == pytest.approx(1770508799.999999)
    assert tf[6].created_date is None and tf[6].epoch_seconds is None
    js = display.json_fields(log).collect()
    assert all(r.order_dow is not None for r in js)
