"""Each query with an oracle returns exactly what its DuckDB statement returns."""

import datetime
import math
import os

import duckdb
import pytest

from restock.plans import drill, history, ingest, score, train
from restock.plans.oracles import ORACLES
from restock.sources.tables import TABLES

RUNNERS = {
    "ingest_drops": ingest.ingest_drops_at,
    "parse_drop_files": ingest.parse_drop_files_at,
    "drop_file_manifest": ingest.drop_file_manifest_at,
    "missing_required_columns": ingest.missing_required_columns_at,
    "require_feature_columns": ingest.require_feature_columns_at,
    "null_required_cells": ingest.null_required_cells_at,
    "non_numeric_cells": ingest.non_numeric_cells_at,
    "out_of_range_cells": ingest.out_of_range_cells_at,
    "duplicate_rows_in_file": ingest.duplicate_rows_in_file_at,
    "flag_bad_rows": ingest.flag_bad_rows_at,
    "file_quality_stats": ingest.file_quality_stats_at,
    "file_criticality": ingest.file_criticality_at,
    "quality_alerts": ingest.quality_alerts_at,
    "route_drop_rows": ingest.route_drop_rows_at,
    "unscored_files": score.unscored_files_at,
    "mark_scored": score.mark_scored_at,
    "filter_predictions": history.filter_predictions_at,
    "latest_predictions": history.latest_predictions_at,
    "prediction_kpis": history.prediction_kpis_at,
    "daily_reorder_rate": history.daily_reorder_rate_at,
    "history_dashboard": history.history_dashboard_at,
    "time_fields": history.time_fields_at,
    "display_labels": history.display_labels_at,
    "label_profile": train.label_profile_at,
    "standard_scale": train.standard_scale_at,
    "chunk_by_size": drill.chunk_by_size_at,
    "chunk_fixed_count": drill.chunk_fixed_count_at,
}


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and isinstance(v, list):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def oracle_db():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, oracle_db, name):
    folder, con = oracle_db
    expected = con.execute(ORACLES[name]).fetchall()
    got = RUNNERS[name](spark, folder).collect()
    assert len(got) == len(expected)
    assert _sorted(got) == _sorted(expected)
