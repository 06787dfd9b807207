"""Which query each DuckDB oracle statement describes."""

from restock.plans import history_sql as HS
from restock.plans import ingest_sql as IS

ORACLES = {
    "ingest_drops": IS.INGEST_DROPS_SQL,
    "parse_drop_files": IS.PARSE_DROP_FILES_SQL,
    "drop_file_manifest": IS.DROP_FILE_MANIFEST_SQL,
    "missing_required_columns": IS.MISSING_REQUIRED_COLUMNS_SQL,
    "require_feature_columns": IS.REQUIRE_FEATURE_COLUMNS_SQL,
    "null_required_cells": IS.NULL_REQUIRED_CELLS_SQL,
    "non_numeric_cells": IS.NON_NUMERIC_CELLS_SQL,
    "out_of_range_cells": IS.OUT_OF_RANGE_CELLS_SQL,
    "duplicate_rows_in_file": IS.DUPLICATE_ROWS_IN_FILE_SQL,
    "flag_bad_rows": IS.FLAG_BAD_ROWS_SQL,
    "file_quality_stats": IS.FILE_QUALITY_STATS_SQL,
    "file_criticality": IS.FILE_CRITICALITY_SQL,
    "quality_alerts": IS.QUALITY_ALERTS_SQL,
    "route_drop_rows": IS.ROUTE_DROP_ROWS_SQL,
    "unscored_files": IS.UNSCORED_FILES_SQL,
    "mark_scored": IS.MARK_SCORED_SQL,
    "filter_predictions": HS.FILTER_PREDICTIONS_SQL,
    "latest_predictions": HS.LATEST_PREDICTIONS_SQL,
    "prediction_kpis": HS.PREDICTION_KPIS_SQL,
    "daily_reorder_rate": HS.DAILY_REORDER_RATE_SQL,
    "history_dashboard": HS.HISTORY_DASHBOARD_SQL,
    "time_fields": HS.TIME_FIELDS_SQL,
    "display_labels": HS.DISPLAY_LABELS_SQL,
    "label_profile": HS.LABEL_PROFILE_SQL,
    "standard_scale": HS.STANDARD_SCALE_SQL,
    "chunk_by_size": HS.CHUNK_BY_SIZE_SQL,
    "chunk_fixed_count": HS.CHUNK_FIXED_COUNT_SQL,
}
