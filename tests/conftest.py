"""Shared fixtures: one local Spark session and helpers that build drop tables from text."""

from __future__ import annotations

import os

import pytest

from restock.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="restock-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def drop_tables(spark, files: dict[str, str | None]):
    """drop_files and drop_lines for files given as text (None: a file with no bytes).

    Lines are split on \\n; a final \\n does not start another line.
    """
    listing, lines = [], []
    for name, text in files.items():
        data = text or ""
        listing.append((name, len(data.encode())))
        if data:
            parts = data.split("\n")
            if data.endswith("\n"):
                parts = parts[:-1]
            lines += [(name, i + 1, line) for i, line in enumerate(parts)]
    df = spark.createDataFrame(listing, "file_name string, size_bytes long") \
        .selectExpr("file_name", "timestamp_ntz'2026-01-01 00:00:00' as arrived_at", "size_bytes")
    dl = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return df, dl


CORE_HEADER = "user_id,order_dow,order_hour_of_day,days_since_prior,reordered"
CLEAN_ROW = "1,2,14,7.0,1"


def csv_text(header: str, rows: list[str]) -> str:
    return "\n".join([header, *rows]) + "\n"


def distinct_rows(i: int) -> str:
    """A clean core row that differs from every other index."""
    return f"{100 + i},{i % 7},{i % 24},{float(i % 31)},1"
