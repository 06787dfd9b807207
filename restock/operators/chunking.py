"""Splitting the labelled export into small ordered files.

Every row gets its exact position in ``line_id`` order from a range-
partitioned global order (no single-task window), and chunk membership is
arithmetic on that position, so chunking is one shuffle regardless of size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.cells import csv_cell
from restock.operators.ordinal import global_positions

CHUNK_ROWS = 10


def chunk_name(chunk_no) -> F.Column:
    """``chunk_`` + the number zero-padded to at least four digits + ``.csv``."""
    return F.format_string("chunk_%04d.csv", chunk_no)


def positioned(order_lines: DataFrame) -> DataFrame:
    """All rows with ``ordinal``: 0-based position in line_id order (repeats kept)."""
    return global_positions(order_lines, ["line_id"], "ordinal")


def chunk_by_size(order_lines: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """Every row with its chunk number and name; chunk k holds ordinals (k-1)·size … k·size-1."""
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    p = positioned(order_lines)
    no = (F.floor(F.col("ordinal") / size) + 1).cast("long")
    return p.withColumn("chunk_no", no).withColumn("chunk_name", chunk_name(no)) \
            .withColumn("row_idx", (F.col("ordinal") % size).cast("long"))


def chunk_fixed_count(order_lines: DataFrame, num_files: int, base: str, size: int = CHUNK_ROWS) -> DataFrame:
    """Exactly ``num_files`` files of ``size`` rows: slot j of file i holds ordinal ((i-1)·size + j) mod n.

    A short input is cycled and a long one truncated; an empty input is an error.
    """
    n = order_lines.count()
    if n == 0:
        raise ValueError("cannot fill files from an empty input")
    spark = order_lines.sparkSession
    slots = spark.range(num_files * size).select(
        F.format_string(f"{base}_part%d.csv", (F.floor(F.col("id") / size) + 1).cast("long")).alias("file_name"),
        (F.col("id") % size).cast("int").alias("j"),
        (F.col("id") % n).alias("ordinal"))
    return positioned(order_lines).join(slots, "ordinal").drop("ordinal")


def chunk_csv_lines(chunks: DataFrame, columns: list[str], n_rows: int, size: int = CHUNK_ROWS) -> DataFrame:
    """Headed CSV lines of each chunk: header of ``columns``, then rows in ordinal order."""
    spark = chunks.sparkSession
    data = chunks.select("chunk_name", (F.col("row_idx") + 2).alias("line_no"),
                         F.concat_ws(",", *[csv_cell(F.col(c)) for c in columns]).alias("line"))
    num_chunks = math.ceil(n_rows / size)
    heads = spark.range(1, num_chunks + 1).select(chunk_name(F.col("id")).alias("chunk_name"),
                                                   F.lit(1).cast("long").alias("line_no"),
                                                   F.lit(",".join(columns)).alias("line"))
    return heads.unionByName(data)
