"""Raw CSV drops: every file read under its own header.

A drop arrives as lines ``(file_name, line_no, line)``.  Files disagree on
their headers (missing, extra, reordered, renamed columns), so reading them
all through one CSV schema would silently shift columns.  Instead each file's
first non-blank line is taken as its header and every later line is split
into cells and mapped onto it by name.

Work split: lines are ranked inside (file, block of line numbers) pieces, so
one export holding a third of all lines still spreads over many tasks.  The
per-piece table (one row per block) carries the header, the rank offset and
the readability flag back to the rows in a single join on the keys the
ranking already shuffled by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import cells as C
from restock.profiles import CORE, Profile
from restock.session import keep_shuffles_fine, stage

BLOCK_LINES = 1 << 16

# One cell after its comma: a double-quoted run ("" is an escaped quote) or any text up to the next comma.
# The possessive repeats keep long quoted cells from using up the matcher's stack.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


@dataclass
class ParsedDrops:
    """``files``: one row per ``.csv`` file of the listing; ``rows``: one row per data row."""
    files: DataFrame
    rows: DataFrame


def csv_files(drop_files: DataFrame) -> DataFrame:
    return drop_files.filter(F.col("file_name").endswith(".csv")).select("file_name")


def split_cells(line: Column) -> Column:
    """The cells of a line; a comma put before it gives the first cell one like all others."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)


def _unquote_expr(cell: Column) -> Column:
    quoted = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def _read_cells(raw: Column, header: Column) -> Column:
    """Cells in header order: unquoted, null tokens as nulls, padded with nulls."""
    padded = F.transform(header, lambda h, i: F.get(raw, i))
    unquoted = F.transform(padded, _unquote_expr)
    return F.transform(unquoted, lambda u: F.when(~u.isin(*C.NULL_TOKENS), u))


def _header_names(raw_header: Column) -> Column:
    """Unquoted header names; a repeated name gets a ``.k`` suffix so names stay unique."""
    names = F.transform(raw_header, _unquote_expr)
    return F.transform(
        names,
        lambda x, i: F.when(
            F.array_contains(F.slice(names, 1, i), x),
            F.concat(x, F.lit("."), F.size(F.filter(F.slice(names, 1, i), lambda y: y == x)).cast("string")),
        ).otherwise(x),
    )


def clean_lines(drop_lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files with one trailing CR and a leading byte-order mark removed."""
    lines = drop_lines.filter(F.col("file_name").endswith(".csv")).select("file_name", "line_no", "line")
    no_cr = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
             .otherwise(F.col("line"))
    lines = lines.withColumn("text", no_cr)
    no_bom = F.when((F.col("line_no") == 1) & F.col("text").startswith("\ufeff"),
                    F.expr("substring(text, 2)")).otherwise(F.col("text"))
    return lines.withColumn("text", no_bom).withColumn("blank", F.trim(F.col("text")) == "")


def parse_drops(drop_files: DataFrame, drop_lines: DataFrame, block_lines: int = BLOCK_LINES,
                materialize: bool = False) -> ParsedDrops:
    """Parse every ``.csv`` drop under its own header.

    ``rows``: file_name, row_idx (0-based among data rows), header (names in
    file order), vals (cells in header order, padded with nulls) and cells
    (name → text map).  ``files``: file_name, has_lines, readable, header,
    row_count for every ``.csv`` file of ``drop_files``, including files with
    no lines.  A file with no lines, or with a data row wider than its header,
    is unreadable and contributes no rows.

    With ``materialize`` the ranked lines are written once as a stage table, so jobs that
    read the rows and the file listing several times rank the lines once.
    """
    keep_shuffles_fine(drop_lines.sparkSession)
    lines = clean_lines(drop_lines)
    # The listing needs no line numbers, so lines are combined per file before they are shuffled.
    filled = ~F.col("blank")
    file_info = lines.groupBy("file_name").agg(
        F.lit(True).alias("has_lines"), F.count_if(filled).alias("_filled"),
        F.max(F.when(filled, F.size(split_cells(F.col("text"))))).alias("_width"),
        F.min_by("text", F.when(filled, F.col("line_no"))).alias("_header_text"))

    body = lines.filter(~F.col("blank")) \
        .withColumn("_blk", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")) \
        .withColumn("raw", split_cells(F.col("text"))) \
        .withColumn("width", F.size("raw"))
    w = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    ranked = body.withColumn("_rk", F.row_number().over(w))
    if materialize:
        ranked = stage(ranked, "ranked_lines")

    blocks = ranked.groupBy("file_name", "_blk").agg(
        F.max("_rk").alias("_n"),
        F.max("width").alias("_max_width"),
        F.min_by("text", "line_no").alias("_first_text"),
    )
    per_file = Window.partitionBy("file_name")
    before = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.max("_max_width").over(per_file).alias("_file_max_width"),
        F.min_by("_first_text", "_blk").over(per_file).alias("_header_text"),
    )
    blocks = blocks.withColumn("header", _header_names(split_cells(F.col("_header_text")))) \
                   .withColumn("readable", F.col("_file_max_width") <= F.size("header"))

    file_info = file_info.withColumn("header", _header_names(split_cells(F.col("_header_text")))).select(
        "file_name", "has_lines", "header", (F.col("_width") <= F.size("header")).alias("readable"),
        (F.col("_filled") - 1).alias("_data_rows"))
    files = csv_files(drop_files).join(file_info, "file_name", "left") \
        .select(
            "file_name",
            F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
            (F.coalesce(F.col("has_lines"), F.lit(False)) & F.coalesce(F.col("readable"), F.lit(True))).alias("readable"),
            F.when(F.coalesce(F.col("readable"), F.lit(False)), F.col("header")).alias("header"),
            F.when(F.coalesce(F.col("readable"), F.lit(False)), F.col("_data_rows"))
             .otherwise(F.lit(0)).cast("long").alias("row_count"),
        )

    # The block table is the build side; the lines are already partitioned by
    # (file, block) from the ranking, so only the small side moves.
    per_block = blocks.select("file_name", "_blk", "_off", "header", "readable").hint("shuffle_hash")
    joined = ranked.join(per_block, ["file_name", "_blk"])
    data = joined.withColumn("_pos", F.col("_off") + F.col("_rk") - 1) \
                 .filter(F.col("readable") & (F.col("_pos") >= 1))
    vals = _read_cells(F.col("raw"), F.col("header"))
    rows = data.select(
        "file_name",
        (F.col("_pos") - 1).cast("long").alias("row_idx"),
        "header",
        vals.alias("vals"),
    ).withColumn("cells", F.map_from_arrays(F.col("header"), F.col("vals")))
    return ParsedDrops(files=files, rows=rows)


def missing_columns(header: Column, required: tuple[str, ...]) -> Column:
    """Required names absent from ``header``, in declared order; all of them for a null header."""
    req = F.array(*[F.lit(c) for c in required])
    return F.when(header.isNull(), req).otherwise(F.filter(req, lambda c: ~F.array_contains(header, c)))


def drop_file_manifest(parsed: ParsedDrops, profile: Profile = CORE) -> DataFrame:
    """One status row per ``.csv`` drop: readable, header, row count and missing required columns."""
    f = parsed.files
    miss = F.when(F.col("readable"), missing_columns(F.col("header"), profile.required)) \
            .otherwise(F.array(*[F.lit(c) for c in profile.required]))
    return f.select("file_name", "readable", "header", "row_count", miss.alias("missing_columns")) \
            .withColumn("missing_column", F.size("missing_columns") > 0)


def preview_rows(parsed: ParsedDrops, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of each file, each carrying the file's row count."""
    counts = parsed.files.select("file_name", "row_count")
    head = parsed.rows.filter(F.col("row_idx") < n).select("file_name", "row_idx", "cells")
    return head.join(counts, "file_name")


def infer_column_types(parsed: ParsedDrops) -> DataFrame:
    """Per readable file and header column, the type a headed-CSV reader would infer.

    ``empty`` without non-null cells; ``integer`` when every cell is an integer
    and none is null; ``double`` when every cell is a decimal number; else
    ``string``.
    """
    cols = parsed.files.filter(F.col("readable") & F.col("header").isNotNull()) \
        .select("file_name", F.posexplode("header").alias("position", "column_name"))
    cells = parsed.rows.select("file_name", F.posexplode("vals").alias("position", "v"))
    stats = cells.groupBy("file_name", "position").agg(
        F.count("v").alias("non_null"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v").isNotNull() & ~C.is_integer_text("v")).alias("non_integer"),
        F.count_if(F.col("v").isNotNull() & ~C.is_numeric("v")).alias("non_numeric"),
    )
    j = cols.join(stats, ["file_name", "position"], "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    kind = F.when(non_null == 0, "empty") \
        .when(F.col("non_numeric") > 0, "string") \
        .when((F.col("non_integer") == 0) & (F.col("nulls") == 0), "integer") \
        .otherwise("double")
    return j.select("file_name", "column_name", F.col("position").cast("int"), kind.alias("inferred_type"))
