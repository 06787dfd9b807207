"""Seeded corruption of chunk files, for drilling the quality rules.

Every choice (which file, row, column, fault and value) is a seeded hash of
the chunk name and row position, so the result never depends on partitioning
or input order, and all faults are column expressions: no shuffles, except
the duplicate draws that copy rows within their file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.hashing import pick_index, unit_draw

# Extended-profile columns of a drill file, in file order, and their upper bounds.
EXTENDED_COLUMNS = ("order_dow", "order_hour_of_day", "days_since_prior_order", "add_to_cart_order",
                    "department_id", "aisle_id", "reordered")
FEATURES = ("order_dow", "order_hour_of_day", "days_since_prior_order", "add_to_cart_order",
            "department_id", "aisle_id")
UPPER_BOUND = {"order_dow": 6, "order_hour_of_day": 23, "days_since_prior_order": 30,
               "add_to_cart_order": 100, "department_id": 21, "aisle_id": 134}
# Invalid category tokens and the columns they go into.
CATEGORY_TOKENS = ("UNKNOWN", "N/A", "other", "X99")
CATEGORY_COLUMNS = ("department_id", "aisle_id")
TYPE_COLUMNS = ("order_dow", "order_hour_of_day", "add_to_cart_order")
TYPE_TOKEN = "not_a_number"
OUTLIER_VALUES = ("999", "-99", "10000")
EXTRA_COLUMN, EXTRA_VALUE = "unexpected_field", "garbage"
FAULTS = ("null", "range", "category", "type", "duplicate", "outlier", "schema")
CELL_FAULTS = ("null", "range", "category", "type", "outlier")        # each changes one cell of its file
FAULT_SHARE = 0.3

# Core columns of a noise drill file, the cell faults and their tokens.
CORE_COLUMNS = ("user_id", "order_dow", "order_hour_of_day", "days_since_prior", "reordered")
NOISE_DROP_SHARE = 0.05
NOISE_FACTOR = 9999
NOISE_CATEGORY_TOKEN = "INVALID_CATEGORY"
NOISE_TYPE_TOKEN = "WRONG_TYPE"
BAD_USER_ID = "invalid_user@id"


def text_cells(chunks: DataFrame, columns: tuple[str, ...], source: dict[str, str] | None = None) -> DataFrame:
    """chunk_name, row_idx, chunk_rows and ``columns`` as text (renamed from ``source`` names)."""
    source = source or {}
    return chunks.select("chunk_name", "row_idx", "chunk_rows",
                         *[F.col(source.get(c, c)).cast("string").alias(c) for c in columns])


def with_chunk_rows(chunks: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Adds ``chunk_rows``: rows in the row's chunk, known from the total row count."""
    return chunks.withColumn("chunk_rows",
                             F.least(F.lit(size), F.lit(n_rows) - (F.col("chunk_no") - 1) * size).cast("long"))


def _choice(values: tuple[str, ...], tag: str, *keys) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick_index(tag, len(values), *keys) + 1)


def hit_row(fault: Column) -> Column:
    """The row that a file's fault changes or copies; null for other files, which draw nothing."""
    return F.coalesce(*[F.when(fault == f, pick_index(f"{f}:row", F.col("chunk_rows"), "chunk_name"))
                        for f in (*CELL_FAULTS, "duplicate")])


def changed_cell(fault: Column) -> Column:
    """The column that a single-cell fault changes, and its new text; null for other faults."""
    def cell(column: Column, text: Column) -> Column:
        return F.struct(column.alias("column"), text.cast("string").alias("text"))

    bounds = F.array(*[F.lit(UPPER_BOUND[c]) for c in FEATURES])
    bound = F.element_at(bounds, pick_index("range:col", len(FEATURES), "chunk_name") + 1)
    return F.when(fault == "null", cell(_choice(FEATURES, "null:col", "chunk_name"), F.lit(None))) \
        .when(fault == "range", cell(_choice(FEATURES, "range:col", "chunk_name"),
                                     bound + 10 + pick_index("range:k", 41, "chunk_name"))) \
        .when(fault == "category", cell(_choice(CATEGORY_COLUMNS, "category:col", "chunk_name"),
                                        _choice(CATEGORY_TOKENS, "category:token", "chunk_name"))) \
        .when(fault == "type", cell(_choice(TYPE_COLUMNS, "type:col", "chunk_name"), F.lit(TYPE_TOKEN))) \
        .when(fault == "outlier", cell(F.lit("days_since_prior_order"), _choice(OUTLIER_VALUES, "outlier:value", "chunk_name")))


def schema_change(fault: Column) -> tuple[Column, Column]:
    """(adds the extra column, name of the dropped feature) for a ``schema`` fault."""
    add = (fault == "schema") & (unit_draw("schema:mode", "chunk_name") < 0.5)
    dropped = F.when((fault == "schema") & ~add, _choice(FEATURES, "schema:drop", "chunk_name"))
    return add, dropped


def apply_faults(cells: DataFrame, fault: Column) -> DataFrame:
    """Apply each chunk's fault (null for none) to text cells.

    Output: chunk_name, row_idx, fault, hit, header (the file's columns) and
    cells (name → text), plus the original text columns.
    """
    t = cells.withColumn("fault", fault)
    t = t.withColumn("hit", F.coalesce(F.col("row_idx") == hit_row(F.col("fault")), F.lit(False)))
    t = t.withColumn("_new", F.when(F.col("hit"), changed_cell(F.col("fault"))))
    text = [F.when(F.col("_new.column") == c, F.col("_new.text")).otherwise(F.col(c)).alias(c) for c in EXTENDED_COLUMNS]
    # A duplicated row comes out twice, so that the rows are read and changed once.
    own, copy = (F.struct(at.alias("row_idx"), hit.alias("hit")) for at, hit in (
        (F.col("row_idx"), F.col("hit") & (F.col("fault") != "duplicate")), (F.col("chunk_rows"), F.lit(True))))
    twice = F.col("hit") & (F.col("fault") == "duplicate")
    t = t.select("chunk_name", "chunk_rows", "fault", *text, F.explode(F.when(twice, F.array(own, copy)).otherwise(F.array(own))).alias("_at"))
    add, dropped = schema_change(F.col("fault"))
    t = t.select("chunk_name", "_at.row_idx", "chunk_rows", "fault", *EXTENDED_COLUMNS, "_at.hit", add.alias("_add"), dropped.alias("_dropped"))
    add, dropped = F.coalesce("_add", F.lit(False)), F.col("_dropped")
    header = F.filter(F.array(*[F.lit(c) for c in EXTENDED_COLUMNS]), lambda c: c != F.coalesce(dropped, F.lit("")))
    header = F.when(add, F.concat(header, F.array(F.lit(EXTRA_COLUMN)))).otherwise(header)
    base = F.create_map(*[x for c in EXTENDED_COLUMNS for x in (F.lit(c), F.col(c))])
    cells_map = F.map_filter(base, lambda k, v: k != F.coalesce(dropped, F.lit("")))
    cells_map = F.when(add, F.map_concat(cells_map, F.create_map(F.lit(EXTRA_COLUMN), F.lit(EXTRA_VALUE)))) \
        .otherwise(cells_map)
    return t.withColumn("header", header).withColumn("cells", cells_map).drop("_add", "_dropped")


# A caller's fault: text rows (chunk_name, row_idx, extended columns) of the files that drew it to their changed rows.
OwnFault = Callable[[DataFrame], DataFrame]


def check_fault(name: str, known: Sequence[str] = FAULTS) -> str:
    if name not in known:
        raise ValueError(f"unknown fault {name!r}; expected one of {', '.join(known)}")
    return name


def drawn_fault(share: float = FAULT_SHARE, known: Sequence[str] = FAULTS) -> Column:
    """Per chunk: with probability ``share`` a uniformly drawn fault name, else null."""
    return F.when(unit_draw("corrupt:file", "chunk_name") < share, _choice(tuple(known), "corrupt:fault", "chunk_name"))


def apply_own_fault(cells: DataFrame, name: str, change: OwnFault) -> DataFrame:
    """``apply_faults`` for a caller's fault; ``hit`` is null, as only the caller knows which rows it changes.

    The changed rows must keep chunk_name and row_idx; all their other columns
    are the file's columns, so a fault may add, drop or rename some.
    """
    changed = change(cells.select("chunk_name", "row_idx", *EXTENDED_COLUMNS))
    columns = [c for c in changed.columns if c not in ("chunk_name", "row_idx")]
    text = {c: F.col(c).cast("string") for c in columns}
    return changed.select(
        "chunk_name", "row_idx", F.lit(name).alias("fault"), F.lit(None).cast("boolean").alias("hit"),
        *[text.get(c, F.lit(None).cast("string")).alias(c) for c in EXTENDED_COLUMNS],
        F.array(*map(F.lit, columns)).alias("header"),
        F.create_map(*[x for c in columns for x in (F.lit(c), text[c])]).alias("cells"))


def faulted_name(fault: Column) -> Column:
    stem = F.regexp_replace(F.col("chunk_name"), r"\.csv$", "")
    return F.when(fault.isNotNull(), F.concat(stem, F.lit("_err_"), fault, F.lit(".csv"))) \
        .otherwise(F.col("chunk_name"))


def corrupt_files(cells: DataFrame, fault: str | None = None, share: float = FAULT_SHARE,
                  own_faults: Mapping[str, OwnFault] | None = None) -> DataFrame:
    """Each chunk file gets, with probability ``share``, one drawn fault (or the named fault for
    every file) and the suffix ``_err_<fault>``; the rest are copied.

    ``own_faults`` are drawn like the built-in ones and run only on the files that drew them.
    """
    own = own_faults or {}
    if taken := sorted(set(own) & set(FAULTS)):
        raise ValueError(f"built-in faults cannot be replaced: {', '.join(taken)}")
    known = (*FAULTS, *own)
    chosen = F.lit(check_fault(fault, known)) if fault is not None else drawn_fault(share, known)
    out = apply_faults(cells.filter(~F.coalesce(chosen.isin(*own), F.lit(False))) if own else cells, chosen)
    for name, change in own.items():
        out = out.unionByName(apply_own_fault(cells.filter(chosen == name), name, change), allowMissingColumns=True)
    return out.withColumn("file_name", faulted_name(F.col("fault")))


# ---- noise drill over the core columns ----------------------------------------------------


def noise_drop_column() -> Column:
    """Per chunk, with a fixed 5% chance, the core column to drop (else null)."""
    return F.when(unit_draw("noise:drop", "chunk_name") < NOISE_DROP_SHARE,
                  _choice(CORE_COLUMNS, "noise:drop:col", "chunk_name"))


def noise_cell(c: str, p: float) -> Column:
    """Cell ``c`` after an independent hit with probability ``p`` and a uniform pick of four faults.

    null: the cell becomes null; range: value × 9999; category: text columns
    only (all core columns are numeric, so it changes nothing); type: WRONG_TYPE.
    """
    v = F.col(c)
    hit = v.isNotNull() & (unit_draw("noise:hit", "chunk_name", "row_idx", F.lit(c)) < p)
    kind = pick_index("noise:kind", 4, "chunk_name", "row_idx", F.lit(c))
    is_gap = c == "days_since_prior"
    scaled = (v.cast("double") * NOISE_FACTOR).cast("string") if is_gap \
        else (v.cast("long") * NOISE_FACTOR).cast("string")
    return F.when(hit & (kind == 0), F.lit(None).cast("string")) \
        .when(hit & (kind == 1), scaled) \
        .when(hit & (kind == 3), F.lit(NOISE_TYPE_TOKEN)) \
        .otherwise(v.cast("string"))


def duplicate_count(p: float, n: Column) -> Column:
    """round(max(p/2, 0.1) × n), ties to even."""
    return F.bround(F.lit(max(p / 2, 0.1)) * n).cast("long")


def inject_noise(chunks: DataFrame, p: float, steps: tuple[str, ...] = ("drop", "cells", "duplicates", "bad_id")
                 ) -> DataFrame:
    """The noise drill per chunk file: drop a column, cell faults, duplicates, a bad user id.

    ``chunks`` holds chunk_name, row_idx, chunk_rows and the core columns.
    Returns chunk_name, row_idx, dropped and cells (name → text).
    """
    if not 0 <= p <= 1:
        raise ValueError("noise level must be within [0, 1]")
    t = chunks.select("chunk_name", "row_idx", "chunk_rows",
                      *[(noise_cell(c, p) if "cells" in steps else F.col(c).cast("string")).alias(c)
                        for c in CORE_COLUMNS])
    t = t.withColumn("dropped", noise_drop_column() if "drop" in steps else F.lit(None).cast("string"))
    duplicated = F.lit("duplicates" in steps) & (unit_draw("noise:dup", "chunk_name") < p)
    t = t.withColumn("extra", F.when(duplicated, duplicate_count(p, F.col("chunk_rows"))).otherwise(F.lit(0))
                     .cast("long"))
    if "duplicates" in steps:
        # One draw row per appended copy, made from each file's first row (no shuffle), then
        # joined to the already corrupted rows it copies.
        draws = t.filter((F.col("row_idx") == 0) & (F.col("extra") > 0)).select(
            "chunk_name", "chunk_rows", F.explode(F.sequence(F.lit(0).cast("long"), F.col("extra") - 1)).alias("i"))
        draws = draws.select("chunk_name", "i",
                             pick_index("noise:dup:src", F.col("chunk_rows"), "chunk_name", "i").cast("long")
                             .alias("row_idx"))
        copies = t.join(draws, ["chunk_name", "row_idx"]) \
            .withColumn("row_idx", F.col("chunk_rows") + F.col("i")).drop("i")
        t = t.unionByName(copies)
    if "bad_id" in steps:
        total = F.col("chunk_rows") + F.col("extra")
        chosen = (unit_draw("noise:badid", "chunk_name") < p) & (F.coalesce(F.col("dropped"), F.lit("")) != "user_id")
        hit = chosen & (F.col("row_idx") == pick_index("noise:badid:row", total, "chunk_name"))
        t = t.withColumn("user_id", F.when(hit, F.lit(BAD_USER_ID)).otherwise(F.col("user_id")))
    base = F.create_map(*[x for c in CORE_COLUMNS for x in (F.lit(c), F.col(c))])
    cells = F.map_filter(base, lambda k, v: k != F.coalesce(F.col("dropped"), F.lit("")))
    return t.select("chunk_name", "row_idx", "dropped", cells.alias("cells"))
