"""Row validation, file grading, alerts and the named rule suite.

All rules are column expressions evaluated in one pass over the parsed rows.
A row's header travels with it, so the missing-column rule needs no join
back to the file listing; the only extra shuffle is the duplicate check.  It
comes last, knows rows by fingerprints of fixed width, aggregates them with a
partial aggregate and joins the first position back (adaptive execution
splits a hot key), so a job that asks for counts shuffles no cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import cells as C
from restock.profiles import CORE, Profile
from restock.session import stage
from restock.sources.drops import ParsedDrops, drop_file_manifest, missing_columns

REASONS = ("missing_column", "null", "not_numeric", "out_of_range", "duplicate")


@dataclass(frozen=True)
class RowRule:
    """A caller-supplied rule: ``broken`` is true for rows that break it.

    ``broken`` may use ``cells`` (name → text), ``header`` and ``vals``.
    """
    name: str
    broken: Column


@dataclass(frozen=True)
class FileRule:
    """A caller-supplied suite rule about a whole file.

    ``holds`` is an aggregate over the file's data rows (their ``row_idx``,
    ``header``, ``vals`` and ``cells``); null counts as false.
    """
    name: str
    holds: Column


def label_is_binary() -> RowRule:
    """Example caller rule: a present, non-null label must read as 0 or 1."""
    v = F.try_element_at(F.col("cells"), F.lit("reordered"))
    ok = F.coalesce(C.to_number(v).isin(0.0, 1.0), F.lit(False))
    return RowRule("label_is_binary", F.array_contains(F.col("header"), "reordered") & v.isNotNull() & ~ok)


def _present(c: str) -> Column:
    return F.array_contains(F.col("header"), c)


def _cell(c: str) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(c))


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def null_flag(c: str) -> Column:
    return _present(c) & _cell(c).isNull()


def not_numeric_flag(c: str) -> Column:
    v = _cell(c)
    return _present(c) & v.isNotNull() & ~C.is_numeric(v)


def out_of_range_flag(c: str, lo: float, hi: float) -> Column:
    n = C.to_number(_cell(c))
    return _present(c) & n.isNotNull() & ~n.between(lo, hi)


def with_row_key(rows: DataFrame) -> DataFrame:
    """Adds two 64-bit hashes of each row's ``vals``: numbers by value, nulls equal, other cells verbatim."""
    cells = F.transform("vals", lambda v: F.coalesce(C.canonical_cell(v), F.lit("null")))
    hashes = [F.xxhash64(F.lit(salt), F.col("_read")).alias(name) for salt, name in ((1, "_key1"), (2, "_key2"))]
    return rows.select("*", cells.alias("_read")).select(*rows.columns, *hashes)


def with_first_position(keyed: DataFrame) -> DataFrame:
    """Adds ``first_row_idx``, the first position of the same row in the file, to rows with the columns of ``with_row_key``."""
    keys = ["file_name", "_key1", "_key2"]
    return keyed.join(keyed.groupBy(*keys).agg(F.min("row_idx").alias("first_row_idx")), keys).drop("_key1", "_key2")


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows equal to an earlier row of the same file, with the first position they equal."""
    return with_first_position(with_row_key(rows.select("file_name", "row_idx", "vals")).drop("vals")) \
        .filter(F.col("row_idx") > F.col("first_row_idx")).select("file_name", "row_idx", "first_row_idx")


def flag_rows(rows: DataFrame, profile: Profile = CORE, rules: Sequence[RowRule] = ()) -> DataFrame:
    """Add ``reasons`` (rules broken, in fixed order, each once) and ``is_bad`` to parsed rows."""
    t = rows
    # Each checked cell is looked up and read as a number once per row.
    checked = list(dict.fromkeys([*profile.null_checked, *[c for c, _, _ in profile.domains]]))
    for i, c in enumerate(checked):
        t = t.withColumn(f"_p{i}", F.array_contains(F.col("header"), c)).withColumn(f"_v{i}", _cell(c))
    idx = {c: i for i, c in enumerate(checked)}
    for c, _, _ in profile.domains:
        t = t.withColumn(f"_n{idx[c]}", C.to_number(F.col(f"_v{idx[c]}")))
    missing = F.size(missing_columns(F.col("header"), profile.required)) > 0
    nulls = _any([F.col(f"_p{idx[c]}") & F.col(f"_v{idx[c]}").isNull() for c in profile.null_checked])
    not_num = _any([F.col(f"_p{idx[c]}") & F.col(f"_v{idx[c]}").isNotNull() & F.col(f"_n{idx[c]}").isNull()
                    for c, _, _ in profile.domains])
    out_rng = _any([F.col(f"_n{idx[c]}").isNotNull() & ~F.col(f"_n{idx[c]}").between(lo, hi)
                    for c, lo, hi in profile.domains])
    tags = F.array(F.when(missing, "missing_column"), F.when(nulls, "null"), F.when(not_num, "not_numeric"),
                   F.when(out_rng, "out_of_range"))
    own = F.array(F.lit(None).cast("string"), *[F.when(F.coalesce(r.broken, F.lit(False)), f"custom:{r.name}") for r in rules])
    # The name → text map repeats the header and the values, so it is made again instead of shuffled.
    moved = [c for c in rows.columns if c != "cells"]
    t = with_row_key(t.select(*moved, F.array_compact(tags).alias("_tags"), F.array_compact(own).alias("_own")))
    repeated = F.when(F.col("row_idx") > F.col("first_row_idx"), F.array(F.lit("duplicate"))) \
        .otherwise(F.array().cast("array<string>"))
    t = with_first_position(t).withColumn("reasons", F.concat("_tags", repeated, "_own"))
    return with_cells(t).select(*rows.columns, "reasons", (F.size("reasons") > 0).alias("is_bad"))


def with_cells(rows: DataFrame) -> DataFrame:
    """Adds ``cells``, the name → text map of each row."""
    return rows.withColumn("cells", F.map_from_arrays("header", "vals"))


def grade(parsed: ParsedDrops, profile: Profile = CORE, rules: Sequence[RowRule] = ()) -> tuple[DataFrame, DataFrame]:
    """Flagged rows and per-file stats, with the flagged rows written once as a stage table.

    Stats, alerts and routing all read the flags; staging keeps the duplicate
    check and the rules from running once per reader, and cuts the lineage so
    a lost executor does not replay the parse.
    """
    flags = with_cells(stage(flag_rows(parsed.rows, profile, rules).drop("cells"), "flagged_rows"))
    return flags, file_quality_stats(parsed, flags, profile)


def null_required_cells(rows: DataFrame, profile: Profile = CORE) -> DataFrame:
    """Every null cell of a required column present in the file's header."""
    req = F.array(*[F.lit(c) for c in profile.null_checked])
    t = rows.select("file_name", "row_idx", "header", "cells", F.explode(req).alias("column_name"))
    return t.filter(F.array_contains(F.col("header"), F.col("column_name"))
                    & F.try_element_at(F.col("cells"), F.col("column_name")).isNull()) \
            .select("file_name", "row_idx", "column_name")


def _feature_cells(rows: DataFrame, profile: Profile) -> DataFrame:
    feats = F.array(*[F.lit(c) for c, _, _ in profile.domains])
    t = rows.select("file_name", "row_idx", "header", "cells", F.explode(feats).alias("column_name"))
    return t.filter(F.array_contains(F.col("header"), F.col("column_name"))) \
            .withColumn("value", F.try_element_at(F.col("cells"), F.col("column_name"))) \
            .filter(F.col("value").isNotNull())


def non_numeric_cells(rows: DataFrame, profile: Profile = CORE) -> DataFrame:
    """Present, non-null feature cells that do not read as a number, text unchanged."""
    return _feature_cells(rows, profile).filter(~C.is_numeric("value")) \
        .select("file_name", "row_idx", "column_name", "value")


def _bounds(profile: Profile, col: Column) -> tuple[Column, Column]:
    lo = hi = None
    for c, a, b in profile.domains:
        lo = (F.when(col == c, F.lit(float(a))) if lo is None else lo.when(col == c, F.lit(float(a))))
        hi = (F.when(col == c, F.lit(float(b))) if hi is None else hi.when(col == c, F.lit(float(b))))
    return lo, hi


def out_of_range_cells(rows: DataFrame, profile: Profile = CORE) -> DataFrame:
    """Numeric feature cells outside their inclusive domain, with the number read."""
    t = _feature_cells(rows, profile).withColumn("num", C.to_number("value")).filter(F.col("num").isNotNull())
    lo, hi = _bounds(profile, F.col("column_name"))
    return t.filter(~F.col("num").between(lo, hi)) \
        .select("file_name", "row_idx", "column_name", F.col("num").alias("value"))


def missing_required_columns(parsed: ParsedDrops, profile: Profile = CORE) -> DataFrame:
    """Per file: required columns absent from its header, and how many rows that marks bad."""
    m = drop_file_manifest(parsed, profile)
    return m.select(
        "file_name", F.col("missing_columns").alias("missing"), "missing_column",
        F.when(F.col("missing_column"), F.col("row_count")).otherwise(F.lit(0)).cast("long").alias("rows_marked_bad"),
    )


def require_feature_columns(parsed: ParsedDrops, profile: Profile = CORE) -> DataFrame:
    """Per file: model feature columns absent from the header, in declared order."""
    feats = tuple(profile.features)
    miss = F.when(F.col("readable"), missing_columns(F.col("header"), feats)) \
            .otherwise(F.array(*[F.lit(c) for c in feats]))
    return parsed.files.select("file_name", miss.alias("missing")).withColumn("ok", F.size("missing") == 0)


def file_quality_stats(parsed: ParsedDrops, flags: DataFrame, profile: Profile = CORE) -> DataFrame:
    """Per ``.csv`` file (empty and unreadable ones included): counts, invalid percent,
    missing-column flag, criticality and route."""
    bad = flags.groupBy("file_name").agg(F.count_if("is_bad").alias("_bad"))
    m = drop_file_manifest(parsed, profile)
    j = m.join(bad, "file_name", "left")
    total = F.col("row_count")
    invalid = F.coalesce(F.col("_bad"), F.lit(0)).cast("long")
    out = j.select(
        "file_name",
        total.alias("rows_total"),
        (total - invalid).alias("rows_valid"),
        invalid.alias("rows_invalid"),
        F.when(total > 0, F.lit(100.0) * invalid / total).otherwise(F.lit(0.0)).alias("invalid_pct"),
        "missing_column",
    )
    return out.withColumn("criticality", criticality(F.col("missing_column"), F.col("rows_invalid"),
                                                     F.col("rows_total"))) \
              .withColumn("route", route_of(F.col("rows_invalid"), F.col("rows_total")))


def criticality(missing: Column, bad: Column, total: Column) -> Column:
    """High: column missing or over half bad; Medium: at least a tenth; Low: any; else 'None'."""
    return F.when(missing | (bad * 2 > total), F.lit("High")) \
        .when((bad > 0) & (bad * 10 >= total), F.lit("Medium")) \
        .when(bad > 0, F.lit("Low")) \
        .otherwise(F.lit("None"))


def route_of(bad: Column, total: Column) -> Column:
    """bad when the file has no rows or every row is bad; good when none is; else split."""
    return F.when((total == 0) | (bad >= total), F.lit("bad")) \
        .when(bad == 0, F.lit("good")).otherwise(F.lit("split"))


def percent_text(bad: Column, total: Column) -> Column:
    """100 × bad / total with one decimal, exact ties to even, by integer arithmetic."""
    num = bad.cast("long") * 1000
    den = F.when(total > 0, total.cast("long"))
    q = F.floor(num / den).cast("long")
    r = num - q * den
    tenths = F.when(r * 2 > den, q + 1).when(r * 2 == den, q + (q % 2)).otherwise(q)
    text = F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"))
    return F.coalesce(F.when(total > 0, text), F.lit("0.0"))


def quality_alerts(stats: DataFrame) -> DataFrame:
    """Alerts for Medium and High files."""
    return stats.filter(F.col("criticality").isin("Medium", "High")).select(
        "criticality", "file_name",
        F.col("rows_invalid").alias("bad"), F.col("rows_total").alias("total"),
        percent_text(F.col("rows_invalid"), F.col("rows_total")).alias("pct"),
        "missing_column",
    )


def rule_suite_results(parsed: ParsedDrops, profile: Profile = CORE, rules: Sequence[FileRule] = ()) -> DataFrame:
    """The named suite per readable file: ``exists`` for each required column, ``not_null`` and
    ``between`` for each feature, with success and offending row count; then the caller's rules as
    ``custom:<name>``, without a count."""
    feats = profile.domains
    aggs = []
    for i, (c, lo, hi) in enumerate(feats):
        v = _cell(c)
        n = C.to_number(v)
        aggs.append(F.count_if(v.isNull()).alias(f"_null{i}"))
        aggs.append(F.count_if(v.isNotNull() & (n.isNull() | ~n.between(lo, hi))).alias(f"_rng{i}"))
    own = [F.coalesce(r.holds, F.lit(False)).alias(f"_own{i}") for i, r in enumerate(rules)]
    # What the rules say about a file without data rows, which has no group of its own.
    without_rows = parsed.rows.limit(0).agg(*own).first() if own else ()
    counts = parsed.rows.groupBy("file_name").agg(*aggs, *own)
    files = parsed.files.filter(F.col("readable")).select("file_name", "header")
    j = files.join(counts, "file_name", "left")
    hdr = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    entries = []
    for c in profile.required:
        present = F.array_contains(hdr, c)
        entries.append(F.struct(F.lit(f"exists:{c}").alias("rule"), present.alias("success"),
                                F.lit(None).cast("long").alias("unexpected_count")))
    for kind, prefix in (("_null", "not_null"), ("_rng", "between")):
        for i, (c, _, _) in enumerate(feats):
            present = F.array_contains(hdr, c)
            cnt = F.when(present, F.coalesce(F.col(f"{kind}{i}"), F.lit(0))).cast("long")
            entries.append(F.struct(F.lit(f"{prefix}:{c}").alias("rule"),
                                    (present & (cnt == 0)).alias("success"), cnt.alias("unexpected_count")))
    for i, r in enumerate(rules):
        entries.append(F.struct(F.lit(f"custom:{r.name}").alias("rule"),
                                F.coalesce(f"_own{i}", F.lit(without_rows[i])).alias("success"),
                                F.lit(None).cast("long").alias("unexpected_count")))
    return j.select("file_name", F.explode(F.array(*entries)).alias("r")) \
            .select("file_name", "r.rule", "r.success", "r.unexpected_count")


def route_rows(flags: DataFrame, stats: DataFrame) -> DataFrame:
    """Zone and output name of every parsed row.

    Whole files keep their own name; a file with good and bad rows is split
    into ``good_<name>`` and ``bad_<name>``.
    """
    r = flags.join(stats.select("file_name", "route"), "file_name")
    zone = F.when(F.col("route") == "split", F.when(F.col("is_bad"), "bad").otherwise("good")) \
            .otherwise(F.col("route"))
    name = F.when(F.col("route") == "split", F.concat(zone, F.lit("_"), F.col("file_name"))) \
            .otherwise(F.col("file_name"))
    return r.withColumn("zone", zone).withColumn("output_name", name).drop("route")
