"""Scoring: the ledger, request building and validation, decisions and the log.

Request bodies are parsed once into Spark's VARIANT type, so each JSON value
keeps its own type (integer, decimal, double, string, object) and the strict
contract (integers may be 2.0 or "14", never 2.5 or "abc") is checked with
column expressions over the item array in the row itself, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import cells as C
from restock.operators.ordinal import global_positions
from restock.profiles import CORE, EXTENDED

MAX_SOURCE_CHARS = 20
DEFAULT_SOURCE = "webapp"
SCHEDULED_SOURCE = "scheduled"
FEATURES_TYPE = "struct<order_dow:int,order_hour_of_day:int,days_since_prior:double>"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# ---- ledger and pending files --------------------------------------------------------


def ledger_names(ledger_lines: DataFrame | None) -> DataFrame | None:
    """Distinct trimmed, non-blank names of the ledger (None when there is no ledger)."""
    if ledger_lines is None:
        return None
    names = ledger_lines.select(F.trim(F.col("line")).alias("file_name"))
    return names.filter(F.col("file_name") != "").distinct()


def good_zone_rows(routed: DataFrame) -> DataFrame:
    """Rows of the good zone under the file and position they came from, with the name of their output file."""
    good = routed.filter(F.col("zone") == "good")
    if "cells" not in good.columns:
        good = good.withColumn("cells", F.map_from_arrays("header", "vals"))
    return good.select("file_name", "row_idx", "output_name", "header", "cells")


def by_output_file(good: DataFrame) -> DataFrame:
    """Good-zone rows under the name of their output file, which is what the ledger holds; ``source_file`` keeps the other."""
    return good.withColumnRenamed("file_name", "source_file").withColumnRenamed("output_name", "file_name")


def good_file_names(grades: DataFrame) -> DataFrame:
    """The names of the files in the good zone, from the grades of the dropped files."""
    name = F.when(F.col("route") == "split", F.concat(F.lit("good_"), "file_name")).otherwise(F.col("file_name"))
    return grades.filter(F.col("route") != "bad").select(name.alias("file_name"))


def unscored_files(good_names: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Good-zone names not in the ledger, with their 1-based rank in code-point order."""
    pending = good_names.select("file_name").distinct()
    if ledger is not None:
        pending = pending.join(ledger, "file_name", "left_anti")
    ranked = global_positions(pending, [F.col("file_name").cast("binary")], "_pos")
    return ranked.select("file_name", (F.col("_pos") + 1).cast("int").alias("position"))


def mark_scored(ledger: DataFrame | None, scored_files: DataFrame) -> DataFrame:
    """The ledger after a run: old names plus the files just scored, one row each."""
    new = scored_files.select("file_name")
    return (new if ledger is None else ledger.unionByName(new)).distinct()


def scorable_rows(good_rows: DataFrame, pending: DataFrame) -> DataFrame:
    """Good rows of pending files that carry at least one feature column."""
    rows = good_rows.join(pending.select("file_name"), "file_name", "left_semi")
    has_feature = F.exists(F.array(*[F.lit(c) for c in CORE.features]),
                           lambda c: F.array_contains(F.col("header"), c))
    return rows.filter(has_feature)


# ---- building requests from rows ------------------------------------------------------


def build_requests(rows: DataFrame, source: str = SCHEDULED_SOURCE) -> DataFrame:
    """Nest flat rows into requests; rows that cannot be built become rejects with a reason.

    Integer fields are read as numbers and truncated toward zero, the gap stays
    a double, and a file without a user column scores as user 0.  A
    ``source_file`` column is kept.
    """
    def cell(c):
        return F.try_element_at(F.col("cells"), F.lit(c))

    has_user = F.array_contains(F.col("header"), "user_id")
    user = F.when(has_user, C.truncate_to_long(cell("user_id"))).otherwise(F.lit(0).cast("long"))
    dow = C.truncate_to_int(cell("order_dow"))
    hour = C.truncate_to_int(cell("order_hour_of_day"))
    gap = C.to_number(cell("days_since_prior"))
    problems = [F.when(~F.array_contains(F.col("header"), c), F.lit(f"missing column {c}"))
                for c in CORE.features]
    problems.append(F.when(has_user & user.isNull(), F.lit("user_id is not a number")))
    for name, value in (("order_dow", dow), ("order_hour_of_day", hour), ("days_since_prior", gap)):
        problems.append(F.when(F.array_contains(F.col("header"), name) & value.isNull(),
                               F.lit(f"{name} is not a number")))
    reason = F.concat_ws("; ", F.array_compact(F.array(*problems)))
    t = rows.withColumn("reason", reason).withColumn("rejected", F.col("reason") != "")
    features = F.struct(dow.alias("order_dow"), hour.alias("order_hour_of_day"), gap.alias("days_since_prior"))
    return t.select(
        "file_name", "row_idx",
        F.when(~F.col("rejected"), user).alias("user_id"),
        F.when(~F.col("rejected"), features).alias("features"),
        F.lit(source).alias("source"), "rejected",
        F.when(F.col("rejected"), F.col("reason")).alias("reason"),
        "cells", *[c for c in rows.columns if c == "source_file"],
    )


def model_input(requests: DataFrame) -> DataFrame:
    """The model's feature columns (doubles) from a ``features`` struct."""
    return requests.withColumn("order_dow", F.col("features.order_dow").cast("double")) \
        .withColumn("order_hour_of_day", F.col("features.order_hour_of_day").cast("double")) \
        .withColumn("days_since_prior", F.col("features.days_since_prior").cast("double"))


def decide(p: Column) -> tuple[Column, Column]:
    """Positive exactly when the unrounded probability is at least 0.5; report 4 decimals."""
    return p >= F.lit(0.5), F.round(p, 4)


def attach_predictions(scored: DataFrame) -> DataFrame:
    """Input cells with ``reordered`` set from the decision, plus the 4-decimal probability."""
    positive, prob = decide(F.col("p1"))
    flag = positive.cast("int")
    cells = F.map_concat(F.map_filter("cells", lambda k, v: k != "reordered"),
                         F.create_map(F.lit("reordered"), flag.cast("string")))
    return scored.select("file_name", "row_idx", cells.alias("cells"), flag.alias("reordered"),
                         prob.alias("probability"))


def run_summary(scored: DataFrame) -> DataFrame:
    """Rows scored and predicted positive per file, plus a total row with a null file name."""
    per_file = scored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_scored"),
                                               F.count_if(F.col("prediction_result") == 1).alias("positives"))
    total = per_file.agg(F.coalesce(F.sum("rows_scored"), F.lit(0)).cast("long").alias("rows_scored"),
                         F.coalesce(F.sum("positives"), F.lit(0)).cast("long").alias("positives")) \
        .select(F.lit(None).cast("string").alias("file_name"), "rows_scored", "positives")
    return per_file.unionByName(total)


# ---- request bodies ---------------------------------------------------------------------


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def is_json_integer(v: Column) -> Column:
    """A JSON integer, a number with zero fraction, or a string of sign and digits."""
    k = _kind(v)
    dec = F.try_variant_get(v, "$", "decimal(38,10)")
    dbl = F.try_variant_get(v, "$", "double")
    txt = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        F.when(k.isin(*_INTEGRAL), F.lit(True))
         .when(k.startswith("DECIMAL"), dec == F.floor(dec))
         .when(k.isin("DOUBLE", "FLOAT"), (dbl == F.floor(dbl)) & ~F.isnan(dbl) & (F.abs(dbl) < F.lit(9.2e18)))
         .when(k == "STRING", F.regexp_like(txt, F.lit(r"^[+-]?[0-9]+$")))
         .otherwise(F.lit(False)),
        F.lit(False))


def json_integer_value(v: Column) -> Column:
    """The integer an accepted integer value stands for."""
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), F.try_variant_get(v, "$", "double").try_cast("long"))


def is_json_number(v: Column) -> Column:
    """A JSON number, or a string that reads as a decimal number."""
    k = _kind(v)
    txt = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        F.when(k.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(True))
         .when(k == "STRING", C.is_numeric(txt))
         .otherwise(F.lit(False)),
        F.lit(False))


def json_number_value(v: Column) -> Column:
    k = _kind(v)
    return F.when(k == "STRING", C.to_number(F.try_variant_get(v, "$", "string"))) \
        .otherwise(F.try_variant_get(v, "$", "double"))


def _int_in(v: Column, lo: int, hi: int) -> Column:
    return is_json_integer(v) & F.coalesce(json_integer_value(v).between(lo, hi), F.lit(False))


def item_is_valid(x: Column) -> Column:
    """One request item against the strict contract; unknown fields are ignored."""
    feats = _get(x, "$.features")
    src = _get(x, "$.source")
    gap = _get(feats, "$.days_since_prior")
    return (
        _kind(x).startswith("OBJECT")
        & is_json_integer(_get(x, "$.user_id"))
        & F.coalesce(_kind(feats).startswith("OBJECT"), F.lit(False))
        & _int_in(_get(feats, "$.order_dow"), 0, 6)
        & _int_in(_get(feats, "$.order_hour_of_day"), 0, 23)
        & is_json_number(gap) & F.coalesce(json_number_value(gap).between(0, 30), F.lit(False))
        & (src.isNull() | F.coalesce(_kind(src) == "STRING", F.lit(False)))
    )


def parsed_bodies(requests: DataFrame) -> DataFrame:
    """Adds ``items_v``: the ``predictions`` list as variants, null when the body has no list."""
    v = F.try_parse_json(F.col("body"))
    items = F.try_variant_get(v, "$.predictions", "array<variant>")
    return requests.withColumn("items_v", items)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: accepted, items (null without a list) and bad_items."""
    p = parsed_bodies(requests)
    items = F.when(F.col("items_v").isNotNull(), F.size("items_v"))
    bad = F.when(F.col("items_v").isNotNull(), F.size(F.filter("items_v", lambda x: ~item_is_valid(x))))
    out = p.select("request_id", items.cast("int").alias("items"), bad.cast("int").alias("bad_items"))
    return out.select("request_id", F.coalesce((F.col("items") > 0) & (F.col("bad_items") == 0), F.lit(False))
                      .alias("accepted"), "items", "bad_items")


def extended_item_is_valid(features: Column) -> Column:
    """Six features in their ranges: whole numbers, but for the gap in days, which may have a fraction."""
    ok = F.coalesce(_kind(features).startswith("OBJECT"), F.lit(False))
    for name, low, high in EXTENDED.domains:
        v = _get(features, f"$.{name}")
        fits = is_json_number(v) & json_number_value(v).between(low, high) if name == "days_since_prior_order" \
            else _int_in(v, int(low), int(high))
        ok = ok & F.coalesce(fits, F.lit(False))
    return ok


def validate_extended_requests(requests: DataFrame) -> DataFrame:
    """``validate_requests`` for bodies ``{"features": [...]}`` whose items are the six extended features."""
    items = F.try_variant_get(F.try_parse_json(F.col("body")), "$.features", "array<variant>")
    valid = F.transform(items, extended_item_is_valid)
    out = requests.select("request_id", F.when(items.isNotNull(), F.size(items)).alias("items"),
                          F.when(items.isNotNull(), F.size(F.filter(valid, lambda ok: ~ok))).alias("bad_items"))
    return out.select("request_id", F.coalesce((F.col("items") > 0) & (F.col("bad_items") == 0), F.lit(False))
                      .alias("accepted"), "items", "bad_items")


def accepted_items(requests: DataFrame) -> DataFrame:
    """Items of accepted batches whose sources all fit the log (at most 20 characters)."""
    p = parsed_bodies(requests)
    ok = F.coalesce((F.size("items_v") > 0) & F.forall("items_v", item_is_valid), F.lit(False))
    fits = F.forall("items_v", lambda x: F.coalesce(
        F.length(F.try_variant_get(x, "$.source", "string")) <= MAX_SOURCE_CHARS, F.lit(True)))
    p = p.filter(ok & fits)
    x = p.select("request_id", "received_at", F.posexplode("items_v").alias("item_idx", "item"))
    feats = _get(F.col("item"), "$.features")
    features = F.struct(
        json_integer_value(_get(feats, "$.order_dow")).cast("int").alias("order_dow"),
        json_integer_value(_get(feats, "$.order_hour_of_day")).cast("int").alias("order_hour_of_day"),
        json_number_value(_get(feats, "$.days_since_prior")).alias("days_since_prior"),
    )
    return x.select(
        "request_id", "received_at", F.col("item_idx").cast("int"),
        json_integer_value(_get(F.col("item"), "$.user_id")).alias("user_id"),
        features.alias("features"),
        F.coalesce(F.try_variant_get("item", "$.source", "string"), F.lit(DEFAULT_SOURCE)).alias("source"),
    )


# ---- prediction log ---------------------------------------------------------------------


def log_rows(scored: DataFrame, order_cols: list[str], id_base: int, model_version: str,
             created_at: Column, features_type: str = FEATURES_TYPE) -> DataFrame:
    """Scored rows as prediction-log rows, with ids after ``id_base`` in ``order_cols`` order."""
    positive, prob = decide(F.col("p1"))
    ranked = global_positions(scored, order_cols, "_pos")
    return ranked.select(
        (F.col("_pos") + F.lit(id_base + 1)).cast("long").alias("id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("features").cast(features_type).alias("input_features"),
        positive.cast("int").alias("prediction_result"),
        prob.alias("probability"),
        "source",
        F.lit(model_version).alias("model_version"),
        created_at.cast("timestamp_ntz").alias("created_at"),
        *order_cols,
    )
