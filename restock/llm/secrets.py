"""Secrets in texts: plain patterns, and weak parts that count only beside their complement.

Plain kinds are key assignments, access keys and long hex strings.  Weak kinds
are account names, opaque tokens and service addresses.  Each says little by
itself, so it is reported only when the parts that complete a credential stand
in the same scope (text without a blank line) within ``REACH`` characters: a
token beside an identifier, an identifier beside a secret, an address beside
both.

The interval join of the parts is a range frame over their positions, so a
crowded scope costs no more than sorting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.session import stage
from restock.sources.tables import read_table

REACH = 300
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6            # characters of an assigned value

# Kinds in the order in which spans with equal starts are listed.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": r"""(?<![A-Za-z0-9_])(?i:user(?:name)?|login|client_?id|access_?(?:key_?)?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}""",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}",
    "address": r"(?<![A-Za-z])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+(?::[0-9]+)?",
}
BASE = ("assign", "access", "hex")
_BLANK_LINE = r"\n[\x20\t\r]*\n"


def _found(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern and the length of the text before each; null if there is none."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), gaps.alias("gaps"),
                                                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("texts")))


def _parts(scanned: DataFrame) -> DataFrame:
    """(row, kind, start, stop) of every match and blank line, from the gaps between matches."""
    each = scanned.select("row", F.explode("found").alias("f")) \
        .select("row", "f.kind", F.posexplode(F.arrays_zip("f.gaps", "f.texts")).alias("at", "m")) \
        .select("row", "kind", "at", F.col("m.gaps").alias("gap"), F.col("m.texts").alias("text"))
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.char_length("text"), F.lit(0))
    stop = F.sum(F.col("gap") + size).over(before)
    value = F.regexp_extract("text", ASSIGN, 2)
    return each.select("row", "kind", (stop - size).alias("start"), stop.alias("stop"), "text") \
        .where(F.col("text").isNotNull() & ((F.col("kind") != "assign") | (F.char_length(value) >= LEAST_VALUE))) \
        .drop("text")


def _complete(parts: DataFrame) -> DataFrame:
    """All plain parts, and the weak ones that stand apart from them and beside their complement."""
    order = Window.partitionBy("row").orderBy("start")
    parts = parts.withColumn("scope", F.sum(F.when(F.col("kind") == "break", 1).otherwise(0)).over(order)) \
        .where("kind <> 'break'")
    plain = F.col("kind").isin(*BASE)
    covered = F.max(F.when(plain, F.col("stop"))).over(order) > F.col("start")
    ahead = order.rangeBetween(0, Window.unboundedFollowing)
    covers = F.min(F.when(plain, F.col("start"))).over(ahead) < F.col("stop")
    parts = parts.withColumn("apart", ~F.coalesce(covered | covers, covered, covers, F.lit(False))) \
        .where(plain | F.col("apart"))
    near = Window.partitionBy("row", "scope").orderBy("start").rangeBetween(-REACH, REACH)

    def beside(*kinds: str) -> Column:
        return F.max(F.col("kind").isin(*kinds)).over(near)

    identified, secret = beside("access", "account"), beside("assign", "hex", "opaque")
    kind = F.col("kind")
    return parts.withColumn("reported", F.when(kind == "opaque", identified).when(kind == "account", secret)
                            .when(kind == "address", identified & secret).otherwise(True)).where("reported")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text string)`` with the secrets found in it.

    Returns doc_id, n_assign, n_access, n_hex (counts of the plain kinds),
    base_sha256 (digest of the plain spans) and spans (all spans).  A span is
    ``kind:start:stop`` in characters; spans are ordered by start, then kind,
    and joined by commas.  A null text has none.  Other columns are ignored.
    """
    text = F.col("text").cast("string")
    found = [_found(text, kind, pattern) for kind, pattern in PATTERNS.items()]
    weak = text.rlike("|".join(p for k, p in PATTERNS.items() if k not in BASE))
    found.append(F.when(weak, _found(text, "break", _BLANK_LINE)))
    scanned = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                F.array_compact(F.array(*found)).alias("found")), "secret-parts")

    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "stop").alias("span"))
    plain = F.col("kind").isin(*BASE)
    spans = _complete(_parts(scanned)).groupBy("row").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE],
        F.array_sort(F.collect_list(F.when(plain, span))).alias("base"), F.array_sort(F.collect_list(span)).alias("every"))

    def listed(column: str) -> Column:
        return F.coalesce(F.array_join(F.col(column)["span"], ","), F.lit(""))

    return scanned.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("every").alias("spans"))


def document_secrets_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document of a table folder."""
    return find_secrets(read_table(spark, sf_dir, "documents"))
