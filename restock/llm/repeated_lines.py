"""Removal of lines that several documents share, found by probing perfect-hash shards.

The distinct hashes of repeated lines are dealt into shards of about
``SHARD_LINES``.  Each shard is one binary cell: a minimal perfect hash and,
in its order, a fingerprint, the number of occurrences and the first document
of every line.  Documents send their line hashes to the shards and get back
the numbers of the lines to drop; line texts are never joined.

A shard whose lines occur very often is copied, and its probes are dealt over
the copies, so a line that a third of all documents hold is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from restock.llm.groups import sorted_groups
from restock.llm.perfect_hash import PerfectHash, pack, unpack
from restock.llm.words import keep_batches_small
from restock.session import stage
from restock.sources.tables import read_table

LEAST_CHARS = 10           # shorter lines (after trimming) are never dropped
SHARD_LINES = 1 << 16      # repeated lines in one shard
COPY_PROBES = 1 << 17      # occurrences that one copy of a shard answers
_SPACES = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without surrounding spaces, A-Z lower-cased: lines with equal keys are the same line."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(_SPACES)), upper, upper.lower())


def _line_hashes(docs: DataFrame) -> DataFrame:
    """(row_hash, doc_id, line_no, first, second) of every line long enough to count."""
    lines = docs.where("doc_id is not null and text is not null") \
        .select("doc_id", "row_hash", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")) \
        .select("doc_id", "row_hash", "line_no", line_key(F.col("line")).alias("key")) \
        .where(F.char_length("key") >= LEAST_CHARS)
    return lines.select("doc_id", "row_hash", "line_no", F.xxhash64("key").alias("first"),
                        F.xxhash64(F.lit(1), "key").alias("second"))


def _unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def _build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines in sorted_groups(batches, ["shard"]):
        first, second = _unsigned(lines["first"]), _unsigned(lines["second"])
        index = PerfectHash.build(first, second)
        order = np.argsort(index.numbers(first, second))
        cell = pack(sizes=np.array(index.sizes), words=index.words, fingerprints=second[order],
                    counts=lines["n"].to_numpy()[order], owners=lines["owner"].to_numpy()[order])
        yield pd.DataFrame({"shard": [lines["shard"].iloc[0]], "n": [lines["n"].sum()], "cell": [cell]})


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in sorted_groups(batches, ["shard", "copy"]):
        if group["cell"].iloc[0] is None:
            continue                                   # no line of this shard repeats
        held, probes = unpack(group["cell"].iloc[0]), group.iloc[1:]
        if not len(probes):
            continue
        index, second = PerfectHash(held["sizes"].tolist(), held["words"]), _unsigned(probes["second"])
        number = index.numbers(_unsigned(probes["first"]), second)
        known = (number >= 0) & (held["fingerprints"][number] == second)
        drop = known & (held["owners"][number] != probes["doc_id"].to_numpy())
        yield probes.loc[drop, ["doc_id", "row_hash", "line_no"]]


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(text, numbers):
        if text is None or numbers is None:
            return text
        gone = set(numbers)
        return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
    return pd.Series([kept(*pair) for pair in zip(texts, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id long, text string, ...)`` without the lines that a smaller doc_id holds too.

    A line of at least ten characters whose key is found in two or more
    documents stays only in the smallest doc_id, there with all its copies.
    Returns the columns of ``docs`` with the new text, plus _n_lines (before
    dropping) and _n_dropped, which replace columns of those names.  A null text stays null and counts as one empty
    line; a row without doc_id is neither compared nor changed.  Repeated rows
    are treated alike.
    """
    keep_batches_small(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("text", "_n_lines", "_n_dropped")]
    # The given columns travel in a struct, so none of their names can clash with those used here.
    rows = docs.select(F.struct(*own).alias("given"), "text", F.xxhash64("text").alias("row_hash"))
    lines = _line_hashes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                     F.xxhash64("text").alias("row_hash")))
    repeated = stage(lines.groupBy("first", "second")
                     .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                     .where("owner < last").drop("last"), "repeated-lines")
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    shard = F.pmod(F.col("first"), F.lit(shards)).alias("shard")
    index = stage(repeated.select("*", shard).repartition("shard").sortWithinPartitions("shard")
                  .mapInPandas(_build_shards, "shard long, n long, cell binary"), "line-shards")

    # One row per SHARD_LINES repeated lines, each of a few bytes: small enough to broadcast at any size.
    copies = index.select("shard", F.ceil(F.col("n") / COPY_PROBES).alias("copies"))
    probes = lines.select("*", shard).join(F.broadcast(copies), "shard") \
        .withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies"))) \
        .select("shard", "copy", F.lit(None).cast("binary").alias("cell"), "doc_id", "row_hash", "line_no",
                "first", "second")
    tables = index.join(copies, "shard") \
        .select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "cell",
                *[F.lit(0).cast("long").alias(c) for c in ("doc_id", "row_hash", "line_no", "first", "second")])
    answers = tables.union(probes).repartition("shard", "copy") \
        .sortWithinPartitions("shard", "copy", F.col("cell").isNull()) \
        .mapInPandas(_probe, "doc_id long, row_hash long, line_no long")
    dropped = answers.groupBy("doc_id", F.col("row_hash").alias("hash")).agg(F.collect_set("line_no").alias("dropped"))

    joined = rows.join(dropped, (F.col("given")["doc_id"] == F.col("doc_id")) & (F.col("row_hash") == F.col("hash")), "left")
    return joined.select(*[F.col("given")[c].alias(c) for c in own], _without_lines("text", "dropped").alias("text"),
                         F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(1)).cast("long").alias("_n_lines"),
                         F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("_n_dropped"))


def repeated_lines_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its line counts and the digest of the text left after repeated lines are dropped."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
