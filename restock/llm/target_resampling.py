"""Importance resampling: draw the documents that look most like a target corpus.

Words and pairs of neighbouring words are hashed into ``BUCKETS``.  A bucket
gains by how much more often the target uses it than the corpus does, and a
document weighs as much as its features gain on average.  Gumbel noise, drawn
from the document's id, turns the highest scores into a sample without
replacement in proportion to the weights.

The scores are stored once.  The lowest score that is drawn is found by
bisection with exact counts over that table, then the same among the ids that
tie at it, so no global sort is needed and only the drawn rows are ranked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.words import keep_batches_small
from restock.operators.ordinal import global_positions
from restock.session import stage
from restock.sources.tables import read_table

BUCKETS = 10_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")                              # of lower-cased UTF-8
_RUN = re.compile(rb"(?s).{1,1048576}[0-9a-z\x80-\xff]*")               # long texts are cut behind words


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's words and word pairs, one run of text at a time."""
    before = None
    for run in _RUN.finditer((text or "").encode("utf-8", "surrogatepass").lower()):
        words = _WORD.findall(run[0])
        if not words:
            continue
        single = list(map(crc32, words))
        # A checksum goes on from that of the word before, so pairs need no joined text.
        start, single_before = (words, [before, *single]) if before is not None else (words[1:], single)
        pairs = list(map(crc32, map(b" ".__add__, start), single_before))
        before = single[-1]
        yield np.array(single + pairs, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of ``texts(text string, ...)`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for found in feature_buckets(text):
                    total += np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    keep_batches_small(texts.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over corpus, of each bucket."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_scores(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (all long) of every row of ``docs(doc_id, text, ...)``.

    A text without words weighs 0.  Rows without doc_id get no score.
    """
    keep_batches_small(docs.sparkSession)

    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n = total = 0
            for found in feature_buckets(text):
                n += len(found)
                total += int(gains[found].sum())
            rows.append((n, total // n if n else 0))
        return pd.DataFrame(rows, columns=["n_features", "weight"], dtype="int64")

    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 4294967296.0
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       weigh.asNondeterministic()(F.col("text").cast("string")).alias("judged")) \
        .select("doc_id", F.ceil(F.col("judged.n_features") / 2).alias("n_words"), "judged.n_features", "judged.weight",
                (F.col("judged.weight") + F.floor(-1000 * F.log(-F.log(noise)))).alias("score"))


def _smallest(low: int, high: int, enough: Callable[[int], bool]) -> int:
    """The smallest number from low to high that is enough; the highest always is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """A stored table ``scored(doc_id, score, ...)`` plus rank: 1, 2, ... for the drawn rows, null for the others.

    Drawn are ``percent`` of the rows that are ``eligible`` (rounded down), the
    highest scores first and the smaller doc_id among equal ones.  Rows equal in
    both are interchangeable.
    """
    able = scored.where(eligible)
    n, least, most, first, last = able.agg(F.count("*"), F.min("score"), F.max("score"), F.min("doc_id"),
                                           F.max("doc_id")).first()
    take = percent * n // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not take:
        return scored.select("*", unranked)
    cut = -_smallest(-most, -least, lambda low: able.where(F.col("score") >= -low).count() >= take)
    tied = able.where(F.col("score") == cut)
    room = take - able.where(F.col("score") > cut).count()
    last_tied = _smallest(first, last, lambda high: tied.where(F.col("doc_id") <= high).count() >= room)
    drawn = F.coalesce(F.expr(eligible) & ((F.col("score") > cut) | (F.col("score") == cut) & (F.col("doc_id") <= last_tied)),
                       F.lit(False))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = global_positions(scored.where(drawn), [F.desc("score"), "doc_id"], "place", ranges)
    rank = F.when(F.col("place") < take, F.col("place") + 1).alias("rank")
    return placed.select(*scored.columns, rank).union(scored.where(~drawn).select("*", unranked))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                       seed: int = 7) -> DataFrame:
    """Rank the ``percent`` of documents drawn towards the texts of ``target(text, ...)``.

    Returns doc_id, n_words, n_features, weight, score and rank of every row of
    ``docs(doc_id long, text string, ...)``.  Documents with fewer than
    ``least_words`` words or without doc_id are weighed but never drawn.  An
    empty target only levels the weights.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stage(importance_scores(docs, gains, seed), "importance-scores")
    return rank_highest(scored, f"n_words >= {least_words} and doc_id is not null", percent)


def benchmark_like_documents_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw the quarter of a table folder's documents that is most like its benchmark."""
    ranked = resample_to_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
