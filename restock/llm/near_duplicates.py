"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A document's set holds its distinct five-word shingles.  Each register of its
sketch keeps the smallest exponentially distributed hash over the set, rounded
down to a power of ``SPACING``; registers of a union are the maximum of the
registers, and two registers agree about as often as the sets overlap.

1. Documents with equal sets are one class, compared once.
2. Three registers at a time form a band.  Classes that share a band belong to
   one neighbourhood (a connected component of the band links).
3. Inside a neighbourhood the registers give every pair's likeliest similarity;
   pairs that are far below the threshold go.
4. What is left is compared on full sets, as products of incidence matrices.
   Only a spanning forest of the confirmed links leaves the task.

With 24 bands of 3 registers a pair at similarity 0.75 stays unseen with
probability (1 - 0.75**3)**24, about 2 in a million, and less above it.  Large
neighbourhoods are dealt out as pairs of blocks, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.groups import connected_components, sorted_groups
from restock.llm.words import distinct, keep_batches_small, mix, text_slices, window_hashes, word_hashes
from restock.session import stage
from restock.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75              # documents at this Jaccard similarity or above are linked
BANDS, BAND_ROWS = 24, 3
REGISTERS = BANDS * BAND_ROWS
SPACING = 1.001           # ratio between neighbouring register values
TOP = 65534               # largest register value
SCALE = 20.0              # hash rate; puts sets of any size well inside the registers' range
MARGIN = 0.25             # about five standard errors of the estimate from 72 registers
BLOCK = 1000              # classes in one block of a large neighbourhood
PAIRS_AT_ONCE = 4096      # whose likelihoods are worked out together; each takes some kilobytes of scratch memory

_KEYS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_FACTORS = ((_KEYS >> np.uint64(32)) | np.uint64(1)).astype(np.uint32)[:, None]


def shingle_sets(texts: pd.Series) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles."""
    return [distinct(shingles) for shingles in window_hashes(*word_hashes(texts), SHINGLE_WORDS)]


def set_registers(hashes: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes, as uint16."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (_FACTORS * short[at:at + 512]).min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / SCALE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SPACING)) + TOP // 4, 0, TOP + 1).astype(np.uint16)


def likeliest_similarity(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the seen register comparisons likeliest.

    ``above`` and ``below`` count registers of a that are larger and smaller
    than b's.  The likelihood is evaluated on a grid of 40 similarities up to
    the largest that the set sizes allow.
    """
    share = size_a / (size_a + size_b)
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.linspace(0, 1, 40)[None, :] * most[:, None]
    step = (SPACING - 1) / SPACING

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * step) / np.log(SPACING)

    more = chance(share[:, None] - (1 - share[:, None]) * grid)
    less = chance(1 - share[:, None] - share[:, None] * grid)
    same = np.clip(1 - more - less, 1e-9, 1)
    fit = above[:, None] * np.log(more) + below[:, None] * np.log(less) \
        + (REGISTERS - above - below)[:, None] * np.log(same)
    return grid[np.arange(len(grid)), fit.argmax(axis=1)]


def _forest(linked: np.ndarray) -> list[np.ndarray]:
    """The connected groups, as index arrays, of a symmetric boolean matrix."""
    left, found = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if left[start]:
            left[start] = False
            members, front = [start], np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & left)
                left[front] = False
                members.extend(front.tolist())
            found.append(np.array(members))
    return found


def _likely(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Matrix of the pairs whose estimated similarity is within the margin of the threshold."""
    registers = np.stack([set_registers(s) for s in sets])
    above = np.zeros((len(sets), len(sets)), np.int16)
    for column in registers.T:
        above += column[:, None] > column[None, :]
    equal = REGISTERS - above - above.T
    a, b = np.nonzero(np.triu(equal >= REGISTERS // 4, 1))
    likely = np.zeros(above.shape, bool)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        i, j = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
        likely[i, j] = likeliest_similarity(above[i, j], above[j, i], sizes[i], sizes[j]) >= PERCENT / 100 - MARGIN
    return likely | likely.T


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets; shingles held by one set alone take no part."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingle = np.concatenate(sets)
    order = np.argsort(shingle)
    owner, shingle = owner[order], shingle[order]
    again = np.concatenate([[False], shingle[1:] == shingle[:-1], [False]])
    common = again[1:] | again[:-1]
    owner, shingle = owner[common], (np.cumsum(~again[:-1][common]) - 1)
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        low, high = np.searchsorted(shingle, [at, at + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[low:high], shingle[low:high] - at] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared


def confirmed_links(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join every two nodes connected at the threshold, one less than each group's size."""
    sizes = np.array([len(s) for s in sets], np.float64)
    links = []
    for near in _forest(_likely(sets, sizes)):
        if len(near) > 1:
            shared, size = _shared([sets[i] for i in near]), sizes[near]
            linked = 100 * shared >= PERCENT * (size[:, None] + size[None, :] - shared)
            links += [(nodes[near[group[0]]], nodes[near[other]]) for group in _forest(linked) for other in group[1:]]
    return links


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in text_slices(batches):
        rows = []
        for doc, hashes in zip(batch["doc_id"], shingle_sets(batch["text"])):
            sums = (int(hashes.sum(dtype=np.uint64)), int(mix(hashes + np.uint64(1)).sum(dtype=np.uint64)))
            rows.append((doc, len(hashes), *np.array(sums, np.uint64).view(np.int64).tolist(),
                         set_registers(hashes).tobytes() if len(hashes) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "registers"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in text_slices(batches):
        yield pd.DataFrame({"node": batch["node"], "near": batch["near"],
                            "hashes": [shingles.tobytes() for shingles in shingle_sets(batch["text"])]})


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in sorted_groups(batches, ["near", "low", "high"]):
        links = confirmed_links(group["node"].to_numpy(), [np.frombuffer(h, np.uint64) for h in group["hashes"]])
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id long, text string)`` with the group of near copies it is in.

    Returns doc_id, n_shingles (distinct shingles; 0 for a null text or one
    without words, which is linked with nothing), component_id (the smallest
    doc_id reachable over links, its own if there is none) and kept (whether
    the row stands for its group).  Rows that share a doc_id count as one
    document; a row without doc_id gets a null component and is kept.  Other
    columns of ``docs`` are ignored.
    """
    keep_batches_small(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stage(texts.where("doc_id is not null").mapInPandas(
        _sketches, "doc_id long, n_shingles long, sum_a long, sum_b long, registers binary"), "sketches")

    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("node"))
    firsts = full.join(classes.withColumnRenamed("node", "doc_id"), ["sum_a", "sum_b", "doc_id"], "left_semi")
    width = 2 * BAND_ROWS
    bands = firsts.select(F.col("doc_id").alias("node"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    close = bands.join(shared.select("band", "b"), "band").select(F.col("node").alias("a"), "b")
    near = stage(connected_components(close), "neighbourhoods")

    # The same merge join at every size, so that costs grow in step with the input.
    members = near.select(F.col("node").alias("doc_id"), F.col("component").alias("near")).hint("merge")
    sets = stage(texts.join(members, "doc_id")
                 .select(F.col("doc_id").alias("node"), "near", "text")
                 .mapInPandas(_sets, "node long, near long, hashes binary"), "shingle-sets")
    blocks = near.groupBy(F.col("component").alias("near")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = sets.join(blocks, "near").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("near", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "hashes")
    links = dealt.repartition("near", "low", "high").sortWithinPartitions("near", "low", "high") \
        .mapInPandas(_links, "a long, b long")
    groups = connected_components(links)

    named = classes.join(groups, "node", "left") \
        .select("sum_a", "sum_b", F.coalesce("component", "node").alias("component_id"))
    # A document without words has sums of zero, which no class has.
    found = sketches.join(named, ["sum_a", "sum_b"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"),
                                                   F.lit(None).cast("long").alias("component_id"))
    return found.union(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document of a table folder."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies, columns unchanged."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").hint("merge")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
