"""Runs of equal keys in sorted batches, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import stage


def sorted_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition whose rows arrive sorted by ``keys``, also where a group spans batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for key in keys:
            values = batch[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[-1][key].iloc[-1] != values[0]
        cuts = [0, *np.flatnonzero(changed).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if held and changed[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            if end > start:
                held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links(a, b)``; component is the smallest node reachable.

    Alternates two star steps: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows.  Each step is a grouped
    minimum and a join, so a node with very many links is combined before it is
    shuffled and its join is split.  Rounds are written to shared storage; they
    end when the links no longer change, after about the logarithm of the
    longest chain.
    """
    def pointed(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return pairs.join(least, "a")

    def checksum(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before, now = None, checksum(pairs)
    while now != before:
        both = pairs.union(pairs.select("b", "a"))
        large = pointed(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = pointed(large)
        pairs = stage(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                      .where("a <> b").distinct(), "links")
        before, now = now, checksum(pairs)
    own = pairs.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
