"""Document fingerprints by consistent weighted sampling.

A document's terms are its words, weighted by how often they occur.  For each
of ``SAMPLES`` draws every term gets a value from two gamma variates and a
uniform one that depend on the term and the draw alone; the term with the
smallest value is the sample.  Two documents draw the same sample with a
chance equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from restock.llm.words import mix, word_hashes

SAMPLES = 128
TERMS = 1 << 16          # words are hashed to so many terms
_CODES = 256             # a sample is kept as one byte


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Per term and draw: a gamma(2,1) variate, the logarithm of another, a uniform one, and the value at weight 1."""
    def uniform(stream: int) -> np.ndarray:
        at = np.arange(TERMS * SAMPLES, dtype=np.uint64) + np.uint64((stream + 1) << 40)
        return ((mix(at) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)

    rate = -np.log(uniform(0)) - np.log(uniform(1))
    depth = np.log(-np.log(uniform(2)) - np.log(uniform(3)))
    shift = uniform(4)
    return tuple(x.reshape(TERMS, SAMPLES) for x in (rate, depth, shift, depth - rate * (1 - shift)))


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One byte for each draw over terms (0 to TERMS - 1, distinct) with weights of at least 1.

    A term's value is the same at all weights of one level, so the smallest
    value itself tells the sampled term and level.
    """
    rate_of, depth_of, shift_of, single = _variates()
    least = np.full(SAMPLES, np.inf, np.float32)
    for at in range(0, len(terms), 512):
        some, heavy = terms[at:at + 512], weights[at:at + 512] > 1
        if not heavy.all():
            np.minimum(least, single[some[~heavy]].min(axis=0), out=least)
        if heavy.any():
            some, weight = some[heavy], np.log(weights[at:at + 512][heavy]).astype(np.float32)
            rate, shift = rate_of[some], shift_of[some]
            level = np.floor(weight[:, None] / rate + shift)
            np.minimum(least, (depth_of[some] - rate * (level + 1 - shift)).min(axis=0), out=least)
    return (mix(least.view(np.uint32).astype(np.uint64)) % np.uint64(_CODES)).astype(np.uint8)


def text_fingerprints(texts: pd.Series) -> list[str]:
    """The fingerprint of each text in hex; all zeros for a null text or one without words."""
    words, bounds = word_hashes(texts)
    terms = (words % np.uint64(TERMS)).astype(np.int64)
    found = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = np.sort(terms[start:end])
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else own
        counts = np.diff(np.append(first, len(own)))
        found.append(weighted_samples(own[first], counts).tobytes().hex() if len(own) else "00" * SAMPLES)
    return found


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(text_fingerprints(texts), dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series([], dtype=float)
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1) for side in (left, right))
    agree = (a == b).mean(axis=1)
    return pd.Series(np.clip((agree - 1 / _CODES) / (1 - 1 / _CODES), 0, 1))


def fingerprint(text: Column) -> Column:
    """A string that is equal for equal texts and agrees in as many places as two texts are alike."""
    return _fingerprints(text.cast("string"))


def likeness(left: Column, right: Column) -> Column:
    """The estimated generalised Jaccard similarity, 0 to 1, of the texts behind two non-null fingerprints.

    Samples that agree by chance, one in 256, are taken off.  The standard
    error is at most 0.045.  Two texts without words are alike.
    """
    return _likeness(left, right)
