"""Scratch memory of the helpers that run inside tasks: it must not follow the number of pairs or the length of texts."""

import tracemalloc

import numpy as np

from restock.llm.near_duplicates import _likely
from restock.llm.words import word_hashes


def peak_megabytes(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_pairs_of_a_neighbourhood_need_little_memory():
    common = np.arange(1, 200, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(np.append(common, np.uint64(i))) for i in range(400)]       # 79,800 near pairs
    sizes = np.full(len(sets), 200.0)
    assert _likely(sets, sizes).sum() == 400 * 399
    assert peak_megabytes(lambda: _likely(sets, sizes)) < 40


def test_long_texts_are_hashed_in_small_pieces():
    text = "some words of a text " * 100_000
    word_hashes(["warm up"])
    assert peak_megabytes(lambda: word_hashes([text])) < 25
