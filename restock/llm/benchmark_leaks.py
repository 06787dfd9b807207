"""Benchmark passages in documents, found by the words of their answers and checked word by word.

1. The document frequencies of the benchmark's words weigh them.
2. A distributed randomised SVD of TF-IDF passages, the benchmark's and those of
   every document, gives the latent space of the benchmark's vocabulary.
3. Every document is read in overlapping windows about as long as the
   benchmark items.  An index from words to items gives each window the items
   whose answer, their most telling words, it mostly holds: these are all that
   can be confirmed, however many items there are.
4. A candidate counts if a longest common subsequence covers most of the item.
   That finds reworded passages as well as exact ones.  The cosine in the
   latent space tells how close in content the two are.

The benchmark is held in memory; documents are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.words import distinct, keep_batches_small, text_slices, word_hashes
from restock.session import stage
from restock.sources.tables import read_table

RANK = 256                 # dimensions of the latent space, at most
FIT_WORDS = 64             # words in a passage of a document that helps to fit the space
BENCHMARK_WEIGHT = 50.0    # of a benchmark passage against a corpus passage in the fit
LEAST_COMMON = 0.6         # share of an item's words, in order
ANSWER_WORDS = 5
LEAST_ANSWER = 0.6
_POWER_STEPS = 2
_ROWS_AT_ONCE = 64         # passages multiplied as one small dense matrix
_BLOCKS = 16               # parts in which the tasks' matrices are summed


def _hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to the case of any letter."""
    return word_hashes(text.lower() for text in texts)


class Vocabulary:
    """The distinct words of the benchmark and their weights; all other words only lengthen a passage."""

    def __init__(self, words: np.ndarray):
        self.words = distinct(words)
        self.weights = np.ones(len(self.words) + 1)     # the last one is for all other words
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.words & np.uint64(len(self.maybe) - 1)] = True

    def places(self, words: np.ndarray) -> np.ndarray:
        """The number of each word here, -1 for others."""
        found = np.full(len(words), -1, np.int64)
        hits = np.flatnonzero(self.maybe[words & np.uint64(len(self.maybe) - 1)])
        at = np.minimum(np.searchsorted(self.words, words[hits]), len(self.words) - 1)
        same = self.words[at] == words[hits]
        found[hits[same]] = at[same]
        return found

    def weigh(self, words: np.ndarray) -> np.ndarray:
        return self.weights[self.places(words)]


def _document_counts(vocabulary: Vocabulary):
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(vocabulary.words)
        counts = np.zeros(size + 1, np.int64)           # the last one counts the documents
        for batch in text_slices(batches):
            words, bounds = _hashes(batch["text"])
            places = vocabulary.places(words)
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            counts[:size] += np.bincount(distinct((owner * size + places)[places >= 0]) % size, minlength=size)
            counts[size] += len(batch)
        terms = np.flatnonzero(counts)
        yield pd.DataFrame({"term": terms, "n": counts[terms]})
    return counted


def inverse_frequencies(counts: np.ndarray, docs: int) -> np.ndarray:
    """The weight of words by the number of documents that hold them, and of a word in none.

    It is positive even for a word in every document, so an item that many
    documents hold can still be told by its words.
    """
    return np.log1p((docs + 1) / (np.append(counts, 0) + 1))


def weighted_vocabulary(docs: DataFrame, words: np.ndarray) -> Vocabulary:
    """The benchmark's words weighed by their inverse document frequency."""
    vocabulary = Vocabulary(words)
    counts = np.zeros(len(vocabulary.words) + 1)
    for term, n in docs.select("text").mapInPandas(_document_counts(vocabulary), "term int, n long") \
            .groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    vocabulary.weights = inverse_frequencies(counts[:-1], int(counts[-1]))
    return vocabulary


def _sparse_rows(vocabulary: Vocabulary, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF passages as (row, place, value) entries in order; ``row`` numbers the passage of each word."""
    places, size = vocabulary.places(words), len(vocabulary.words)
    lengths = np.maximum(np.sqrt(np.bincount(row, vocabulary.weights[places] ** 2)), 1e-9)
    known = places >= 0
    held, times = np.unique(row[known] * size + places[known], return_counts=True)
    row, places = np.divmod(held, size)
    return row, places, times * vocabulary.weights[places] / lengths[row]


def _add_product(total: np.ndarray, basis: np.ndarray, row: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Add A-transposed times A times ``basis`` to ``total`` for the sparse rows of A."""
    cuts = np.searchsorted(row, np.arange(0, row[-1] + 1 + _ROWS_AT_ONCE, _ROWS_AT_ONCE)).tolist() if len(row) else []
    for start, end in zip(cuts, cuts[1:]):
        known, at = np.unique(places[start:end], return_inverse=True)
        held = np.zeros((_ROWS_AT_ONCE, len(known)), basis.dtype)
        held[row[start:end] % _ROWS_AT_ONCE, at] = values[start:end]
        total[known] += held.T @ (held @ basis[known])


def latent_space(passages: DataFrame, benchmark: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """An orthonormal basis of the passages' leading right singular space, one row for each vocabulary word.

    Subspace iteration from a random start: each step sends the small basis to
    the partitions of ``passages(row, places, values)``.  Their products are
    summed block by block in tasks, so one matrix comes back however many
    partitions there are.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(RANK, size)), np.float32))[0]
    for _ in range(_POWER_STEPS):
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def product(part: Iterable) -> Iterable[tuple[int, np.ndarray]]:
            total = np.zeros_like(shared.value)
            for r in part:
                _add_product(total, shared.value, np.frombuffer(r.row, np.int32), np.frombuffer(r.places, np.int32),
                             np.frombuffer(r.values, np.float32))
            return enumerate(np.array_split(total, _BLOCKS))

        blocks = dict(passages.rdd.mapPartitions(product).reduceByKey(np.add, _BLOCKS).collect())
        total = np.concatenate([blocks[at] for at in range(_BLOCKS)]) if blocks else np.zeros_like(basis)
        _add_product(total, basis, *benchmark)
        basis = np.linalg.qr(total)[0]
        shared.unpersist()
    return np.ascontiguousarray(basis, np.float32)


def common_words(item: list[int], passage: list[int]) -> int:
    """The length of the longest common subsequence, by bits of one long number."""
    places: dict[int, int] = {}
    for at, word in enumerate(item):
        places[word] = places.get(word, 0) | (1 << at)
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


class LeakFinder:
    """The benchmark's items by the words of their answers, ready to be looked for in batches of texts."""

    def __init__(self, ids: list, words: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary, space: np.ndarray):
        self.ids, self.vocabulary, self.space = ids, vocabulary, space
        self.items = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        self.vectors, self.answers = np.zeros((len(ids), space.shape[1]), np.float32), []
        for at, item in enumerate(self.items):
            self.vectors[at] = self._direction(item)
            weights = vocabulary.weigh(item)
            known, first = np.unique(item, return_index=True)
            self.answers.append(set(known[np.lexsort((first, -weights[first]))][:ANSWER_WORDS].tolist()))
        lengths = np.diff(bounds)
        power = 2 ** np.ceil(np.log2(np.maximum(lengths, 8))).astype(int)
        self.size = np.where(lengths <= power * 3 // 4, power * 3 // 4, power)      # at most half as long again as the item
        self.needed = np.array([np.ceil(LEAST_ANSWER * len(answer)) for answer in self.answers], np.int64)
        # The items whose answer has a word: those of word i are asked[firsts[i]:firsts[i + 1]].
        asked = np.repeat(np.arange(len(ids)), [len(answer) for answer in self.answers])
        places = vocabulary.places(np.array([word for answer in self.answers for word in answer], np.uint64))
        self.asked = asked[np.argsort(places, kind="stable")]
        self.firsts = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(vocabulary.words)))])

    def _direction(self, passage: np.ndarray) -> np.ndarray:
        """The passage's unit vector in the latent space, so that equal passages have cosine 1 at any rank."""
        places = self.vocabulary.places(passage)
        vector = self.vocabulary.weigh(passage[places >= 0]) @ self.space[places[places >= 0]]
        return vector / max(np.linalg.norm(vector), 1e-9)

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(item, text, window) of every window that can hold enough of an item's answer."""
        places = self.vocabulary.places(words)
        known = np.flatnonzero(places >= 0)
        counts = self.firsts[places[known] + 1] - self.firsts[places[known]]
        known, counts = known[counts > 0], counts[counts > 0]
        at = np.repeat(known, counts)
        item = self.asked[np.repeat(self.firsts[places[known]] - np.cumsum(counts) + counts, counts) + np.arange(len(at))]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        last = np.arange(len(at)) + self.needed[item] - 1
        whole = np.flatnonzero(last < len(at))
        whole = whole[item[last[whole]] == item[whole]]
        first, last, item = at[whole], at[last[whole]], item[whole]
        text = np.searchsorted(bounds, first, side="right") - 1
        size, step = self.size[item], self.size[item] // 4
        near = (last < bounds[text + 1]) & (last - first < size + 2 * step)
        first, last, item, text, size, step = (x[near] for x in (first, last, item, text, size, step))
        start = bounds[text]
        final = np.maximum(-(-(bounds[text + 1] - start - size) // step), 0)
        low = np.maximum(-(-(last - start - size - step + 1) // step), 0)
        each = np.maximum(np.minimum((first - start + step) // step, final) - low + 1, 0)
        window = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        found = np.stack([np.repeat(item, each), np.repeat(text, each), window], axis=1)
        return np.unique(found, axis=0) if len(found) else found

    def leaks(self, texts: pd.Series) -> list[tuple[int, int, float, float]]:
        """(text, item, cosine, share of the item's words in order) of every confirmed window."""
        words, bounds = _hashes(texts)
        found = []
        for item, text, window in self._candidates(words, bounds).tolist():
            size, step, low, high = int(self.size[item]), int(self.size[item]) // 4, bounds[text], bounds[text + 1]
            start = low + window * step
            share = self._confirm(item, words[max(start - step, low):min(start + size + step, high)].tolist())
            if share:
                cosine = self._direction(words[start:min(start + size, high)]) @ self.vectors[item]
                found.append((text, item, float(cosine), share))
        return found

    def _confirm(self, item: int, passage: list[int]) -> float:
        """The share of the item's words that the passage holds in order; 0 if item or answer is not there."""
        if len(self.answers[item].intersection(passage)) < self.needed[item]:
            return 0.0
        share = common_words(self.items[item].tolist(), passage) / len(self.items[item])
        return share if share >= LEAST_COMMON else 0.0


def _passages(vocabulary: Vocabulary):
    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            words, bounds = _hashes(batch["text"])
            place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
            row, places, values = _sparse_rows(vocabulary, words, np.cumsum(place % FIT_WORDS == 0) - 1)
            yield pd.DataFrame({"row": [row.astype(np.int32).tobytes()], "places": [places.astype(np.int32).tobytes()],
                                "values": [values.astype(np.float32).tobytes()]})
    return passages


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents hold, one row per pair.

    Takes ``docs(doc_id, text string)`` and ``benchmark(item_id, text string)``
    and returns doc_id, item_id, cosine and common (share of the item's words
    found in order), each the best of the document's windows.  Documents
    without a leak have no row.  Null and empty texts hold nothing and are not
    looked for.  Rows that share a doc_id count as one document.
    """
    keep_batches_small(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text <> ''")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text <> ''") \
        .distinct().orderBy("item_id", "text").toPandas()
    words, bounds = _hashes(items["text"])
    out = texts.select("doc_id").schema.simpleString()[len("struct<"):-1].replace("doc_id:", "doc_id ")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"{out}, item_id {kind}, cosine double, common double"
    if not len(words):
        return spark.createDataFrame([], schema)

    vocabulary = weighted_vocabulary(texts, words)
    passages = stage(texts.select("text").mapInPandas(_passages(vocabulary), "row binary, places binary, values binary"), "passages")
    row, places, values = _sparse_rows(vocabulary, words, np.repeat(np.arange(len(items)), np.diff(bounds)))
    space = latent_space(passages, (row, places, BENCHMARK_WEIGHT * values), len(vocabulary.words))
    finder = spark.sparkContext.broadcast(LeakFinder(items["item_id"].tolist(), words, bounds, vocabulary, space))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            found = finder.value.leaks(batch["text"])
            yield pd.DataFrame([(batch["doc_id"].iloc[text], finder.value.ids[item], cosine, common)
                                for text, item, cosine, common in found],
                               columns=["doc_id", "item_id", "cosine", "common"])

    return texts.mapInPandas(search, schema).groupBy("doc_id", "item_id") \
        .agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def benchmark_leaks_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items found in the documents of a table folder."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
