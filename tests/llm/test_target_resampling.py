"""Resampling towards a target against a plain version with whole lists and a full sort."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from restock.llm import target_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall((text or "").encode().lower().decode())
    return words, [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def drawn(rows, target):
    """The expected result rows, in no order."""
    corpus = Counter(b for row in rows for b in features(row[1])[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    out = []
    for row in rows:
        words, found = features(row[1])
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        score = None
        if row[0] is not None:
            h = int(sha256(f"7:{row[0]}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([row[0], len(words), len(found), weight, score, None])
    able = sorted((r for r in out if r[0] is not None and r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:25 * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


def test_draw_matches_a_full_sort(docs, corpus, no_docs):
    spark = docs.sparkSession
    rows = [*corpus, (None, corpus[0][1], "en", "s", 1, "x"), (900, "İstanbul Straße 12 " * 30, None, None, 0, None)]
    target = [corpus[2][1], corpus[7][1], None, ""]
    made = spark.createDataFrame(rows, docs.schema).withColumnRenamed("component_id", "place") \
        .withColumnRenamed("n_chars", "score")
    wanted = spark.createDataFrame([(text, "clash") for text in target], "text string, rank string")
    got = resampling.resample_to_target(made, wanted).collect()
    assert sorted(map(tuple, got), key=str) == drawn(rows, target)
    got = resampling.resample_to_target(made, no_docs).collect()
    assert sorted(map(tuple, got), key=str) == drawn(rows, [])
    assert resampling.resample_to_target(no_docs, wanted).count() == 0


def test_runs_of_a_long_text_give_the_features_of_the_whole(monkeypatch):
    text = "Ab1 é-x  12 zz, " * 50 + "end"
    whole = Counter(features(text)[1])
    monkeypatch.setattr(resampling, "_RUN", re.compile(rb"(?s).{1,7}[0-9a-z\x80-\xff]*"))
    runs = list(resampling.feature_buckets(text))
    assert len(runs) > 50 and Counter(b for run in runs for b in run.tolist()) == whole


@pytest.mark.parametrize("percent", [0, 1, 40, 100])
def test_ties_go_to_the_smaller_id(spark, percent):
    rows = [(i // 2, (i * 7919) % 5 - 2, i % 3 > 0) for i in range(200)]           # equal scores and repeated ids
    scored = spark.createDataFrame(rows, "doc_id long, score long, able boolean")
    able = sorted((-score, i) for i, score, able in rows if able)
    got = sorted((r["rank"], -r["score"], r["doc_id"]) for r in
                 resampling.rank_highest(scored, "able", percent).where("rank is not null").collect())
    take = percent * len(able) // 100
    assert got == [(rank, *row) for rank, row in enumerate(able[:take], 1)]
