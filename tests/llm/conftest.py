"""A small made-up corpus for the text operators: copies, near copies, odd rows and a benchmark."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def sentence(seed: int, words: int = 60) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randint(3, 9))) for _ in range(words))


def changed(text: str, every: int) -> str:
    return " ".join("edited" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    base = [sentence(i) for i in range(12)]
    texts = base + [base[0], base[0].upper(), changed(base[1], 50), changed(base[1], 8), None, "", "  \n ", "two words",
                    "two words", "Shared line of text here\n" + sentence(90), sentence(91) + "\n  shared LINE of text here "]
    texts.append(sentence(92, 30) + " " + sentence(500, 25) + " " + sentence(93, 30))
    texts.append(" ".join(sentence(94 + i % 3, 2000) for i in range(4)))
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"src{i % 4}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5]]                    # one repeated row


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
