"""Lexicon encoding against the tokenizer's own encoding and decoding of whole texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restock.llm import token_ids
from restock.llm.word_lexicon import WordLexicon


@pytest.fixture(scope="module")
def definition() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_lexicon_holds_exactly_its_words():
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))).encode() for _ in range(500)}
    entries = {word: packed([draw.randrange(50_000) for _ in range(draw.randint(0, 4))]) for word in words}
    entries[b"x" * 64] = packed([7])
    data = WordLexicon.compile(entries)
    others = [b"a" * 9, b"", b"zebra", b"x" * 63, b"x" * 65, *{word + b"!" for word in words}, *{word[:-1] for word in words}]
    for word, found in zip([*entries, *others], WordLexicon(data).find([*entries, *others])):
        assert found == entries.get(word)
    assert WordLexicon(WordLexicon.compile({})).find([b"a", b""]) == [None, None]
    assert WordLexicon(data).find([]) == []


def test_endings_are_shared():
    alike = WordLexicon.compile({start + b"-ending": packed([1]) for start in (b"a", b"b", b"c", b"d")})
    assert alike[1] == len(b"-ending") + 2          # one chain of states behind the start


@pytest.mark.parametrize("lexicon_words", [0, 50, token_ids.LEXICON_WORDS])
def test_ids_equal_the_tokenizer(docs, corpus, no_docs, definition, lexicon_words):
    texts = [row[1] for row in corpus] + [
        "Isn't it? IT'S we'll I'M x's 's", "ΟΔΥΣΣΕΥΣ ΣΑΣ İI ǅ ﬁ", "é ́a  b c\x1cd\x85e", "日本語 テキスト 한국어 🙂🙂 👩‍👩‍👧",
        "a<|endoftext|>b <|startoftext|> <|endoftext", "x" * 3000, "1234 5.6 --- ...", "\x00 \x7f�", "the the THE The " * 400]
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = token_ids.encode_texts(rows, definition, lexicon_words)
    assert encoded.columns == rows.columns
    got = encoded.select("doc_id", "tokens", token_ids.token_decoder(definition)(F.col("tokens")).alias("decoded")).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert len(got) == len(texts)
    for row in got:
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert token_ids.encode_texts(no_docs, definition, lexicon_words).count() == 0


def test_single_words_are_merged_exactly(definition):
    """All pairs of characters below 256, among letters and with contractions, and some words beyond them."""
    spaces = " \t\n\v\f\r"
    near = [chr(i) for i in range(256) if chr(i) not in spaces]
    words = [f"{a}{b}" for a in near for b in near] + [f"Ab{a}'S{a}c'll{a}{a}9" for a in near] + ["<|endoftext|>", "Åe\u0301Σ", "x" * 500]
    tokenizer = Tokenizer.from_str(definition)
    expected = [packed(found.ids) for found in tokenizer.encode_batch(words, add_special_tokens=False)]
    found = token_ids.WordMerger(definition).ids([word.encode() for word in words])
    assert [word for word, ids, right in zip(words, found, expected) if ids != right] == []
