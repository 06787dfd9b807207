"""BPE encoding and decoding with a lexicon of frequent words.

White space ends every token of the tokenizers served here, so a text's tokens
are those of its words, one after the other.  The words that the corpus uses
most are encoded once and compiled into a minimal acyclic transducer, which
every worker of a machine maps from one shared file.  Words that it doesn't
hold are merged exactly, by the tokenizer itself; the lexicon changes the
speed of encoding and never its result.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import Tokenizer

from restock.llm.word_lexicon import MOST_BYTES, WordLexicon
from restock.llm.words import keep_batches_small
from restock.session import stage, workspace
from restock.sources.tables import read_table

LEXICON_WORDS = 1 << 19    # at most so many words are compiled
_RUN = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0d]*")       # long texts are cut behind words
_TOGETHER = 1 << 21                                           # bytes of text encoded at a time
_KNOWN = 1 << 18                                              # words that a task remembers
_DECODED = 1 << 18                                            # tokens decoded at a time

# Vocabularies of bytes write visible Latin-1 characters as they are and the other bytes, in order, from 256 on.
_BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate([*range(33), *range(127, 161), 173])}


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding; built once in each process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")     # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordMerger:
    """The exact token ids of single words, without special tokens added, packed like those of whole texts.

    Words of characters below 256 stay the same under composition, so a
    tokenizer that composes, lower-cases and splits by a pattern needs only the
    last two for them; their parts are merged one by one and remembered.  Other
    words, and other tokenizers, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        setup = json.loads(definition)
        added = [token["content"] for token in setup["added_tokens"]]
        steps = [(step["type"], step.get("pattern")) for step in (setup["normalizer"] or {}).get("normalizers", [])]
        splits = (setup["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.plain = steps == [("NFC", None), ("Replace", {"Regex": r"\s+"}), ("Lowercase", None)] and \
            [split.get("type") for split in splits] == ["Split", "ByteLevel"] and splits[0]["invert"] and \
            not any(token.isalpha() for token in added)
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"]) if self.plain else None
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.merged = lru_cache(maxsize=_KNOWN)(self._merged)

    def _merged(self, part: str) -> bytes:
        plain = part.isascii() and part.isalpha()
        letters = part if plain else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def ids(self, words: list[bytes]) -> list[bytes]:
        found: list[bytes | None] = []
        others = []
        for word in words:
            text = word.decode("utf-8", "replace")
            near = self.plain and (text.isascii() or max(text) < "\u0100")
            if near and text.isalpha():
                found.append(self.merged(text.lower()))
            elif near and not self.added.search(text):
                found.append(b"".join(map(self.merged, self.pattern.findall(text.lower()))))
            else:
                others.append(text)
                found.append(None)
        whole = (array("I", made.ids).tobytes() for at in range(0, len(others), 4096)
                 for made in self.tokenizer.encode_batch_fast(others[at:at + 4096], add_special_tokens=False))
        return [next(whole) if ids is None else ids for ids in found]


def frequent_words(texts: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The words of at most 64 bytes that make up more than one in ``most`` of the words of ``texts(text string, ...)``.

    There are fewer than ``most`` of them, however large the corpus is.
    """
    spaced = F.translate("text", "\t\n\v\f\r", "     ")
    words = texts.select(F.explode(F.split(spaced, " ")).alias("word")).where(F.octet_length("word").between(1, MOST_BYTES))
    counts = stage(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row["word"].encode() for row in counts.where(F.col("n") * most > total).select("word").collect()]


def share_lexicon(spark: SparkSession, words: list[bytes], definition: str) -> str:
    """Compile the lexicon of some words into the shared folder and hand it to every executor; returns its name."""
    ids = WordMerger(definition).ids(words)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{workspace(spark)}/restock/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(WordLexicon.compile(dict(zip(words, ids))).tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


@lru_cache(maxsize=1)
def _merger(definition: str) -> WordMerger:
    return WordMerger(definition)


@lru_cache(maxsize=2)
def _mapped(name: str) -> WordLexicon:
    return WordLexicon(np.memmap(SparkFiles.get(name), np.int32, "r"))


def token_encoder(lexicon: str, definition: str) -> Callable:
    """A column function from text to its token ids, packed as little-endian unsigned 32-bit integers.

    A null text has no tokens.
    """
    @F.pandas_udf(BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, merger = _mapped(lexicon), _merger(definition)
        known: dict[bytes, bytes] = {}

        def ids_of(run_words: list[list[bytes]]) -> list[bytes]:
            if len(known) > _KNOWN:
                known.clear()
            new = list(set().union(*run_words).difference(known))
            known.update(zip(new, held.find(new)))
            unseen = [word for word in new if known[word] is None]
            known.update(zip(unseen, merger.ids(unseen)))
            return [b"".join(map(known.__getitem__, words)) for words in run_words]

        for texts in batches:
            found: list[list[bytes]] = [[] for _ in texts]
            owners, waiting, size = [], [], 0
            for owner, text in enumerate(texts):
                for run in _RUN.finditer((text or "").encode()):
                    owners.append(owner)
                    waiting.append(run[0].split())
                    size += len(run[0])
                    if size >= _TOGETHER:
                        for at, ids in zip(owners, ids_of(waiting)):
                            found[at].append(ids)
                        owners, waiting, size = [], [], 0
            for at, ids in zip(owners, ids_of(waiting)):
                found[at].append(ids)
            yield pd.Series([b"".join(parts) for parts in found], dtype=object)

    return encode.asNondeterministic()               # so that no plan runs it twice


def token_decoder(definition: str) -> Callable:
    """A column function from packed token ids to what the tokenizer decodes them to, special tokens included.

    It serves tokenizers without a decoder of their own: their tokens are joined by spaces.
    """
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder can be decoded token by token")
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def runs(packed: bytes) -> Iterator[str]:
            ids = np.frombuffer(packed, "<u4")
            for at in range(0, len(ids), _DECODED):
                yield " ".join(map(names.__getitem__, ids[at:at + _DECODED].tolist()))

        for column in batches:
            yield pd.Series([" ".join(runs(packed or b"")) for packed in column], dtype=object)

    return decode


def encode_texts(docs: DataFrame, definition: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs(text string, ...)`` plus ``tokens``: each text's ids, packed as by ``token_encoder``.

    ``definition`` is a tokenizer's JSON; its tokens must never hold white
    space.  The lexicon is made from the words of ``docs``, whatever their
    number.  A column named tokens in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    lexicon = share_lexicon(spark, frequent_words(docs, lexicon_words), definition)
    return docs.withColumn("tokens", token_encoder(lexicon, definition)(F.col("text").cast("string")))


def document_tokens_at(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document of a table folder, decode it again and digest both.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    definition = path.read_text(encoding="utf-8")
    encoded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), definition)
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(token_decoder(definition)(F.col("tokens")), 256).alias("decoded_sha256"))
