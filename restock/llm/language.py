"""Language identification by cross-parsing texts against labelled samples.

For each language a suffix automaton of its sample text knows every substring
of it.  A text is parsed greedily into the longest phrases that the automaton
knows; the fewer phrases it needs, weighed by the bits that point into the
sample, the closer the text is to that language.

Automata are built in the tasks from the samples, which are small and bounded,
and turned into tables that parse many blocks of text side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.words import keep_batches_small
from restock.sources.tables import read_table

SAMPLE_CHARS = 20_000      # about as much text is learned for each language
EXCERPT_CHARS = 1_000      # taken from one labelled document, at a hashed place
BLOCK_CHARS = 1_024        # phrases end at block borders; every block of a text is parsed
UNDETERMINED = "und"
_GROUP_CHARS = 1 << 21     # parsed side by side


def _letters(text: str) -> str:
    """Lower-cased letters with one space for each run of anything else."""
    return " ".join("".join(char if char.isalpha() else " " for char in text.lower()).split())


def sample_texts(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded training text for each non-null lang of ``labelled(doc_id, text, lang)``.

    Excerpts are drawn by a hash of the document id at a rate set from each
    language's total, so that languages of any size give about
    ``sample_chars`` characters, and a language with less gives all it has.
    """
    rows = labelled.where("lang is not null and char_length(text) > 0")
    sizes = rows.select("lang", F.least(F.char_length("text"), F.lit(EXCERPT_CHARS)).alias("n"))
    totals = {r["lang"]: r["n"] for r in sizes.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return {}
    rate = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, 1.3 * sample_chars / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    room = F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit("excerpt"), "doc_id"), room).cast("int") + 1
    drawn = rows.where(draw < rate[F.col("lang")]) \
        .select("lang", F.substring(F.col("text"), start, F.lit(EXCERPT_CHARS)).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(drawn):
        samples.setdefault(row["lang"], []).append(_letters(row["text"]))
    return {lang: " ".join(found)[:2 * sample_chars] for lang, found in sorted(samples.items()) if any(found)}


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that accepts exactly the substrings of ``text``."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at >= 0:
            target = moves[at][char]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(char) == target:
                    moves[at][char] = copy
                    at = link[at]
        last = new
    return moves


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(point).isalpha() for point in range(0x110000)])


class CrossParser:
    """Counts the phrases that texts need against each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.langs = [lang for lang, _ in samples]
        letters = [" ", *sorted(set("".join(text for _, text in samples)) - {" "})]
        # Code 0 stands for anything but letters, the last code for letters that no sample has.
        width = len(letters) + 1
        self.codes = np.where(_is_letter(), width - 1, 0).astype(np.int32)
        for code, letter in enumerate(letters):
            for form in (letter, letter.upper()):
                if len(form) == 1:
                    self.codes[ord(form)] = code
        self.tables, self.bits = [], []
        for _, text in samples:
            moves = suffix_automaton(text)
            # An entry holds 2 * (next state * width) + 1 if the letter starts a new phrase.
            start = np.ones(width, np.int32)
            for letter, state in moves[0].items():
                start[self.codes[ord(letter)]] = 2 * state * width + 1
            table = np.tile(start, (len(moves), 1))
            for state, known in enumerate(moves):
                for letter, target in known.items():
                    table[state, self.codes[ord(letter)]] = 2 * target * width
            self.tables.append(table.ravel())
            self.bits.append(np.log2(len(text) + 2))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """A row per text and a column per language: phrases needed times the bits to name one.

        A text without a letter needs none.
        """
        needed, first, size = [], 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= _GROUP_CHARS or at == len(texts):
                needed.append(self._phrases(texts[first:at]))
                first, size = at, 0
        return np.concatenate(needed) if needed else np.zeros((0, len(self.langs)))

    def _phrases(self, texts: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes, bounds = self.codes[points], np.cumsum([0] + [len(text) for text in texts])
        kept = codes != 0
        kept[1:] |= kept[:-1]                              # one space for each run of other characters
        codes, bounds = codes[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
        sizes = np.diff(bounds)
        blocks = -(-sizes // BLOCK_CHARS)
        owner = np.repeat(np.arange(len(texts)), blocks)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = bounds[owner] + part * BLOCK_CHARS
        length = np.minimum(bounds[owner + 1] - start, BLOCK_CHARS)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        needed = np.zeros((len(texts), len(self.langs)))
        if not len(owner):
            return needed
        columns = codes[np.minimum(start + np.arange(length[0])[:, None], len(codes) - 1)]
        active = np.searchsorted(-length, -np.arange(len(columns)), side="left")   # blocks longer than each position
        for lang, table in enumerate(self.tables):
            state, count = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for column, n in zip(columns, active):
                entry = table[state[:n] + column[:n]]
                count[:n] += entry & 1
                state[:n] = entry >> 1
            needed[:, lang] = np.bincount(owner, count, len(texts)) * self.bits[lang]
        has_letter = np.bincount(np.repeat(np.arange(len(texts)), sizes), codes != 0, len(texts)) > 0
        return needed * has_letter[:, None]


@lru_cache(maxsize=2)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser of these samples, built once in each Python worker."""
    return CrossParser(samples)


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` (with text string) plus lang_pred string and score double.

    lang_pred is the language of ``samples`` whose sample explains the text in
    the fewest bits; the first by name wins a tie.  score is the share of bits
    saved against the second best, 1 if there is just one language.  A text
    that is null or has no letter, and any text if nothing was learned, gets
    ``und`` and 0.  Columns of those names in ``docs`` are replaced.
    """
    keep_batches_small(docs.sparkSession)
    learned = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if learned and len(texts):
                parser = cross_parser(learned)
                needed = parser.phrases([text or "" for text in texts])
                known = np.flatnonzero(needed.any(axis=1))
                langs[known] = np.array(parser.langs, object)[needed[known].argmin(axis=1)]
                ranked = np.sort(needed[known], axis=1)
                scores[known] = 1 - ranked[:, 0] / ranked[:, 1] if len(parser.langs) > 1 else 1.0
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # Marked so that a filter on the result doesn't make the plan judge every text twice.
    judged = judge.asNondeterministic()(F.col("text").cast("string"))
    rows = docs.select(F.struct(*kept).alias("given"), judged.alias("judged"))
    return rows.select(*[F.col("given")[c].alias(c) for c in kept], "judged.lang_pred", "judged.score")


def held_out() -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then judge every one of ``docs``."""
    samples = sample_texts(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify_language(docs, samples)


def document_languages_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of a table folder: whether it was held out, its predicted language and the score."""
    judged = document_languages(read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
