"""Fill-in-the-middle examples: texts with a middle part moved to the end, assembled by a secondary sort.

A text is cut into units (a word with the space before it).  Two of its unit
borders, drawn from the document's id, part it into prefix, middle and suffix.
The parts leave the cutting task as pieces of at most ``PIECE_UNITS`` units,
keyed by document and by their position in the output.  One shuffle brings a
document's pieces together in that order, so they can be written or digested
one after the other and no text is ever put together in memory.

To prove that nothing is lost, the pieces are read again with nothing but
their marks to tell what they are, sorted into source order where they stand,
and digested a second time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.words import keep_batches_small
from restock.sources.tables import read_table

PIECE_UNITS = 4096
PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")       # in the order of the source text
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
_KEY = ["doc_id", "row_hash"]
_FACTS = "doc_id long, row_hash long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"{_FACTS}, at long, last boolean, piece string"
_PIECE_TYPES = pa.schema([("doc_id", pa.int64()), ("row_hash", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                          ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("at", pa.int64()),
                          ("last", pa.bool_()), ("piece", pa.string())])


def _layout(doc_id: int | None, text: str, units: int, seed: int, rate: int, spm_rate: int) -> tuple[str, int, int]:
    """The form of a document's example and the units before which its middle starts and ends."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chance % 100 >= rate:
        return "plain", 0, 0
    start, end = sorted((one % (units + 1), two % (units + 1)))
    return "spm" if order % 100 < spm_rate else "psm", start, end


def _pieces(text: str, ends: np.ndarray, form: str, start: int, end: int) -> Iterator[str]:
    """The example's text in order; the first piece of each part begins with the part's mark."""
    parts = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(ends) - 1)}
    for mark in ORDERS.get(form, ("",)):
        first, stop = parts[mark] if mark else (0, len(ends) - 1)
        for at in range(first, max(stop, first + 1), PIECE_UNITS):
            yield (mark if at == first else "") + text[ends[at]:ends[min(at + PIECE_UNITS, stop)]]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """The fill-in-the-middle text of every row of ``docs(doc_id long, text string, ...)`` in sorted pieces.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of
    those with the suffix first.  A text that holds a mark stays plain, as does
    an empty or null one, which gives one empty piece.

    Returns a row per piece, all of a document in one partition in the order
    of ``at``: doc_id, row_hash (of the text), n (units), form (plain, psm or
    spm), prefix_chars and middle_chars (null if plain), at, last (whether it
    ends the text) and piece.  A row that ``docs`` holds k times has each piece
    k times.  A null doc_id draws as an empty one.  Other columns are ignored.
    """
    keep_batches_small(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, row_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
                ends = np.fromiter((unit.end() for unit in _UNIT.finditer(text)), np.int64)
                ends = np.concatenate([[0], ends])
                form, start, end = _layout(doc_id, text, len(ends) - 1, seed, rate, spm_rate)
                sizes = (None, None) if form == "plain" else (int(ends[start]), int(ends[end] - ends[start]))
                pieces = list(_pieces(text, ends, form, start, end))
                rows += [(doc_id, row_hash, len(ends) - 1, form, *sizes, at, at == len(pieces) - 1, piece)
                         for at, piece in enumerate(pieces)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES.types)],
                                                 schema=_PIECE_TYPES)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("row_hash"), text.alias("text")) \
        .mapInArrow(cut, _PIECES).repartition(*_KEY).sortWithinPartitions(*_KEY, "at")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and the joined text of each document of ``fill_in_middle``; repeated rows count once."""
    ordered = F.array_sort(F.collect_set(F.struct("at", "piece")))
    return pieces.groupBy(*_KEY, "form").agg(F.array_join(ordered["piece"], "").alias("text")).drop("row_hash")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marks off and number the pieces as in the source; a text's last piece brings the output's digest."""
    key, seen, part, digest = None, None, 0, sha256()
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("doc_id", "row_hash", "form", "at", "last", "piece")}
        places, texts, digests = [], [], []
        for *own, form, at, last, piece in zip(*columns.values()):
            if own != key:
                key, seen, part, digest = own, None, 0, sha256()
            if at != seen:                                   # else it comes from a copy of the row
                digest.update(piece.encode())
                seen = at
            if form != "plain" and piece[:3] in MARKS:
                part, piece = MARKS.index(piece[:3]), piece[3:]
            places.append(part << 40 | at)
            texts.append(piece)
            digests.append(digest.hexdigest() if last else None)
        kept = [batch.column(name) for name in ("doc_id", "row_hash", "n", "form", "prefix_chars", "middle_chars")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(places, pa.int64()), pa.array(texts, pa.string()),
                                          pa.array(digests, pa.string())],
                                         names=[*_PIECE_TYPES.names[:6], "place", "piece", "output_sha256"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document row, with the digests of the output and of the restored text."""
    names = [*_PIECE_TYPES.names[:6], "output_sha256", "restored_sha256"]
    types = [*_PIECE_TYPES.types[:6], pa.string(), pa.string()]
    facts, first, seen, copies, output, digest = None, None, None, 0, None, sha256()

    def finished() -> list[tuple]:
        return [(*facts, output, digest.hexdigest())] * copies if facts else []

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    for batch in batches:
        found = []
        for *own, place, piece, whole in zip(*(column.to_pylist() for column in batch.columns)):
            if facts is None or own[:2] != facts[:2]:
                found += finished()
                facts, first, seen, copies, output, digest = own, place, None, 0, None, sha256()
            copies += place == first
            output = output or whole
            if place != seen:
                digest.update(piece.encode())
                seen = place
        if found:
            yield rows(found)
    if facts:
        yield rows(finished())


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Digest the sorted pieces of ``fill_in_middle`` and the source texts rebuilt from them.

    Returns per row of the documents: doc_id, n, form, prefix_chars,
    middle_chars, output_sha256 and restored_sha256 (hex, UTF-8).
    """
    read = f"{_FACTS}, place long, piece string, output_sha256 string"
    return pieces.mapInArrow(_read_back, read).sortWithinPartitions(*_KEY, "place") \
        .mapInArrow(_digest, f"{_FACTS}, output_sha256 string, restored_sha256 string").drop("row_hash")


def fill_in_middle_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange every document of a table folder and digest the results and the texts restored from them."""
    return piece_digests(fill_in_middle(read_table(spark, sf_dir, "documents")))
