"""Words and word windows of many texts as 64-bit hashes, computed with numpy inside tasks.

A word is a run of characters other than space and the controls tab to
carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
_SLICE_CHARS = 1 << 21          # worked on at a time; arrays over words take many times the room of the text
_PIECE_BYTES = 1 << 18          # bytes hashed at a time, so huge texts need bounded scratch memory
_BASE = 0x9E3779B97F4A7C15      # odd, so it has an inverse modulo 2**64
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_STATE: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 array over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; faster than numpy's own function on short arrays."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse; kept for the worker's next texts."""
    if len(_STATE.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _STATE[name] = np.cumprod(steps, dtype=np.uint64)
    return _STATE["up"], _STATE["down"]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every word of some lower-cased bytes that end in a space."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.ones(len(codes) + 1, bool)
    inside[0] = False
    np.logical_not((codes == 32) | ((codes >= 9) & (codes <= 13)), out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text cut before spaces into pieces of about ``_PIECE_BYTES``."""
    at = 0
    while len(data) - at > 2 * _PIECE_BYTES:
        space = _SPACE.search(data, at + _PIECE_BYTES)
        if space is None:
            break
        yield data[at:space.start()]
        at = space.start()
    yield data[at:]


def keep_batches_small(spark: SparkSession) -> None:
    """Pass texts to Python a few megabytes at a time, so long ones need no more memory.

    The setting stays with the session; one that the session already has is kept.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches cut into runs of rows whose ``text`` has about ``_SLICE_CHARS`` characters in all."""
    for batch in batches:
        run = np.cumsum([len(text or "") for text in batch["text"]]) // _SLICE_CHARS
        cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1).tolist(), len(batch)]
        yield from (batch.iloc[start:end] for start, end in zip(cuts, cuts[1:]) if end > start)


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, and bounds: text i has words bounds[i] to bounds[i + 1].

    A null text has no words.
    """
    hashes, counts = [], []
    held: list[bytes] = []
    owners: list[int] = []

    def flush() -> None:
        if held:
            starts, found = _hash_words(b" ".join(held) + b" ")
            hashes.append(found)
            firsts = np.cumsum([0] + [len(piece) + 1 for piece in held])
            for owner, n in zip(owners, np.diff(np.searchsorted(starts, firsts)).tolist()):
                counts[owner] += n
            held.clear()
            owners.clear()

    size = 0
    for text in texts:
        counts.append(0)
        if text:
            for piece in _pieces(text.encode("utf-8", "surrogatepass").lower()):
                held.append(piece)
                owners.append(len(counts) - 1)
                size += len(piece)
                if size >= _PIECE_BYTES:
                    flush()
                    size = 0
    flush()
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum([0, *counts])


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the hashes of its windows of ``size`` consecutive words, in order.

    A text with fewer words has one window, the whole sequence; one without
    words has none.
    """
    factor = np.uint64(_BASE)
    joined = words[:max(len(words) - size + 1, 0)].copy()
    for at in range(1, size):
        joined = joined * factor + words[at:len(words) - size + 1 + at]
    joined = mix(joined)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size or end == start:
            found.append(joined[start:max(end - size + 1, start)])
        else:
            whole = np.uint64(0)
            with np.errstate(over="ignore"):
                for word in words[start:end]:
                    whole = whole * factor + word
            found.append(mix(np.array([whole])))
    return found
