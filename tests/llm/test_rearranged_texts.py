"""Fill-in-the-middle texts against a plain version that works on whole strings."""

from __future__ import annotations

import re
from hashlib import sha256

from restock.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text, rate=50, spm_rate=80):
    """The expected facts and text of one document."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chance % 100 >= rate:
        return len(units), "plain", None, None, text
    start, end = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    if order % 100 < spm_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows(corpus):
    texts = ["made-up text with <M> in it", "\t \n", " two  spaces \x0b", "<", "é" * 3000 + " ü", " wide space", "a\x1cb\x00c",
             " ".join(f"w{i}" for i in range(20_000)) + "  "]
    rows = [*corpus, (None, "a row without an id", None, None, 0, None)]
    return rows + [(1000 + 7 * i + j, text, None, None, 0, None) for i, text in enumerate(texts) for j in range(7)]


def test_digests_match_whole_strings(docs, corpus, no_docs):
    rows = odd_rows(corpus)
    made = docs.sparkSession.createDataFrame(rows, docs.schema).withColumnRenamed("component_id", "place")
    for rate in (50, 100):
        want = []
        for row in rows:
            *facts, text = rearranged(row[0], row[1], rate)
            want.append((row[0], *facts, sha256(text.encode()).hexdigest(), sha256((row[1] or "").encode()).hexdigest()))
        got = [tuple(r) for r in fim.piece_digests(fim.fill_in_middle(made, rate=rate)).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert fim.piece_digests(fim.fill_in_middle(no_docs)).count() == 0


def test_pieces_join_to_the_texts(docs, corpus):
    rows = {row[0]: row for row in odd_rows(corpus) if row[0] is not None}
    pieces = fim.fill_in_middle(docs.sparkSession.createDataFrame(list(rows.values()), docs.schema), rate=100)
    got = {r["doc_id"]: r["text"] for r in fim.whole_texts(pieces).collect()}
    assert got == {i: rearranged(i, row[1], 100)[-1] for i, row in rows.items()}
