"""A minimal acyclic transducer: a compact map from words to short lists of numbers, read from a memory-mapped file.

Words that end alike share the states of their endings.  The outputs along a
word's path add up to its place in the sorted list of words, where its numbers
are found.
"""

from __future__ import annotations

import numpy as np

MOST_BYTES = 64            # longer words are never held


class WordLexicon:
    """Looks many words up at once; ``data`` is what ``compile`` returned, or a memory map of it."""

    def __init__(self, data: np.ndarray):
        edges, states, words, _ = data[:4].tolist()
        sizes = [edges, edges, edges, states, words + 1]
        self._edges, self._targets, self._outputs, self._final, self._starts, self._numbers = \
            np.split(data[4:], np.cumsum(sizes))

    @staticmethod
    def compile(entries: dict[bytes, bytes]) -> np.ndarray:
        """One int32 array with the transducer of some words, up to ``MOST_BYTES`` long, and their packed numbers."""
        words = sorted(word for word in entries if len(word) <= MOST_BYTES)
        known: dict[tuple, int] = {}
        reach: list[int] = []              # words that each state's endings make

        def state(low: int, high: int, depth: int) -> int:
            """The state from which words[low:high], equal up to ``depth``, are completed."""
            final = low < high and len(words[low]) == depth
            moves, at = [], low + final
            while at < high:
                byte, start = words[at][depth], at
                while at < high and words[at][depth] == byte:
                    at += 1
                moves.append((byte, state(start, at, depth + 1)))
            signature = (final, *moves)
            if signature not in known:
                known[signature] = len(reach)
                reach.append(final + sum(reach[target] for _, target in moves))
            return known[signature]

        state(0, len(words), 0)            # the start is numbered last
        table = []
        for (final, *moves), number in known.items():
            output = int(final)
            for byte, target in moves:
                table.append((number << 8 | byte, target, output))
                output += reach[target]
        edges = np.array(sorted(table), np.int32).reshape(-1, 3)
        final = np.array([signature[0] for signature in known], np.int32)
        numbers = [np.frombuffer(entries[word], "<i4") for word in words]
        starts = np.cumsum([0, *map(len, numbers)])
        return np.concatenate([[len(edges), len(final), len(words), starts[-1]], *edges.T, final, starts,
                               *numbers]).astype(np.int32)

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The numbers of each word as little-endian 32-bit integers, or None if it isn't held."""
        lengths = np.array([len(word) if len(word) <= MOST_BYTES else 0 for word in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum([0, *map(len, words)])[:-1]
        state = np.full(len(words), len(self._final) - 1, np.int32)
        place = np.zeros(len(words), np.int64)
        alive = lengths > 0 if len(self._edges) else np.zeros(len(words), bool)
        for at in range(int(lengths.max(initial=0))):
            going = np.flatnonzero(alive & (lengths > at))
            wanted = state[going] << 8 | letters[begins[going] + at].astype(np.int32)
            edge = np.minimum(np.searchsorted(self._edges, wanted), len(self._edges) - 1)
            alive[going] = self._edges[edge] == wanted
            state[going] = self._targets[edge]
            place[going] += self._outputs[edge]
        alive &= self._final[state] > 0
        numbers = self._numbers.astype("<u4", copy=False)
        return [numbers[self._starts[p]:self._starts[p + 1]].tobytes() if held else None
                for held, p in zip(alive.tolist(), place.tolist())]
