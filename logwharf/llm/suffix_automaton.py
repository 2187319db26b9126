"""Word-level suffix automaton (Blumer et al., 1985), which accepts every substring of the indexed sequence."""

import pickle
from collections.abc import Iterable
from typing import NamedTuple

import zstandard


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions by word (``edges``), suffix ``link`` and longest string ``length``."""

    edges: list[dict[bytes, int]]
    link: list[int]
    length: list[int]

    def pack(self) -> bytes:
        return zstandard.compress(pickle.dumps(tuple(self)), 1)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return, for each word, the length of the longest substring ending there that occurs in the indexed sequence."""
        edges, link, length = self
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths


def unpack_automaton(serialized: bytes) -> SuffixAutomaton:
    return SuffixAutomaton(*pickle.loads(zstandard.decompress(serialized)))


def build_automaton(words: Iterable[bytes]) -> tuple[SuffixAutomaton, list[int]]:
    """Build the suffix automaton of ``words``.

    Also returns, for each word, the length of the longest substring ending there that also ends at an earlier position.
    """
    edges, link, length = automaton = SuffixAutomaton([{}], [-1], [0])
    interned_words, last, match_lengths = {}, 0, []
    for word in words:
        word = interned_words.setdefault(word, word)
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = last
            state = link[state]
        if state >= 0:
            link[last] = target = edges[state][word]
            if length[target] > length[state] + 1:
                clone = len(edges)
                edges.append(edges[target].copy())
                link.append(link[target])
                length.append(length[state] + 1)
                link[last] = link[target] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = link[state]
        match_lengths.append(length[link[last]])
    return automaton, match_lengths
