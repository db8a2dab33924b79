"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

from array import array
from collections.abc import Iterable, Iterator, Sequence

# Sentinel appended to every passage. Words are never empty, so matches cannot cross passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton:
    """Indexes every contiguous word sequence in the passages, along with the first document that contains it."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        """Build the automaton from `(doc_id, words)` pairs, which must be sorted by ascending `doc_id`."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_docs = [0]
        interned_words = {}
        last = 0
        for doc_id, words in passages:
            for word in (*map(interned_words.setdefault, words, words), _SEPARATOR):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                next_state = edges[state][word]
                if lengths[next_state] == lengths[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(edges)
                edges.append(edges[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                first_docs.append(first_docs[next_state])
                links[next_state] = links[last] = clone
                while state >= 0 and edges[state].get(word) == next_state:
                    edges[state][word] = clone
                    state = links[state]
        self._edges = edges
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._first_docs = array("q", first_docs)

    def matching_statistics(
        self, words: Iterable[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < `before_doc_id`."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        first_docs = self._first_docs
        state = length = 0
        for word in words:
            while True:
                next_state = edges[state].get(word)
                if next_state is not None and first_docs[next_state] < before_doc_id:
                    state, length = next_state, length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_spans(
        self, words: Iterable[bytes], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal matches of at least `min_words` words, as half-open ranges of word positions."""
        match_lengths = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return list(
            {
                stop - length: stop
                for stop, length in match_lengths
                if length >= min_words
            }.items()
        )
