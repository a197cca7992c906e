"""A generalised suffix automaton over word sequences (Blumer et al., 1987).

It accepts every substring (contiguous run of words) of the input sequences, using at most two
states per word.
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """State ``s`` represents the suffixes of one substring that are longer than those of its suffix
    link ``links[s]`` and at most ``lengths[s]`` long. ``moves[s]`` maps a word to the next state.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            last = ROOT
            for word in sequence:
                last = self._extend(last, word)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, ROOT)
            length = length + 1 if state != ROOT else 0
            yield state, length

    def window_states(self, words: Iterable[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window. ``words`` must be an indexed sequence."""
        state = ROOT
        for words_read, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if words_read >= window_size:
                yield state

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add(self.lengths[last] + 1, ROOT, {})
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` of length ``lengths[state] + 1``, cloning if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone
