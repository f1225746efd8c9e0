"""A generalised suffix automaton, which recognises every substring of a set of token sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

import marshal
import math
from collections.abc import Iterable, Iterator

# Upper bound on the serialised size per token, excluding the token text itself. `n` tokens produce
# at most `2n` states and `3n` transitions.
BYTES_PER_TOKEN = 100


class SuffixAutomaton:
    """A suffix automaton whose states each represent substrings with the same end positions.

    State 0 is the empty string. `length[state]` is the length of the state's longest substring.
    `link[state]` is its suffix link: the state of the longest suffix that also ends at other
    positions. `origin[state]` is the origin of the first sequence that contains its substrings.
    """

    def __init__(self):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.origin = [0]

    def to_bytes(self) -> bytes:
        return marshal.dumps((self.edges, self.link, self.length, self.origin))

    @classmethod
    def from_bytes(cls, serialised: bytes) -> "SuffixAutomaton":
        automaton = cls()
        automaton.edges, automaton.link, automaton.length, automaton.origin = (
            marshal.loads(serialised)
        )
        return automaton

    def add(self, tokens: Iterable[bytes], origin: int = 0) -> None:
        """Add a sequence. Sequences must be added in ascending order of `origin`."""
        edges, link = self.edges, self.link
        last = 0
        for token in tokens:
            if token in edges[last]:
                last = self._extension(last, token)
                continue
            state = last
            last = self._new_state({}, 0, self.length[last] + 1, origin)
            while state >= 0 and token not in edges[state]:
                edges[state][token] = last
                state = link[state]
            if state >= 0:
                link[last] = self._extension(state, token)

    def _new_state(
        self, edges: dict[bytes, int], link: int, length: int, origin: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.origin.append(origin)
        return len(self.link) - 1

    def _extension(self, state: int, token: bytes) -> int:
        """Return the state whose longest substring is `state`'s plus `token`, cloning if needed."""
        edges = self.edges
        link = self.link
        length = self.length[state] + 1
        target = edges[state][token]
        if self.length[target] == length:
            return target
        clone = self._new_state(
            dict(edges[target]), link[target], length, self.origin[target]
        )
        link[target] = clone
        while state >= 0 and edges[state][token] == target:
            edges[state][token] = clone
            state = link[state]
        return clone

    def matching_statistics(
        self, tokens: Iterable[bytes], origin_limit: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token.

        Only sequences whose origin is less than `origin_limit` are matched.
        """
        edges = self.edges
        link = self.link
        length = self.length
        origin = self.origin
        state = match_length = 0
        for token in tokens:
            while True:
                target = edges[state].get(token)
                if target and origin[target] < origin_limit:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield state, match_length
