"""Compile BPE merges into a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the automaton accepts exactly the token sequences that the merges can produce. It
starts as one state with a self-loop for each base symbol. Each merge of `left` and `right` then updates it:

- every state with a `left` arc gains an arc for the merged token, pointing to the target of `right`;
- `left` is redirected to a copy of its target without the `right` arc.

All arcs for a token share a target, so a state is represented by its set of missing arcs. A state missing a token
never gains the tokens that later merges build with it as a prefix. Those tokens are numbered directly after it, so
each update removes one contiguous range, and a state is stored as a short sorted array of range boundaries.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

# Token IDs of a merge: (left, right, merged).
Merge = tuple[int, int, int]

_START_STATE = array("i")


def _remove_arcs(state: array, low: int, high: int) -> array:
    """Return a copy of the state without the arcs numbered in [low, high)."""
    start = bisect_left(state, low)
    end = bisect_right(state, high)
    return (
        state[:start] + array("i", [low, high][start % 2 : 2 - end % 2]) + state[end:]
    )


def _subtree_sizes(symbols: Sequence[int], merges: Sequence[Merge]) -> dict[int, int]:
    """For each token, count the tokens that merges build with it as a prefix, including itself."""
    sizes = dict.fromkeys(symbols, 1)
    for left, right, merged in merges:
        if left not in sizes or right not in sizes or merged in sizes:
            raise ValueError("every merge must make a new token from earlier ones")
        sizes[merged] = 1
    for left, _, merged in reversed(merges):
        sizes[left] += sizes[merged]
    return sizes


class MergeAutomaton:
    """Automaton for rank-ordered `merges` over the base `symbols`. Its size depends only on these inputs."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]) -> None:
        sizes = _subtree_sizes(symbols, merges)
        self._width = max(sizes, default=0) + 1
        self._numbers = [0] * self._width
        self._targets = [_START_STATE] * self._width
        # A token's range covers its own number and those of the tokens that later merges build with it as a prefix.
        range_ends, offset = {}, 0
        for symbol in symbols:
            self._numbers[symbol] = offset
            range_ends[symbol] = offset = offset + sizes[symbol]
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            # A merge has no effect if its two tokens can never be adjacent.
            if (
                left in token_symbols
                and right in token_symbols
                and self._has_arc(self._targets[left], right)
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                self._targets[merged] = self._targets[right]
                self._targets[left] = _remove_arcs(
                    self._targets[left], self._numbers[right], range_ends[right]
                )
            range_ends[merged] = range_ends[left]
            self._numbers[merged] = range_ends[left] = range_ends[left] - sizes[merged]
        self._index(token_symbols)

    def _has_arc(self, state: array, token: int) -> bool:
        return bisect_right(state, self._numbers[token]) % 2 == 0

    def _index(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build tables that list the tokens ending at each position, longest first (Aho and Corasick, 1975)."""
        tokens = {sequence: token for token, sequence in token_symbols.items()}
        prefixes = sorted(
            {sequence[:end] for sequence in tokens for end in range(len(sequence) + 1)},
            key=len,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._moves, self._fallbacks, self._longest = {}, [0], [None]
        self._lengths, self._shorter = [0] * self._width, [None] * self._width
        for node, prefix in enumerate(prefixes[1:], start=1):
            self._moves[nodes[prefix[:-1]] * self._width + prefix[-1]] = node
            fallback = next(
                nodes[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in nodes
            )
            self._fallbacks.append(fallback)
            self._longest.append(tokens.get(prefix, self._longest[fallback]))
            if prefix in tokens:
                self._lengths[tokens[prefix]], self._shorter[tokens[prefix]] = (
                    len(prefix),
                    self._longest[fallback],
                )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether `tokens` is the canonical BPE encoding of the text it represents."""
        states = [_START_STATE, *[self._targets[token] for token in tokens]]
        return all(
            self._lengths[token] and self._has_arc(state, token)
            for state, token in zip(states, tokens)
        )

    def encode(self, symbols: Iterable[int]) -> list[int]:
        """Encode a word in linear time, returning the token IDs along its unique path through the automaton.

        Every prefix also has a unique path, so each symbol adds exactly one arc: the token ending at that symbol
        that is allowed by the state at the token's start position.
        """
        transitions = self._moves
        width = self._width
        lengths = self._lengths
        numbers = self._numbers
        node, states, arcs = 0, [_START_STATE], []
        for symbol in symbols:
            while node * width + symbol not in transitions:
                node = self._fallbacks[node]
            node = transitions[node * width + symbol]
            token = self._longest[node]
            while bisect_right(states[-lengths[token]], numbers[token]) % 2:
                token = self._shorter[token]
            states.append(self._targets[token])
            arcs.append(token)
        path, end = [], len(arcs)
        while end:
            path.append(arcs[end - 1])
            end -= lengths[path[-1]]
        return path[::-1]
