"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state that has a self-loop for every byte, and applies two steps
for each merge ``left + right`` in rank order:

1. Every state with a transition on ``left`` gets a transition on the merged token, with the same
   target as ``right``.
2. Transitions on ``left`` are redirected to a copy of their target with no transition on ``right``.

All transitions on a token share one target state, so the transition table stores one target per
token and one bit per (state, token) pair. Tokens are numbered so that the first step is a no-op,
and rows are split into copy-on-write pages.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import flatten_binary_array
from riskloom.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

_PAGE_BITS = 1024
# Below this many words, encoding one at a time is faster than the vectorized loop.
_MIN_VECTORIZED_WORDS = 32
# As an index, this sentinel selects the extra last entry of the per-token arrays: the start state.
_NO_TOKEN = -1

# A row of the transition table: one bit per column, set if the state has that transition.
State = tuple[int, ...]


class Transition(NamedTuple):
    token: int
    page: int
    bit: int
    target: State


class TokenAutomaton:
    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        merges = vocabulary.merges
        byte_tokens = [token for token, label in enumerate(tokens) if len(label) == 1]
        if len(byte_tokens) != 256 or len({merged for *_, merged in merges}) != len(
            merges
        ):
            raise ValueError(
                "needs one token for every byte, and one merge for every other"
            )
        column, range_end = _assign_token_columns(byte_tokens, vocabulary)

        self._start: State = (2**_PAGE_BITS - 1,) * (len(column) // _PAGE_BITS + 1)
        target = dict.fromkeys(byte_tokens, self._start)
        for left, right, merged in merges:
            if (
                left not in target
                or right not in target
                or not _has_transition(target[left], column[right])
            ):
                continue
            target[merged] = target[right]
            # When left == right this also removes the merged token. That is required because
            # merges apply left to right, so "a" is never followed by "aa".
            target[left] = _remove_transitions(
                target[left], column[right], range_end[right]
            )
            range_end[left] = column[merged]

        self._arcs = {
            tokens[token]: Transition(token, *divmod(column[token], _PAGE_BITS), state)
            for token, state in target.items()
        }
        self._longest = {label[:2]: len(label) for label in sorted(self._arcs, key=len)}
        self._labels = _LabelTrie(
            {label: arc.token for label, arc in self._arcs.items()}
        )
        self._table = _TransitionTable(list(self._arcs.values()), self._start)

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from the start state that spells ``word``.

        Tries the longest match first and backtracks at dead ends. Every prefix has exactly one
        path, so no position is reached twice and the running time is linear in the word length.
        """
        arcs = self._arcs
        max_lengths = self._longest
        word_len = len(word)
        path: list[tuple[int, State, int]] = []
        state = self._start
        start = 0
        end = min(word_len, max_lengths.get(word[:2], 1))
        while start < word_len:
            arc = arcs.get(word[start:end])
            if arc and state[arc.page] >> arc.bit & 1:
                path.append((arc.token, state, start))
                state, start = arc.target, end
                end = min(word_len, start + max_lengths.get(word[start : start + 2], 1))
                continue
            if end == start:
                _, state, start = path.pop()
            end -= 1
        return [step[0] for step in path]

    def encode_all(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning concatenated token ids and per-word offsets.

        This is a vectorized version of ``encode`` that avoids per-word Python overhead.
        """
        data, offsets = flatten_binary_array(words)
        lengths = self._labels.size
        fallback = self._labels.shorter
        # Per byte position: the candidate token and the previous token on the path.
        candidates = self._labels.longest_matches(data, offsets)
        prev_tokens = np.full(len(data), _NO_TOKEN, np.int32)
        on_path = np.zeros(len(data), bool)

        active_words = np.flatnonzero(np.diff(offsets))
        pos = offsets[active_words]
        while len(active_words) >= _MIN_VECTORIZED_WORDS:
            token = candidates[pos]
            prev_token = prev_tokens[pos]
            backtrack = token == _NO_TOKEN
            accepted = self._table.allows(prev_token, token) & ~backtrack
            on_path[pos] = accepted
            pos = pos + lengths[token] * accepted - lengths[prev_token] * backtrack
            retry_pos = pos[~accepted]
            candidates[retry_pos] = fallback[candidates[retry_pos]]
            unfinished = pos < offsets[active_words + 1]
            advanced = accepted & unfinished
            prev_tokens[pos[advanced]] = token[advanced]
            active_words = active_words[unfinished]
            pos = pos[unfinished]

        for start, stop in zip(offsets[active_words], offsets[active_words + 1]):
            tokens = self.encode(data[start:stop].tobytes())
            starts = start + np.cumsum(lengths[tokens]) - lengths[tokens]
            on_path[start:stop] = False
            on_path[starts], candidates[starts] = True, tokens
        starts = np.flatnonzero(on_path)
        return candidates[starts].astype(TOKEN_ID_DTYPE), starts.searchsorted(offsets)


class _TransitionTable:
    """An array-backed transition table. States are identified by an incoming token."""

    def __init__(self, arcs: list[Transition], start: State):
        states = {id(state): state for state in [start, *(arc.target for arc in arcs)]}
        state_indices = {key: index for index, key in enumerate(states)}
        pages: dict[int, int] = {}
        rows = [
            [pages.setdefault(page, len(pages)) for page in row]
            for row in states.values()
        ]
        self._rows = np.array(rows, np.int32)
        page_bytes = b"".join(
            page.to_bytes(_PAGE_BITS // 8, "little") for page in pages
        )
        self._pages = np.frombuffer(page_bytes, np.uint8).reshape(len(pages), -1)

        tokens = [arc.token for arc in arcs]
        by_token = np.zeros((max(tokens) + 2, 3), np.int32)
        by_token[tokens] = [
            (state_indices[id(arc.target)], arc.page, arc.bit) for arc in arcs
        ]
        self._target, self._page, self._bit = by_token.T.copy()

    def allows(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        page = self._rows[self._target[prev_token], self._page[token]]
        bit = self._bit[token]
        return (self._pages[page, bit >> 3] >> (bit & 7) & 1).astype(bool)


class _LabelTrie:
    """A bitmap trie of transition labels.

    Nodes are numbered in breadth-first order and store one bit per outgoing byte, so a child's
    index can be computed with a popcount.

    Attributes:
        size: each token's length in bytes.
        shorter: for each token, the longest token that is a proper prefix of it.
    """

    def __init__(self, tokens: dict[bytes, int]):
        prefixes = {label[:end] for label in tokens for end in range(len(label) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(
            self._bits, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        self._after_children = (
            np.cumsum(np.bitwise_count(self._bits), dtype=np.int64) + 1
        )

        longest_match = [_NO_TOKEN] * len(nodes)
        self.size = np.zeros(max(tokens.values()) + 2, np.int32)
        self.shorter = np.full_like(self.size, _NO_TOKEN)
        for prefix, node in nodes.items():
            longest_match[node] = longest_match[nodes[prefix[:-1]]]
            if (token := tokens.get(prefix)) is not None:
                self.size[token], self.shorter[token] = len(prefix), longest_match[node]
                longest_match[node] = token
        self._longest = np.array(longest_match, np.int32)

    def longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position, without crossing word boundaries."""
        nodes = data.astype(np.int64) + 1
        inside_word = np.ones(len(data) + 1, bool)
        inside_word[offsets] = False
        pos, depth = np.flatnonzero(inside_word), 1
        while len(pos):
            byte = data[pos]
            slot = 4 * nodes[pos - depth] + (byte >> 6)
            bits = self._bits[slot] >> (byte & 63)
            hits = np.flatnonzero((bits & 1).astype(bool))
            pos = pos[hits]
            nodes[pos - depth] = self._after_children[slot[hits]] - np.bitwise_count(
                bits[hits]
            )
            pos = pos[inside_word[pos + 1]] + 1
            depth = depth + 1
        return self._longest[nodes]


def _assign_token_columns(
    byte_tokens: list[int], vocabulary: Vocabulary
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's column index and the exclusive end of its descendants' column range.

    Columns are assigned in preorder: a token is followed by its right extensions, latest merge
    first. A token and all tokens yet to inherit its transitions thus always form a contiguous
    range.
    """
    extensions = defaultdict(list)
    for left, _, merged in reversed(vocabulary.merges):
        extensions[left].append(merged)
    column: dict[int, int] = {}
    range_end: dict[int, int] = {}

    def visit(token: int) -> None:
        column[token] = len(column)
        for extension in extensions[token]:
            visit(extension)
        range_end[token] = len(column)

    for token in byte_tokens:
        visit(token)
    return column, range_end


def _has_transition(state: State, column: int) -> bool:
    return bool(state[column // _PAGE_BITS] >> column % _PAGE_BITS & 1)


def _remove_transitions(state: State, start: int, stop: int) -> State:
    """Return a copy of ``state`` without the transitions in columns ``[start, stop)``."""
    pages = list(state)
    for page in range(start // _PAGE_BITS, (stop - 1) // _PAGE_BITS + 1):
        low = max(start - page * _PAGE_BITS, 0)
        high = min(stop - page * _PAGE_BITS, _PAGE_BITS)
        pages[page] &= ~((1 << high) - (1 << low))
    return tuple(pages)
