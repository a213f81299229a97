"""Re-Pair compression (Larsson and Moffat, 2000) of token ids, with random access."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import sizes_to_offsets, run_bounds, spread

# A rule is stored as two symbols and a length, so it only saves space with four or more uses.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a ``sequence`` of symbols and the ``rules`` that expand them.

    Symbols below ``n_terminals`` are token ids. Nonterminal ``n_terminals + k`` represents the two
    symbols in column ``k`` of ``rules``, which expand to ``lengths[k]`` ids.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, n_terminals: int) -> Grammar:
        """Repeatedly replace frequent pairs of adjacent symbols with new nonterminals.

        Stops when no pair has ``MIN_PAIR_FREQUENCY`` non-overlapping occurrences. Each pass
        replaces many pairs at once. When two overlap, the more frequent one takes priority, as it
        would in sequential replacement. An infrequent pair stays infrequent however its symbols
        are merged, so the cost of a pass depends only on the pairs that are still active.
        """
        sequence = ids.astype(np.uint32)
        sizes = np.ones(n_terminals, np.uint32)
        rules = [np.empty((2, 0), np.uint32)]
        keep_mask = np.ones(len(sequence), bool)
        # Positions of each active pair's two symbols. The sequence is only compacted at the end.
        left_pos = np.arange(len(sequence) - 1)
        right_pos = np.arange(1, len(sequence))
        while len(left_pos):
            left = sequence[left_pos]
            right = sequence[right_pos]
            overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
            skipped = _mask_overlapping_pairs(left == right, overlaps_next)
            ranks = _rank_pairs(left, right, skipped, len(sizes))
            selected, rule_ids, representatives = _select_pairs_to_replace(
                ranks, overlaps_next
            )
            rules.append(np.stack([left[representatives], right[representatives]]))
            sequence[left_pos[selected]], keep_mask[right_pos[selected]] = (
                len(sizes) + rule_ids,
                False,
            )
            sizes = np.concatenate(
                [sizes, sizes[rules[-1]].sum(axis=0, dtype=np.uint32)]
            )

            overlapping = selected[overlaps_next[selected]]
            left_pos[overlapping + 1] = left_pos[overlapping]
            is_active = ranks > 0
            is_active[skipped] = is_active[skipped - 1]
            is_active[selected] = False
            left_pos = left_pos.compress(is_active)
            right_pos = right_pos.compress(is_active)
        return cls(
            n_terminals,
            np.hstack(rules),
            sizes[n_terminals:],
            sequence.compress(keep_mask),
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.uint32), self.lengths])
        offsets = sizes_to_offsets(sizes[self.sequence])
        total = int(offsets[-1])
        start = max(start, 0)
        stop = total if stop is None else min(stop, total)
        ids = np.empty(max(stop - start, 0), np.uint32)

        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if len(ids) < total:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminals = np.flatnonzero(symbols < self.n_terminals)
            ids[positions[terminals]] = symbols[terminals]
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            children = self.rules.take(symbols[nonterminals] - self.n_terminals, axis=1)
            positions = positions[nonterminals]
            symbols = children.ravel()
            positions = np.concatenate([positions, positions + sizes[children[0]]])
        return ids


def _mask_overlapping_pairs(
    same_symbol: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of every second pair in a run of one symbol, to skip due to overlap."""
    overlapping = (
        np.flatnonzero(same_symbol[1:] & same_symbol[:-1] & overlaps_next[:-1]) + 1
    )
    _, run_positions = spread(
        np.diff(run_bounds(overlapping - np.arange(len(overlapping))))
    )
    return overlapping[run_positions % 2 == 0]


def _rank_pairs(
    left: np.ndarray, right: np.ndarray, skipped: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Rank pairs by ascending frequency. Infrequent or skipped pairs get rank 0."""
    pairs = np.delete(left.astype(np.int64) * n_symbols + right, skipped)
    indices = np.delete(np.arange(len(left)), skipped)
    index_bits = len(left).bit_length()
    if n_symbols**2 << index_bits < 2**63:
        # Pack the index into the low bits, since sort is several times faster than argsort.
        packed = np.sort(pairs << index_bits | indices)
        pairs = packed >> index_bits
        indices = packed & (2**index_bits - 1)
    else:
        order = np.argsort(pairs)
        pairs, indices = pairs[order], indices[order]

    counts = np.diff(run_bounds(pairs))
    # Break ties randomly. In id order, a repeated run of ascending ids would yield one rule per pass.
    frequent = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    )
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = (
        np.arange(len(frequent)) + 1
    )
    ranks = np.zeros(len(left), np.int32)
    ranks[indices] = np.repeat(pair_ranks, counts)
    return ranks


def _select_pairs_to_replace(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-overlapping pairs to replace, their rule ids and one representative per rule."""
    is_candidate = ranks > 0
    no_overlap = ~overlaps_next[:-1]
    is_candidate[:-1] &= no_overlap | (ranks[:-1] > ranks[1:])
    is_candidate[1:] &= no_overlap | (ranks[1:] > ranks[:-1])
    indices = np.flatnonzero(is_candidate)
    candidate_ranks = ranks[indices]
    is_frequent = np.bincount(candidate_ranks) >= MIN_PAIR_FREQUENCY
    selected = np.flatnonzero(is_frequent[candidate_ranks])
    indices = indices[selected]
    rule_ids = (np.cumsum(is_frequent) - 1)[candidate_ranks[selected]]
    representatives = np.empty(np.count_nonzero(is_frequent), np.int64)
    representatives[rule_ids] = indices
    return indices, rule_ids, representatives
