"""Hamming-distance search over bit-sliced fingerprints.

A block holds 64 fingerprints, one per lane. Bit plane ``b`` of a block is a machine word containing
bit ``b`` of each fingerprint, so one bitwise operation updates the distances from a query to all
64. The distance counters are also bit-sliced, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskloom.llm.batches import split_by_size, spread

WORD_BITS = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_STEP = 2**15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, WORD_BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each group of 64 bits along the last axis into a word."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within Hamming distance ``radius``, per group delimited by ``bounds``."""
    fingerprints = fingerprints.astype(np.uint64)
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % WORD_BITS))).T
    )
    first = np.arange(1, len(fingerprints) + 1)
    last = np.repeat(bounds[1:] - 1, np.diff(bounds))
    n_blocks = np.where(first <= last, last // WORD_BITS - first // WORD_BITS + 1, 0)

    for start, stop in split_by_size(n_blocks, _BLOCKS_PER_STEP):
        query, block_offset = spread(n_blocks[start:stop])
        query += start
        block = first[query] // WORD_BITS + block_offset
        lanes = _lane_range_mask(
            first[query] - WORD_BITS * block, last[query] - WORD_BITS * block
        )
        query, block, lanes = _filter_lanes_by_distance(
            fingerprints, planes, query, block, lanes, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(lanes))
        yield query[match_idx], WORD_BITS * block[match_idx] + lane


def _lane_range_mask(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    n_below = np.maximum(first, 0)
    n_above = np.maximum(WORD_BITS - 1 - last, 0)
    return (_ALL_LANES << n_below.astype(np.uint64)) & (
        _ALL_LANES >> n_above.astype(np.uint64)
    )


def _filter_lanes_by_distance(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear lanes farther than ``radius`` from their query and drop blocks with no active lanes.

    The counters are biased so that they overflow exactly when a distance exceeds the radius.
    """
    n_counter_bits = max(1, radius.bit_length())
    bias = 2**n_counter_bits - 1 - radius
    counters = np.zeros((n_counter_bits, len(query)), np.uint64)
    counters[[i for i in range(n_counter_bits) if bias >> i & 1]] = _ALL_LANES

    for start in range(0, WORD_BITS, _PLANES_BETWEEN_CHECKS):
        query_fp = fingerprints[query]
        for bit in range(start, start + _PLANES_BETWEEN_CHECKS, 2):
            diffs = [
                planes[b][block] ^ ((query_fp >> b & 1) * _ALL_LANES)
                for b in (bit, bit + 1)
            ]
            lanes &= ~_carry_save_add(counters, *diffs)
        active_blocks = np.flatnonzero(lanes)
        query, block, lanes = (
            query[active_blocks],
            block[active_blocks],
            lanes[active_blocks],
        )
        counters = counters[:, active_blocks]
    return query, block, lanes


def _carry_save_add(counters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits per lane to ``counters`` in place and return the mask of overflowing lanes."""
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for plane in counters[1:]:
        carry_out = plane & carry
        plane ^= carry
        carry = carry_out
    return carry
