"""Wu-Manber multi-pattern search over integer-encoded words."""

from collections.abc import Iterator

import numpy as np

from keytrail.llm.words import splitmix64_mix

# Number of words per block. A block's hash indexes the shift table.
_BLOCK_SIZE = 2

# The text is split into lanes of this many words, each with a cursor. All cursors advance in one vectorized step.
_LANE_SIZE = 128


def build_tables(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the (shifts, keys, order) lookup tables for equal-length ``patterns``, given one per row.

    ``shifts`` maps the hash of the block at the cursor to how far the cursor can advance without skipping a match.
    ``order`` holds the pattern indices sorted by ``keys``: bucketed by the hash of the suffix block, then
    ordered within each bucket by the hash of the prefix block.
    """
    n_patterns, length = patterns.shape
    block = min(_BLOCK_SIZE, length)
    shifts = np.full(
        8 * n_patterns * (length - block + 1) + 1,
        length - block + 1,
        np.min_scalar_type(length),
    )
    words = patterns.ravel()
    starts = np.arange(n_patterns) * length
    for offset in range(length - block + 1):
        shifts[_block_hashes(words, starts + offset, block) % len(shifts)] = (
            length - block - offset
        )
    keys = _compute_hash_keys(words, starts, length, len(shifts))
    order = np.argsort(keys)
    return shifts, keys[order], order


def search(
    words: np.ndarray,
    patterns: np.ndarray,
    tables: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matches in ``words``, including overlapping ones, as arrays of start positions and pattern indices."""
    shifts, keys, order = tables
    length = patterns.shape[1]
    starts = _find_candidate_positions(words, length, shifts) - length + 1
    candidate_keys = _compute_hash_keys(words, starts, length, len(shifts))
    entry = np.searchsorted(keys, candidate_keys)
    bucket_end = np.searchsorted(keys, candidate_keys, "right")
    while (is_active := entry < bucket_end).any():
        starts = starts[is_active]
        entry = entry[is_active]
        bucket_end = bucket_end[is_active]
        is_match = (
            words[starts[:, None] + np.arange(length)] == patterns[order[entry]]
        ).all(axis=1)
        yield starts[is_match], order[entry[is_match]]
        entry += 1


def _find_candidate_positions(
    words: np.ndarray, length: int, shifts: np.ndarray
) -> np.ndarray:
    """Return candidate end positions, where the shift is zero. No match can end at a position that a cursor skips."""
    block = min(_BLOCK_SIZE, length)
    cursors = np.arange(length - 1, len(words), _LANE_SIZE)
    lane_ends = np.minimum(cursors + _LANE_SIZE, len(words))
    candidates = [cursors[:0]]
    while len(cursors):
        shift = shifts[_block_hashes(words, cursors - block + 1, block) % len(shifts)]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def _compute_hash_keys(
    words: np.ndarray, starts: np.ndarray, length: int, n_buckets: int
) -> np.ndarray:
    block = min(_BLOCK_SIZE, length)
    buckets = _block_hashes(words, starts + length - block, block) % n_buckets
    return (buckets << 32) | (_block_hashes(words, starts, block) >> 32)


def _block_hashes(words: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    return splitmix64_mix(
        (words[starts].astype(np.uint64) << 32)
        | words[starts + block - 1].astype(np.uint64)
    )
