"""Shingle sets and parity sketches used by the tasks of the near-duplicate join.

Each shingle is hashed to one sketch position and XORed into it. Shared shingles cancel out when
two sketches are compared, so the Hamming distance between the sketches is a lower bound on the
size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstlight.llm.batches import (
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix_hashes,
    word_hashes,
)

# Band b holds the sets with at most 2**b shingles that don't fit in a lower band.
_LOWEST_BAND = 6
# Using more blocks than the pigeonhole principle requires lets the join skip the most frequent.
_BLOCKS_PER_DIFFERENCE = 1.75
_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for a batch of texts, sorted per text and stored in a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        hashes, counts = word_hashes(pc.ascii_lower(texts))
        # Zero-pad texts shorter than the shingle width so that they produce a single shingle.
        offsets = lengths_to_offsets(np.maximum(counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = hashes
        counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        shingles = ngram_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]
        for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
            text_shingles.sort()
        parents = parent_indices(counts)
        distinct = run_starts(shingles, parents)
        return cls(
            shingles[distinct], np.bincount(parents[distinct], minlength=len(counts))
        )


def max_difference(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets meet the Jaccard threshold."""
    return (size + other_size) * (100 - threshold_pct) // (100 + threshold_pct)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _LOWEST_BAND)


def block_keys(
    sets: ShingleSets, threshold_pct: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield a join ``key`` per non-empty sketch block, for each ``band`` a set can match in.

    Two sets are compared in the larger set's band. Within a band, a sketch has a fixed number of
    64-bit blocks, and each shingle hash is XORed into one of them. An unshared shingle changes one
    block, so a set shares at least ``need`` non-empty blocks with any match. If a matching pair
    may share none, both sets also get the key of an empty block.
    """
    sizes = sets.sizes
    offsets = lengths_to_offsets(sets.sizes)
    max_match_size = sizes * 100 // threshold_pct
    min_band = _size_band(sizes)
    max_band = _size_band(max_match_size)
    for band in range(min_band.min(), max_band.max() + 1):
        members = np.flatnonzero((sizes > 0) & (min_band <= band) & (band <= max_band))
        size, limit = sizes[members], 2**band
        num_blocks = math.ceil(
            _BLOCKS_PER_DIFFERENCE * (max_difference(limit, limit, threshold_pct) + 1)
        )
        hashes = sets.hashes[concat_ranges(offsets[members], size)]
        parents = parent_indices(size)
        block_ids = ((hashes >> np.uint64(32)) * np.uint64(num_blocks)) >> np.uint64(32)
        block_starts = run_starts(parents, block_ids)
        parities = np.bitwise_xor.reduceat(mix_hashes(hashes), block_starts)

        max_diff = max_difference(
            size, np.minimum(max_match_size[members], limit), threshold_pct
        )
        min_overlap = (
            np.bincount(parents[block_starts], minlength=len(members)) - max_diff
        )
        sparse = np.flatnonzero(min_overlap <= 0)
        parents = np.concatenate([parents[block_starts], sparse])
        parities = np.concatenate([parities, np.zeros(len(sparse), np.uint64)])
        yield {
            "key": mix_hashes(parities + np.uint64(band)),
            "set": members[parents],
            "band": np.full(len(parents), band),
            "need": min_overlap[parents],
        }


def bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Build one row of 64-bit words per set, where each shingle flips one bit."""
    num_words = int(sets.sizes.mean()) * _BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    word_idx = ((sets.hashes >> np.uint64(6)) % np.uint64(num_words)).astype(np.int64)
    bit_mask = np.uint64(1) << (sets.hashes & np.uint64(63))
    np.bitwise_xor.at(
        sketches, parent_indices(sets.sizes) * num_words + word_idx, bit_mask
    )
    return sketches.reshape(-1, num_words)


class _SimilarityVerifier:
    """Compares the sets in one tile using a sketch prefilter, then an exact shingle check."""

    def __init__(self, sets: ShingleSets, threshold_pct: int):
        self._sizes = sets.sizes
        self._percent = threshold_pct
        self._sketches = bit_sketches(sets)
        self._shingles = np.split(sets.hashes, np.cumsum(sets.sizes)[:-1])

    def candidates(self, i: int, others: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the ``others`` that pass the prefilter, each with its max allowed difference."""
        max_diff = max_difference(self._sizes[i], self._sizes[others], self._percent)
        distance = np.bitwise_count(self._sketches[others] ^ self._sketches[i]).sum(
            axis=1
        )
        return zip(others[distance <= max_diff], max_diff[distance <= max_diff])

    def difference(self, i: int, j: int) -> int:
        return len(
            np.setxor1d(self._shingles[i], self._shingles[j], assume_unique=True)
        )


def verified_pairs(
    sets: ShingleSets, sides: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each pair of similar sets from different ``sides``, with its shared shingle count."""
    verifier = _SimilarityVerifier(sets, threshold_pct)
    for i in range(len(sides)):
        others = i + 1 + np.flatnonzero(sides[i + 1 :] != sides[i])
        for j, max_diff in verifier.candidates(i, others):
            difference = verifier.difference(i, j)
            if difference <= max_diff:
                yield i, j, (sets.sizes[i] + sets.sizes[j] - difference) // 2


def merge_similar_groups(
    sets: ShingleSets, groups: np.ndarray, num_active: int, threshold_pct: int
) -> np.ndarray:
    """Merge the ``groups`` of similar pairs that include one of the first ``num_active`` sets.

    Sets already in the same group are skipped, so near-duplicates take linear time. Pairs that pass
    the sketch prefilter are verified on their shingles. A merged group takes the smallest label.
    """
    verifier = _SimilarityVerifier(sets, threshold_pct)
    groups = groups.copy()
    for i in range(num_active):
        others = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        for j, max_diff in verifier.candidates(i, others):
            min_label, max_label = sorted((groups[i], groups[j]))
            if min_label != max_label and verifier.difference(i, j) <= max_diff:
                groups[groups == max_label] = min_label
    return groups
