"""Build word shingle sets as sorted hashes and cluster similar sets within a size-limited tile.

For the overlap upper bound, see Sandes, Teodoro and Melo, "Bitmap Filter", 2020.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    sorted_unique_per_row,
)
from blotter.llm.words import (
    hash_windows,
    hash_words,
    split_words,
    remaining_word_counts,
)

BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Shingle size and Jaccard similarity threshold for near-duplicate detection.

    Two texts match if the intersection of their `shingle_words`-word shingle sets is at least
    `percent` percent of the union.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def is_met(self, overlap, size, other_size):
        """Return whether sets of these sizes that share `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

    A text with at least one word but fewer than `shingle_words` yields a single shingle.
    """
    words, offsets = split_words(texts)
    text_idx = offsets_to_row_indices(offsets)
    # Zero-pad each text so that a short text's shingle cannot include words from the next text.
    positions = np.arange(len(words)) + text_idx * shingle_words
    padded = np.zeros(len(words) + len(texts) * shingle_words, np.uint64)
    padded[positions] = hash_words(words)
    is_start = (remaining_word_counts(offsets) >= shingle_words) | (
        np.arange(len(words)) == offsets[text_idx]
    )
    shingles = hash_windows(padded, shingle_words)[positions[is_start]].view(np.int64)
    return sorted_unique_per_row(shingles, lengths_to_offsets(is_start)[offsets])


def link_tile(
    shingles: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Return the minimum label in each set's connected component within the tile.

    Sets must be sorted by ascending size. Each bit that differs between two signatures implies a
    shingle found in only one set, which gives an upper bound on their overlap. Pairs that pass
    this filter are verified by exact intersection, lowest Hamming distance first. Pairs that are
    already connected are skipped, so exact duplicates cost one intersection each.
    """
    sizes, labels = np.diff(offsets), labels.copy()
    sets = np.split(shingles, offsets[1:-1])
    signatures = _compute_bitmap_signatures(shingles, offsets)
    candidate_starts = np.searchsorted(100 * sizes, similarity.percent * sizes)
    for current, start in enumerate(candidate_starts):
        candidates = start + np.flatnonzero(labels[start:current] != labels[current])
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[current]
        ).sum(1, dtype=np.int64)
        max_overlap = (sizes[current] + sizes[candidates] - hamming_distances) // 2
        passes_filter = similarity.is_met(
            max_overlap, sizes[current], sizes[candidates]
        )
        candidates = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.is_met(
                _intersection_size(sets[current], sets[candidate]),
                sizes[current],
                sizes[candidate],
            ):
                min_label, max_label = sorted(labels[[current, candidate]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels


def _compute_bitmap_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, packed into 64-bit words, by hashing each shingle to one bit."""
    n_bits = 1 << max(6, int(BITS_PER_SHINGLE * np.diff(offsets).max()).bit_length())
    bitmaps = np.zeros((len(offsets) - 1, n_bits), bool)
    bitmaps[offsets_to_row_indices(offsets), shingles & (n_bits - 1)] = True
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
