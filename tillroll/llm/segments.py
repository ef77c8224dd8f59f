"""Pigeonhole candidate filter for the Jaccard similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Similar sets differ in only a few shingles. Shingles are hash-partitioned into segments, with more segments for
larger sets. A set probes some segments for identical subsets (weight 1) and others for subsets that differ by at
most one shingle (weight 2). Every match is found once the total weight exceeds the number of differences that the
threshold allows. Any choice of segments is valid, so each set probes its most selective ones.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from tillroll.llm.tally import SharedKeyCounts
from tillroll.llm.words import distinct_in_runs, hash_sequences, mixed, split_words

# Allocate more segments than the minimum so that a set can skip its empty and high-frequency ones.
_HEADROOM_FACTOR = Fraction(6, 5)
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def links(self, overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (total_sizes - overlap) * self.threshold.numerator
        )

    def most_differences(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two matching sets with the given total size."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_sizes * ratio.numerator // ratio.denominator

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            sizes * self.threshold.denominator // self.threshold.numerator,
            _MAX_SET_SIZE,
        )

    def band_limits(self) -> np.ndarray:
        """Return each band's maximum set size, spaced so that a larger match is always in the same or next band."""
        limits = [1]
        growth = max(self.threshold**-2, _HEADROOM_FACTOR)
        while limits[-1] < _MAX_SET_SIZE:
            limits.append(int((limits[-1] + 1) * growth))
        return np.array(limits)


class Signatures:
    """Per-segment shingle subsets for a batch of texts, hashed additively so a shingle can be removed by subtraction.

    Each pair is found by its larger set, in that set's size band. A text therefore has one segment layout for its
    own band, where it probes, and a second layout if it may have matches in the next band.
    """

    def __init__(self, texts: pa.Array, similarity: Similarity):
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, similarity.width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = hash_sequences(
            words.hashes(),
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(widths, counts),
        )
        shingles, self.sizes = distinct_in_runs(hashes, counts)

        limits = similarity.band_limits()
        max_match_sizes = similarity.largest_partner(self.sizes)
        own_band = np.searchsorted(limits, self.sizes)
        max_band = np.searchsorted(limits, max_match_sizes)
        own_band_idx = np.flatnonzero(self.sizes)
        next_band_idx = np.flatnonzero(max_band > own_band)
        self._texts = np.concatenate([own_band_idx, next_band_idx])
        bands = np.concatenate([own_band[own_band_idx], max_band[next_band_idx]])
        sizes = self.sizes[self._texts]
        self._differences = similarity.most_differences(
            sizes + np.minimum(max_match_sizes[self._texts], limits[bands])
        )
        self._quota = np.where(
            np.arange(len(bands)) < len(own_band_idx),
            similarity.most_differences(2 * sizes) + 1,
            0,
        )

        min_segments = similarity.most_differences(2 * limits[bands]) + 1
        num_segments = -(
            -min_segments * _HEADROOM_FACTOR.numerator // _HEADROOM_FACTOR.denominator
        )
        self._bounds = sizes_to_offsets(num_segments)
        self._layout_of = np.repeat(np.arange(len(bands)), num_segments)
        self._shingles = shingles[
            concat_ranges(sizes_to_offsets(self.sizes)[self._texts], sizes)
        ]
        local_segment_ids = (self._shingles >> 33).view(np.int64) * np.repeat(
            num_segments, sizes
        ) >> 31
        self._segment_of = np.repeat(self._bounds[:-1], sizes) + local_segment_ids

        self.subsets = mixed(concat_ranges(bands << 40, num_segments))
        np.add.at(self.subsets, self._segment_of, self._shingles)

    def deletions(self) -> np.ndarray:
        """Return the hashes of every subset with each of its shingles removed in turn."""
        return self.subsets[self._segment_of] - self._shingles

    def may_have_partners(self, key_counts: SharedKeyCounts) -> np.ndarray:
        """Return a mask that is False for texts with too many unshared subsets to match any other text."""
        num_unshared = segment_sums(
            key_counts.counts(self.subsets)[0] == 0, self._bounds
        )
        return (
            np.bincount(
                self._texts[num_unshared <= self._differences],
                minlength=len(self.sizes),
            )
            > 0
        )

    def entries(
        self, key_counts: SharedKeyCounts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inverted index postings and probes as arrays of (posting list key, text index, probe flag).

        A subset's hash keys the texts that contain it. Its bitwise complement keys the texts that contain it after
        one deletion. Entries that cannot produce a candidate pair are omitted.
        """
        deletions = self.deletions()
        occurrences, num_exact = key_counts.counts(self.subsets)
        num_larger = occurrences - num_exact
        num_smaller = key_counts.counts(deletions)[1]
        exact_cost = np.maximum(num_exact - 1, 0)
        fuzzy_cost = (
            exact_cost
            + num_larger
            + np.bincount(self._segment_of, num_smaller, len(self.subsets))
        )

        num_zero_cost = segment_sums(exact_cost == 0, self._bounds) + segment_sums(
            fuzzy_cost == 0, self._bounds
        )
        is_indexed = (num_zero_cost <= self._differences)[self._layout_of]
        probe_exact, probe_fuzzy = self._allocation(exact_cost, fuzzy_cost) & is_indexed

        all_segments = np.arange(len(self.subsets))
        specs = [
            (self.subsets, all_segments, is_indexed & (occurrences > 0), False),
            (
                ~deletions,
                self._segment_of,
                is_indexed[self._segment_of] & (num_smaller > 0),
                False,
            ),
            (self.subsets, all_segments, probe_exact & (num_exact > 1), True),
            (~self.subsets, all_segments, probe_fuzzy & (num_larger > 0), True),
            (
                deletions,
                self._segment_of,
                probe_fuzzy[self._segment_of] & (num_smaller > 0),
                True,
            ),
        ]
        selected = [
            (keys[mask], ids[mask], np.full(mask.sum(), is_probe))
            for keys, ids, mask, is_probe in specs
        ]
        posting_keys, segments, probe_flags = map(np.concatenate, zip(*selected))
        return posting_keys, self._texts[self._layout_of[segments]], probe_flags

    def _allocation(self, exact_cost: np.ndarray, fuzzy_cost: np.ndarray) -> np.ndarray:
        """Fill each layout's quota with the cheapest probes. Return segment masks for weight >= 1 and weight 2."""
        order = np.lexsort(
            (np.concatenate([exact_cost, fuzzy_cost]), np.tile(self._layout_of, 2))
        )
        is_selected = np.zeros(len(order), bool)
        is_selected[order[concat_ranges(2 * self._bounds[:-1], self._quota)]] = True
        return is_selected.reshape(2, len(self.subsets))
