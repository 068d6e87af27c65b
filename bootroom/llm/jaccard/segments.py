"""Assign shingle sets to size bands and partition them into segment subsets within each band."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bootroom.llm.arrays import concat_ranges, mix64
from bootroom.llm.words import hashed_shingle_sets


class SegmentedSets(NamedTuple):
    """Shingle sets partitioned into segments.

    ``doc_ids`` and ``bands`` have one value per (set, band) assignment. The last three fields have one
    value per shingle, with ``visits`` holding the index of the shingle's assignment.
    """

    doc_ids: np.ndarray
    bands: np.ndarray
    visits: np.ndarray
    segments: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Banding:
    """Assigns sets to size bands. A set's primary (``home``) band is the bit length of its size.

    A pair is searched for in the primary band of its smaller set, so a set is also assigned to the band
    below if a matching set could be that small. ``home_reach`` and ``guest_reach`` give its maximum
    Hamming distance (number of differing shingles) to a match in the primary and lower band respectively.
    """

    percent: int
    shingle_words: int

    def __post_init__(self):
        if not 50 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be above 50 and at most 100 percent, and a shingle needs a word"
            )

    def _reach(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * (sizes + other_sizes) // (100 + self.percent)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(sizes)[1].astype(np.int64)

    def home_reach(self, sizes: np.ndarray) -> np.ndarray:
        return self._reach(sizes, 100 * sizes // self.percent)

    def guest_reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance to a match in the band below, or -1 if none is possible there."""
        lower_band_max = (1 << self.home(sizes) >> 1) - 1
        return np.where(
            100 * lower_band_max >= self.percent * sizes,
            self._reach(sizes, lower_band_max),
            -1,
        )

    def segment_count(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count, set well above its maximum distance to allow skipping empty and frequent subsets."""
        return self.home_reach((1 << bands) - 1) * 8 // 5 + 64

    def place(self, chunk: pa.RecordBatch) -> SegmentedSets:
        """Segment the sets of a ``(doc_id, text)`` chunk. Within each assignment, shingles are ordered by segment."""
        hashes, offsets = hashed_shingle_sets(chunk["text"], self.shingle_words)
        sizes = np.diff(offsets)
        primary_rows = np.flatnonzero(sizes)
        lower_band_rows = np.flatnonzero(self.guest_reach(sizes) >= 0)
        rows = np.concatenate([primary_rows, lower_band_rows])
        bands = np.concatenate(
            [self.home(sizes[primary_rows]), self.home(sizes[lower_band_rows]) - 1]
        )
        assignment_ids = np.repeat(np.arange(len(rows)), sizes[rows])
        shingles = hashes[concat_ranges(offsets[rows], sizes[rows])]
        segments = (shingles >> np.uint64(32)).view(np.int64) * self.segment_count(
            bands
        )[assignment_ids] >> 32
        return SegmentedSets(
            chunk["doc_id"].to_numpy()[rows], bands, assignment_ids, segments, shingles
        )


def compute_signatures(
    subset_sums: np.ndarray, bands: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Compute index keys for subsets from their sums of shingle hashes. A hash collision only adds a candidate."""
    return mix64(subset_sums + (segments << 6 | bands).view(np.uint64)).view(np.int64)
