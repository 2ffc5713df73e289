"""Compute b-bit MinHash signatures (Li and König, 2010) and exact Jaccard similarity for sets of word shingles."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerstar.llm.batches import (
    Columns,
    Words,
    split_by_weight,
    first_occurrence_mask,
    start_offsets,
    concat_ranges,
    factorize_rows,
)

# Sized so that a chunk of shingle hashes stays in the CPU cache across all permutations.
_SHINGLES_PER_PASS = 1 << 16


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _combine_hashes(state: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    for column in columns:
        state = (state + column) * np.uint64(0x9E3779B97F4A7C15)
    return _mix64(state)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles of each text, stored contiguously. ``columns`` holds their word ids, padded with -1."""

    vocabulary: pa.Array
    columns: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle ASCII-lowercased texts. Fewer than ``width`` words yield one shingle; zero words yield none."""
        words = Words.of(pc.ascii_lower(texts))
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(start_offsets(words.counts), shingle_counts)
        row_indices = words.rows[starts]
        word_counts = words.counts[row_indices]
        columns = [
            np.where(i < word_counts, words.ids.take(starts + i, mode="clip"), -1)
            for i in range(width)
        ]
        is_first = first_occurrence_mask(factorize_rows(row_indices, *columns))
        sizes = np.bincount(row_indices[is_first], minlength=len(texts))
        return cls(words.vocabulary, [column[is_first] for column in columns], sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)),
            np.uint64(0),
        )
        return _combine_hashes(
            np.zeros(self.sizes.sum(), np.uint64),
            [word_hashes[column] for column in self.columns],
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme. Two texts match if the Jaccard similarity of their shingles is at least ``min_percent``.

    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6, and is even
    less likely to be underestimated by ``safety`` standard deviations. False negatives are far rarer
    for more similar pairs. A lower ``min_percent`` requires fewer ``rows_per_band``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 256
    bits: int = 2
    bands: int = 48
    rows_per_band: int = 5
    safety: float = 5.0

    def __post_init__(self):
        if (
            self.permutations % 64
            or self.bands * self.rows_per_band > self.permutations
        ):
            raise ValueError(
                "permutations must be a multiple of 64 and enough for all bands"
            )

    def _minima(self, sets: ShingleSets) -> np.ndarray:
        """Return the minimum hash for each permutation and text, or 0 for an empty set."""
        multipliers = (
            _mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)) | np.uint64(1)
        ).astype(np.uint32)
        hashes = sets.hashes().astype(np.uint32) | np.uint32(1)
        non_empty = np.flatnonzero(sets.sizes)
        offsets = np.append(start_offsets(sets.sizes[non_empty]), len(hashes))
        minima = np.zeros((self.permutations, len(sets.sizes)), np.uint64)
        for first, last in split_by_weight(sets.sizes[non_empty], _SHINGLES_PER_PASS):
            chunk, starts = (
                hashes[offsets[first] : offsets[last]],
                offsets[first:last] - offsets[first],
            )
            minima[:, non_empty[first:last]] = [
                np.minimum.reduceat(chunk * factor, starts) for factor in multipliers
            ]
        return minima

    def sign(self, texts: pa.Array) -> Columns:
        """Return each text's ``n_shingles``, LSH buckets (``bands``) and ``signature`` (the low bits of its minima)."""
        sets = ShingleSets.of(texts, self.shingle_words)
        # The low bits of a product depend on few bits of its factors, so the minima are mixed first.
        minima = _mix64(self._minima(sets))
        banded = minima[: self.bands * self.rows_per_band].reshape(
            self.rows_per_band, self.bands, -1
        )
        buckets = _combine_hashes(
            np.arange(self.bands, dtype=np.uint64)[:, None], list(banded)
        )
        bit_planes = np.concatenate(
            [minima & np.uint64(1 << bit) > 0 for bit in range(self.bits)]
        )
        return {
            "n_shingles": sets.sizes,
            "bands": pa.FixedSizeListArray.from_arrays(
                buckets.T.ravel().view(np.int64), self.bands
            ),
            "signature": [row.tobytes() for row in np.packbits(bit_planes.T, axis=1)],
        }

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode signatures into a uint64 array of shape ``(texts, bits, permutations // 64)``."""
        packed = b"".join(signatures.to_numpy(zero_copy_only=False))
        return np.frombuffer(packed, np.uint64).reshape(
            -1, self.bits, self.permutations // 64
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions in the low bits."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.permutations / (1 - 0.5**self.bits)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact comparison."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = threshold + (1 - threshold) * collision_prob
        return threshold - self.safety * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def reaches(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)


class SignatureMatcher:
    """Flag candidate pairs of rows using their ``n_shingles`` and ``signature`` columns."""

    def __init__(self, scheme: MinHash, batch: pa.RecordBatch, tile_ids: np.ndarray):
        self.scheme = scheme
        self.sizes = batch["n_shingles"].to_numpy()
        self.signatures = scheme.unpack(batch["signature"])
        # Upper bound on the number of shingles a row can share with any other row.
        self.sharable = self.sizes

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self.sharable[left], self.sharable[right])
        is_candidate = self.scheme.reaches(
            max_overlap, self.sizes[left], self.sizes[right]
        )
        estimates = self.scheme.estimate(
            self.signatures[left[is_candidate]], self.signatures[right[is_candidate]]
        )
        is_candidate[is_candidate] = estimates >= self.scheme.least_estimate()
        return is_candidate


class JaccardMatcher(SignatureMatcher):
    """Verify candidate pairs by exact Jaccard similarity of ``text``. Each call allows only one left row per tile."""

    def __init__(self, scheme: MinHash, batch: pa.RecordBatch, tile_ids: np.ndarray):
        super().__init__(scheme, batch, tile_ids)
        sets = ShingleSets.of(batch["text"], scheme.shingle_words)
        self.starts = start_offsets(self.sizes)
        # Shingle ids are disjoint across tiles, so the left rows of all tiles can be marked in one array.
        self.shingles = factorize_rows(np.repeat(tile_ids, self.sizes), *sets.columns)
        doc_frequencies = np.bincount(self.shingles)
        self.sharable = np.add.reduceat(
            doc_frequencies[self.shingles] > 1, self.starts, dtype=np.int64
        )
        self.marked = np.zeros(len(doc_frequencies), bool)

    def _shingles_of(self, row_indices: np.ndarray) -> np.ndarray:
        return self.shingles[
            concat_ranges(self.starts[row_indices], self.sizes[row_indices])
        ]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = super().__call__(left, right)
        left, right = left[is_match], right[is_match]
        left_shingles = self._shingles_of(np.unique(left))
        self.marked[left_shingles] = True
        overlap = np.add.reduceat(
            self.marked[self._shingles_of(right)],
            start_offsets(self.sizes[right]),
            dtype=np.int64,
        )
        self.marked[left_shingles] = False
        is_match[is_match] = self.scheme.reaches(
            overlap, self.sizes[left], self.sizes[right]
        )
        return is_match
