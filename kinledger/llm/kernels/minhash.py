"""Shingling, b-bit MinHash sketches (Li and König, 2010), and near-duplicate matching within a bounded group."""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

from kinledger.llm.kernels.text import Ragged, hash_words, mix64

# Maximum probability that all LSH bands miss a pair exactly at the threshold; it is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6
# Skip the exact comparison when a candidate's estimate is more than this many standard deviations below the threshold.
SCREENING_MARGIN = 6


@dataclass(frozen=True)
class MinHash:
    """Matches sets of ``shingle_words``-word shingles with a Jaccard similarity of at least ``threshold_pct`` percent.

    Each LSH band has ``band_rows`` MinHash values, and the signature keeps the lowest ``bits`` bits of each.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.threshold_pct < 100
        ):
            raise ValueError(
                "Shingles and bands cannot be empty, and the threshold must lie between 0 and 100."
            )
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("A signature keeps 1, 2, 4 or 8 bits of each minimum.")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``FALSE_NEGATIVE_RATE``."""
        return ceil(
            log(FALSE_NEGATIVE_RATE)
            / log(1 - (self.threshold_pct / 100) ** self.band_rows)
        )

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @property
    def field_mask(self) -> int:
        """A 64-bit mask with the lowest bit of every signature field set."""
        return (2**64 - 1) // (2**self.bits - 1)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate gets an exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold_pct / 100
        std_dev = sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.threshold_pct / 100 - SCREENING_MARGIN * std_dev

    def estimate[Counts](self, mismatch_counts: Counts) -> Counts:
        """Estimate Jaccard similarity from the number of mismatched signature fields, correcting for collisions."""
        return 1 - mismatch_counts / (self.minima * (1 - 2.0**-self.bits))

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return the 64-bit hashes of each text's distinct shingles in a deterministic order.

        If a text has fewer than ``shingle_words`` words, any words it has form a single shingle.
        """
        words, _ = hash_words(texts)
        remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        hashes = mix64(words.values)
        for offset in range(1, self.shingle_words):
            extended_hashes = mix64(hashes[:-offset] + words.values[offset:])
            np.copyto(
                hashes[:-offset], extended_hashes, where=remaining[:-offset] > offset
            )
        widths = np.clip(words.lengths, 1, self.shingle_words)
        shingles = Ragged.of_lengths(
            hashes[remaining >= np.repeat(widths, words.lengths)],
            words.lengths - widths + 1,
        )
        for row in shingles:
            row.sort()
        keep = np.append(shingles.values != np.roll(shingles.values, 1), True)
        keep[shingles.offsets] = True
        return Ragged.of_lengths(
            shingles.values[keep[:-1]].view(np.int64),
            Ragged(keep[:-1], shingles.offsets).sums(),
        )

    def sketch(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH band keys and its signature packed into 64-bit words. Not valid for empty sets."""
        shingles = (sets.values >> 32).astype(np.uint32)
        nonempty_idx = np.flatnonzero(sets.lengths)
        min_hashes = np.zeros((self.minima, len(sets)), np.uint64)
        seeds = np.arange(1, self.minima + 1, dtype=np.uint64)
        # The shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
        for row, multiplier in zip(min_hashes, mix64(seeds).astype(np.uint32) | 1):
            row[nonempty_idx] = np.minimum.reduceat(
                shingles * multiplier, sets.offsets[nonempty_idx]
            )
        min_hashes = mix64(min_hashes.T + (seeds << 32))

        fields_per_word = 64 // self.bits
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1),
            ((0, 0), (0, -self.minima % fields_per_word)),
        )
        packed = low_bits.reshape(len(sets), -1, fields_per_word) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        band_hashes = min_hashes.reshape(len(sets), self.bands, self.band_rows)
        return band_hashes.sum(axis=2).astype(np.int64), packed.sum(axis=2).astype(
            np.int64
        )

    def plausible(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate signatures similar enough to ``signature`` for an exact comparison."""
        diff_bits = (candidates ^ signature).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**step
        return (
            self.estimate(np.bitwise_count(diff_bits & self.field_mask).sum(axis=1))
            >= self.least_estimate
        )

    def spanning_links(
        self, sets: Ragged, signatures: np.ndarray, components: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return verified row pairs that form a spanning forest of the matches between different ``components``.

        Components are merged as matches are found, so a cluster of near-duplicates costs about one comparison per row.
        """
        unique_hashes, codes = np.unique(sets.values, return_inverse=True)
        encoded = Ragged(codes, sets.offsets)
        in_row = np.zeros(len(unique_hashes), bool)
        components = components.copy()
        edges = []
        for row in range(1, len(sets)):
            candidates = np.flatnonzero(components[:row] != components[row])
            candidates = candidates[
                self.plausible(signatures[row], signatures[candidates])
            ]
            if len(candidates):
                others = encoded.take(candidates)
                in_row[encoded[row]] = True
                shared = Ragged(in_row[others.values], others.offsets).sums()
                in_row[encoded[row]] = False
                matches = candidates[
                    100 * shared
                    >= self.threshold_pct
                    * (others.lengths + len(encoded[row]) - shared)
                ]
                matched_components, first_idx = np.unique(
                    components[matches], return_index=True
                )
                edges += [(row, matched_row) for matched_row in matches[first_idx]]
                components[np.isin(components, matched_components)] = components[row]
        return edges
