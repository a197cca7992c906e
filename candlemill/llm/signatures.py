"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so within a size band their Hamming distance is at most ``k``.
Elements are hashed into more than ``k / 2`` partitions of three buckets each. At least one
partition then contains at most one difference, so the two sets agree on two of its three buckets.
A signature is a hash of a set's elements in one pair of buckets; all three pairs are enumerated.

Prefix filtering avoids emitting every signature. With signatures ordered rarest first, those
missing from the other set raise a lower bound on the distance, so similar sets must share a
signature before that bound exceeds ``k``.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from candlemill.llm.arrays import mix64

# Extra partitions let a set skip its most frequent signatures, especially those of empty buckets.
PARTITIONS_PER_DIFFERENCE = 0.625
SPARE_PARTITIONS = 4
LARGEST_SET = 2**32


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme where sets with Jaccard similarity of at least ``percent`` share a signature."""

    percent: int

    @cached_property
    def band_tops(self) -> list[int]:
        """Inclusive upper bound of each size band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < LARGEST_SET:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(self.percent, 90))
        return upper_bounds

    def smallest_partner(self, size):
        return -(-size * self.percent // 100)

    def largest_partner(self, size, num_shared):
        """Return the maximum size of a similar set if only ``num_shared`` elements occur elsewhere."""
        return num_shared * (100 + self.percent) // self.percent - size

    def sign(self, elements: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Compute signatures for a set of 64-bit hashes. Pairs match in the smaller set's band.

        An element's frequency must be consistent across sets, and 1 only if it is unique to this set.
        """
        size = len(elements)
        num_singletons = int(np.count_nonzero(frequencies == 1))
        max_size = self.largest_partner(size, size - num_singletons)
        first_band = bisect_left(self.band_tops, self.smallest_partner(size))
        last_band = bisect_left(self.band_tops, min(size, max_size))
        signatures = [np.empty(0, np.uint64)]
        for band_max in self.band_tops[first_band : last_band + 1]:
            candidate_size = max_size if size <= band_max else min(max_size, band_max)
            max_distance = (
                (size + candidate_size) * (100 - self.percent) // (100 + self.percent)
            )
            signatures.append(
                self._sign_in_band(
                    elements, frequencies, band_max, max_distance - num_singletons
                )
            )
        return np.concatenate(signatures)

    def _sign_in_band(
        self, elements, frequencies, band_max: int, distance_budget: int
    ) -> np.ndarray:
        """Compute the signatures for one size band.

        ``distance_budget`` is the Hamming distance still allowed after counting singletons,
        the elements unique to this set.
        """
        max_distance = band_max * (100 - self.percent) // self.percent
        num_partitions = (
            int(max_distance * PARTITIONS_PER_DIFFERENCE) + SPARE_PARTITIONS
        )
        bucket_ids = (elements % (3 * num_partitions)).view(np.int64)
        bucket_hashes = mix64(
            np.arange(3 * num_partitions, dtype=np.uint64) + (band_max << 31)
        )
        np.add.at(bucket_hashes, bucket_ids, elements)
        min_freqs = np.full(3 * num_partitions, np.inf, np.float32)
        np.minimum.at(min_freqs, bucket_ids, frequencies)

        bucket_hashes = bucket_hashes.reshape(-1, 3)
        min_freqs = min_freqs.reshape(-1, 3)
        signatures = bucket_hashes + bucket_hashes[:, [1, 2, 0]]
        signature_freqs = np.minimum(min_freqs, min_freqs[:, [1, 2, 0]])

        # One or two mismatched signatures in a partition imply one difference; three imply two.
        # A signature containing a singleton never matches, and that difference is already counted.
        ranks = np.argsort(np.argsort(signature_freqs, axis=1, kind="stable"), axis=1)
        adds_distance = ((ranks != 1) & (signature_freqs > 1)).ravel()
        order = np.argsort(signature_freqs.ravel(), kind="stable")
        prefix = order[
            np.cumsum(adds_distance[order]) - adds_distance[order] <= distance_budget
        ]
        return signatures.ravel()[prefix[signature_freqs.ravel()[prefix] > 1]]
