"""Shingle sets, their MinHash bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for every MinHash sample. Samples that two sets share cancel out in the XOR of their
sketches, so its population count measures only their symmetric difference, and is more precise for more similar sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 256


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    return (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Sets of `words`-word shingles match if their Jaccard similarity is at least `percent` / 100. With the defaults, the
    probability that a pair shares no band is 1 in 50,000 at that threshold, and 1 in 8 million at 0.8. The sketch
    filter rejects a pair only if it is more than `margin` standard deviations beyond the threshold.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    band_samples: int = 5
    samples: int = 512
    sketch_bits: int = 1024
    margin: float = 5.0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles. Words too few to fill a shingle form one."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        num_shingles = max(len(words) - self.words + 1, 1)
        shingles = word_hashes[:num_shingles]
        for offset in range(1, min(self.words, len(words))):
            shingles = _mix64(shingles) + word_hashes[offset : offset + num_shingles]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per sample. Each defines a permutation of the already random shingle hashes."""
        return np.array(
            [
                xxhash.xxh32_intdigest(str(sample).encode()) | 1
                for sample in range(self.samples)
            ],
            np.uint32,
        )

    def minima(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set."""
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(
            1
        )
        signature = np.full(self.samples, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_STEP):
            np.minimum(
                signature,
                (high_bits[start : start + _SHINGLES_PER_STEP] * multipliers).min(
                    axis=0
                ),
                out=signature,
            )
        return signature

    def fold(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the LSH band buckets and the odd sketch (as 64-bit words), given one MinHash signature per row."""
        sample_hashes = _mix64(
            _mix64(
                signatures + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))
            )
        )
        banded = sample_hashes[:, : self.bands * self.band_samples].reshape(
            len(signatures), self.bands, self.band_samples
        )
        bit_indices = (sample_hashes >> np.uint64(32)).astype(
            np.int64
        ) % self.sketch_bits
        bit_indices += self.sketch_bits * np.arange(len(signatures))[:, None]
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=self.sketch_bits * len(signatures)
            )
            & 1
        )
        return banded.sum(axis=2).view(np.int64), np.packbits(parities).view(
            np.int64
        ).reshape(len(signatures), -1)

    def max_distance(self) -> int:
        """Return the maximum Hamming distance allowed between the sketches of two matching sets."""
        similarity = self.percent / 100
        load = 2 * self.samples * (1 - similarity) / self.sketch_bits
        mean = self.sketch_bits / 2 * (1 - math.exp(-2 * load))
        sketch_variance = (
            self.sketch_bits / 4 * (1 - math.exp(-4 * load) * (1 + 4 * load))
        )
        sampling_variance = (
            4 * math.exp(-4 * load) * self.samples * similarity * (1 - similarity)
        )
        return math.ceil(
            mean + self.margin * math.sqrt(sketch_variance + sampling_variance)
        )

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold given two set sizes and their overlap. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)
