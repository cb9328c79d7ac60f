"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two sets cancel when their bitmaps
are XORed, so the remaining bits measure only the symmetric difference. The estimate is most
accurate for highly similar sets, which suits near-duplicate detection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from daymart.llm.arrays import splitmix64, random_uint64


@dataclass(frozen=True)
class OddSketcher:
    """Builds sketches for finding pairs with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, banding and sketch comparison each have a false negative
    rate of ``miss``. The rate drops steeply as similarity increases.
    """

    threshold: float = 0.8
    miss: float = 1e-6
    samples: int = 512
    bits: int = 1024
    max_band_rows: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._bands(1) > self.samples:
            raise ValueError(
                f"{self.samples} samples cannot serve a threshold of {self.threshold}"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and rows per band, using the widest bands that fit in the signature."""
        widths = range(1, self.max_band_rows + 1)
        band_rows = max(
            width for width in widths if width * self._bands(width) <= self.samples
        )
        return self._bands(band_rows), band_rows

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance allowed between the sketches of a pair at the threshold."""
        flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * flips / self.bits)
        sampling_var = parity_bias**2 * 2 * flips * self.threshold
        sketch_var = max(
            self.bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2, 0
        )
        margin = NormalDist().inv_cdf(1 - self.miss) * math.sqrt(
            sampling_var + sketch_var
        )
        return math.ceil(self.bits / 2 * (1 - parity_bias) + margin)

    def minhash(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each set of hashed elements, or zeros if it is empty."""
        elements = (elements >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(elements)
        minima = np.empty((self.samples, len(non_empty)), np.uint32)
        for i, multiplier in enumerate(
            random_uint64(self.samples, 1).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, permuted), starts, out=minima[i]
            )
        minhashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        minhashes[non_empty] = splitmix64(minima.T + random_uint64(self.samples, 2))
        return minhashes

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Compute one key per band. Two sets share a key if all samples in that band match."""
        n_bands, band_rows = self.banding
        return (
            minhashes[:, : n_bands * band_rows]
            .reshape(-1, n_bands, band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def fold(self, minhashes: np.ndarray) -> np.ndarray:
        """Compute the odd sketch of each MinHash signature, packed into 64-bit words."""
        positions = (minhashes % self.bits).astype(np.int64)
        positions += np.arange(len(minhashes))[:, None] * self.bits
        flips = np.bincount(positions.ravel(), minlength=len(minhashes) * self.bits)
        return (
            np.packbits(flips.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(len(minhashes), -1)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, 1e-300)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def _bands(self, band_rows: int) -> int:
        match_prob = self.threshold**band_rows
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-match_prob))
        )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between sketches."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
