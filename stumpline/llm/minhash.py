"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stumpline.llm.batches import Words

SKETCH_SCHEMA = "digest binary, shingles long, signature binary"
VALUE_BYTES = 2

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024
_BANDS_PER_STEP = 4


class MinHashScheme:
    """A MinHash LSH scheme that compares texts by Jaccard similarity of lowercase word shingles.

    A signature has up to ``num_hashes`` values, grouped into the widest bands that keep the false
    negative rate for a pair at ``threshold`` below ``max_miss_rate``. A pair is pruned once its
    posterior probability of reaching the threshold falls below ``tolerance``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        num_hashes: int = 160,
        max_miss_rate: float = 1e-5,
        tolerance: float = 1e-6,
    ):
        widths = [
            w
            for w in range(1, num_hashes + 1)
            if (1 - threshold**w) ** (num_hashes // w) < max_miss_rate
        ]
        if not 0 < threshold <= 1 or not widths:
            raise ValueError(
                f"{num_hashes} hashes can't find the pairs with similarity {threshold}"
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.band_width = widths[-1]
        self.bands = num_hashes // widths[-1]
        seeds = (b"%d" % i for i in range(self.bands * self.band_width))
        self.multipliers = np.array(
            [xxhash.xxh32_intdigest(s) | 1 for s in seeds], np.uint32
        )
        self.min_matches = [
            min_required_matches(num_bands * self.band_width, threshold, tolerance)
            for num_bands in range(self.bands + 1)
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than the shingle size is treated as a single shingle.
        """
        words = Words.of(texts)
        lowercase = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase), np.uint64, len(lowercase)
        )
        return [
            self._shingles(word_hashes)
            for word_hashes in np.split(hashes[words.ids], words.offsets[1:-1])
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the 128-bit ``digest``, size and MinHash signature of each text's shingle set."""
        shingle_sets = self.shingle_sets(texts)
        columns = {
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            "shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            "signature": pa.array(
                [self._signature(shingles) for shingles in shingle_sets]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def survivors(
        self,
        signatures: np.ndarray,
        bucket_bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs of ``signatures`` columns that need exact verification.

        Signatures are compared a few bands at a time, pruning unlikely pairs after each step. A
        pair may collide in several bands, so it is deduplicated by keeping it only where
        ``bucket_bands`` gives its first matching band.
        """
        matches = np.zeros(len(left), np.int16)
        for start in range(0, self.bands, _BANDS_PER_STEP):
            end = min(start + _BANDS_PER_STEP, self.bands)
            values = signatures[start * self.band_width : end * self.band_width]
            is_equal = values.take(left, axis=1) == values.take(right, axis=1)
            matches += is_equal.sum(axis=0, dtype=np.int16)
            is_band_match = is_equal.reshape(
                end - start, self.band_width, len(left)
            ).all(axis=1)
            band = np.arange(start, end, dtype=bucket_bands.dtype)[:, None]
            pair_band = bucket_bands[left]
            is_wrong_band = (
                (band <= pair_band) & (is_band_match != (band == pair_band))
            ).any(axis=0)
            is_candidate = (matches >= self.min_matches[end]) & ~is_wrong_band
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        count = max(len(word_hashes) - self.shingle_words, 0) + 1
        hashes = word_hashes[:count]
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes * _SHINGLE_MULTIPLIER + word_hashes[shift : shift + count]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _signature(self, shingles: np.ndarray) -> bytes:
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(self.multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
            hashed = (
                self.multipliers[:, None]
                * high_bits[start : start + _SHINGLES_PER_BATCH]
            )
            min_hashes = np.minimum(min_hashes, hashed.min(axis=1))
        # XOR-folding to 16 bits can only add collisions, so it never causes a false negative.
        return (min_hashes ^ (min_hashes >> 16)).astype(np.uint16).tobytes()


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matches for which P(similarity >= threshold) is at least ``tolerance``.

    With a uniform prior, the similarity after ``m`` matches among ``num_compared`` values has the
    posterior Beta(m + 1, num_compared - m + 1). Its mass above the threshold equals the binomial
    CDF at ``m`` for ``num_compared + 1`` trials with success probability ``threshold``.
    """
    trials = num_compared + 1
    posteriors = accumulate(
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, posterior in enumerate(posteriors) if posterior >= tolerance),
        num_compared,
    )
