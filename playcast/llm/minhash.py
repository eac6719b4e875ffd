"""Word n-gram hashing and MinHash LSH banding tuned for a target recall."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playcast.llm.words import Words, ngram_hashes, mix_hash64


def hash_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercased word n-grams.

    A text with fewer than ``n`` words, including an empty one, is padded to a single n-gram.
    """
    words = Words.lower_cased(texts)
    padding = np.maximum(n - words.counts, 0)
    hashes = ngram_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), n
    )
    offsets = np.append(0, np.cumsum(words.counts + padding)).tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes = np.sort(hashes[start : end - n + 1])
        distinct_mask = np.ones(len(sorted_hashes), bool)
        distinct_mask[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[distinct_mask])
    return sets


@dataclass(frozen=True)
class Banding:
    """An LSH scheme of ``bands`` bands with ``rows`` MinHash values each. Sets that collide in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band, and so the fewest false positives, that achieve ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("Need 0 < threshold <= 1 and 0 < recall < 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per non-empty set. Bands are seeded separately so they do not share values."""
        values = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        multipliers = mix_hash64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        band_hashes = np.tile(mix_hash64(np.arange(self.bands)), (len(sets), 1))
        permuted = np.empty_like(values)
        for row in multipliers.reshape(self.rows, self.bands):
            minima = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in row
            ]
            band_hashes = mix_hash64(band_hashes ^ np.column_stack(minima))
        return band_hashes.view(np.int64)
