"""Extract a fixed-length, language-agnostic feature vector for each passage of a text, without using word lists."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playcast.llm.words import (
    Words,
    expand_group_indices,
    first_occurrence_mask,
    ngram_hashes,
)

# Any ASCII byte not listed here is classed as a symbol, and all non-ASCII bytes share a single class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
_SYMBOL = len(_BYTE_CLASSES)
_NOT_ASCII = len(_BYTE_CLASSES) + 1
# Word-length bin edges, in bytes. Each is the inclusive lower bound of the next bin.
_WORD_LENGTH_BOUNDS = (2, 4, 7, 11, 21)
_WORD_BUCKETS = 128

NUM_TEXT_STATS = (_NOT_ASCII + 1) + (len(_WORD_LENGTH_BOUNDS) + 1) + 3
NUM_FEATURES = NUM_TEXT_STATS + _WORD_BUCKETS


def _build_byte_class_table() -> np.ndarray:
    class_table = np.where(np.arange(256) < 128, _SYMBOL, _NOT_ASCII).astype(np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        class_table[list(characters.encode())] = class_id
    return class_table


@dataclass(frozen=True)
class Bags:
    """Passages grouped by document: one row of ``features`` per passage, with passage counts in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, doc_indices: np.ndarray) -> "Bags":
        bag_idx, passage_idx = expand_group_indices(self.sizes[doc_indices])
        return Bags(
            self.features[self.starts[doc_indices][bag_idx] + passage_idx],
            self.sizes[doc_indices],
        )


def extract_passage_features(texts: pa.Array, max_passage_words: int) -> Bags:
    """Split each text evenly into passages of at most ``max_passage_words`` words and compute their features.

    A text with no words produces one passage. The first ``NUM_TEXT_STATS`` features are the relative frequencies of
    each byte class and word-length bin, the fractions of words seen earlier in the passage and of trigrams seen
    earlier in the text, and the passage length relative to the maximum. The rest are hashed word frequencies. All
    features are square-root transformed to stabilize their variance.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(
        (words.counts + max_passage_words - 1) // max_passage_words, 1
    )
    text_idx, passage_idx = expand_group_indices(passage_counts)
    first_word = (
        words.bounds[text_idx]
        + passage_idx * words.counts[text_idx] // passage_counts[text_idx]
    )
    first_byte = words.text_starts[text_idx]
    first_byte[passage_idx > 0] = words.starts[first_word[passage_idx > 0]]
    word_counts = np.diff(first_word, append=len(words.starts))
    byte_counts = np.diff(first_byte, append=len(words.data))

    def compute_frequencies(
        class_ids: np.ndarray, num_classes: int, counts: np.ndarray
    ) -> np.ndarray:
        histogram = np.bincount(
            np.repeat(np.arange(len(text_idx)) * num_classes, counts) + class_ids,
            minlength=len(text_idx) * num_classes,
        )
        return (
            histogram.reshape(-1, num_classes).astype(np.float32)
            / np.maximum(counts, 1).astype(np.float32)[:, None]
        )

    hashes = words.hashes()
    is_repeated_word = ~first_occurrence_mask(
        hashes, expand_group_indices(word_counts)[0]
    )
    trigram_text_idx, trigram_starts = words.runs(3)
    is_repeated_trigram = np.zeros(len(hashes), bool)
    is_repeated_trigram[trigram_starts] = ~first_occurrence_mask(
        ngram_hashes(hashes, 3)[trigram_starts], trigram_text_idx
    )
    feature_groups = [
        compute_frequencies(
            _build_byte_class_table()[words.data], _NOT_ASCII + 1, byte_counts
        ),
        compute_frequencies(
            np.searchsorted(_WORD_LENGTH_BOUNDS, words.ends - words.starts, "right"),
            len(_WORD_LENGTH_BOUNDS) + 1,
            word_counts,
        ),
        compute_frequencies(is_repeated_word, 2, word_counts)[:, 1:],
        compute_frequencies(is_repeated_trigram, 2, word_counts)[:, 1:],
        (word_counts / max_passage_words).astype(np.float32)[:, None],
        compute_frequencies(
            (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, word_counts
        ),
    ]
    return Bags(np.sqrt(np.hstack(feature_groups)), passage_counts)
