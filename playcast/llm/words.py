"""Words and runs of words of many texts at once, as NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, of: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``limit`` bytes ``of`` one column, which bounds the arrays built for each."""
    for batch in batches:
        sizes = pc.binary_length(batch[of]).to_numpy() + np.int64(1)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings laid end to end, and where each starts and the last ends."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on every other."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    runs = np.zeros(count, np.uint64)
    for step in range(length):
        runs *= _GOLDEN
        runs += hashes[step : step + count]
    return mix_hash64(runs)


def first_occurrence_mask(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which of the hashes are the first of their kind in their group."""
    first = np.zeros(len(values), bool)
    first[np.unique(values ^ mix_hash64(groups), return_index=True)[1]] = True
    return first


@dataclass(frozen=True)
class Words:
    """Texts laid end to end in ``data``, each closed by a line feed.

    Text ``i`` starts at byte ``text_starts[i]`` and owns the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        text_starts, data = offsets_and_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        blank = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(blank, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        """Arrow lowers each code point to one code point, so places in a text stay what they were."""
        return cls.of(pc.utf8_lower(texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = (
            mix_hash64(eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * _FIRST
        )
        long = np.flatnonzero(sizes > 8)
        word, step = expand_group_indices((sizes[long] - 1) // 8)
        word, skipped = long[word], 8 * (step + 1)
        rest = (
            eights[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
        )
        np.add.at(hashes, word, mix_hash64(rest ^ mix_hash64(skipped)))
        return hashes

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``length`` words that lies within one text."""
        text, place = expand_group_indices(np.maximum(self.counts - length + 1, 0))
        return text, self.bounds[text] + place

    def code_points(self, text: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """How many code points of each given text lie before the given byte of ``data``."""
        trailing = np.flatnonzero(self.data >> 6 == 0b10)
        start = self.text_starts[text]
        return (
            byte
            - start
            - (np.searchsorted(trailing, byte) - np.searchsorted(trailing, start))
        )
