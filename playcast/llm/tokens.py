"""Tokenize documents with a pretrained tokenizer and split the token ids into chunks that fit a sequence."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from playcast.llm.corpus import deduplicate_by_doc_id, select_texts
from playcast.llm.words import (
    SLICE_BYTES,
    expand_group_indices,
    offsets_and_bytes,
    slice_batches,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_PROBE_TEXT = "One  word, two\twords.\nIt's 42!"


def _pack_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``ids`` between consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts, which repeat more often than whole words and so cache better.

    A plain word yields its lowercased letters and its trailing punctuation. Any other word yields itself and "".
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.utf8_lower(words), words)
    stem_lengths = pc.if_else(
        is_plain,
        pc.binary_length(pc.ascii_rtrim(words, string.punctuation)),
        pc.binary_length(words),
    )
    offsets, data = offsets_and_bytes(words)
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += stem_lengths.to_numpy()
    return pa.Array.from_buffers(
        pa.large_string(),
        2 * len(words),
        [None, pa.py_buffer(part_offsets), pa.py_buffer(data)],
    )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time, because a batch would let a single task use every core on the machine.
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.zeros(0, ID_TYPE), *ids_per_text]), np.cumsum(
            [0, *map(len, ids_per_text)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._texts(texts.to_pylist())


class _CachingWordEncoder(_TextEncoder):
    """Encoder that tokenizes only uncached words, typically a few percent of the words in prose."""

    def __init__(self, definition: str):
        super().__init__(definition)
        expected, _ = self._texts([_PROBE_TEXT])
        self.tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )
        if not np.array_equal(self.encode(pa.array([_PROBE_TEXT]))[0], expected):
            raise ValueError(
                "This tokenizer does not encode each word on its own and in lower case"
            )

    def _new_words(self, words: list[str]) -> pa.Array:
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._texts(
            [
                _SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""])
                for start in starts
            ]
        )
        separator_idx = np.flatnonzero(ids == self.tokenizer.token_to_id(_SEPARATOR))
        return _pack_id_lists(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    def _distinct_words(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self.known["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_idx] = False
        new_entries = pa.table(
            {
                "word": words.filter(is_miss),
                "ids": self._new_words(words.filter(is_miss).to_pylist()),
            }
        )
        ids = pa.concat_arrays(
            [
                *self.known["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self.known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self.known = pa.concat_tables([self.known, new_entries]).combine_chunks()
        return ids.take(np.argsort(np.append(hit_idx, np.flatnonzero(is_miss))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        offsets, data = offsets_and_bytes(
            self._distinct_words(parts.dictionary).take(parts.indices)
        )
        ids_per_word = _pack_id_lists(
            data.view(ID_TYPE), offsets[::2] // ID_TYPE.itemsize
        )
        offsets, data = offsets_and_bytes(ids_per_word.take(words.indices))
        return (
            data.view(ID_TYPE),
            offsets[word_lists.offsets.to_numpy()] // ID_TYPE.itemsize,
        )


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` file on the driver, and the end-of-document token id.

    Set ``wordwise`` if the tokenizer lowercases, discards whitespace and never merges a letter with the punctuation
    after it. This enables per-word caching, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    wordwise: bool = False


def tokenize_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_size: int
) -> DataFrame:
    """Tokenize each document, append the end id and split into chunks of ``chunk_size``. The last may be shorter.

    The output columns are ``doc_id``, the zero-based chunk index ``piece``, the token offset ``start``, ``length``,
    and ``ids`` packed as little-endian uint32. A null or empty text yields only the end id. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
    """
    encoder_cls = _CachingWordEncoder if vocabulary.wordwise else _TextEncoder
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    # Build the encoder on the driver so that an incompatible tokenizer fails before any task starts.
    encoder_cls(definition)
    # Broadcast plain data only, because workers may not have this package installed. Workers reuse the broadcast
    # value across tasks, so the encoder they store in it and its word cache are reused too.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            row_idx, chunk_idx = expand_group_indices(
                (token_counts + chunk_size - 1) // chunk_size
            )
            lengths = np.minimum(
                token_counts[row_idx] - chunk_idx * chunk_size, chunk_size
            )
            chunks = _pack_id_lists(
                np.insert(ids, offsets[1:], vocabulary.end_id),
                np.append(0, np.cumsum(lengths)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * chunk_size,
                    "length": lengths,
                    "ids": chunks.cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(deduplicate_by_doc_id(docs_df)).mapInArrow(
        tokenize_partition, schema
    )
