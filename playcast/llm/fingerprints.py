"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts, implemented in pure Spark SQL.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash per bin.
Optimal densification (Shrivastava, 2017) fills the empty bins, and only a few low bits of each bin are stored
(Li and König, 2010). Each fingerprint depends only on its own text, so computing it requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.corpus import bind_once, select_texts

_QUICK_PROBES = 16


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins`` values, ``bits`` bits each, from shingles of ``shingle_words`` lowercased words."""

    bins: int = 256
    bits: int = 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Need a power of two bins of 1, 2, 4, 8 or 16 bits, and at least 64 bits in all"
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")

    @property
    def _bits_below_bin(self) -> int:
        return 65 - self.bins.bit_length()

    def shingle_hashes(self, text: Column) -> Column:
        """Hash each shingle to an even 64-bit value. An empty text, or one shorter than a shingle, yields one hash."""

        def hash_shingles(words: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle = (
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                )
                return F.shiftleft(F.xxhash64(F.lit(self.seed), *shingle), 1)

            return F.transform(
                F.sequence(
                    F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
                ),
                hash_shingle,
            )

        return bind_once(
            F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""),
            hash_shingles,
        )

    def bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin, or null for an empty bin. A hash's leading bits determine its bin.

        Each bin's maximum value is added as a sentinel; it is odd, so it cannot be mistaken for a real hash.
        A single sort then puts each minimum first in its bin.
        """
        shift = self._bits_below_bin
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1).cast("long")
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift) + ((1 << shift) - 1)
        )

        def select_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return ~F.shiftright(value, shift).eqNullSafe(
                    F.shiftright(F.get(sorted_hashes, index - 1), shift)
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = bind_once(
            F.sort_array(F.concat(hashes, sentinels)), select_first_per_bin
        )
        return F.transform(minima, lambda value: F.when(value % 2 == 0, value))

    def densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence, shared by all texts.

        The sequence starts with a few independent probes, then falls back to all bins ranked by a hash of both bin
        indices. The search therefore always terminates, and the fallback only has to scan the non-empty bins.
        """

        def fill_bins(values: Column, non_empty: Column) -> Column:
            def fill_bin(value: Column, bin_index: Column) -> Column:
                probes = (
                    F.hash(bin_index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(_QUICK_PROBES)
                )

                def with_rank(candidate: Column) -> Column:
                    return F.struct(
                        F.xxhash64(
                            bin_index, F.shiftright(candidate, self._bits_below_bin)
                        ),
                        candidate.alias("value"),
                    )

                fallback = F.array_min(F.transform(non_empty, with_rank))["value"]
                return F.coalesce(value, *(values[probe] for probe in probes), fallback)

            return F.transform(values, fill_bin)

        return bind_once(
            minima,
            lambda values: bind_once(
                F.array_compact(values), lambda non_empty: fill_bins(values, non_empty)
            ),
        )

    def packed(self, values: Column) -> Column:
        """Pack the low bits of the values into 64-bit words.

        Each value is first rehashed with its bin index, so bins filled from the same source collide independently.
        """
        bins_per_word = 64 // self.bits
        low_bits = F.transform(
            values,
            lambda value, bin_index: F.xxhash64(value, bin_index).bitwiseAND(
                (1 << self.bits) - 1
            ),
        )

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(value)

        def pack_words(bits: Column) -> Column:
            starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
            zero = F.lit(0).cast("long")
            return F.transform(
                starts,
                lambda start: F.aggregate(
                    F.slice(bits, start, bins_per_word), zero, append_bits
                ),
            )

        return bind_once(low_bits, pack_words)

    def fingerprint(self, text: Column) -> Column:
        """Return the text's fingerprint as an array of ``bins * bits / 64`` longs. Null text is treated as empty."""
        return self.packed(self.densified(self.bin_minima(self.shingle_hashes(text))))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity, from 0 to 1, correcting for chance collisions between the truncated hashes."""
        low_bit_mask = (
            sum(1 << position for position in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, bits: acc.bitwiseOR(bits), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        n_differing = F.aggregate(
            F.zip_with(left, right, count_differing_bins),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including rows with duplicate or null IDs.

    Texts with the same word sequence have the same fingerprint, as do null, empty and whitespace-only texts.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    return select_texts(docs).select(
        "doc_id", fingerprinter.fingerprint(F.col("text")).alias("fingerprint")
    )
