"""Pack documents into as few fixed-length sequences as possible, splitting only those longer than a sequence.

Pieces are hash-partitioned into groups of bounded size, so each group follows the corpus's length distribution
regardless of which sources or duplicates dominate. Each group is packed using bin completion. Only ids and lengths
are sent to the packer.
"""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.bin_completion import pack_by_bin_completion
from playcast.llm.corpus import materialize_for_join
from playcast.llm.tokens import Vocabulary, tokenize_documents
from playcast.sources.folders import materialize


def _pack_group(
    key: tuple[pa.Scalar, ...], pieces: pa.Table, capacity: int, steps_per_piece: int
) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "descending"), ("piece", "descending")])
    lengths = pieces["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sequences = pack_by_bin_completion(
        lengths, capacity, steps_per_piece * max(len(lengths), 1000)
    )
    for sequence_id, sequence in enumerate(sequences, key[0].as_py() << 32):
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    columns = [pieces["doc_id"], pieces["piece"], sequence_ids, offsets]
    return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])


@dataclass(frozen=True)
class SequencePacker:
    """Packs groups of about ``group_pieces`` pieces into sequences of ``capacity`` tokens.

    The search is limited to ``steps_per_piece`` steps per piece, after which it returns the best packing found.
    Each group wastes about half a sequence, which is one part in several thousand at the default group size.
    """

    capacity: int = 4096
    group_pieces: int = 20_000
    steps_per_piece: int = 50

    def place(self, pieces_df: DataFrame) -> DataFrame:
        """Assign each row from ``tokenize_documents`` a ``sequence_id`` and a contiguous ``offset`` within it.

        Only ``doc_id``, ``piece`` and ``length`` are required; other columns are passed through. Equal-length pieces
        in a group are placed in ascending id order, so the result does not depend on the input row order.
        """
        pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
        num_groups = pieces_df.count() // self.group_pieces + 1
        bucketed_df = pieces_df.selectExpr(
            "doc_id",
            "piece",
            "length",
            f"int(pmod(xxhash64(doc_id, piece), {num_groups})) as lot",
        )
        # Groups are small in bytes but CPU-intensive, so their partitions must not be coalesced by size.
        num_partitions = min(
            num_groups,
            int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        schema = "doc_id long, piece int, sequence_id long, offset long"
        capacity = self.capacity
        steps_per_piece = self.steps_per_piece
        assignments_df = (
            bucketed_df.repartitionById(num_partitions, "lot")
            .groupBy("lot")
            .applyInArrow(
                lambda key, group: _pack_group(key, group, capacity, steps_per_piece),
                schema,
            )
        )
        return pieces_df.join(materialize_for_join(assignments_df), ["doc_id", "piece"])


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packer: SequencePacker = SequencePacker()
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are split. A null or empty text produces just the end token. Rows with a
    null id are dropped, duplicate ids are deduplicated, and extra columns are ignored. An empty corpus returns no rows.
    """
    return packer.place(tokenize_documents(docs, vocabulary, packer.capacity))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) as pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
        )
    )
