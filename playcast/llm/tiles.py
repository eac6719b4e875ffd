"""Candidate pair verification for one tile of the Jaccard similarity join.

A tile pairs two blocks of documents that share an LSH bucket leader. Each row has ``doc_id``, ``text``, ``copies``,
``core``, the per-band ``leaders``, and a ``block`` equal to the tile's ``low`` or ``high`` block.
"""

import numpy as np
import pyarrow as pa

from playcast.functions.arrow import to_matrix
from playcast.llm.minhash import hash_ngram_sets

_MATRIX_CELLS = 1 << 22


def _count_common_ngrams(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every left and right n-gram set. Self-pair entries are not meaningful."""
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    set_idx = np.repeat(
        np.arange(len(ngram_sets), dtype=np.int32), list(map(len, ngram_sets))
    )[order]
    is_duplicate = np.append(False, ngrams[1:] == ngrams[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_duplicate[is_shared]) - 1
    overlap = np.zeros((len(left), len(right)))
    n_cols = col_idx.max(initial=-1) + 1
    chunk_width = _MATRIX_CELLS // len(ngram_sets) + 1
    for first_col in range(0, n_cols, chunk_width):
        start, end = np.searchsorted(col_idx, [first_col, first_col + chunk_width])
        incidence = np.zeros(
            (len(ngram_sets), min(chunk_width, n_cols - first_col)), np.float32
        )
        incidence[set_idx[start:end], col_idx[start:end] - first_col] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap


def _find_verified_links(
    tile: pa.Table, n: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of the pairs assigned to this tile that meet the threshold."""
    block = tile["block"].to_numpy()
    leaders = tile["leaders"].combine_chunks()
    leaders = to_matrix(leaders, len(leaders[0]))
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    band_matches = leaders[left, None, :] == leaders[None, right, :]
    is_candidate = band_matches.any(axis=2) & (
        np.take_along_axis(leaders[left], band_matches.argmax(axis=2), axis=1) == leader
    )
    core = tile["core"].to_numpy()
    is_candidate &= core[left, None] != core[right]
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    if not len(rows):
        return rows, columns, np.zeros(0)
    ngram_sets = hash_ngram_sets(tile["text"].combine_chunks(), n)
    sizes = np.array(list(map(len, ngram_sets)))
    overlap = _count_common_ngrams(ngram_sets, left, right)[rows, columns]
    left, right = left[rows], right[columns]
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    is_match = similarity >= threshold
    return left[is_match], right[is_match], similarity[is_match]


def tile_pairs(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each verified pair as its smaller id, larger id and Jaccard similarity."""
    left, right, similarity = _find_verified_links(tile, n, threshold)
    ids = tile["doc_id"].to_numpy()
    pair_ids = np.sort([ids[left], ids[right]], axis=0)
    return pa.table(
        {"doc_id": pair_ids[0], "other_id": pair_ids[1], "jaccard": similarity}
    )


def tile_forest(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each matched row with its matching document count and the minimum id of its component in the tile."""
    tile = tile.sort_by("doc_id")
    left, right, _ = _find_verified_links(tile, n, threshold)
    src = np.append(left, right)
    dst = np.append(right, left)
    root = np.arange(tile.num_rows)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    link_counts = np.zeros(tile.num_rows, np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    ids = tile["doc_id"].to_numpy()
    has_links = link_counts > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "parent": ids[root[has_links]],
            "links": link_counts[has_links],
        }
    )
