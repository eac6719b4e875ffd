"""Vectorized prefilters for passage matching. They are much cheaper than full alignment and have no false negatives.

Words are encoded as 16-bit codes starting at ``FIRST_CODE``, and spans are padded with 0. Code collisions can only
add false positives.
"""

import math

import numpy as np

FIRST_CODE = 2
PAIR_TOKEN_COUNT = 1 << 18


def encode_word_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes % ((1 << 16) - FIRST_CODE) + FIRST_CODE).astype(np.uint16)


def min_words_per_edit(min_identity: float) -> int:
    """Return the minimum number of words per edit in a passage, measured on the longer side of the alignment."""
    return math.floor(round(1 / (1 - min_identity), 9))


def max_passage_lengths(
    unmatched_ngrams: dict[int, np.ndarray],
    length_limits: np.ndarray,
    lengths: range,
    min_identity: float,
) -> np.ndarray:
    """For each start word, return the longest feasible passage length in ``lengths``, up to its length limit, or 0.

    ``unmatched_ngrams[n]`` marks the start of each n-gram that occurs in no source and must therefore contain an edit.
    ``costs[n]`` is the minimum passage length that permits all edits so far, with ``n`` words matched since the last
    edit. An insertion costs one word less because it lengthens the source.
    """
    edit_cost = min_words_per_edit(min_identity)
    max_n = max(unmatched_ngrams)
    num_words = len(length_limits)
    inf_cost = edit_cost * (lengths.stop + 1)
    dtype = np.min_scalar_type(inf_cost)
    penalties = {
        n: np.pad(mask, (n - 1, lengths.stop)).astype(dtype) * inf_cost
        for n, mask in unmatched_ngrams.items()
    }
    min_cost, max_lengths = np.zeros((2, num_words), dtype)
    costs = [min_cost] + [min_cost + inf_cost] * max_n
    length_limits = np.minimum(length_limits, lengths.stop).astype(dtype)
    for length in range(1, lengths.stop):
        costs[0] = np.minimum(costs[0], min_cost + (edit_cost - 1))
        costs = [min_cost + edit_cost, *costs[:-2], np.minimum(*costs[-2:])]
        for n, penalty in penalties.items():
            costs[n] = np.maximum(
                costs[n], penalty[length - 1 : length - 1 + num_words]
            )
        min_cost = costs[0]
        for cost in costs[1:]:
            min_cost = np.minimum(min_cost, cost)
        if length in lengths:
            max_lengths[(min_cost <= length) & (length_limits >= length)] = length
    return max_lengths


def bigram_tokens(spans: np.ndarray) -> np.ndarray:
    """Hash each row's word bigrams to tokens, with a separate token for each repeat occurrence. Padding maps to 0."""
    bigrams = np.sort(spans[:, :-1].astype(np.uint32) << 16 | spans[:, 1:])
    positions = np.arange(bigrams.shape[1], dtype=np.uint32)
    occurrence_index = positions - np.maximum.accumulate(
        positions * (bigrams != np.roll(bigrams, 1, axis=1)), axis=1
    )
    hashes = (bigrams + occurrence_index * np.uint32(0x85EBCA6B)) * np.uint32(
        0x9E3779B1
    )
    return (
        np.maximum(hashes // ((1 << 32) // PAIR_TOKEN_COUNT), 1) * (bigrams > 0)
    ).astype(np.intp)


def _local_alignment_scores(
    query: np.ndarray, source: np.ndarray, edit_cost: int
) -> np.ndarray:
    """Return the best score of a local alignment ending in a match at each query word (Smith and Waterman, 1981)."""
    query_len = len(query)
    source_len = len(source)
    reversed_source = np.ascontiguousarray(source[::-1])
    prev2, prev, current, best = np.zeros(
        (4, query_len + 1, query.shape[1]),
        np.min_scalar_type(-query_len - edit_cost - 1),
    )
    for diagonal in range(query_len + source_len - 1):
        shift = source_len - 1 - diagonal
        low = max(0, -shift)
        high = min(query_len, diagonal + 1)
        match_scores = (prev2[low:high] + 1) * (
            query[low:high] == reversed_source[low + shift : high + shift]
        )
        edit_scores = (
            np.maximum(
                np.maximum(prev[low:high], prev[low + 1 : high + 1]), prev2[low:high]
            )
            - edit_cost
        )
        np.maximum(match_scores, edit_scores, out=current[low + 1 : high + 1])
        np.maximum(best[low:high], match_scores, out=best[low:high])
        prev2, prev, current = prev, current, prev2
    return best[:query_len]


def may_align(
    query: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return a mask of the ``query`` rows that may contain a passage from the corresponding ``source`` row.

    With the edit cost halved, every valid passage reaches a minimum score. A passage can therefore only start and end
    where a local alignment with that score does, and those positions must span at least ``min_words`` words.
    """
    edit_cost = (min_words_per_edit(min_identity) - 1) // 2
    min_score = math.ceil(
        round(min_words * (1 - (1 + edit_cost) * (1 - min_identity)), 9)
    )
    query = np.maximum(query.T[query.any(0)], FIRST_CODE - 1, order="C")
    source = source.T[source.any(0)]
    ends = _local_alignment_scores(query, source, edit_cost) >= min_score
    starts = (
        _local_alignment_scores(query[::-1].copy(), source[::-1], edit_cost)[::-1]
        >= min_score
    )
    return ends.any(0) & (
        len(query) - ends[::-1].argmax(0) - starts.argmax(0) >= min_words
    )


def _bidirectional_windows(
    words: np.ndarray, positions: np.ndarray, window_size: int, pad_value: int
) -> np.ndarray:
    """Return one window per column: the words starting at each position, then the words before each in reverse order."""
    offsets = np.arange(window_size)[:, None]
    return np.pad(words, window_size, constant_values=pad_value).take(
        np.hstack([positions + offsets, positions - 1 - offsets]) + window_size
    )


def screen_seeds(
    query: np.ndarray,
    source: np.ndarray,
    seeds: np.ndarray,
    lengths: range,
    min_identity: float,
    patience: int,
) -> np.ndarray:
    """Return a mask of the seeds, given as (query, source) positions, that may lie within a passage.

    Edit costs, as in ``max_passage_lengths``, are computed in both directions from all seeds at once, in a band wide
    enough for any passage of the given ``lengths``. A seed also passes if an alignment could leave that band before
    reaching the X-drop cutoff set by ``patience``.
    """
    edit_cost = min_words_per_edit(min_identity)
    max_length = lengths[-1]
    band = max_length // edit_cost
    x_drop = (patience + 1) * math.ceil(round(1 / (1 - min_identity), 9))
    inf_cost = 2 * edit_cost * (max_length + band) + x_drop
    dtype = np.min_scalar_type(-4 * inf_cost)
    query = _bidirectional_windows(query, seeds[:, 0], max_length, FIRST_CODE - 1)
    source = np.pad(
        _bidirectional_windows(source, seeds[:, 1], max_length + band, 0),
        ((band, 0), (0, 0)),
    )
    insertion_costs = (np.arange(-band, band + 1, dtype=dtype) * (edit_cost - 1))[
        :, None
    ]
    costs = insertion_costs.repeat(query.shape[1], 1)
    costs[:band] = inf_cost
    slack = np.full((max_length + 1, query.shape[1]), -inf_cost, dtype)
    slack[0], leaves_band, cost_limit = (
        0,
        np.zeros(query.shape[1], bool),
        np.full(query.shape[1], x_drop, dtype),
    )
    for length, word in enumerate(query, 1):
        mismatches = (source[length - 1 : length + 2 * band] != word).astype(dtype)
        slack[length] = length - (costs + mismatches * inf_cost).min(axis=0)
        next_costs = costs + mismatches * edit_cost
        np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
        for stride in (1 << bit for bit in range((2 * band).bit_length())):
            np.minimum(
                next_costs[stride:],
                next_costs[:-stride] + stride * (edit_cost - 1),
                out=next_costs[stride:],
            )
        costs = next_costs
        min_cost = next_costs.min(axis=0)
        cost_limit += min_cost > 0
        leaves_band |= np.minimum(costs[0], costs[-1]) <= cost_limit
        if not (is_active := min_cost <= np.maximum(cost_limit, max_length)).any():
            break
    forward_slack, backward_slack = np.hsplit(slack, 2)
    forward_suffix_max = np.maximum.accumulate(forward_slack[::-1])[::-1]
    is_feasible = (
        backward_slack
        + forward_suffix_max[np.maximum(lengths[0] - np.arange(max_length + 1), 0)]
        >= 0
    ).any(axis=0)
    return is_feasible | (leaves_band | is_active).reshape(2, -1).any(axis=0)
