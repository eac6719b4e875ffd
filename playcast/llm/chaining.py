"""Seed chaining and seed-and-extend word alignment between a query text and a source text."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class SeedMatch(NamedTuple):
    """Seeds on one diagonal, starting at query words ``first`` through ``last`` and offset by ``shift`` in the source."""

    first: int
    last: int
    shift: int


class Alignment(NamedTuple):
    """A query span ``[start, end)`` aligned to a source span with ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree that returns the maximum value inserted before a given index."""

    def __init__(self, size: int):
        self.nodes = [(float("-inf"), -1)] * (size + 1)

    def enter(self, index: int, value: tuple[float, int]) -> None:
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], value)
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        best = self.nodes[0]
        while index:
            best = max(best, self.nodes[index])
            index -= index & -index
        return best


def compute_chain_scores(
    matches: Sequence[SeedMatch], seed_words: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of that match's predecessor, or -1.

    Matches must be sorted by query position and must not overlap in the query. Chains are also ordered in the source.
    A chain scores the words in its matches, minus ``gap_cost`` for each word between their seeds in either text. The
    gap penalty separates into one term per match, so a prefix-maximum query finds the best predecessor in O(log n).
    """
    source_ends = sorted({match.last + match.shift for match in matches})
    tree = PrefixMaxTree(len(source_ends))
    scores, predecessors = [], []
    for index, (first, last, shift) in enumerate(matches):
        prefix_score, predecessor = tree.before(bisect_left(source_ends, first + shift))
        prefix_score -= gap_cost * (2 * first + shift)
        scores.append(last - first + seed_words + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        tree.enter(
            bisect_left(source_ends, last + shift),
            (scores[-1] + gap_cost * (2 * last + shift), index),
        )
    return scores, predecessors


def build_chains(
    matches: Sequence[SeedMatch], seed_words: int, gap_cost: float, max_gap: int
) -> Iterator[list[SeedMatch]]:
    """Partition the matches into chains, highest score first. Chains are split at gaps longer than ``max_gap`` words."""
    scores, predecessors = compute_chain_scores(matches, seed_words, gap_cost)
    visited = [False] * len(matches)
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain: list[SeedMatch] = []
        while index >= 0 and not visited[index]:
            match = matches[index]
            if (
                chain
                and chain[-1].first - match.last + max(chain[-1].shift - match.shift, 0)
                > max_gap
            ):
                yield chain[::-1]
                chain = []
            chain.append(match)
            visited[index], index = True, predecessors[index]
        if chain:
            yield chain[::-1]


def extend(
    query: Sequence[int], source: Sequence[int], edit_cost: float, patience: int
) -> tuple[int, int, int]:
    """Return the lengths and edit distance of the best-aligned prefixes, using X-drop extension (Zhang et al., 2000).

    An alignment scores its mean length minus ``edit_cost`` per edit. For each edit count, only the furthest point on
    each diagonal is kept, and it is pruned once it falls more than ``patience`` edits below the best score.
    """
    query_len, source_len = len(query), len(source)
    best, best_score = (0, 0, 0), 0.0
    frontier, edits = {0: 0}, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for shift, pos in frontier.items():
            end = min(query_len, source_len - shift)
            while pos < end and query[pos] == source[pos + shift]:
                pos += 1
            score = pos + shift / 2 - edit_cost * edits
            if score > best_score:
                best = (pos, pos + shift, edits)
                best_score = score
            if score >= best_score - edit_cost * patience:
                for new_shift, new_pos in (
                    (shift - 1, pos + 1),
                    (shift, pos + 1),
                    (shift + 1, pos),
                ):
                    if (
                        next_frontier.get(new_shift, -1) < new_pos <= query_len
                        and new_pos + new_shift <= source_len
                    ):
                        next_frontier[new_shift] = new_pos
        frontier, edits = next_frontier, edits + 1
    return best


def extend_seeds(
    query: memoryview,
    source: memoryview,
    seeds: Sequence[tuple[int, int]],
    edit_cost: float,
    patience: int,
) -> Iterator[Alignment]:
    """Extend a chain's (query, source) seed positions in both directions, skipping seeds inside an earlier alignment."""
    end = 0
    for pos, source_pos in seeds:
        if pos >= end:
            left, source_left, left_edits = extend(
                query[:pos][::-1], source[:source_pos][::-1], edit_cost, patience
            )
            right, source_right, right_edits = extend(
                query[pos:], source[source_pos:], edit_cost, patience
            )
            end = pos + right
            yield Alignment(
                pos - left,
                end,
                source_pos - source_left,
                source_pos + source_right,
                left_edits + right_edits,
            )


def find_matching_prefixes(
    query: Sequence[int], source: Sequence[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """For each diagonal and edit distance, return the lengths of the longest prefixes ending in a match, and that distance."""
    query_len, source_len = len(query), len(source)
    prefixes = [(0, 0, 0)]
    furthest = {}
    frontier = {0: 0}
    for edits in range(max_edits + 1):
        next_frontier: dict[int, int] = {}
        for shift, pos in frontier.items():
            end = min(query_len, source_len - shift)
            while pos < end and query[pos] == source[pos + shift]:
                pos += 1
            for prefix_len in range(pos, max(furthest.get(shift, 0), -shift), -1):
                if query[prefix_len - 1] == source[prefix_len + shift - 1]:
                    prefixes.append((prefix_len, prefix_len + shift, edits))
                    break
            furthest[shift] = max(furthest.get(shift, 0), pos)
            for new_shift, new_pos in (
                (shift - 1, pos + 1),
                (shift, pos + 1),
                (shift + 1, pos),
            ):
                if (
                    next_frontier.get(new_shift, -1) < new_pos <= query_len
                    and new_pos + new_shift <= source_len
                ):
                    next_frontier[new_shift] = new_pos
        frontier = next_frontier
    return prefixes


def find_alignments_through_seed(
    query: memoryview,
    source: memoryview,
    pos: int,
    source_pos: int,
    min_words: int,
    max_edits: int,
) -> Iterator[Alignment]:
    """Yield alignments of at least ``min_words`` through a seed that start and end on a match, regardless of score."""
    right_extensions = find_matching_prefixes(
        query[pos:], source[source_pos:], max_edits
    )
    for left, source_left, left_edits in find_matching_prefixes(
        query[:pos][::-1], source[:source_pos][::-1], max_edits
    ):
        for right, source_right, right_edits in right_extensions:
            if left + right >= min_words and left_edits + right_edits <= max_edits:
                yield Alignment(
                    pos - left,
                    pos + right,
                    source_pos - source_left,
                    source_pos + source_right,
                    left_edits + right_edits,
                )
