import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playcast.llm.chaining import SeedMatch, compute_chain_scores, build_chains, extend
from playcast.llm.passages import remove_passages, find_repeated_passages
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_doc_id,
    corpus,
    replace_words,
    ngrams,
    generate_words,
    split_words,
)


def edit_distance(query_words, source_words):
    row = list(range(len(source_words) + 1))
    for i, word in enumerate(query_words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source_words):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def embed_passages(seed, *passage_words):
    parts = [generate_words(1000 + seed, 30 + seed % 40)]
    for index, words in enumerate(passage_words):
        parts += [words, generate_words(5000 + 10 * seed + index, 150)]
    return "\n".join(map(" ".join, parts))


FUZZY_PASSAGE = replace_words(generate_words(2, 200), [30, 70, 71, 150])
TEXTS = {
    1: embed_passages(1, generate_words(1, 50)),
    2: embed_passages(2, generate_words(1, 50), generate_words(1, 50)).replace(
        "a", "A"
    ),
    10: embed_passages(10, generate_words(2, 200)),
    11: embed_passages(
        11,
        FUZZY_PASSAGE[:100]
        + ["three", "more", "words"]
        + FUZZY_PASSAGE[100:120]
        + FUZZY_PASSAGE[122:],
    ),
    20: embed_passages(20, generate_words(3, 49)),
    21: embed_passages(21, generate_words(3, 49)),
    # Documents 30 and 31 together contain every seed of the passage, but neither overlap is long enough to match.
    30: embed_passages(30, generate_words(4, 60)[:40]),
    31: embed_passages(31, generate_words(4, 60)[20:]),
    32: embed_passages(32, generate_words(4, 60)),
    33: embed_passages(33, generate_words(4, 60)),
    40: embed_passages(40, generate_words(5, 80), generate_words(5, 80)),
    50: embed_passages(50, generate_words(6, 70), generate_words(7, 70)),
    51: embed_passages(51, generate_words(7, 70), generate_words(6, 70)),
    60: "ha " * 60,
    61: "ha " * 900,
    **{
        100 + index: embed_passages(100 + index, generate_words(8, 55))
        for index in range(60)
    },
}


@pytest.fixture(scope="module")
def passages(spark):
    return find_repeated_passages(corpus(spark, TEXTS))


@pytest.mark.parametrize("seed", range(10))
def test_tree_based_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = [
        SeedMatch(20 * index, 20 * index + rng.randrange(15), rng.randrange(150))
        for index in range(60)
    ]
    expected = []
    for match in matches:
        predecessor_scores = [
            score
            - 0.2
            * (2 * (match.first - predecessor.last) + match.shift - predecessor.shift)
            for predecessor, score in zip(matches, expected)
            if predecessor.last + predecessor.shift < match.first + match.shift
        ]
        expected.append(match.last - match.first + 8 + max([0, *predecessor_scores]))
    assert compute_chain_scores(matches, 8, 0.2)[0] == pytest.approx(expected)
    assert sorted(sum(build_chains(matches, 8, 0.2, 50), [])) == matches


@settings(database=None, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2)
def test_extension_without_early_stopping_finds_best_prefix_alignment(
    query_words, source_words
):
    query_end, source_end, edits = extend(
        query_words, source_words, edit_cost=2, patience=100
    )
    assert edits == edit_distance(query_words[:query_end], source_words[:source_end])
    prefix_lengths = [
        (i, j)
        for i in range(len(query_words) + 1)
        for j in range(len(source_words) + 1)
    ]
    best_score = max(
        (i + j) / 2 - 2 * edit_distance(query_words[:i], source_words[:j])
        for i, j in prefix_lengths
    )
    assert (query_end + source_end) / 2 - 2 * edits == best_score


def test_finds_embedded_passages_with_exact_lengths(passages):
    actual = sorted(
        (row.doc_id, row.source_doc_id, row.n_words, row.edits)
        for row in passages.collect()
        if row.doc_id != 61
    )
    expected = [
        (2, 1, 50, 0),
        (2, 1, 50, 0),
        (11, 10, 201, 9),
        (33, 32, 60, 0),
        (51, 50, 70, 0),
        (51, 50, 70, 0),
    ]
    assert actual == expected + [(doc_id, 100, 55, 0) for doc_id in range(101, 160)]


def test_spans_use_code_point_offsets_and_match_reported_edit_distance(passages):
    for row in passages.collect():
        query_words = split_words(TEXTS[row.doc_id][row.start : row.end])
        source_words = split_words(
            TEXTS[row.source_doc_id][row.source_start : row.source_end]
        )
        assert (
            query_words
            == split_words(TEXTS[row.doc_id])[
                row.first_word : row.first_word + row.n_words
            ]
        )
        assert edit_distance(query_words, source_words) == row.edits
        assert row.identity >= 0.8


def test_no_50_gram_is_shared_across_documents_after_removal(spark, passages):
    cleaned_texts = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            remove_passages(corpus(spark, TEXTS), passages)
        ).items()
    }
    doc_frequencies = Counter(
        ngram for content in cleaned_texts.values() for ngram in ngrams(content, 50)
    )
    assert max(doc_frequencies.values()) == 1
    assert all(
        cleaned_texts[doc_id] == TEXTS[doc_id]
        for doc_id in (1, 10, 20, 21, 30, 31, 32, 40, 50, 60, 100)
    )
    assert cleaned_texts[33] == embed_passages(33, [])


def has_shared_passage(query_words, source_words):
    """Check by brute force whether any two spans with matching first and last words qualify as a repeated passage."""
    for start, source_start in product(
        range(len(query_words) - 49), range(len(source_words))
    ):
        if query_words[start] == source_words[source_start]:
            row = list(range(len(source_words) - source_start + 1))
            for i, word in enumerate(query_words[start:], 1):
                prev_row, row = row, [i]
                for j, source_word in enumerate(source_words[source_start:], 1):
                    row.append(
                        min(
                            prev_row[j - 1] + (word != source_word),
                            prev_row[j] + 1,
                            row[-1] + 1,
                        )
                    )
                    if word == source_word and i >= 50 and 5 * row[-1] <= max(i, j):
                        return True
    return False


def corrupt_words(words, num_edits, rng):
    words = list(words)
    for position in sorted(
        rng.sample(range(1, len(words) - 1), num_edits), reverse=True
    ):
        words[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", words[position]]]
        )
    return words


def make_edited_pairs():
    """Yield synthetic (original, corrupted copy) pairs. Some copies have too many edits to qualify as matches."""
    rng = random.Random(0)
    edit_patterns = [
        (200, range(7, 199, 8)),
        (50, range(3, 49, 5)),
        (50, range(3, 40, 4)),
        (112, range(45, 67)),
    ]
    for index, (size, positions) in enumerate(edit_patterns):
        yield generate_words(300 + index, size), replace_words(
            generate_words(300 + index, size), positions
        )
    for index, (size, percent, _) in enumerate(
        product((50, 60, 75, 100), (5, 10, 15, 20, 26), range(6))
    ):
        yield generate_words(400 + index, size), corrupt_words(
            generate_words(400 + index, size), size * percent // 100, rng
        )


EDITED_PAIRS = {
    1001 + 2 * index: pair for index, pair in enumerate(make_edited_pairs())
}
EDITED_TEXTS = {
    doc_id - 1 + offset: embed_passages(doc_id - 1 + offset, words)
    for doc_id, pair in EDITED_PAIRS.items()
    for offset, words in enumerate(pair)
}


def test_edited_passage_detection_matches_brute_force(spark):
    rows = find_repeated_passages(corpus(spark, EDITED_TEXTS)).collect()
    expected = {
        (doc_id, doc_id - 1)
        for doc_id, (source, copy) in EDITED_PAIRS.items()
        if has_shared_passage(copy, source)
    }
    assert len(EDITED_PAIRS) / 2 < len(expected) < len(EDITED_PAIRS)
    assert {(row.doc_id, row.source_doc_id) for row in rows} == expected
    for row in rows:
        query_words = split_words(EDITED_TEXTS[row.doc_id][row.start : row.end])
        source_words = split_words(
            EDITED_TEXTS[row.source_doc_id][row.source_start : row.source_end]
        )
        assert len(query_words) == row.n_words >= 50
        assert edit_distance(query_words, source_words) == row.edits
        assert row.identity >= 0.8


def test_finds_edited_copy_when_earlier_fragments_contain_its_seeds(spark):
    # The substituted word is synthetic test data.
    texts = {doc_id: TEXTS[doc_id] for doc_id in (30, 31, 32)} | {
        33: embed_passages(33, replace_words(generate_words(4, 60), [30]))
    }
    rows = find_repeated_passages(corpus(spark, texts)).collect()
    assert [
        (row.doc_id, row.source_doc_id, row.n_words, row.edits) for row in rows
    ] == [(33, 32, 60, 1)]


def test_results_are_unchanged_with_shuffle_joins(spark, passages, no_broadcasts):
    assert sorted(
        find_repeated_passages(corpus(spark, TEXTS).repartition(2)).collect()
    ) == sorted(passages.collect())


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_by_doc_id(find_repeated_passages(odd_docs))
    assert {
        doc_id: (row.source_doc_id, row.n_words) for doc_id, row in rows.items()
    } == {2: (1, 80), 2**63 - 1: (4, 60_000)}
    assert (rows[2**63 - 1].start, rows[2**63 - 1].end) == (0, len(LONG_TEXT))
    assert find_repeated_passages(no_docs).collect() == []
