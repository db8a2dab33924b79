"""Tests for the Jaccard similarity join and its building blocks, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support import rows, table
from zonepulse.llm import jaccard
from zonepulse.llm.components import connected_components
from zonepulse.llm.jaccard import (
    JoinSettings,
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from zonepulse.llm.occurrence import InvertedIndex, merge_skip
from zonepulse.llm.sketches import Sketches, build_parity_sketches
from zonepulse.llm.tables import keep
from zonepulse.llm.text import sizes_to_offsets

SETS = st.lists(
    st.sets(st.integers(0, 14), min_size=1).map(sorted), min_size=1, max_size=12
)


@settings(deadline=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_all_ids_meeting_min_count(posting_lists, min_count):
    counts = Counter(chain.from_iterable(posting_lists))
    assert list(merge_skip(posting_lists, min_count)) == sorted(
        item for item in counts.items() if item[1] >= min_count
    )


@settings(deadline=None)
@given(SETS, st.integers(1, 10))
def test_inverted_index_finds_all_similar_sets(sets, threshold_tenths):
    index = InvertedIndex(np.concatenate(sets), np.array(list(map(len, sets))))
    for query_id, query_set in enumerate(map(set, sets)):
        similarities = {
            other_id: Fraction(len(query_set & {*ids}), len(query_set | {*ids}))
            for other_id, ids in enumerate(sets)
        }
        candidates = list(similarities.items())[query_id + 1 :]
        expected = [
            (other_id, float(similarity))
            for other_id, similarity in candidates
            if 10 * similarity >= threshold_tenths
        ]
        assert (
            index.similar(
                query_id, Fraction(threshold_tenths, 10), np.ones(len(sets), bool)
            )
            == expected
        )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 90), max_size=80), min_size=1, max_size=8))
def test_sketches_of_any_width_lower_bound_symmetric_difference(sets):
    elements = np.array(list(chain.from_iterable(sets)), np.int64)
    sketches = Sketches(
        build_parity_sketches(elements, sizes_to_offsets(list(map(len, sets))))
    )
    for query_id, query_set in enumerate(sets):
        assert (
            sketches.least_differences(query_id, np.arange(len(sets)))
            <= [len(query_set ^ other) for other in sets]
        ).all()


def test_long_chain_forms_one_connected_component(spark):
    edges = [*pairwise(range(24)), (100, 101), (101, 100), (200, 200)]
    labels = dict(
        rows(
            connected_components(table(spark, "a bigint, b bigint", edges), keep),
            "node",
            "component",
        )
    )
    assert (
        len({labels[node] for node in range(24)}) == 1
        and labels[100] == labels[101] != labels[0]
    )


def families(seed: int) -> list[list[str]]:
    """Generate a large cluster of near-threshold copies, a chain of edits, boilerplate, and unrelated texts."""
    rng = random.Random(seed)
    base = random_words(rng, 120)
    boilerplate = random_words(rng, 40)
    edit_chain = [random_words(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    corpus = [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(120)
    ] + edit_chain
    corpus += [boilerplate + random_words(rng, rng.randrange(12)) for _ in range(40)]
    corpus += [base[:length] for length in range(60, 120, 7)]
    corpus += [rng.choices("xy", k=rng.randrange(1, 40)) for _ in range(60)]
    corpus += [random_words(rng, rng.randrange(1, 200)) for _ in range(30)]
    rng.shuffle(corpus)
    return corpus


def build_shingle_sets(corpus: list[list[str]], size: int) -> list[frozenset]:
    return [
        frozenset(
            tuple(text[i : i + size]) for i in range(max(len(text) - size + 1, 1))
        )
        for text in corpus
    ]


def all_links(sets: list[frozenset], threshold: Fraction) -> list[tuple]:
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    ]


@pytest.mark.parametrize(
    "options",
    [JoinSettings(4, 0.85, chunk_sets=6, screen_chunks=3), JoinSettings()],
    ids=["chunked", "default"],
)
def test_groups_match_brute_force(spark, options):
    corpus = families(options.shingle_words)
    sets = build_shingle_sets(corpus, options.shingle_words)
    labels = np.arange(len(corpus))
    for a, b, _ in all_links(sets, options.ratio):
        labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, corpus))), options
    )
    assert rows(groups_df, "doc_id", "n_shingles", "component_id") == list(
        zip(range(len(sets)), map(len, sets), labels)
    )


def make_templated_docs(n_docs: int) -> list[list[str]]:
    """Generate copies of one template, each with three or four words replaced.

    Pairwise similarity is close to the threshold, so only a few pairs match.
    """
    rng = random.Random(0)
    template = random_words(rng, 200)
    edit_positions = (rng.sample(range(200), rng.randint(3, 4)) for _ in range(n_docs))
    return [
        [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(template)
        ]
        for positions in edit_positions
    ]


def test_shuffle_size_scales_linearly_for_templated_docs(spark, monkeypatch):
    original_search = jaccard._SimilarityJoin._search
    shuffle_counts = Counter()

    def search_spy(join, tiles, *args):
        shuffle_counts[n_docs] += tiles.count()
        return original_search(join, tiles, *args)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_search", search_spy)
    options = JoinSettings(chunk_sets=16)
    for n_docs in (300, 600):
        corpus, labels = make_templated_docs(n_docs), np.arange(n_docs)
        for (a, x), (b, y) in combinations(
            enumerate(
                set(map(hash, shingles)) for shingles in build_shingle_sets(corpus, 5)
            ),
            2,
        ):
            if 9 * len(x & y) >= 4 * (len(x) + len(y)):
                labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
        groups_df = near_duplicate_groups(
            documents(spark, enumerate(map(" ".join, corpus))), options
        )
        assert (
            rows(groups_df, "doc_id", "component_id") == list(enumerate(labels))
            and 1 < len(set(labels)) < n_docs
        )
    assert shuffle_counts[600] < 2.5 * shuffle_counts[300]


def test_similar_pairs_finds_all_links_between_distinct_sets(spark):
    corpus = families(0)
    options = JoinSettings(chunk_sets=25, screen_chunks=2)
    sets = build_shingle_sets(corpus, options.shingle_words)
    pairs_df, members_df = similar_pairs(
        documents(spark, enumerate(map(" ".join, corpus))), options
    )
    representatives = list(map(sets.index, sets))
    assert rows(members_df) == list(enumerate(representatives))
    links = all_links(sets, options.ratio)
    assert rows(pairs_df) == [
        link for link in links if {*link[:2]} <= {*representatives}
    ]
    degrees = Counter(node for link in links for node in link[:2])
    assert rows(count_links(pairs_df, members_df), "doc_id", "n_links") == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(sets))
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 100_000)
    letters = "a b c d e f g h"
    expected = [
        (None, letters),
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Só short"),
        (7, "SÓ short"),
    ]
    expected += [
        (8, letters),
        (8, letters),
        (9, "something else"),
        (10, "a b c d e f g y"),
        (11, long_text),
    ]
    near_duplicates = [
        (6, "só\tSHORT"),
        (9, f"{letters} exactly-at-the-threshold"),
        (12, f"new {long_text}"),
    ]
    deduplicated = (
        drop_near_duplicates(
            table_with_conflicting_columns(
                documents(spark, near_duplicates + expected), "component_id"
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in deduplicated] == expected
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
