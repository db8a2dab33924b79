"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import random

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
from tests.support import rows
from zonepulse.llm.automaton import SuffixAutomaton
from zonepulse.llm.substrings import remove_repeated_spans

LETTERS = st.text("abc", max_size=12)


@settings(deadline=None, max_examples=300)
@given(st.lists(LETTERS, max_size=4), LETTERS, st.integers(0, 4))
def test_matching_statistics_equal_brute_force(passages, query, before_doc_id):
    automaton = SuffixAutomaton(
        (doc_id, " ".join(text).encode().split())
        for doc_id, text in enumerate(passages)
    )
    earlier_passages = ["", *passages[:before_doc_id]]
    expected = [
        max(
            length
            for length in range(stop + 1)
            if any(query[stop - length : stop] in text for text in earlier_passages)
        )
        for stop in range(1, len(query) + 1)
    ]
    assert (
        list(
            automaton.matching_statistics(
                " ".join(query).encode().split(), before_doc_id
            )
        )
        == expected
    )


def brute_force(corpus: list[list[str]], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(corpus):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, cleaned_text, len(words), len(removed_positions)))
        seen.update(windows)
    return results


@pytest.mark.parametrize(
    "size, wave_bytes", [(50, 8000), (50, None), (6, None), (1, 2**25)]
)
def test_span_removal_matches_brute_force_with_and_without_broadcast(
    spark, size, wave_bytes
):
    rng = random.Random(size + (wave_bytes or 0))
    shared_span = random_words(rng, size + 10)
    base_docs = [random_words(rng, 300) for _ in range(5)]
    corpus = [
        apply_random_edits(rng, rng.choice(base_docs), rng.randrange(6))
        for _ in range(60)
    ]
    corpus += [
        random_words(rng, rng.randrange(40))
        + shared_span
        + random_words(rng, rng.randrange(40))
        for _ in range(60)
    ]
    corpus += [
        shared_span[start : start + length]
        for start in (0, 3)
        for length in (size - 1, size, size + 1)
    ]
    corpus += [rng.choices("xy", [20, 1], k=rng.randrange(150)) for _ in range(30)]
    corpus += [base_docs[0][:100] + base_docs[1][100:200] + base_docs[0][70:140]]
    rng.shuffle(corpus)
    docs = documents(spark, enumerate(map(" ".join, corpus)))
    cleaned = remove_repeated_spans(
        docs, size, " ", shard_words=500, wave_bytes=wave_bytes
    )
    assert rows(cleaned, "doc_id", "text", "n_words", "n_removed") == brute_force(
        corpus, size
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    long_text = random_text(random.Random(0), 100_000)
    records = [
        (-1, "á b c d á b c d"),
        (0, None),
        (1, ""),
        (None, "á b c d"),
        (2, " x\ná  b\tc d\n\ny z "),
    ]
    records += [
        (3, "p q r s"),
        (3, "p q r s t"),
        (4, "p q r s"),
        (4, "p q r s"),
        (5, long_text),
        (6, f"new {long_text}"),
    ]
    cleaned = remove_repeated_spans(
        table_with_conflicting_columns(documents(spark, records), "n_words"), 4
    )
    result = cleaned.orderBy("doc_id", "text").collect()
    assert [
        (row.text, row.n_words, list(map(tuple, row.removed_spans))) for row in result
    ] == [
        ("á b c d", 4, []),
        ("á b c d á b c d", 8, []),
        (None, 0, []),
        ("", 0, []),
        (" x\ny z ", 7, [(1, 5)]),
        ("p q r s", 4, []),
        ("p q r s t", 5, []),
        *[("", 4, [(0, 4)])] * 2,
        (long_text, 100_000, []),
        ("new ", 100_001, [(1, 100_001)]),
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
