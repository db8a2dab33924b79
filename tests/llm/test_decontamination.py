"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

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
from zonepulse.llm.decontamination import (
    MATCH,
    PENALTY,
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[row, column] + (
            MATCH if item[row] == passage[column] else -PENALTY
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) - PENALTY
        scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    end = np.unravel_index(scores.argmax(), scores.shape)
    assert smith_waterman(np.array(item), np.array(passage)) == (scores.max(), *end)


def test_detects_edited_and_frequent_copies_without_false_positives(spark):
    rng = random.Random(0)
    template = random_words(rng, 6)
    items = [template + random_words(rng, 34) for _ in range(20)] + [
        random_words(rng, 200)
    ]
    leaked_passages = [
        items[0],
        [f"“{word.upper()}”," for word in items[1]],
        [word if index % 5 else "other" for index, word in enumerate(items[2])],
        items[3][:15] + ["three", "new", "words"] + items[3][15:25] + items[3][28:],
        items[20][90:115],
        *[items[4]] * 200,
    ]
    clean_passages = [
        template,
        items[5][10:20],
        rng.sample(items[6], 40),
        *(template for _ in range(300)),
    ]
    texts = [
        " ".join(random_words(rng, 50) + passage + random_words(rng, 50))
        for passage in leaked_passages + clean_passages
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    leaks = rows(
        find_leaks(documents(spark, enumerate(texts)), benchmark).drop("text_hash")
    )
    assert [leak[:2] for leak in leaks] == list(enumerate([0, 1, 2, 3, 20, *[4] * 200]))
    assert (
        leaks[0][2:] == leaks[1][2:] == (1, 50, 90)
        and 0.5 < leaks[2][2] < leaks[3][2] < 1
    )


def test_seeded_search_has_high_recall_against_full_alignment(spark):
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(15, 60)) for _ in range(200)]
    texts = [
        random_words(rng, 40)
        + apply_random_edits(rng, item, int(len(item) * rng.random() / 2))
        + random_words(rng, 40)
        for item in items
    ]
    expected = {
        (index, index)
        for index, (item, text) in enumerate(zip(items, texts))
        if smith_waterman(np.array(item), np.array(text))[0] / MATCH
        >= LeakSettings().words_needed(len(item))
    }
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    actual = set(
        rows(
            find_leaks(documents(spark, enumerate(map(" ".join, texts))), benchmark),
            "doc_id",
            "item_id",
        )
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 180


def test_detects_excerpt_at_any_offset_in_long_item(spark):
    rng = random.Random(2)
    item = random_words(rng, 20_011)
    starts = [0, 245, 500, 10_230, len(item) - 24]
    excerpts = [item[start : start + 24] for start in starts] + [
        item,
        random_words(rng, 24),
    ]
    docs = documents(
        spark,
        enumerate(
            f"some other words {' '.join(excerpt)} and more" for excerpt in excerpts
        ),
    )
    leaks = rows(
        find_leaks(docs, table(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))])).drop(
            "text_hash"
        )
    )
    assert leaks == [
        *((doc_id, 7, 24 / len(item), 3, 27) for doc_id in range(5)),
        (5, 7, 1, 3, 3 + len(item)),
    ]


def test_detects_short_cjk_and_heavily_edited_items_but_ignores_shared_instruction(
    spark,
):
    rng = random.Random(3)
    instruction = random_text(rng, 26)
    questions = [random_text(rng, 14) for _ in range(10)]
    long_item = random_words(rng, 60)
    items = [f"{instruction} {question}" for question in questions]
    items += [
        "Who discovered penicillin first?",
        "Define entropy.",
        "世界上最高的山峰叫什么名字？",
        " ".join(long_item),
    ]
    leaked_passages = [
        (items[3], 3),
        (questions[4], 4),
        (items[10], 10),
        (items[11], 11),
        (f"他问{items[12][:-1]}呢", 12),
    ]
    for edit in "other", "", "added {}":
        leaked_passages.append(
            (
                " ".join(
                    word if index % 3 else edit.format(word)
                    for index, word in enumerate(long_item)
                ),
                13,
            )
        )
    clean_passages = [
        instruction,
        "Who discovered penicillin?",
        "Define the entropy.",
        "世界上有很多名字",
    ]
    texts = [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
        for passage in [*dict(leaked_passages), *clean_passages]
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert rows(leaks_df, "doc_id", "item_id") == list(
        enumerate(dict(leaked_passages).values())
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    item = random_text(rng, 20)
    null_id_item = random_text(rng, 20)
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, null_id_item),
            (2, None),
            (3, ""),
            (4, "too few words"),
        ],
    )
    records = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "too few words"),
        (4, item),
        (4, item),
        (4, "ünrelated"),
    ]
    records += [
        (5, f"{random_text(rng, 100_000)} {item} {random_text(rng, 500)} {item}"),
        (6, null_id_item),
    ]
    docs = table_with_conflicting_columns(documents(spark, records), "similarity")
    flagged = (
        flag_contaminated(docs, table_with_conflicting_columns(benchmark))
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.contaminated for row in flagged] == [
        True,
        False,
        False,
        True,
        True,
        True,
        False,
        True,
        True,
    ]
    assert all(row.similarity == len(row.leaks) == row.contaminated for row in flagged)
    assert [tuple(row.leaks[0]) for row in flagged[-2:]] == [
        (1, 1, 100_000, 100_020),
        (None, 1, 0, 20),
    ]
    assert_conflicting_columns_preserved(flagged)


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_corpus_or_benchmark_drops_no_rows(spark, n_docs, n_items):
    record = 1, random_text(random.Random(0), 20)
    docs = documents(spark, [record] * n_docs)
    benchmark = table(spark, BENCHMARK_SCHEMA, [record] * n_items)
    assert drop_contaminated(docs, benchmark).count() == n_docs
