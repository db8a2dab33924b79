"""Tests for language identification, checked against a naive n-gram count."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import rows
from zonepulse.llm.language import _count_ngrams, fit_profiles

PROFILE_SIZE = 60


def rank_ngrams(texts: list[str]) -> list[str]:
    words = "".join(
        char if char.isalpha() else " " for char in " ".join(texts).lower()
    ).split()
    ngram_counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(
        ngram_counts.keys() - {" "}, key=lambda ngram: (-ngram_counts[ngram], ngram)
    )[:PROFILE_SIZE]


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, random_text(rng, 40, lang).title() + "!", lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]


def test_classifies_held_out_texts_by_out_of_place_distance(spark, labelled):
    train, held_out = labelled[:30], labelled[30:]
    identified_df = fit_profiles(documents(spark, train), PROFILE_SIZE).identify(
        documents(spark, held_out).drop("lang")
    )
    expected = []
    for doc_id, text, lang in held_out:
        lang_profile, doc_profile = rank_ngrams(
            [text for _, text, label in train if label == lang]
        ), rank_ngrams([text])
        distance = sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else PROFILE_SIZE
            )
            for rank, ngram in enumerate(doc_profile)
        )
        expected.append(
            (
                doc_id,
                lang,
                pytest.approx(1 - distance / PROFILE_SIZE / len(doc_profile)),
            )
        )
    assert rows(identified_df, "doc_id", "lang_pred", "score") == expected


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aBİж 1.", max_size=20), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_chunk_size_does_not_affect_ngram_counts(texts, chunk_size):
    args = pa.array(texts, pa.string()), np.arange(len(texts)) % 2
    expected = _count_ngrams(*args)
    with patch("zonepulse.llm.language._COUNTED_AT_ONCE", chunk_size):
        np.testing.assert_array_equal(_count_ngrams(*args), expected)


def test_handles_edge_case_rows(spark, labelled):
    relabelled_duplicates = [
        (doc_id, text, "zz") for doc_id, text, lang in labelled if lang == "aa"
    ]
    profiles = fit_profiles(
        documents(
            spark,
            [
                *labelled,
                *relabelled_duplicates,
                (1, None, "xx"),
                (2, "42", "xx"),
                (3, "語語", None),
            ],
        )
    )
    long_text = (
        random_text(random.Random(1), 500, "bb")
        + " "
        + random_text(random.Random(1), 100_000, "cc")
    )
    texts = [None, "", "12 + 3 🙂", "語語", labelled[0][1], labelled[0][1], long_text]
    docs = table_with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score"
    )
    identified = profiles.identify(docs, min_score=0.05).collect()
    assert [row.lang_pred for row in identified] == ["und"] * 4 + ["aa", "aa", "cc"]
    assert [row.score for row in identified[:4]] == [0] * 4 and identified[
        4
    ].score == identified[5].score
    assert_conflicting_columns_preserved(identified)


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = fit_profiles(documents(spark, []))
    assert profiles.identify(documents(spark, [])).collect() == []
    assert rows(
        profiles.identify(documents(spark, [(1, "word")])), "lang_pred", "score"
    ) == [("und", 0)]
