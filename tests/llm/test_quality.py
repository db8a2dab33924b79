"""Tests for the quality classifier, using synthetic low-quality text."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
    random_text,
    random_words,
)
from tests.support import rows, table
from zonepulse.llm.learning import fit_temperature
from zonepulse.llm.quality import (
    QualitySettings,
    fit_quality_model,
    fit_word_vectors,
    index_vectors,
    pool_word_vectors,
    l2_normalize,
    hash_words_to_slots,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_SETTINGS = QualitySettings(slots=512, dimensions=8, steps=50)


def test_word_vectors_sum_neighbor_index_vectors(spark):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(30)) + "!" for _ in range(20)]
    words, slots = hash_words_to_slots(pa.array(texts), SMALL_SETTINGS.slots)
    dimensions, signs = index_vectors(SMALL_SETTINGS)
    context_sums = np.zeros((SMALL_SETTINGS.slots, SMALL_SETTINGS.dimensions))
    dense_index_vectors = np.array(
        [
            np.bincount(*sparse_vector, SMALL_SETTINGS.dimensions)
            for sparse_vector in zip(dimensions.T, signs.T)
        ]
    )
    for start, stop in pairwise(words.bounds):
        for pair in pairwise(slots[start:stop]):
            for word, neighbor in pair, pair[::-1]:
                context_sums[word] += dense_index_vectors[neighbor]
    vectors = fit_word_vectors(documents(spark, enumerate(texts)), SMALL_SETTINGS)
    np.testing.assert_allclose(
        vectors,
        l2_normalize(l2_normalize(context_sums) + l2_normalize(dense_index_vectors)),
        atol=1e-6,
    )


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).normal(size=(512, 8)).astype("f")
    texts = pa.array([random_text(random.Random(0), 20_000)])
    word_vectors = vectors[hash_words_to_slots(texts, 512)[1]].astype(float)
    np.testing.assert_allclose(
        pool_word_vectors(texts, vectors)[0, :16],
        [*word_vectors.mean(axis=0), *word_vectors.std(axis=0)],
        atol=1e-4,
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(
        np.column_stack([0 * logits, 3 * logits]), labels
    ) == pytest.approx(3, rel=0.1)


def test_separates_low_quality_text_from_prose_on_held_out_labels(spark):
    rng = random.Random(0)
    corruptions = [
        " | ".join,
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(
            word for word in words[:3] for _ in range(len(words) // 3)
        ),
    ]
    labels = [int(doc_id % 4 > 0) for doc_id in range(600)]
    texts = [
        (" ".join if label else rng.choice(corruptions))(
            random_words(rng, rng.randint(20, 200))
        )
        for label in labels
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, enumerate(labels[:400]))
    )
    scores = np.array(
        [score for _, score in rows(model.score(docs), "doc_id", "score")]
    )
    assert (
        np.mean((scores[400:] >= 0.5) == labels[400:]) >= 0.98
        and np.mean((scores - labels)[400:] ** 2) < 0.02
    )


def test_handles_edge_case_rows(spark):
    records = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a b"), (4, "$ $ $")]
    docs = table_with_conflicting_columns(documents(spark, records), "score")
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, None), (3, 1), (3, 1), (4, 0), (4, 1), (4, 7), (None, 0), (99, 0)],
    )
    scored = (
        fit_quality_model(
            docs, table_with_conflicting_columns(labels), settings=SMALL_SETTINGS
        )
        .score(docs)
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored[:5]] == pytest.approx(
        [scored[0].score] * 2 + [scored[2].score] * 3
    )
    assert_conflicting_columns_preserved(scored)


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, []), settings=SMALL_SETTINGS
    )
    assert model.score(documents(spark, [])).collect() == []
    assert rows(model.score(documents(spark, [(1, "word")])), "score") == [(0.5,)]
