"""A document quality classifier: random-indexing word vectors, pooled per document and fed to a small network."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.learning import (
    cross_entropy_gradient,
    optimize_with_adam,
    fit_temperature,
    softmax,
)
from zonepulse.llm.tables import select_keyed_texts
from zonepulse.llm.tasks import (
    annotate,
    arrow_schema,
    broadcast_model,
    iter_text_slices,
    to_batch,
    use_small_batches,
)
from zonepulse.llm.text import WORDS_AND_SYMBOLS, Words, to_list_array, split_words
from zonepulse.operators.frames import sample_rows

_INDEX_ENTRIES = 4
_POOLING_BATCH_SIZE = 8192
_CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class QualitySettings:
    """Words are hashed into `slots` vectors of length `dimensions`, which fixes the size of the model.

    The network is trained on at most `max_examples` labelled documents, sampled by the hash of their ids.
    """

    slots: int = 2**15
    dimensions: int = 32
    hidden_units: int = 32
    max_examples: int = 30_000
    steps: int = 2000
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardized inputs, one ReLU hidden layer and two output logits."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.inner + self.inner_bias, 0)
        return inputs, hidden, hidden @ self.outer + self.outer_bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: word vectors, the classifier network and its calibration temperature."""

    word_vectors: np.ndarray
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        *_, logits = self.network.layers(pool_word_vectors(texts, self.word_vectors))
        return softmax(logits / self.temperature)[:, 1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, to every row, replacing any existing column of that name.

        Only `text` is read, and it is never truncated. Null and empty texts are scored as texts with no words.
        Duplicate rows get equal scores, and empty input produces empty output.
        """
        model = broadcast_model(docs.sparkSession, self)
        return annotate(
            docs,
            lambda texts: {"score": model.value.probabilities(texts)},
            "score double",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit word vectors on all texts, then fit the network and its temperature on a labelled sample.

    A fifth of the sample is held out for temperature scaling. Null labels, labels other than 0 and 1, and labels
    with unknown or null ids are ignored. Duplicate rows count once, and conflicting labels count once each. With no
    labels, every document scores 0.5.
    """
    vectors = fit_word_vectors(docs, settings)
    features, targets = _collect_training_examples(
        docs, labels, label_column, vectors, settings
    )
    # Stratify by taking every fifth example of each label, so that a rare label appears in both splits.
    holdout_idx = np.argsort(targets, stable=True)[
        _CALIBRATION_DIVISOR - 1 :: _CALIBRATION_DIVISOR
    ]
    network = _fit_network(
        np.delete(features, holdout_idx, axis=0),
        np.delete(targets, holdout_idx),
        settings,
    )
    *_, logits = network.layers(features[holdout_idx])
    return QualityModel(vectors, network, fit_temperature(logits, targets[holdout_idx]))


def index_vectors(settings: QualitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's sparse random index vector as the dimensions and signs of its non-zero entries."""
    rng = np.random.default_rng(settings.seed)
    shape = _INDEX_ENTRIES, settings.slots
    return rng.integers(settings.dimensions, size=shape), rng.choice([-1, 1], shape)


def hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[Words, np.ndarray]:
    """Return the words and their hash slots. Case is kept and symbol runs count as words: both signal low quality."""
    words = split_words(texts, WORDS_AND_SYMBOLS)
    return words, (words.hashes() & 2**31 - 1) * n_slots >> 31


def fit_word_vectors(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> np.ndarray:
    """Fit unit-length word vectors by random indexing.

    A word's vector gives equal weight to the sum of its neighbours' index vectors and to its own index vector, which
    distinguishes it from words with similar contexts. Each task accumulates a fixed-size table. The sums are
    integers, so they do not depend on partitioning.
    """
    dim_cols = [f"dimension_{index}" for index in range(settings.dimensions)]
    schema = ", ".join(f"{name} bigint" for name in ["slot", *dim_cols])
    output_schema = arrow_schema(schema)

    def sum_context_vectors(batches):
        index_entries = list(zip(*index_vectors(settings)))
        flat_sums = np.zeros(settings.slots * settings.dimensions, np.int64)
        for chunk in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            words, slots = hash_words_to_slots(chunk["text"], settings.slots)
            bigram_starts, _ = words.gram_starts(2)
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for row_offset, neighbour in (left * settings.dimensions, right), (
                right * settings.dimensions,
                left,
            ):
                for dimension, sign in index_entries:
                    np.add.at(
                        flat_sums, row_offset + dimension[neighbour], sign[neighbour]
                    )
        sums = flat_sums.reshape(settings.slots, -1)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield to_batch(
            {"slot": nonzero_slots} | dict(zip(dim_cols, sums[nonzero_slots].T)),
            output_schema,
        )

    use_small_batches(docs.sparkSession)
    partial_sums_df = docs.select(
        F.col("text").cast("string").alias("text")
    ).mapInArrow(sum_context_vectors, schema)
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )
    context_matrix, index_matrix = np.zeros((2, settings.slots, settings.dimensions))
    context_matrix[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    dimensions, signs = index_vectors(settings)
    np.add.at(index_matrix, (np.arange(settings.slots), dimensions), signs)
    return l2_normalize(
        l2_normalize(context_matrix) + l2_normalize(index_matrix)
    ).astype(np.float32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean, standard deviation and mean absolute lag-2 difference, and log word count.

    The lag-2 difference is zero for a text that repeats one word, with or without punctuation in between.
    """
    words, slots = hash_words_to_slots(texts, len(word_vectors))
    sums, square_sums, diff_sums = np.zeros((3, len(texts), word_vectors.shape[1]))
    for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        for offset in range(start, stop, _POOLING_BATCH_SIZE):
            with_lookahead = word_vectors.take(
                slots[offset : min(offset + _POOLING_BATCH_SIZE + 2, stop)], axis=0
            )
            vectors = with_lookahead[:_POOLING_BATCH_SIZE]
            diffs = with_lookahead[2:] - with_lookahead[:-2]
            sums[row] += np.einsum("ij->j", vectors)
            square_sums[row] += np.einsum("ij,ij->j", vectors, vectors)
            diff_sums[row] += np.einsum("ij->j", np.abs(diffs))
    word_counts = np.diff(words.bounds)[:, None]
    mean = sums / np.maximum(word_counts, 1)
    std = np.sqrt(np.maximum(square_sums / np.maximum(word_counts, 1) - mean**2, 0))
    return np.hstack(
        [mean, std, diff_sums / np.maximum(word_counts - 1, 1), np.log1p(word_counts)]
    )


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    word_vectors: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's pooled features and labels, in an order independent of partitioning and input order."""
    texts_df = select_keyed_texts(docs)
    valid_df = labels.select(
        "doc_id", F.col(label_column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched_df = valid_df.distinct().join(
        texts_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = sample_rows(
        matched_df, ["doc_id", "label"], settings.max_examples, settings.seed
    )
    broadcast_vectors = broadcast_model(docs.sparkSession, word_vectors)
    n_features = 3 * settings.dimensions + 1

    def featurize(sample_texts: pa.Array):
        features = pool_word_vectors(sample_texts, broadcast_vectors.value)
        return {
            "features": to_list_array(
                features.ravel(), n_features * np.arange(len(features) + 1)
            )
        }

    key_cols = ["doc_id", "text_hash", "label"]
    examples_df = annotate(
        texts_df.join(F.broadcast(sampled_df), "doc_id"),
        featurize,
        "features array<float>",
    ).drop("text")
    sample = (
        examples_df.dropDuplicates(key_cols)
        .orderBy(*key_cols)
        .limit(settings.max_examples)
        .toArrow()
    )
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return features.astype(float), sample["label"].to_numpy().astype(int)


def _fit_network(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> Network:
    rng = np.random.default_rng(settings.seed)
    n_examples, n_features = features.shape
    network = Network(
        centre=features.mean(axis=0) if n_examples else np.zeros(n_features),
        scale=features.std(axis=0) + 1e-3 if n_examples else np.ones(n_features),
        inner=rng.normal(0, n_features**-0.5, (n_features, settings.hidden_units)),
        inner_bias=np.zeros(settings.hidden_units),
        outer=np.zeros((settings.hidden_units, 2)),
        outer_bias=np.zeros(2),
    )
    if not n_examples:
        return network
    # L2 regularization (a Gaussian prior on the weights), which weakens as the number of examples grows.
    weight_decay = 0.5 / n_examples

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(n_examples, size=128)
        inputs, hidden, logits = network.layers(features[batch])
        output_grad = cross_entropy_gradient(logits, labels[batch])
        hidden_grad = output_grad @ network.outer.T * (hidden > 0)
        return [
            inputs.T @ hidden_grad + weight_decay * network.inner,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + weight_decay * network.outer,
            output_grad.sum(axis=0),
        ]

    optimize_with_adam(
        [network.inner, network.inner_bias, network.outer, network.outer_bias],
        compute_gradients,
        settings.steps,
        0.01,
    )
    return network
