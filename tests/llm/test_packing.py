"""Tests for sequence packing: each token appears once, and sequences are full and follow the source mixture."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import table_with_conflicting_columns, documents, random_text
from tests.support import rows
from zonepulse.llm.mixture import Mixture
from zonepulse.llm.packing import PackingSettings, pack_sequences, sequence_pieces


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "code", None], [6, 3, 1, 1], k=150)
    return [
        (doc_id, random_text(rng, rng.randrange(60)), None, source)
        for doc_id, source in enumerate(sources)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 300), st.integers(0, 9)), min_size=1, max_size=6),
    st.integers(1, 50),
)
def test_mixture_resumes_from_any_window_and_fills_all_but_the_last(
    queues, window_size
):
    sizes, weights = (dict(enumerate(values)) for values in zip(*queues))
    mixture = Mixture(sizes, weights, window_size)
    allocations = list(mixture.fill(0, mixture.n_windows))
    assert allocations == [
        next(mixture.fill(start, start + 1)) for start in range(mixture.n_windows)
    ]
    assert np.min(allocations) >= 0 and set(np.sum(allocations, axis=1)[:-1]) <= {
        window_size
    }
    assert dict(zip(mixture.queues, np.sum(allocations, axis=0))) == sizes


def test_fractional_token_shares_accumulate_across_windows():
    mixture = Mixture({0: 9900, 1: 100}, {0: 99, 1: 1}, 10)
    cumulative_tokens = np.cumsum(
        [allocation[mixture.queues.index(1)] for allocation in mixture.fill(0, 1000)]
    )
    assert np.abs(cumulative_tokens - np.arange(1, 1001) / 10).max() < 1


def test_documents_round_trip_and_sequences_match_corpus_mix(spark, records, ids_of):
    options = PackingSettings(window=128, block_windows=5)
    packed = pack_sequences(documents(spark, records), options)
    pieces = sequence_pieces(packed).orderBy("sequence_id", "offset").collect()
    tokens_by_doc = defaultdict(list)
    counts_by_sequence = defaultdict(Counter)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            len(tokens_by_doc[piece.doc_id]),
            counts_by_sequence[piece.sequence_id].total(),
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text, *_ in records}
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    corpus_counts = sum(counts_by_sequence.values(), Counter())
    for counts in list(counts_by_sequence.values())[:-1]:
        assert counts.total() == 128
        assert all(
            abs(counts[source] - 128 * size / corpus_counts.total()) < 3
            for source, size in corpus_counts.items()
        )
    repacked = sequence_pieces(
        pack_sequences(
            documents(spark, records[::-1]).repartition(5), PackingSettings(128)
        )
    )
    assert repacked.orderBy("sequence_id", "offset").collect() == pieces


def test_cumulative_drift_is_bounded_for_many_large_and_tiny_sources(spark):
    large_records = [(None, " x" * 999, None, f"large {i % 100}") for i in range(200)]
    tiny_records = [(None, " x" * 4, None, f"tiny {i % 30}") for i in range(300)]
    pieces = (
        sequence_pieces(pack_sequences(documents(spark, large_records + tiny_records)))
        .drop("token_ids")
        .toPandas()
    )
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    drift = (
        token_counts.cumsum()
        - np.outer(token_counts.sum(axis=1).cumsum(), token_counts.sum())
        / pieces["length"].sum()
    )
    assert (
        drift.filter(like="large").abs().max(axis=None) < 4
        and drift.filter(like="tiny").abs().max(axis=None) < 7
    )
    assert token_counts.filter(like="large")[:-1].min(axis=None) >= 17


def test_weights_apply_until_source_is_exhausted(spark, records):
    options = PackingSettings(
        100, {"code": 0.5, "books": 0.25, "web": 0.25, "absent": 1}
    )
    pieces = (
        sequence_pieces(pack_sequences(documents(spark, records), options))
        .toPandas()
        .fillna({"source": "other"})
    )
    token_counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert dict(token_counts.iloc[0]) == {
        "code": 50,
        "books": 25,
        "web": 25,
        "other": 0,
    }
    assert dict(token_counts.query("code == 0").iloc[1]) == {
        "code": 0,
        "books": 50,
        "web": 50,
        "other": 0,
    }
    assert token_counts.iloc[-2]["other"] == 100


def test_packs_edge_case_rows(spark, ids_of):
    long_text = random_text(random.Random(0), 30_000)
    edge_cases = [
        (1, None),
        (2, "", None, "a"),
        (None, "x", None, "b"),
        *[(3, "x y", None, "c")] * 2,
        (4, long_text, None, "c"),
    ]
    options = PackingSettings(block_windows=4)
    packed = pack_sequences(
        table_with_conflicting_columns(documents(spark, edge_cases), "doc_tokens"),
        options,
    )
    expected_sizes = [(None, 2), (1, 1), (2, 1), (3, 6), (4, len(ids_of(long_text)))]
    assert (
        rows(sequence_pieces(packed).groupBy("doc_id").sum("length")) == expected_sizes
    )


@pytest.mark.parametrize("text, n_tokens, padded", [("x y", 3, 2048), ("x y z", 4, 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, ids_of, text, n_tokens, padded
):
    (sequence,) = pack_sequences(documents(spark, [(1, text)])).collect()
    assert sequence.n_tokens == n_tokens
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids_of(text) + [0] * (
        padded - n_tokens
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
