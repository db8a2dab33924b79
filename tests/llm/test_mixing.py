"""Tests for resampling sources to match target weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
)
from tests.support import before_every_write, get_query_plan, rows, table
from zonepulse.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "books", "code", "Zines", "émail", None], [70, 14, 8, 1, 2, 5], k=3000
    )
    lengths = (int(rng.lognormvariate(3, 1)) + 1 for _ in sources)
    return documents(
        spark,
        [
            (doc_id, "w " * next(lengths), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )


def expected_source_targets(sizes: dict, weights: dict) -> dict:
    targets = {
        source: sum(sizes.values()) * weights[source] / sum(weights.values())
        for source in sizes
    }
    while (
        excess := sum(
            max(targets[source] - 3 * size, 0) for source, size in sizes.items()
        )
    ) > 0:
        uncapped_weights = {
            source: weights[source]
            for source, size in sizes.items()
            if targets[source] < 3 * size
        }
        for source, size in sizes.items():
            share = uncapped_weights.get(source, 0) / sum(uncapped_weights.values())
            targets[source] = min(targets[source], 3 * size) + excess * share
    return targets


def test_each_source_is_within_half_a_document_of_redistributed_target(corpus):
    weights = assign_cyclic_weights(corpus, [1, 2, 3])
    expected_weights = {
        "Zines": 1,
        "books": 2,
        "code": 3,
        "web": 1,
        "émail": 2,
        None: 3,
    }
    assert dict(weights.collect()) == expected_weights
    mix_plan = plan_mix(corpus, weights).collect()
    rows_by_source = {
        source: [row for row in mix_plan if row.source == source]
        for source in expected_weights
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes, expected_weights).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            target % sizes[source]
        )
    assert max(row.copies for row in mix_plan) == 3
    assert set(plan_mix(corpus.repartition(7), weights).collect()) == set(mix_plan)


def test_sampling_selects_documents_with_lowest_odds_ratios(spark, corpus):
    settings = MixSettings(
        volume=0.4, length_bias=1, sample_size_in="documents", seed=5
    )
    mix_plan = plan_mix(
        corpus, table(spark, WEIGHTS_SCHEMA, [("web", 1.0)]), settings
    ).toPandas()
    hashed = corpus.select(
        "doc_id",
        F.xxhash64(F.lit(5), "doc_id", F.xxhash64("text"), "source").alias("hash"),
    )
    web_docs = mix_plan.query("source == 'web'").merge(hashed.toPandas())
    uniform = web_docs["hash"].to_numpy().view(np.uint64) / 2**64
    ranked = web_docs.assign(
        rank=uniform
        / (1 - uniform)
        * (1 - web_docs["inclusion"])
        / web_docs["inclusion"]
    ).sort_values("rank")
    assert set(mix_plan.query("copies > 0")["doc_id"]) == set(
        ranked["doc_id"][: round(web_docs["inclusion"].sum())]
    )
    always_included = web_docs.query("inclusion == 1")
    candidates = web_docs.query("inclusion < 1")
    assert (
        always_included["size"].min() > candidates["size"].max()
        and np.ptp(candidates["inclusion"] / candidates["size"]) < 1e-12
    )
    for _, bucket in candidates.groupby(candidates["inclusion"] // 0.34):
        assert bucket["copies"].mean() == pytest.approx(
            bucket["inclusion"].mean(), abs=0.08
        )


def test_handles_edge_case_rows_without_python_udfs(spark):
    long_text = "word\x0b" * 200_000
    records = [
        (1, None, None, "a"),
        (2, " \t\r\n", None, "a"),
        (None, "x y z", None, "a"),
        (3, long_text, None, None),
    ]
    records += [
        *[(4, "twice", None, "a")] * 2,
        (5, "no weight", None, "b"),
        (6, "", None, "c"),
        (7, "x", None, "d"),
    ]
    docs = table_with_conflicting_columns(
        documents(spark, records), "unit", "copies", "origin", "weight", "target"
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("c", 1.0), ("d", None), ("d", np.nan)],
    )
    settings = MixSettings(volume=9, max_copies=2)
    query_plans = []
    with before_every_write(lambda df: query_plans.append(get_query_plan(df))):
        mix_plan = plan_mix(docs, weights, settings)
        mixed = mix_sources(docs, weights, settings)
    expected = [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 200_000, 400_000),
        (4, 1, 2),
        (4, 1, 2),
        (5, 2, 0),
        (6, 0, 0),
    ]
    assert rows(mix_plan, "doc_id", "size", "taken") == [*expected, (7, 1, 0)]
    result = mixed.collect()
    assert mixed.columns == docs.columns and Counter(row.doc_id for row in result) == {
        None: 2,
        3: 2,
        4: 4,
    }
    assert_conflicting_columns_preserved(result)
    assert not any(
        node in plan
        for plan in [*query_plans, get_query_plan(mixed)]
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert plan_mix(empty_docs, assign_cyclic_weights(empty_docs, [1])).collect() == []
