"""Tests for each stage of the corpus pipeline, using synthetic records."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    table_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import rows, write_parquet_file
from zonepulse.llm.tables import keep
from zonepulse.llm.tokenizing import TextEncoder

RNG = random.Random(0)
ITEM = random_text(RNG, 30)
FOOTER = random_text(RNG, 8)
ORIGINAL = random_text(RNG, 200)


@pytest.fixture
def folder(tmp_path) -> str:
    write_parquet_file(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, ITEM), (None, None)],
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_records(spark, folder):
    rng = random.Random(1)
    valid_records = [
        (doc_id, f"{random_text(rng, 60)}\n{FOOTER}", "aa", "web")
        for doc_id in range(5)
    ]
    valid_records += [
        (5, ORIGINAL, None),
        (6, random_text(rng, 50_000, "bb"), "bb"),
        *[(7, "kalo", "aa")] * 2,
        (None, "mine", "aa"),
    ]
    rejects_by_stage = {
        "language_id": [(10, None), (11, ""), (12, "404 ###"), (13, "言語不明")],
        "line_dedup": [(-1, f"{FOOTER}\n \n", "aa")],
        "near_duplicates": [(20, ORIGINAL, "aa"), (21, f"{ORIGINAL} kalo", "aa")],
        "decontamination": [(30, f"{random_text(rng, 80)} {ITEM}", "aa")],
    }
    records = valid_records + [
        record for rejects in rejects_by_stage.values() for record in rejects
    ]
    docs = table_with_conflicting_columns(
        documents(spark, records).selectExpr("*", "0L AS n_chars"),
        "score",
        "lang_pred",
        "n_lines",
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = keep(stage(spark, docs, folder))
        assert filtered.dtypes == docs.dtypes
        assert rows(docs.select("doc_id").exceptAll(filtered.select("doc_id"))) == [
            record[:1] for record in rejects_by_stage[name]
        ]
        docs = filtered

    remaining_rows = docs.collect()
    assert [row.doc_id for row in remaining_rows if FOOTER in row.text] == [4]
    assert all(
        row.n_chars == len(row.text) and row.lang and row.score == row.n_lines == "mine"
        for row in remaining_rows
    )
    pieces = pack(spark, docs, folder).orderBy("start").collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in remaining_rows}
    packed_ids = np.frombuffer(
        b"".join(piece.token_ids for piece in pieces if piece.doc_id == 5), "<u4"
    )
    assert packed_ids.tolist() == [*TextEncoder().encode(pa.array([ORIGINAL]))[0], 1]


def test_unlabeled_corpus_retains_columns_and_texts_with_letters(spark, folder):
    docs = documents(spark, [(1, ORIGINAL), (2, "言語不明"), (3, "404"), (4, None)])
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, folder)
    assert rows(docs) == [(1, ORIGINAL, None, None), (2, "言語不明", None, None)]


def test_stages_break_ties_deterministically(spark, folder):
    duplicates = documents(
        spark, [(1, ORIGINAL, "zz"), (1, ORIGINAL, "aa"), (2, ORIGINAL, None)]
    )
    assert rows(
        corpus_pipeline.identify_languages(spark, duplicates, folder), "doc_id", "lang"
    )[-1] == (2, "aa")
    assert rows(
        corpus_pipeline.remove_near_duplicates(spark, duplicates, folder), "lang"
    ) == [("aa",), ("zz",)]
    footers = documents(spark, [(doc_id, FOOTER) for doc_id in (1, 2, 3, 3)])
    assert rows(
        corpus_pipeline.remove_repeated_lines(spark, footers, folder), "doc_id"
    ) == [(3,), (3,)]
    excerpts = documents(
        spark, [(n_words, " ".join(ITEM.split()[:n_words])) for n_words in (14, 15)]
    )
    assert rows(
        corpus_pipeline.remove_benchmark_leaks(spark, excerpts, folder), "doc_id"
    ) == [(14,)]
    tied_sources = documents(spark, [(1, "", None, "b"), (2, "", None, "a")])
    assert rows(
        corpus_pipeline.pack(spark, tied_sources, folder), "offset", "source"
    ) == [(0, "a"), (1, "b")]


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    write_parquet_file(
        tmp_path / "documents.parquet", f"{DOCUMENTS_SCHEMA}, n_chars bigint", []
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
