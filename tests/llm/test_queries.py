"""Tests for corpus reports on the sample tables, checked against DuckDB results or accuracy thresholds."""

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.support import (
    assert_same_table,
    assert_scalable,
    before_every_write,
    data_folder,
    connect_duckdb,
)
from zonepulse.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.repeated_span_removal: queries_sql.WORDS_WITHOUT_REPEATED_SPANS,
    queries.near_duplicate_components: queries_sql.SHINGLE_COMPONENTS,
    queries.repeated_line_removal: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
}


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def beside(spark, folder):
    """Return a function that runs a report and joins its result to the named sample table in pandas."""
    return (
        lambda query, name: query(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(f"{folder}/{name}.parquet"))
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_report_has_scalable_plans_and_matches_reference_sql(spark, folder, query):
    with before_every_write(assert_scalable):
        result = query(spark, folder)
    assert_scalable(result)
    assert_same_table(result.toArrow(), connect_duckdb(folder), REFERENCE_SQL[query])


def test_source_mix_targets_match_reference_sql(spark, folder):
    targets = queries.source_mix(spark, folder).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_scalable(targets)
    assert_same_table(
        targets.toArrow(), connect_duckdb(folder), queries_sql.SOURCE_TARGETS
    )


def test_formatted_conversations_round_trip(spark, folder):
    digests = queries.conversation_digests(spark, folder).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_table(
        digests.toArrow(), connect_duckdb(folder), queries_sql.CONVERSATION_DIGESTS
    )


def test_packed_piece_checksums_match_reference_tokenizer(beside):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    packed = beside(queries.packed_pieces, "documents").sort_values("start")
    for (_, text), pieces in packed.groupby(["doc_id", "text"]):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected = [
            [len(piece_ids), zlib.crc32(piece_ids), len(ids)]
            for piece_ids in np.split(ids, pieces["start"].to_numpy()[1:])
        ]
        assert (
            pieces[["length", "ids_crc32", "doc_tokens"]].to_numpy().tolist()
            == expected
        )


@pytest.mark.parametrize(
    "query, name, label, fold, n_folds",
    [
        (queries.quality_scores, "labels", "quality", 0, 5),
        (queries.language_predictions, "documents", "lang", 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, tmp_path, query, name, label, fold, n_folds
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    sample_dir = data_folder("sf0.001")
    tables = {
        table_name: pd.read_parquet(f"{sample_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels")
    }
    tables[name].loc[tables[name]["doc_id"].map(is_held_out), label] = tables[name][
        label
    ].min()
    for table_name, df in tables.items():
        df.to_parquet(tmp_path / f"{table_name}.parquet")
    original, relabeled = (
        query(spark, path).orderBy("doc_id").toPandas()
        for path in (sample_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(original, relabeled)
    assert original["held_out"].equals(original["doc_id"].map(is_held_out))


def test_predicts_held_out_quality_labels(beside):
    held_out = beside(queries.quality_scores, "labels").query("held_out")
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_predicts_held_out_languages(beside):
    held_out = beside(queries.language_predictions, "documents").query("held_out")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.99


def test_contamination_identifies_documents_containing_benchmark_items(beside, folder):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    report = beside(queries.benchmark_contamination, "documents")
    items = [
        normalize_text(text)
        for text in pd.read_parquet(f"{folder}/benchmark.parquet")["text"]
    ]
    contains_item = [
        any(item in text for item in items)
        for text in map(normalize_text, report["text"])
    ]
    assert any(contains_item) and list(report["similarity"] == 1) == contains_item
    assert report.query("contaminated")["similarity"].min() > 0.8


def test_detects_all_license_notices(beside):
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    phrase_by_family["proprietary"] = "All rights reserved"
    for row in beside(queries.license_findings, "documents").itertuples():
        assert list(row.licenses) == [
            family for family, phrase in phrase_by_family.items() if phrase in row.text
        ]
