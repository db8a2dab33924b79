"""Tests for line-level deduplication."""

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table_with_conflicting_columns,
    documents,
)
from tests.support import before_every_write, get_query_plan, rows
from zonepulse.llm.lines import drop_repeated_lines

FOOTER = "Thank you for reading this"


def test_keeps_repeated_line_only_in_last_document_containing_it(spark):
    infrequent_line = "Found in two documents only"
    short_line = "é" * 19
    accented_line = "École de la Grande Place"
    records = [
        (
            1,
            f"one\n{FOOTER}\n{short_line}\n{infrequent_line}\n{infrequent_line}\n{FOOTER}\n{accented_line}",
        ),
        (
            2,
            f" \t{FOOTER.upper()}\r\n{short_line}\n{infrequent_line}\n{accented_line.upper()}\n",
        ),
        (3, f"{FOOTER}\n{short_line}\n{FOOTER}\n{accented_line}"),
        (4, f"\u00a0{FOOTER}\n{accented_line.lower()}"),
    ]
    assert rows(
        drop_repeated_lines(documents(spark, records)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == [
        (1, f"one\n{short_line}\n{infrequent_line}\n{infrequent_line}", 7, 3),
        (2, f"{short_line}\n{infrequent_line}\n", 5, 2),
        (*records[2], 4, 0),
        (*records[3], 2, 0),
    ]


def test_handles_edge_case_rows_without_python_udfs(spark):
    single_doc_line = "One document has this line three times"
    records = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"own\n{FOOTER}"),
        *[(6, single_doc_line)] * 3,
    ]
    records += [(4, f"{FOOTER}\nkept\n" * 50_000), (5, FOOTER)]
    query_plans = []
    with before_every_write(lambda df: query_plans.append(get_query_plan(df))):
        cleaned = drop_repeated_lines(
            table_with_conflicting_columns(documents(spark, records), "n_lines")
        )
    assert rows(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, "", 1, 1)] * 2,
        (3, "own", 2, 1),
        (4, "kept\n" * 50_000, 100_001, 50_000),
        (5, FOOTER, 1, 0),
        *[(6, single_doc_line, 1, 0)] * 3,
    ]
    assert_conflicting_columns_preserved(cleaned.collect())
    query_plans.append(get_query_plan(cleaned))
    assert not any(
        node in plan
        for plan in query_plans
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
