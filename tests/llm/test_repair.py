"""Tests for conversation structure repair, using synthetic turns."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table_with_conflicting_columns
from tests.llm.dialogues import find_min_cost_repair, expected_report
from tests.support import assert_scalable, before_every_write, rows, table
from zonepulse.llm.edits import EditCosts, EditPlanner
from zonepulse.llm.repair import repair_conversations

CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)


def make_turns_df(spark, records):
    return table(
        spark, "conv_id bigint, turn bigint, role string, text string", records
    ).coalesce(3)


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)])
def test_run_length_planner_matches_reference_search(costs):
    rng = random.Random(0)
    planner = EditPlanner(costs)
    short_cases = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUAx", repeat=length)
    ]
    cases_with_runs = [
        "".join(symbol * rng.randint(1, 9) for symbol in rng.choices("suuaaoUAx", k=4))
        for _ in range(150)
    ]
    for symbols in short_cases + cases_with_runs:
        texts = (
            "" if symbol == "x" else f"{position}{'.' * symbol.islower()}"
            for position, symbol in enumerate(symbols)
        )
        (edit_path,) = planner.routes(symbols)
        assert (edit_path.cost, edit_path.audit) == find_min_cost_repair(
            list(zip(symbols.lower(), texts)), costs
        )[:2], symbols


def test_long_run_needs_few_matrix_multiplications():
    planner = EditPlanner(EditCosts())
    (edit_path,) = planner.routes("u" * 1_000_001)
    assert (edit_path.cost, edit_path.audit) == (500_002, "D" + "KR" * 500_000)
    assert planner._power.cache_info().currsize == 20


@pytest.mark.parametrize(
    "costs, section_turns", [(EditCosts(), 1000), (EditCosts(), 3), (CHEAP_INSERTS, 2)]
)
def test_report_matches_reference_search_regardless_of_section_size(
    spark, costs, section_turns
):
    rng = random.Random(section_turns)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\n",
        "Cut off",
        "Cut é ",
        "Fine! \r\n",
        *(f"Line {i}." for i in range(12)),
    ]
    records = [
        (
            conv_id,
            rng.choice([None, *range(-3, 20)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 14))
    ]
    records += rng.choices(records, k=100)
    with before_every_write(assert_scalable):
        turns = table_with_conflicting_columns(
            make_turns_df(spark, records),
            "conversation",
            "content",
            "fault",
            "section",
            "audit",
        )
        report = repair_conversations(turns, costs, section_turns).report()
    assert_scalable(report)
    assert rows(report) == [
        expected_report(conv_id, records, costs) for conv_id in [None, *range(150)]
    ]


def test_repair_renumbers_turns_without_truncating_long_text(spark):
    long_text = "word " * 400_000 + "."
    messages = [
        ("system", "Be brief."),
        ("user", long_text),
        ("user", long_text),
        ("user", "Well?"),
        ("assistant", "Yes."),
    ]
    turns = make_turns_df(
        spark,
        [(1, 10 * position, *message) for position, message in enumerate(messages)],
    )
    assert rows(
        repair_conversations(turns, CHEAP_INSERTS, section_turns=2).turns()
    ) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", long_text, "K", 10),
        (1, 2, "assistant", "", "I", None),
        (1, 3, "user", "Well?", "K", 30),
        (1, 4, "assistant", "Yes.", "K", 40),
    ]


def test_large_conversation_is_split_into_bounded_sections(spark):
    turns = spark.range(30_001).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "id || '.' AS text"
    )
    repair = repair_conversations(turns, section_turns=1001)
    assert repair.sections.selectExpr("count(*)", "max(size(members))").first() == (
        30,
        1001,
    )
    assert rows(repair.report(), "illegal", "cost", "audit") == [
        (30_000, 15_002, "D" + "KR" * 15_000)
    ]


def test_large_conversation_with_null_turn_numbers_is_sorted_without_skew(spark):
    session, partition_sizes = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = session.range(8000).selectExpr(
        "1 AS conv_id", "bigint(null) AS turn", "'user' AS role", "id"
    )
    turns = turns.withColumn(
        "text", F.format_string("All open with the same words: %04d.", "id")
    )

    def record_partition_sizes(df):
        if "serial" in df.columns:
            partition_sizes.extend(
                count for _, count in df.groupBy("range").count().collect()
            )

    with before_every_write(record_partition_sizes):
        repair = repair_conversations(turns, section_turns=700)
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000
    repaired = rows(repair.turns(), "turn", "role", "text")
    hash_sorted_texts = sorted(
        (row.text for row in turns.collect()),
        key=lambda text: hashlib.md5(text.encode()).digest(),
    )
    assert repaired == list(
        zip(range(8000), ["user", "assistant"] * 4000, hash_sorted_texts)
    )


def test_empty_input_reports_only_expected_conversations(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    expected_conversations = table(spark, "conv_id bigint", [(4,), (4,)])
    assert rows(repair.report(expected_conversations)) == [
        (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
    assert repair.turns().collect() == []
