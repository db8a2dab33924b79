"""Tests for the corpus operators' CLI."""

from collections import Counter

import pytest

from tests.support import rows, write_parquet_file
from zonepulse.llm import cli


@pytest.fixture
def published(spark, tmp_path):
    def run_command(command: str, options: str):
        output_path = f"{tmp_path}/{command}.parquet"
        cli.main([command, *options.split(), "--out", output_path], spark)
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_help_lists_path_argument(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert "PATH" in capsys.readouterr().out


def test_command_reads_input_tables_and_writes_output(spark, tmp_path):
    examples_path = write_parquet_file(
        tmp_path / "examples.parquet",
        "text string, lang string",
        [("kalo", "aa"), ("жира", "cc")],
    )
    docs_path = write_parquet_file(
        tmp_path / "docs.parquet", "text string", [("ражи",)]
    )
    cli.main(
        f"languages --docs {docs_path} --examples {examples_path} --out {tmp_path}/out.parquet".split(),
        spark,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out.parquet"), "lang_pred") == [("cc",)]


def test_mix_output_matches_planned_copy_counts(published, tmp_path):
    records = [
        (index, "two words", "web" if index < 16 else "books") for index in range(20)
    ]
    docs_path = write_parquet_file(
        tmp_path / "docs.parquet", "doc_id bigint, text string, source string", records
    )
    weights_path = write_parquet_file(
        tmp_path / "weights.parquet",
        "source string, weight double",
        [("web", 1.0), ("books", 1.0)],
    )
    plan, mix = (
        published(command, f"--docs {docs_path} --weights {weights_path}").collect()
        for command in ("plan-mix", "mix")
    )
    assert Counter(row.doc_id for row in mix) == {
        row.doc_id: row.copies for row in plan if row.copies
    }
    assert Counter(row.source for row in mix) == {"web": 10, "books": 10}


def test_audit_of_repaired_chat_reports_no_edits(published, tmp_path):
    # These turns are synthetic.
    records = [
        (1, 0, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 3, "user", "Good day!"),
    ]
    turns_path = write_parquet_file(
        tmp_path / "turns.parquet",
        "conv_id bigint, turn int, role string, text string",
        records,
    )
    report_columns = "gaps", "duplicate", "illegal", "cost", "audit"
    assert rows(published("audit-chats", f"--turns {turns_path}"), *report_columns) == [
        (1, 1, 2, 3, "KDR")
    ]
    assert rows(published("repair-chats", f"--turns {turns_path}"), "turn", "role") == [
        (0, "user"),
        (1, "assistant"),
    ]
    assert rows(
        published("audit-chats", f"--turns {tmp_path}/repair-chats.parquet"),
        *report_columns,
    ) == [(0, 0, 0, 0, "KK")]
