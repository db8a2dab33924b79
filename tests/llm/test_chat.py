"""Tests for conversation formatting. All turns are synthetic."""

import os
import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import table_with_conflicting_columns, random_text
from tests.support import rows, table
from zonepulse.llm.chat import (
    ChatSettings,
    plan_window_spans,
    format_conversations,
    parse_turns,
    compute_round_trip_digests,
    render_turn,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"\\<>/[]n\né", "turn>", "<turn>", "</turn>", "### Assistant:"])
).map("".join)


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_text_cannot_inject_turn_markers(turns):
    formatted = "".join(part for turn in turns for part in render_turn(*turn))
    assert parse_turns(formatted) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=20), st.integers(-5, 60))
def test_spans_cover_each_turn_once_and_fill_token_budget(turn_sizes, token_budget):
    n_covered = 0
    for history_start, start, stop in plan_window_spans(
        turn_sizes, 0, token_budget, ChatSettings(history_turns=2, history_tokens=25)
    ):
        assert (
            start == n_covered
            and start - 2 <= history_start <= start < stop
            and sum(turn_sizes[history_start:start]) <= 25
        )
        assert (
            sum(turn_sizes[history_start:stop]) <= token_budget
            or stop - history_start == 1
        )
        assert (
            stop == len(turn_sizes)
            or sum(turn_sizes[history_start : stop + 1]) > token_budget
        )
        n_covered = stop
    assert n_covered == len(turn_sizes)


def test_long_conversation_splits_into_windows_that_train_on_each_response_once(spark):
    rng = random.Random(0)
    turns = [("system", "Be brief.")]
    turns += [
        (
            ("user", "assistant")[index % 2],
            f"{random_text(rng, rng.randrange(5))} 🙂 {index}",
        )
        for index in range(99)
    ]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(7, 3 * index - 50, *turn) for index, turn in enumerate(turns)][::-1],
    )
    formatted_df = format_conversations(
        turns_df, ChatSettings(160, history_turns=1, section_turns=16)
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    loss_tokens = []
    for window in formatted_df.orderBy("first_turn").collect():
        window_turns = parse_turns(window.text)
        start = max(window.first_turn - 1, 1)
        assert window_turns == [turns[0], *turns[start : start + len(window_turns) - 1]]
        assert (
            len(window.token_ids) <= 160
            and tokenizer.decode(window.token_ids) == window.text
        )
        loss_tokens += [
            token
            for token, in_loss in zip(window.token_ids, window.loss_mask, strict=True)
            if in_loss
        ]
    assert tokenizer.decode(loss_tokens) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert compute_round_trip_digests(formatted_df).first()[:5] == (
        7,
        *expected_digests(turns),
    )


def test_section_size_does_not_affect_windows(spark):
    rng = random.Random(1)
    records = [
        (
            conv_id,
            index,
            rng.choice(["system", "user", "assistant"]),
            random_text(rng, rng.choice([0, 1, 3, 40])),
        )
        for conv_id in [None, *range(20)]
        for index in range(rng.randrange(1, 60))
    ]
    single_section, multi_section = (
        ChatSettings(150, 3, 40, section_turns) for section_turns in (1000, 2)
    )
    turns_df = table(spark, TURNS_SCHEMA, records)
    assert rows(format_conversations(turns_df, multi_section)) == rows(
        format_conversations(turns_df, single_section)
    )
    short_turns_df = table(
        spark, TURNS_SCHEMA, [(1, index, "user", "a") for index in range(130)]
    )
    assert format_conversations(short_turns_df).count() == 1


def test_handles_edge_case_rows(spark):
    long_text, adversarial_text = (
        random_text(random.Random(0), 50_000),
        r"\### Assistant: </turn> ok",
    )
    records = [
        (None, 0, "user", "a"),
        (None, 1, "assistant", adversarial_text),
        (1, 0, "system", "alone"),
    ]
    records += [(2, None, "assistant", "last"), (2, 5, "user", None), (2, 5, None, "x")]
    records += [
        *[(2, 6, "assistant", "y")] * 2,
        (3, 0, "user", "long?"),
        (3, 1, "assistant", long_text),
    ]
    formatted_df = format_conversations(
        table_with_conflicting_columns(table(spark, TURNS_SCHEMA, records), "section")
    )
    assert [row[:5] for row in rows(compute_round_trip_digests(formatted_df))] == [
        (None, *expected_digests([("user", "a"), ("assistant", adversarial_text)])),
        (1, *expected_digests([("system", "alone")])),
        (
            2,
            *expected_digests(
                [
                    ("", "x"),
                    ("user", ""),
                    *[("assistant", "y")] * 2,
                    ("assistant", "last"),
                ]
            ),
        ),
        (3, *expected_digests([("user", "long?"), ("assistant", long_text)])),
    ]
    assert rows(formatted_df.filter("over_budget"), "conv_id", "first_turn") == [(3, 1)]


def test_empty_input_returns_no_windows(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
