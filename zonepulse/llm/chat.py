"""Format conversations as training windows within a token budget, including each response in the loss exactly once."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import keep, with_prefix_sum
from zonepulse.llm.tasks import (
    arrow_schema,
    broadcast_model,
    iter_text_slices,
    to_batch,
    records_to_columns,
    use_small_batches,
)
from zonepulse.llm.tokenizing import TextEncoder

# A turn is rendered as `<turn>role\ntext</turn>\n`. Control sequences inside roles and texts are escaped.
_ESCAPES = {"\\": "\\\\", "<turn>": "\\[", "</turn>": "\\]", "\n": "\\n"}
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()}
_CONTROL_IN_TEXT = re.compile(r"\\|</?turn>")
_CONTROL_IN_ROLE = re.compile(r"\\|</?turn>|\n")
_ESCAPE_PATTERN = re.compile(r"\\.")
_TURN_PATTERN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)

_WINDOW_SCHEMA = """conv_id bigint, first_turn bigint, n_repeated_turns int, text string,
    loss_spans array<struct<start: int, stop: int>>, token_ids array<int>, loss_mask array<boolean>,
    over_budget boolean"""
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""

_ENCODE_BATCH_SIZE = 2**20
_ROWS_PER_BATCH = 256

# A leading system turn is included in every window, so it gets its own section.
_SYSTEM_SECTION = -1


@dataclass(frozen=True)
class ChatSettings:
    """Token budget and history limits for training windows.

    A window holds up to `budget` tokens and repeats at most `history_turns` earlier turns, totalling at most
    `history_tokens` tokens.

    Conversations are processed in sections of `section_turns` turns, so that a very long one is distributed across
    many tasks. The section size does not affect the output.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 128


class _Turn(NamedTuple):
    """A rendered turn, split into header, text and footer, with the token ids of each part."""

    position: int
    role: str
    parts: Sequence[str]
    ids: Sequence[np.ndarray]


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, text and footer. The role and text are escaped to prevent marker injection."""

    def escape(match: re.Match) -> str:
        return _ESCAPES[match[0]]

    return (
        f"<turn>{_CONTROL_IN_ROLE.sub(escape, role)}\n",
        _CONTROL_IN_TEXT.sub(escape, text),
        "</turn>\n",
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    settings: ChatSettings = ChatSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of whole turns, one row per window.

    A window starts with `n_repeated_turns` turns from earlier windows: the leading system turn, if any, and as much
    recent history as allowed. New turns follow from position `first_turn` while they fit the budget. `loss_spans`
    (code point offsets into `text`) and `loss_mask` (over `token_ids`) cover only the text of new assistant turns.

    A turn that exceeds the budget is never truncated; its window is flagged `over_budget`. Null roles and texts are
    treated as empty. Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. Rows with a null id form one conversation. Other columns are ignored, and empty input produces
    no windows.
    """
    use_small_batches(turns.sparkSession)
    encoder = broadcast_model(
        turns.sparkSession, TextEncoder(tokenizer_path, plain_specials=True)
    )
    output_schema = arrow_schema(_WINDOW_SCHEMA)

    def format_partition(batches):
        windows = (
            {"conv_id": conv_id} | window
            for (conv_id, first_new), segment in groupby(
                _encode_turns(batches, encoder.value), itemgetter(0)
            )
            for window in _build_section_windows(
                [turn for _, turn in segment], first_new, settings
            )
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), output_schema)
            for rows in batched(windows, _ROWS_PER_BATCH)
        )

    segments = _assign_turns_to_segments(turns, settings, encoder).repartition(
        "conv_id", "first_new"
    )
    return segments.sortWithinPartitions("conv_id", "first_new", "position").mapInArrow(
        format_partition, _WINDOW_SCHEMA
    )


def compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests from formatted windows, to verify that nothing is lost or trained on twice.

    `turns_sha256` covers the role and text of each turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. Hashing is sequential, so a conversation's windows are streamed through
    a single task, which holds only a few in memory at a time.
    """
    output_schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches):
        rows = (
            row
            for batch in batches
            for chunk in iter_text_slices(batch)
            for row in chunk.to_pylist()
        )
        digests = (
            _compute_digests(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), output_schema)
            for chunk in batched(digests, _ROWS_PER_BATCH)
        )

    texts = windows.select(
        "conv_id", "first_turn", "n_repeated_turns", "text", "loss_spans"
    )
    return (
        texts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def plan_window_spans(
    token_counts: Sequence[int], start: int, budget: int, settings: ChatSettings
) -> Iterator[tuple[int, int, int]]:
    """Pack turns from `start` into windows of `budget` tokens, yielding (history start, first new turn, stop)."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        history_budget = max(
            min(settings.history_tokens, budget - token_counts[start]), 0
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - settings.history_turns,
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1,
            start + 1,
        )
        yield history_start, start, stop
        start = stop


def _assign_turns_to_segments(
    turns: DataFrame, settings: ChatSettings, encoder: Broadcast
) -> DataFrame:
    """Number the turns and assign each to every segment that needs it.

    A segment is a run of whole windows, keyed by its `first_new` turn. A conversation that fits in one section is a
    single segment. Longer ones are split at window boundaries, based on their token counts.
    """
    section_size = settings.section_turns
    normalized = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.coalesce(F.floor(F.col("turn") / section_size), F.lit(2**63 - 1)).alias(
            "bucket"
        ),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    numbered = with_prefix_sum(
        normalized, "conversation", ["turn", "role", "text"], F.lit(1)
    )
    is_system = (F.col("position") == 0) & (F.col("role") == "system")
    section = (
        F.when(is_system, _SYSTEM_SECTION)
        .otherwise(F.floor(F.col("position") / section_size))
        .alias("section")
    )
    numbered = numbered.select("*", "conversation.conv_id", section)
    short_convs = numbered.filter(F.col("group_total") <= section_size)
    long_convs = numbered.filter(F.col("group_total") > section_size)
    segment_plan = keep(_plan_segments(long_convs, settings, encoder))
    in_segment = is_system | F.col("position").between(
        F.col("first_new") - settings.history_turns, F.col("stop") - 1
    )
    assigned = long_convs.join(segment_plan, ["conversation", "section"]).filter(
        in_segment
    )
    columns = "conv_id", "first_new", "position", "role", "text"
    return (
        short_convs.withColumn("first_new", F.lit(0))
        .select(*columns)
        .union(assigned.select(*columns))
    )


def _plan_segments(
    turns: DataFrame, settings: ChatSettings, encoder: Broadcast
) -> DataFrame:
    """Return one row per segment and `section` it reads. Planning tasks get one list of token counts per section."""
    counts_schema = "conv_id bigint, section bigint, position bigint, size bigint"
    plan_schema = "conversation struct<conv_id: bigint>, section bigint, first_new bigint, stop bigint"

    def count_tokens(batches):
        return (
            (*key, turn.position, sum(map(len, turn.ids)))
            for key, turn in _encode_turns(batches, encoder.value)
        )

    def plan_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, sections in groupby(rows, itemgetter("conv_id")):
            for first_new, stop in _split_at_window_boundaries(sections, settings):
                first_section = (
                    max(first_new - settings.history_turns, 0) // settings.section_turns
                )
                for section in _SYSTEM_SECTION, *range(
                    first_section, (stop - 1) // settings.section_turns + 1
                ):
                    yield (conv_id,), section, first_new, stop

    token_counts = _map_to_tuples(
        turns.select("conv_id", "section", "position", "role", "text"),
        count_tokens,
        counts_schema,
    )
    sizes = F.sort_array(F.collect_list(F.struct("position", "size")))["size"].alias(
        "sizes"
    )
    by_section = (
        token_counts.groupBy("conv_id", "section").agg(sizes).repartition("conv_id")
    )
    return _map_to_tuples(
        by_section.sortWithinPartitions("conv_id", "section"),
        plan_partition,
        plan_schema,
    )


def _split_at_window_boundaries(
    sections: Iterable[dict], settings: ChatSettings
) -> Iterator[tuple[int, int]]:
    """Yield each segment's turn range. Only the latest window can still grow, so earlier token counts are dropped."""
    budget = settings.budget
    token_counts = []
    start = 0
    offset = 0
    first_new = 0
    for section in sections:
        if section["section"] == _SYSTEM_SECTION:
            budget, offset = budget - section["sizes"][0], 1
            continue
        token_counts += section["sizes"]
        *completed_spans, (history_start, start, _) = plan_window_spans(
            token_counts, start, budget, settings
        )
        if completed_spans:
            yield first_new, offset + start
            first_new = offset + start
        token_counts = token_counts[history_start:]
        start = start - history_start
        offset = offset + history_start
    yield first_new, offset + len(token_counts)


def _map_to_tuples(
    df: DataFrame, partition_fn: Callable[[Iterable], Iterable[tuple]], schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def map_partition(batches):
        return (
            to_batch(records_to_columns(chunk, *output_schema.names), output_schema)
            for chunk in batched(partition_fn(batches), _ROWS_PER_BATCH)
        )

    return df.mapInArrow(map_partition, schema)


def _encode_turns(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[tuple, _Turn]]:
    """Render and tokenize each row, yielding (key, turn) pairs keyed by the first two columns."""
    for batch in batches:
        get_key = itemgetter(*batch.column_names[:2])
        for rows in map(
            pa.RecordBatch.to_pylist, iter_text_slices(batch, _ENCODE_BATCH_SIZE)
        ):
            rendered = [render_turn(row["role"], row["text"]) for row in rows]
            token_ids, offsets = encoder.encode(
                pa.array(
                    [part for parts in rendered for part in parts], pa.large_string()
                )
            )
            for row, parts, part_ids in zip(
                rows, rendered, batched(np.split(token_ids, offsets[1:-1]), 3)
            ):
                yield get_key(row), _Turn(row["position"], row["role"], parts, part_ids)


def _build_section_windows(
    turns: list[_Turn], first_new: int, settings: ChatSettings
) -> Iterator[dict]:
    """Yield the windows of one segment, whose new turns start at position `first_new`."""
    n_system = int((turns[0].position, turns[0].role) == (0, "system"))
    system = turns[:n_system]
    dialogue = turns[n_system:]
    token_counts = [sum(map(len, turn.ids)) for turn in turns]
    start = sum(turn.position < first_new for turn in dialogue)
    spans = plan_window_spans(
        token_counts[n_system:],
        start,
        settings.budget - sum(token_counts[:n_system]),
        settings,
    )
    for history_start, _, stop in spans if dialogue else [(0, 0, 0)]:
        window_turns = system + dialogue[history_start:stop]
        yield _build_window(window_turns, first_new, settings.budget)
        first_new = window_turns[-1].position + 1


def _build_window(turns: list[_Turn], first_new: int, budget: int) -> dict:
    parts = [part for turn in turns for part in turn.parts]
    part_ids = [ids for turn in turns for ids in turn.ids]
    in_loss = [
        is_text and turn.role == "assistant" and turn.position >= first_new
        for turn in turns
        for is_text in (False, True, False)
    ]
    offsets = [0, *accumulate(map(len, parts))]
    return {
        "first_turn": first_new,
        "n_repeated_turns": sum(turn.position < first_new for turn in turns),
        "text": "".join(parts),
        "loss_spans": [
            (offsets[index], offsets[index + 1])
            for index, is_target in enumerate(in_loss)
            if is_target
        ],
        "token_ids": np.concatenate(part_ids).astype(np.int32),
        "loss_mask": np.repeat(in_loss, list(map(len, part_ids))),
        "over_budget": sum(map(len, part_ids)) > budget,
    }


def _compute_digests(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        new_turns = parse_turns(window["text"])[window["n_repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["stop"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            totals, (len(new_turns), len(loss_text), len(window["text"]), 1)
        ):
            totals[name] += increment
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
