"""Minimum-cost conversation repair, so that user and assistant alternate and no turn is blank or duplicated.

Edits are planned per section using text hashes. Only per-section costs are gathered in a single task, so very large
conversations do not cause skew. Texts are shuffled once, to join them with their edits.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.edits import (
    AFTER_USER,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    EditPlanner,
)
from zonepulse.llm.tables import keep, with_group_position
from zonepulse.llm.tasks import Columns, arrow_schema, take, to_batch, use_small_batches
from zonepulse.llm.text import sizes_to_offsets, find_run_starts, to_utf8_buffer

FAULTS = ("blank", "duplicate", "truncated")

_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIR_PATTERN = "(?=su|ua|au)"
_TURN_KEY = ["conversation", "turn", "content"]
_EDIT_PATHS_TYPE = (
    "array<struct<audit: string, entry: int, exit: int, cost: bigint, n_turns: bigint>>"
)
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class RepairResult:
    """The input `rows`, their `distinct_turns` without texts, and the `sections` with the edits chosen for each."""

    rows: DataFrame
    distinct_turns: DataFrame
    sections: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, `turn` (zero-based), `role`, `text`, `edit` and `original_turn`."""
        key_ddl = ", ".join(
            f"{name} {self.rows.schema[name].dataType.simpleString()}"
            for name in _TURN_KEY
        )
        plans_df = self.sections.select(
            "conversation", "members", "audit", "entry", "first_position"
        )
        schema = f"{key_ddl}, position bigint, role string, edit string"
        output_schema = arrow_schema(schema)
        edited_df = plans_df.mapInArrow(
            lambda batches: (
                to_batch(_apply_edits(batch), output_schema) for batch in batches
            ),
            schema,
        )
        texts_df = self.rows.select(*_TURN_KEY, "text").dropDuplicates(_TURN_KEY)
        return edited_df.join(texts_df, _TURN_KEY, "left").select(
            "conversation.conv_id",
            F.col("position").alias("turn"),
            "role",
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
            "edit",
            F.when(F.col("edit") != "I", F.col("turn.number")).alias("original_turn"),
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return one row per `conv_id` with its fault counts, repair `cost` and `audit`, and `repaired_sha256`.

        `gaps` counts missing turn numbers between the first and last turn. `blank`, `duplicate` and `truncated` count
        rows with that fault, and `illegal` counts invalid role transitions. The digest covers the repaired turns as
        `role:text` lines. It cannot be parallelized, so each conversation streams through one task in constant memory.
        Ids in `expected_df` that have no turns get zero counts, an empty audit and the digest of empty input.
        """

        def concat_sections(name: str) -> Column:
            return F.array_join(
                F.sort_array(F.collect_list(F.struct("section", name)))[name], ""
            )

        roles = concat_sections("initials")
        summary_df = self.sections.groupBy("conversation").agg(
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            (
                F.length(roles)
                - 1
                - F.regexp_count(roles, F.lit(_VALID_ROLE_PAIR_PATTERN))
            )
            .cast("bigint")
            .alias("illegal"),
            F.sum("cost").alias("cost"),
            concat_sections("audit").alias("audit"),
        )
        turn_number = F.col("turn.number")
        gaps = (
            F.try_subtract(F.max(turn_number), F.min(turn_number))
            - F.count_distinct(turn_number)
            + 1
        )
        gaps_df = self.distinct_turns.groupBy("conversation").agg(gaps.alias("gaps"))
        line = F.concat(
            F.when(F.col("turn") > 0, "\n").otherwise(""), "role", F.lit(":"), "text"
        )
        lines_df = self.turns().select(_conversation_key(), "turn", line.alias("line"))
        sorted_df = lines_df.repartition("conversation").sortWithinPartitions(
            "conversation", "turn"
        )
        digests_df = _map_to_rows(
            sorted_df,
            _compute_digests,
            "conversation struct<conv_id: bigint>, repaired_sha256 string",
        )
        report_df = gaps_df.join(summary_df, "conversation").join(
            digests_df, "conversation", "left"
        )
        if expected_df is not None:
            report_df = report_df.join(
                expected_df.select(_conversation_key()).distinct(),
                "conversation",
                "full",
            )
        defaults = dict.fromkeys(["gaps", *FAULTS, "illegal", "cost"], 0)
        defaults |= {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        return report_df.fillna(defaults).select("conversation.conv_id", *defaults)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), section_turns: int = 16_384
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) valid or empty.

    A row's fault is the first that applies: `blank`, `duplicate` (same role and 128-bit text hash as an earlier row)
    or `truncated` (no sentence-ending punctuation). The first two must be deleted. Roles are identified by their first
    letter. Cost ties go to the lexicographically smallest audit. `section_turns` only affects how the work is split.

    Null roles and texts are treated as empty, and texts of any length are read in full. Null turn numbers sort first.
    Ties are ordered by role, then by text prefix, length and hash; a repeated row is a duplicate. Rows with a null id
    form one conversation. Other columns are ignored, and empty input gives empty results.
    """
    use_small_batches(turns_df.sparkSession)
    flagged_df = _detect_row_faults(turns_df)
    distinct_df = flagged_df.groupBy(*_TURN_KEY, "fault").agg(
        F.count("*").alias("copies")
    )
    indexed_df = with_group_position(distinct_df, "conversation", ["turn", "content"])

    def plan_paths(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return map(
            partial(_plan_section_paths, EditPlanner(costs), paths_type), batches
        )

    paths_type = arrow_schema(f"routes {_EDIT_PATHS_TYPE}").types[0]
    paths = F.arrow_udf(plan_paths, _EDIT_PATHS_TYPE)(
        "symbols", F.col("section") == 0, "is_last"
    )
    sections_df = keep(
        _build_sections(indexed_df, section_turns)
        .withColumn("routes", paths)
        .drop("symbols")
    )
    return RepairResult(flagged_df, indexed_df, _with_best_path(sections_df))


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to get a null-safe join key."""
    return F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
        "conversation"
    )


def _detect_row_faults(turns_df: DataFrame) -> DataFrame:
    """Return each row's key, text and row-level fault (blank or truncated)."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    last_char = F.right(F.rtrim(text, F.lit(whitespace)), F.lit(1))
    return turns_df.select(
        _conversation_key(),
        F.struct(F.col("turn").cast("bigint").alias("number")).alias("turn"),
        F.struct(
            role.alias("role"),
            F.left(text, F.lit(16)).alias("opening"),
            F.octet_length(text).alias("length"),
            F.unhex(F.md5(text)).alias("hash"),
        ).alias("content"),
        F.when(last_char == "", "blank")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        .otherwise("")
        .alias("fault"),
        text.alias("text"),
    )


def _build_sections(indexed_df: DataFrame, section_size: int) -> DataFrame:
    """Group distinct turns into sections with `members`, fault counts, and a symbol and role initial per input row."""
    occurrences_df = indexed_df.groupBy("conversation", "content").agg(
        F.min("turn").alias("first_use"), F.count("*").alias("n")
    )
    joined_df = indexed_df.join(
        occurrences_df.filter("n > 1"), ["conversation", "content"], "left"
    )
    is_blank = F.col("fault") == "blank"
    copies = F.col("copies")
    is_usable = ~is_blank & (F.col("turn") == F.coalesce("first_use", "turn"))
    is_truncated = is_usable & (F.col("fault") == "truncated")
    first_char = F.left("content.role", F.lit(1))
    initial = F.when(first_char.isin("s", "u", "a"), first_char).otherwise("o")
    symbol = (
        F.when(is_truncated, F.upper(initial))
        .when(is_usable, initial)
        .otherwise(UNUSABLE)
    )
    entry = F.struct(
        "position",
        F.struct("turn", "content", "copies").alias("member"),
        F.concat(symbol, F.repeat(F.lit(UNUSABLE), copies - 1)).alias("symbols"),
        F.repeat(initial, copies).alias("initials"),
    )
    sections_df = joined_df.groupBy(
        "conversation", F.floor(F.col("position") / section_size).alias("section")
    ).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.bool_or(F.col("position") == F.col("group_total") - 1).alias("is_last"),
        F.sum(F.when(is_blank, copies).otherwise(0)).alias("blank"),
        F.sum(F.when(is_blank, 0).otherwise(copies - is_usable.cast("int"))).alias(
            "duplicate"
        ),
        F.count_if(is_truncated).alias("truncated"),
    )
    string_cols = {
        name: F.array_join(f"entries.{name}", "") for name in ("symbols", "initials")
    }
    return sections_df.withColumns(
        string_cols | {"members": F.col("entries.member")}
    ).drop("entries")


def _plan_section_paths(
    planner: EditPlanner, result: pa.DataType, columns: tuple[pa.Array, ...]
) -> pa.Array:
    section_paths = map(planner.routes, *(column.to_pylist() for column in columns))
    return pa.array(
        [
            [(*path, len(path.audit.replace("D", ""))) for path in paths]
            for paths in section_paths
        ],
        result,
    )


def _with_best_path(sections_df: DataFrame) -> DataFrame:
    """Add the fields of each section's best edit path. A single-section conversation has only one path."""
    path_costs = F.transform("routes", lambda path: path.dropFields("audit")).alias(
        "routes"
    )
    multi_section_df = sections_df.filter("section > 0 OR NOT is_last").select(
        "conversation", "section", path_costs
    )
    reversed_df = multi_section_df.repartition("conversation").sortWithinPartitions(
        "conversation", F.desc("section")
    )
    schema = "conversation struct<conv_id: bigint>, section bigint, choice int, first_position bigint"
    choices_df = keep(_map_to_rows(reversed_df, _choose_best_paths, schema))
    joined_df = sections_df.join(
        choices_df, ["conversation", "section"], "left"
    ).fillna({"choice": 0, "first_position": 0})
    return joined_df.withColumn("route", F.col("routes")[F.col("choice")]).select(
        "*", "route.*"
    )


def _choose_best_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Scan each conversation's sections last to first for the best path from every state, then trace it forward."""
    sections = (section for batch in batches for section in batch.to_pylist())
    for conversation, reversed_sections in groupby(
        sections, itemgetter("conversation")
    ):
        cost_to_go = dict.fromkeys(STATES, 0)
        decisions = []
        for section in reversed_sections:
            best = {}
            for path_index, path in enumerate(section["routes"]):
                if path["exit"] in cost_to_go:
                    candidate = (
                        path["cost"] + cost_to_go[path["exit"]],
                        path_index,
                        path["exit"],
                        path["n_turns"],
                    )
                    best[path["entry"]] = min(
                        candidate, best.get(path["entry"], candidate)
                    )
            cost_to_go = {entry: candidate[0] for entry, candidate in best.items()}
            decisions.append(best)
        state, position = START, 0
        for section, best in enumerate(reversed(decisions)):
            _, path_index, state, n_turns = best[state]
            yield {
                "conversation": conversation,
                "section": section,
                "choice": path_index,
                "first_position": position,
            }
            position += n_turns


def _apply_edits(sections: pa.RecordBatch) -> Columns:
    """Return a row per retained or inserted turn. Inserted turns reuse an adjacent turn's key to avoid join skew."""
    members, (audit_bytes, offsets) = sections["members"].flatten(), to_utf8_buffer(
        sections["audit"]
    )
    edits = np.frombuffer(audit_bytes, "S1")
    input_offsets = sizes_to_offsets(edits != b"I")
    output_offsets = sizes_to_offsets(edits != b"D")
    edit_indices = np.flatnonzero(edits != b"D")
    section = np.searchsorted(offsets, edit_indices, "right") - 1
    input_row = np.minimum(
        input_offsets[edit_indices], input_offsets[offsets[section + 1]] - 1
    )
    source_turns = members.take(
        np.searchsorted(sizes_to_offsets(members.field("copies")), input_row, "right")
        - 1
    )

    # User and assistant alternate from the section's entry state, except for a retained leading system turn.
    is_kept = edits[edit_indices] == b"K"
    original_role = source_turns.field("content").field("role")
    local_position = output_offsets[edit_indices] - output_offsets[offsets[section]]
    role_offset = sections["entry"].to_numpy() == AFTER_USER
    role_offset[
        section[
            is_kept & pc.starts_with(original_role, "s").to_numpy(zero_copy_only=False)
        ]
    ] = True
    expected_role = pa.array(["user", "assistant"], original_role.type).take(
        (local_position + role_offset[section]) % 2
    )
    return take(sections, section, "conversation") | {
        "turn": source_turns.field("turn"),
        "content": source_turns.field("content"),
        "position": sections["first_position"].to_numpy()[section] + local_position,
        "role": pc.if_else(is_kept, original_role, expected_role),
        "edit": pa.array(edits[edit_indices], pa.binary()),
    }


def _iter_conversation_bytes(lines: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
    """Iterate over a sorted batch as pairs of conversation key and the bytes of its concatenated lines."""
    conv_ids, (data, offsets) = lines["conversation"].field("conv_id"), to_utf8_buffer(
        lines["line"]
    )
    starts = find_run_starts(
        conv_ids.fill_null(0).to_numpy(),
        conv_ids.is_null().to_numpy(zero_copy_only=False),
    )
    chunks = (
        data[start:stop]
        for start, stop in pairwise([*offsets[starts].tolist(), len(data)])
    )
    return zip(lines["conversation"].take(starts).to_pylist(), chunks)


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (chunk for batch in batches for chunk in _iter_conversation_bytes(batch))
    for conversation, conversation_chunks in groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256()
        for _, lines in conversation_chunks:
            digest.update(lines)
        yield {"conversation": conversation, "repaired_sha256": digest.hexdigest()}


def _map_to_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each partition through a function that yields rows, holding one Arrow batch in memory at a time."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows), output_schema)
            for rows in batched(func(batches), _ROWS_PER_BATCH)
        )

    return df.mapInArrow(process_partition, schema)
