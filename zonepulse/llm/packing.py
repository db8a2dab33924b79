"""Pack documents into training sequences that each mix the sources in target proportions."""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from math import inf, isqrt, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal, evaluate_once
from zonepulse.llm.mixture import Mixture
from zonepulse.llm.tables import keep, hash_salt, with_prefix_sum
from zonepulse.llm.tasks import (
    SLICE_ROWS,
    Columns,
    arrow_schema,
    map_groups,
    map_texts,
    broadcast_model,
    take,
    to_batch,
    records_to_columns,
)
from zonepulse.llm.text import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    to_utf8_buffer,
)
from zonepulse.llm.tokenizing import TextEncoder

_DOCUMENT_SCHEMA = "doc_id bigint, source string, doc_tokens bigint"
_PIECE_SCHEMA = f"{_DOCUMENT_SCHEMA}, start bigint, length bigint, offset bigint"

_ENCODE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold `window` tokens. Each document ends with `end_id`, and the last sequence is padded with `pad_id`.

    `weights` are the target token proportions by source. When a source is exhausted, its share is redistributed to
    the others, and unweighted sources come last. By default each source is weighted by its share of the corpus.
    A task packs `block_windows` sequences at a time.
    """

    window: int = 2048
    weights: Mapping[str, float] | None = None
    end_id: int = 1
    pad_id: int = 0
    seed: int = 0
    block_windows: int = 128

    def __post_init__(self):
        if self.window < 1 or not all(
            0 < weight < inf for weight in (self.weights or {}).values()
        ):
            raise ValueError("The window and all weights must be positive")


def pack_sequences(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence: zero-based `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Each source's documents are queued in a seeded random order. Deficit round-robin fills each sequence from the
    queues, splitting documents as needed. Every token is used once, and all sequences but the last are full.
    `token_ids` are little-endian unsigned 32-bit integers, padded to the window size unless their count is a power
    of two. The result does not depend on how the input is partitioned.

    A source whose share is less than one token per window cannot appear in every window. A second scheduling level
    interleaves such sources in a shared queue, one document at a time, in proportion to their shares.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed. Rows with a
    null source are treated as one source. Duplicate rows and rows with a null id are packed like any other. Other
    columns are ignored, and empty input produces no sequences.
    """
    encoder = TextEncoder(tokenizer_path)
    id_type = np.promote_types(encoder.id_type, np.min_scalar_type(settings.end_id))
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "string(text) AS text"
    )
    # Use about sqrt(n) buckets so that neither bucket count nor bucket size grows linearly with a skewed source.
    n_buckets = isqrt(input_df.count()) + 1
    hashed_df = input_df.withColumn(
        "lot", F.xxhash64(F.lit(settings.seed), "doc_id", "source", "text")
    )
    tokenized_df = _tokenize_documents(
        hashed_df, encoder, settings.end_id, id_type
    ).withColumns(
        {"origin": F.struct("source"), "bucket": hash_salt(F.lit(n_buckets), "lot")}
    )
    positioned_df = with_prefix_sum(
        tokenized_df, "origin", ["lot", "doc_id"], F.col("doc_tokens")
    )
    queued_df, sources, sizes = _assign_queues(positioned_df, n_buckets, settings)
    mixture = Mixture(
        sizes,
        _to_integer_weights(settings.weights, sources) if settings.weights else sizes,
        settings.window,
    )
    fragments = _split_at_block_boundaries(
        queued_df, mixture, settings.block_windows, id_type
    )
    schema = f"sequence_id bigint, n_tokens int, token_ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
    return map_groups(
        fragments,
        ["block"],
        partial(_pack_block, mixture=mixture, settings=settings, id_type=id_type),
        schema,
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece: `length` tokens from `start` in a document, at `offset` in a sequence.

    Each row includes the piece's `token_ids` and their checksum, `ids_crc32`.
    """

    def with_token_ids(ids):
        return F.transform(
            "pieces",
            lambda piece: piece.withField(
                "token_ids",
                F.substring(ids, 4 * piece["offset"] + 1, 4 * piece["length"]),
            ),
        )

    pieces = sequences.select(
        "sequence_id", F.inline(evaluate_once(F.col("token_ids"), with_token_ids))
    )
    meta_cols = "doc_tokens", "sequence_id", "offset", "source"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        *meta_cols,
        "token_ids",
    )


def _assign_queues(
    positioned_df: DataFrame, n_buckets: int, settings: PackingSettings
) -> tuple[DataFrame, list[str | None], dict[int, int]]:
    """Assign each row a `queue` and a `position` in it. Also return the sources of queues 1 and up, and queue sizes.

    Queue 0 is the shared queue. The number of dedicated queues is bounded by the window size, or by the number of
    weights if they are given.
    """
    totals_df = keep(positioned_df.select("origin", "group_total").distinct())
    n_tokens = totals_df.agg(F.sum("group_total")).first()[0] or 0
    has_min_share = F.col("group_total") * settings.window >= n_tokens
    dedicated_df = totals_df.filter(
        F.col("origin.source").isin(*settings.weights)
        if settings.weights
        else has_min_share
    )
    source_sizes = dict(
        dedicated_df.select("origin.source", "group_total").orderBy("source").collect()
    )
    source_keys = nested_literal(
        [{"source": source} for source in source_sizes], "array<struct<source: string>>"
    )
    queued_df = positioned_df.withColumn(
        "queue", F.array_position(source_keys, F.col("origin"))
    )
    sizes = dict(enumerate(source_sizes.values(), 1))
    if n_shared_tokens := n_tokens - sum(source_sizes.values()):
        # Schedule each document by its relative position within its source, staggered by a per-source phase.
        phase = hash_salt(F.lit(2**30), "origin") / 2**30
        progress = (F.col("position") + phase * F.col("doc_tokens")) / F.col(
            "group_total"
        )
        scheduled_df = queued_df.filter("queue = 0").withColumns(
            {"due": progress, "bucket": F.floor(progress * n_buckets)}
        )
        shared_df = with_prefix_sum(
            scheduled_df.drop("group_total"),
            "queue",
            ["due", "lot"],
            F.col("doc_tokens"),
        )
        queued_df, sizes[0] = (
            queued_df.filter("queue > 0").unionByName(shared_df.drop("due")),
            n_shared_tokens,
        )
    return (
        queued_df.select("doc_id", "source", "doc_tokens", "queue", "position", "ids"),
        list(source_sizes),
        sizes,
    )


def _to_integer_weights(
    weights: Mapping[str, float], sources: list[str]
) -> dict[int, int]:
    exact_weights = [
        Fraction(0),
        *(Fraction(str(weights[source])) for source in sources),
    ]
    scale = lcm(*(weight.denominator for weight in exact_weights))
    return {queue: int(weight * scale) for queue, weight in enumerate(exact_weights)}


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, id_type: np.dtype
) -> DataFrame:
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, bounds = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids.astype(id_type, copy=False), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        return dict(
            zip(batch.column_names, batch.columns),
            doc_tokens=np.diff(bounds),
            ids=to_binary_array(ids, bounds),
        )

    return map_texts(
        docs, encode, f"{_DOCUMENT_SCHEMA}, lot bigint, ids binary", _ENCODE_BATCH_SIZE
    )


def _split_at_block_boundaries(
    queued_df: DataFrame, mixture: Mixture, block_windows: int, id_type: np.dtype
) -> DataFrame:
    """Split documents into fragments where their queue crosses from one block of windows to the next."""
    schema = f"{_DOCUMENT_SCHEMA}, block bigint, turn int, position bigint, start bigint, ids binary"
    output_schema = arrow_schema(schema)
    blocks = range(-(-mixture.n_windows // block_windows))
    turn_by_queue = {queue: turn for turn, queue in enumerate(mixture.queues)}

    def split_partition(batches):
        memoize = lru_cache(2**20 // (len(turn_by_queue) + 1))
        get_queue_offsets = memoize(
            lambda block: mixture.state_before(block * block_windows)[0]
        )

        def split_document(queue: int, position: int, ids: bytes):
            turn, start = turn_by_queue[queue], 0
            while start * id_type.itemsize < len(ids):
                next_block = bisect_right(
                    blocks,
                    position + start,
                    key=lambda block: get_queue_offsets(block)[turn],
                )
                stop = get_queue_offsets(next_block)[turn] - position
                yield next_block - 1, turn, position, start, ids[
                    start * id_type.itemsize : stop * id_type.itemsize
                ]
                start = stop

        for batch in batches:
            for offset in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(offset, SLICE_ROWS)
                documents = zip(
                    *(rows[name].to_pylist() for name in ("queue", "position", "ids"))
                )
                parts = [
                    (row, *part)
                    for row, document in enumerate(documents)
                    for part in split_document(*document)
                ]
                columns = records_to_columns(
                    parts, "row", "block", "turn", "position", "start", "ids"
                )
                yield to_batch(
                    columns
                    | take(rows, columns["row"], "doc_id", "source", "doc_tokens"),
                    output_schema,
                )

    return queued_df.mapInArrow(split_partition, schema)


def _pack_block(
    fragments: pa.RecordBatch,
    mixture: Mixture,
    settings: PackingSettings,
    id_type: np.dtype,
) -> Columns:
    """Pack one block's fragments from all queues into sequences."""
    fragments = fragments.sort_by([("turn", "ascending"), ("position", "ascending")])
    first_window = fragments["block"][0].as_py() * settings.block_windows
    allocations = np.array(
        list(mixture.fill(first_window, first_window + settings.block_windows))
    )
    token_buffer, byte_bounds = to_utf8_buffer(fragments["ids"])

    # In the concatenated queues, a piece starts at every fragment boundary and every round-robin turn boundary.
    fragment_bounds = byte_bounds // id_type.itemsize
    turn_bounds = sizes_to_offsets(allocations.T.ravel())
    piece_bounds = np.union1d(fragment_bounds, turn_bounds)
    turn_idx = np.searchsorted(turn_bounds, piece_bounds[:-1], "right") - 1
    turn_dst_offsets = (
        sizes_to_offsets(allocations.ravel())[:-1].reshape(allocations.shape).T.ravel()
    )
    dst_offsets = turn_dst_offsets[turn_idx] + piece_bounds[:-1] - turn_bounds[turn_idx]
    order = np.argsort(dst_offsets)
    src_offsets = piece_bounds[order]
    lengths = np.diff(piece_bounds)[order]
    dst_offsets = dst_offsets[order]

    fragment_idx = np.searchsorted(fragment_bounds, src_offsets, "right") - 1
    pieces = take(fragments, fragment_idx, "doc_id", "source", "doc_tokens") | {
        "start": fragments["start"].to_numpy()[fragment_idx]
        + src_offsets
        - fragment_bounds[fragment_idx],
        "length": lengths,
        "offset": dst_offsets % settings.window,
    }
    sizes = allocations.sum(axis=1)
    padded_sizes = np.where(np.bitwise_count(sizes) == 1, sizes, settings.window)
    ids = np.full(padded_sizes.sum(), settings.pad_id, "<u4")
    packed_buffer, _ = to_utf8_buffer(
        to_binary_array(np.frombuffer(token_buffer, id_type), piece_bounds).take(order)
    )
    ids[: sizes.sum()] = np.frombuffer(packed_buffer, id_type)
    return {
        "sequence_id": first_window + np.arange(len(allocations)),
        "n_tokens": sizes,
        "token_ids": to_binary_array(ids, sizes_to_offsets(padded_sizes)),
        "pieces": to_list_array(
            pa.record_batch(pieces).to_struct_array(),
            np.searchsorted(dst_offsets, sizes_to_offsets(sizes)),
        ),
    }
