"""Exact substring deduplication: use suffix automata to remove long passages that occur in an earlier document.

Matching every document against every shard of a corpus would take quadratic time, so fingerprints first select the
passages to index in each shard and route later passages to the relevant shard. Fingerprints have no false negatives
and only generate candidates: the automata verify matches on the actual words.
"""

import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from zonepulse.llm.automaton import SuffixAutomaton
from zonepulse.llm.tables import (
    TEXT_KEY,
    Stage,
    explode_salts,
    keep,
    select_keyed_texts,
    hash_salt,
    salt_bucket_count,
    split_candidate_docs,
    join_findings,
    workspace,
)
from zonepulse.llm.tasks import (
    Columns,
    annotate,
    arrow_schema,
    map_groups,
    map_texts,
    to_single_batch,
    take,
    to_batch,
    records_to_columns,
)
from zonepulse.llm.text import (
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    sliding_reduce,
    split_words,
)
from zonepulse.operators.frames import union_tables

_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, stop int"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    separator: str | None = None,
    shard_words: int = 50_000,
    wave_bytes: int | None = 8 * 2**20,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Spans are matched against the original
    input, so the earliest document keeps a passage, and repeats within one document are retained. The remaining text
    keeps its formatting, unless a `separator` is given to join its words. Every input row is returned with its `text`
    cleaned, plus `n_words` (before cleaning), `n_removed` and `removed_spans` (half-open word ranges), which overwrite
    existing columns with those names.

    Shards hold about `shard_words` words. An automaton's size is linear in its text, and the automata are broadcast
    in sequential waves that each cover about `wave_bytes` of text. With `None`, nothing is broadcast: all shards are
    shuffled at once to the tasks that need them, which suits a corpus that would need very many waves.

    A null text has no words and stays null. Rows that share a `doc_id` do not affect each other, and rows with a null
    id are excluded from matching. Texts of any length are read in full, and empty input gives an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with workspace(docs.sparkSession) as stage:
        passages_df = stage(
            _find_candidate_passages(
                select_keyed_texts(docs).filter(F.isnotnull("doc_id")), min_words, stage
            )
        )
        spans_df = _find_matching_spans(
            passages_df, min_words, shard_words, wave_bytes, stage
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
        findings_df = keep(spans_df.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans")))
    candidates_df, unmatched_df = split_candidate_docs(docs, findings_df)
    joined_df, spans_col = join_findings(candidates_df, findings_df, "spans")
    joined_df = joined_df.union(unmatched_df.withColumn(spans_col, F.lit(None)))
    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"
    return annotate(
        joined_df, partial(_remove_spans, separator=separator), schema, spans_col
    ).drop(spans_col)


def _find_candidate_passages(
    texts: DataFrame, min_words: int, stage: Stage
) -> DataFrame:
    """Return candidate duplicate passages, each with the `source` document to compare it to, plus the source passages.

    Identical windows of `min_words` words share an anchor, so only segments whose anchor occurs in multiple documents
    matter. A segment that occurs in full in an earlier document is routed to that document. Individual windows are
    looked up only for the first occurrence of a segment whose anchor also appears in segments with different content,
    which happens near edits and passage boundaries.
    """
    schema = f"{_SPAN_SCHEMA}, anchor bigint, content bigint"
    segments_df = stage(
        map_texts(texts, partial(_build_anchor_segments, min_words=min_words), schema)
    )
    anchors_df = segments_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.min("content") < F.max("content")).alias("varies"),
    )
    shared_df = stage(segments_df.join(stage(anchors_df.filter("is_shared")), "anchor"))
    with_source_df = shared_df.join(
        stage(_find_source_docs(shared_df, "content")), "content", "left"
    )
    needs_window_lookup = F.col("varies") & (
        F.coalesce("source", "doc_id") == F.col("doc_id")
    )
    route = F.struct("source", "start", "stop")
    doc_routes_df = with_source_df.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.when(F.isnotnull("source"), route)).alias("routes"),
        F.collect_set(F.when(needs_window_lookup, F.struct("start", "stop"))).alias(
            "open_segments"
        ),
    )
    doc_routes_df = stage(doc_routes_df)
    candidates_df = stage(
        split_candidate_docs(texts, doc_routes_df)[0].join(doc_routes_df, TEXT_KEY)
    )

    unresolved_df = candidates_df.filter(F.size("open_segments") > 0).drop("routes")
    windows_df = stage(
        map_texts(
            unresolved_df,
            partial(_extract_windows, min_words=min_words),
            f"{_SPAN_SCHEMA}, content bigint",
        )
    )
    shared_windows_df = windows_df.join(
        stage(_find_source_docs(windows_df, "content")), "content"
    )
    window_routes_df = shared_windows_df.groupBy(*TEXT_KEY).agg(
        F.collect_set(route).alias("further")
    )
    routes = F.concat("routes", F.coalesce("further", F.array()))
    routed_df = candidates_df.join(window_routes_df, TEXT_KEY, "left").select(
        *TEXT_KEY, "text", routes.alias("routes")
    )
    return map_texts(
        routed_df.filter(F.size("routes") > 0),
        _extract_passages,
        f"{_SPAN_SCHEMA}, source bigint, text binary",
    )


def _find_source_docs(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in multiple documents, with the smallest `doc_id` as `source`."""
    id_ranges_df = rows.groupBy(key).agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
    )
    return id_ranges_df.filter(F.col("source") < F.col("last")).drop("last")


def _build_anchor_segments(rows: pa.RecordBatch, min_words: int) -> Columns:
    """Group consecutive windows into segments by anchor (minimizer): the minimum hash of a window's shorter n-grams."""
    words = split_words(rows["text"])
    hashes = words.hashes()
    window_starts, row = words.gram_starts(min_words)
    anchor_words = max(min_words // 3, 1)
    anchor = sliding_reduce(
        hash_ngrams(hashes, anchor_words), min_words - anchor_words + 1, np.minimum
    )[window_starts]
    run_starts = find_run_starts(row, anchor)
    start = window_starts[run_starts] - words.bounds[row[run_starts]]
    return take(rows, row[run_starts], *TEXT_KEY) | {
        "start": start,
        "stop": start + np.diff(run_starts, append=len(window_starts)) + min_words - 1,
        "anchor": anchor[run_starts],
        "content": np.add.reduceat(
            hash_ngrams(hashes, min_words)[window_starts], run_starts
        ),
    }


def _flatten_struct_lists(column: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices and one array per requested field."""
    row_indices = np.repeat(np.arange(len(column)), pc.list_value_length(column))
    return [
        row_indices,
        *(column.flatten().field(name).to_numpy().astype(np.int64) for name in fields),
    ]


def _extract_windows(rows: pa.RecordBatch, min_words: int) -> Columns:
    words = split_words(rows["text"])
    row, start, stop = _flatten_struct_lists(rows["open_segments"], "start", "stop")
    n_windows = stop - start - min_words + 1
    row = np.repeat(row, n_windows)
    start = concat_ranges(start, n_windows)
    window_hashes = hash_ngrams(words.hashes(), min_words)[words.bounds[row] + start]
    return take(rows, row, *TEXT_KEY) | {
        "start": start,
        "stop": start + min_words,
        "content": window_hashes,
    }


def _extract_passages(rows: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping spans that share a source, and extract their text."""
    words = split_words(rows["text"])
    routes = _flatten_struct_lists(rows["routes"], "source", "start", "stop")
    order = np.lexsort(routes[::-1])
    merged = []
    for row, source, start, stop in zip(*(column[order].tolist() for column in routes)):
        if merged and merged[-1][:2] == [row, source] and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], stop)
        else:
            merged.append([row, source, start, stop])
    texts = [
        words.data[
            words.starts[words.bounds[row] + start] : words.stops[
                words.bounds[row] + stop - 1
            ]
        ]
        for row, _, start, stop in merged
    ]
    columns = records_to_columns(merged, "row", "source", "start", "stop")
    return columns | take(rows, columns["row"], *TEXT_KEY) | {"text": texts}


def _find_matching_spans(
    passages_df: DataFrame,
    min_words: int,
    shard_words: int,
    wave_bytes: int | None,
    stage: Stage,
) -> DataFrame:
    """Build an automaton per shard of source passages, and match later passages against their shard's automaton."""
    is_source = F.col("doc_id") == F.col("source")
    n_words = F.sum(F.col("stop") - F.col("start"))
    n_shards, n_bytes = (
        passages_df.filter(is_source)
        .agg(salt_bucket_count(n_words, shard_words), F.sum(F.length("text")))
        .first()
    )
    sharded_df = passages_df.withColumn("shard", hash_salt(F.lit(n_shards), "source"))
    if wave_bytes is None:
        sources_df = sharded_df.filter(is_source)
        probes_df = sharded_df.filter(~is_source)
        salt_counts_df = stage(
            probes_df.groupBy("shard").agg(
                salt_bucket_count(n_words, 4 * shard_words).alias("n_lanes")
            )
        )
        return _match_with_salting(probes_df, sources_df, salt_counts_df, min_words)
    n_waves = min((n_bytes or 0) // wave_bytes + 1, n_shards)
    # Range partitioning co-locates a shard's probes, but still splits those of a very common passage to avoid skew.
    n_partitions = max(n_shards, _get_shuffle_partitions(passages_df))
    with_wave_df = sharded_df.withColumn("wave", F.col("shard") % n_waves)
    staged_df = stage(
        with_wave_df.repartitionByRange(n_partitions, "wave", "shard", "doc_id"),
        partition_by="wave",
    )
    wave_dfs = (staged_df.filter(F.col("wave") == wave) for wave in range(n_waves))
    return union_tables(
        [
            _match_with_broadcast(wave_df, is_source, min_words, stage)
            for wave_df in wave_dfs
        ]
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition without AQE coalescing, since an automaton costs far more per byte than Spark assumes."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def _match_with_broadcast(
    wave_df: DataFrame, is_source: Column, min_words: int, stage: Stage
) -> DataFrame:
    """Build a wave's automata on the executors, broadcast them, and match the probe passages without shuffling them."""
    sources_df = _repartition_by_keys(wave_df.filter(is_source), "shard")
    probes_df = wave_df.filter(~is_source)

    def build_serialized_automaton(shard: pa.RecordBatch) -> Columns:
        return {
            "shard": shard["shard"][:1],
            "states": [zlib.compress(cloudpickle.dumps(_build_automaton(shard)), 1)],
        }

    automata = dict(
        map_groups(
            sources_df,
            ["shard"],
            build_serialized_automaton,
            "shard bigint, states binary",
        ).collect()
    )
    automata_bc = probes_df.sparkSession.sparkContext.broadcast(automata)
    output_schema = arrow_schema(_SPAN_SCHEMA)

    def match_partition(batches):
        get_automaton = lru_cache(1)(
            lambda shard: cloudpickle.loads(zlib.decompress(automata_bc.value[shard]))
        )
        return (
            to_batch(_match_passages(batch, get_automaton, min_words), output_schema)
            for batch in batches
        )

    spans_df = stage(
        probes_df.sortWithinPartitions("shard").mapInArrow(
            match_partition, _SPAN_SCHEMA
        )
    )
    automata_bc.destroy()
    return spans_df


def _match_with_salting(
    probes_df: DataFrame,
    sources_df: DataFrame,
    salt_counts_df: DataFrame,
    min_words: int,
) -> DataFrame:
    """Salt each shard's probes into buckets of bounded size, and match each bucket against a replica of the shard."""
    salted_df = probes_df.join(salt_counts_df, "shard").withColumn(
        "lane", hash_salt("n_lanes", "doc_id", "start")
    )
    replicated_df = sources_df.join(salt_counts_df, "shard").withColumn(
        "lane", explode_salts(F.col("n_lanes"))
    )
    output_schema = arrow_schema(_SPAN_SCHEMA)

    def group_by_salted_key(rows: DataFrame) -> GroupedData:
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        aliased_df = rows.select(*(F.col(name).alias(name) for name in rows.columns))
        return _repartition_by_keys(aliased_df, "shard", "lane").groupBy(
            "shard", "lane"
        )

    def match_group(probes: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(to_single_batch(shard))
        return pa.Table.from_batches(
            [
                to_batch(
                    _match_passages(
                        to_single_batch(probes), lambda _: automaton, min_words
                    ),
                    output_schema,
                )
            ]
        )

    return (
        group_by_salted_key(salted_df)
        .cogroup(group_by_salted_key(replicated_df))
        .applyInArrow(match_group, _SPAN_SCHEMA)
    )


def _build_automaton(shard: pa.RecordBatch) -> SuffixAutomaton:
    passages = sorted(set(zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist())))
    return SuffixAutomaton((doc_id, text.split()) for doc_id, text in passages)


def _match_passages(probes: pa.RecordBatch, get_automaton, min_words: int) -> Columns:
    spans = [
        (row, probe["start"] + start, probe["start"] + stop)
        for row, probe in enumerate(probes.to_pylist())
        for start, stop in get_automaton(probe["shard"]).maximal_spans(
            probe["text"].split(), probe["doc_id"], min_words
        )
    ]
    columns = records_to_columns(spans, "row", "start", "stop")
    return columns | take(probes, columns["row"], *TEXT_KEY)


def _remove_spans(
    texts: pa.Array, found: pa.ListArray, separator: str | None
) -> Columns:
    """Remove the sorted spans in `found` from each text, including each span's trailing whitespace."""
    words = split_words(texts)
    records = []
    text_start = 0
    for row, (text, spans) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), found.to_pylist())
    ):
        merged_spans = []
        for span in spans or ():
            if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
                merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
            else:
                merged_spans.append(span)
        cleaned_text = text
        if merged_spans:
            offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]] - text_start,
                len(text),
            )
            cut_points = [
                0,
                *(
                    offsets[position]
                    for span in merged_spans
                    for position in span.values()
                ),
                len(text),
            ]
            cleaned_text = b"".join(
                text[start:stop]
                for start, stop in zip(cut_points[::2], cut_points[1::2])
            )
        if cleaned_text and separator is not None:
            cleaned_text = separator.encode().join(cleaned_text.split())
        records.append(
            (
                cleaned_text,
                sum(span["stop"] - span["start"] for span in merged_spans),
                merged_spans,
            )
        )
        text_start += len(text or b"")
    return records_to_columns(records, "text", "n_removed", "removed_spans") | {
        "n_words": np.diff(words.bounds)
    }
