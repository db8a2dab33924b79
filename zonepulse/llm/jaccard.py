"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Spark reduces the corpus to small groups of candidate sets (tiles), using filters with no false negatives:

1. Deduplication: documents with identical shingle sets become one node.
2. Pruning: a node is dropped if too many of its shingles are unique to it.
3. Prefix filtering and blocking: two similar sets share one of their rarest shingles. Each such shingle maps to a
   block keyed by the most typical node containing it, so a cluster of near-duplicates is compared in a few blocks
   rather than once per shingle.
4. Chunking: large blocks are split into chunks of bounded size. Cross-chunk pairs are first filtered by size and
   compact sketches, and a full set is fetched only for the tiles in which it still has a candidate match.

Within a tile, a T-occurrence search of the inverted lists finds the sets that reach the required overlap.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.components import connected_components, relabel
from zonepulse.llm.occurrence import InvertedIndex, required_overlap
from zonepulse.llm.sketches import Sketches, build_parity_sketches
from zonepulse.llm.tables import (
    TEXT_KEY,
    Stage,
    explode_salts,
    keep,
    select_keyed_texts,
    hash_salt,
    salt_bucket_count,
    split_candidate_docs,
    anti_join_findings,
    workspace,
)
from zonepulse.llm.tasks import Columns, map_groups, map_texts, take, records_to_columns
from zonepulse.llm.text import (
    sizes_to_offsets,
    hash_ngrams,
    to_list_array,
    mix64,
    find_run_starts,
    split_words,
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_TILE_KEY = ["block", "chunk", "party"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles span `shingle_words` words and are compared by
    64-bit hash; a shorter text yields a single shingle of all its words. A chunk is capped at roughly `chunk_sets`
    sets or `chunk_shingles` shingles, and the sketches of `screen_chunks` chunks are filtered in one batch. These
    three settings bound task memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_sets: int = 128
    chunk_shingles: int = 500_000
    screen_chunks: int = 32

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a similarity exactly equal to it is a match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `text_hash`, `n_shingles` and `component_id`, the minimum id in the
    component. Pairs already known to be connected are skipped, so the cost of a large cluster of near-duplicates
    is roughly linear in its size.

    Null and blank texts have no shingles and match nothing. Rows with a null id are excluded from matching and get
    a null component. Rows that share an id are each grouped by their own text. Texts are never truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    with workspace(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, settings, stage)
        nodes = join.nodes.withColumn("component", F.col("node"))
        for labels in join.labellings():
            nodes = relabel(nodes, "component", labels)
        nodes = stage(nodes.select(*_DIGEST_COLUMNS, "component", "doc_id"))
        component_ids = stage(
            nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        labelled = join.members.join(
            nodes.drop("doc_id").join(component_ids, "component"),
            _DIGEST_COLUMNS,
            "left",
        )
        component_id = F.when(
            F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id")
        )
        return keep(
            labelled.select(
                *TEXT_KEY,
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each of the `near_duplicate_groups`, with all its columns.

    Rows with a null id or no words are retained, as are duplicate rows of a retained document.
    """
    return anti_join_findings(
        docs, near_duplicate_groups(docs, settings).filter("component_id < doc_id")
    )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their sets.

    A set is represented by its minimum `doc_id`. The first DataFrame has `left_id <= right_id` and `similarity`;
    the second has `doc_id` and `representative_id`. Rows with a null id or no words are excluded from both. Prefer
    `near_duplicate_groups` unless the pairs themselves are needed, since near-duplicates produce many pairs.
    """
    with workspace(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, settings, stage)
        pairs = join.all_links()
        for endpoint in "ab":
            pairs = relabel(
                pairs, endpoint, join.nodes.withColumnRenamed("doc_id", "component")
            )
        id_columns = F.least("a", "b").alias("left_id"), F.greatest("a", "b").alias(
            "right_id"
        )
        representatives = join.nodes.select(
            *_DIGEST_COLUMNS, F.col("doc_id").alias("representative_id")
        )
        members = join.members.filter(F.isnotnull("doc_id")).join(
            representatives, _DIGEST_COLUMNS
        )
        return keep(pairs.select(*id_columns, "similarity")), keep(
            members.select("doc_id", "representative_id")
        )


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other similar or identical rows, to the members from `similar_pairs`.

    Rows with identical sets are counted by group size without generating pairs. Each id must map to a single text.
    """
    group_sizes = keep(
        members.groupBy("representative_id").agg(F.count("*").alias("n_members"))
    )
    id_columns = "left_id", "right_id"
    symmetric_pairs = (
        pairs.select(*id_columns)
        .union(pairs.select(*id_columns[::-1]))
        .toDF("own_id", "representative_id")
    )
    match_counts = symmetric_pairs.join(group_sizes, "representative_id").select(
        "own_id", "n_members"
    )
    link_counts = group_sizes.withColumn("n_members", F.col("n_members") - 1).union(
        match_counts
    )
    totals = keep(
        link_counts.groupBy("representative_id").agg(
            F.sum("n_members").alias("n_links")
        )
    )
    return members.join(totals, "representative_id").select(*members.columns, "n_links")


class _SimilarityJoin:
    """Materialized stages of a similarity join: `members` (rows), `nodes` (distinct sets) and their chunked blocks."""

    def __init__(self, docs: DataFrame, settings: JoinSettings, stage: Stage):
        self._settings, self._stage = settings, stage
        texts = select_keyed_texts(docs)
        schema = "doc_id bigint, text_hash bigint, digest_high bigint, digest_low bigint, size bigint"
        summaries = map_texts(
            texts,
            partial(_summarize_sets, settings=settings),
            f"{schema}, sample array<bigint>",
        )
        self.members = stage(summaries)
        first = F.min(F.struct(*TEXT_KEY, "size")).alias("first")
        distinct = (
            self.members.filter("doc_id IS NOT NULL AND size > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(first)
        )
        self.nodes = stage(
            distinct.select(
                *_DIGEST_COLUMNS,
                "first.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        candidates = stage(self._screened())
        candidate_texts = (
            split_candidate_docs(texts, candidates)[0]
            .join(candidates, TEXT_KEY)
            .dropDuplicates(TEXT_KEY)
        )
        schema = "node bigint, size bigint, oddness double, shingles array<bigint>, sketch array<bigint>"
        self._sets = stage(
            map_texts(
                candidate_texts,
                partial(_build_sets_and_sketches, settings=settings),
                schema,
            )
        )
        self._chunked = stage(self._into_chunks(stage(self._block_entries())))

    def _is_enough(self, overlap: Column) -> Column:
        ratio = self._settings.ratio
        return (
            overlap.cast("bigint") * ratio.denominator
            >= F.col("size") * ratio.numerator
        )

    def _screened(self) -> DataFrame:
        """Return the nodes that may share enough shingles with the rest of the corpus to have a match.

        Shingles are sampled by their own hash, so a shingle found in only one sample occurs in only one set.
        """
        sampled = self.members.select(*TEXT_KEY, "sample").join(self.nodes, TEXT_KEY)
        postings = sampled.select("node", F.explode("sample").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("node"), F.max("node").alias("last")
        )
        unique_counts = (
            shingle_stats.filter("node = last")
            .groupBy("node")
            .agg(F.count("*").alias("n_own"))
        )
        node_stats = self.nodes.join(unique_counts, "node", "left").fillna({"n_own": 0})
        uniqueness_score = F.col("n_own") + F.col("digest_high") / 2.0**64
        candidates = node_stats.filter(self._is_enough(F.col("size") - F.col("n_own")))
        return candidates.select(
            *TEXT_KEY, "node", "size", uniqueness_score.alias("oddness")
        )

    def _block_entries(self) -> DataFrame:
        """Assign nodes to blocks by prefix filtering.

        `reach` is an upper bound on a node's overlap with any set whose rarest shared shingle maps to that block.
        """
        postings = self._sets.select(
            "node", "size", "oddness", F.explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min_by("node", "oddness").alias("block")
        )
        shared_postings = postings.join(
            self._stage(shingle_stats.filter("n > 1")), "shingle"
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
        )
        prefix_postings = shared_postings.withColumn("reach", max_overlap).filter(
            self._is_enough(F.col("reach"))
        )
        return prefix_postings.groupBy("node", "size", "block").agg(
            F.max("reach").cast("bigint").alias("reach")
        )

    def _n_chunks(self) -> Column:
        by_sets = salt_bucket_count(F.count("*"), self._settings.chunk_sets)
        return F.greatest(
            by_sets,
            F.least(
                salt_bucket_count(F.sum("size"), self._settings.chunk_shingles),
                F.count("*"),
            ),
        )

    def _into_chunks(self, entries: DataFrame) -> DataFrame:
        """Hash-partition each block into chunks, dropping nodes that cannot match even its smallest set."""
        ratio = self._settings.ratio
        block_stats = entries.groupBy("block").agg(
            F.count("*").alias("n"),
            F.min("size").alias("smallest"),
            self._n_chunks().alias("n_chunks"),
        )
        scaled_min_overlap = ratio.numerator * (F.col("size") + F.col("smallest"))
        with_stats = entries.join(self._stage(block_stats.filter("n > 1")), "block")
        candidates = with_stats.filter(
            F.col("reach") * (ratio.numerator + ratio.denominator) >= scaled_min_overlap
        )
        return candidates.select(
            "block",
            "node",
            "size",
            "reach",
            "n_chunks",
            hash_salt("n_chunks", "node").alias("chunk"),
        )

    def _search(
        self,
        tiles: DataFrame,
        keys: list[str],
        kernel,
        schema: str = "a bigint, b bigint",
    ) -> DataFrame:
        with_shingles = tiles.select(*keys, "node", "label").join(
            self._sets.select("node", "shingles"), "node"
        )
        return map_groups(
            with_shingles, keys, partial(kernel, threshold=self._settings.ratio), schema
        )

    def _across_chunks(
        self, entries: DataFrame, only_spanning: bool = False
    ) -> DataFrame:
        """Build tiles pairing each probe node (`is_stray`) with all differently labelled candidates in its block.

        Probe nodes are salted into buckets (`party`) of bounded size. With `only_spanning`, generate just enough
        pairs to connect the same labels, assuming that every candidate pair is a match.
        """
        chunks_per_batch = self._settings.screen_chunks
        probes = entries.filter("is_stray")
        bucket_counts = self._stage(
            probes.groupBy("block").agg(self._n_chunks().alias("n_parties"))
        )
        with_sketches = entries.join(bucket_counts, "block").join(
            self._sets.select("node", "sketch"), "node"
        )

        def replicate(
            rows: DataFrame,
            bucket: Column,
            batch_col: str,
            other_batch_col: str,
            other_count_col: str,
        ) -> DataFrame:
            bucketed = rows.withColumns(
                {"part": bucket, batch_col: F.floor(bucket / chunks_per_batch)}
            )
            return bucketed.withColumn(
                other_batch_col,
                explode_salts(
                    salt_bucket_count(F.col(other_count_col), chunks_per_batch)
                ),
            )

        build_side = replicate(
            with_sketches, F.col("chunk"), "chunks", "parties", "n_parties"
        )
        probe_side = replicate(
            with_sketches.filter("is_stray"),
            hash_salt("n_parties", "node"),
            "parties",
            "chunks",
            "n_chunks",
        )
        batches = build_side.withColumn("visits", F.lit(False)).unionByName(
            probe_side.withColumn("visits", F.lit(True))
        )
        find_tiles = partial(
            _find_candidate_tiles, settings=self._settings, only_spanning=only_spanning
        )
        schema = "block bigint, chunk bigint, party bigint, node bigint, label bigint"
        return self._stage(
            map_groups(batches, ["block", "chunks", "parties"], find_tiles, schema)
        )

    def labellings(self) -> list[DataFrame]:
        """Return label mappings that, applied in order, give connected nodes the same label.

        Each chunk is first searched together with its block's centre (the node used as the block key), which
        connects a cluster of near-duplicates. Only nodes still disconnected from the centre then probe the other
        chunks: first for a few spanning links, then for all remaining links between different labels.
        """
        chunked = self._chunked.withColumn("label", F.col("node"))
        entries = chunked.filter("n_chunks > 1").withColumn("centre", F.col("block"))
        centres = entries.selectExpr(
            "block", "chunk", "block AS node", "block AS label"
        ).distinct()
        tiles = chunked.unionByName(centres, allowMissingColumns=True)
        mappings = [
            connected_components(
                self._search(tiles, ["block", "chunk"], _spanning_links), self._stage
            )
        ]
        if entries.isEmpty():
            return mappings
        for only_spanning in (True, False):
            relabelled = relabel(
                relabel(entries, "centre", mappings[-1]), "label", mappings[-1]
            )
            entries = self._stage(
                relabelled.withColumn("is_stray", F.col("label") != F.col("centre"))
            )
            if (
                entries.filter("is_stray").isEmpty()
                or (tiles := self._across_chunks(entries, only_spanning)).isEmpty()
            ):
                break
            mappings.append(
                connected_components(
                    self._search(tiles, _TILE_KEY, _spanning_links), self._stage
                )
            )
            entries = entries.join(tiles.select("block").distinct(), "block")
        return mappings

    def all_links(self) -> DataFrame:
        tiles = self._across_chunks(
            self._chunked.withColumns({"label": F.col("node"), "is_stray": F.lit(True)})
        )
        return self._search(
            tiles, _TILE_KEY, _all_links, "a bigint, b bigint, similarity double"
        ).distinct()


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the offsets that delimit the texts."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, shingle_words)
    multisets = [
        (
            np.sort(ngrams[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else hash_ngrams(hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]
    shingles = np.concatenate(multisets)
    sizes = list(map(len, multisets))
    distinct_indices = find_run_starts(
        np.repeat(np.arange(len(multisets)), sizes), shingles
    )
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, sizes_to_offsets(sizes)
    )


def _summarize_sets(rows: pa.RecordBatch, settings: JoinSettings) -> Columns:
    """Compute each set's size, 128-bit digest and shingle sample.

    The sampling rate is twice the fraction of shingles that a matching set may lack.
    """
    shingles, offsets = shingle_sets(rows["text"], settings.shingle_words)
    mixed_hashes = mix64(shingles)
    sample_indices = np.flatnonzero(
        (mixed_hashes & 1023) < 2 * 1024 * (1 - settings.threshold)
    )
    return {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "digest_high": np.diff(sizes_to_offsets(mixed_hashes)[offsets]),
        "digest_low": np.diff(sizes_to_offsets(mix64(mixed_hashes))[offsets]),
        "size": np.diff(offsets),
        "sample": to_list_array(
            shingles[sample_indices], np.searchsorted(sample_indices, offsets)
        ),
    }


def _build_sets_and_sketches(rows: pa.RecordBatch, settings: JoinSettings) -> Columns:
    sets = shingle_sets(rows["text"], settings.shingle_words)
    passthrough = {name: rows[name] for name in ("node", "size", "oddness")}
    return passthrough | {
        "shingles": to_list_array(*sets),
        "sketch": build_parity_sketches(*sets),
    }


def _find_candidate_tiles(
    rows: pa.RecordBatch, settings: JoinSettings, only_spanning: bool
) -> Columns:
    """Assign probe-side and build-side nodes to tiles, pruning pairs by size, overlap bound and sketch."""
    node, size, max_overlap, bucket, label, is_probe, is_disconnected = (
        rows[name].to_numpy(zero_copy_only=False, writable=True)
        for name in ("node", "size", "reach", "part", "label", "visits", "is_stray")
    )
    ratio = settings.ratio
    chunks_per_batch = settings.screen_chunks
    sketches = Sketches(rows["sketch"])
    build = np.flatnonzero(~is_probe)
    tile_mask = np.zeros((rows.num_rows, chunks_per_batch), bool)
    for probe in np.flatnonzero(is_probe):
        # Disconnected nodes appear on both sides, so compare each such pair in one direction only.
        candidates = build[
            (label[build] != label[probe])
            & (~is_disconnected[build] | (node[build] < node[probe]))
        ]
        min_overlap = required_overlap(size[candidates] + size[probe], ratio)
        can_match = (
            np.minimum(max_overlap[candidates], max_overlap[probe]) >= min_overlap
        )
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        slack = (
            size[candidates]
            + size[probe]
            - 2 * min_overlap
            - sketches.least_differences(probe, candidates)
        )
        candidates = candidates[slack >= 0]
        slack = slack[slack >= 0]
        if only_spanning and len(candidates):
            ranked_candidates = candidates[np.lexsort((node[candidates], -slack))]
            labels_to_merge, first_indices = np.unique(
                label[ranked_candidates], return_index=True
            )
            candidates = ranked_candidates[first_indices]
            label[np.isin(label, labels_to_merge)] = label[probe]
        tile_mask[probe, bucket[candidates] % chunks_per_batch] = tile_mask[
            candidates, bucket[probe] % chunks_per_batch
        ] = True
    member, bucket_offset = np.nonzero(tile_mask)
    return take(rows, member, "block", "node", "label") | {
        "chunk": np.where(
            is_probe[member],
            rows["chunks"][0].as_py() * chunks_per_batch + bucket_offset,
            bucket[member],
        ),
        "party": np.where(
            is_probe[member],
            bucket[member],
            rows["parties"][0].as_py() * chunks_per_batch + bucket_offset,
        ),
    }


def _build_tile_index(tile: pa.RecordBatch) -> tuple[InvertedIndex, np.ndarray]:
    """Return an inverted index of a tile's distinct nodes, and their labels.

    Sets are sorted by ascending size, which raises the required overlap.
    """
    _, rows = np.unique(tile["node"].to_numpy(), return_index=True)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    rows = rows[np.argsort(sizes[rows], stable=True)]
    selected = take(tile, rows, "shingles", "label")
    return (
        InvertedIndex(selected["shingles"].flatten().to_numpy(), sizes[rows]),
        selected["label"].to_numpy(),
    )


def _spanning_links(tile: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Link each label to the minimum label of its connected component within the tile."""
    index, labels = _build_tile_index(tile)
    components = labels.copy()
    for query in range(len(labels) - 1):
        if matches := index.similar(query, threshold, components != components[query]):
            labels_to_merge = components[[query, *(other for other, _ in matches)]]
            components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return {"a": labels[labels != components], "b": components[labels != components]}


def _all_links(tile: pa.RecordBatch, threshold: Fraction) -> Columns:
    index, labels = _build_tile_index(tile)
    candidate_mask = np.ones(len(labels), bool)
    links = [
        (labels[query], labels[other], similarity)
        for query in range(len(labels) - 1)
        for other, similarity in index.similar(query, threshold, candidate_mask)
    ]
    return records_to_columns(links, "a", "b", "similarity")
