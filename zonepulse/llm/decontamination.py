"""Detect benchmark items in training documents: rare n-grams seed candidates, and local alignment scores them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.bloom import BloomFilter
from zonepulse.llm.tables import (
    TEXT_KEY,
    Stage,
    keep,
    select_keyed_texts,
    join_findings,
    anti_join_findings,
    workspace,
)
from zonepulse.llm.tasks import (
    Columns,
    arrow_schema,
    map_texts,
    broadcast_model,
    take,
    to_batch,
    records_to_columns,
)
from zonepulse.llm.text import (
    Words,
    sizes_to_offsets,
    hash_ngrams,
    to_list_array,
    mix64,
    split_normalized_words,
    concat_ranges,
    find_run_starts,
)

# Alignment scoring: a matching word adds MATCH. A substitution, insertion or deletion subtracts PENALTY.
MATCH, PENALTY = 2, 1

# Matches one character from a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# The offsets of a seed's words, relative to its first word.
SeedPattern = tuple[int, ...]


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and seed selection settings for contamination detection.

    Alignment scores are divided by `MATCH` to give an equivalent number of matching words. This must reach
    `min_words`, and either `min_similarity` of the item's length or `sure_words`, which catches excerpts of long
    items. An item shorter than `min_words` must match in full. N-grams of `instruction_words` words shared by at
    least `instruction_items` distinct items are treated as instruction boilerplate, so an item's remaining words must
    pass the same test. To bound the cost, items are aligned in chunks of `part_words` words with 50% overlap, and the
    chunk alignments are then chained.

    Seeds are n-grams of `seed_words` words, either contiguous or skipping one word before the last, so they tolerate
    dense edits. A seed is selected if at most `template_items` items contain it and its probability under the corpus's
    unigram frequencies is below `2 ** -rare_bits`, or implies less than one occurrence in the corpus. The rarest
    quarter of an item's seeds is always selected. Rarity is not based on n-gram counts, since the most heavily leaked
    items would then look common.
    """

    min_similarity: float = 0.5
    min_words: int = 5
    sure_words: int = 20
    instruction_words: int = 8
    instruction_items: int = 3
    seed_words: int = 3
    rare_bits: float = 28
    template_items: int = 16
    part_words: int = 512

    def __post_init__(self):
        if self.seed_words < 1 or self.part_words < 2 * max(
            self.seed_words, self.min_words, self.sure_words
        ):
            raise ValueError(
                "seed_words must be positive, and half of part_words must hold a seed and a sure match"
            )

    def words_needed(self, item_size: int) -> float:
        """Return the minimum alignment score, in matching words, for an item of `item_size` words."""
        return min(
            max(min(self.min_similarity * item_size, self.sure_words), self.min_words),
            item_size,
        )

    def patterns(self, item_size: int) -> list[SeedPattern]:
        """Return the seed patterns for an item of `item_size` words."""
        contiguous = tuple(range(min(self.seed_words, item_size)))
        return (
            [contiguous, (*contiguous[:-1], self.seed_words)]
            if item_size > self.seed_words > 1
            else [contiguous]
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) it contains, with the best local alignment.

    The columns are `doc_id`, `text_hash`, `item_id`, `similarity` (1 for a full match) and the word offsets `start`
    and `stop` in the document; ties go to the earliest match. Case and punctuation are ignored, and in scripts without
    spaces each character counts as a word. Null and empty texts never match, duplicate rows are reported once, and
    null ids are preserved. Texts and items are never truncated. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as stage:
        items = stage(_tokenize_benchmark_items(benchmark, settings))
        seeds = stage(
            _select_rare_seeds(items, *_word_surprisals(texts, items, stage), settings)
        )
        item_sizes = [
            size for (size,) in items.select(F.size("item_words")).distinct().collect()
        ]
        patterns = sorted(
            {
                pattern
                for size in item_sizes or [1]
                for pattern in settings.patterns(size)
            }
        )
        reach = 2 * max(item_sizes, default=1)
        extract_passages = partial(
            _extract_seed_passages,
            seeds=_broadcast_bloom_filter(seeds, "seed"),
            patterns=patterns,
            reach=reach,
        )
        schema = "doc_id bigint, text_hash bigint, origin int, words array<bigint>"
        passages = stage(
            map_texts(
                texts,
                extract_passages,
                f"{schema}, hits array<struct<seed: bigint, position: int>>",
            )
        )
        alignments = _align_candidates(
            _find_candidates(passages, seeds).join(
                _with_instruction_offsets(items, settings), "item"
            ),
            settings,
        )
        best = F.max(
            F.struct(
                "similarity", (-F.col("start")).alias("earliness"), "start", "stop"
            )
        ).alias("best")
        leaks = (
            _chain_alignments(alignments, settings)
            .groupBy(*TEXT_KEY, "item_id")
            .agg(best)
        )
        return keep(
            leaks.select(
                *TEXT_KEY, "item_id", "best.similarity", "best.start", "best.stop"
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Annotate every input row with the results of `find_leaks`, replacing any columns of the same names.

    `contaminated` is true if the row matches a benchmark item, `leaks` lists the matches, and `similarity` is their
    maximum similarity, or 0 if there are none.
    """
    sorted_leaks = F.sort_array(
        F.collect_list(F.struct("item_id", "similarity", "start", "stop"))
    )
    findings = (
        find_leaks(docs, benchmark, settings)
        .groupBy(*TEXT_KEY)
        .agg(sorted_leaks.alias("leaks"))
    )
    joined, leaks_col = join_findings(docs, findings, "leaks")
    return joined.withColumns(
        {
            "contaminated": F.isnotnull(leaks_col),
            "similarity": F.coalesce(
                F.array_max(F.col(leaks_col)["similarity"]), F.lit(0.0)
            ),
            "leaks": F.coalesce(leaks_col, F.array()),
        }
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a benchmark item, preserving all columns."""
    return anti_join_findings(docs, find_leaks(docs, benchmark, settings))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end offsets in the item and the passage.

    Only one row of the scoring matrix is stored. Horizontal gaps reduce to a running maximum, so rows are vectorized.
    """
    gap_penalties = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = 0, 0, 0
    for item_stop, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -PENALTY), row[1:] - PENALTY
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        if row[passage_stop := row.argmax()] > best[0]:
            best = int(row[passage_stop]), item_stop, int(passage_stop)
    return best


def _broadcast_bloom_filter(rows: DataFrame, column: str) -> Broadcast:
    """Broadcast a Bloom filter sparse enough to probe with every corpus word. A later join removes false positives."""
    return broadcast_model(
        rows.sparkSession, BloomFilter(rows.select(column), bits_per_hash=4096)
    )


def _words(texts: pa.Array) -> Words:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def _seed_hashes(hashes: np.ndarray, pattern: SeedPattern) -> np.ndarray:
    """Hash the seed starting at each position. The gap is not hashed, so seeds also match across an inserted word."""
    n_seeds = max(len(hashes) - pattern[-1], 0)
    return reduce(
        lambda acc, x: mix64(acc) + x,
        (hashes[offset : offset + n_seeds] for offset in pattern),
    )


def _tokenize_benchmark_items(
    benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Split benchmark rows into overlapping chunks and hash their words, seeds and instruction-length n-grams.

    `item` identifies a chunk, `whole` identifies its source row, and `skipped` is its word offset in that row.
    """
    schema = """whole struct<item_id: bigint, text_hash: bigint, size: int>, skipped int,
        item_words array<bigint>, grams array<struct<seed: bigint, places: array<int>>>, stretches array<bigint>"""

    def iter_chunks(item_id: int | None, text_hash: int, hashes: np.ndarray):
        last_start = max(len(hashes) - settings.part_words, 0)
        for start in [*range(0, last_start, settings.part_words // 2), last_start]:
            chunk = hashes[start : start + settings.part_words]
            ngrams = [
                (seed, [position + offset for offset in pattern])
                for pattern in settings.patterns(len(chunk))
                for position, seed in enumerate(_seed_hashes(chunk, pattern).tolist())
            ]
            yield (item_id, text_hash, len(hashes)), start, chunk, ngrams, hash_ngrams(
                chunk, settings.instruction_words
            )

    def tokenize_batch(rows: pa.RecordBatch) -> Columns:
        words = _words(rows["text"])
        records = zip(
            rows["item_id"].to_pylist(),
            rows["hash"].to_pylist(),
            np.split(words.hashes(), words.bounds[1:-1]),
        )
        chunks = [
            chunk
            for *key, hashes in records
            if len(hashes)
            for chunk in iter_chunks(*key, hashes)
        ]
        return records_to_columns(
            chunks, "whole", "skipped", "item_words", "grams", "stretches"
        )

    rows = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    items = map_texts(
        rows.withColumn("hash", F.xxhash64("text")), tokenize_batch, schema
    )
    return items.withColumn("item", F.xxhash64("whole", "skipped"))


def _with_instruction_offsets(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Add `instructions`: the start offsets of n-grams that an item shares with many others, or null if none."""
    ngrams = items.select(
        "item", "whole.text_hash", F.posexplode("stretches").alias("place", "stretch")
    )
    item_counts = ngrams.groupBy("stretch").agg(
        F.count_distinct("text_hash").alias("n")
    )
    shared_ngrams = ngrams.join(
        item_counts.filter(F.col("n") >= settings.instruction_items), "stretch"
    )
    instruction_offsets = shared_ngrams.groupBy("item").agg(
        F.collect_list("place").alias("instructions")
    )
    return items.drop("grams", "stretches").join(instruction_offsets, "item", "left")


def _word_surprisals(
    texts: DataFrame, items: DataFrame, stage: Stage
) -> tuple[DataFrame, int]:
    """Return each item word's surprisal (`item`, `place`, `bits`) in the corpus, and the corpus word count."""
    item_words = items.select("item", F.posexplode("item_words").alias("place", "word"))
    word_filter = _broadcast_bloom_filter(item_words, "word")

    def count_words(rows: pa.RecordBatch) -> Columns:
        hashes = _words(rows["text"]).hashes()
        hashes.sort()
        starts = find_run_starts(hashes)
        hits = word_filter.value.passing(hashes[starts])
        words = hashes[starts[hits]]
        counts = np.diff(starts, append=len(hashes))[hits]
        return {
            "word": [*words.tolist(), None],
            "n": np.append(counts, len(hashes) - counts.sum()),
        }

    counts = stage(
        map_texts(texts.select("text"), count_words, "word bigint, n bigint")
        .groupBy("word")
        .sum("n")
    )
    counts = counts.toDF("word", "n")
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    surprisal = F.log2((n_words + 1) / (F.coalesce("n", F.lit(0)) + 1))
    return (
        item_words.join(counts, "word", "left").select(
            "item", "place", surprisal.alias("bits")
        ),
        n_words,
    )


def _select_rare_seeds(
    items: DataFrame, surprisals: DataFrame, n_words: int, settings: LeakSettings
) -> DataFrame:
    item_surprisals = surprisals.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "bits"))).alias("word")
    )
    seed_surprisal = F.aggregate(
        "places",
        F.lit(0.0),
        lambda acc, position: acc + F.col("word")[position]["bits"],
    )
    ngrams = (
        items.join(item_surprisals, "item")
        .select(
            "item", F.size("item_words").alias("item_size"), "word", F.inline("grams")
        )
        .select(
            "item",
            "item_size",
            "seed",
            F.col("places")[0].alias("place"),
            seed_surprisal.alias("bits"),
        )
    )
    items_by_seed = items.select("item", F.explode("grams.seed").alias("seed")).groupBy(
        "seed"
    )
    scored = ngrams.join(
        items_by_seed.agg(
            (F.count_distinct("item") > settings.template_items).alias("is_template")
        ),
        "seed",
    )
    rarity_rank = F.percent_rank().over(
        Window.partitionBy("item").orderBy("is_template", F.desc("bits"))
    )
    is_rare = ~F.col("is_template") & (
        F.col("bits") >= min(settings.rare_bits, n_words.bit_length())
    )
    selected = scored.withColumn("standing", rarity_rank).filter(
        is_rare | (F.col("standing") <= 0.25)
    )
    return selected.select("seed", "item", "item_size", "place")


def _extract_seed_passages(
    rows: pa.RecordBatch, seeds: Broadcast, patterns: Sequence[SeedPattern], reach: int
) -> Columns:
    """Extract the words within `reach` of Bloom filter hits. Hits in one bucket of `reach` words share a passage."""
    words = _words(rows["text"])
    hashes, pattern_hits = words.hashes(), []
    for pattern in patterns:
        ngrams = _seed_hashes(hashes, pattern)
        hits = seeds.value.passing(ngrams)
        row_indices = np.searchsorted(words.bounds, hits, "right") - 1
        pattern_hits.append(
            np.stack([hits, row_indices, ngrams[hits]])[
                :, hits + pattern[-1] < words.bounds[row_indices + 1]
            ]
        )
    hits, row_indices, ngrams = np.unique(np.hstack(pattern_hits), axis=1)
    positions = hits - words.bounds[row_indices]
    run_starts = find_run_starts(row_indices, positions // reach)
    hit_offsets = np.append(run_starts, len(hits))
    row_indices = row_indices[run_starts]
    starts = np.maximum(hits[run_starts] - reach, words.bounds[row_indices])
    sizes = (
        np.minimum(hits[hit_offsets[1:] - 1] + reach, words.bounds[row_indices + 1])
        - starts
    )
    return take(rows, row_indices, *TEXT_KEY) | {
        "origin": starts - words.bounds[row_indices],
        "words": to_list_array(
            hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ),
        "hits": to_list_array(
            pa.StructArray.from_arrays([ngrams, positions], ["seed", "position"]),
            hit_offsets,
        ),
    }


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join passages to items on seed, and slice out each item's expected span, padded by its length on both sides."""
    passage_key = [*TEXT_KEY, "origin"]
    keyed_passages = passages.withColumn("passage", F.struct(*passage_key))
    hits = keyed_passages.select("passage", F.inline("hits")).join(seeds, "seed")
    expected_start = F.col("position") - F.col("place")
    search_spans = hits.groupBy("passage", "item").agg(
        F.min(expected_start - F.col("item_size")).alias("start"),
        F.max(expected_start + 2 * F.col("item_size")).alias("stop"),
    )
    start = F.greatest("start", "origin")
    words = F.slice("words", start - F.col("origin") + 1, F.col("stop") - start)
    return search_spans.join(keyed_passages, "passage").select(
        *TEXT_KEY, "item", start.alias("origin"), words.alias("words")
    )


def _find_copy_alignment(
    passage: np.ndarray,
    item: np.ndarray,
    content_mask: np.ndarray,
    settings: LeakSettings,
) -> tuple | None:
    """Return the best alignment's score in words and its item and passage spans, or None if below the threshold."""
    n_content = int(content_mask.sum())
    # A few content words are weak evidence without the surrounding instruction.
    threshold = settings.words_needed(
        n_content if n_content >= 2 * settings.min_words else len(item)
    )
    if np.isin(item, passage).sum() < threshold:
        return None
    score, item_stop, stop = smith_waterman(item, passage)
    if score / MATCH < threshold:
        return None
    # Align the content words separately only if the score is too low after subtracting every instruction word.
    content_threshold = settings.words_needed(n_content)
    needs_realignment = score / MATCH - (len(item) - n_content) < content_threshold
    if (
        needs_realignment
        and smith_waterman(item[content_mask], passage)[0] / MATCH < content_threshold
    ):
        return None
    _, item_length, length = smith_waterman(
        item[:item_stop][::-1], passage[:stop][::-1]
    )
    return score / MATCH, item_stop - item_length, item_stop, stop - length, stop


def _align_candidates(candidates: DataFrame, settings: LeakSettings) -> DataFrame:
    passthrough_cols = [*TEXT_KEY, "whole", "skipped", "origin"]
    alignment_fields = (
        "worth double, item_start int, item_stop int, start int, stop int"
    )
    schema = ", ".join(
        [*map(" ".join, candidates.select(passthrough_cols).dtypes), alignment_fields]
    )
    output_schema = arrow_schema(schema)

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = []
        for row_index, instruction_offsets in enumerate(
            batch["instructions"].to_pylist()
        ):
            item, passage = (
                batch[name][row_index].values.to_numpy()
                for name in ("item_words", "words")
            )
            content_mask = np.ones(len(item), bool)
            for offset in instruction_offsets or ():
                content_mask[offset : offset + settings.instruction_words] = False
            if alignment := _find_copy_alignment(passage, item, content_mask, settings):
                matches.append((row_index, *alignment))
        columns = records_to_columns(
            matches, "row", *output_schema.names[len(passthrough_cols) :]
        )
        return to_batch(
            columns | take(batch, columns["row"], *passthrough_cols), output_schema
        )

    offset_cols = {
        "item_start": "skipped",
        "item_stop": "skipped",
        "start": "origin",
        "stop": "origin",
    }
    alignments = candidates.mapInArrow(
        lambda batches: map(align_batch, batches), schema
    )
    return alignments.withColumns(
        {
            name: F.col(name) + F.col(offset_col)
            for name, offset_col in offset_cols.items()
        }
    )


def _chain_alignments(alignments: DataFrame, settings: LeakSettings) -> DataFrame:
    """Chain the best alignments of an item's chunks where they are consecutive in the document. Overlaps count once."""
    span_cols = "start", "stop", "item_start", "item_stop"
    best = F.max(
        F.struct("worth", (-F.col("start")).alias("earliness"), *span_cols)
    ).alias("best")
    best_per_chunk = (
        alignments.repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY, "whole", "skipped")
        .agg(best)
        .select("*", "best.*")
    )
    window = Window.partitionBy(*TEXT_KEY, "whole").orderBy("skipped")
    start, stop, item_start, item_stop = map(F.col, span_cols)
    extends_chain = start.between(
        F.lag(start).over(window), F.lag(stop).over(window) + settings.part_words
    )
    covered_stop = F.greatest(
        item_start,
        F.when(extends_chain, F.least(F.lag(item_stop).over(window), item_stop)),
    )
    score_gain = F.col("worth") * (item_stop - covered_stop) / (item_stop - item_start)
    scored = best_per_chunk.withColumns(
        {"gain": score_gain, "is_new": ~extends_chain.eqNullSafe(True)}
    )
    chains = scored.withColumn("chain", F.count_if("is_new").over(window)).groupBy(
        *TEXT_KEY, "whole", "chain"
    )
    similarity = (F.sum("gain") / F.col("whole.size")).alias("similarity")
    return chains.agg(
        similarity, F.min(start).alias("start"), F.max(stop).alias("stop")
    ).select("*", "whole.item_id")
