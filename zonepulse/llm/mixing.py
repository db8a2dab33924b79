"""Mix sources to target weights with Pareto order sampling (Rosen, 1997), using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.functions.parsing import finite_or_null
from zonepulse.llm.tables import unique_column_name, keep, with_prefix_sum
from zonepulse.operators.ordering import with_position

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix with `volume` times the corpus word count and at most `max_copies` copies of any document.

    The part of a source's target that full copies do not cover is sampled. Inclusion probability is proportional to a
    document's word count raised to `length_bias`, so 0 gives uniform sampling. The sample size is fixed in advance as
    the expected number of `words` or `documents`. `words` meets the target to within half a document, while
    `documents` meets it only on average.
    """

    volume: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    sample_size_in: str = "words"
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.length_bias, self.max_copies - 1) < 0:
            raise ValueError(
                "volume and length_bias must not be negative, and max_copies must be at least 1"
            )
        if self.sample_size_in not in ("words", "documents"):
            raise ValueError("sample_size_in must be 'words' or 'documents'")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with the null source last."""
    sources = keep(
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", F.isnull("source"))
    )
    indexed, _ = with_position(sources, ["unnamed", "source"], "place")
    return indexed.select(
        "source",
        nested_literal(list(cycle), "array<double>")[F.col("place") % len(cycle)].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of copies of each row of `docs` in the mix, given a `weight` for each `source`.

    The word budget is split across sources by weight. Any shortfall caused by `max_copies` is redistributed to the
    other sources. The output columns are `doc_id`, `source`, `size` (in words), `source_size`, `target` (per source),
    `inclusion` (probability of an extra copy), `copies` and `taken` (words contributed). Sampling depends only on the
    seed and the input rows.

    A null source is treated as a regular source. Sources without a positive finite weight contribute nothing, and
    multiple weights for a source are summed. Null and blank texts have zero words and zero copies; other texts are
    counted in full. Rows with the same id, text and source are sampled together, null ids are valid, and rank ties are
    broken by id. Other columns are ignored, and empty input gives an empty plan.
    """
    plan = _sample_copy_counts(docs, weights, settings).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    output_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "unit.doc_id",
        "unit.source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
        output_words,
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Upsample or downsample documents so that each source's share of the words matches its weight.

    Each row appears the number of times given by `plan_mix`. The output has the same columns as the input.
    """
    key_col = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    # The plan grows with the corpus. A shuffle hash join avoids sorting the texts.
    plan = (
        _sample_copy_counts(docs, weights, settings)
        .filter("copies > 0")
        .select("unit", "copies")
        .hint("shuffle_hash")
    )
    joined = docs.withColumn(key_col, _document_key()).join(
        plan.toDF(key_col, copies_col), key_col
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _document_key() -> Column:
    """Build the document join key. Wrapping the columns in a struct makes the join null-safe."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
        F.col("source").cast("string").alias("source"),
    )


def _source_key(source_col: str) -> Column:
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("origin")


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute `copies` for each distinct document key (`unit`). Texts are read once, and only their sizes are shuffled."""
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(_document_key().alias("unit"), word_count.alias("size"))
    units = keep(
        doc_sizes.groupBy("unit", "size")
        .agg(F.count("*").alias("n_rows"))
        .select("*", _source_key("unit.source"))
    )
    length_counts = keep(
        units.groupBy("origin", "size").agg(F.sum("n_rows").alias("n_rows"))
    )
    designs = keep(
        _compute_sampling_designs(
            length_counts,
            _compute_source_targets(length_counts, weights, settings),
            settings,
        )
    )

    ranked = units.join(designs, "origin").withColumn(
        "inclusion", _inclusion_probability(settings)
    )
    ranked = ranked.withColumn(
        "rank",
        _pareto_rank(F.xxhash64(F.lit(settings.seed), "unit"), F.col("inclusion")),
    )
    # Bucket the prefix sum by rank range so that no single task sorts an entire source.
    ranked = ranked.withColumn(
        "bucket", F.floor(F.col("rank") * F.sqrt("source_rows") / 8)
    )
    measure = _sampling_measure(settings)
    cumulative = with_prefix_sum(ranked, "origin", ["rank", "unit"], measure)
    is_sampled = (F.col("inclusion") > 0) & (
        F.col("position") + measure / 2 < F.col("sample_size")
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return cumulative.withColumn("copies", copies)


def _pareto_rank(row_hash: Column, inclusion: Column) -> Column:
    """Return the log ratio of random odds to inclusion odds. Probability 1 ranks first, and probability 0 last."""
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    sentinel_log_odds = F.when(inclusion > 0, 1000.0).otherwise(-1000.0)
    return F.log(uniform / (1 - uniform)) - F.coalesce(
        F.log(F.try_divide(inclusion, 1 - inclusion)), sentinel_log_odds
    )


def _words() -> Column:
    return F.col("n_rows") * F.col("size")


def _sampling_measure(settings: MixSettings) -> Column:
    return _words() if settings.sample_size_in == "words" else F.col("n_rows")


def _sampling_priority(settings: MixSettings) -> Column:
    return F.when(
        F.col("size") > 0, F.pow("size", float(settings.length_bias))
    ).otherwise(0.0)


def _inclusion_probability(settings: MixSettings) -> Column:
    return F.least(F.col("scale") * _sampling_priority(settings), F.lit(1.0))


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `target` by water-filling: raise words per unit weight until no more sources hit their cap."""
    parsed_weights = weights.select(
        _source_key("source"),
        finite_or_null(F.col("weight").cast("double")).alias("weight"),
    )
    totals = length_counts.groupBy("origin").agg(
        F.sum(_words()).alias("source_size"), F.sum("n_rows").alias("source_rows")
    )
    source_weights = (
        parsed_weights.filter("weight > 0")
        .groupBy("origin")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = keep(
        totals.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    weight = F.col("weight")
    capacity = F.col("source_size") * settings.max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = F.sum("source_size") * settings.volume - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, capacity)).drop(
                "weight"
            )
        level = next_level


def _compute_sampling_designs(
    length_counts: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `whole_copies`, `scale` (from priority to inclusion probability) and `sample_size`.

    Probabilities are capped at 1, which raises the scale for shorter documents. Each candidate length cutoff for the
    cap gives a lower bound on the scale, and the largest bound is exact. The windows stay small: they hold one row
    per distinct length, and n distinct lengths require about n^2/2 words.
    """
    whole_copies = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    source_window = Window.partitionBy("origin")
    running_window = source_window.orderBy("size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    guaranteed_words = F.col("source_size") * (whole_copies + 1) - F.sum(_words()).over(
        running_window
    )
    candidate_scale = F.try_divide(
        F.col("target") - guaranteed_words,
        F.sum(_words() * _sampling_priority(settings)).over(running_window),
    )
    return (
        length_counts.join(targets, "origin")
        .withColumn("scale", F.greatest(candidate_scale, F.lit(0.0)))
        .withColumn("scale", F.max("scale").over(source_window))
        # A running sum fixes the summation order, which makes the floating-point result reproducible.
        .withColumn(
            "sample_size",
            F.sum(_inclusion_probability(settings) * _sampling_measure(settings)).over(
                running_window
            ),
        )
        .groupBy(*targets.columns, "scale")
        .agg(F.max("sample_size").alias("sample_size"))
        .withColumn("whole_copies", whole_copies)
    )
