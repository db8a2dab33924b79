"""Named reports that run the corpus operators on a folder of `<name>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    licenses,
    lines,
    mixing,
    neighbours,
    packing,
    quality,
    substrings,
)
from zonepulse.llm.tables import read_table

# A document is dropped only if it is clearly more likely to be low quality than not.
QUALITY_THRESHOLD = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Folds are deterministic, and a null id belongs to none."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    model = quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and return word counts and text digests."""
    cleaned_df = substrings.remove_repeated_spans(
        read_table(spark, folder, "documents"), min_words=50, separator=" "
    )
    return cleaned_df.select("doc_id", "n_words", "n_removed", _text_digest())


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def conversation_digests(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return digests of each conversation's turns and loss targets, as read back from its formatted windows."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return chat.compute_round_trip_digests(
        chat.format_conversations(
            turns.unionByName(extra_turns) if extra_turns else turns
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences that each match its source mix, and return each piece's location."""
    return packing.sequence_pieces(
        packing.pack_sequences(read_table(spark, folder, "documents"))
    ).drop("token_ids")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    settings = jaccard.JoinSettings(shingle_words=4, threshold=0.85)
    groups = jaccard.near_duplicate_groups(
        read_table(spark, folder, "documents"), settings
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "similarity", "leaks"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from the profiles for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, 3)
    predictions_df = language.fit_profiles(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines found in three or more documents from all but the last, and return counts and text digests."""
    cleaned_df = lines.drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", _text_digest())


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence families that each document declares, and the paragraphs that declare them."""
    docs = read_table(spark, folder, "documents")
    return (
        licenses.fit_license_model(docs)
        .scan(docs)
        .select("doc_id", "license", "licenses", "notices")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1, 2, 3]))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )
