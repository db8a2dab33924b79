"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is materialized.

All stages but the last preserve the input columns, including extra columns with any name. They process texts of any
length without truncation, treat duplicate rows identically, and return an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.decontamination import drop_contaminated
from zonepulse.llm.jaccard import drop_near_duplicates
from zonepulse.llm.language import fit_profiles
from zonepulse.llm.lines import drop_repeated_lines
from zonepulse.llm.packing import pack_sequences, sequence_pieces
from zonepulse.llm.tables import keep, read_table, apply_with_passthrough

log = logging.getLogger(__name__)

# Below this score, almost none of a text's frequent character n-grams match a known language.
MIN_LANGUAGE_SCORE = 0.05


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in one of the corpus's languages, and fill in `lang` where it is null.

    Null texts, texts without letters and texts in an unknown script are dropped. Ties are broken by language name.
    If no document has a `lang` label, no script can be ruled out, so every text containing a letter is kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.grams:
        log.warning(
            "No text has a language to learn from, so only texts without letters are rejected"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))

    def filter_and_fill_language(df: DataFrame) -> DataFrame:
        identified_df = profiles.identify(df).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
        return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return apply_with_passthrough(docs, ["text", "lang"], filter_and_fill_language)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from the texts, and update `n_chars` if the column exists.

    Documents left blank by the removal are dropped; those that were already blank are kept. If several rows tie for
    the last `doc_id` containing a line, all of them keep the line.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        # Filter with explode: a plain filter would be pushed below the line removal, which would then run twice.
        should_keep = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
        return drop_repeated_lines(df).select(
            "*", F.explode(F.when(should_keep, F.array(F.lit(0))))
        )

    cleaned_df = apply_with_passthrough(docs, ["doc_id", "text"], deduplicate_lines)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group linked by at least 80% Jaccard similarity on five-word shingles.

    Rows that tie for a group's first `doc_id` are all kept, as are blank texts.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item from the `benchmark` table in `sf_dir`.

    The alignment threshold is inclusive, and blank texts never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including blank ones, into 2,048-token sequences. Return one row per piece, with its token ids.

    Ties between sources of equal size are broken by name, and duplicate rows are packed consecutively.
    """
    return sequence_pieces(pack_sequences(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each result is written as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
