"""CLI for the corpus operators. Each command reads Parquet tables, runs with default settings and writes one table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonepulse.llm.chat import format_conversations
from zonepulse.llm.decontamination import drop_contaminated, find_leaks
from zonepulse.llm.jaccard import count_links, drop_near_duplicates, similar_pairs
from zonepulse.llm.language import fit_profiles
from zonepulse.llm.licenses import fit_license_model
from zonepulse.llm.lines import drop_repeated_lines
from zonepulse.llm.mixing import mix_sources, plan_mix
from zonepulse.llm.neighbours import build_index
from zonepulse.llm.packing import pack_sequences
from zonepulse.llm.quality import fit_quality_model
from zonepulse.llm.repair import repair_conversations
from zonepulse.llm.substrings import remove_repeated_spans
from zonepulse.llm.whitening import fit_whitener
from zonepulse.session import start_session
from zonepulse.sources.tables import read_parquet, write_parquet


def _score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a quality classifier trained on the labelled documents."""
    return fit_quality_model(docs, labels).score(docs)


def _identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Identify each document's language, using profiles fitted to the examples."""
    return fit_profiles(examples).identify(docs)


def _scan_licenses(docs: DataFrame) -> DataFrame:
    """List the licences declared in each document."""
    return fit_license_model(docs).scan(docs)


def _count_links(docs: DataFrame) -> DataFrame:
    """Count the exact and near duplicates of each document that has an id and at least one word."""
    return count_links(*similar_pairs(docs))


def _find_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Find each query's nearest neighbours by maximum inner product."""
    return build_index(vectors).search(queries)


def _repair_chats(turns: DataFrame) -> DataFrame:
    """Apply minimum-cost edits so that each conversation alternates between user and assistant."""
    return repair_conversations(turns).turns()


def _audit_chats(turns: DataFrame) -> DataFrame:
    """Report each conversation's validation errors, with the cost and edits of its minimum-cost repair."""
    return repair_conversations(turns).report()


def _whiten(vectors: DataFrame) -> DataFrame:
    """Add every vector's leading principal components, scaled to unit variance."""
    return fit_whitener(vectors).transform(vectors)


COMMANDS = {
    "quality": _score_quality,
    "languages": _identify_languages,
    "licenses": _scan_licenses,
    "lines": drop_repeated_lines,
    "spans": remove_repeated_spans,
    "near-duplicates": drop_near_duplicates,
    "links": _count_links,
    "leaks": find_leaks,
    "decontaminate": drop_contaminated,
    "neighbours": _find_neighbours,
    "whiten": _whiten,
    "audit-chats": _audit_chats,
    "repair-chats": _repair_chats,
    "chats": format_conversations,
    "plan-mix": plan_mix,
    "mix": mix_sources,
    "pack": pack_sequences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="zonepulse.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        description = inspect.getdoc(operator)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(operator=operator)
        for param in inspect.signature(operator).parameters.values():
            if param.annotation is DataFrame:
                subparser.add_argument(
                    f"--{param.name}", required=True, nargs="+", metavar="PATH"
                )
        subparser.add_argument("--out", required=True, help="the path to publish")
    args = vars(parser.parse_args(argv))
    operator, output_path, spark = (
        args.pop("operator"),
        args.pop("out"),
        spark or start_session(),
    )
    write_parquet(
        operator(
            **{table: read_parquet(spark, paths) for table, paths in args.items()}
        ),
        output_path,
    )
