"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi ne ru ta shi po wen da".split(),
    "bb": "örg ätz sch un bel frü ich gen krä mpf".split(),
    "cc": "жи ра ло ств ни ко ва ще ту мя".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """text_hash found found_id found_hash fields position positions line key size node source_ start stop spans
    queue bucket lot ids item words features label spared n""".split() + [
    "a.b",
    "a`b",
]


def random_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, n_words, lang))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return edited or words


def documents(spark: SparkSession, records) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted `lang` and `source` values default to null."""
    return table(
        spark, DOCUMENTS_SCHEMA, [(*record, None, None)[:4] for record in records]
    ).coalesce(3)


def table_with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], F.lit("mine"))
    )


def assert_conflicting_columns_preserved(result: list) -> None:
    assert all(row[name] == "mine" for row in result for name in CONFLICTING_COLUMNS)
