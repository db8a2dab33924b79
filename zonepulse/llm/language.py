"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.tasks import Columns, annotate, map_texts, broadcast_model
from zonepulse.llm.text import sizes_to_offsets, concat_ranges, find_run_starts

UNDETERMINED = "und"

# An n-gram of up to three characters is packed into one integer that preserves lexicographic order. Every letter
# fits in 18 bits, which leaves the ten high bits for the row index within a batch slice.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_SPACE = ord(" ")

_COUNTED_AT_ONCE = 2**20

# Cardinality limit: a column with more distinct values than there are languages cannot hold language labels.
_MAX_LANGUAGES = 8192

# N-grams in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams of each language, in descending order of frequency."""

    size: int
    grams: dict[str, list[int]]

    def identify(self, docs: DataFrame, min_score: float = 0.0) -> DataFrame:
        """Add `lang_pred` and `score` to every row, replacing any columns with those names. Only `text` is read.

        The out-of-place distance sums the rank differences between the text's most frequent n-grams and a language
        profile, with a penalty of `size` for each n-gram missing from the profile. The nearest language is chosen,
        with ties broken by name. `score` ranges from 1 (identical rankings) to 0 (no overlap). Texts are never
        truncated.

        `lang_pred` is `und` if the score is below `min_score`. It is also `und`, with score 0, if the text is null
        or has no letters, or if there are no profiles. Duplicate rows get identical predictions, and empty input
        gives an empty result.
        """
        lookup = broadcast_model(docs.sparkSession, _RankLookup(self))
        return annotate(
            docs,
            lambda texts: lookup.value.nearest(texts, min_score),
            "lang_pred string, score double",
        )


def fit_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Fit an n-gram profile for each `lang` from all its texts. Rows with a null language or no letters are ignored.

    N-grams are one to three characters of a lowercased, space-padded word. Frequency ties are broken alphabetically,
    and rows are not deduplicated. Only the top `size` n-grams per language are collected to the driver.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    batch_counts = map_texts(
        labelled, _count_by_language, "lang string, gram bigint, n bigint"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = (
        batch_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", rank.alias("rank"), "gram")
    )
    top_ngrams = (
        ranked.filter(F.col("rank") <= size).limit(_MAX_LANGUAGES * size + 1).toArrow()
    )
    if top_ngrams.num_rows > _MAX_LANGUAGES * size:
        raise ValueError(
            f"The column lang has over {_MAX_LANGUAGES} values, so it cannot hold languages"
        )
    ngrams_by_language = defaultdict(list)
    for row in top_ngrams.sort_by(
        [("lang", "ascending"), ("rank", "ascending")]
    ).to_pylist():
        ngrams_by_language[row["lang"]].append(row["gram"])
    return LanguageProfiles(size, dict(ngrams_by_language))


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct n-grams with their counts, sorted by group and n-gram.

    Counting uses about 100 bytes per character, so very long texts are processed in chunks.
    """
    padded = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    joined = "".join(padded)
    offsets = sizes_to_offsets(list(map(len, padded)))

    def count_chunk(start: int) -> _NgramCounts:
        stop = start + _COUNTED_AT_ONCE + 2
        keys = _extract_sorted_ngrams(
            joined[start:stop],
            np.repeat(groups.astype(np.uint64), np.diff(offsets.clip(start, stop))),
        )
        run_starts = find_run_starts(keys)
        return keys[run_starts], np.diff(run_starts, append=len(keys))

    keys, counts = reduce(
        _merge_counts, map(count_chunk, range(0, len(joined), _COUNTED_AT_ONCE))
    )
    return (
        (keys >> _GRAM_BITS).view(np.int64),
        (keys & 2**_GRAM_BITS - 1).view(np.int64),
        counts,
    )


def _extract_sorted_ngrams(chunk: str, groups: np.ndarray) -> np.ndarray:
    """Return sorted, packed (group, n-gram) keys for the n-grams that start within a chunk.

    An n-gram may extend up to two characters into the next chunk.
    """
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.int64)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(distinct_points[-1] + 1, np.uint64)
    letter_lookup[distinct_points] = [
        point if chr(point).isalpha() else _SPACE for point in distinct_points.tolist()
    ]
    letters = letter_lookup[code_points]
    is_letter = letters != _SPACE
    unigrams = groups << _GRAM_BITS | letters << 2 * _LETTER_BITS
    bigrams = unigrams[:-1] | letters[1:] << _LETTER_BITS
    trigrams = bigrams[:-1] | letters[2:]
    ngrams_and_masks = (
        (unigrams, is_letter),
        (bigrams, is_letter[:-1] | is_letter[1:]),
        (trigrams, is_letter[1:-1]),
    )
    keys = np.concatenate(
        [
            ngrams[:_COUNTED_AT_ONCE][mask[:_COUNTED_AT_ONCE]]
            for ngrams, mask in ngrams_and_masks
        ]
    )
    keys.sort()
    return keys


def _merge_counts(left: _NgramCounts, right: _NgramCounts) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(left, right))
    order = np.argsort(keys, stable=True)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_by_language(rows: pa.RecordBatch) -> Columns:
    languages = rows["lang"].dictionary_encode()
    language_indices, ngrams, counts = _count_ngrams(
        rows["text"], languages.indices.to_numpy()
    )
    return {
        "lang": languages.dictionary.take(language_indices),
        "gram": ngrams,
        "n": counts,
    }


class _RankLookup:
    """Language profiles indexed for vectorized n-gram rank lookups."""

    def __init__(self, profiles: LanguageProfiles):
        self.size = profiles.size
        self.names = sorted(profiles.grams)
        # The last slot is a sentinel for out-of-vocabulary n-grams.
        self.known = np.unique(
            [
                *(ngram for ngrams in profiles.grams.values() for ngram in ngrams),
                2**_GRAM_BITS,
            ]
        )
        self.slots = [
            np.searchsorted(self.known, profiles.grams[name]) for name in self.names
        ]

    def nearest(self, texts: pa.Array, min_score: float) -> Columns:
        row, ngram, count = _count_ngrams(texts, np.arange(len(texts)))
        offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        sizes = np.minimum(np.diff(offsets), self.size)
        top_indices = np.argsort((row << 40) - count, stable=True)[
            concat_ranges(offsets[:-1], sizes)
        ]
        row = row[top_indices]
        ngram = ngram[top_indices]
        rank = concat_ranges(np.zeros_like(sizes), sizes)
        slot = np.searchsorted(self.known, ngram)
        slot[self.known[slot] != ngram] = -1

        max_distance = sizes * self.size
        distances = []
        for slots in self.slots:
            profile_ranks = np.full(len(self.known), 2 * self.size)
            profile_ranks[slots] = np.arange(len(slots))
            distances.append(
                np.bincount(
                    row,
                    np.minimum(abs(profile_ranks[slot] - rank), self.size),
                    len(texts),
                )
            )
        distances = np.array([*distances, max_distance])
        score = (max_distance - distances.min(axis=0)) / np.maximum(max_distance, 1)
        language_indices = np.where(
            (sizes > 0) & (score >= min_score),
            distances.argmin(axis=0),
            len(self.names),
        )
        return {
            "lang_pred": pa.array([*self.names, UNDETERMINED]).take(language_indices),
            "score": score,
        }
