"""License notice detection: a paragraph classifier predicts a family, and template matching confirms it."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.decontamination import MATCH, smith_waterman
from zonepulse.llm.learning import (
    cross_entropy_gradient,
    optimize_with_adam,
    fit_temperature,
    softmax,
)
from zonepulse.llm.notices import (
    DENIAL_TEMPLATES,
    FAMILIES,
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    UNLISTED_LICENSES,
    LicenseFamily,
)
from zonepulse.llm.tasks import Columns, annotate, broadcast_model, records_to_columns
from zonepulse.llm.text import (
    sizes_to_offsets,
    hash_ngrams,
    split_normalized_words,
    concat_ranges,
    find_run_starts,
)
from zonepulse.operators.frames import sample_rows

UNKNOWN = "unknown"

# A paragraph ends at a blank line or with a line that ends a sentence, so line-wrapped notices are not split.
_PARAGRAPH_END = r"[.!?\n][ \t\r]*\n[ \t\r\n]*"

_SCAN_SCHEMA = """license string, licenses array<string>,
    notices array<struct<paragraph: int, family: string, probability: double, overlap: double, confirmed: boolean>>"""

_MAX_EXAMPLE_BYTES = 4000
_EXAMPLES_PER_FAMILY = 500
_VARIANTS_PER_SENTENCE = 60
_NOISE_WORDS = 60
_CALIBRATION_DIVISOR = 5
_WEIGHT_DECAY = 1e-5
_PREFILTER_MASK = 2**18 - 1

# Number of preceding words to include when classifying a match, since that is where a negation would appear.
_LEAD_WORDS = 3

# Placeholder in training examples for any word outside the notice vocabulary.
_OOV_TOKEN = "xxx"

_RIGHTS_RESERVED = "all rights reserved"


class _Notice(NamedTuple):
    paragraph: int
    family: str
    probability: float
    overlap: float
    confirmed: bool


class _TemplateMatch(NamedTuple):
    """The fraction of a template matched in order, the alignment score in words, and the matched text with context."""

    overlap: float
    worth: float
    stretch: str


class _Example(NamedTuple):
    text: str
    label: int
    wording: str


def _normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces."""
    words = split_normalized_words(pa.array(texts, pa.large_string()))
    decoded = [
        words.data[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    return [" ".join(decoded[start:stop]) for start, stop in pairwise(words.bounds)]


class _Templates:
    """Tokenized sentence and grant templates for each family. All aliases of a license map to a single token."""

    def __init__(self, families: Sequence[LicenseFamily]):
        self._named = {
            name: f"<{index}>"
            for index, family in enumerate(families)
            for name in _normalize_texts(family.names)
        }
        longest_first = sorted(
            [*self._named, *_normalize_texts(UNLISTED_LICENSES)], key=len, reverse=True
        )
        self._term = re.compile(rf"(?:{'|'.join(longest_first)})(?!\S)|\S+")
        grants = [
            " ^ " * ("^" in grant) + " {} ".join(_normalize_texts(grant.split("{}")))
            for grant in GRANT_TEMPLATES
        ]
        self._templates = [
            (index, template.format(f"<{index}>").split())
            for index, family in enumerate(families)
            for template in _normalize_texts(family.sentences)
            + grants * bool(family.names)
        ]

    def matches(self, paragraph: str) -> dict[int, _TemplateMatch]:
        """Return each family's best local alignment in a normalized paragraph. Grants must match the license name."""
        tokens = ["^", *self._term.findall(paragraph)]
        best_matches = {}
        canonical_tokens = [self._named.get(token, token) for token in tokens]
        token_set = set(canonical_tokens)
        token_hashes = np.array(list(map(hash, canonical_tokens)))
        for family, template in self._templates:
            name_token = f"<{family}>"
            if (name_token in template and name_token not in token_set) or 2 * len(
                token_set.intersection(template)
            ) < len(template):
                continue
            template_hashes = np.array(list(map(hash, template)))
            spans = [(0, len(tokens))]
            if name_token in template:
                n_after = template[::-1].index(name_token)
                positions = np.flatnonzero(token_hashes == hash(name_token))
                spans = [
                    (max(position - len(template), 0), position + n_after + 1)
                    for position in positions
                ]
            for start, stop in spans:
                score, template_end, end = smith_waterman(
                    template_hashes, token_hashes[start:stop]
                )
                if name_token not in template[template_end:]:
                    context_tokens = tokens[
                        max(start + end - template_end - _LEAD_WORDS, 1) : start + end
                    ]
                    context = " ".join(
                        token
                        for token in context_tokens
                        if self._named.get(token, name_token) == name_token
                    )
                    match = _TemplateMatch(
                        (score / MATCH - 1) / (len(template) - 1),
                        score / MATCH,
                        context,
                    )
                    best_matches[family] = max(match, best_matches.get(family, match))
        return best_matches


class _Features:
    """Sparse binary unigram and bigram features, with a vocabulary built from the given texts."""

    def __init__(self, texts: Sequence[str]):
        words = split_normalized_words(pa.array(texts))
        hashes = words.hashes()
        self._grams = np.union1d(
            hashes, hash_ngrams(hashes, 2)[words.gram_starts(2)[0]]
        )
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[self._grams & _PREFILTER_MASK] = True
        self.size = len(self._grams)

    def find(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct features in CSR layout: feature indices and row offsets."""
        words = split_normalized_words(paragraphs)
        hashes = words.hashes()
        flat_indices = []
        for n in 1, 2:
            ngrams = hash_ngrams(hashes, n)
            starts = np.flatnonzero(self._sieve[ngrams & _PREFILTER_MASK])
            feature = np.searchsorted(self._grams[:-1], ngrams[starts])
            row = np.searchsorted(words.bounds, starts, "right") - 1
            is_known = (self._grams[feature] == ngrams[starts]) & (
                starts + n <= words.bounds[row + 1]
            )
            flat_indices.append((row * self.size + feature)[is_known])
        flat_indices = np.sort(np.concatenate(flat_indices))
        row, feature = np.divmod(flat_indices[find_run_starts(flat_indices)], self.size)
        return feature, np.searchsorted(row, np.arange(len(paragraphs) + 1))


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression over `families`, the last of which is `unknown`."""

    families: list[str]
    templates: _Templates
    features: _Features
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each family for each paragraph."""
        return softmax(
            _logits(*self.features.find(paragraphs), self.weights, self.bias)
            / self.temperature
        )

    def claims(
        self, paragraph: str, predicted: int, min_overlap: float
    ) -> Iterator[tuple[str, float, _TemplateMatch]]:
        """Yield (family, probability, match) for the `predicted` family and any other that a template confirms.

        Confirmed matches are reclassified on their own text, since notices in the same paragraph would otherwise
        split the probability mass.
        """
        matches = {predicted: _TemplateMatch(0.0, 0.0, "")} | self.templates.matches(
            paragraph
        )
        for family, match in sorted(matches.items()):
            if family == predicted or match.overlap >= min_overlap:
                text = match.stretch if match.overlap >= min_overlap else paragraph
                yield self.families[family], self.probabilities(pa.array([text]))[
                    0, family
                ], match

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_overlap: float = 0.6
    ) -> DataFrame:
        """Classify each paragraph of `text` and add three columns, replacing any with the same names.

        `notices` lists the paragraphs (0-based) where a family reaches `min_probability`. A notice is `confirmed` if it
        matches at least `min_overlap` of one of that family's templates, in order. A paragraph with notices of several
        families is listed once per family. "All rights reserved" is ignored between a copyright line and an open license.
        `licenses` lists the confirmed families, sorted by name. `license` is the family with the most confirmed words in
        the whole text, with ties broken by earliest paragraph and then by name, or `unknown` if none is confirmed.

        Null and empty texts have no notices, and long texts are not truncated. Duplicate rows get identical
        results, and empty input gives empty output.
        """
        model = broadcast_model(docs.sparkSession, self)
        return annotate(
            docs,
            lambda texts: _scan(texts, model.value, min_probability, min_overlap),
            _SCAN_SCHEMA,
        )


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_paragraphs: int = 4000,
    seed: int = 0,
) -> LicenseModel:
    """Run `train_classifier` with at most `max_paragraphs` sampled paragraphs, of up to 4,000 bytes each, as prose.

    An empty corpus still produces a model.
    """
    return train_classifier(
        _sample_paragraphs(docs, max_paragraphs, seed), families, seed
    )


def train_classifier(
    prose: Sequence[str],
    families: Mapping[str, LicenseFamily] = FAMILIES,
    seed: int = 0,
) -> LicenseModel:
    """Train on each family's sentences (with word dropout) and grant templates, both alone and embedded in prose.

    Denials, mentions, grants of unlisted licenses, isolated words and the prose itself, excluding notice-like text,
    are labeled `unknown`. The temperature is fitted on a held-out fifth of the templates, using a model trained
    without them.
    """
    family_names = sorted(families)
    rng = np.random.default_rng(seed)
    sorted_families = [families[name] for name in family_names]
    if not sorted_families or not all(
        " " in sentence
        for family in sorted_families
        for sentence in _normalize_texts(family.sentences)
    ):
        raise ValueError(
            "There must be families, and each of their sentences must have two words"
        )
    templates = _Templates(sorted_families)
    prose = [
        text
        for text in _normalize_texts([*prose, ""])
        if all(m.overlap <= 0.5 for m in templates.matches(text).values())
    ]
    base_examples = list(_generate_examples(sorted_families, rng))
    features = _Features(
        [example.text for example in base_examples if _OOV_TOKEN not in example.text]
    )
    vocabulary = np.array(
        sorted(
            set(
                " ".join(
                    _normalize_texts([example.text for example in base_examples])
                ).split()
            )
        ),
        object,
    )

    def augment_text(text: str) -> str:
        """Add random noise and prose. Notice words and mentions are common in legal text and must not penalize a notice."""
        noise = [
            *vocabulary[rng.integers(len(vocabulary), size=rng.integers(_NOISE_WORDS))]
        ]
        noise.append(MENTION_TEMPLATES[rng.integers(len(MENTION_TEMPLATES))])
        text = f" {_OOV_TOKEN} ".join([text, *noise]) if rng.random() < 0.6 else text
        prefix, suffix = (
            prose[rng.integers(len(prose))] if rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    examples = [
        example._replace(text=augment_text(example.text)) for example in base_examples
    ]
    # Oversample negatives: most corpus paragraphs are prose, however small the sample, and many have no features.
    negatives = prose * (len(base_examples) // (2 * len(prose)) + 1) + [""] * (
        len(base_examples) // 2
    )
    examples += [_Example(text, len(sorted_families), "") for text in negatives]
    texts, labels, source_templates = zip(*examples)
    texts, labels = pa.array(texts, pa.large_string()), np.array(labels)
    is_holdout = np.isin(
        source_templates,
        [*GRANT_TEMPLATES, *DENIAL_TEMPLATES, *MENTION_TEMPLATES][
            ::_CALIBRATION_DIVISOR
        ],
    )

    def fit_subset(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = np.zeros((features.size, len(sorted_families) + 1))
        bias = np.zeros(len(sorted_families) + 1)
        _fit(weights, bias, *features.find(texts.filter(mask)), labels[mask], rng)
        return weights, bias

    temperature = fit_temperature(
        _logits(*features.find(texts.filter(is_holdout)), *fit_subset(~is_holdout)),
        labels[is_holdout],
    )
    return LicenseModel(
        [*family_names, UNKNOWN],
        templates,
        features,
        *fit_subset(np.ones_like(is_holdout)),
        temperature,
    )


def _sample_paragraphs(docs: DataFrame, max_paragraphs: int, seed: int) -> list[str]:
    """Sample documents and return one paragraph from each."""
    texts = docs.select(F.col("text").cast("string").alias("text")).withColumn(
        "lot", F.xxhash64("text")
    )
    sampled_hashes = sample_rows(
        texts.select("lot").distinct(), ["lot"], max_paragraphs, seed
    )
    eligible = F.filter(
        F.split("text", _PARAGRAPH_END),
        lambda part: F.octet_length(part) <= _MAX_EXAMPLE_BYTES,
    )
    selected = F.array_min(
        F.transform(
            eligible,
            lambda part: F.struct(F.xxhash64("lot", part), part.alias("paragraph")),
        )
    )
    sample = (
        texts.join(F.broadcast(sampled_hashes), "lot")
        .select(selected["paragraph"])
        .distinct()
        .collect()
    )
    return sorted({paragraph or "" for (paragraph,) in sample})


def _generate_examples(
    families: Sequence[LicenseFamily], rng: np.random.Generator
) -> Iterator[_Example]:
    unknown_label = len(families)

    def fill_templates(
        templates: Sequence[str], names: Sequence[str], label: int, count: int
    ) -> Iterator[_Example]:
        for index in range(count if names else 0):
            template = templates[index % len(templates)]
            yield _Example(
                template.format(names[rng.integers(len(names))]), label, template
            )

    yield from fill_templates(
        GRANT_TEMPLATES,
        [*UNLISTED_LICENSES, _OOV_TOKEN],
        unknown_label,
        _EXAMPLES_PER_FAMILY,
    )
    for label, family in enumerate(families):
        yield from fill_templates(
            GRANT_TEMPLATES, family.names, label, _EXAMPLES_PER_FAMILY
        )
        yield from fill_templates(
            [*DENIAL_TEMPLATES, *MENTION_TEMPLATES],
            family.names,
            unknown_label,
            _EXAMPLES_PER_FAMILY // 2,
        )
        for sentence in _normalize_texts(family.sentences) * _VARIANTS_PER_SENTENCE:
            words = sentence.split()
            masked = [word if rng.random() > 0.1 else _OOV_TOKEN for word in words]
            is_recognizable = 2 * len(
                set(pairwise(masked)) & set(pairwise(words))
            ) >= len(words)
            yield _Example(
                " ".join(masked) if is_recognizable else sentence, label, sentence
            )
            isolated_words = (
                f"{word} {_OOV_TOKEN}" for word in words if rng.random() < 0.5
            )
            negated = re.sub(r"\b(is|are)\b", r"\1 not", sentence, count=1)
            use_negated = negated != sentence and rng.random() < 0.3
            yield _Example(
                negated if use_negated else " ".join(isolated_words),
                unknown_label,
                sentence,
            )


def _logits(
    features: np.ndarray, offsets: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    logits = np.tile(bias, (len(offsets) - 1, 1))
    has_features = np.diff(offsets) > 0
    logits[has_features] += np.add.reduceat(
        weights[features], offsets[:-1][has_features]
    )
    return logits


def _fit(
    weights: np.ndarray,
    bias: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(labels), size=256)
        sizes = offsets[batch + 1] - offsets[batch]
        batch_features = features[concat_ranges(offsets[batch], sizes)]
        errors = cross_entropy_gradient(
            _logits(batch_features, sizes_to_offsets(sizes), weights, bias),
            labels[batch],
        )
        gradient = _WEIGHT_DECAY * weights
        np.add.at(gradient, batch_features, np.repeat(errors, sizes, axis=0))
        return [gradient, errors.sum(axis=0)]

    optimize_with_adam([weights, bias], compute_gradients, steps=1000, rate=0.1)


def _scan(
    texts: pa.Array, model: LicenseModel, min_probability: float, min_overlap: float
) -> Columns:
    paragraphs = pc.split_pattern_regex(texts.fill_null(""), _PARAGRAPH_END)
    offsets = sizes_to_offsets(pc.list_value_length(paragraphs))
    probabilities = model.probabilities(paragraphs.flatten())[:, :-1]
    candidates = np.flatnonzero(probabilities.sum(axis=1) >= min_probability)
    hits_by_row = [[] for _ in range(len(texts))]
    for index, paragraph in zip(
        candidates, _normalize_texts(paragraphs.flatten().take(candidates).to_pylist())
    ):
        row = np.searchsorted(offsets, index, "right") - 1
        hits_by_row[row] += [
            (
                _Notice(
                    index - offsets[row],
                    family,
                    probability,
                    match.overlap,
                    match.overlap >= min_overlap,
                ),
                match,
            )
            for family, probability, match in model.claims(
                paragraph, probabilities[index].argmax(), min_overlap
            )
            if probability >= min_probability
        ]
    results = [
        _resolve_licenses(hits, paragraphs[row].values) if hits else (UNKNOWN, [], [])
        for row, hits in enumerate(hits_by_row)
    ]
    return records_to_columns(results, "license", "licenses", "notices")


def _resolve_licenses(
    hits: list[tuple[_Notice, _TemplateMatch]], paragraphs: pa.Array
) -> tuple[str, list[str], list[_Notice]]:
    grant_paragraphs = {
        notice.paragraph
        for notice, match in hits
        if notice.confirmed and notice.family != "proprietary"
    }
    notices, family_scores = [], Counter()
    for notice, match in hits:
        if match.stretch.endswith(_RIGHTS_RESERVED) and grant_paragraphs & {
            notice.paragraph,
            notice.paragraph + 1,
        }:
            context = paragraphs[max(notice.paragraph - 1, 0) : notice.paragraph + 1]
            if "copyright" in " ".join(context.to_pylist()).lower():
                continue
        notices.append(notice)
        if notice.confirmed:
            family_scores[notice.family] += match.worth
    return (
        max(family_scores, key=family_scores.get, default=UNKNOWN),
        sorted(family_scores),
        notices,
    )
