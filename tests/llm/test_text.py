"""Tests for vectorized word splitting, hashing, slicing and tokenization against reference implementations."""

import os
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from zonepulse.llm.tasks import iter_text_slices
from zonepulse.llm.text import hash_ngrams, split_normalized_words, split_words
from zonepulse.llm.tokenizing import TextEncoder

PIECES = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0\u2003\u3000ab'1.é語🙂",
    " ",
    "  ",
    "'s",
    "longerthaneight",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=6
)


def decode_words(words) -> list[list[str]]:
    decoded = [
        words.data[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    return [decoded[start:stop] for start, stop in pairwise(words.bounds)]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_word_split_matches_regex_and_ngram_hashes_are_one_to_one(texts, ngram_size):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert decode_words(words) == expected
    ngrams = [
        tuple(doc_words[start : start + ngram_size])
        for doc_words in expected
        for start in range(len(doc_words) - ngram_size + 1)
    ]
    hashes = hash_ngrams(words.hashes(), ngram_size)[
        words.gram_starts(ngram_size)[0]
    ].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_normalization_lowercases_and_strips_unicode_punctuation():
    assert decode_words(
        split_normalized_words(pa.array(["«Écoute», Straße\u00a0№5—OK!"]))
    ) == [["écoute", "straße", "5", "ok"]]


def test_slices_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["abc", None, "de", "x" * 50, "f", ""]})
    assert [
        batch_slice["text"].to_pylist() for batch_slice in iter_text_slices(batch, 5)
    ] == [["abc", None, "de"], ["x" * 50], ["f", ""]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    @example(["ends with a blank line\n\n", "next"])
    @example(["a <|endoftext|> b", "<|endof", "text|>", "", "<|endoftext|>"])
    def assert_token_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(bounds)
        ] == expected

    assert_token_ids_match()


def test_special_token_can_be_encoded_as_plain_text():
    text = pa.array(["a <|endoftext|> b"])
    assert TextEncoder().encode(text)[0].tolist() == [64, 220, 50256, 275]
    assert 50256 not in TextEncoder(plain_specials=True).encode(text)[0]


def test_token_ids_are_unchanged_after_word_cache_reset(monkeypatch):
    texts = [pa.array([f"word{i} and the rest.\n" * i + "x" * i**2]) for i in range(30)]
    default_encoder = TextEncoder()
    small_cache_encoder = TextEncoder()
    expected = [default_encoder.encode(text)[0].tolist() for text in texts]
    monkeypatch.setattr("zonepulse.llm.tokenizing._MEMO_BYTES", 200)
    monkeypatch.setattr("zonepulse.llm.tokenizing._MEMO_SLOTS", 4)
    assert [small_cache_encoder.encode(text)[0].tolist() for text in texts] == expected
