"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import codecs
import json
import mmap
import os
from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zonepulse.llm.text import Words, to_binary_array, sizes_to_offsets, to_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each process caches up to this many bytes of distinct words before resetting its cache.
_MEMO_BYTES = 2**25
_MEMO_SLOTS = 2**23

# Byte classification tables. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_IS_VISIBLE = bytes(
    byte > ord(" ") and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
_PLACEHOLDER_CHARS = map(chr, count(256))
_BYTE_TO_UNICODE = "".join(
    char if char.isprintable() and char != " " else next(_PLACEHOLDER_CHARS)
    for char in map(chr, range(256))
)


class TextEncoder:
    """A tokenizer that adds no special tokens. With `plain_specials`, any in the input are encoded as plain text.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str | None = None, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._is_by_word = _is_plain_byte_level(json.loads(self._tokenizer.to_str()))
        self._plain_specials = plain_specials
        self._specials = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memo = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty strings.

        A byte-level tokenizer encodes each word independently, so only uncached words are passed to it.
        """
        data, text_offsets = to_utf8_buffer(texts)
        if self._is_by_word:
            boundaries = _find_word_boundaries(data, text_offsets)
            if not self._plain_specials and any(
                special in data for special in self._specials
            ):
                boundaries = self._without_cuts_near_specials(
                    boundaries, data, text_offsets
                )
            words = to_binary_array(
                np.frombuffer(data, np.uint8), boundaries
            ).dictionary_encode()
            if self._memo is None or self._memo.room < words.dictionary.nbytes:
                self._memo = _TokenCache(
                    max(_MEMO_BYTES, words.dictionary.nbytes), self.id_type.itemsize
                )
            ids, offsets = to_utf8_buffer(
                self._memo.look_up(words.dictionary, self._encode_words).take(
                    words.indices
                )
            )
            offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        else:
            id_lists = [
                self._ids_of(data[start:stop]) for start, stop in pairwise(text_offsets)
            ]
            ids, offsets = to_utf8_buffer(self._packed(id_lists))
        return np.frombuffer(ids, self.id_type), offsets // self.id_type.itemsize

    def _without_cuts_near_specials(
        self, boundaries: np.ndarray, data: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Drop word boundaries inside texts that contain a special token, so those texts are tokenized whole."""
        texts = (data[start:stop] for start, stop in pairwise(text_offsets))
        can_split = np.array(
            [not any(special in text for special in self._specials) for text in texts]
            + [True]
        )
        return np.union1d(
            boundaries[
                can_split[np.searchsorted(text_offsets, boundaries, "right") - 1]
            ],
            text_offsets,
        )

    def _ids_of(self, text: bytes) -> list[int]:
        # This setting is lost when a tokenizer is pickled.
        self._tokenizer.encode_special_tokens = self._plain_specials
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _packed(self, id_lists: list[list[int]]) -> pa.Array:
        ids = pa.array(id_lists, pa.large_list(pa.from_numpy_dtype(self.id_type)))
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Letter-only words skip pre-tokenization and go directly to the BPE model."""
        data, offsets = to_utf8_buffer(words)
        mapped_text, _ = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)
        alpha_mask = (
            pc.match_substring_regex(words.cast(pa.large_string()), r"\A ?\pL+\z")
            .to_numpy(False)
            .tolist()
        )
        tokenize = self._tokenizer.model.tokenize
        id_lists = [
            (
                [token.id for token in tokenize(mapped_text[start:stop])]
                if is_alpha
                else self._ids_of(data[start:stop])
            )
            for (start, stop), is_alpha in zip(pairwise(offsets.tolist()), alpha_mask)
        ]
        return self._packed(id_lists)


class _AppendOnlyBuffer:
    """An append-only buffer of byte strings whose first entry is empty. Only the filled part uses memory."""

    def __init__(self, n_strings: int, n_bytes: int):
        self._data = _lazy_zeros(n_bytes, np.uint8)
        self._bounds = _lazy_zeros(n_strings + 2, np.int64)
        self._size = 1

    @property
    def strings(self) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self._size + 1])

    def extend(self, strings: pa.Array) -> None:
        data, offsets = to_utf8_buffer(strings)
        end = self._bounds[self._size]
        self._data[end : end + len(data)] = np.frombuffer(data, np.uint8)
        self._bounds[self._size : self._size + len(offsets)] = end + offsets
        self._size += len(strings)


class _TokenCache:
    """A cache of token ids by word. Each hash slot keeps its latest word; lookups compare bytes to catch collisions."""

    def __init__(self, n_bytes: int, bytes_per_id: int):
        self.room = n_bytes
        self._words = _AppendOnlyBuffer(n_bytes, n_bytes)
        self._ids = _AppendOnlyBuffer(n_bytes, n_bytes * bytes_per_id)
        self._entries = _lazy_zeros(_MEMO_SLOTS, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids as raw bytes, encoding and inserting any cache misses."""
        data, offsets = to_utf8_buffer(words)
        slots = (
            Words(
                data, offsets[:-1], offsets[1:], sizes_to_offsets([len(words)])
            ).hashes()
            & len(self._entries) - 1
        )
        entries = self._entries[slots]
        cached_words = self._words.strings
        misses = np.flatnonzero(pc.not_equal(cached_words.take(entries), words))
        entries[misses] = self._entries[slots[misses]] = len(cached_words) + np.arange(
            len(misses)
        )
        new_words = words.take(misses)
        self._words.extend(new_words)
        self._ids.extend(encode(new_words))
        self.room -= np.diff(offsets)[misses].sum()
        return self._ids.strings.take(entries)


def _lazy_zeros(size: int, dtype: type) -> np.ndarray:
    """Return a zero array whose pages are allocated on demand. Uses mmap because NumPy would request huge pages."""
    return np.frombuffer(
        mmap.mmap(-1, size * np.dtype(dtype).itemsize, access=mmap.ACCESS_COPY), dtype
    )


def _is_plain_byte_level(settings: dict) -> bool:
    """Check whether the tokenizer applies plain BPE to unmodified bytes, split by the standard byte-level regex."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and settings["normalizer"] is None
        and all(token["special"] for token in settings["added_tokens"])
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex starts a word regardless of the wider context.

    These are text boundaries, the ASCII character that terminates an alphanumeric run, a space before a visible
    character in the same text, and both sides of a newline before such a character.
    """
    codes = np.frombuffer(data, np.uint8)
    is_alnum = np.frombuffer(data.translate(_IS_ALPHANUMERIC), bool)
    is_visible = np.frombuffer(data.translate(_IS_VISIBLE), bool).copy()
    is_visible[text_offsets[text_offsets < len(codes)]] = False
    is_line_break = (codes[:-1] == ord("\n")) & is_visible[1:]
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = is_line_break | (
        is_alnum[:-1] & ~is_alnum[1:] & (codes[1:] < 128)
    )
    is_boundary[:-2] |= is_line_break | ((codes[:-1] == ord(" ")) & is_visible[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
