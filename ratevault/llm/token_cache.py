"""Cache tokenization results so that each distinct word is encoded once per task.

Byte-level BPE encodes each match of its split pattern (a *word*) independently. A space before a
non-whitespace character always starts a word, and punctuation after a letter always ends one, so numpy can
split texts into *chunks* at those boundaries. About 90% of chunks are duplicates, and few of the rest need the regex.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ratevault.llm.arrays import group_offsets, utf8_bytes
from ratevault.llm.tasks import MEGABYTE, ArrowTransform, in_slices

# Pre-tokenization regex used by the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cached chunks are rehashed for every slice, so a slice should hold more chunks than the cache.
SLICE_BYTES = 8 * MEGABYTE
_CACHE_BYTES = 24 * MEGABYTE

# Lookup table of UTF-8 lead bytes that may start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class CachingEncoder:
    """Encodes texts as lists of token ids. Caches the first chunks seen, which tend to include the frequent ones."""

    def __init__(
        self, encode_words: ArrowTransform, cache_bytes: int = _CACHE_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, offsets = _split_into_chunks(texts)
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= self._cache_bytes:
            self._chunks, self._ids = dict_encoded.dictionary, ids
        return _concat_lists(ids.take(dict_encoded.indices[num_cached:]), offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(
            chunks, r"\A ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+\z"
        ).to_numpy(zero_copy_only=False)
        pretokenized = in_slices(_pretokenize, chunks.filter(~is_word), MEGABYTE)
        words = pa.concat_arrays(
            [pretokenized.flatten(), chunks.filter(is_word)]
        ).dictionary_encode()
        word_counts = np.append(
            pretokenized.value_lengths(), np.ones(is_word.sum(), int)
        )
        ids = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            group_offsets(word_counts),
        )
        return ids.take(np.argsort(np.argsort(is_word, kind="stable")))


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    return pa.array(
        map(regex.compile(SPLIT_PATTERN).findall, chunks.to_pylist()),
        pa.list_(pa.string()),
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the chunks of all texts, and each text's offsets into it."""
    encoded = utf8_bytes(texts)
    text_offsets = group_offsets([len(text) for text in encoded])
    data = np.frombuffer(b"".join([*encoded, b"\0"]), np.uint8)
    is_boundary = data == ord(" ")
    spaces = np.flatnonzero(is_boundary)
    is_boundary[spaces[_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = False
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:] |= is_letter[:-1] & (data[1:] < ord("A"))
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)
