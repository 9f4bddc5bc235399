"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillcast.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    flatten_bytes,
    byte_membership_mask,
    offsets_to_row_indices,
    concat_ranges,
    to_string_array,
)

# Bytes that can be part of a word. All non-ASCII characters are treated as letters.
ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
NON_WHITESPACE_BYTES = bytes(
    byte for byte in range(256) if byte not in string.whitespace.encode()
)

_TYPOGRAPHIC_MARKS = "«»‹›„“”‚‘’¡¿…–—\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class TermIndex:
    """The distinct terms of each text, as ascending indices into a sorted array of 64-bit hashes."""

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class TokenizedTexts:
    """Texts split into words (maximal runs of ``word_bytes``), with ASCII letters lowercased.

    ``starts`` and ``ends`` are the byte offsets of words in ``data``, and ``text_bounds`` those of
    the texts. ``bounds`` holds each text's offsets into the sequence of words.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC_BYTES):
        data, self.text_bounds = flatten_bytes(texts)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8)
        self._inside = byte_membership_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order."""
        return to_string_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, lengths and per-text offsets of sliding windows of ``size`` words.

        A text with at least one but fewer than ``size`` words produces a single window.
        """
        n_windows = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        lengths = np.repeat(np.minimum(self.counts, size), n_windows)
        return (
            concat_ranges(self.bounds[:-1], n_windows),
            lengths,
            lengths_to_offsets(n_windows),
        )

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary-encoded words in order, as a tuple of indices and vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def terms(
        self, stem_lengths: Sequence[int] = (), mark_repeats: bool = False
    ) -> TermIndex:
        """Return each text's distinct words, lowercased and trimmed of typographic punctuation.

        For each of ``stem_lengths``, the word's prefix of that length is also a term. With
        ``mark_repeats``, a word or stem that is repeated within a text produces a second term.
        """
        codes, vocabulary = self.coded
        normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _TYPOGRAPHIC_MARKS))
        stems = [
            pc.utf8_slice_codeunits(normalized, 0, n).dictionary_encode()
            for n in stem_lengths
        ]
        form_hashes = [
            _hash_strings(normalized),
            *(_hash_strings(s.dictionary)[s.indices.to_numpy()] for s in stems),
        ]
        hashes, hash_indices = np.unique(
            np.concatenate(form_hashes), return_inverse=True
        )
        text_indices = offsets_to_row_indices(self.bounds)
        form_codes = hash_indices.reshape(len(form_hashes), -1)[:, codes]
        if mark_repeats:
            # Sort each form separately, so that a short word's stems do not count as repeats of it.
            sorted_keys = np.sort(text_indices << 32 | form_codes)
            form_codes = 2 * (sorted_keys & 0xFFFFFFFF) + (
                np.diff(sorted_keys, prepend=-1) == 0
            )
            hashes = np.column_stack([hashes & ~1, hashes | 1]).ravel()
        return TermIndex(
            hashes, *distinct_per_row(text_indices, form_codes, len(self.counts))
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    ).view(np.int64)
