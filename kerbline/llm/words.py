"""Vectorized tokenization and hashing of text batches, operating on Arrow byte buffers."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_CONTROL_WHITESPACE = b"\t\n\v\f\r"
_FOLD_CASE = bytes.maketrans(
    string.ascii_uppercase.encode() + _CONTROL_WHITESPACE,
    string.ascii_lowercase.encode() + b" " * len(_CONTROL_WHITESPACE),
)
_FOLD_PUNCTUATION = _FOLD_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)
# Spaces and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]`` and starts at byte ``origins[i]`` of
    ``data``, where each text is followed by a line feed. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Ngrams:
    """The text index, first word index (into :class:`Words`) and hash of each n-gram."""

    text: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and hash each word with A-Z lowercased. Nulls yield no words."""
    return _tokenize(texts, _FOLD_CASE)


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize ignoring case and punctuation, so reformatted copies yield the same words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return _tokenize(normalized, _FOLD_PUNCTUATION)


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets_buffer, data_buffer = terminated_texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(terminated_texts) + 1
    ).astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    word_offsets = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False))
    starts = word_offsets[0::2]
    ends = word_offsets[1::2]
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        data, text_offsets, bounds, starts, ends, range_hashes(normalized, starts, ends)
    )


def ngrams(words: Words, size: int, keep_short: bool = False) -> Ngrams:
    """Return all n-grams of ``size`` words. With ``keep_short``, a shorter text is one n-gram."""
    word_counts = words.counts
    min_ngrams = np.minimum(word_counts, 1) if keep_short else 0
    text_idx, offsets = enumerate_runs(np.maximum(word_counts - size + 1, min_ngrams))
    starts = words.bounds[text_idx] + offsets
    ends = starts + np.minimum(word_counts, size)[text_idx]
    return Ngrams(text_idx, starts, range_hashes(words.hashes, starts, ends))


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``values[start:end]`` in constant time per range.

    Uses a polynomial rolling hash modulo 2**64, computed as a difference of prefix sums, shifted
    back to position zero and finalized with :func:`mix64`.
    """
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    unsigned = values.view(np.uint64) if values.dtype == np.int64 else values
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(unsigned * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 2**64))
    polynomial = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )
    return mix64(polynomial + (ends - starts).astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def distinct_per_text(grams: Ngrams, num_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes as one flat array, plus per-text offsets."""
    bounds = np.searchsorted(grams.text, np.arange(num_texts + 1))
    hashes = grams.hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (grams.text[1:] != grams.text[:-1])
    return hashes[is_first], np.searchsorted(
        grams.text[is_first], np.arange(num_texts + 1)
    )
