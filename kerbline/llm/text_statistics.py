"""Language-agnostic statistics that distinguish prose from markup, spam and repetitive text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from kerbline.llm.words import Words, ngrams, split_words

# ASCII character classes. All other characters, mostly letters, form one additional class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+=@^~`",
    "|/\\_<>[]{}",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Inclusive lower bounds of the word length buckets, in bytes.
_LENGTH_BUCKETS = (2, 4, 8, 16, 32)
_REPETITION_NGRAM_SIZES = (1, 2, 4)
# Long texts naturally repeat, so repetition is measured in tumbling windows of this many words.
_REPETITION_WINDOW_WORDS = 256


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix (one row per text, values in [0, 1]) and each text's word count."""
    words = split_words(texts)
    word_counts = words.counts
    length_buckets = np.searchsorted(
        _LENGTH_BUCKETS, words.ends - words.starts, side="right"
    )
    same_as_previous = np.diff(words.hashes, prepend=0) == 0
    same_as_previous[words.bounds[:-1][word_counts > 0]] = False
    features = [
        _class_fractions(
            _BYTE_TO_CLASS[words.data],
            np.diff(words.origins),
            len(_CHARACTER_CLASSES) + 1,
        ),
        _class_fractions(length_buckets, word_counts, len(_LENGTH_BUCKETS) + 1),
        _class_fractions(same_as_previous, word_counts, 2)[:, 1],
        *(_repeated_ngram_fraction(words, size) for size in _REPETITION_NGRAM_SIZES),
        1 / np.sqrt(word_counts + 1),
    ]
    return np.column_stack(features), word_counts


def _class_fractions(
    class_ids: np.ndarray, lengths: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the fraction of elements in each class for consecutive runs of the given lengths."""
    bin_idx = np.repeat(np.arange(len(lengths)) * num_classes, lengths) + class_ids
    class_counts = np.bincount(bin_idx, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    return class_counts / np.maximum(lengths, 1)[:, None]


def _repeated_ngram_fraction(words: Words, size: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that repeat an earlier one in the same window."""
    grams = ngrams(words, size)
    is_window_start = (
        grams.first - words.bounds[grams.text]
    ) % _REPETITION_WINDOW_WORDS == 0
    # The window ID is in the high bits, so sorting keeps every key within its own text.
    keys = np.sort(np.cumsum(is_window_start) << 36 | grams.hashes & (2**36 - 1))
    ngram_counts = np.maximum(words.counts - size + 1, 0)
    return _class_fractions(np.diff(keys, prepend=-1) == 0, ngram_counts, 2)[:, 1]
