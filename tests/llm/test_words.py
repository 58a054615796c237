"""Tests for batch tokenization and hashing against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.linking import summarize_links
from kerbline.llm.words import (
    distinct_per_text,
    ngrams,
    split_normalized_words,
    split_words,
)
from tests.llm.support import links_and_components, tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbé É\t\n\r\v\f\0\xa0🙉", max_size=30), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len({*zip(expected, words.hashes)}) == len({*expected}) == len({*words.hashes})
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_counts_distinct_ngrams_per_text(texts, ngram_size):
    word_ngrams = ngrams(split_words(pa.array(texts, pa.string())), ngram_size)
    _, offsets = distinct_per_text(word_ngrams, len(texts))
    expected = [
        len({*zip(*(tokenize(text)[n:] for n in range(ngram_size)))}) for text in texts
    ]
    assert np.diff(offsets).tolist() == expected


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(pa.array(["“Été,” isn’t\xa0it?", "été isn't IT"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 24), st.integers(0, 24)).filter(lambda e: e[0] < e[1])
    )
)
def test_link_summary_reports_neighbor_count_and_component_minimum(edges):
    items = np.random.default_rng(0).permutation(25)
    left, right = np.array(sorted(edges), int).reshape(-1, 2).T
    summary = summarize_links(items, np.full(25, 2), left, right).to_pylist()
    reference = links_and_components(items.tolist(), lambda *pair: pair in edges)
    expected = {
        item: (2 * degree, component_id)
        for item, (degree, component_id) in zip(items, reference)
        if degree
    }
    assert {
        row["item"]: (row["partners"], row["reaches"]) for row in summary
    } == expected
