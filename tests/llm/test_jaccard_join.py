"""Test the prefix-tree Jaccard similarity join against brute-force comparison."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.jaccard_join import drop_near_duplicates, jaccard_components
from kerbline.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    links_and_components,
    table,
    tokenize,
)


def brute_force_jaccard_join(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = []
    for _, text in rows:
        words = tokenize(text)
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )

    def is_match(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_pct * len(
            shingle_sets[left] | shingle_sets[right]
        )

    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (doc_id, len(shingles), component_id, num_links)
        for doc_id, shingles, (num_links, component_id) in zip(
            ids, shingle_sets, links_and_components(ids, is_match)
        )
    )


def varied_corpus():
    gen = TextGenerator(1)
    shared_prefix, base_text, revision = gen.words(60), gen.words(120), gen.words(150)
    texts = [gen.words(gen.random.randint(1, 80)) for _ in range(40)]
    texts += [shared_prefix + gen.words(gen.random.randint(0, 25)) for _ in range(50)]
    texts += [gen.edited(base_text, gen.random.randint(0, 4)) for _ in range(120)]
    texts += [revision := gen.edited(revision, 2) for _ in range(40)]
    gen.random.shuffle(texts)
    return [(doc_id - 7, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("size", "percent", "block_tokens"),
    [(5, 80, 2**17), (5, 80, 2500), (2, 30, 9000), (3, 100, 999)],
)
def test_links_and_components_match_brute_force(
    spark, as_if_large, size, percent, block_tokens
):
    rows = varied_corpus()
    components_df = jaccard_components(
        table(spark, rows), size, percent / 100, block_tokens
    )
    assert to_multiset(components_df) == brute_force_jaccard_join(rows, size, percent)


def edge_case_corpus():
    gen = TextGenerator(2)
    short_text = gen.words(9)
    long_text = gen.words(60_000)
    return [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two words"),
            (6, "two\n WORDS"),
            (7, "two words more"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, " ".join(short_text)),
            (11, " ".join(short_text[:8])),
            (12, " ".join(short_text[:7])),
        ],
        *[(13, " ".join(long_text)), (14, " ".join(gen.edited(long_text, 300)))],
        *[
            (15, "same row"),
            (15, "same row"),
            (16, "same row"),
            (17, "one id"),
            (17, "two texts"),
        ],
        *[(None, "no id"), (None, "No id"), (None, "has a twin"), (18, "has a twin")],
    ]


def test_handles_edge_cases(spark):
    assert to_multiset(
        jaccard_components(table(spark, edge_case_corpus()))
    ) == brute_force_jaccard_join(edge_case_corpus())


def test_keeps_one_document_per_component(spark):
    documents_df = table(spark, edge_case_corpus())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_extra_columns_preserved(deduplicated_df)
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 15, 17, 17, None, 18]
    assert to_multiset(deduplicated_df, "doc_id") == Counter(zip(expected_ids))


def test_handles_empty_input(spark):
    assert jaccard_components(table(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(table(spark, []), threshold=0)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)), min_size=1
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_pruning_preserves_all_matches(set_specs, threshold):
    weights = np.array([1, 3, 1, 2, 7, 1, 4, 9])
    token_sets = [
        OrderedSet(
            row,
            int(weights[sorted(tokens)].sum()) + num_unshared,
            np.array(sorted(tokens)),
        )
        for row, (tokens, num_unshared) in enumerate(set_specs)
    ]
    tree = PrefixTree(weights, threshold)
    for token_set in token_sets:
        tree.add(token_set)

    def is_match(left, right):
        overlap = int(weights[np.intersect1d(left.tokens, right.tokens)].sum())
        return Fraction(overlap, left.size + right.size - overlap) >= threshold

    actual_pairs = {
        (row, probe) for row, probes in tree.matches(token_sets) for probe in probes
    }
    assert actual_pairs == {
        (a.row, b.row) for a in token_sets for b in token_sets if is_match(a, b)
    }
