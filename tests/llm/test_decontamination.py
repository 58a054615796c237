"""Test leak detection on synthetic benchmarks, and alignment against reference Smith-Waterman."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.alignment import GAP, MATCH, MISMATCH, align
from kerbline.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[column + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def actual_and_expected_leaks(spark, texts, items):
    """Return the detected leaks and those expected from aligning every text with every item."""
    leaks_df = find_leaks(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    return to_multiset(leaks_df, "doc_id", "item_id", "score"), Counter(
        (doc_id, item_id, score / (MATCH * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text))
        >= MATCH * ContaminationConfig().words_needed(len(item))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_implementation(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.points == reference_alignment_score(item, passage)
    assert alignment.points == reference_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


def test_seeded_search_matches_brute_force_alignment(spark, as_if_large):
    gen = TextGenerator(1)
    items = [gen.words(gen.random.randint(20, 50)) for _ in range(12)]
    snippets = [
        gen.edited(item, num_edits)
        for item in items
        for num_edits in (0, 2, len(item) // 5)
    ]
    snippets += [item[:5] for item in items] + [item[10:] + item[:10] for item in items]
    texts = [
        gen.words(gen.random.randint(0, 90)) + snippet + gen.words(30)
        for snippet in snippets
    ]

    leaks_df = find_leaks(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )

    expected = Counter(
        (doc_id, item_id, score / (MATCH * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text))
        >= MATCH * ContaminationConfig().words_needed(len(item))
    )
    assert len(expected) == 48
    assert to_multiset(leaks_df, "doc_id", "item_id", "score") == expected


def test_detects_copies_with_every_fourth_word_replaced(spark):
    gen = TextGenerator(5)
    items = [gen.words(16) for _ in range(30)]
    # Deliberately corrupt the synthetic copies so that only a few trigrams remain intact.
    texts = [
        ["changed" if index % 4 == offset else word for index, word in enumerate(item)]
        for item in items
        for offset in range(4)
    ]
    actual, expected = actual_and_expected_leaks(spark, texts, items)
    assert len(expected) == len(texts)
    assert actual == expected


def test_flags_long_phrase_shared_by_many_items(spark):
    gen = TextGenerator(2)
    phrase = " ".join(gen.words(20))
    items = [f"{phrase} {gen.sentence(12)}" for _ in range(30)]
    documents_df = table(spark, [(1, phrase), (2, items[7])])
    flags_df = flag_contamination(
        documents_df, table(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert set(to_multiset(flags_df, "doc_id", "item_id", "score")) == {
        (1, 0, 20 / 32),
        (2, 7, 1.0),
    }


@pytest.mark.parametrize("sharing", [16, 17, 40])
def test_shared_text_matches_every_item_regardless_of_frequency(
    spark, as_if_large, sharing
):
    gen = TextGenerator(4)
    passage = gen.words(60)
    phrase = gen.words(5)
    clauses = [gen.words(6) for _ in range(5)]

    def make_templated_item():
        return [
            word
            for clause in clauses
            for word in (*clause, str(gen.random.getrandbits(30)))
        ]

    items = [
        prefix + gen.words(15) for prefix in (passage, phrase) for _ in range(sharing)
    ]
    items += [make_templated_item() for _ in range(sharing)]
    texts = [
        passage,
        gen.edited(passage, 6),
        passage[20:33],
        items[3],
        make_templated_item(),
        phrase,
        passage[20:32],
    ]

    actual, expected = actual_and_expected_leaks(spark, texts, items)
    assert Counter(doc_id for doc_id, *_ in expected) == dict.fromkeys(
        range(5), sharing
    )
    assert actual == expected


def test_handles_edge_cases(spark):
    gen = TextGenerator(3)
    item = "Où est la très belle gare du nord, s'il vous plaît?"
    null_id_item = gen.sentence(20)
    items = [
        (9, item),
        (4, item.lower()),
        (5, None),
        (6, ""),
        (7, "ka ri"),
        (None, null_id_item),
    ]
    long_text = " ".join([*gen.words(100_000), item])
    rows = [
        (1, None),
        (2, ""),
        (3, "ka ri"),
        (4, long_text),
        (None, null_id_item),
        (5, "clean"),
    ]
    rows += [(5, item.upper().replace(" ", "\n"))] * 2
    documents_df = table(spark, rows)
    benchmark_df = table(spark, items, ITEM_SCHEMA)

    assert to_multiset(flag_contamination(documents_df, benchmark_df)) == Counter(
        [
            *((doc_id, False, 0.0, None, None, None) for doc_id in (1, 2, 3, 5)),
            *[(4, True, 1.0, 4, 100_000, 100_012), (None, True, 1.0, None, 0, 20)],
            *[(5, True, 1.0, 4, 0, 12)] * 2,
        ]
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert_extra_columns_preserved(clean_df)
    assert to_multiset(clean_df, "doc_id", "text") == Counter([*rows[:3], (5, "clean")])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_handles_empty_input(spark, rows, items):
    flags_df = flag_contamination(table(spark, rows), table(spark, items, ITEM_SCHEMA))
    assert list(to_multiset(flags_df, "contaminated")) == [(False,)] * len(rows)
