"""Tests for sentence span deduplication against a sequential reference implementation."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from kerbline.llm.span_dedup import SpanConfig, drop_repeated_spans
from kerbline.llm.words import split_words
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    table,
    tokenize,
)


def split_sentences(text):
    sentences = re.split(r"\n|(?<=[.!?])\s|(?<=[.!?][\"')\]])\s", text)
    return [tuple(tokenize(sentence)) for sentence in sentences if sentence.strip()]


def split_clauses(text, max_words):
    """Yield a (words, starts_sentence, ends_sentence) tuple for each clause."""
    for words in split_sentences(text):
        hashes = split_words(pa.array([" ".join(words)])).hashes
        windows = (
            range(offset, offset + max_words)
            for offset in range(1, len(words) - max_words + 1)
        )
        boundaries = {min(window, key=hashes.item) for window in windows}
        for start, end in pairwise([0, *sorted(boundaries), len(words)]):
            yield words[start:end], start == 0, end == len(words)


def reference_span_dedup(rows, rules):
    def flatten_words(span):
        return tuple(word for words, _, _ in span for word in words)

    def meets_min_length(span):
        full_sentences = sum(is_end for _, _, is_end in span) - sum(
            not is_start for _, is_start, _ in span[:1]
        )
        required_words = (
            rules.min_words if full_sentences >= rules.sentences else rules.ample_words
        )
        return len(flatten_words(span)) >= required_words

    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        clauses, duplicate_indices = [*split_clauses(text, rules.clause_words)], set()
        for start in range(len(clauses)):
            for end in range(start + 1, len(clauses) + 1):
                span = clauses[start:end]
                if meets_min_length(span) and not (
                    meets_min_length(span[1:]) and meets_min_length(span[:-1])
                ):
                    if flatten_words(span) in seen:
                        duplicate_indices |= {*range(start, end)}
                    seen.add(flatten_words(span))
        retained_words[doc_id] = [
            *flatten_words(
                clause for n, clause in enumerate(clauses) if n not in duplicate_indices
            )
        ]
    return retained_words


@pytest.mark.parametrize(
    "rules",
    [
        SpanConfig(),
        SpanConfig(3, 1, 10**6, 10**6),
        SpanConfig(2, 10, 14),
        SpanConfig(2, 10, 14, 3),
    ],
)
def test_matches_sequential_reference(spark, as_if_large, rules):
    generator = TextGenerator(1, "ka rí mo ta 語 su")
    shared_passages = [
        generator.text(generator.random.randint(1, 8)) for _ in range(25)
    ]
    shared_passages += ['He said "Go!"', "No. No."]
    rows = []
    for doc_id in generator.random.sample(range(-50, 500), 120):
        parts = generator.random.choices(shared_passages, k=3) + [
            generator.text(2),
            " ".join(generator.words(3)),
        ]
        rows.append(
            (
                doc_id,
                generator.random.choice(" \n").join(generator.random.sample(parts, 4)),
            )
        )

    result = drop_repeated_spans(table(spark, rows), rules).collect()

    assert {row.doc_id: tokenize(row.text) for row in result} == reference_span_dedup(
        rows, rules
    )
    for row in result:
        original_text = dict(rows)[row.doc_id]
        removed_texts = [original_text[span.start : span.end] for span in row.removed]
        assert sum(map(len, removed_texts)) == row.removed_chars
        assert Counter(" ".join([row.text, *removed_texts]).split()) == Counter(
            original_text.split()
        )


def test_detects_51_word_duplicates_at_any_offset(spark):
    generator = TextGenerator(4)
    rows = []
    unique_words_by_doc = {}
    for original_id in range(300):
        period_probability = generator.random.choice([0, 0.02, 0.05, 0.2])
        shared_words = [
            word + "." * (generator.random.random() < period_probability)
            for word in generator.words(51)
        ]
        for doc_id in (original_id, 1000 + original_id):
            unique_words_by_doc[doc_id] = unique_words = [
                f"own{doc_id}x{position}" for position in range(40)
            ]
            offset = generator.random.randint(0, len(unique_words))
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [*unique_words[:offset], *shared_words, *unique_words[offset:]]
                    ),
                )
            )

    result = drop_repeated_spans(table(spark, rows)).collect()

    assert sorted(row.doc_id for row in result if row.removed) == [*range(1000, 1300)]
    assert {
        row.doc_id: re.findall(r"own\d+x\d+", row.text) for row in result
    } == unique_words_by_doc


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(2)
    passage = generator.text(8)
    repeated_passage = generator.text(8)
    long_sentence = " ".join(generator.words(100_000))
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, " \n", " \n"),
            *[(4, passage, passage)] * 2,
        ],
        (5, f" Before.\n\n{passage.upper()} After.\n", " Before.\n\nAfter.\n"),
        *[
            (None, f"{passage} Own.", "Own."),
            (6, f"{repeated_passage}\n{repeated_passage}", repeated_passage),
        ],
        *[
            (7, long_sentence, long_sentence),
            (8, long_sentence, ""),
            (9, "A. B. C.", "A. B. C."),
        ],
        (10, "A. B. C.", "A. B. C."),
    ]
    result = drop_repeated_spans(table(spark, [case[:2] for case in cases]))
    assert_extra_columns_preserved(result)
    assert to_multiset(result, "doc_id", "text") == Counter(case[::2] for case in cases)


def test_keeps_passage_exactly_once_when_doc_ids_collide(spark):
    passage = TextGenerator(3).text(8)
    result = drop_repeated_spans(
        table(spark, [(1, f"{passage} One."), (1, f"{passage} Two.")])
    )
    assert sorted(to_multiset(result, "removed_chars")) == [(0,), (len(passage),)]


def test_handles_empty_input(spark):
    assert drop_repeated_spans(table(spark, [])).isEmpty()
