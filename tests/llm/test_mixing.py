"""Tests for source mixing: target allocation, even scheduling and lossless block packing."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.mixing import allocate_capped_targets, mix_sources, extract_mix_texts
from kerbline.llm.queries import build_default_mix
from tests.llm.support import TextGenerator, to_multiset, table

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_capped_allocation(sizes, weights, total, max_epochs):
    capped = set()
    while True:
        remaining = total - sum(max_epochs * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                max_epochs * size
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 999), st.integers(1, 9))), st.floats(0, 3))
def test_targets_match_iterative_reallocation(sources, budget):
    sizes = {str(index): size for index, (size, _) in enumerate(sources)}
    weights = {str(index): weight for index, (_, weight) in enumerate(sources)}
    args = (sizes, weights, budget * sum(sizes.values()), 2)
    assert allocate_capped_targets(*args) == pytest.approx(
        reference_capped_allocation(*args), abs=1e-6
    )


def test_blocks_are_full_evenly_scheduled_and_contain_sampled_words(spark):
    generator = TextGenerator(1)
    sources = generator.random.choices("abcd", [6, 3, 2, 1], k=400)
    rows = [
        (n, generator.text(generator.random.randint(1, 9)), source)
        for n, source in enumerate(sources)
    ]
    documents = table(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    weights = {"a": 2, "b": 5, "c": 1}
    mix = mix_sources(documents, weights, budget=1.0, max_epochs=4, block_words=25)
    pieces = sorted(extract_mix_texts(mix, documents).collect())

    blocks = defaultdict(list)
    sampled_counts = Counter()
    seen_positions = set()
    for piece in pieces:
        positions = range(piece.first_word, piece.first_word + piece.words)
        assert (
            piece.text.split()
            == rows[piece.doc_id][1].split()[positions.start : positions.stop]
        )
        assert piece.position == len(blocks[piece.slot, piece.source])
        blocks[piece.slot, piece.source] += piece.text.split()
        sampled_counts[piece.doc_id] += piece.words
        seen_positions |= {
            (piece.doc_id, piece.epoch, position) for position in positions
        }
    assert len(seen_positions) == sampled_counts.total()
    assert len({slot for slot, _ in blocks}) == len(blocks)
    assert sum(len(words) != 25 for words in blocks.values()) <= len(weights)
    assert to_multiset(mix.documents, "doc_id", "taken") == Counter(
        (n, sampled_counts[n]) for n in range(400)
    )

    block_counts = Counter()
    for count, (_, source) in enumerate(blocks, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - count * weight / 8) <= 5
            for name, weight in weights.items()
        )

    repartitioned_mix = mix_sources(
        documents.repartition(7), weights, 1.0, 4, block_words=25
    )
    assert to_multiset(repartitioned_mix.pieces) == to_multiset(mix.pieces)


def test_handles_edge_case_rows_with_default_weights(spark, as_if_large):
    rows = [
        *[
            (1, "word " * 50_000, "a"),
            (2, None, "a"),
            (3, " \n", "a"),
            (None, "no id", "a"),
        ],
        *[(4, "one\xa0word", "B"), (5, "", "empty"), (6, "x " * 30_000, "é")],
        *[(7, "a repeated row", None)] * 3,
    ]
    sizes = {"B": 1, "a": 50_002, "empty": 0, "é": 30_000, None: 9}
    targets = reference_capped_allocation(
        sizes, dict(zip(sizes, [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values()), 2
    )
    documents = table(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mix = build_default_mix(documents)

    sampled_counts = Counter()
    for row in (result := mix.documents.collect()):
        assert (row.source_size, row.target) == (sizes[row.source], targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert sampled_counts == {
        source: math.floor(target) for source, target in targets.items()
    }
    pieces = extract_mix_texts(mix, documents).collect()
    assert (
        sum(len(piece.text.strip().split(" ")) for piece in pieces)
        == sampled_counts.total()
    )


def test_handles_empty_input(spark):
    mix = build_default_mix(table(spark, [], SOURCED_DOCUMENT_SCHEMA))
    assert mix.documents.isEmpty() and mix.pieces.isEmpty()


def test_rejects_too_many_sources(spark):
    documents = table(
        spark, [(n, "text", str(n)) for n in range(3)], SOURCED_DOCUMENT_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(documents, {}, max_sources=2)
