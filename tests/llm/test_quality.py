"""Tests for quality model held-out accuracy and prior estimation on deliberately corrupted text."""

import pytest

from kerbline.llm.quality import fit_quality_model
from tests.llm.support import TextGenerator, to_multiset, table


def make_low_quality_text(generator):
    words = generator.text(12).split()
    return generator.random.choice(
        [
            " | ".join(words),
            "!! ".join(words[:10] * 9).upper(),
            " ".join(word + "$$$" for word in words),
            " ".join(word for word in words[:5] for _ in range(20)),
        ]
    )


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_classifies_quality_without_negative_labels(spark, prior):
    generator = TextGenerator(1)
    labels = [generator.random.random() < prior for _ in range(1500)]
    rows = [
        (n, generator.text(12) if is_good else make_low_quality_text(generator))
        for n, is_good in enumerate(labels)
    ]
    trusted_ids = table(
        spark, [(n,) for n in range(0, 1200, 2) if labels[n]], "doc_id long"
    )

    model = fit_quality_model(table(spark, rows[:1200]), trusted_ids, max_examples=800)

    assert model.prior == pytest.approx(prior, abs=0.06)
    scores = table(spark, rows[1200:]).select("doc_id", model.score()).collect()
    assert sum(
        (score >= 0.7) == labels[doc_id] for doc_id, score in scores
    ) >= 0.98 * len(scores)


def test_scores_edge_case_rows_deterministically(spark):
    generator = TextGenerator(2)
    rows = [
        (n, generator.text(8) if n % 5 else make_low_quality_text(generator))
        for n in range(200)
    ]
    trailing_spam_text = generator.text(300) + " spam$$$" * 100_000
    edge_cases = [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, "🙉"),
        (203, trailing_spam_text),
        *rows[:2],
    ]
    trusted_ids = table(
        spark, [(None,), (200,), (1,), *zip(range(1, 200, 5))], "doc_id long"
    )

    def fit_and_score(documents):
        return to_multiset(
            documents, "doc_id", fit_quality_model(documents, trusted_ids).score()
        )

    result = fit_and_score(table(spark, rows + edge_cases))
    scores = dict(result.keys())
    assert result.total() == len(rows + edge_cases)
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[doc_id] for doc_id in (200, 201, 202)] == [0, 0, 0]
    assert scores[203] < 0.3
    assert result == fit_and_score(table(spark, edge_cases + rows[::-1]))


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text")]], ids=["no documents", "none trusted"]
)
def test_nonblank_text_passes_without_training_data(spark, rows):
    model = fit_quality_model(table(spark, rows), table(spark, [], "doc_id long"))
    scores = to_multiset(
        table(spark, [(1, "any $$$"), (2, None)]), "doc_id", model.score()
    )
    assert set(scores) == {(1, 1.0), (2, 0.0)}
    assert table(spark, []).select(model.score()).isEmpty()
