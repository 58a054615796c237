"""Held-out accuracy, calibration and sparsity, on languages that are made up for the tests."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import language
from kerbline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from kerbline.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    table,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ri mo ta len su do vi",
    "bb": "ka ri mo ta sch ü ber ung",
    "cc": "при вет ми ра ко ты 語 の",
}


def make_corpus(seed, count, make_text):
    generators = [
        (lang, TextGenerator(seed, syllables)) for lang, syllables in SYLLABLES.items()
    ]
    return [
        (n, make_text(generator), lang)
        for n in range(count)
        for lang, generator in generators
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(1, 400, lambda generator: generator.text(4))
    unusable_rows = [
        (None, None, "dd"),
        (1, "12 + 3", "dd"),
        (2, "kari", None),
        *rows[:3],
    ]
    return fit_language_model(
        table(spark, rows + unusable_rows, LABELLED_DOCUMENT_SCHEMA), max_examples=900
    )


def test_identifies_language_of_held_out_documents(spark, model):
    documents = table(
        spark,
        make_corpus(2, 100, lambda generator: generator.text(2).upper()),
        LABELLED_DOCUMENT_SCHEMA,
    )
    result = identify_languages(documents, model)
    assert model.languages == tuple(SYLLABLES)
    assert to_multiset(result, "lang", "lang_pred") == {
        (lang, lang): 100 for lang in SYLLABLES
    }


def test_single_word_scores_are_calibrated(spark, model):
    documents = table(
        spark,
        make_corpus(3, 600, lambda generator: generator.words(1)[0]),
        LABELLED_DOCUMENT_SCHEMA,
    )
    rows = identify_languages(documents, model).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert 0.8 < accuracy < 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.04)


def test_handles_edge_case_rows(spark, model):
    mostly_cc_text = (
        TextGenerator(4).text(300)
        + " "
        + TextGenerator(4, SYLLABLES["cc"]).text(20_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙉"),
        (4, mostly_cc_text),
        *[(None, "ü")] * 2,
    ]
    documents = table(
        spark, [(*row, "old") for row in rows], f"{DOCUMENT_SCHEMA}, score string"
    )
    result = identify_languages(documents, model)
    assert_extra_columns_preserved(result)
    assert to_multiset(result, "doc_id", "lang_pred") == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (4, "cc"), (None, "bb"), (None, "bb")]
    )
    assert all(
        (score > 0) == (lang != "und")
        for lang, score in to_multiset(result, "lang_pred", "score")
    )


def reference_ngram_counts(text):
    code_points = [max(ord(char), ord(" ")) for char in f" {text.lower()} "]
    counts = Counter()
    for start in range(len(code_points)):
        ngram_hash = 0
        for code_point in code_points[start : start + 4]:
            ngram_hash = (ngram_hash + code_point) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 14] += 1
    return counts


def test_each_text_is_scored_only_on_its_own_ngrams(spark):
    rng = np.random.default_rng(0)
    idf = rng.uniform(1, 9, 2**18).astype(np.float32)
    weights = rng.normal(size=(2**18, 3)).astype(np.float32)
    weights[1::2] = 0
    model = LanguageModel(
        tuple(SYLLABLES), idf, np.arange(0, 2**18, 2), weights[::2], 0.7
    )
    texts = [
        "a",
        None,
        "",
        "a",
        "a",
        "Ab",
        " ",
        "Ü\tb\n",
        "語🙉の",
        "o" * 70_000,
        TextGenerator(5).text(9),
    ]
    documents = table(spark, [(1, text) for text in texts]).coalesce(1)

    result = (
        identify_languages(documents, model)
        .select("text", "lang_pred", "score")
        .collect()
    )

    assert Counter(row.text for row in result) == Counter(texts)
    for text, *actual in result:
        expected = ["und", 0]
        if text and text.strip():
            features, counts = map(list, zip(*reference_ngram_counts(text).items()))
            tfidf = (1 + np.log(counts)) * idf[features]
            probabilities = softmax(
                tfidf / np.linalg.norm(tfidf) @ weights[features] / 0.7
            )
            expected = [
                model.languages[probabilities.argmax()],
                pytest.approx(probabilities.max()),
            ]
        assert actual == expected


def test_ngram_counting_does_not_copy_ngrams():
    texts = pa.array(["kari mota lensu dovi " * 100] * 60)
    ngram_bytes = texts.nbytes * 4 * np.dtype(np.uint32).itemsize
    tracemalloc.start()
    try:
        language._ngram_counts(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The code points and their running hashes use about as much memory as the n-grams.
    assert peak_bytes < 2.5 * ngram_bytes


def test_handles_empty_input(spark, model):
    assert identify_languages(table(spark, []), model).isEmpty()
    empty_model = fit_language_model(table(spark, [], LABELLED_DOCUMENT_SCHEMA))
    result = identify_languages(table(spark, [(1, "text")]), empty_model)
    assert set(to_multiset(result, "lang_pred", "score")) == {("und", 0.0)}


def test_l1_penalty_keeps_noise_weights_at_zero():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([label, rng.integers(2, 500)]), np.float32([1, 0.3]), label)
        for label in rng.integers(0, 2, 500)
    ]
    weights = Ftrl(l1=1.0).fit(examples, features=500, classes=2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]
    assert not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
