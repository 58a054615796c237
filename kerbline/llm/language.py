"""Language identification from TF-IDF weighted character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import (
    map_text_chunks,
    row_key,
    count_by_bucket,
    make_text_udf,
)
from kerbline.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from kerbline.runtime.literal import literal_table

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# Sentinel for n-grams that extend past the end of the text. Sorts after every real feature.
_PADDING_FEATURE = _NUM_FEATURES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Full documents are too easy to train or calibrate on, so add excerpts with these word counts.
_EXCERPT_WORDS = (1, 3, 12)
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with its IDF values and calibration temperature.

    ``features`` lists the features with any nonzero weight, and ``weights`` holds their
    per-language weights.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 4000,
    max_languages: int = 256,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Document frequencies are computed over all labelled documents. Weights are fitted on a
    hash-based sample of at most ``max_examples`` documents, split equally across languages. A
    fifth of the sample is held out to calibrate the temperature. To bound the model size, more
    than ``max_languages`` distinct labels raises ``ValueError``.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. If no rows remain, the model
    has no languages. Duplicate rows are counted once per occurrence.
    """
    labelled = documents.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    language_counts = dict(
        sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    )
    if len(language_counts) > min(max_languages, max_examples):
        raise ValueError(
            f"There are more than {min(max_languages, max_examples)} languages"
        )
    if not language_counts:
        return LanguageModel((), np.ones(0), np.zeros(0, int), np.zeros((0, 0)), 1.0)
    doc_frequencies = count_by_bucket(
        labelled, lambda texts: _ngram_counts(texts)[1], _NUM_FEATURES
    )
    idf = (
        1 + np.log((1 + sum(language_counts.values())) / (1 + doc_frequencies))
    ).astype(np.float32)

    training, holdout = _build_train_holdout_sets(
        labelled, language_counts, max_examples // len(language_counts), idf
    )
    weights = learner.fit(training, _NUM_FEATURES, len(language_counts))
    logits = np.array(
        [example.values @ weights[example.features] for example in holdout]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in holdout])
    )
    active_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        tuple(language_counts),
        idf,
        active_features,
        weights[active_features],
        temperature,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, along with its ``score``.

    The score is a calibrated probability. Ties go to the first language in code point order.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages. No shuffle is required. Empty input returns an empty result.
    """
    language, score = F.lit(UNDETERMINED), F.lit(0.0)
    if model.languages:
        prediction = _predict_language(documents, model)
        has_letters = F.col("text").rlike(_LETTER_PATTERN)
        language = F.when(
            has_letters, F.lit(list(model.languages))[prediction.label]
        ).otherwise(language)
        score = F.when(has_letters, prediction.score).otherwise(score)
    return documents.withColumns({"lang_pred": language, "score": score})


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    # Features without weights all map to a trailing zero entry.
    weight_indices = np.full(_NUM_FEATURES, len(model.features), np.int32)
    weight_indices[model.features] = np.arange(len(model.features))
    weights_by_language = np.pad(
        np.ascontiguousarray(model.weights.T), ((0, 0), (0, 1))
    )
    weights_by_language = weights_by_language / model.temperature
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.idf, weight_indices, weights_by_language)
    )

    def predict(texts: pa.Array) -> pa.Array:
        idf, feature_to_index, weights = broadcast_model.value
        offsets, features, values = _tf_idf(texts, idf)
        indices = feature_to_index[features].astype(np.intp)
        logits = [
            _sum_by_text(language_weights[indices] * values, offsets)
            for language_weights in weights
        ]
        probabilities = softmax(np.column_stack(logits))
        predictions = [
            probabilities.argmax(axis=1).astype(np.int32),
            probabilities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(predictions, ["label", "score"])

    return make_text_udf(predict, "label int, score double")("text")


def _ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each lowercased text and return ``(offsets, features)``.

    Text ``i`` maps to ``features[offsets[i] : offsets[i + 1]]``, with one entry per position and
    n-gram length.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null("")).cast(pa.binary())
    padded = [f" {text.decode(errors='replace')} " for text in lowercased.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    offsets = np.cumsum([0, *map(len, padded)])

    features = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for char_index in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[char_index:]) * _HASH_MULTIPLIER
        features[: len(hashes), char_index] = hashes >> (32 - _FEATURE_BITS)
    for chars_left in range(1, _MAX_NGRAM_LENGTH):
        features[np.maximum(offsets[1:] - chars_left, offsets[:-1]), chars_left:] = (
            _PADDING_FEATURE
        )
    return offsets * _MAX_NGRAM_LENGTH, features.ravel()


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text offsets, distinct features and counts. Every text has at least one feature."""
    offsets, features = _ngram_features(texts)
    for start, end in pairwise(offsets.tolist()):
        features[start:end].sort()
    is_run_start = np.ones(len(features) + 1, bool)
    is_run_start[1:-1] = features[1:] != features[:-1]
    run_starts = np.flatnonzero(is_run_start)
    features = features[run_starts[:-1]]
    # Each text ends with one run of _PADDING_FEATURE, which also separates it from the next text.
    is_valid = features != _PADDING_FEATURE
    offsets = np.searchsorted(run_starts, offsets) - np.arange(len(offsets))
    return offsets, features[is_valid].astype(np.intp), np.diff(run_starts)[is_valid]


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, features and sublinear TF-IDF values, L2-normalized per text."""
    offsets, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(_sum_by_text(values * values, offsets)).astype(np.float32)
    return offsets, features, values / np.repeat(norms, np.diff(offsets))


def _sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, offsets[:-1], dtype=np.float64)


def _build_train_holdout_sets(
    labelled: DataFrame,
    language_counts: dict[str, int],
    max_per_language: int,
    idf: np.ndarray,
) -> tuple[list[Example], list[Example]]:
    """Vectorize sampled documents and their excerpts, and split into training and holdout sets."""
    # Row keys are uniform hashes, so this fraction of their range holds about twice the rows needed.
    fractions = [
        (language, label, 2 * (max_per_language + 10) / num_rows)
        for label, (language, num_rows) in enumerate(language_counts.items())
    ]
    fractions_df = literal_table(
        labelled.sparkSession, fractions, "lang string, label int, share double"
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("row_key"))
    sample = (
        labelled.select("lang", "text", row_key().alias("row_key"))
        .join(F.broadcast(fractions_df), "lang")
        .where(F.col("row_key") / 2.0**64 + 0.5 <= F.col("share"))
        .withColumn("place", row_number)
        .where(F.col("place") <= max_per_language)
        .withColumn("words", F.split(F.trim("text"), r"\s+"))
    )

    def extract_excerpt(num_words: int) -> Column:
        start = F.pmod(F.hash("row_key", F.lit(num_words)), F.size("words")) + 1
        return F.array_join(F.slice("words", start, num_words), " ")

    def vectorize(chunk: pa.RecordBatch) -> list:
        offsets, features, values = _tf_idf(chunk["text"], idf)
        list_columns = (
            pa.ListArray.from_arrays(offsets, array)
            for array in (np.int32(features), values)
        )
        return [chunk["label"], chunk["place"], chunk["view"], *list_columns]

    augmented_texts = F.posexplode(
        F.array("text", *map(extract_excerpt, _EXCERPT_WORDS))
    ).alias("view", "text")
    table = map_text_chunks(
        sample.select("label", "place", augmented_texts),
        vectorize,
        "label int, place int, view int, features array<int>, values array<float>",
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("label", "place", "view")])
    training, holdout = [], []
    for label, row_number, _, features, values in zip(*table.columns):
        example = Example(
            features.values.to_numpy(), values.values.to_numpy(), label.as_py()
        )
        (training if row_number.as_py() % _HOLDOUT_INTERVAL else holdout).append(
            example
        )
    return training, holdout
