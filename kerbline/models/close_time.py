"""Predict a request's time to close from features available at creation.

The target is ``ln(1 + minutes)``. The base prediction is the category mean, falling back to the
agency mean and then the global mean. Small additive adjustments are applied for borough, channel
and weekday. Estimates with few supporting requests are shrunk toward the prior estimate. The model
is persisted as a plain table with one ``effect`` per factor and level.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import minutes_to_close
from kerbline.functions.text import label
from kerbline.models.holdout import assign_split
from kerbline.operators.joins import lookup_join
from kerbline.operators.shaping import union_by_name
from kerbline.runtime.scratch import ScratchSpace
from kerbline.sources.store import TableStore

log = logging.getLogger(__name__)

# Mean factors override one another from coarse to fine; adjustment factors add to the result.
# Each value is the weight of the prior estimate, as a pseudo-count of requests.
_MEAN_SMOOTHING = {"overall": 0.0, "agency": 1.0, "category": 0.5}
_ADJUSTMENT_SMOOTHING = {"borough": 50.0, "channel": 50.0, "weekday": 50.0}
_FACTOR_SMOOTHING = _MEAN_SMOOTHING | _ADJUSTMENT_SMOOTHING

# Labels and effects are fixed-point integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 100_000


def build_request_features(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the split, label and factor levels for each request."""
    scaled_label = F.round(F.log1p(minutes_to_close()) * _FIXED_POINT_SCALE).cast(
        "long"
    )
    return lookup_join(
        requests, locations.select("location_id", "borough"), "location_id"
    ).select(
        "request_id",
        assign_split("request_id", minutes_to_close()).alias("split"),
        scaled_label.alias("label"),
        F.lit("").alias("overall"),
        label("agency_code", blank="").alias("agency"),
        F.col("category_id").cast("string").alias("category"),
        label("borough", blank="").alias("borough"),
        label("submission_channel", blank="").alias("channel"),
        F.dayofweek("created_date").cast("string").alias("weekday"),
    )


def fit(features: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Fit an ``effect`` for each ``factor`` and ``level`` using only the training rows.

    Requests are pre-aggregated once per combination of levels, and all factors use those sums.
    """
    level_stats = scratch.save(
        features.where(F.col("split") == "train")
        .groupBy(*_FACTOR_SMOOTHING)
        .agg(F.count("*").alias("requests"), F.sum("label").alias("labels"))
    ).withColumn("estimate", F.lit(0))
    request_count = F.sum("requests")
    estimate_sum = F.sum(F.col("requests") * F.col("estimate"))

    def fit_factor(df: DataFrame, factor: str) -> DataFrame:
        effect = (F.sum("labels") - estimate_sum) / (
            request_count + _FACTOR_SMOOTHING[factor]
        )
        if factor in _MEAN_SMOOTHING:
            effect += estimate_sum / request_count
        by_level = df.groupBy(
            F.lit(factor).alias("factor"), F.col(factor).alias("level")
        )
        return by_level.agg(F.round(effect).cast("long").alias("effect"))

    means = []
    for factor in _MEAN_SMOOTHING:
        means.append(scratch.save(fit_factor(level_stats, factor)))
        level_stats = _apply_factors(level_stats, means[-1], [factor])
    return union_by_name(
        [*means, *(fit_factor(level_stats, factor) for factor in _ADJUSTMENT_SMOOTHING)]
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, which is null only if the training set was empty."""
    scored = _apply_factors(
        features.withColumn("estimate", F.lit(None)), model, _FACTOR_SMOOTHING
    )
    estimate = F.col("estimate")
    minutes = F.when(estimate < 0, 0.0).otherwise(
        F.expm1(estimate / _FIXED_POINT_SCALE)
    )
    return scored.select(*features.columns, minutes.alias("predicted_minutes"))


def _apply_factors(
    df: DataFrame, model: DataFrame, factors: Iterable[str]
) -> DataFrame:
    """Apply each factor's effect to ``estimate`` in order; unseen levels leave it unchanged."""
    for factor in factors:
        effects = model.where(F.col("factor") == factor).select("level", "effect")
        updated = (
            F.col("effect")
            if factor in _MEAN_SMOOTHING
            else F.col("estimate") + F.col("effect")
        )
        joined = lookup_join(df, effects.withColumnRenamed("level", factor), factor)
        df = joined.withColumn("estimate", F.coalesce(updated, "estimate")).drop(
            "effect"
        )
    return df


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute test RMSE on the ``ln(1 + minutes)`` scale for the model and a baseline.

    The baseline predicts each category's mean training label. Its error is derived from
    per-category sums, so the predictions are scanned only once.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    actual = F.col("label") / _FIXED_POINT_SCALE

    def sum_test_rows(value: Column) -> Column:
        return F.sum(F.when(is_test, value))

    category_stats = ScratchSpace(predictions.sparkSession).save_if_large(
        predictions.groupBy("category").agg(
            F.count_if(is_train).alias("train_rows"),
            F.sum(F.when(is_train, actual)).alias("train_sum"),
            F.count_if(is_test).alias("test_rows"),
            sum_test_rows(actual).alias("test_sum"),
            sum_test_rows(actual**2).alias("test_squares"),
            sum_test_rows((F.log1p("predicted_minutes") - actual) ** 2).alias(
                "model_squares"
            ),
        )
    )
    global_mean = category_stats.agg(
        F.try_divide(F.sum("train_sum"), F.sum("train_rows"))
    ).scalar()
    mean = F.col("mean")
    test_count = F.col("test_rows")
    baseline_sse = (
        F.col("test_squares") - 2 * mean * F.col("test_sum") + test_count * mean**2
    )

    def compute_rmse(sse: Column) -> Column:
        return F.sqrt(F.abs(F.try_divide(F.sum(sse), F.sum(test_count))))

    means = category_stats.withColumn(
        "mean", F.coalesce(F.try_divide("train_sum", "train_rows"), global_mean)
    )
    return means.agg(
        F.sum(test_count).alias("test_rows"),
        compute_rmse(F.col("model_squares")).alias("model_rmse"),
        compute_rmse(baseline_sse).alias("baseline_rmse"),
    )


def train_and_predict(
    requests: DataFrame, locations: DataFrame, store: TableStore
) -> DataFrame:
    """Fit, save and reload the model, then return its predictions for all requests.

    Commits ``close_time_model``, ``close_time_prediction`` and ``close_time_error`` together.
    """
    with store.writing(), ScratchSpace(store.spark) as scratch:
        features = scratch.save_if_large(build_request_features(requests, locations))
        model_parts = store.write("close_time_model", fit(features, scratch))
        scored = predict(features, store.read_parts(model_parts))
        prediction_parts = store.write(
            "close_time_prediction",
            scored.select(
                "request_id", "split", "predicted_minutes", "category", "label"
            ),
        )
        error_parts = store.write(
            "close_time_error", evaluate_holdout(store.read_parts(prediction_parts))
        )
        store.commit(
            replace={
                "close_time_model": model_parts,
                "close_time_prediction": prediction_parts,
                "close_time_error": error_parts,
            }
        )
    log.info(
        "Time to close on held-out requests: %s", store.read("close_time_error").first()
    )
    return store.read("close_time_prediction").select(
        "request_id", "split", "predicted_minutes"
    )
