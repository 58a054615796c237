"""Predict a location's borough from its coordinates alone.

The model is a multi-resolution grid. A point is assigned the majority borough of the finest
enclosing cell that has a clear majority, so boundaries are as precise as the data allows. If no
cell has one, the prediction falls back to the borough with the nearest median point.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.models.holdout import assign_split
from kerbline.operators.joins import lookup_join
from kerbline.operators.quantiles import median_points
from kerbline.quality.locations import has_point
from kerbline.reports.star import canonical_borough
from kerbline.runtime.scratch import ScratchSpace
from kerbline.schema import BOROUGHS
from kerbline.sources.store import TableStore

log = logging.getLogger(__name__)

# Cells per degree in each grid, finest first.
_GRID_RESOLUTIONS = (1600, 400, 100)
# A clear majority leads all other boroughs combined by at least this many locations.
_MIN_MAJORITY_LEAD = 2


@dataclass(frozen=True)
class BoroughModel:
    """The grid cells with a clear majority, and each borough's median latitude and longitude."""

    cells: DataFrame
    centres: dict[str, tuple[float, float]]


def _grid_cell(grid: int) -> Column:
    row, column = (
        F.floor(F.col(axis).cast("double") * grid) for axis in ("latitude", "longitude")
    )
    return F.struct(F.lit(grid).alias("grid"), row.alias("row"), column.alias("column"))


def fit(points: DataFrame, scratch: ScratchSpace) -> BoroughModel:
    """Fit the model on points whose ``label`` column is their borough."""
    borough_counts = [
        F.struct(
            F.count_if(F.col("label") == name).alias("votes"),
            F.lit(name).alias("borough"),
        )
        for name in BOROUGHS
    ]
    cells = (
        points.select(
            F.explode(F.array(*map(_grid_cell, _GRID_RESOLUTIONS))).alias("cell"),
            "label",
        )
        .groupBy("cell")
        .agg(F.greatest(*borough_counts).alias("best"), F.count("*").alias("votes"))
        .where(2 * F.col("best.votes") - F.col("votes") >= _MIN_MAJORITY_LEAD)
        .select("cell", F.col("best.borough").alias("majority"))
    )
    centres = {
        row.label: (float(row.median_latitude), float(row.median_longitude))
        for row in median_points(points, "label").collect()
    }
    return BoroughModel(scratch.save(cells), centres)


def nearest_centre(model: BoroughModel) -> Column:
    """Return the borough with the nearest median point, by Euclidean distance in degrees."""
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    candidates = [
        F.struct(
            F.hypot(lat - centre_lat, lon - centre_lon).alias("distance"),
            F.lit(borough).alias("borough"),
        )
        for borough, (centre_lat, centre_lon) in model.centres.items()
    ]
    if not candidates:
        return F.lit(None).cast("string")
    return F.array_min(F.array(*candidates))["borough"]


def predict(points: DataFrame, model: BoroughModel, scratch: ScratchSpace) -> DataFrame:
    """Add ``predicted_borough``, which is null only if the training set was empty."""
    predictions = points.withColumn("predicted_borough", nearest_centre(model))
    for resolution in reversed(_GRID_RESOLUTIONS):
        # A lookup join may scan its input twice, which would compound across iterations.
        predictions = scratch.save_if_large(
            lookup_join(
                predictions.withColumn("cell", _grid_cell(resolution)),
                model.cells,
                "cell",
            )
            .withColumn(
                "predicted_borough", F.coalesce("majority", "predicted_borough")
            )
            .drop("cell", "majority")
        )
    return predictions


def train_and_predict(locations: DataFrame, store: TableStore) -> DataFrame:
    """Train the model and return the predicted borough of every location with coordinates.

    Publishes ``predicted_borough`` as a separate table, leaving the location table's reported
    boroughs unchanged, and ``borough_accuracy`` with the accuracy on held-out locations.
    """
    points = locations.where(has_point()).withColumn("label", canonical_borough())
    split = assign_split("location_id", F.col("label")).alias("split")
    points = points.select("location_id", "latitude", "longitude", "label", split)
    with store.writing(), ScratchSpace(store.spark) as scratch:
        model = fit(points.where(F.col("split") == "train"), scratch)
        predictions = predict(points, model, scratch)

        def accuracy(prediction: Column) -> Column:
            return F.avg((prediction == F.col("label")).cast("int"))

        tables = {
            "predicted_borough": predictions.select(
                "location_id", "split", "predicted_borough"
            ),
            "borough_accuracy": predictions.where(F.col("split") == "test").agg(
                F.count("*").alias("test_rows"),
                accuracy(F.col("predicted_borough")).alias("model_accuracy"),
                accuracy(nearest_centre(model)).alias("nearest_centre_accuracy"),
            ),
        }
        store.commit(replace=store.write_all(tables))
    log.info(
        "Boroughs of held-out locations: %s", store.read("borough_accuracy").first()
    )
    return store.read("predicted_borough")
