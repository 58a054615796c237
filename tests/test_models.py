"""Tests for model accuracy on held-out data and for address directory resolution rules."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from kerbline.models import address_directory, borough, close_time
from kerbline.plans import models
from kerbline.schema import BOROUGHS
from kerbline.sources.store import TableStore, open_target
from kerbline.sources.tables import read_table, read_tables
from tests.support import model, rows
from tests.support.rows import (
    to_dicts,
    make_location,
    read_rows,
    make_request,
    to_tuples,
)
from tests.support.runs import query


def assign_split(row_id, label):
    return "unlabelled" if label is None else "train" if row_id % 5 else "test"


@query("close_time_model")
def test_every_request_gets_valid_close_time_prediction(run, data_dir):
    requests = read_rows(data_dir, "service_request")
    actual = to_tuples(run.result)
    assert sorted(row[:2] for row in actual) == sorted(
        (row["request_id"], assign_split(row["request_id"], model.minutes(row)))
        for row in requests
    )
    assert all(0 <= minutes < math.inf for _, _, minutes in actual)


def test_close_time_beats_category_means_on_held_out_requests(spark, sample, tmp_path):
    closed_requests = [
        row
        for row in read_rows(sample, "service_request")
        if model.minutes(row) is not None
    ]
    train, test = defaultdict(list), []
    for row in closed_requests:
        label = math.log1p(model.minutes(row))
        if row["request_id"] % 5:
            train[row["category_id"]].append(label)
            train["any"].append(label)
        else:
            test.append((row["request_id"], row["category_id"], label))

    result_df = models.close_time_model(spark, sample, str(tmp_path))

    predictions = dict(to_tuples(result_df, "request_id", "predicted_minutes"))
    rmsle = (
        fmean((math.log1p(predictions[key]) - label) ** 2 for key, _, label in test)
        ** 0.5
    )
    baseline_rmsle = (
        fmean((fmean(train[key] or train["any"]) - y) ** 2 for _, key, y in test) ** 0.5
    )
    assert rmsle < baseline_rmsle
    [metrics] = to_tuples(TableStore(spark, str(tmp_path)).read("close_time_error"))
    assert metrics == pytest.approx((len(test), rmsle, baseline_rmsle), rel=1e-4)


def test_close_time_ignores_test_labels(spark, awkward):
    requests_df, locations_df = read_tables(
        spark, awkward, "service_request", "incident_location"
    )
    shifted_date = F.expr(
        "if(request_id % 5 = 0, closed_date + INTERVAL 90 DAYS, closed_date)"
    )

    def get_predictions(df):
        result_df = close_time.train_and_predict(df, locations_df, open_target(spark))
        return dict(to_tuples(result_df, "request_id", "predicted_minutes"))

    modified_df = requests_df.withColumn("closed_date", shifted_date).repartition(3)
    assert get_predictions(modified_df) == get_predictions(requests_df)


def test_predictions_are_null_without_training_rows(spark, store):
    requests_df = rows.table(
        spark,
        "service_request",
        [make_request(1), make_request(5, closed="2020-02-01")],
    )
    locations_df = rows.table(
        spark, "incident_location", [make_location(1, borough=None), make_location(5)]
    )
    expected = [(1, "unlabelled", None), (5, "test", None)]
    assert (
        sorted(
            to_tuples(close_time.train_and_predict(requests_df, locations_df, store))
        )
        == expected
    )
    assert sorted(to_tuples(borough.train_and_predict(locations_df, store))) == expected


def read_labelled_points(data_dir):
    for row in read_rows(data_dir, "incident_location"):
        if row["latitude"] is not None and row["longitude"] is not None:
            name = model.fold(row["borough"])
            point = (float(row["latitude"]), float(row["longitude"]))
            yield row["location_id"], point, name if name in BOROUGHS else None


@query("borough_from_coordinates")
def test_every_point_gets_one_borough(run, data_dir):
    points = list(read_labelled_points(data_dir))
    actual = to_tuples(run.result)
    assert sorted(row[:2] for row in actual) == sorted(
        (key, assign_split(key, label)) for key, _, label in points
    )
    predictions = {key: name for key, _, name in actual}
    assert set(predictions.values()) <= set(BOROUGHS)
    point_predictions = {(point, predictions[key]) for key, point, _ in points}
    assert len(point_predictions) == len(dict(point_predictions))


def test_borough_accuracy_meets_nearest_centroid_baseline(spark, sample, tmp_path):
    points = [row for row in read_labelled_points(sample) if row[2]]
    train = defaultdict(list)
    for key, point, label in points:
        if key % 5:
            train[label].append(point)
    centroids = {
        name: [median_low(axis) for axis in zip(*train[name])] for name in BOROUGHS
    }
    test = [row for row in points if row[0] % 5 == 0]
    baseline_accuracy = fmean(
        label == min(centroids, key=lambda name: math.dist(centroids[name], point))
        for _, point, label in test
    )

    result_df = models.borough_from_coordinates(spark, sample, str(tmp_path))

    predictions = dict(to_tuples(result_df, "location_id", "predicted_borough"))
    accuracy = fmean(predictions[key] == label for key, _, label in test)
    assert accuracy >= baseline_accuracy
    [metrics] = to_tuples(TableStore(spark, str(tmp_path)).read("borough_accuracy"))
    assert metrics == pytest.approx((len(test), accuracy, baseline_accuracy))


def test_borough_enclave_is_learned_from_training_labels_only(spark, store):
    queens = [make_location(key, "38.30", "-41.30") for key in (1, 2, 3, 4)]
    bronx = [
        make_location(key, "38.60", "-41.60", borough="BRONX") for key in (6, 7, 8)
    ]
    enclave = [make_location(key, "38.55", "-41.55") for key in (11, 12)]
    held_out = [
        make_location(key, "38.55", "-41.55", borough="BRONX")
        for key in range(20, 60, 5)
    ]
    locations_df = rows.table(
        spark, "incident_location", queens + bronx + enclave + held_out
    )
    predictions_df = borough.train_and_predict(locations_df, store).where(
        "split = 'test'"
    )
    assert set(to_tuples(predictions_df, "predicted_borough")) == {("QUEENS",)}


@pytest.mark.parametrize(
    ("reported", "standard"),
    [
        (" 12  elm st. ", "12 ELM STREET"),
        ("12 ELM ST, GATE 2", "12 ELM STREET"),
        ("3 Pré Al #4b", "3 PRE ALLEE"),
        ("7 ST JOHN AVE APT C", "7 ST JOHN AVENUE"),
        ("9 NORTH GATE RD", "9 NORTH GATE ROAD"),
        ("TOWN HALL", "TOWN HALL"),
    ],
)
def test_address_normalization(spark, reported, standard):
    locations_df = rows.table(
        spark, "incident_location", [make_location(1, incident_address=reported)]
    )
    normalized_df = address_directory.with_standard_address(locations_df)
    assert to_tuples(normalized_df, "standard_address") == [(standard,)]


def test_directory_merges_variants_and_ignores_outlier_coordinates(spark, store):
    locations = [
        make_location(1, "38.5001"),
        make_location(2, "38.5002", incident_address="1 Elm St, Gate 1"),
        make_location(3, "-41.5", "38.5", city=None),
        make_location(4, "38.5001", incident_zip=None, borough="BRONX"),
        make_location(5, "38.9", incident_zip=None),
        make_location(6, "39.5", incident_address="2 OAK ROAD"),
        make_location(7, incident_address=" "),
    ]
    requests = [
        make_request(key, location_id=location_id)
        for key, location_id in enumerate([2, 2, 3, 3, 3, 3, 7])
    ]

    directory_df = address_directory.build_directory(
        rows.table(spark, "incident_location", locations),
        rows.table(spark, "service_request", requests),
        store,
    )

    columns = (
        "address_id",
        "incident_zip",
        "borough",
        "latitude",
        "point_status",
        "total_requests",
    )
    assert sorted(to_tuples(directory_df, *columns)) == [
        (1, "00101", "QUEENS", Decimal("38.5002"), "confirmed", 6),
        (5, None, "QUEENS", Decimal("38.9"), "unverified", 0),
        (6, "00101", "QUEENS", None, "missing", 0),
    ]
    assert dict(to_tuples(store.read("location_address"))) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 6,
    }


@query("master_address_directory")
def test_directory_covers_every_location_with_address(run, spark, data_dir):
    locations = to_dicts(read_table(spark, data_dir, "incident_location"))
    ids_with_address = {
        row["location_id"] for row in locations if model.clean(row["incident_address"])
    }
    requests = read_rows(data_dir, "service_request")

    entries = to_dicts(run.result)

    assert sum(entry["locations"] for entry in entries) == len(ids_with_address)
    assert sum(entry["total_requests"] for entry in entries) == sum(
        row["location_id"] in ids_with_address for row in requests
    )
    assert len(
        {(row["standard_address"], row["incident_zip"]) for row in entries}
    ) == len(entries)
    source_points = {(row["latitude"], row["longitude"]) for row in locations} | {
        (None, None)
    }
    assert {(row["latitude"], row["longitude"]) for row in entries} <= source_points
