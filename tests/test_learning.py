"""Evaluate the ML models on held-out data."""

import collections
import json
import math
import os
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from plimsoll.functions.time import parse_timestamp
from plimsoll.learning import particulars, weather
from plimsoll.plans import weather_sql
from plimsoll.plans.learning import HELD_OUT_FROM
from plimsoll.sources.tables import SCHEMAS, read_forecasts, read_messages
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    make_messages_df,
    records,
    run_sql,
)


@pytest.fixture(scope="module")
def fleet_dir():
    """Return the path of the largest sample dataset, which has enough held-out vessels for evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def load_held_out_scores(model_dir) -> list[dict]:
    assert (model_dir / "model/metadata").is_dir()
    return json.loads((model_dir / "held_out.json").read_text())


def test_draught_model_outperforms_mean_baseline(spark, fleet_dir, tmp_path):
    rows = records(
        particulars.learn_missing_draught(
            read_messages(spark, fleet_dir), str(tmp_path)
        )
    )
    assert all(math.isfinite(row["predicted"]) for row in rows)
    training_mean = fmean(
        row["draught"] for row in rows if row["draught"] and not row["held_out"]
    )
    held_out = [row for row in rows if row["draught"] and row["held_out"]]
    mae = fmean(abs(row["predicted"] - row["draught"]) for row in held_out)
    assert mae <= 0.65 * fmean(abs(training_mean - row["draught"]) for row in held_out)
    assert load_held_out_scores(tmp_path) == [
        {"n_vessels": len(held_out), "mean_absolute_error": pytest.approx(mae)}
    ]


def test_ship_class_model_meets_held_out_accuracy_threshold(spark, fleet_dir, tmp_path):
    rows = records(
        particulars.learn_ship_class(read_messages(spark, fleet_dir), str(tmp_path))
    )
    held_out = [row for row in rows if row["ship_class"] and row["held_out"]]
    assert fmean(row["predicted"] == row["ship_class"] for row in held_out) >= 0.75
    assert {row["predicted"] for row in rows} <= {
        row["ship_class"] for row in rows if not row["held_out"]
    } - {None}
    assert {row["ship_class"] for row in load_held_out_scores(tmp_path)} == {
        row["ship_class"] for row in held_out
    }


def test_loaded_state_model_meets_held_out_accuracy_threshold(
    spark, fleet_dir, tmp_path
):
    rows = records(
        particulars.learn_loaded_state(read_messages(spark, fleet_dir), str(tmp_path))
    )
    accuracy = fmean(
        row["predicted"] == row["loaded"]
        for row in rows
        if row["loaded"] and row["held_out"]
    )
    assert {row["predicted"] for row in rows} == {1, 2}
    assert accuracy >= 0.8
    assert load_held_out_scores(tmp_path)[0]["accuracy"] == pytest.approx(accuracy)


def test_speed_model_outperforms_per_vessel_mean_baseline(spark, fleet_dir, tmp_path):
    messages_df = read_messages(spark, fleet_dir)
    forecasts_df = read_forecasts(spark, fleet_dir)
    splits_by_vessel = collections.defaultdict(lambda: ([], []))
    for row in records(
        weather.train_speed_model(
            messages_df, forecasts_df, HELD_OUT_FROM, str(tmp_path)
        )
    ):
        assert math.isfinite(row["predicted"])
        splits_by_vessel[row["mmsi"]][row["held_out"]].append(row)
    model_maes, baseline_maes = [], []
    for training, held_out in splits_by_vessel.values():
        if held_out and len(training) >= 10:
            training_mean = fmean(row["speed"] for row in training)
            model_maes.append(
                fmean(abs(row["predicted"] - row["speed"]) for row in held_out)
            )
            baseline_maes.append(
                fmean(abs(training_mean - row["speed"]) for row in held_out)
            )
    assert len(model_maes) >= 100
    assert fmean(model_maes) <= 0.85 * fmean(baseline_maes)


def test_regime_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_dir, tmp_path
):
    regimes_df = weather.cluster_regimes(
        read_forecasts(spark, sample_dir), str(tmp_path)
    )
    assert_same_rows(
        weather.assign_regimes(read_forecasts(spark, sample_dir), str(tmp_path)),
        regimes_df,
    )

    regime_by_node = {
        (row["valid_time"], row["lat"], row["lon"]): row["regime"]
        for row in records(regimes_df)
    }
    features_by_node = {
        (row["valid_time"], row["lat"], row["lon"]): values
        for row in run_sql(sample_dir, weather_sql.CURRENT_GRID)
        if None not in (values := [row[name] for name in weather.REGIME_PARAMETERS])
    }
    assert regime_by_node.keys() == features_by_node.keys()
    points, labels = np.array(list(features_by_node.values())), np.array(
        [regime_by_node[node] for node in features_by_node]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_clustering_handles_single_node_with_zero_variance(spark, tmp_path):
    rows = [
        (name, at(0), 0.0, 0.0, at(0), 1.0)
        for name in weather.REGIME_PARAMETERS.values()
    ]
    regimes_df = weather.cluster_regimes(
        frame(spark, SCHEMAS["weather_nodes"], rows), str(tmp_path)
    )
    assert collect_column(regimes_df, "regime", "lat") == [0]


@pytest.mark.parametrize(
    ("learn", "label", "changed"),
    [
        (particulars.learn_missing_draught, "draught", "draught * 3"),
        (particulars.learn_ship_class, "ship_type", "IF(ship_type = 30, 37, 30)"),
        (
            particulars.learn_loaded_state,
            "loaded",
            "IF(loaded IN (1, 2), 3 - loaded, loaded)",
        ),
    ],
    ids=["draught", "class", "loaded"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, learn, label, changed
):
    messages_df = read_messages(spark, sample_dir)
    perturbed_df = messages_df.withColumn(
        label, expr(f"IF(right(mmsi, 1) IN ('0', '5'), {changed}, {label})")
    )
    results = learn(messages_df, f"{tmp_path}/true"), learn(
        perturbed_df.repartition(7), f"{tmp_path}/false"
    )
    assert_same_rows(*(result.drop(label, "ship_class") for result in results))


def test_held_out_speeds_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    messages_df = read_messages(spark, sample_dir)
    forecasts_df = read_forecasts(spark, sample_dir)
    is_held_out_label = (
        parse_timestamp() >= parse_timestamp(lit(HELD_OUT_FROM))
    ) & col("speed").between(1, 100)
    perturbed_df = messages_df.withColumn(
        "speed", when(is_held_out_label, 50.0).otherwise(col("speed"))
    )
    original_predictions = weather.train_speed_model(
        messages_df, forecasts_df, HELD_OUT_FROM, f"{tmp_path}/true"
    )
    perturbed_predictions = weather.train_speed_model(
        perturbed_df, forecasts_df, HELD_OUT_FROM, f"{tmp_path}/false"
    )
    assert_same_rows(
        original_predictions.drop("speed"), perturbed_predictions.drop("speed")
    )


@pytest.mark.parametrize("n_training", [0, 1])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, n_training):
    report = {
        "length": 80.0,
        "beam": 10.0,
        "draught": 3.5,
        "ship_type": 30,
        "loaded": 1,
    }
    ids = ["200000000", "200000001"][: 1 + n_training]
    messages_df = make_messages_df(spark, [report | {"mmsi": mmsi} for mmsi in ids])
    learners = (
        particulars.learn_missing_draught,
        particulars.learn_ship_class,
        particulars.learn_loaded_state,
    )
    predictions = [
        collect_column(
            learn(messages_df, f"{tmp_path}/{learn.__name__}"), "predicted", "mmsi"
        )[0]
        for learn in learners
    ]
    assert predictions == [
        pytest.approx(3.5),
        *(("fishing", 1) if n_training else (None, None)),
    ]
