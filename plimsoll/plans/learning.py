"""Queries that train a model, save it, and run inference with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.learning import particulars, weather
from plimsoll.sources.tables import read_forecasts, read_messages
from plimsoll.workspace import new_output_path

HELD_OUT_FROM = "2024-03-02T00:00:00Z"


def learn_missing_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's typical draught from its size and type."""
    return particulars.learn_missing_draught(
        read_messages(spark, data_dir), new_output_path(spark, "draught-model")
    )


def learn_ship_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's class from hull and movement features."""
    return particulars.learn_ship_class(
        read_messages(spark, data_dir), new_output_path(spark, "class-model")
    )


def learn_loaded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from draught whether an inland vessel is laden or empty at each report."""
    return particulars.learn_loaded_state(
        read_messages(spark, data_dir), new_output_path(spark, "loaded-model")
    )


def learn_speed_in_weather(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Predict the speed of vessels under way from waves and wind, training on data before `held_out_from`."""
    messages = read_messages(spark, data_dir)
    forecasts = read_forecasts(spark, data_dir)
    return weather.train_speed_model(
        messages, forecasts, held_out_from, new_output_path(spark, "speed-model")
    )


def cluster_weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the grid nodes into eight weather regimes."""
    return weather.cluster_regimes(
        read_forecasts(spark, data_dir), new_output_path(spark, "regimes"), 8
    )
