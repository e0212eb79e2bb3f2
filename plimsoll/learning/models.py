"""Shared helpers for feature assembly, model persistence, prediction and holdout evaluation."""

import json
import logging
from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit

from plimsoll.functions.columns import ColumnOrName
from plimsoll.sources import files

log = logging.getLogger(__name__)

_MISSING_VALUE_SENTINEL = -1e4
_ROWS_PER_TASK = 1_000_000


def assemble_features(df: DataFrame, features: Iterable[ColumnOrName]) -> DataFrame:
    """Add a `features` vector column. The input columns must be numeric and non-null."""
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def impute_for_trees(features: Iterable[ColumnOrName]) -> list[Column]:
    """Replace nulls with a sentinel that a decision tree can split from all real values."""
    return [coalesce(feature, lit(_MISSING_VALUE_SENTINEL)) for feature in features]


def fit_and_save_model(
    estimator: Estimator, train_df: DataFrame, key_columns: Sequence[str], folder: str
) -> Model | None:
    """Fit a model, save it to a new `folder`, and return the reloaded model, or None if `train_df` is empty.

    Rows are repartitioned and sorted by the unique key `key_columns`, so the model does not depend on
    the input partitioning. Pass empty `key_columns` for single-pass solvers that only sum over the
    rows, which need neither repartitioning nor caching.
    """
    if not (n_rows := train_df.count()):
        return None
    input_columns = [
        name for name in ("features", "label", "weight") if name in train_df.columns
    ]
    examples = train_df.select(*input_columns)
    if key_columns:
        n_partitions = max(
            train_df.sparkSession.sparkContext.defaultParallelism,
            n_rows // _ROWS_PER_TASK,
        )
        examples = (
            train_df.repartition(n_partitions, *key_columns)
            .sortWithinPartitions(*key_columns)
            .select(*input_columns)
            .persist()
        )
    try:
        model = estimator.fit(examples)
    finally:
        examples.unpersist()
    model.save(model_path(folder))
    return type(model).load(model_path(folder))


def model_path(folder: str) -> str:
    """Return the path where `fit_and_save_model` saves the model."""
    return files.qualify_path(f"{folder}/model")


def predict(model: Model | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, which is null if there is no model."""
    return (
        model.transform(df)
        if model
        else df.withColumn("prediction", lit(None).cast("double"))
    )


def report(metrics: DataFrame, folder: str) -> None:
    """Log a model's few rows of held-out scores, and save them beside it as `held_out.json`."""
    rows = [row.asDict() for row in metrics.collect()]
    log.info("Held-out scores of %s: %s", folder, rows)
    files.write_atomic(f"{folder}/held_out.json", json.dumps(rows, indent=2).encode())


def mean_absolute_error(label: str) -> Column:
    """Return an aggregate expression for the mean absolute error of `predicted` against a numeric label."""
    return avg(F.abs(col("predicted") - col(label))).alias("mean_absolute_error")


def accuracy(label: str) -> Column:
    """Return an aggregate expression for the accuracy of `predicted` against a class label."""
    return avg((col("predicted") == col(label)).cast("int")).alias("accuracy")
