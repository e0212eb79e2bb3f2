"""Train models to impute missing vessel particulars: typical draught, ship class and loaded state.

Manually entered values contain typos, so each vessel is described by the medians of its reports.
Vessels whose MMSI ends in 0 or 5 are `held_out` of training, to evaluate each model on unseen vessels.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    least,
    lit,
    ln,
    min_by,
    percentile_approx,
    struct,
    substring,
    when,
)

from plimsoll.functions.columns import is_true
from plimsoll.functions.fields import (
    positive_or_null,
    is_digits,
    is_positive_finite,
    has_valid_speed,
    is_stationary,
    is_under_way,
)
from plimsoll.learning.models import (
    accuracy,
    fit_and_save_model,
    impute_for_trees,
    mean_absolute_error,
    predict,
    report,
    assemble_features,
)
from plimsoll.operators.joins import skew_safe_lookup_join
from plimsoll.operators.medians import compute_lower_medians
from plimsoll.workspace import materialize

# Inclusive range of ship type codes for each vessel class.
SHIP_CLASSES = {
    "fishing": (30, 30),
    "pleasure": (37, 37),
    "tug": (52, 52),
    "passenger": (60, 69),
    "cargo": (70, 79),
    "tanker": (80, 89),
    "inland": (8000, 2**31 - 1),
}

_DEFAULT_DRAUGHT_BEAM_RATIO = 0.35
_MAX_LOG_VALUE = 700


def learn_missing_draught(messages: DataFrame, folder: str) -> DataFrame:
    """Train a model to predict draught from vessel size and type.

    Returns each vessel of known size with its median `draught`, if any, and the `predicted` draught.
    Hulls of a class scale proportionally, so the model is a log-log regression. Without training
    data, the prediction falls back to a default draught-to-beam ratio.
    """
    measures = {
        name: positive_or_null(name)
        for name in ("length", "beam", "ship_type", "draught")
    }
    vessels = materialize(
        compute_lower_medians(_filter_valid_mmsi(messages), ["mmsi"], **measures)
        .filter("length IS NOT NULL AND beam IS NOT NULL")
        .withColumns({"held_out": _is_holdout(), "label": ln("draught")})
    )
    one_hot_classes = [
        is_true(col("ship_type").between(*code_range)).cast("int")
        for code_range in SHIP_CLASSES.values()
    ]
    examples = assemble_features(vessels, [ln("length"), ln("beam"), *one_hot_classes])
    estimator = LinearRegression(solver="normal", regParam=0.01)
    model = fit_and_save_model(
        estimator,
        examples.filter("NOT held_out AND label IS NOT NULL"),
        ["mmsi"],
        folder,
    )

    model_draught = exp(least("prediction", lit(_MAX_LOG_VALUE)))
    predicted = model_draught if model else col("beam") * _DEFAULT_DRAUGHT_BEAM_RATIO
    result = predict(model, examples).select(
        "mmsi", "held_out", "draught", predicted.alias("predicted")
    )
    report(
        result.filter("held_out").agg(
            count("draught").alias("n_vessels"), mean_absolute_error("draught")
        ),
        folder,
    )
    return result


def learn_ship_class(messages: DataFrame, folder: str) -> DataFrame:
    """Train a classifier to predict ship class from hull and motion features.

    Returns each vessel with the `ship_class` of its most frequently reported type, if any, and the `predicted` class.
    """
    valid_messages = _filter_valid_mmsi(messages)
    most_frequent_types = (
        valid_messages.filter("ship_type > 0")
        .groupBy("mmsi", "ship_type")
        .count()
        .groupBy("mmsi")
        .agg(min_by("ship_type", struct(-col("count"), "ship_type")).alias("ship_type"))
    )
    vessel_stats = valid_messages.groupBy("mmsi").agg(
        *(
            _approx_quantiles(positive_or_null(name)).alias(name)
            for name in ("length", "beam", "draught")
        ),
        _approx_quantiles(when(is_under_way(), col("speed"))).alias("cruising_speed"),
        avg(when(has_valid_speed(), is_stationary().cast("int"))).alias("still_share"),
    )
    indexed_classes = enumerate(SHIP_CLASSES.values())
    label = coalesce(
        *(
            when(col("ship_type").between(*code_range), float(index))
            for index, code_range in indexed_classes
        )
    )
    vessels = materialize(
        vessel_stats.join(most_frequent_types, "mmsi", "left").withColumns(
            {"held_out": _is_holdout(), "label": label}
        )
    )

    log_length, log_beam, log_draught = map(ln, ("length", "beam", "draught"))
    hull_features = [
        log_length,
        log_beam,
        log_draught,
        log_length - log_beam,
        log_draught - log_length,
    ]
    examples = assemble_features(
        vessels, impute_for_trees([*hull_features, "cruising_speed", "still_share"])
    )
    estimator = RandomForestClassifier(numTrees=30, maxDepth=7, seed=0)
    model = fit_and_save_model(
        estimator,
        examples.filter("NOT held_out AND label IS NOT NULL"),
        ["mmsi"],
        folder,
    )

    def to_class_name(index_column: str) -> Column:
        return get(lit(list(SHIP_CLASSES)), col(index_column).cast("int"))

    result = predict(model, examples).select(
        "mmsi",
        "held_out",
        to_class_name("label").alias("ship_class"),
        to_class_name("prediction").alias("predicted"),
    )
    holdout_by_class = result.filter("held_out AND ship_class IS NOT NULL").groupBy(
        "ship_class"
    )
    report(
        holdout_by_class.agg(count("*").alias("n_vessels"), accuracy("ship_class")),
        folder,
    )
    return result


def learn_loaded_state(messages: DataFrame, folder: str) -> DataFrame:
    """Train a classifier to predict the loaded state from draught.

    Returns each inland report with its `loaded` state (1 laden, 2 empty, 0 not given) and the `predicted` state.
    The features compare the draught with the vessel's dimensions and its own range of reported draughts.
    """
    valid_messages = _filter_valid_mmsi(
        messages.filter("coalesce(draught, length, beam) IS NOT NULL")
    )
    vessel_stats = valid_messages.groupBy("mmsi").agg(
        _approx_quantiles(positive_or_null("length")).alias("usual_length"),
        _approx_quantiles(positive_or_null("beam")).alias("usual_beam"),
        _approx_quantiles(positive_or_null("draught"), [0.15, 0.85]).alias(
            "usual_draughts"
        ),
    )
    reports = valid_messages.filter(
        col("loaded").isin(0, 1, 2) & is_positive_finite("draught")
    ).select(
        "msg_id",
        "mmsi",
        _is_holdout().alias("held_out"),
        "loaded",
        "draught",
        "length",
        "beam",
    )
    # Prefer the report's own dimensions, since several vessels can share an MMSI.
    dimensions = [
        coalesce(positive_or_null(name), f"usual_{name}") for name in ("length", "beam")
    ]
    baselines = [
        *dimensions,
        get("usual_draughts", 0),
        get("usual_draughts", 1),
        lit(1),
    ]
    examples = assemble_features(
        skew_safe_lookup_join(reports, vessel_stats, ["mmsi"], "msg_id").withColumn(
            "label", col("loaded") - 1.0
        ),
        impute_for_trees(ln("draught") - ln(baseline) for baseline in baselines),
    )
    estimator = RandomForestClassifier(numTrees=10, maxDepth=4, seed=0)
    model = fit_and_save_model(
        estimator, examples.filter("NOT held_out AND loaded > 0"), ["msg_id"], folder
    )

    predicted = col("prediction").cast("int") + 1
    result = predict(model, examples).select(
        "msg_id", "mmsi", "held_out", "loaded", predicted.alias("predicted")
    )
    report(
        result.filter("held_out AND loaded > 0").agg(
            count("*").alias("n_reports"), accuracy("loaded")
        ),
        folder,
    )
    return result


def _filter_valid_mmsi(messages: DataFrame) -> DataFrame:
    return messages.filter(is_digits("mmsi", 9))


def _is_holdout() -> Column:
    return substring("mmsi", -1, 1).isin("0", "5")


def _approx_quantiles(value: Column, quantiles: float | list[float] = 0.5) -> Column:
    """Approximate quantiles with a bounded-size sketch, which is accurate enough for a feature."""
    return percentile_approx(value, quantiles)
