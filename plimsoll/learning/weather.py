"""Model the effect of weather on vessel speed, and cluster weather into regimes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    struct,
    when,
    zeroifnull,
)

from plimsoll.functions.columns import named
from plimsoll.functions.fields import has_valid_course, is_under_way
from plimsoll.functions.time import parse_timestamp_micros
from plimsoll.learning.models import (
    fit_and_save_model,
    mean_absolute_error,
    model_path,
    predict,
    report,
    assemble_features,
)
from plimsoll.operators.exposure import cross_wind, head_wind
from plimsoll.operators.grid import NODE_KEYS, STANDARD_GRID, current_nodes
from plimsoll.operators.interpolation import interpolate
from plimsoll.operators.joins import skew_safe_lookup_join
from plimsoll.operators.series import fixes
from plimsoll.schema import WEATHER_PARAMETERS, pick
from plimsoll.sources.store import StoredTable
from plimsoll.workspace import materialize, materialize_with_metrics

REGIME_PARAMETERS = pick(
    WEATHER_PARAMETERS, "pressure", "temperature", "wind_u", "wind_v"
)

# Valid speed range, in knots, for a vessel under way.
_SLOWEST, _FASTEST = 1.0, 102.2


def build_resistance_features() -> dict[str, Column]:
    """Return the wave and wind resistance features, keyed by name."""
    wave_height = col("wave_height")
    return {
        "waves": wave_height,
        "waves_squared": wave_height * wave_height,
        "head_wind": head_wind(),
        "side_wind": F.abs(cross_wind()),
    }


def train_speed_model(
    messages: DataFrame, forecasts: DataFrame, holdout_start: str, folder: str
) -> DataFrame:
    """Train on reports sent before `holdout_start`, and return each under-way report's `speed` and `predicted` speed.

    Speed is modeled as a per-vessel baseline times a weather factor shared by all vessels. The factor is
    fitted on deviations from each vessel's own means, so fast ships that happen to sail rough seas do
    not bias it. Vessels without training data fall back to the mean across vessels.
    The per-vessel means are saved next to the model, in the `vessels` table.
    """
    parameters = pick(WEATHER_PARAMETERS, "wave_height", "wind_u", "wind_v")
    features = build_resistance_features()
    under_way = fixes(
        messages.filter(is_under_way() & has_valid_course()), "speed", "course"
    )
    is_holdout = col("micros") >= parse_timestamp_micros(lit(holdout_start))
    reports = materialize(
        interpolate(under_way, forecasts, parameters, "micros")
        .dropna(subset=list(parameters))
        .select(
            "msg_id",
            "mmsi",
            "speed",
            *named(held_out=is_holdout, pace=ln("speed"), **features),
        )
    )

    def compute_means(prefix: str = "") -> Column:
        return struct(
            *(avg(prefix + name).alias(name) for name in ("pace", *features))
        ).alias("usual")

    vessel_means = StoredTable(messages.sparkSession, f"{folder}/vessels")
    vessel_means.replace(
        reports.filter("NOT held_out")
        .groupBy("mmsi")
        .agg(compute_means(), count("*").alias("n_reports"))
    )
    centered = (
        skew_safe_lookup_join(
            reports, vessel_means.read(), ["mmsi"], "msg_id"
        ).withColumn(
            "usual",
            coalesce(
                "usual", vessel_means.read().agg(compute_means("usual.")).scalar()
            ),
        )
        # Weight by inverse report count so that every vessel contributes equally.
        .withColumns(
            {"label": col("pace") - col("usual.pace"), "weight": 1 / col("n_reports")}
        )
    )
    examples = assemble_features(
        centered, [zeroifnull(col(name) - col(f"usual.{name}")) for name in features]
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = fit_and_save_model(estimator, examples.filter("NOT held_out"), [], folder)

    speed = exp(col("usual.pace") + col("prediction"))
    predicted = when(
        isnotnull("prediction"), greatest(lit(_SLOWEST), least(lit(_FASTEST), speed))
    )
    result = predict(model, examples).select(
        "msg_id", "mmsi", "held_out", "speed", predicted.alias("predicted")
    )
    report(
        result.filter("held_out").agg(
            count("*").alias("n_reports"), mean_absolute_error("speed")
        ),
        folder,
    )
    return result


def cluster_regimes(forecasts: DataFrame, folder: str, n_regimes: int = 8) -> DataFrame:
    """Cluster grid nodes with k-means on standardized pressure, temperature and wind, and save the model.

    If all nodes have identical weather, they are assigned a single regime and no model is saved.
    """
    weather = struct(*REGIME_PARAMETERS)
    complete_nodes, metrics = materialize_with_metrics(
        _get_complete_nodes(forecasts), varies=F.min(weather) < F.max(weather)
    )
    nodes = assemble_features(complete_nodes, REGIME_PARAMETERS)
    if not metrics["varies"]:
        return _predict_regimes(None, nodes)
    scaler = StandardScaler(
        withMean=True, inputCol="features", outputCol="standardized"
    )
    kmeans = KMeans(
        k=n_regimes, featuresCol="standardized", maxIter=40, tol=0.02, seed=0
    )
    return _predict_regimes(
        fit_and_save_model(Pipeline(stages=[scaler, kmeans]), nodes, NODE_KEYS, folder),
        nodes,
    )


def assign_regimes(forecasts: DataFrame, folder: str) -> DataFrame:
    """Assign regimes to new forecasts using the model that `cluster_regimes` saved in `folder`."""
    nodes = assemble_features(_get_complete_nodes(forecasts), REGIME_PARAMETERS)
    return _predict_regimes(PipelineModel.load(model_path(folder)), nodes)


def _get_complete_nodes(forecasts: DataFrame) -> DataFrame:
    return current_nodes(forecasts, REGIME_PARAMETERS).dropna()


def _predict_regimes(model: PipelineModel | None, nodes: DataFrame) -> DataFrame:
    regime = zeroifnull("prediction").cast("int")
    return predict(model, nodes).select(
        *STANDARD_GRID.coordinates(), regime.alias("regime")
    )
