"""Per-vessel summary statistics. Also serves as the reference example of a fold over Arrow batches."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, try_divide, when

from plimsoll.functions.columns import named
from plimsoll.functions.fields import positive_or_null, has_valid_position
from plimsoll.operators.user_logic import fold_batches_by_key

# Column name -> (Arrow type, aggregation over input records, function that merges partial results).
_PARTIAL_AGGREGATES = {
    "n_messages": (pa.int64(), ([], "count_all"), "sum"),
    "min_lat": (pa.float64(), ("lat", "min"), "min"),
    "max_lat": (pa.float64(), ("lat", "max"), "max"),
    "min_lon": (pa.float64(), ("lon", "min"), "min"),
    "max_lon": (pa.float64(), ("lon", "max"), "max"),
    "n_draughts": (pa.int64(), ("draught", "count"), "sum"),
    "draught_sum": (pa.float64(), ("draught", "sum"), "sum"),
}
_STATE_SCHEMA = pa.schema(
    {"key": pa.string(), "type": pa.int32()}
    | {name: dtype for name, (dtype, _, _) in _PARTIAL_AGGREGATES.items()}
)


def summarize_vessels(messages: DataFrame) -> DataFrame:
    """Return the message types, bounding box of valid positions and mean known draught for each MMSI."""
    position_cols = {
        axis: when(has_valid_position(), col(axis)) for axis in ("lat", "lon")
    }
    cleaned_df = messages.select(
        "mmsi", "type", *named(**position_cols, draught=positive_or_null("draught"))
    )
    final_aggs = named(
        n_messages=F.sum("n_messages"),
        types=sort_array(collect_set("type")),
        min_lat=F.min("min_lat"),
        max_lat=F.max("max_lat"),
        min_lon=F.min("min_lon"),
        max_lon=F.max("max_lon"),
        mean_draught=try_divide(F.sum("draught_sum"), F.sum("n_draughts")),
    )
    summaries = fold_batches_by_key(
        cleaned_df, "mmsi", _STATE_SCHEMA.empty_table(), _update_state, final_aggs
    )
    return summaries.withColumnRenamed("key", "mmsi")


def _update_state(state: pa.Table, messages: pa.RecordBatch) -> pa.Table:
    batch_state = _aggregate_by_vessel_and_type(
        pa.table(messages), [agg for _, agg, _ in _PARTIAL_AGGREGATES.values()]
    )
    merge_aggs = [
        (name, merge_func) for name, (_, _, merge_func) in _PARTIAL_AGGREGATES.items()
    ]
    return _aggregate_by_vessel_and_type(
        pa.concat_tables([state, batch_state.cast(_STATE_SCHEMA)]), merge_aggs
    )


def _aggregate_by_vessel_and_type(table: pa.Table, aggs: list[tuple]) -> pa.Table:
    return (
        table.group_by(["key", "type"], use_threads=False)
        .aggregate(aggs)
        .rename_columns(_STATE_SCHEMA.names)
    )
