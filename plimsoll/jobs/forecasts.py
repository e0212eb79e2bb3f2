"""Maintain the weather lookup table and update enriched messages when forecasts are revised."""

import datetime
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    getbit,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from plimsoll.functions.columns import add_filter_barrier, is_true, named, quoted
from plimsoll.functions.time import (
    DAY,
    parse_timestamp,
    to_utc_date,
    extract_date_string,
)
from plimsoll.operators.grid import (
    NODE_KEYS,
    STANDARD_GRID,
    Grid,
    current_nodes,
    is_usable,
    issued_at_by_parameter,
    node_rows,
)
from plimsoll.operators.interpolation import WeatherTiles, interpolate_trilinear
from plimsoll.operators.messages import POSITION_KEYS, filter_has_keys
from plimsoll.operators.weather_checks import to_bitmask, bitwise_or_corners
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.settings import MAX_DAYS_PER_TASK, overriding
from plimsoll.sources.store import StoredTable
from plimsoll.workspace import materialize_with_metrics

FORECAST_KEY = ["parameter_name", "valid_time", "lat", "lon", "issued_at"]

_ISSUED_AT_COLUMNS = {column: f"{column}_issued_at" for column in WEATHER_PARAMETERS}
_EPOCH = datetime.date(1970, 1, 1)


def upsert_forecasts(
    forecasts: DataFrame, folder: str, grid: Grid = STANDARD_GRID
) -> None:
    """Upsert forecasts into the `nodes` table in `folder`, rewriting only the affected day partitions.

    Each value is stored with its issue time, so a late-arriving older forecast never overwrites a newer one.
    Rows that are off the grid or have an unsupported parameter go to the `quarantine` table.
    """
    spark = forecasts.sparkSession
    invalid_rows = forecasts.filter(
        ~is_true(is_usable(WEATHER_PARAMETERS, grid))
    ).withColumn("day", to_utc_date("issued_at"))
    StoredTable(spark, f"{folder}/quarantine", "day").upsert(invalid_rows, FORECAST_KEY)

    latest_aggs = [
        max_by(column, issued_at).alias(column)
        for column, issued_at in _ISSUED_AT_COLUMNS.items()
    ]
    latest_aggs += [
        F.max(issued_at).alias(issued_at) for issued_at in _ISSUED_AT_COLUMNS.values()
    ]

    def get_latest_per_node(nodes: DataFrame) -> DataFrame:
        return nodes.groupBy(*NODE_KEYS).agg(
            *latest_aggs, to_utc_date(grid.time_at("ti")).alias("day")
        )

    # Treat each forecast row as a node with the issue time set for only one parameter.
    incoming = node_rows(forecasts, WEATHER_PARAMETERS, grid).withColumns(
        dict.fromkeys(WEATHER_PARAMETERS, col("value"))
        | {
            _ISSUED_AT_COLUMNS[column]: issued_at
            for column, issued_at in issued_at_by_parameter(WEATHER_PARAMETERS).items()
        }
    )
    table = StoredTable(spark, f"{folder}/nodes", "day")
    table.merge(
        get_latest_per_node(incoming),
        lambda existing, new: get_latest_per_node(existing.unionByName(new)),
    )


def read_grid(
    spark: SparkSession, folder: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Read the stored grid nodes, with one column per parameter and their latest issue time."""
    last_issued_at = greatest(*_ISSUED_AT_COLUMNS.values()).alias("last_issued_at")
    return (
        StoredTable(spark, f"{folder}/nodes")
        .read()
        .select(*grid.coordinates(), last_issued_at, *WEATHER_PARAMETERS)
    )


def read_tiles(
    spark: SparkSession, folder: str, grid: Grid = STANDARD_GRID
) -> WeatherTiles:
    """Read the stored grid nodes as tiles for enriching messages."""
    nodes = StoredTable(spark, f"{folder}/nodes").read()
    return WeatherTiles.of_nodes(nodes.select(*NODE_KEYS, *WEATHER_PARAMETERS), grid)


def get_initial_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the earliest issued forecast for each parameter, valid time and location."""
    earliest_aggs = named(
        issued_at=F.min("issued_at"), value=min_by("value", "issued_at")
    )
    return forecasts.groupBy(*FORECAST_KEY[:-1]).agg(*earliest_aggs)


def write_enriched_messages(
    messages: DataFrame, forecasts: DataFrame, folder: str, grid: Grid = STANDARD_GRID
) -> None:
    """Write position messages with their `event_time` and weather, partitioned by event date.

    The dates are scanned first. If every task covers only a few days, the shuffle by day is skipped.
    """
    table = StoredTable(messages.sparkSession, folder, "day")
    positions = filter_has_keys(messages, POSITION_KEYS).withColumn(
        "event_time", parse_timestamp()
    )
    nodes = _save_applied_nodes(
        table, current_nodes(forecasts, WEATHER_PARAMETERS, grid)
    )
    tiles = WeatherTiles.of_nodes(nodes, grid)
    enriched = tiles.interpolate(positions, unix_micros("event_time")).withColumn(
        "day", to_utc_date("event_time")
    )
    needs_shuffle = _max_days_per_task(positions, tiles) > MAX_DAYS_PER_TASK.get(
        table.spark
    )
    with _configure_concurrent_writers(table.spark, needs_shuffle):
        table.replace(table.gathered(enriched) if needs_shuffle else enriched)


def apply_revisions(
    forecasts: DataFrame, folder: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Recompute the stored weather values whose grid nodes have changed since they were last applied.

    Only day partitions within one time step of a revised node are read and rewritten. Returns one
    row per message and corrected parameter, with its `old_value` and `new_value`.
    """
    table = StoredTable(forecasts.sparkSession, folder, "day")
    nodes, affected_days = _find_revised_nodes(
        forecasts, _get_applied_nodes_table(table).read(), grid
    )
    existing = table.read(affected_days)
    revision_columns = {
        f"_new_{column}": interpolate_trilinear(column) for column in WEATHER_PARAMETERS
    } | {"_revised": bitwise_or_corners("revised")}
    with_corners = WeatherTiles.of_nodes(nodes, grid).around(
        existing, unix_micros("event_time")
    )
    compared = add_filter_barrier(
        with_corners.select(*map(quoted, existing.columns), *named(**revision_columns)),
        list(revision_columns),
    )

    corrections, changes = {}, []
    for bit, (column, name) in enumerate(WEATHER_PARAMETERS.items()):
        is_revised = getbit("_revised", lit(bit)) == 1
        old = col(column)
        new = col(f"_new_{column}")
        corrections[column] = when(is_revised, new).otherwise(old)
        changes.append(
            when(
                is_revised,
                struct(*named(parameter_name=lit(name), old_value=old, new_value=new)),
            )
        )
    _save_applied_nodes(table, nodes.drop("revised"))
    needs_shuffle = len(affected_days) > MAX_DAYS_PER_TASK.get(table.spark)
    with _configure_concurrent_writers(table.spark, needs_shuffle):
        table.replace_partitions(
            compared.withColumns(corrections).drop(*revision_columns),
            affected_days,
            needs_shuffle,
        )
    # `existing` still reads the previous version's files, which an update does not delete.
    return compared.select("msg_id", inline(array(*changes))).filter(
        "parameter_name IS NOT NULL"
    )


def _max_days_per_task(messages: DataFrame, tiles: WeatherTiles) -> int:
    """Return the maximum distinct days per task after joining `tiles`. A shuffle join can send any day to any task.

    Dates are extracted from the raw timestamp strings, which is much cheaper than parsing them in full.
    """
    task_id = spark_partition_id() if tiles.is_broadcast else lit(0)
    task_days = messages.select(
        *named(task=task_id, day=extract_date_string().try_cast("date"))
    ).distinct()
    return task_days.groupBy("task").count().agg(F.max("count")).first()[0] or 0


def _configure_concurrent_writers(
    spark: SparkSession, is_shuffled: bool
) -> AbstractContextManager[None]:
    """Allow each task one open file per day, so that Spark does not sort its rows. No-op if shuffled by day."""
    # A UTC offset can shift a timestamp to the day before or after its raw date. Unparseable ones need a file too.
    n_files = 3 * MAX_DAYS_PER_TASK.get(spark) + 1
    return overriding(
        spark,
        (
            {}
            if is_shuffled
            else {"spark.sql.maxConcurrentOutputFileWriters": str(n_files + 1)}
        ),
    )


def _get_applied_nodes_table(table: StoredTable) -> StoredTable:
    """Return the table of node values applied to the current version of the messages table.

    Writes use the next version of the messages table as their batch id. They become visible only once
    the messages are also committed, so a failure between the two writes loses no revisions.
    """
    version = table.version()
    return StoredTable(table.spark, f"{table.folder}/_applied").in_batch(
        0 if version is None else version + 1
    )


def _save_applied_nodes(table: StoredTable, nodes: DataFrame) -> DataFrame:
    applied_table = _get_applied_nodes_table(table)
    applied_table.replace(nodes)
    return applied_table.in_batch(applied_table.batch_id + 1).read()


def _find_revised_nodes(
    forecasts: DataFrame, applied_nodes: DataFrame, grid: Grid
) -> tuple[DataFrame, set[str]]:
    """Return the current nodes with a `revised` bitmask of changed parameters, and the days those changes affect."""
    changed_flags = (
        ~col(column).eqNullSafe(col(f"applied.{column}"))
        for column in WEATHER_PARAMETERS
    )
    nodes, metrics = materialize_with_metrics(
        current_nodes(forecasts, WEATHER_PARAMETERS, grid)
        .join(
            applied_nodes.select(
                *NODE_KEYS, struct(*WEATHER_PARAMETERS).alias("applied")
            ),
            list(NODE_KEYS),
            "full",
        )
        .select(
            *NODE_KEYS, *WEATHER_PARAMETERS, to_bitmask(changed_flags).alias("revised")
        ),
        steps=collect_set(when(col("revised") > 0, col("ti"))),
    )
    time_ranges = (
        ((step - 1) * grid.micros + 1, (step + 1) * grid.micros - 1)
        for step in metrics["steps"]
    )
    epoch_days = {
        day for start, end in time_ranges for day in range(start // DAY, end // DAY + 1)
    }
    return nodes, {str(_EPOCH + datetime.timedelta(day)) for day in epoch_days}
