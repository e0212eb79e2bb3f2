"""Apply user-defined functions to records.

Prefer column expressions, which run in the JVM. Next best are vectorized Python functions over Arrow
batches, and then row-at-a-time functions. Both receive only the columns passed to them.
"""

import copy
import itertools
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, posexplode
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from plimsoll.functions.columns import ColumnOrName, as_column, quoted

_MAX_PARTIAL_STATES = 100_000
_RESULT_BATCH_SIZE = 10_000


def make_record_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-at-a-time Python function in an Arrow UDF.

    The UDF's result can be used like any column: as a transform, a filter, a sort key or a group key.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(_to_python_values, columns))), arrow_type)

    return arrow_udf(apply_to_batch, spark_type)


def map_records(
    df: DataFrame,
    func: Callable,
    input_cols: Sequence[str],
    schema: str,
    batched: bool = False,
) -> DataFrame:
    """Apply `func` to each record's `input_cols` and append the returned tuple as the columns of `schema`.

    If `batched`, `func` takes an Arrow array per input and returns a struct array, for thousands of records at once.
    """
    udf = arrow_udf(func, schema) if batched else make_record_udf(func, schema)
    return df.select("*", inline(array(udf(*map(quoted, input_cols)))))


def flat_map_records(
    df: DataFrame,
    generator: Callable[..., Iterable] | Column,
    input_cols: Sequence[str] = (),
    item_type: str = "string",
) -> DataFrame:
    """Explode each record into one row per `item` from `generator`, with a zero-based `item_no`.

    `generator` is an array column, or a Python function that takes `input_cols` and yields `item_type` values.
    """
    items = generator
    if not isinstance(generator, Column):
        items = make_record_udf(
            lambda *values: list(generator(*values)), f"array<{item_type}>"
        )(*map(quoted, input_cols))
    return df.select("*", posexplode(items).alias("item_no", "item"))


def map_partitions(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *args,
    **kwargs,
) -> DataFrame:
    """Call the generator `func(batches, *args, **kwargs)` once per partition.

    Any setup before its loop is shared by all of the partition's Arrow batches.
    """
    return df.mapInArrow(lambda batches: func(batches, *args, **kwargs), schema)


def fold_by_key(
    df: DataFrame,
    key: ColumnOrName,
    initial_state: Any,
    fold: Callable[[Any, dict], Any],
    combine: Callable[[Any, Any], Any],
    finalize: Callable[[Any], Sequence],
    schema: str,
) -> DataFrame:
    """Aggregate each group with `fold(state, record)`, starting from a copy of `initial_state`.

    Rows are aggregated map-side, so only partial states are shuffled, regardless of group size.
    `combine(state, state)` merges those in arbitrary order. Returns `key` and the columns of `schema`,
    populated by `finalize(state)`. States are pickled for the shuffle, which is cheapest for built-in types.
    """
    column_names = df.columns
    keyed_df = df.select(as_column(key).alias("_key"), "*")
    partial_schema = (
        StructType()
        .add("key", keyed_df.schema["_key"].dataType)
        .add("state", "binary")
        .toNullable()
    )
    result_schema = StructType([partial_schema["key"], *StructType.fromDDL(schema)])
    partial_arrow_schema = to_arrow_schema(partial_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        states_by_key = {}
        for batch in batches:
            group_keys, *columns = map(_to_python_values, batch.columns)
            for group_key, values in zip(group_keys, zip(*columns)):
                normalized_key = _normalize_group_key(group_key)
                if (entry := states_by_key.get(normalized_key)) is None:
                    entry = states_by_key[normalized_key] = [
                        group_key,
                        copy.deepcopy(initial_state),
                    ]
                entry[1] = fold(entry[1], dict(zip(column_names, values)))
            if len(states_by_key) > _MAX_PARTIAL_STATES:
                yield from states_by_key.values()
                states_by_key = {}
        yield from states_by_key.values()

    def compute_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pickled = (
            (group_key, cloudpickle.dumps(state))
            for group_key, state in fold_partition(batches)
        )
        return _as_batches(pickled, partial_arrow_schema)

    def merge_partial_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partials = (partial for batch in batches for partial in batch.to_pylist())
        for _, group in itertools.groupby(
            partials, key=lambda partial: _normalize_group_key(partial["key"])
        ):
            first = next(group)
            states = (
                pickle.loads(partial["state"])
                for partial in itertools.chain([first], group)
            )
            yield first["key"], *finalize(reduce(combine, states))

    return (
        keyed_df.mapInArrow(compute_partial_states, partial_schema)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: _as_batches(
                merge_partial_states(batches), result_arrow_schema
            ),
            result_schema,
        )
    )


def fold_batches_by_key(
    df: DataFrame,
    key: ColumnOrName,
    initial_state: pa.Table,
    fold: Callable[[pa.Table, pa.RecordBatch], pa.Table],
    final_aggs: Sequence[Column],
) -> DataFrame:
    """Like `fold_by_key`, with one Python call per batch of records and none after the shuffle.

    The state is a table of partial aggregates with a `key` column, and `initial_state` is that table with no rows.
    `fold(state, batch)` receives the records with `key` as the first column. The expressions in `final_aggs`
    merge each key's partial aggregates.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = initial_state
        for batch in batches:
            state = fold(state, batch)
            if state.num_rows > _RESULT_BATCH_SIZE:
                yield from state.to_batches()
                state = initial_state
        yield from state.to_batches()

    partials = df.select(as_column(key).alias("key"), "*").mapInArrow(
        fold_partition, from_arrow_schema(initial_state.schema)
    )
    return partials.groupBy("key").agg(*final_aggs)


def _to_python_values(column: pa.Array) -> list:
    """Like `to_pylist`, but several times faster for string and numeric arrays."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        return np.where(
            column.is_valid(), column.fill_null(0).to_numpy().astype(object), None
        ).tolist()
    return column.to_pylist()


def _normalize_group_key(key: Any) -> Hashable:
    """Return a hashable form of `key` whose equality matches Spark's grouping semantics."""
    if isinstance(key, (list, dict)):
        return tuple(
            map(_normalize_group_key, key.values() if isinstance(key, dict) else key)
        )
    return "NaN" if isinstance(key, float) and math.isnan(key) else key


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(rows, _RESULT_BATCH_SIZE):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
