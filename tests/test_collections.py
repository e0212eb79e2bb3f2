"""Unit tests for the general-purpose operators, using small handwritten inputs."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lower, sort_array, when

from plimsoll.functions.columns import floor_div
from plimsoll.functions.fields import present_keys
from plimsoll.operators import collections, messages, user_logic
from plimsoll.operators.components import with_components
from plimsoll.operators.medians import compute_lower_medians
from plimsoll.settings import overriding
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    frame,
    make_messages_df,
    records,
)


def test_floor_division_is_exact_and_rounds_down(spark):
    numbers = [-(2**62) - 1, -7, -6, 0, 5, 2**62 + 1]
    df = frame(spark, "n bigint", [(number,) for number in numbers]).withColumn(
        "third", floor_div("n", 3)
    )
    assert collect_column(df, "third", "n") == [number // 3 for number in numbers]


def test_from_sequence_distributes_rows_evenly_across_shards(spark):
    sharded_df = collections.from_sequence(
        ["a", None, "a", "b", "c"], shard_size=2, shard_count=2
    )
    assert [tuple(row.values()) for row in records(sharded_df.orderBy("row_id"))] == [
        (0, "a", 0, 0),
        (1, None, 0, 0),
        (2, "a", 1, 0),
        (3, "b", 1, 1),
        (4, "c", 2, 1),
    ]
    assert collections.from_sequence([], shard_count=4).isEmpty()
    with pytest.raises(ValueError):
        collections.from_sequence([1])


def test_sort_shards_is_stable_with_computed_key(spark):
    df = frame(
        spark,
        "row_id int, shard int, value string",
        [(n, 0, value) for n, value in enumerate("bAaB")],
    )
    sorted_df = collections.sort_shards(df, "shard", lower("value"), ["row_id"])
    assert collect_column(sorted_df, "value", "position") == [*"AabB"]


def test_group_collect_chunks_groups_by_computed_key(spark, tiny_limits):
    chunks_df = collections.group_collect(
        spark.range(100), when(col("id") < 3, "few"), ["id"], ["id"], chunk_size=40
    )
    actual = {
        (row["key"], row["chunk_no"]): [member["id"] for member in row["members"]]
        for row in records(chunks_df)
    }
    assert actual == {("few", 0): [0, 1, 2]} | {
        (None, n): list(range(100))[3 + 40 * n :][:40] for n in range(3)
    }


def test_medians_use_lower_middle_value_and_ignore_nulls(spark, tiny_limits):
    df = spark.range(100).selectExpr("IF(id < 2, 'few', NULL) AS key", "id")
    result_df = compute_lower_medians(
        df, ["key"], every=col("id"), high=when(col("id") >= 95, col("id"))
    )
    assert_same_rows(
        result_df,
        [
            {"key": "few", "every": 0.0, "high": None},
            {"key": None, "every": 50.0, "high": 97.0},
        ],
    )


def test_path_and_star_graphs_each_form_one_connected_component(spark, tiny_limits):
    path_edges = [(n, n + 1) for n in range(599)]
    star_edges = [(600, n) for n in range(600, 900)]
    edges_df = frame(
        spark, "a bigint, b bigint", path_edges + star_edges + path_edges[:9]
    )
    components_df = with_components(spark.range(901).toDF("node"), edges_df)
    sizes_df = components_df.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    assert collect_column(sizes_df, "size", "first") == [600, 300, 1]


def test_key_filtering_and_listing_handle_special_characters(spark):
    key = "it's `a.b` \\ ${x}"
    df = frame(
        spark,
        "n int, x int, nil_keys array<string>",
        [(0, 1, []), (1, None, [key]), (2, None, [None])],
    )
    df = df.withColumnRenamed("x", key)
    assert collect_column(messages.filter_has_keys(df, [key]), "n", "n") == [0, 1]
    assert collect_column(df.withColumn("keys", present_keys([key])), "keys", "n") == [
        [key],
        [key],
        [],
    ]
    assert collect_column(
        messages.filter_has_keys(df.drop("nil_keys"), [key]), "n", "n"
    ) == [0]


def test_fill_default_is_idempotent(spark):
    messages_df = make_messages_df(
        spark, [{}, {"destination": ""}, {"nil_keys": ["destination"]}]
    )
    filled_df = messages.fill_default(messages_df, "destination", "UNKNOWN").drop(
        "defaulted"
    )
    assert collect_column(filled_df, "destination") == ["UNKNOWN", "", None]
    assert_same_rows(
        messages.fill_default(filled_df, "destination", "OTHER").drop("defaulted"),
        filled_df,
    )


def test_sparse_messages_are_cast_to_draught_schema(spark):
    schema = "mmsi int, draught string, scaled boolean, extra int"
    sparse_df = frame(spark, schema, [(257, "7", True, 1), (1, "x", None, 1)])
    rows = records(messages.as_draught_rows(sparse_df))
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {"draught": 7.0, "mmsi": "257", "scaled": "true"},
        {"mmsi": "1"},
    ]


def test_record_udf_works_as_projection_filter_and_sort_key(spark):
    df = frame(spark, "word string", [("ccc",), (None,), ("a",), ("bb",)])
    word_length = user_logic.make_record_udf(lambda word: len(word or ""), "int")(
        "word"
    )
    result_df = (
        df.filter(word_length > 0)
        .orderBy(-word_length)
        .select("word", word_length.alias("size"))
    )
    assert [tuple(row.values()) for row in records(result_df)] == [
        ("ccc", 3),
        ("bb", 2),
        ("a", 1),
    ]


def test_map_records_preserves_nulls_and_large_integers(spark):
    df = frame(spark, "n bigint, x double", [(2**62 + 1, None), (None, math.nan)])
    result_df = user_logic.map_records(
        df, lambda n, x: (repr(n), repr(x)), ["n", "x"], "a string, b string"
    )
    assert [(row["a"], row["b"]) for row in records(result_df)] == [
        (str(2**62 + 1), "None"),
        ("None", "nan"),
    ]


def test_flat_map_records_yields_zero_or_more_rows_per_input(spark):
    result_df = user_logic.flat_map_records(
        spark.range(3), lambda n: (10 * k for k in range(n)), ["id"], "int"
    )
    assert sorted(tuple(row.values()) for row in records(result_df)) == [
        (1, 0, 0),
        (2, 0, 0),
        (2, 1, 10),
    ]


def test_map_partitions_runs_setup_once_per_partition(spark):
    def enumerate_batches(batches, start, *, step):
        batch_no = start
        for _ in batches:
            yield pa.record_batch({"number": [batch_no]})
            batch_no += step

    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result_df = user_logic.map_partitions(
            spark.range(6, numPartitions=1),
            enumerate_batches,
            "number bigint",
            5,
            step=2,
        )
        assert collect_column(result_df, "number", "number") == [5, 7, 9]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_fold_by_key_matches_spark_grouping_semantics(spark, n_partitions):
    keys = [math.nan, None, 0.0, -0.0, 1.5] * 3
    df = frame(
        spark, "k double, n int", [(key, n) for n, key in enumerate(keys)]
    ).repartition(n_partitions)

    def append_value(acc, record):
        acc.append(record["n"])
        return acc

    result_df = user_logic.fold_by_key(
        df,
        "k",
        [],
        append_value,
        list.__add__,
        lambda acc: [sorted(acc)],
        "seen array<int>",
    )
    assert_same_rows(
        result_df,
        df.groupBy(col("k").alias("key")).agg(
            sort_array(collect_list("n")).alias("seen")
        ),
    )


def test_batched_operators_match_per_record_operators(spark):
    df = spark.range(25_000, numPartitions=1).selectExpr(
        "nullif(id % 12000, 0) AS k", "id AS n"
    )

    def double_values(n):
        return pa.StructArray.from_arrays([2 * n.to_numpy()], ["twice"])

    def add_batch(state, batch):
        combined = pa.concat_tables(
            [state, pa.table([batch["key"], batch["n"]], schema=state.schema)]
        )
        return (
            combined.group_by("key")
            .aggregate([("total", "sum")])
            .rename_columns(state.column_names)
        )

    initial_state = pa.schema({"key": pa.int64(), "total": pa.int64()}).empty_table()
    assert_same_rows(
        user_logic.fold_batches_by_key(
            df, "k", initial_state, add_batch, [F.sum("total").alias("total")]
        ),
        user_logic.fold_by_key(
            df,
            "k",
            0,
            lambda acc, row: acc + row["n"],
            int.__add__,
            lambda acc: [acc],
            "total bigint",
        ),
    )
    assert_same_rows(
        user_logic.map_records(df, double_values, ["n"], "twice bigint", batched=True),
        user_logic.map_records(df, lambda n: (2 * n,), ["n"], "twice bigint"),
    )
