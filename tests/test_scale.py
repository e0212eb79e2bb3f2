"""Scalability tests: hot keys are distributed, plans minimize scans and shuffles, and state uses shared storage.

The skewed feeds are synthetic.
"""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from plimsoll import settings
from plimsoll.operators import series
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.interpolation import interpolate
from plimsoll.operators.joins import skew_safe_lookup_join
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.plans import collections, draught, messages, tracks, weather
from plimsoll.settings import overriding
from plimsoll.sources.tables import SCHEMAS
from plimsoll.workspace import materialize
from tests.support.frames import at, frame, from_micros, get_query_plan

N_ROWS = 600_000


def max_group_size(df: DataFrame, *keys: str) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def make_skewed_feed(spark, hot_micros: str) -> DataFrame:
    """Build a feed in which one vessel ID accounts for a third of the rows."""
    return spark.range(N_ROWS).selectExpr(
        "id AS msg_id",
        "IF(id % 3 = 0, 'hot', string(id % 3000)) AS mmsi",
        f"IF(id % 3 = 0, {hot_micros}, id) AS micros",
    )


@pytest.mark.parametrize("keys", [[], ["mmsi"]], ids=["whole table", "per vessel"])
@pytest.mark.parametrize(
    "hot_micros", ["id", "0"], ids=["spread in time", "at one instant"]
)
def test_slice_size_is_bounded_under_skew(spark, keys, hot_micros):
    df = make_skewed_feed(spark, hot_micros)
    assert (
        max_group_size(
            Slices.plan(df, keys, ["micros", "msg_id"]).assign(df), *keys, SLICE_COLUMN
        )
        < N_ROWS / 12
    )


def test_as_of_join_parallelism_scales_with_row_count(spark):
    df = make_skewed_feed(spark, "id")
    max_rows_per_task = N_ROWS // 20
    with overriding(
        spark,
        {
            "spark.plimsoll.maxSortedRowsPerTask": str(max_rows_per_task),
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        joined_df = as_of_join(df.filter("msg_id % 7 = 0"), df)
        joined_df = materialize(joined_df.withColumn("task", spark_partition_id()))
    n_probes = len(range(0, N_ROWS, 7))
    assert (
        joined_df.count()
        == joined_df.filter("earlier.msg_id = msg_id AND later.msg_id = msg_id").count()
        == n_probes
    )
    assert max_group_size(joined_df, "task") < n_probes / 8


def test_hot_key_is_deduplicated_before_shuffle(spark):
    track_df = series.build_overlapping_slices(make_skewed_feed(spark, "0"))
    hot_msg_ids_df = track_df.agg(
        collect_set(when(col("mmsi") == "hot", col("msg_id")))
    )
    assert hot_msg_ids_df.collect()[0][0] == [N_ROWS - 3]
    max_shuffled_rows = max(
        map(
            float,
            re.findall(
                r"rowCount=([\d.E+]+)", get_query_plan(hot_msg_ids_df, "formatted")
            ),
        )
    )
    assert max_shuffled_rows < N_ROWS * (2 / 3 + 1 / 12)


@pytest.mark.parametrize(
    ("query", "n_shuffles"), [(tracks.track_resample, 1), (tracks.track_segments, 2)]
)
def test_track_queries_use_one_scan_and_one_full_shuffle(
    spark, rough_dir, tiny_limits, query, n_shuffles
):
    plan = get_query_plan(query(spark, rough_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)


@pytest.mark.parametrize(
    "query",
    [
        collections.zip_with_index,
        collections.group_collect,
        draught.draught_at_position,
        tracks.vessel_encounters,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    spark, rough_dir, tiny_limits, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_query_plan(query(spark, rough_dir)),
    )


def test_weather_is_broadcast_only_below_size_threshold(spark, rough_dir):
    broadcast_plan = get_query_plan(weather.enrich_weather(spark, rough_dir))
    with overriding(spark, {settings.MAX_BROADCAST_BYTES.key: "1000"}):
        shuffle_plan = get_query_plan(weather.enrich_weather(spark, rough_dir))
    assert (
        broadcast_plan.count("Join"),
        broadcast_plan.count("BroadcastHashJoin"),
        broadcast_plan.count("hashpartitioning"),
    ) == (1, 1, 0)
    assert (shuffle_plan.count("Join"), shuffle_plan.count("Broadcast")) == (1, 0)
    assert "Python" not in broadcast_plan + shuffle_plan


def test_hot_tile_triggers_skew_join_when_grid_is_shuffled(spark):
    skewed_positions_df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id AS micros",
        "IF(id % 3 = 0, 0D, id % 89) AS lat",
        "IF(id % 3 = 0, 0D, id % 179) AS lon",
    )
    large_job_conf = {
        settings.MAX_BROADCAST_BYTES.key: "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with overriding(spark, large_job_conf):
        grid_df = frame(
            spark,
            SCHEMAS["weather_nodes"],
            [("Temperature", from_micros(0), 0.0, 0.0, at(0), 280.0)],
        )
        count_df = interpolate(skewed_positions_df, grid_df, micros="micros").agg(
            count("temperature")
        )
        count_df.collect()
    assert "SortMergeJoin(skew=true)" in get_query_plan(count_df)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_lookup_join_distributes_hot_key_without_aqe(spark, hot_key):
    df = make_skewed_feed(spark, "id").withColumn(
        "mmsi", expr(f"IF(mmsi = 'hot', {hot_key}, mmsi)")
    )
    lookup_df = df.select("mmsi").distinct().withColumn("code", xxhash64("mmsi"))
    assert "hashpartitioning" not in get_query_plan(
        skew_safe_lookup_join(df, lookup_df, ["mmsi"], "msg_id")
    )
    large_job_conf = {
        settings.MAX_BROADCAST_BYTES.key: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with overriding(spark, large_job_conf):
        joined_df = skew_safe_lookup_join(df, lookup_df, ["mmsi"], "msg_id")
        joined_df = materialize(joined_df.withColumn("task", spark_partition_id()))
    assert (
        joined_df.count() == joined_df.filter("code = xxhash64(mmsi)").count() == N_ROWS
    )
    assert max_group_size(joined_df, "task") < N_ROWS / 8


def test_scans_prune_columns_and_push_down_filters(spark, rough_dir):
    draught_plan = get_query_plan(
        messages.filter_draught(spark, rough_dir), "formatted"
    )
    assert (
        "ReadSchema: struct<msg_id:bigint,nil_keys:array<string>,draught:double>"
        in draught_plan
    )
    segments_plan = get_query_plan(tracks.track_segments(spark, rough_dir), "formatted")
    assert (
        "ReadSchema: struct<msg_id:bigint,mmsi:string,timestamp:string,lat:double,lon:double>"
        in segments_plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(lat,-90.0\)", segments_plan)
    assert segments_plan.count("RLIKE") == 1


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with overriding(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overriding(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
