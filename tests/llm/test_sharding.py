"""Test that shards are complete, balanced and preserve locality, even with skewed data."""

import math
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, length, lit

from plimsoll.llm import queries
from plimsoll.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support.frames import assert_same_rows, frame, records, read_table_rows


def group_and_check_shards(rows: list[dict]) -> dict[int, list[dict]]:
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_query_assigns_all_documents_to_balanced_shards(spark, sample_dir):
    actual = records(queries.shards(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    doc_metadata = sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    )
    assert doc_metadata == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in group_and_check_shards(actual).items()
    }
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(map(len, texts.values()))
        for size in sizes.values()
    )


def test_splits_widest_dimension_at_weighted_median(spark):
    # Rows with x < 10 hold half the total weight. They span a quarter of the x range, so the next split is on y.
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id",
        "id % 40 AS x",
        "id DIV 40 AS y",
        "IF(id % 40 < 10, 3, 1) AS size",
    )
    actual = records(assign_shards(grid_df, ["x", "y"], col("size"), n_shards=4))
    bounding_boxes = {
        tuple(
            agg(row[axis] for row in shard_rows) for axis in "xy" for agg in (min, max)
        )
        for shard_rows in group_and_check_shards(actual).values()
    }
    assert bounding_boxes == {
        (0, 9, 0, 19),
        (0, 9, 20, 39),
        (10, 39, 0, 19),
        (10, 39, 20, 39),
    }
    assert_same_rows(
        assign_shards(grid_df.repartition(7), ["x", "y"], col("size"), n_shards=4),
        actual,
    )


def test_shards_reach_target_size_with_many_duplicate_rows(spark, tmp_path):
    skewed_df = (
        spark.range(30_000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS doc_id")
        .selectExpr("*", "string(doc_id % 2) AS source")
    )
    sharded_df = assign_shards(skewed_df, ["source"], lit(10), target_bytes=43_000)
    shards = group_and_check_shards(records(sharded_df))
    assert len(shards) == 7 and all(
        42_500 < 10 * len(shard_rows) <= 43_000 for shard_rows in shards.values()
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in shards.items():
        (shard_file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.ParquetFile(shard_file).read()["slot"].to_pylist() == list(
            range(len(shard_rows))
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows()), "shard", "axis_0"
    )
    actual = corpus.collect_and_check_passthrough(
        assign_shards(
            docs, ["lang", "source", "n_chars", "a.b"], length("text"), n_shards=3
        )
    )
    assert len(actual) == len(corpus.make_edge_case_rows()) and group_and_check_shards(
        actual
    ).keys() <= {0, 1, 2}


def test_handles_null_non_finite_and_extreme_coordinates(spark):
    df = frame(
        spark,
        "doc_id bigint, x double",
        list(enumerate([None, math.nan, math.inf, -1.7e308, 0.0, 1.7e308])),
    )
    assert [
        len(shard_rows)
        for shard_rows in group_and_check_shards(
            records(assign_shards(df, ["x"], lit(1), n_shards=2))
        ).values()
    ] == [3, 3]


def test_handles_empty_table(spark):
    assert (
        assign_shards(documents(spark, []), ["lang"], lit(1), n_shards=3).count() == 0
    )
