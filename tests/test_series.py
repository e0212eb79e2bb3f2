"""Sliced windows must match a single window per vessel, regardless of the slice boundaries.

The rows are random with many tied timestamps, so boundaries fall between tied rows, within runs and between runs.
"""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from plimsoll.operators import series
from plimsoll.operators.as_of import as_of_join
from plimsoll.settings import MIN_SLICE_ROWS, overriding
from tests.support.frames import assert_same_rows, frame

SCHEMA = "msg_id bigint, mmsi string, micros bigint, level int"


@pytest.fixture(
    params=[(1, 12), (3, 90), (8, 10**6)],
    ids=["cuts everywhere", "some ties", "no ties"],
)
def rows(request, spark):
    slice_rows, n_timestamps = request.param
    rng = random.Random(slice_rows)
    with overriding(
        spark,
        {MIN_SLICE_ROWS.key: str(slice_rows), "spark.sql.shuffle.partitions": "16"},
    ):
        yield [
            {
                "msg_id": msg_id,
                "mmsi": rng.choice("aaaabbbc"),
                "micros": rng.randrange(n_timestamps) - 5,
            }
            | {"level": rng.choice([0, 1, 1, 1, 1, 1])}
            for msg_id in range(-100, 200)
        ]


def tracks(rows: list[dict]) -> list[list[dict]]:
    latest_by_key = {(row["mmsi"], row["micros"]): row for row in rows}
    sorted_rows = map(latest_by_key.get, sorted(latest_by_key))
    return [
        list(track)
        for _, track in itertools.groupby(sorted_rows, key=lambda row: row["mmsi"])
    ]


def test_prev_and_next_rows_match_unsliced_window(spark, rows):
    expected = [
        {"before": prev_id, "this": msg_id, "after": next_id}
        for ids in ([row["msg_id"] for row in track] for track in tracks(rows))
        for prev_id, msg_id, next_id in zip([None, *ids], ids, [*ids[1:], None])
    ]
    result_df = series.filter_by_neighbours(
        frame(spark, SCHEMA, rows), ["msg_id"], lit(True)
    )
    assert_same_rows(
        result_df.selectExpr(
            "prev.msg_id AS before", "msg_id AS this", "next.msg_id AS after"
        ),
        expected,
    )


def test_subset_finds_next_row_when_boundary_rows_are_removed(spark, rows):
    df = frame(spark, SCHEMA, rows)
    slice_plan = series.plan_slices(df)
    removed_ids = [cut["msg_id"] for cut in slice_plan.cuts[::2]]
    subset_df, slices = slice_plan.store_subset(
        df.filter(~col("msg_id").isin(removed_ids))
    )
    assert slices.cuts and sorted(slices.cuts, key=str) == sorted(
        slice_plan.cuts[1::2], key=str
    )

    ids = [
        [row["msg_id"] for row in track]
        for track in tracks([row for row in rows if row["msg_id"] not in removed_ids])
    ]
    expected = [
        {"this": msg_id, "after": next_id}
        for track in ids
        for msg_id, next_id in zip(track, [*track[1:], None])
    ]
    result_df = series.with_next(subset_df, "msg_id", slices=slices)
    assert_same_rows(
        result_df.selectExpr("msg_id AS this", "next.msg_id AS after"), expected
    )


def test_runs_continue_across_slice_boundaries(spark, rows):
    runs = [
        list(run)
        for track in tracks(rows)
        for _, run in itertools.groupby(track, key=lambda row: row["level"])
    ]
    df = frame(spark, SCHEMA, rows)
    continues_run = expr("level = prev.level")

    summaries = series.summarize_runs(
        df, ["level"], continues_run, lowest_id=(F.min, col("msg_id"))
    )
    assert_same_rows(
        summaries,
        [
            {
                "mmsi": run[0]["mmsi"],
                "run_start": run[0]["micros"],
                "run_end": run[-1]["micros"],
            }
            | {"n_rows": len(run), "lowest_id": min(row["msg_id"] for row in run)}
            for run in runs
        ],
    )
    labelled_df = series.label_runs(
        df, ["level"], continues_run, wanted=expr("msg_id % 2 = 0")
    )
    expected = [
        row | {"run_start": run[0]["micros"]}
        for run in runs
        for row in run
        if row["msg_id"] % 2 == 0
    ]
    assert_same_rows(labelled_df, expected)


@pytest.mark.parametrize("n_known", [6, 250], ids=["sparse history", "dense history"])
def test_as_of_join_matches_nearest_row_in_both_directions(spark, rows, n_known):
    history, probes = rows[:n_known], rows[3::2]

    def find_nearest_id(probe: dict, direction: int) -> int | None:
        vessel_history = [row for row in history if row["mmsi"] == probe["mmsi"]]
        ranked = sorted(
            (direction * (row["micros"] - probe["micros"]), -row["msg_id"])
            for row in vessel_history
        )
        return next(
            (-negated_id for distance, negated_id in ranked if distance >= 0), None
        )

    joined_df = as_of_join(frame(spark, SCHEMA, probes), frame(spark, SCHEMA, history))
    assert_same_rows(
        joined_df.selectExpr(
            "msg_id", "earlier.msg_id AS earlier", "later.msg_id AS later"
        ),
        [
            {
                "msg_id": row["msg_id"],
                "earlier": find_nearest_id(row, -1),
                "later": find_nearest_id(row, 1),
            }
            for row in probes
        ],
    )
