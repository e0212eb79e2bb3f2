"""Approximate aggregates must match the exact results within their stated error bounds."""

import bisect

from plimsoll.jobs.cleaning import update_vessel_sketches
from plimsoll.operators.summaries import QUANTILES, estimate_distinct_vessels
from plimsoll.plans import messages
from plimsoll.plans.terms_sql import is_known_sql, to_utc
from tests.support.frames import (
    assert_same_rows,
    at,
    make_messages_df,
    records,
    run_sql,
)


def test_approx_distinct_vessels_is_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT device, day, count(*) AS n_messages, count(DISTINCT mmsi) AS n_vessels
            FROM (SELECT *, {to_utc("received_at")}::DATE AS day FROM ais_messages)
            WHERE mmsi IS NOT NULL AND device IS NOT NULL GROUP BY CUBE (device, day)""",
    )
    estimates = {
        (row["device"], row["day"]): row
        for row in records(messages.approx_distinct_vessels(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["device"], row["day"]]
        assert estimate["n_messages"] == row["n_messages"]
        assert abs(estimate["n_vessels"] - row["n_vessels"]) <= max(
            2, 0.05 * row["n_vessels"]
        )


def test_daily_sketches_merge_without_source_messages(spark, tmp_path):
    for day, mmsis in enumerate([["a", "b", ""], ["b", "c"]]):
        rows = [
            {"mmsi": mmsi, "device": "rx", "received_at": at(1440 * day)}
            for mmsi in mmsis
        ]
        sketches = update_vessel_sketches(make_messages_df(spark, rows), str(tmp_path))
    total_df = estimate_distinct_vessels(sketches).filter(
        "device IS NULL AND day IS NULL"
    )
    assert_same_rows(
        total_df.drop("device", "day"), [{"n_messages": 5, "n_vessels": 4}]
    )


def test_same_day_batches_accumulate_and_replay_is_idempotent(spark, tmp_path):
    for batch_id, mmsis in ((0, "abc"), (1, "d"), (1, "d")):
        batch_df = make_messages_df(
            spark, [{"mmsi": mmsi, "device": "rx"} for mmsi in mmsis]
        )
        sketches = update_vessel_sketches(batch_df, str(tmp_path), batch_id)
    assert {
        (row["n_messages"], row["n_vessels"])
        for row in records(estimate_distinct_vessels(sketches))
    } == {(4, 4)}


def test_approx_quantiles_are_reported_draughts_within_rank_tolerance(spark, data_dir):
    query = f"SELECT ship_type, list(draught) AS found FROM ais_messages WHERE {is_known_sql('draught')} GROUP BY 1"
    draughts_by_ship_type = {
        row["ship_type"]: sorted(row["found"]) for row in run_sql(data_dir, query)
    }
    rows = records(messages.approx_draught_quantiles(spark, data_dir))
    assert len(rows) == len(draughts_by_ship_type)
    for row in rows:
        draughts = draughts_by_ship_type[row["ship_type"]]
        assert row["n_reports"] == len(draughts)
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(draughts, row[name]) + 1
            max_rank = bisect.bisect_right(draughts, row[name])
            tolerance = 0.005 * len(draughts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(draughts)
                <= max_rank + tolerance
            )
