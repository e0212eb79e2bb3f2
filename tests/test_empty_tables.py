"""Test that every named query handles empty input tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from plimsoll.plans import named_queries
from plimsoll.sources.tables import SCHEMAS

FIXED_ROW_COUNTS = {"count_rows": 1, "stage_profile": 5}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_all_queries_run_concurrently_on_empty_tables(spark, empty_dir):
    queries = named_queries()
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, empty_dir).collect(), queries.values()
        )
    assert {
        name: len(rows) for name, rows in zip(queries, results) if rows
    } == FIXED_ROW_COUNTS
