"""Build small DataFrames and compare results."""

import contextlib
import datetime
import io
import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plimsoll.sources.tables import SCHEMAS

START = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)


def at(minutes: float) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def stamp(minutes: float) -> str:
    return at(minutes).isoformat()


def from_micros(micros: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(0, datetime.UTC) + datetime.timedelta(
        microseconds=micros
    )


def frame(spark, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def make_messages_df(spark, messages: list[dict]) -> DataFrame:
    """Create a DataFrame of decoded messages, assigning `msg_id` in input order."""
    defaults = {"shard_id": 0, "received_at": at(0), "nil_keys": []}
    rows = [
        {"msg_id": msg_id} | defaults | fields for msg_id, fields in enumerate(messages)
    ]
    return frame(spark, SCHEMAS["ais_messages"], rows)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return records(pa.table(connection.sql(query)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamp columns cast to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    utc_fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_column(df: DataFrame, column: str, order_by: str = "msg_id") -> list:
    return [row[column] for row in sorted(records(df), key=lambda row: row[order_by])]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equality ignoring row order. Column order must match, and floats use a 1e-9 tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict) -> tuple:
    exact = [
        str(value)
        for value in row.values()
        if not isinstance(value, (float, list)) and value is not None
    ]
    return exact, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value is None)
        for value in row.values()
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and _values_equal(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
