"""Rewrite raw messages with a user-defined schema, supporting nested, array and binary types."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import struct

from plimsoll.functions.columns import quoted
from plimsoll.jobs.archive import MESSAGE_FILE_PATTERN
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.operators.user_logic import make_record_udf
from plimsoll.schema import to_ddl
from plimsoll.sources.catalog import Source, list_files
from plimsoll.sources.msgpack.decode import decode_as_object
from plimsoll.sources.msgpack.encode import value_encoding
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.msgpack.sink import write_partitions

MessageTransform = Callable[[dict], Any]


def apply_message_udf(transform: MessageTransform, return_type: str) -> Column:
    """Apply `transform` as a UDF to the `record` column, passing it each fully decoded message as a dict."""
    return make_record_udf(
        lambda record: transform(decode_as_object(record)), return_type
    )("record")


def rewrite_typed(
    spark: SparkSession,
    source: Source,
    folder: str,
    fields: dict[str, str],
    derived: Mapping[str, tuple[MessageTransform, str]] | None = None,
) -> Outcome:
    """Write each message's `file_name`, `pos` and typed `fields` to numbered files, overwriting previous output.

    `derived` maps extra column names to a (transform, return type) pair for `apply_message_udf`.
    The outcome's `rows` are read back from the new files.
    """
    catalog, report_path, derived = (
        list_files(spark, source),
        new_fault_report_path(folder),
        derived or {},
    )
    schema = (
        {"file_name": "string", "pos": "bigint"}
        | fields
        | {name: data_type for name, (_, data_type) in derived.items()}
    )
    typed_df = (
        read_records(
            catalog,
            ScanSpec(
                fields, ["record"] if derived else [], require=(), report=report_path
            ),
        )
        .withColumns(
            {name: apply_message_udf(*udf_spec) for name, udf_spec in derived.items()}
        )
        .select("file_name", "pos", struct(*map(quoted, schema)).alias("value"))
    )
    written = write_partitions(
        typed_df,
        f"{folder}/{MESSAGE_FILE_PATTERN}",
        ["file_name", "pos"],
        value_encoding("value"),
    )
    output_df = read_records(
        written,
        ScanSpec(value_type=f"struct<{to_ddl(schema)}>", carry=(), on_fault="fail"),
    )
    return Outcome(catalog, report_path, output_df.select("value.*"), written).logged(
        "Rewriting"
    )
