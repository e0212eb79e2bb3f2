"""External sort of datasets larger than memory into sorted runs: numbered files in global order.

Records are shuffled once into range-partitioned slices. Each task numbers and writes its slices
locally, and the sink concatenates the parts of any file that spans a slice boundary.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, struct, xxhash64

from plimsoll.functions.columns import ColumnOrName, as_column, floor_div
from plimsoll.functions.time import parse_timestamp
from plimsoll.jobs.archive import RECORDS_PER_FILE
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.sources.catalog import Catalog, Source, list_files
from plimsoll.sources.msgpack.encode import passthrough_encoding, value_encoding
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.msgpack.sink import replace_files
from plimsoll.sources.store import StoredTable
from plimsoll.workspace import materialize

SORTED_FILE_PATTERN = "sorted-%s.msgpack"


def write_sorted_run(
    df: DataFrame,
    folder: str,
    sort_key: ColumnOrName = "value",
    tiebreaker: str = "row_id",
    records_per_file: int = RECORDS_PER_FILE,
) -> Catalog:
    """Write the `value` column as a sorted run, ascending by `sort_key` and then by `tiebreaker`."""
    keyed = df.select(as_column(sort_key).alias("_sort_key"), tiebreaker, "value")
    slices = Slices.plan(keyed, [], ["_sort_key", tiebreaker], identity=[tiebreaker])
    numbered = _place(keyed, slices, records_per_file)
    return replace_files(
        numbered,
        f"{folder}/{SORTED_FILE_PATTERN}",
        ["position"],
        value_encoding("value"),
    )


def read_sorted_run(
    catalog: Catalog, value_type: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Read the values of a sorted run, with their global `position` and `file_no`."""
    records = read_records(
        catalog, ScanSpec(value_type=value_type, carry=["file_no"], on_fault="fail")
    )
    position = col("file_no") * records_per_file + col("pos")
    return records.select(position.alias("position"), "file_no", "value")


def verify_sorted_run(
    sorted_df: DataFrame,
    original_df: DataFrame,
    sort_key: ColumnOrName = "value",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Raise unless `sorted_df` is ordered by `sort_key` and has the same value counts as `original_df`."""
    # Also assign each file's first value to the previous file, so files can be checked independently.
    file_numbers = sequence(floor_div(col("position") - 1, records_per_file), "file_no")
    key_struct = struct(as_column(sort_key))
    out_of_order = (
        sorted_df.withColumn("checked_with", explode(file_numbers))
        .withColumn(
            "descends",
            key_struct
            < lag(key_struct).over(
                Window.partitionBy("checked_with").orderBy("position")
            ),
        )
        .filter("descends")
        .select(lit("out of order").alias("defect"))
    )
    count_mismatches = (
        sorted_df.selectExpr("value", "1 AS n")
        .unionByName(original_df.selectExpr("value", "-1 AS n"))
        .groupBy("value")
        .agg(F.sum("n").alias("surplus"))
        .filter("surplus != 0")
        .select(lit("lost or repeated").alias("defect"))
    )
    if (
        defects := out_of_order.unionByName(count_mismatches)
        .groupBy("defect")
        .count()
        .collect()
    ):
        raise ValueError(
            "The run is wrong: "
            + ", ".join(f"{count} values {defect}" for defect, count in defects)
        )


def sort_archive_by_vessel(
    spark: SparkSession,
    source: Source,
    folder: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> Outcome:
    """Rewrite an archive's messages sorted by MMSI, event time, source file and position in that file.

    The outcome's `rows` map each message to its output location. The `_manifest` table in `folder`
    lists the output files with their min and max keys, so that readers can skip files they do not need.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(folder)
    # File names can repeat across folders; a path hash disambiguates them more cheaply than the full path.
    sources = catalog.annotated(catalog.files.withColumn("source_id", xxhash64("path")))
    fields = {"mmsi": "string", "timestamp": "string"}
    scan_spec = ScanSpec(
        fields,
        ["record"],
        require=(),
        carry=["file_name", "source_id"],
        report=report_path,
    )
    messages = materialize(
        read_records(sources, scan_spec)
        .withColumn("event_time", parse_timestamp())
        .drop("timestamp")
    )

    slices = Slices.plan(
        messages, [], ["mmsi", "event_time", "file_name", "source_id", "pos"]
    )
    numbered = _place(messages, slices, records_per_file)
    written = replace_files(
        numbered,
        f"{folder}/{SORTED_FILE_PATTERN}",
        ["position"],
        passthrough_encoding(),
    )

    index = materialize(
        numbered.select("position", "file_no", "file_name", "pos", "mmsi", "event_time")
    )
    sort_key = struct("mmsi", "event_time")
    bounds = index.groupBy("file_no").agg(
        F.min(sort_key).alias("first_key"), F.max(sort_key).alias("last_key")
    )
    StoredTable(spark, f"{folder}/_manifest").replace(
        written.files.join(bounds, "file_no")
    )
    return Outcome(catalog, report_path, index, written).logged("Sorting")


def _place(df: DataFrame, slices: Slices, records_per_file: int) -> DataFrame:
    if records_per_file < 1:
        raise ValueError("records_per_file must be positive.")
    numbered = slices.number(df, "position").withColumnRenamed(SLICE_COLUMN, "part")
    return numbered.withColumn("file_no", floor_div("position", records_per_file))
