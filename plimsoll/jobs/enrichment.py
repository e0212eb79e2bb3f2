"""Enrich raw message files with weather data.

Only position and time are decoded. The seven weather values are upserted into each encoded message,
keyed by parameter name, so all other fields are preserved exactly.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from plimsoll.jobs.archive import MESSAGE_FILE_PATTERN
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.operators.interpolation import WeatherTiles
from plimsoll.operators.messages import POSITION_KEYS
from plimsoll.schema import MESSAGE_FIELDS, WEATHER_PARAMETERS, pick
from plimsoll.sources.catalog import Catalog, Source, list_files
from plimsoll.sources.msgpack.encode import Encoding, SummarySpec, upsert_encoding
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.msgpack.sink import write_partitions
from plimsoll.sources.progress import FileBatch, ProcessedFileLog

# The forecast table, or tiles precomputed from it for reuse across runs.
Weather = DataFrame | WeatherTiles


def enrich_archive(
    spark: SparkSession, source: Source, weather: Weather, folder: str
) -> Outcome:
    """Add weather to every message that has a position and a time, and write them to numbered files.

    All files from an earlier run are overwritten; any this run does not need are left empty.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(folder)
    output = _write_enriched_files(
        _read_and_enrich(catalog, weather, report_path),
        folder,
        upsert_encoding(WEATHER_PARAMETERS),
    )
    return Outcome(catalog, report_path, output.files, output).logged("Enrichment")


def enrich_new_files(
    spark: SparkSession,
    source: Source,
    weather: Weather,
    folder: str,
    ledger_folder: str,
    hold_newest: bool = True,
) -> Outcome:
    """Enrich unprocessed files and write them to the `run-N` subfolder of `folder`.

    If the previous run was interrupted, retry it. The outcome has one row per processed file.
    """
    file_log = ProcessedFileLog(spark, ledger_folder)
    batch = file_log.begin(source, hold_newest)
    outcome = enrich_batch(batch, weather, folder)
    file_log.commit(batch)
    return outcome


def enrich_batch(batch: FileBatch, weather: Weather, folder: str) -> Outcome:
    """Enrich a file batch and report per-file counts of written and fully enriched messages."""
    folder = f"{folder}/run-{batch.run_no}"
    report_path = new_fault_report_path(folder)
    # Compute the counts in the write tasks to avoid materializing or rereading the messages.
    summary_spec = SummarySpec(
        "file_name: string, n_written: bigint, n_complete: bigint, max_wave_height: double",
        _count_by_file,
    )
    encoding = upsert_encoding(WEATHER_PARAMETERS)
    encoding = replace(
        encoding, columns=[*encoding.columns, "file_name"], tally=summary_spec
    )
    output = _write_enriched_files(
        _read_and_enrich(batch.catalog, weather, report_path), folder, encoding
    )
    partial_counts_df = output.files.select(inline("tallies"))
    counts_df = partial_counts_df.groupBy("file_name").agg(
        F.sum("n_written").alias("n_written"),
        F.sum("n_complete").alias("n_complete"),
        F.max("max_wave_height").alias("max_wave_height"),
    )
    file_stats_df = (
        batch.catalog.files.select("file_name", lit(batch.run_no).alias("run_no"))
        .join(counts_df, "file_name", "left")
        .fillna(0, ["n_written", "n_complete"])
    )
    return Outcome(batch.catalog, report_path, file_stats_df, output).logged(
        "Enrichment"
    )


def _read_and_enrich(catalog: Catalog, weather: Weather, report_path: str) -> DataFrame:
    position_scan = ScanSpec(
        pick(MESSAGE_FIELDS, *POSITION_KEYS), require=POSITION_KEYS, report=report_path
    )
    if not isinstance(weather, WeatherTiles):
        weather = WeatherTiles.for_points(read_records(catalog, position_scan), weather)
    return weather.interpolate(
        read_records(catalog, replace(position_scan, columns=["record"]))
    ).drop(*POSITION_KEYS)


def _write_enriched_files(
    enriched: DataFrame, folder: str, encoding: Encoding
) -> Catalog:
    return write_partitions(
        enriched, f"{folder}/{MESSAGE_FILE_PATTERN}", ["file_name", "pos"], encoding
    )


def _count_by_file(enriched: pa.RecordBatch) -> pa.Table:
    is_complete = np.all(
        [np.asarray(enriched[column].is_valid()) for column in WEATHER_PARAMETERS],
        axis=0,
    )
    flagged_table = pa.table(
        enriched.select(["file_name", "wave_height"])
    ).append_column("is_complete", [is_complete])
    counts = flagged_table.group_by("file_name", use_threads=False).aggregate(
        [([], "count_all"), ("is_complete", "sum"), ("wave_height", "max")]
    )
    return counts.rename_columns(
        {
            "count_all": "n_written",
            "is_complete_sum": "n_complete",
            "wave_height_max": "max_wave_height",
        }
    )
