"""Intermediate tables must stay available while needed and be cleaned up afterwards."""

import pytest

from plimsoll.sources import files
from plimsoll.streaming.runner import drain
from plimsoll.workspace import materialize, materialize_result, scratch_scope


def test_materialize_result_keeps_result_and_deletes_intermediate_tables(spark):
    source_df = materialize(spark.range(3))
    intermediate_files = []

    def build_result():
        intermediate_df = materialize_result(spark, lambda: source_df.union(source_df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert (materialize_result(spark, build_result).count(), source_df.count()) == (
        4,
        3,
    )
    assert intermediate_files and not any(map(files.exists, intermediate_files))


def test_scratch_scope_cleans_up_and_exits_on_error(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
        raise RuntimeError("stopped")
    assert not any(map(files.exists, scratch_files))
    assert materialize(spark.range(3)).count() == 3


def test_each_micro_batch_deletes_its_intermediate_tables(spark, tmp_path):
    spark.range(2, numPartitions=2).write.parquet(f"{tmp_path}/live")
    stream = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/live")
    )
    scratch_files, existing_file_counts = [], []

    def process_batch(batch_df, _):
        scratch_files.extend(materialize(batch_df).inputFiles())
        existing_file_counts.append(sum(map(files.exists, scratch_files)))

    drain(stream, f"{tmp_path}/out", process_batch)
    assert existing_file_counts == [1, 1] and not any(map(files.exists, scratch_files))
