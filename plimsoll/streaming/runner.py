"""Run a streaming query over all currently available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plimsoll.sources import files
from plimsoll.workspace import scratch_scope


def drain(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each available micro-batch, then stop. The checkpoint is stored under `folder`.

    An interrupted batch is replayed with the same batch ID, so `process_batch` must overwrite the
    first attempt's output, as `StoredTable.in_batch` does. Intermediate tables are deleted after
    each batch, so a long-running stream needs no more scratch space than its largest batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{files.qualify_path(folder)}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
