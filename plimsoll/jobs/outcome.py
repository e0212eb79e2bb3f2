"""Result type for jobs that process raw files."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog
from plimsoll.sources.msgpack.scan import read_fault_report

log = logging.getLogger(__name__)


def new_fault_report_path(output_folder: str) -> str:
    """Return a unique path under a job's output folder where its scan can report faulty files."""
    return f"{files.absolute_path(output_folder)}/_faults/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Outcome:
    """A job's input files, fault report path and output.

    `rows` is the job's output table, or its manifest if it wrote message files. In that case
    `written` is the catalog of those files, which a downstream job can read.
    """

    inputs: Catalog
    report: str
    rows: DataFrame
    written: Catalog | None = None

    def faults(self) -> DataFrame:
        """Return each faulty input file's `path`, `file_name`, `fault`, and the `good_bytes` before the fault."""
        return read_fault_report(self.rows.sparkSession, self.report)

    def logged(self, job_name: str) -> "Outcome":
        """Log a summary of the run."""
        log.info(
            "%s took %d files of %d bytes",
            job_name,
            self.inputs.n_files,
            self.inputs.n_bytes,
        )
        if self.written:
            log.info(
                "%s wrote %d files of %d bytes",
                job_name,
                self.written.n_files,
                self.written.n_bytes,
            )
        if files.is_folder(self.report):
            log.warning(
                "%s met faulty files and kept their sound records; they are listed in %s",
                job_name,
                self.report,
            )
        return self
