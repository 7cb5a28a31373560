"""Streaming ingestion of raw CSV lines."""

from pyspark.sql import DataFrame

from feedrank.operators import log_lines
from feedrank.schemas import (
    LOADED_LINES,
    LONG,
    QUARANTINED_LINES,
    WALL_CLOCK,
    schema_of,
)
from feedrank.sources.folders import Folder
from feedrank.sources.tables import MergeOnReadTable, Table
from feedrank.streaming.job import StreamJob

LOAD_REPORT_SCHEMA = schema_of(
    file_id=LONG,
    loaded=LONG,
    headers=LONG,
    quarantined=LONG,
    first_ts=WALL_CLOCK,
    last_ts=WALL_CLOCK,
)


class LineIngestJob(StreamJob):
    """Appends valid lines to a typed log table, quarantines invalid ones, and maintains a per-file load report."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.log = Table(folder / "loaded_lines", LOADED_LINES)
        self.quarantine = Table(folder / "quarantine", QUARANTINED_LINES)
        self.report = MergeOnReadTable(
            Table(folder / "load_report", LOAD_REPORT_SCHEMA),
            log_lines.merge_load_reports,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return log_lines.parse_lines(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        self.log.append(log_lines.loaded(batch), label)
        self.quarantine.append(log_lines.quarantined(batch), label)
        self.report.upsert(log_lines.load_report(batch), label)

    def result(self) -> DataFrame:
        return self.report.read()
