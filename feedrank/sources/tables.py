"""File-based tables with atomic, retry-safe writes.

Every write goes to a new numbered sub-folder and becomes visible only once it is marked complete:

    likes/00000001-replace-seed/
    likes/00000002-append-2024-02-05/

The current snapshot is the latest `replace` plus all later `append`s. Nothing is overwritten or deleted, so a
job can read the table that it replaces, and a failure at any point leaves either the old or the new snapshot.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedrank.schemas import require_schema
from feedrank.sources.csv_files import ROWS_PER_FILE, read_csv, write_csv
from feedrank.sources.folders import Folder

_PART_NAME = re.compile(r"(\d{8})-(replace|append)-([\w.-]+)")


class _TablePart(NamedTuple):
    number: int
    replaces: bool
    label: str
    folder: Folder


@dataclass(frozen=True)
class Table:
    """A Parquet table in `folder`. Each write has a label, such as its batch ID.

    If `schema` is set, writes are validated against it and the table reads as empty before the first write.
    """

    folder: Folder
    schema: StructType | None = None

    def replace(self, df: DataFrame, label: str = "all") -> None:
        """Replace the table's contents with `df`."""
        self._commit(df, "replace", label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`. If given, `label` is an idempotency key: the write is skipped if already committed."""
        if label is None or not self.has(label):
            self._commit(df, "append", label or "rows")

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            part.label == label and part.folder.is_complete() for part in self._parts()
        )

    def exists(self) -> bool:
        return bool(self.paths())

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of this call."""
        paths = self.paths()
        if paths:
            return self._read(paths)
        if self.schema is None:
            raise FileNotFoundError(f"There is no table in {self.folder.path}")
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.folder.spark.range(1).select(*null_cols).limit(0)

    def paths(self) -> list[str]:
        """Return the sub-folders in the current snapshot. A retention policy may expire all older ones."""
        snapshot_paths = []
        for part in reversed(self._parts()):
            if part.folder.is_complete():
                snapshot_paths.append(part.folder.path)
                if part.replaces:
                    break
        return snapshot_paths

    def _parts(self) -> list[_TablePart]:
        matches = filter(None, map(_PART_NAME.fullmatch, self.folder.names()))
        return [
            _TablePart(int(m[1]), m[2] == "replace", m[3], self.folder / m[0])
            for m in matches
        ]

    def _commit(self, df: DataFrame, mode: str, label: str) -> None:
        if self.schema is not None:
            require_schema(df, self.schema, self.folder.path)
            df = df.select(*self.schema.names)
        part_number = max((part.number for part in self._parts()), default=0) + 1
        part_name = f"{part_number:08d}-{mode}-{label}"
        if not _PART_NAME.fullmatch(part_name):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        self._write(df, (self.folder / part_name).path)
        (self.folder / part_name).mark_complete()

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.load(paths, "parquet", self.schema)


@dataclass(frozen=True)
class CsvTable(Table):
    """A table stored as CSV files with headers and at most `file_rows` rows per file. Requires a `schema`."""

    file_rows: int = ROWS_PER_FILE

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df, path, self.file_rows)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_csv(self.folder.spark, paths, self.schema, lineSep="\n")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table for frequent upserts, most of which write only the changed rows.

    Changes are appended, and `merge` reduces them to one row per key at read time. Once the
    snapshot reaches `max_parts` parts, the next upsert compacts them into one.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 32

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Upsert `changes`, unless a write with this label has already been committed."""
        if len(self.table.paths()) < self.max_parts:
            self.table.append(changes, label)
        elif not self.table.has(label):
            self.table.replace(
                self.merge(self.table.read().unionByName(changes)), label
            )

    def read(self) -> DataFrame:
        return self.merge(self.table.read())


def save_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Replace the Parquet table in `folder` with `df` and read it back."""
    table = Table(folder, df.schema)
    table.replace(df)
    return table.read()


def save_csv(
    df: DataFrame, folder: Folder, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Replace the CSV table in `folder` with `df` and read it back."""
    table = CsvTable(folder, df.schema, rows_per_file)
    table.replace(df)
    return table.read()
