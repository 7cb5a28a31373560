"""Publish named tables to a database, a Spark catalog or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feedrank.concurrency import parallel_map
from feedrank.schemas import SchemaError
from feedrank.sources.folders import Folder
from feedrank.sources.tables import Table

MODES = ("fail", "replace", "append")


class TableExistsError(RuntimeError):
    """Raised in `fail` mode when a target table already exists."""


class Target(Protocol):
    """A destination for published tables: a `Database`, a `Catalog` or a `Warehouse`."""

    spark: SparkSession

    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...

    def write(self, table: str, df: DataFrame, append: bool = False) -> None: ...


@dataclass(frozen=True)
class Catalog:
    """Managed tables in one namespace of the session's catalog."""

    spark: SparkSession
    namespace: str

    @classmethod
    def create(cls, namespace: str, location: Folder) -> Catalog:
        """Create the namespace at `location` if it does not exist."""
        location.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({namespace}) LOCATION {path}",
            namespace=namespace,
            path=location.path,
        )
        return cls(location.spark, namespace)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{table}")

    def write(self, table: str, df: DataFrame, append: bool = False) -> None:
        df.write.saveAsTable(
            f"{self.namespace}.{table}", mode="append" if append else "overwrite"
        )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under a common root folder. Readers never see a partially written table."""

    folder: Folder

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(self, name: str) -> Table:
        return Table(self.folder / name)

    def exists(self, table: str) -> bool:
        return self.table(table).exists()

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def write(self, table: str, df: DataFrame, append: bool = False) -> None:
        if append:
            self.table(table).append(df)
        else:
            self.table(table).replace(df)


def publish(
    tables: Mapping[str, DataFrame], target: Target, mode: str = "replace"
) -> None:
    """Write each table to `target` under its name. `mode` controls how existing tables are handled.

    All tables are validated before any is written, so a validation failure leaves the target unchanged.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    existing = [name for name in tables if mode != "replace" and target.exists(name)]
    if existing and mode == "fail":
        raise TableExistsError(f"Already published: {', '.join(existing)}")
    for name in existing:
        target_types = dict(target.read(name).dtypes)
        source_types = dict(tables[name].dtypes)
        if source_types != target_types:
            raise SchemaError(
                f"Table {name}: cannot append {source_types} to {target_types}"
            )
    parallel_map(
        target.spark,
        lambda name: target.write(name, tables[name], mode == "append"),
        tables,
    )
