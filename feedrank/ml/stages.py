"""Base classes for pipeline stages, providing keyword parameters and persistence."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """A stage that takes its Spark ML parameters as keyword arguments and is saved with its pipeline."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class TableModel(Stage, Model):
    """A fitted stage whose state is a DataFrame, saved as Parquet alongside its parameters."""

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model
