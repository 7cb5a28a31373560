"""Helpers for writing fitted models in Spark ML's backward-compatible persistence format."""

import json
import time
from collections.abc import Mapping

from pyspark.ml.param import Params
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedrank.sources.folders import Folder
from feedrank.sources.scratch import scratch_path

NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
TREES_SCHEMA = "treeID int, metadata string, weights double"


def get_explicit_params(classifier: Params) -> dict[str, object]:
    """Return the explicitly set parameters, excluding defaults."""
    return {
        param.name: classifier.getOrDefault(param)
        for param in classifier.params
        if classifier.isSet(param)
    }


def metadata(
    spark: SparkSession, kind: str, uid: str, chosen: dict, defaults: dict, **sizes: int
) -> str:
    """Build the metadata JSON for model class `kind`, such as `classification.GBTClassificationModel`."""
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uid,
        "sparkVersion": spark.version,
    }
    parameters = {"paramMap": chosen, "defaultParamMap": defaults}
    return json.dumps(
        {**header, "timestamp": time.time_ns() // 1_000_000, **parameters, **sizes}
    )


def written(
    spark: SparkSession,
    metadata_json: str,
    tables: Mapping[str, tuple[list, str | StructType]],
) -> str:
    """Write model metadata and tables, given as (rows, schema), to a new scratch folder and return its path."""
    folder = Folder(spark, scratch_path(spark))
    (folder / "metadata").write_file("part-00000", metadata_json.encode())
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet((folder / name).path)
    return folder.path
