"""Scratch storage for intermediate results, shared across the cluster."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedrank.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_paths: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, else the context's checkpoint folder.

    Where neither is set, a session on a single machine is given a temporary checkpoint folder, which
    goes with all that is in it when the application ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        temp_folder = (
            Folder(spark, Path(tempfile.gettempdir()).resolve().as_uri())
            / f"feedrank-{uuid.uuid4().hex}"
        )
        temp_folder.create_temporary()
        sc.setCheckpointDir(temp_folder.path)
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at `out_dir`, defaulting to a unique sub-folder of the shared folder."""
    if out_dir is not None:
        return Folder(spark, out_dir)
    return shared_folder(spark) / f"feedrank-output-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for temporary data that is deleted on application exit."""
    return (_scratch_folder(spark) / uuid.uuid4().hex).path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to the shared folder and return a DataFrame that reads them back.

    The result is computed once, survives executor loss, and has accurate size statistics for join planning.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and clean up the write's shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        # With concurrent calls, only the one that enabled cleanup restores the setting.
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute `content` as a local file to all current and future executors, and return its `SparkFiles` name."""
    name = uuid.uuid4().hex
    folder = _scratch_folder(spark)
    folder.write_file(name, content)
    spark.sparkContext.addFile((folder / name).path)
    return name


def _scratch_folder(spark: SparkSession) -> Folder:
    """Get or create this application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_paths:
        scratch = shared_folder(spark) / f"feedrank-scratch-{uuid.uuid4().hex}"
        scratch.create_temporary()
        _scratch_paths[app_id] = scratch.path
    return Folder(spark, _scratch_paths[app_id])
