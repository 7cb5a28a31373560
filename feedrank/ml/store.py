"""Model storage, versioned by name and timestamp."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel

from feedrank.concurrency import parallel_map
from feedrank.ml.features import Features
from feedrank.ml.like_model import LikeModel
from feedrank.sources.folders import Folder

MODEL_NAME = "like_model"
VERSION_TIMESTAMP_FORMAT = "%y%m%d%H%M%S"

_PIPELINES = ("user_features", "post_features", "head")


class ModelNotFoundError(LookupError):
    """Raised when no complete version exists for a model name."""


@dataclass(frozen=True)
class ModelStore:
    """Stores models and their fitted tables in a folder in Spark ML format. Earlier versions are retained."""

    folder: Folder

    @classmethod
    def within(cls, output_folder: Folder) -> ModelStore:
        """Return the model store shared by the jobs that write to `output_folder`."""
        return cls(output_folder / "models")

    def save(self, model: LikeModel, name: str) -> str:
        """Save a new version and return its name, such as `likes240501120000` (UTC)."""
        timestamp = datetime.now(UTC)
        while (
            self.folder
            / (version := name + timestamp.strftime(VERSION_TIMESTAMP_FORMAT))
        ).exists():
            timestamp += timedelta(seconds=1)
        pipelines = dict(zip(self._paths(version), (*model.features, model.head)))
        parallel_map(
            self.folder.spark, lambda path: pipelines[path].save(path), pipelines
        )
        (self.folder / version).mark_complete()
        return version

    def versions(self, name: str) -> list[str]:
        """List the complete versions of `name`, oldest first. A timestamped name matches that version."""
        version_pattern = re.compile(re.escape(name) + r"(\d{12})?")
        matches = [
            version
            for version in self.folder.names()
            if version_pattern.fullmatch(version)
        ]
        return [version for version in matches if (self.folder / version).is_complete()]

    def load(self, name: str) -> LikeModel:
        """Load the exact version if `name` includes a timestamp, otherwise the latest version."""
        versions = self.versions(name)
        if not versions:
            raise ModelNotFoundError(
                f"There is no model {name!r} in {self.folder.path}"
            )
        user_pipeline, post_pipeline, head = parallel_map(
            self.folder.spark, PipelineModel.load, self._paths(versions[-1])
        )
        return LikeModel(Features(user_pipeline, post_pipeline), head)

    def _paths(self, version: str) -> list[str]:
        return [(self.folder / version / pipeline).path for pipeline in _PIPELINES]
