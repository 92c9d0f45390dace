"""Storage for fitted models. Each fit is a new version, so a scoring job never loads a partially written model."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskloom.sources.stored import CommitLog


class ModelStore:
    """Versioned storage for a single model under a base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._journal = CommitLog(spark, f"{path}/journal")

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save a model as the latest version, and return it."""
        model_dir = f"fit-{uuid.uuid4().hex}"
        model.save(f"{self._path}/{model_dir}")
        self._journal.add({"folder": model_dir})
        return model

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a version, by default the latest. Raises ``FileNotFoundError`` if none was saved."""
        return PipelineModel.load(
            f"{self._path}/{self._journal.entry(version)['folder']}"
        )
