"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory is not atomic: an interrupted write loses rows. A versioned table instead
writes each change to new directories, then lists the active directories in one small commit log entry.
Nothing is deleted, so readers get snapshot isolation. Only one writer is supported at a time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sqltext import Scalar, ident
from riskloom.runtime import filesystem
from riskloom.sources.tables import save_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CommitLog:
    """A directory of sequentially numbered JSON entries. A change is committed when its entry is added."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        return filesystem.count(self._spark, f"{self._folder}/*.json")

    def entry(self, version: int | None = None) -> dict[str, Any]:
        """Return the entry for a 1-based version, by default the latest."""
        version = version or len(self)
        if not version:
            raise FileNotFoundError(f"Nothing has been recorded in {self._folder}")
        return filesystem.read_json(self._spark, self._path(version))

    def add(self, entry: Mapping[str, Any], after: int | None = None) -> None:
        """Append an entry. Raises ``FileExistsError`` if another entry already follows version ``after``."""
        version = (len(self) if after is None else after) + 1
        filesystem.create_json(self._spark, self._path(version), entry)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


class VersionedTable:
    """A versioned Parquet table with optional partitions that can be updated independently."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._journal = CommitLog(spark, f"{path}/journal")
        self._partition_by = partition_by

    @property
    def version(self) -> int:
        """The number of commits so far; 0 before the first."""
        return len(self._journal)

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data directories of a version, by default the current one."""
        return [
            f"{self._data}/{folder}"
            for folder in self._journal.entry(version)["folders"]
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the current one. Supports partition pruning."""
        version = version or self.version
        schema = StructType.fromJson(self._journal.entry(version)["schema"])
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*self.folders(version))
        )
        return df.selectExpr(*map(ident, schema.names))

    def create_if_absent(self, build_df: Callable[[], DataFrame]) -> None:
        """Commit the result of ``build_df`` as the first version if the table has no commits yet."""
        if not self.version:
            self._commit(build_df(), kept=[], after=0)

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._commit(df, kept=[], after=self.version)

    def update(self, df: DataFrame, replacing: Collection[Scalar] = ()) -> None:
        """Atomically drop the partitions whose values are in ``replacing`` and append ``df``."""
        version = self.version
        dropped_partitions = {self._partition_folder(value) for value in replacing}
        current_dirs = self._journal.entry(version)["folders"] if version else []
        retained_dirs = [
            folder
            for folder in current_dirs
            if folder.rpartition("/")[2] not in dropped_partitions
        ]
        self._commit(df, retained_dirs, after=version)

    def _partition_folder(self, value: Scalar) -> str:
        return f"{self._partition_by}={_NULL_PARTITION if value is None else value}"

    def _commit(self, df: DataFrame, kept: list[str], after: int) -> None:
        commit_dir = f"change=c{uuid.uuid4().hex}"
        if column := self._partition_by:
            save_table(
                df.hint("rebalance", column),
                self._data,
                commit_dir,
                partition_by=column,
            )
            partitions = filesystem.list_names(
                self._spark, f"{self._data}/{commit_dir}/{column}=*"
            )
            new_dirs = [f"{commit_dir}/{partition}" for partition in partitions]
        else:
            save_table(df, self._data, commit_dir)
            new_dirs = [commit_dir]
        self._journal.add(
            {"schema": df.schema.jsonValue(), "folders": kept + new_dirs}, after
        )
