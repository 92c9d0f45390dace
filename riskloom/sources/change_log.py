"""A merge-on-read table with one current row per key, where upserts write only the changed rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.stored import VersionedTable


class ChangeLog:
    """A log of appended changes, deduplicated on read by keeping the highest ``version`` per key.

    Args:
        max_changes: Number of appends after which the table is compacted to drop superseded rows.
            This bounds the rows per key, and therefore the cost of deduplicating on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        version: str,
        max_changes: int = 100,
    ) -> None:
        self._table = VersionedTable(spark, path)
        self._newest_first = Window.partitionBy(key).orderBy(F.desc(version))
        self._max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._table.read()
        return (
            df.withColumn("_age", F.row_number().over(self._newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def append(self, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key. Idempotent: replaying the same rows does not affect reads."""
        self._table.update(df)
        if len(self._table.folders()) > self._max_changes:
            self._table.replace(self.read())
