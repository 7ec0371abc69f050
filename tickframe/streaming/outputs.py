"""Parquet sinks that commit each micro-batch exactly once.

Each batch is written to a hidden staging directory and then renamed to ``batch_id=N``, using the same
atomic rename that Spark checkpoints rely on. Replaying a committed batch after a failure is a no-op
because its directory already exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.frames import derive, union_all
from tickframe.locations import Location

_BATCH_PARTITION_PREFIX = "batch_id="
_RETAINED_VERSIONS = 5


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema: StructType | None = None
        self._written: list[Location] = []

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it is already committed, and return the committed rows."""
        target = Location(self._spark, self._batch_path(batch_id))
        if not target.exists():
            staging_path = f"{self._path}/_draft-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            Location(self._spark, staging_path).rename_to(target)
            self._written.append(target)
        self._schema = df.schema
        return self._load(self._batch_path(batch_id))

    def _batch_path(self, batch_id: int) -> str:
        return f"{self._path}/{_BATCH_PARTITION_PREFIX}{batch_id}"

    def _batch_ids(self) -> list[int]:
        names = Location(self._spark, self._path).children()
        return [
            int(name.removeprefix(_BATCH_PARTITION_PREFIX))
            for name in names
            if name.startswith(_BATCH_PARTITION_PREFIX)
        ]

    def _latest_batch_id(self) -> int:
        if not (batch_ids := self._batch_ids()):
            raise FileNotFoundError(f"no batch has been written to {self._path} yet")
        return max(batch_ids)

    def _load(self, path: str) -> DataFrame:
        reader = self._spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(path)


class AppendLog(_BatchFolders):
    """An append-only table partitioned by batch id, readable by any Parquet reader."""

    def read(self) -> DataFrame:
        self._latest_batch_id()
        return self._load(self._path).drop("batch_id")


class VersionedTable(_BatchFolders):
    """A table that stores a new version per batch, so no version is overwritten while being read."""

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a version and delete those beyond the retention limit. Only versions from this run are deleted."""
        committed_df = super().commit(df, batch_id)
        while len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).delete()
        return committed_df

    def read(self) -> DataFrame:
        return self._load(self._batch_path(self._latest_batch_id()))

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest version before ``batch_id``, or None if there is none."""
        earlier_ids = [
            committed_id
            for committed_id in self._batch_ids()
            if committed_id < batch_id
        ]
        return self._load(self._batch_path(max(earlier_ids))) if earlier_ids else None

    def followed_by(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch with the previous version, flagging the batch's rows with ``is_new``."""
        new_df = derive(batch, is_new="true")
        previous_df = self.before(batch_id)
        return (
            new_df
            if previous_df is None
            else union_all(new_df, derive(previous_df, is_new="false"))
        )
