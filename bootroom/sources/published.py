"""A Parquet table with atomic commits.

A plain directory is unsafe for jobs that replace data or restart: an overwrite deletes the old rows
before the new ones are complete, and a retried append creates duplicates. Here each write goes to
its own directories, ``<column>=<value>/write_id=<id>``, and becomes visible only once a small
manifest lists them. Nothing is ever deleted, so concurrent readers are unaffected; ``stale_folders``
lists what a retention job may delete. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bootroom.functions.sqltext import quoted
from bootroom.sources.folders import Folder, escape_glob

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but not yet committed."""

    write_id: str
    schema: StructType


class PublishedTable:
    """A table at ``path`` that is overwritten per ``partition_by`` value, or in full if unpartitioned.

    An existing table's partition column is read from its manifest.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.partition_by = self._manifest().get("partition_by", partition_by)
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"The table at {path} is not partitioned by {partition_by}"
            )
        self._partitioning = [self.partition_by] if self.partition_by else []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest()["number"] > 0

    def publish(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        self.commit(self.stage(df))

    def append(self, df: DataFrame, instead_of: Collection[str] = ()) -> None:
        """Append rows and, in the same commit, drop the existing rows of the ``instead_of`` partitions."""
        self._commit(
            self.stage(df), lambda folder: _partition_value(folder) not in instead_of
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write rows to storage without making them visible to readers."""
        write_id = f"w{uuid.uuid4().hex}"
        tagged_df = df.withColumn(_WRITE_ID, lit(write_id))
        tagged_df.write.mode("append").partitionBy(
            *self._partitioning, _WRITE_ID
        ).parquet(self._folder.path)
        return StagedWrite(write_id, df.schema)

    def commit(self, staged: StagedWrite) -> None:
        """Atomically commit a staged write. Its column names and types must match any retained partitions."""
        replaced_partitions = set(map(_partition_value, self._folders(staged.write_id)))
        self._commit(
            staged,
            lambda folder: bool(self.partition_by)
            and _partition_value(folder) not in replaced_partitions,
        )

    def _commit(
        self, staged: StagedWrite, should_retain: Callable[[str], bool]
    ) -> None:
        previous = self._manifest()
        retained_folders = list(filter(should_retain, previous["folders"]))
        new_folders = self._folders(staged.write_id)
        if retained_folders and _get_column_types(
            StructType.fromJson(previous["schema"])
        ) != _get_column_types(staged.schema):
            raise ValueError(
                f"The rows' columns differ from those of the other partitions at {self._folder.path}"
            )
        manifest = {
            "number": previous["number"] + 1,
            "partition_by": self.partition_by,
            "schema": staged.schema.jsonValue(),
            "folders": sorted(retained_folders + new_folders),
        }
        self._folder.create_text(
            _manifest_name(manifest["number"]), json.dumps(manifest)
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Supports partition pruning."""
        manifest = self._manifest()
        if manifest["number"] == 0:
            raise FileNotFoundError(
                f"Nothing has been published at {self._folder.path}"
            )
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["folders"]:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(
            *(
                escape_glob(f"{self._folder.path}/{name}")
                for name in manifest["folders"]
            )
        )
        return df.selectExpr(*map(quoted, schema.names))

    def partition_values(self) -> list[str]:
        """Return the committed partition values as strings, repeated once per write in each partition."""
        return list(map(_partition_value, self._manifest()["folders"]))

    def stale_folders(self) -> list[str]:
        """List the directories of replaced or uncommitted writes, which the current manifest doesn't reference."""
        active_folders = set(self._manifest()["folders"])
        return [
            f"{self._folder.path}/{name}"
            for name in self._folders("*")
            if name not in active_folders
        ]

    def _folders(self, write_id: str) -> list[str]:
        return self._folder.find(
            "".join(f"{name}=*/" for name in self._partitioning)
            + f"{_WRITE_ID}={write_id}"
        )

    def _manifest(self) -> dict:
        """Load the latest manifest. Versions are consecutive, so a binary search avoids listing a long history."""
        versions = range(1, 2**31)
        latest_version = bisect_left(
            versions,
            True,
            key=lambda version: not self._folder.exists(_manifest_name(version)),
        )
        return (
            json.loads(self._folder.read_text(_manifest_name(latest_version)))
            if latest_version
            else {"number": 0, "folders": []}
        )


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010d}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _partition_value(folder: str) -> str:
    return unquote(folder.rpartition("/")[0].partition("=")[2])
