"""A versioned, partitioned table in which a merge replaces multiple partitions atomically.

Tables that are rewritten in full or are append-only do not need this; see `outputs`. If a merge overwrote partitions
in place, readers could see a partial update. Instead, it writes new directories and then commits a numbered JSON
manifest listing the directories that make up the table:

    <table>/data/<write id>/part=<label>/*.parquet
    <table>/versions/<number>.json

Nothing is ever deleted; `VersionedTable.unused_paths` lists what a retention job may remove. Each table
supports one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewise.plans.checkpoints import total_bytes
from placewise.sources.files import FileSystem


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 means the table has never been written."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A stored table whose partitions can be read and replaced independently.

    `partition_by` must have low cardinality, and its values may contain only digits, letters and hyphens.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Column):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._newest = 0
        self._label = F.coalesce(partition_by.cast("string"), F.lit("none"))

    def version(self) -> TableVersion:
        """Return the latest committed version.

        The first call lists all manifests; later calls probe forward from the cached version number.
        """
        if not (
            self._newest
            and self._files.exists(f"{self.path}/{_version_file_path(self._newest)}")
        ):
            file_names = self._files.list(f"{self.path}/versions")
            self._newest = max(
                (
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._files.exists(f"{self.path}/{_version_file_path(self._newest + 1)}"):
            self._newest += 1
        if not self._newest:
            return TableVersion()
        manifest = json.loads(
            self._files.read(f"{self.path}/{_version_file_path(self._newest)}")
        )
        return TableVersion(manifest["number"], manifest["schema"], manifest["folders"])

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return self.version().number > 0

    def folders(self) -> list[str]:
        """List the plain Parquet directories of the current version."""
        return self._paths(self.version())

    def unused_paths(self) -> list[str]:
        """List paths left by superseded or uncommitted writes, safe to delete once no job is using the table."""
        current_version = self.version()
        referenced_paths = {
            folder.split("/part=")[0]
            for partition_dirs in current_version.folders.values()
            for folder in partition_dirs
        }
        referenced_paths.add(_version_file_path(current_version.number))
        existing_paths = [
            f"{subdir}/{name}"
            for subdir in ("data", "versions")
            for name in self._files.list(f"{self.path}/{subdir}")
        ]
        return [
            f"{self.path}/{entry}"
            for entry in existing_paths
            if entry not in referenced_paths
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `partitions`. Later writes do not affect the result."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        return self.spark.read.schema(schema).parquet(*self._paths(version, partitions))

    def partitions_of(self, frame: DataFrame) -> dict[str, int]:
        """Map each partition label in `frame` to the size of its rows in bytes."""
        return dict(frame.groupBy(self._label).agg(total_bytes(frame)).collect())

    def within(self, frame: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter `frame` to the rows that belong to `partitions`."""
        return frame.filter(self._label.isin(list(partitions)))

    def gathered(self, frame: DataFrame) -> DataFrame:
        """Rebalance `frame` so that each partition is written as few files and large ones are split across tasks."""
        return (
            frame.withColumn("part", self._label).hint("rebalance", "part").drop("part")
        )

    def replace(self, frame: DataFrame) -> None:
        """Replace the table's contents with `frame`."""
        current_version = self.version()
        self._commit(current_version, frame, self._write(frame))

    def replace_partitions(self, frame: DataFrame, partitions: Collection[str]) -> None:
        """Replace the contents of `partitions` with `frame`, leaving the files of other partitions untouched."""
        self.replace_in_steps([(frame, partitions)])

    def replace_in_steps(
        self, steps: Iterable[tuple[DataFrame, Collection[str]]]
    ) -> None:
        """Write several partition replacements in sequence, then publish them in one atomic commit."""
        current_version, frame = self.version(), None
        folders, schema = current_version.folders, (
            StructType.fromJson(current_version.schema)
            if current_version.number
            else None
        )
        for frame, partitions in steps:
            schema = schema or frame.schema
            if schema.simpleString() != frame.schema.simpleString():
                raise ValueError(
                    f"The new rows do not have the columns of the table at {self.path}"
                )
            written_dirs = self._write(frame)
            if unexpected_partitions := set(written_dirs) - set(partitions):
                raise ValueError(
                    f"Rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            folders = {
                label: partition_dirs
                for label, partition_dirs in folders.items()
                if label not in partitions
            } | written_dirs
        if frame is not None:
            self._commit(current_version, frame, folders)

    def _paths(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> list[str]:
        labels = [
            label
            for label in version.folders
            if partitions is None or label in partitions
        ]
        return [
            f"{self.path}/{folder}"
            for label in labels
            for folder in version.folders[label]
        ]

    def _write(self, frame: DataFrame) -> dict[str, list[str]]:
        write_dir = f"data/{uuid.uuid4().hex}"
        target_path = f"{self.path}/{write_dir}"
        frame.withColumn("part", self._label).write.parquet(
            target_path, partitionBy="part"
        )
        partition_dirs = [
            name for name in self._files.list(target_path) if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): [f"{write_dir}/{name}"]
            for name in partition_dirs
        }

    def _commit(
        self,
        previous_version: TableVersion,
        frame: DataFrame,
        folders: dict[str, list[str]],
    ) -> None:
        version = TableVersion(
            previous_version.number + 1, frame.schema.jsonValue(), folders
        )
        self._files.publish(
            f"{self.path}/{_version_file_path(version.number)}",
            json.dumps(asdict(version)),
        )


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"
