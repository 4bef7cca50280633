"""A partitioned Parquet table with atomic updates that needs no table-format JAR.

Spark cannot overwrite files it is reading, or overwrite multiple partitions atomically. Each commit therefore
writes its rows to a new folder, then publishes a small manifest listing the current folders of each
partition. If a job fails partway, the previous version remains current.

Upserts are merge-on-read: they append only the new rows, and readers merge partitions with multiple folders.
When a partition has too many, its small recent folders are compacted; a large one is included only once the
others add up to its size. Write volume thus scales with the change, not with the partitions it touches.

Only one writer at a time is supported. No data is deleted; ``superseded`` lists folders eligible for cleanup.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from penstock.locations import Location, PathLike
from penstock.scaling.batches import find_hot_keys
from penstock.schemas import TEXT
from penstock.session import (
    PARALLEL_SMALL_WRITES,
    limit_task_sizes,
    settings,
    create_small_df,
)
from penstock.sinks.merges import MergeRule

FOLDERS_BEFORE_COMPACTING = 16
ROWS_PER_TASK = 500_000

# Maps each partition name, such as ``day=2024-01-31``, to the folders containing its data.
PartitionFolders = dict[str, list[str]]


class BatchId(NamedTuple):
    """Idempotency key for a write: a named load, or a stream and its increasing batch number."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: PartitionFolders = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    merge: dict | None = None

    def holds(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.batches.get(batch_id.source, -1) >= batch_id.number
        )


class StoredTable:
    """A versioned table at ``path``. Writers specify the ``partition`` column, which holds dates or small numbers."""

    def __init__(
        self, spark: SparkSession, path: PathLike, partition: str = "day"
    ) -> None:
        self.spark = spark
        self.location = Location.of(spark, path)
        self.partition = partition
        self._data = self.location / "data"
        self._manifests = self.location / "manifests"

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table does not exist.

        Manifests are numbered consecutively, so binary search finds the latest without listing them all.
        """
        upper_bound = 1
        while self._manifest(upper_bound).is_file():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self._manifest(version).is_file(),
        )

    def holds(self, batch_id: BatchId) -> bool:
        return self._current().holds(batch_id)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, isolated from later commits. Supports partition pruning."""
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        schema = StructType.fromJson(manifest.schema)
        partitions_to_merge = {
            name: folders
            for name, folders in manifest.folders.items()
            if manifest.merge and len(folders) > 1
        }
        passthrough_df = self._scan(
            schema,
            {
                name: manifest.folders[name]
                for name in manifest.folders.keys() - partitions_to_merge.keys()
            },
        )
        return (
            passthrough_df.unionByName(
                MergeRule(**manifest.merge)(self._scan(schema, partitions_to_merge))
            )
            if partitions_to_merge
            else passthrough_df
        )

    def upsert(
        self, rows: DataFrame, merge: MergeRule, batch_id: BatchId | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique per key, using ``merge`` to resolve conflicts with existing rows.

        The partition column must be a merge key. The write is skipped if ``batch_id`` is already committed.
        """
        self._check_merge(rows, merge)
        self._add(self._by_partition(rows), batch_id, merge)

    def upsert_versions(self, rows: DataFrame, merge: MergeRule) -> None:
        """Upsert ``rows`` that may contain duplicate keys, using one shuffle for both the merge and the write.

        Large loads are range-partitioned by key. Only hot keys are pre-aggregated, so that their
        duplicates do not skew a single task.
        """
        self._check_merge(merge(rows), merge)
        num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
        if num_tasks <= 1:
            partitioned_df = rows.repartition(self.partition)
        else:
            key_hash = xxhash64(*merge.keys)
            if hot_key_hashes := find_hot_keys(rows, key_hash, ROWS_PER_TASK):
                preaggregated_df = merge(rows.filter(key_hash.isin(hot_key_hashes)))
                rows = preaggregated_df.union(
                    rows.filter(~key_hash.isin(hot_key_hashes)).select(
                        preaggregated_df.columns
                    )
                )
            num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
            partitioned_df = rows.repartitionByRange(
                num_tasks, *dict.fromkeys([self.partition, *merge.keys])
            )
        self._add(merge(partitioned_df), None, merge)

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``rows`` without merging, unless ``batch_id`` is already committed."""
        self._add(self._by_partition(rows), batch_id, None)

    def replace_partitions(self, rows: DataFrame) -> set[str]:
        """Overwrite the partitions present in ``rows`` and return their names."""
        manifest = self._current()
        new_folders = self._write(self._by_partition(rows))
        self._publish(manifest, rows.schema, manifest.folders | new_folders)
        return set(new_folders)

    def clear_partitions(self, names: Iterable[str]) -> None:
        """Remove the named partitions from the table."""
        manifest = self._current()
        if partitions_to_clear := manifest.folders.keys() & names:
            remaining_folders = {
                name: manifest.folders[name]
                for name in manifest.folders.keys() - partitions_to_clear
            }
            self._publish(
                manifest, StructType.fromJson(manifest.schema), remaining_folders
            )

    def overwrite(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the entire table. ``rows`` may be derived from its current version."""
        self._publish(
            self._current(),
            rows.schema,
            self._write(self._by_partition(rows)),
            batch_id,
        )

    def superseded(self) -> list[Location]:
        """List folders not referenced by the current version. They are safe to delete when no job is using the table."""
        active_folders = self._current().folders
        return [
            self._data / folder / name
            for folder in self._data.names()
            for name in self._partitions_in(folder)
            if folder not in active_folders.get(name, [])
        ]

    def _check_merge(self, rows: DataFrame, merge: MergeRule) -> None:
        if self.partition not in merge.keys or sorted(merge(rows).dtypes) != sorted(
            rows.dtypes
        ):
            raise ValueError(
                f"the merge must group by {self.partition} and give back the columns {rows.dtypes}"
            )

    def _add(
        self, rows: DataFrame, batch_id: BatchId | None, merge: MergeRule | None
    ) -> None:
        """Write ``rows`` unless the batch is already committed, compact partitions with too many folders, and commit."""
        manifest = self._current()
        if manifest.holds(batch_id):
            return
        folders = dict(manifest.folders)
        folders_to_compact = {}
        for name, new_folders in self._write(rows).items():
            folders[name] = folders.get(name, []) + new_folders
            if len(folders[name]) > FOLDERS_BEFORE_COMPACTING:
                folders[name], folders_to_compact[name] = self._split_by_size(
                    name, folders[name]
                )
        if folders_to_compact:
            compaction_df = self._scan(rows.schema, folders_to_compact)
            for name, new_folders in self._write(
                self._by_partition(merge(compaction_df) if merge else compaction_df)
            ).items():
                folders[name] += new_folders
        self._publish(
            replace(manifest, merge=merge and asdict(merge)),
            rows.schema,
            folders,
            batch_id,
        )

    def _split_by_size(
        self, partition: str, folders: list[str]
    ) -> tuple[list[str], list[str]]:
        """Split folders into large ones (each bigger than all smaller ones combined) and at least two to compact."""
        sizes = {
            folder: sum(
                file.size for file in (self._data / folder / partition).entries()
            )
            for folder in folders
        }
        large, small = [], sorted(folders, key=sizes.get)
        while len(small) > 2 and sizes[small[-1]] > sum(map(sizes.get, small[:-1])):
            large.append(small.pop())
        return large, small

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"

    def _current(self) -> _Manifest:
        if not (version := self.version):
            return _Manifest()
        with self._manifest(version).open_read() as stream:
            return _Manifest(**json.loads(stream.read()))

    def _scan(self, schema: StructType, folders: PartitionFolders) -> DataFrame:
        paths = [
            (self._data / folder / name).uri
            for name in sorted(folders)
            for folder in folders[name]
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        limit_task_sizes(self.spark)
        reader = self.spark.read.schema(StructType(list(schema)).add("write", TEXT))
        return (
            reader.option("basePath", self._data.uri)
            .parquet(*paths)
            .select(schema.names)
        )

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column, splitting large partitions across tasks."""
        return rows.hint("rebalance", self.partition)

    def _write(self, rows: DataFrame) -> PartitionFolders:
        """Write rows already clustered by partition to a new folder and return the partition-to-folder mapping."""
        folder = f"write={uuid.uuid4().hex}"
        with settings(rows.sparkSession, PARALLEL_SMALL_WRITES):
            rows.write.partitionBy(self.partition).parquet((self._data / folder).uri)
        return {name: [folder] for name in self._partitions_in(folder)}

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            name
            for name in (self._data / folder).names()
            if name.startswith(f"{self.partition}=")
        ]

    def _publish(
        self,
        base_manifest: _Manifest,
        schema: StructType,
        folders: PartitionFolders,
        batch_id: BatchId | None = None,
    ) -> None:
        """Commit the next table version by publishing its manifest."""
        batches = (
            base_manifest.batches
            if batch_id is None
            else {**base_manifest.batches, batch_id.source: batch_id.number}
        )
        manifest = _Manifest(
            base_manifest.version + 1,
            schema.toNullable().jsonValue(),
            folders,
            batches,
            base_manifest.merge,
        )
        with self._manifests.staging() as staging:
            with (staging / "next").open_write() as stream:
                stream.write(json.dumps(asdict(manifest)).encode())
            if self._manifest(manifest.version).is_file():
                raise RuntimeError(
                    f"another job changed {self.location} meanwhile; run this one again"
                )
            (staging / "next").move_to(self._manifest(manifest.version))
