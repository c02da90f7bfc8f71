"""Parquet tables with atomic overwrites, appends and upserts.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and Spark cannot overwrite
a folder that it is reading. Each write therefore goes to a new folder and is committed by a versioned manifest,
written last, that lists the table's data folders. A failed job leaves the previous version intact.
Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from vitalstrata.concurrency import run_concurrently
from vitalstrata.operators.frames import union_all
from vitalstrata.operators.sieve import bloom_filter_join
from vitalstrata.sources.files import Folder
from vitalstrata.sources.landing import TEXT_WRITE_OPTIONS
from vitalstrata.sources.scratch import PARQUET_WRITE_OPTIONS
from vitalstrata.sources.views import build_view_query

MAX_CHANGE_SETS = 16
MAX_PARTS = 16

# Spark automatically broadcasts the keys of change sets up to this total size.
SMALL_CHANGES_BYTES = 2**20

_WRITE_OPTIONS = {"parquet": PARQUET_WRITE_OPTIONS, "text": TEXT_WRITE_OPTIONS}


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    parts: Sequence[str] = ()
    changes: Sequence[str] = ()
    properties: Mapping = field(default_factory=dict)


class Table:
    """A versioned table. Each commit through this instance adds ``stamp`` to its properties, then calls ``after_write``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stamp: Mapping | None = None,
        file_format: str = "parquet",
        after_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._stamp = stamp or {}
        self._format = file_format
        self._after_write = after_write
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest().number > 0

    def properties(self) -> Mapping:
        """Return the JSON metadata committed with the current version."""
        return self._manifest().properties

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not change or invalidate it."""
        return self.read_with_properties()[0]

    def read_with_properties(self) -> tuple[DataFrame, Mapping]:
        """Return the current rows and properties, both from the same commit."""
        manifest = self._manifest()
        if not manifest.number:
            raise TableNotFoundError(f"no complete table at {self.path}")
        unchanged_df, upserted_df = self._split(manifest)
        return (
            unchanged_df.unionByName(upserted_df) if manifest.changes else unchanged_df
        ), manifest.properties

    def version(self) -> int:
        """Return the latest committed version number."""
        return self._manifest().number

    def read_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those known to be unchanged since ``version`` and those that may have changed."""
        manifest = self._manifest()
        if manifest.number and manifest.parts == self._manifest_at(version).parts:
            return self._split(manifest)
        df = self.read()
        return df.limit(0), df

    def query(self) -> str:
        """Return SQL that reads the current version from its data folders, for use in a catalog view."""
        manifest = self._manifest()
        part_paths, change_paths = (
            [f"{self.path}/{name}" for name in names if self._folder.has_data(name)]
            for names in (manifest.parts, manifest.changes)
        )
        return build_view_query(
            StructType.fromJson(manifest.schema), part_paths, change_paths, manifest.key
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        large_partitions: Sequence[tuple] | None = None,
        **properties,
    ) -> None:
        """Overwrite the table with ``rows`` and ``properties``.

        Spark sorts rows for a partitioned write. To skip that sort for a few large partitions, list their values in
        ``large_partitions``; each must be safe as a folder name. The remaining rows are then rebalanced by partition.
        """
        manifest = _Manifest(
            self._manifest().number, rows.schema.toNullable().jsonValue(), partition_by
        )
        self._commit(
            replace(manifest, parts=[self._write(rows, manifest, large_partitions)]),
            properties,
        )

    def append(self, rows: DataFrame, **properties) -> None:
        """Append ``rows``, which must not already be in the table."""
        manifest = self._manifest()
        if not manifest.number:
            self.replace(rows, **properties)
        elif manifest.changes:
            self.upsert(rows, manifest.key, **properties)
        else:
            manifest = self._commit(
                replace(manifest, parts=[*manifest.parts, self._write(rows, manifest)]),
                properties,
            )
            if len(manifest.parts) > MAX_PARTS:
                self._fold_parts(manifest)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete_where: Column | None = None,
        large_partitions: Sequence[tuple] | None = None,
        **properties,
    ) -> None:
        """Upsert ``rows`` by their unique, non-null ``key``. Rows matching ``delete_where`` are treated as deletes.

        Only the changes are written, so the cost scales with their size rather than the table's. :meth:`read`
        merges them with the base rows (merge-on-read). See :meth:`replace` for ``large_partitions``.
        """
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        manifest = self._manifest()
        if not manifest.number:
            self.replace(rows.filter(~is_deleted), **properties)
            return
        if manifest.changes and list(manifest.key) != list(key):
            raise ValueError(
                f"{self.path} has pending changes keyed by {manifest.key}, not {key}"
            )
        changes_df = rows.select(
            *StructType.fromJson(manifest.schema).names, is_deleted.alias("_deleted")
        )
        change_sets = [
            *manifest.changes,
            self._write(changes_df, manifest, large_partitions),
        ]
        manifest = self._commit(
            replace(manifest, key=key, changes=change_sets), properties
        )
        if len(change_sets) > MAX_CHANGE_SETS:
            self._fold_changes(manifest)

    def compact(self) -> str:
        """Compact the table into a single plain Parquet folder, if needed, and return its path."""
        manifest = self._manifest()
        if manifest.changes or len(manifest.parts) != 1:
            self.replace(self.read(), manifest.partition_by, **manifest.properties)
            manifest = self._manifest()
        return f"{self.path}/{manifest.parts[0]}"

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, for a retention job to delete once they have no readers.

        Folders newer than the manifest are excluded because they may belong to a write in progress.
        """
        manifest = self._manifest()
        candidates = [
            name
            for name in self._folder.names("rows-*")
            if int(name.split("-")[1]) <= manifest.number
        ]
        return [
            f"{self.path}/{name}"
            for name in candidates
            if name not in (*manifest.parts, *manifest.changes)
        ]

    def _fold_parts(self, manifest: _Manifest) -> None:
        """Compact the smallest parts. To limit write amplification, include a larger one only if merging doubles it."""
        sizes, parts = zip(
            *sorted((self._folder.size(part), part) for part in manifest.parts)
        )
        count = max(
            (n for n in range(2, len(parts) + 1) if 2 * sizes[n - 1] <= sum(sizes[:n])),
            default=2,
        )
        merged_part = self._write(
            self._scan(parts[:count], StructType.fromJson(manifest.schema), manifest),
            manifest,
        )
        self._commit(replace(manifest, parts=[*parts[count:], merged_part]), {})

    def _fold_changes(self, manifest: _Manifest) -> None:
        """Compact the change sets into one, or compact the whole table once they reach half the base data's size."""
        if 2 * sum(map(self._folder.size, manifest.changes)) >= sum(
            map(self._folder.size, manifest.parts)
        ):
            self.compact()
        else:
            self._commit(
                replace(
                    manifest,
                    changes=[self._write(self._latest_changes(manifest), manifest)],
                ),
                {},
            )

    def _split(self, manifest: _Manifest) -> tuple[DataFrame, DataFrame]:
        """Return the base rows unaffected by pending changes, and the rows upserted by those changes."""
        base_df = self._scan(
            manifest.parts, StructType.fromJson(manifest.schema), manifest
        )
        if not manifest.changes:
            return base_df, base_df.limit(0)
        changes_df = self._latest_changes(manifest)
        key = list(manifest.key)
        if sum(map(self._folder.size, manifest.changes)) <= SMALL_CHANGES_BYTES:
            unchanged_df = base_df.join(changes_df, key, "left_anti")
        else:
            unchanged_df = bloom_filter_join(
                base_df, changes_df.select(key), key, "left_anti"
            )
        return unchanged_df.select(base_df.columns), changes_df.filter(
            ~col("_deleted")
        ).drop("_deleted")

    def _latest_changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_deleted", "boolean")
        change_sets = [
            self._scan([name], schema, manifest) for name in manifest.changes
        ]
        if len(change_sets) == 1:
            return change_sets[0]
        changes_df = union_all(
            df.withColumn("_order", lit(order)) for order, df in enumerate(change_sets)
        )
        newest_first = Window.partitionBy(*manifest.key).orderBy(desc("_order"))
        return (
            changes_df.withColumn("_order", row_number().over(newest_first))
            .filter("_order = 1")
            .drop("_order")
        )

    def _scan(
        self, names: Sequence[str], schema: StructType, manifest: _Manifest
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        reader = self.spark.read.format(self._format).schema(schema)
        if manifest.partition_by:
            return union_all(reader.load(path) for path in paths).select(schema.names)
        return reader.load(paths)

    def _write(
        self,
        rows: DataFrame,
        manifest: _Manifest,
        large_partitions: Sequence[tuple] | None = None,
    ) -> str:
        name = f"rows-{manifest.number + 1:08d}-{uuid4().hex[:8]}"
        columns = list(manifest.partition_by)
        if large_partitions is None:
            self._save(rows, name, columns)
            return name
        writes, remaining_df = [], rows
        for values in large_partitions:
            partition_spec = list(zip(columns, values, strict=True))
            in_partition = reduce(
                and_,
                (col(column).eqNullSafe(value) for column, value in partition_spec),
            )
            folder = "/".join(
                [name, *(f"{column}={value}" for column, value in partition_spec)]
            )
            writes.append(
                partial(self._save, rows.filter(in_partition).drop(*columns), folder)
            )
            remaining_df = remaining_df.filter(~in_partition)
        run_concurrently(
            self.spark,
            [
                *writes,
                partial(
                    self._save, remaining_df.hint("rebalance", *columns), name, columns
                ),
            ],
        )
        return name

    def _save(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        writer = rows.write.mode("append").options(
            **_WRITE_OPTIONS.get(self._format, {})
        )
        writer.save(
            f"{self.path}/{folder}",
            self._format,
            partitionBy=list(partition_by) or None,
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = self._last_seen, 1
        while step:
            found = self._folder.exists(_manifest_file(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._last_seen = version
        return self._manifest_at(version)

    def _manifest_at(self, number: int) -> _Manifest:
        return (
            _Manifest(**json.loads(self._folder.read_text(_manifest_file(number))))
            if number
            else _Manifest()
        )

    def _commit(self, manifest: _Manifest, properties: Mapping) -> _Manifest:
        properties = {**manifest.properties, **self._stamp, **properties}
        manifest = replace(manifest, number=manifest.number + 1, properties=properties)
        self._folder.publish(
            _manifest_file(manifest.number), json.dumps(asdict(manifest)).encode()
        )
        self._after_write()
        return manifest


def _manifest_file(number: int) -> str:
    return f"manifest-{number:08d}.json"
