"""Versioned output tables with atomic commits.

Data is written to a new directory under the table path, then committed by adding a small manifest to ``_versions``
that lists the table's current directories. A run that fails before the commit leaves the table unchanged, and a rerun
supersedes the previous output without deleting any of its files.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from reelatlas.session import get_parallelism
from reelatlas.sources.files import Location
from reelatlas.sources.scratch import PARQUET_CODEC

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``tag`` identifies its source: an input fingerprint or a batch ID."""

    number: int
    folders: list[str]
    schema: dict
    tag: str | int | None
    buckets: int | None = None


class OutputTable:
    """A Parquet or JSON-lines table with a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._log = self._root / "_versions"
        self._format = file_format
        self._written: set[str] = set()
        self._committed: TableVersion | None = None

    def latest(self) -> TableVersion | None:
        """Return the latest version. Writers cache it to avoid listing the commit log, which grows with every batch."""
        if self._committed:
            return self._committed
        numbers = [
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        ]
        return self._version(max(numbers)) if numbers else None

    def before_batch(self, batch_id: int) -> TableVersion | None:
        """Return the latest version committed by a batch before ``batch_id``, if any."""
        version = self.latest()
        while version and version.tag >= batch_id:
            version = self._version(version.number - 1) if version.number > 1 else None
        return version

    def read(
        self, version: TableVersion | None = None, part: int | None = None
    ) -> DataFrame:
        """Read a version (the latest by default). If ``part`` is given, scan only that partition."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self._root.path}")
        folders = [
            name
            for name in version.folders
            if part is None or _parse_partition_id(name) == part
        ]
        return self._read_folders(folders, StructType.fromJson(version.schema))

    def replace(self, rows: DataFrame, tag: str | int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read back the committed version."""
        return self.read(self._commit(self._store(rows), rows.schema, tag))

    def replace_parts(
        self,
        rows: DataFrame,
        part: Column,
        sort_by: Sequence[str],
        only: Sequence[int] | None = None,
    ) -> DataFrame:
        """Write one sorted partition per value of ``part``. If ``only`` is given, overwrite just those partitions."""
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, part)
        retained_folders = []
        if only is not None:
            partitioned_df = partitioned_df.filter(
                partitioned_df[_PARTITION_COLUMN].isin(*only)
            )
            retained_folders = [
                name
                for name in self._folders()
                if _parse_partition_id(name) not in only
            ]
        repartitioned_df = partitioned_df.repartitionByRange(
            get_parallelism(self._spark), _PARTITION_COLUMN, *sort_by
        )
        new_folders = self._write_parts(
            repartitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *sort_by)
        )
        return self.read(
            self._commit(retained_folders + new_folders, rows.schema, None)
        )

    def _folders(self) -> list[str]:
        latest = self.latest()
        return latest.folders if latest else []

    def _buckets(self) -> int | None:
        return None

    def _log_file(self, number: int) -> Location:
        return self._log / f"{number:012d}.json"

    def _version(self, number: int) -> TableVersion:
        return TableVersion(**json.loads(self._log_file(number).read_text()))

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._root.path}/{name}" for name in folders]
        return self._spark.read.schema(schema).format(self._format).load(paths)

    def _store(self, rows: DataFrame) -> list[str]:
        return [self._write(rows)]

    def _write(
        self, rows: DataFrame, partition_by: str | None = None, tier: int = 0
    ) -> str:
        folder = f"data-{tier}-{uuid4().hex}"
        writer = (
            rows.write.option("compression", PARQUET_CODEC)
            if self._format == "parquet"
            else rows.write
        )
        writer.save(
            f"{self._root.path}/{folder}", format=self._format, partitionBy=partition_by
        )
        self._written.add(folder)
        return folder

    def _write_parts(self, rows: DataFrame, tier: int = 0) -> list[str]:
        folder = self._write(rows, _PARTITION_COLUMN, tier)
        return [
            f"{folder}/{name}"
            for name in (self._root / folder).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _commit(
        self, folders: list[str], schema: StructType, tag: str | int | None
    ) -> TableVersion:
        previous = self.latest()
        version = TableVersion(
            previous.number + 1 if previous else 1,
            folders,
            schema.jsonValue(),
            tag,
            self._buckets(),
        )
        self._log_file(version.number).create_text(json.dumps(asdict(version)))
        self._committed = version

        # Vacuum this writer's directories that the last two versions don't reference, so streams don't accumulate them.
        referenced_folders = {
            name.split("/")[0]
            for name in folders + (previous.folders if previous else [])
        }
        for folder in self._written - referenced_folders:
            (self._root / folder).remove()
        self._written &= referenced_folders
        return version


class AppendOnlyTable(OutputTable):
    """A table that appends batches, idempotently by batch ID, without reading or rewriting existing data."""

    def has_merged(self, batch_id: int) -> bool:
        latest = self.latest()
        return latest is not None and latest.tag is not None and latest.tag >= batch_id

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless this or a later batch ID has already been committed."""
        if batch_id is None or not self.has_merged(batch_id):
            self._add(batch_df, batch_id)

    def _add(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self._commit(self._folders() + self._store(batch_df), batch_df.schema, batch_id)


class MergedTable(AppendOnlyTable):
    """A merge-on-read table, hash-bucketed by ``key``. A batch reads and writes only the buckets it affects.

    ``combine`` reduces rows to their current state and must give the same result however the rows are grouped. Each
    batch is appended, and ``combine`` is applied on read. Once a bucket has ``fan_in`` directories in one tier, they
    are compacted into one in the next tier, which keeps write amplification logarithmic. The bucket count is the
    number of shuffle partitions in the session that first writes the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._combine = combine
        self._fan_in = fan_in

    def rows_for(
        self,
        keys: DataFrame,
        *columns: Column | str,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys``, by default with all columns and from the latest version.

        The key filter and any projection to ``columns`` are applied before ``combine``.
        """
        version = version or self.latest()
        bucket_ids = {
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        }
        folders = [
            name for name in version.folders if _parse_partition_id(name) in bucket_ids
        ]
        stored_df = super()._read_folders(folders, StructType.fromJson(version.schema))
        return self._combine(
            stored_df.select(*columns or stored_df.columns).join(
                keys, self._key, "left_semi"
            )
        )

    def _buckets(self) -> int:
        latest = self.latest()
        return latest.buckets if latest else get_parallelism(self._spark)

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key), lit(self._buckets()))

    def _store(self, rows: DataFrame, tier: int = 0) -> list[str]:
        bucketed_df = rows.repartition(self._buckets(), self._key).withColumn(
            _PARTITION_COLUMN, self._bucket()
        )
        return self._write_parts(
            bucketed_df.sortWithinPartitions(_PARTITION_COLUMN, self._key), tier
        )

    def _add(self, batch_df: DataFrame, batch_id: int | None) -> None:
        combined_df = self._combine(batch_df)
        folders = self._folders() + self._store(combined_df)
        for tier in count():
            tier_folders = [
                name for name in folders if name.startswith(f"data-{tier}-")
            ]
            folder_counts = Counter(map(_parse_partition_id, tier_folders))
            if not (
                to_compact := {
                    name
                    for name in tier_folders
                    if folder_counts[_parse_partition_id(name)] >= self._fan_in
                }
            ):
                break
            compacted_folders = self._store(
                self._read_folders(sorted(to_compact), combined_df.schema), tier + 1
            )
            folders = [
                name for name in folders if name not in to_compact
            ] + compacted_folders
        self._commit(folders, combined_df.schema, batch_id)

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        stored_df = super()._read_folders(folders, schema)
        return (
            stored_df
            if len(set(map(_parse_partition_id, folders))) == len(folders)
            else self._combine(stored_df)
        )


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
