"""Manage a job's output directory and its tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelatlas.settings import Settings
from reelatlas.sources.outputs import AppendOnlyTable, MergedTable, OutputTable
from reelatlas.sources.scratch import new_scratch_path, scratch_scope
from reelatlas.sources.tables import fingerprint_tables

log = logging.getLogger(__name__)


class Workspace:
    """Named output tables under ``folder``, which defaults to a new scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        fingerprint: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self._fingerprint = fingerprint
        log.info("tables are kept in %s", self.folder)

    @classmethod
    def resumable(
        cls,
        spark: SparkSession,
        folder: str | None,
        data_dir: str,
        inputs: Sequence[str],
        settings: Settings | None,
    ) -> Workspace:
        """Create a workspace that reuses completed stages as long as the inputs and settings are unchanged."""
        if folder is None:
            return cls(spark)
        cache_key = repr((fingerprint_tables(spark, data_dir, inputs), settings))
        return cls(spark, folder, hashlib.sha256(cache_key.encode()).hexdigest())

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Workspace:
        """Return a workspace in a subdirectory, for a sub-pipeline with its own stages."""
        return Workspace(self.spark, self.path(name), self._fingerprint)

    def table(self, name: str, file_format: str = "parquet") -> OutputTable:
        return OutputTable(self.spark, self.path(name), file_format)

    def appended_table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name))

    def merged_table(
        self, name: str, key: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, self.path(name), key, combine)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read back the committed version."""
        return self.table(name).replace(rows, self._fingerprint)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read table ``name`` if it was committed with the same fingerprint; otherwise build and publish it.

        Intermediate tables created by ``build`` are deleted once the stage is committed.
        """
        table = self.table(name)
        latest_version = table.latest() if self._fingerprint else None
        if latest_version and latest_version.tag == self._fingerprint:
            log.info("stage %s is already finished", name)
            return table.read(latest_version)
        with scratch_scope():
            return table.replace(build(), self._fingerprint)
