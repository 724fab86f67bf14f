"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelatlas.errors import ReelAtlasError
from reelatlas.sources.files import Location

# Compresses ID and edge tables noticeably better than the default Parquet codec.
PARQUET_CODEC = "zstd"

_scoped_temp_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ReelAtlasError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/reelatlas/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Compute ``rows`` once, write them to the scratch directory and read them back.

    The result has no lineage, survives executor loss and gives the optimizer accurate size statistics. Its files are
    deleted by ``delete_materialized``, when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    ``rows_per_file`` limits writer and reader memory use when rows are very large.
    """
    spark = rows.sparkSession
    folder = Location(spark, new_scratch_path(spark, "scratch"))
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(folder.path, compression=PARQUET_CODEC)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    _schedule_cleanup(folder)
    return materialized_df


def materialize_in_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that repeated joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"reelatlas_{uuid4().hex}"
    folder = Location(spark, new_scratch_path(spark, "scratch"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=folder.path, compression=PARQUET_CODEC
    )
    _schedule_cleanup(folder)
    # Bucketing requires a catalog table. Once resolved, the DataFrame keeps the bucket spec after the table is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _folders[bucketed_df] = folder
    return bucketed_df


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, unless ``build`` already did, and delete its intermediate tables."""
    with scratch_scope() as temp_folders:
        result_df = build()
        if _folders.get(result_df) not in temp_folders:
            result_df = materialize(result_df)
        temp_folders.remove(_folders[result_df])
    _schedule_cleanup(_folders[result_df])
    return result_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing any materialized DataFrames in ``dfs``. They must not be read afterwards."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[list[Location]]:
    """Delete the tables materialized in this scope on exit, so that long-running jobs do not accumulate them."""
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield temp_folders
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def _schedule_cleanup(folder: Location) -> None:
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    else:
        folder.remove_at_exit()
