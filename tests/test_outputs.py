"""Tests for output tables, stage caching and the shared scratch directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from reelatlas import ReelAtlasError, Settings
from reelatlas.operators.grouping import last_per_key
from reelatlas.session import run_concurrently
from reelatlas.sources.files import Location
from reelatlas.sources.outputs import AppendOnlyTable, MergedTable, OutputTable
from reelatlas.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_result,
    scratch_scope,
    get_scratch_dir,
)
from reelatlas.sources.tables import collect_bounded
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import write_table, write_tables
from tests.support import collect_sorted_rows


def test_rerun_replaces_table_and_preserves_preexisting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    OutputTable(spark, tmp_path).replace(spark.range(5))
    existing_paths = set(tmp_path.rglob("*"))
    rerun_table = OutputTable(spark, tmp_path)
    for n_rows in (4, 3, 2):
        rerun_table.replace(spark.range(n_rows))

    assert collect_sorted_rows(OutputTable(spark, tmp_path).read()) == [(0,), (1,)]
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("data-*"))) == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_reading_unpublished_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        OutputTable(spark, tmp_path).read()


def test_version_marker_cannot_be_overwritten(spark, tmp_path):
    marker = Location(spark, tmp_path) / "1.json"
    marker.create_text("été")
    with pytest.raises(FileExistsError):
        marker.create_text("other")
    assert marker.read_text() == "été"


def make_upsert_table(spark, directory, **options):
    return MergedTable(
        spark,
        directory,
        "key",
        partial(last_per_key, keys=["key"], order=["at"]),
        **options
    )


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_merge_is_idempotent_and_compacts_in_tiers(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key int, at int")

    table = make_upsert_table(spark, tmp_path, fan_in=2)
    table.merge(make_batch((1, 5), (1, 6), (2, 1)), 0)
    table.merge(make_batch((1, 2), (2, 3)), 1)
    table.merge(make_batch((9, 9)), 1)
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 3)]
    assert collect_sorted_rows(table.rows_for(make_batch((2, 0)).select("key"))) == [
        (2, 3)
    ]

    compacted_dirs = table.latest().folders
    table.merge(make_batch((1, 7), (2, 0)), 2)
    assert (
        set(compacted_dirs) < set(table.latest().folders)
        and table.has_merged(2)
        and not table.has_merged(3)
    )
    table.merge(make_batch((1, 0), (2, 8)), 3)
    assert len(table.latest().folders) == len(compacted_dirs) and collect_sorted_rows(
        table.read()
    ) == [(1, 7), (2, 8)]


def test_single_key_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    table = make_upsert_table(spark, tmp_path, fan_in=2)
    table.merge(spark.range(1000).selectExpr("id AS key", "0 AS at"), 0)
    batch_df = spark.sql("SELECT 7L AS key, 1 AS at")
    mtimes_before = get_parquet_mtimes(tmp_path)
    [scanned_file] = [
        Path(file.removeprefix("file:"))
        for file in table.rows_for(batch_df.select("key")).inputFiles()
    ]

    table.merge(batch_df, 1)
    assert (
        len(mtimes_before) == 8
        and mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    )
    assert {
        file.parent.name for file in get_parquet_mtimes(tmp_path).keys() - mtimes_before
    } == {scanned_file.parent.name}
    assert collect_sorted_rows(table.read().groupBy("at").count()) == [(0, 999), (1, 1)]


def test_appended_batches_are_never_rewritten(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path)
    mtimes = {}
    for batch_id in range(64):
        table.merge(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert mtimes.items() < get_parquet_mtimes(tmp_path).items()
        mtimes = get_parquet_mtimes(tmp_path)
    assert len(mtimes) == 64 and collect_sorted_rows(table.read()) == [
        (i,) for i in range(64)
    ]


def test_replacing_nested_input_file_of_same_size_invalidates_stages(spark, tmp_path):
    def run_stage(word):
        write_table(
            tmp_path / "in" / "stop_words.parquet" / "day=1" / "0.parquet",
            "stop_words",
            [(word, "en")],
        )
        workspace = Workspace.resumable(
            spark, str(tmp_path / "out"), str(tmp_path / "in"), ["stop_words"], None
        )
        return workspace.stage(
            "copy",
            lambda: spark.read.parquet(str(tmp_path / "in" / "stop_words.parquet")),
        ).first()

    assert [run_stage(word).word for word in "ab"] == ["a", "b"]


def test_stage_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", stop_words=[("a", "en")])

    def run_stage(n_rows, **settings):
        workspace = Workspace.resumable(
            spark, str(tmp_path / "out"), data_dir, ["stop_words"], Settings(**settings)
        )
        return workspace.stage("numbers", lambda: spark.range(n_rows)).count()

    assert [run_stage(1), run_stage(2), run_stage(3, seed=1), run_stage(4, seed=1)] == [
        1,
        1,
        3,
        3,
    ]
    write_tables(data_dir, stop_words=[("a", "en"), ("b", "en")])
    assert run_stage(5, seed=1) == 5


def test_intermediate_tables_remain_in_scratch_dir_until_scope_exits(spark):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    with scratch_scope():
        tables = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)),
            lambda: materialize(spark.range(4)),
        )
        files = [
            Path(file.removeprefix("file:"))
            for table in tables
            for file in table.inputFiles()
        ]
        assert files and all(
            file.is_relative_to(scratch_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_materialize_result_keeps_result_and_deletes_intermediates(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediates = []

    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    def build():
        intermediates.append(materialize(source_df))
        return intermediates[0].filter("id > 0")

    result = materialize_result(build)
    assert collect_sorted_rows(result) == [(1,), (2,)] and not exists_on_disk(
        intermediates[0]
    )
    delete_materialized(result, source_df)
    assert exists_on_disk(source_df) and not exists_on_disk(result)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ReelAtlasError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_collect_bounded_enforces_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ReelAtlasError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
