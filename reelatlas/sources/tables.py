"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelatlas.errors import MissingColumnsError, ReelAtlasError
from reelatlas.functions.geometry import Centroid
from reelatlas.sources.files import Location

# Schemas of the streaming sources, limited to the columns that streaming jobs use.
STREAM_SCHEMAS = {
    "feed_responses": (
        "response_id bigint, crawl_id bigint, market_id bigint, feed string, page int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "feed_records": (
        "record_id bigint, film_id bigint, feed string, title string, overview string, release_date string, "
        "vote_average double, vote_count bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "title_lookups": "lookup_id bigint, title string, requested_at timestamp_ntz, landed_at timestamp_ntz",
}

# Stop words and centres are configuration inlined into expressions as literals, so their counts are capped.
MAX_STOP_WORDS = 20_000
MAX_CENTRES = 4096

_SPLIT_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def fingerprint_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> tuple:
    """Return a fingerprint that changes when any table file is added, removed or replaced. Reads only file metadata."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in names])
    return tuple(
        files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def require_columns(rows: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` unless ``rows`` has all of ``columns``."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read an input table, selecting only ``columns`` if any are given."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, columns, name)
    return df.select(*columns) if columns else df


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by ``key`` if it has too few splits to use all cores."""
    df = read_table(spark, data_dir, name)
    require_columns(df, [key], name)
    cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < cores
        and Location(spark, table_path(data_dir, name)).size() < cores * _SPLIT_BYTES
    ):
        return df.repartition(cores, key)
    return df


def read_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``film_id`` and ``overview`` of every film."""
    films_df = read_repartitioned(spark, data_dir, "films", "film_id")
    require_columns(films_df, ["overview"], "films")
    return films_df.select("film_id", "overview")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved film API responses."""
    return read_repartitioned(spark, data_dir, "feed_responses", "response_id")


def read_stop_words(
    spark: SparkSession, data_dir: str, languages: Sequence[str]
) -> list[str]:
    """Return the sorted, distinct stop words for ``languages``."""
    words_df = read_table(spark, data_dir, "stop_words", "word", "lang").where(
        col("lang").isin(*languages)
    )
    return sorted(
        {row.word for row in collect_bounded(words_df, MAX_STOP_WORDS, "stop words")}
    )


def read_centres(spark: SparkSession, data_dir: str) -> list[Centroid]:
    """Read the manually defined cluster centres."""
    centres = collect_centres(
        read_table(spark, data_dir, "map_centres", "centre_id", "x", "y").toDF(
            *Centroid._fields
        )
    )
    if not centres:
        raise ReelAtlasError("map_centres holds no centre")
    return centres


def collect_centres(centres: DataFrame) -> list[Centroid]:
    """Collect a DataFrame of ``cluster``, ``x`` and ``y`` into a list of centroids sorted by cluster."""
    return sorted(
        Centroid(*row)
        for row in collect_bounded(
            centres.select(*Centroid._fields), MAX_CENTRES, "centres"
        )
    )


def centres_to_dataframe(spark: SparkSession, centres: Iterable[Centroid]) -> DataFrame:
    """Convert centroids to a DataFrame; the inverse of ``collect_centres``."""
    return create_small_dataframe(spark, centres, "cluster bigint, x double, y double")


def collect_bounded(rows: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a configuration table to the driver, raising an error if it has more than ``limit`` rows."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ReelAtlasError(f"at most {limit} {label} are supported")
    return collected_rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small model data. It is scanned without Python workers and written as a single file."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
