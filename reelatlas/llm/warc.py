"""Write web pages to sharded WARC archives that are byte-identical regardless of input partitioning."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelatlas.functions.expressions import typed_literal
from reelatlas.llm.frames import stored_step
from reelatlas.llm.warc_files import (
    MANIFEST_SCHEMA,
    RECORD_SCHEMA,
    ArchiveConfig,
    read_files,
    write_ranges,
)
from reelatlas.operators.grouping import find_hot_keys_from_counts, lookup_join
from reelatlas.operators.numbering import add_running_total
from reelatlas.session import get_parallelism
from reelatlas.sources.files import Location
from reelatlas.sources.scratch import materialize, scratch_scope
from reelatlas.sources.tables import require_columns
from reelatlas.sources.workspace import Workspace

_MAX_RANGES = 1 << 16
_HEADER_BYTES = 512


def write_warc(
    pages: DataFrame,
    out_dir: str,
    captured_at: datetime,
    max_file_bytes: int = 1 << 30,
    min_ranges: int = 16,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) and return the manifest, with one row per file.

    Records are sorted by id and partitioned into ranges of equal payload size: at least ``min_ranges``, and enough for
    about two files each. One task writes each range, rolling over to a new file before the compressed size would exceed
    ``max_file_bytes``. Files get their final names only when complete. Readers rely on the manifest, which is committed
    last, so an interrupted run leaves the previous archive intact. Tasks must be able to access ``out_dir`` through
    PyArrow.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become response
    records and the others become revisit records without a body. A null html is written as an empty payload and a null
    url as ``about:blank``; other urls are percent-encoded as needed for headers. Rows with a null id come first and are
    always responses.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    spark = pages.sparkSession
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = ArchiveConfig(_warc_dir_uri(spark, out_dir), date, max_file_bytes)
    with scratch_scope():
        return Workspace(spark, out_dir).publish(
            "manifest", _write(pages, archive, min_ranges, min_revisit_bytes)
        )


def read_warc(
    spark: SparkSession, out_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the files listed by the manifest in ``out_dir``, one row per record. Only responses have a ``payload``."""
    manifest = (
        Workspace(spark, out_dir)
        .read("manifest")
        .repartition(get_parallelism(spark), "file")
    )
    read_partition = partial(read_files, _warc_dir_uri(spark, out_dir), with_payload)
    return manifest.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


@stored_step
def _write(
    pages: DataFrame, archive: ArchiveConfig, min_ranges: int, min_revisit_bytes: int
) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        "url",
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    metadata = materialize(
        records.withColumn("size", length("payload").cast("bigint")).drop("payload")
    )
    bounds = _compute_range_bounds(metadata, min_ranges, 8 * archive.max_file_bytes)

    # Flag each revisit with a marker row that sorts just before it, so payloads are shuffled only once.
    with_markers = records.unionByName(
        _find_revisits(metadata, min_revisit_bytes), allowMissingColumns=True
    )
    ordered = with_markers.withColumn(
        "range", _find_range_index(col("page_id"), bounds)
    ).repartitionById(len(bounds), "range")
    ordered = ordered.sortWithinPartitions(
        "page_id", "content", col("original").isNull(), "url"
    )
    return ordered.mapInArrow(
        partial(write_ranges, archive), from_arrow_schema(MANIFEST_SCHEMA)
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    eligible = metadata.where(col("page_id").isNotNull() & (col("size") >= min_bytes))
    original = F.min(struct("page_id", "url")).alias("original")
    originals = materialize(
        eligible.groupBy("content")
        .agg(original, count("*").alias("n"))
        .where(col("n") > 1)
    )
    duplicates = lookup_join(
        eligible,
        originals,
        ["content"],
        hot=find_hot_keys_from_counts(originals, ["content"], "n"),
    )
    return duplicates.where(col("page_id") > col("original.page_id")).select(
        "page_id", "content", "original"
    )


def _compute_range_bounds(
    metadata: DataFrame, min_ranges: int, range_bytes: int
) -> list[int]:
    """Compute the first id of each range from exact sizes, since Spark's sampled bounds vary between runs."""
    sizes = metadata.dropna(subset="page_id").select(
        "page_id", (col("size") + _HEADER_BYTES).alias("size")
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    step = math.ceil(
        total_bytes
        / min(_MAX_RANGES, max(min_ranges, math.ceil(total_bytes / range_bytes)))
    )
    offsets = add_running_total(sizes, ["page_id", "size"], "size", "before")
    lower_bounds = offsets.groupBy(expr(f"before DIV {step}")).agg(
        F.min("page_id").alias("page_id")
    )
    return sorted({row.page_id for row in lower_bounds.collect()}) or [0]


def _find_range_index(page_id: Column, bounds: list[int]) -> Column:
    """Binary search for the index of the last bound less than or equal to ``page_id``."""
    strides = typed_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    lower_bounds = typed_literal(bounds, "array<bigint>")

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride) <= page_id, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _warc_dir_uri(spark: SparkSession, out_dir: str) -> str:
    return (Location(spark, out_dir) / "warc").uri()
