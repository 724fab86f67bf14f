"""Validate the JSON bodies of saved film API responses and parse their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reelatlas.errors import BadResponseError
from reelatlas.functions.expressions import with_pushdown_barrier
from reelatlas.sources.tables import require_columns

OK = "ok"

# Page and record schemas. Undeclared fields are ignored, and missing fields are read as null.
PAGE_HEADER_SCHEMA = "struct<page:int,total_pages:int,total_results:bigint>"
_RECORD_FIELDS = "id:bigint,title:string,overview:string,release_date:string,vote_average:double,vote_count:bigint"
RECORD_ID_SCHEMA = "struct<id:bigint>"
RECORD_SCHEMA = f"struct<{_RECORD_FIELDS}>"
FULL_RECORD_SCHEMA = f"struct<{_RECORD_FIELDS},popularity:double,genre_ids:array<int>,original_language:string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Read pages saved as ``crawl_id=<n>/feed=<name>/page=<n>/<response_id>.json`` into the response table format."""
    files_df = (
        spark.read.schema("body string, crawl_id bigint, feed string, page int")
        .option("pathGlobFilter", "*.json")
        .text(pages_dir, wholetext=True)
    )
    response_id = substring_index("_metadata.file_name", ".", 1).cast("bigint")
    return files_df.select(
        response_id.alias("response_id"), "crawl_id", "feed", "page", "body"
    ).withColumn("http_status", lit(200))


def decode_responses(
    responses_df: DataFrame, record_schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Add a validation status (``verdict``) and, for ``ok`` responses, ``results`` as an array of ``record_schema``.

    The failure statuses are ``no_response``, ``http_error``, ``not_json`` and ``no_results``.
    """
    require_columns(responses_df, ["http_status", "body"], "responses")

    # Spark's parser stops after the first value and ignores trailing content, so wrap the body in an array with a
    # sentinel. The body is a single complete JSON value if and only if the sentinel is parsed as the second element.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    parsed_df = responses_df.select(
        "*", with_pushdown_barrier(try_parse_json(wrapped_body)).alias("sealed")
    )
    # VARIANT rejects objects with duplicate keys, so fall back to from_json when it fails.
    parsed_sentinel = coalesce(
        try_variant_get("sealed", "$[1]", "string"),
        get(from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1),
    )

    results = try_variant_get("sealed", "$[0].results", f"array<{record_schema}>")
    decoded_df = parsed_df.select("*", with_pushdown_barrier(results).alias("results"))
    validation_status = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") >= 400, "http_error")
        .when(~parsed_sentinel.eqNullSafe(sentinel), "not_json")
        .when(col("results").isNull(), "no_results")
        .otherwise(OK)
    )
    return decoded_df.withColumn("verdict", validation_status).select(
        *responses_df.columns,
        "verdict",
        when(col("verdict") == OK, col("results")).alias("results"),
    )


def require_valid_responses(decoded_df: DataFrame) -> None:
    """Raise ``BadResponseError`` for the first response that is not ``ok``, if any."""
    if (
        invalid_row := decoded_df.filter(col("verdict") != OK)
        .select("response_id", "verdict")
        .orderBy("response_id")
        .first()
    ):
        raise BadResponseError(
            f"response {invalid_row.response_id} is unusable: {invalid_row.verdict}"
        )


def explode_page_records(decoded_df: DataFrame) -> DataFrame:
    """Return one row per record, with the response columns, its position in the page (``pos``) and its fields."""
    response_columns = [
        name
        for name in decoded_df.columns
        if name not in ("body", "verdict", "results")
    ]
    records_df = decoded_df.select(
        *response_columns, posexplode("results").alias("pos", "record")
    )
    return records_df.select(*response_columns, "pos", "record.*").withColumnRenamed(
        "id", "film_id"
    )
