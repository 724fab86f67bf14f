"""Line-level deduplication: remove repeated runs of lines, detected by winnowing line hashes.

Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelatlas.functions.expressions import with_pushdown_barrier, bind_once
from reelatlas.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    doc_key_expressions,
    prefiltered_left_join,
    unwrap_row,
    stored_step,
)
from reelatlas.operators.grouping import find_hot_keys_from_counts, lookup_join
from reelatlas.sources.scratch import materialize

_TRIM_CHARACTERS = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame,
    gram_lines: int = 2,
    window: int = 2,
    run_words: int = 8,
    common_docs: int = 20,
) -> DataFrame:
    """Deduplicate lines across the corpus, adding ``kept_text``, ``n_lines`` and ``n_removed_lines``.

    A run of at least ``gram_lines + window - 1`` lines or ``run_words`` words (even a single line) is removed if it
    also starts earlier in the same document or in one with a smaller id. Lines of any length that appear in at least
    ``common_docs`` documents are also removed. The first occurrence is kept. Words are split on whitespace. Lines are
    split on line feeds and trimmed before comparison. Blank lines are ignored when matching and are removed only
    inside a removed run. Null text stays null and has zero lines. Rows with a null id are unchanged, and identical
    rows are not deduplicated against each other.
    """
    duplicate_lines = _find_duplicate_lines(
        select_keyed_texts(docs), gram_lines, window, run_words, common_docs
    )
    joined = prefiltered_left_join(docs, doc_key_expressions(), duplicate_lines)
    text = col("row.text")
    removed_indices = col("removed")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    output_fields = struct(
        when(removed_indices.isNull(), text)
        .otherwise(bind_once(split(text, "\n"), rebuild_text))
        .alias("kept_text"),
        coalesce(array_size(split(text, "\n")), lit(0)).cast("bigint").alias("n_lines"),
        coalesce(array_size(removed_indices), lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
    )
    return unwrap_row(joined.withColumn("added", output_fields))


@stored_step
def _find_duplicate_lines(
    texts: DataFrame, gram_lines: int, window: int, run_words: int, common_docs: int
) -> DataFrame:
    """Return the line indices to remove (``removed``) for each document with duplicate runs."""
    run_lines = gram_lines + window - 1
    fingerprints = materialize(
        _compute_fingerprints(
            texts.filter(col("doc_id").isNotNull()), gram_lines, window, run_words
        )
    )
    matches = _filter_duplicate_keys(fingerprints, "fingerprint")

    # Extend each match to the guaranteed length at every offset, from fully backward to fully forward. Identical
    # extensions are grouped rather than compared pairwise, and overlapping extensions together cover the whole run.
    length = least(size("around"), lit(run_lines))
    extended = matches.withColumn(
        "shift", explode(sequence(lit(0), size("around") - length))
    )
    run = F.slice("around", col("shift") + 1, length)
    runs = extended.select(
        *DOC_KEY_COLUMNS,
        run["hash"].alias("run"),
        run[0]["line"].alias("first"),
        run[length - 1]["line"].alias("last"),
        ((length == run_lines) | (_count_run_words(run) >= run_words)).alias("is_long"),
    )
    position = struct(*DOC_KEY_COLUMNS, "first")
    agg_exprs = F.min(position).alias("origin"), count_distinct(*DOC_KEY_COLUMNS).alias(
        "n_docs"
    )
    duplicate_runs = _filter_duplicate_keys(
        materialize(runs), "run", *agg_exprs
    ).filter(position > col("origin"))
    duplicate_runs = duplicate_runs.filter(
        col("is_long") | (col("n_docs") >= common_docs)
    )
    lines = duplicate_runs.select(
        *DOC_KEY_COLUMNS, explode(sequence("first", "last")).alias("line")
    )
    return lines.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("line").alias("removed"))


def _compute_fingerprints(
    texts: DataFrame, gram_lines: int, window: int, run_words: int
) -> DataFrame:
    """Compute a ``fingerprint`` for each window minimum and short run, with its context lines in ``around``."""

    def parse_line(line: Column, index: Column) -> Column:
        def build_line_struct(trimmed: Column) -> Column:
            # Limit the split to ``run_words``, since higher word counts do not affect the result.
            word_count = size(split(trimmed, f"[{_TRIM_CHARACTERS}]+", run_words))
            return struct(
                index.alias("line"),
                xxhash64(trimmed).alias("hash"),
                word_count.alias("words"),
            )

        return bind_once(
            btrim(line, lit(_TRIM_CHARACTERS)),
            lambda trimmed: when(trimmed != "", build_line_struct(trimmed)),
        )

    lines = F.filter(
        transform(split("text", "\n"), parse_line), lambda line: line.isNotNull()
    )
    rows = texts.select(*DOC_KEY_COLUMNS, with_pushdown_barrier(lines).alias("lines"))
    rows = rows.withColumn(
        "grams",
        with_pushdown_barrier(
            transform(_line_ngrams(gram_lines), lambda run: xxhash64(run["hash"]))
        ),
    )
    short_runs = (
        _short_run_candidates(length, run_words)
        for length in range(1, gram_lines + window - 1)
    )
    return rows.select(
        *DOC_KEY_COLUMNS,
        inline(concat(_window_minima(gram_lines, window), *short_runs)),
    )


def _window_minima(gram_lines: int, window: int) -> Column:
    """Select the minimum hash in each sliding ``window`` over ``grams``, deduplicated by position."""

    def find_min_position(start: Column) -> Column:
        return bind_once(
            F.slice("grams", start, window),
            lambda hashes: start + array_position(hashes, array_min(hashes)) - 1,
        )

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - (window - 1), lit(1))
        context_lines = F.slice(
            "lines", start, position - start + gram_lines + window - 1
        )
        return struct(
            element_at("grams", position).alias("fingerprint"),
            context_lines.alias("around"),
        )

    min_positions = array_distinct(
        transform(_starts(gram_lines + window - 1), find_min_position)
    )
    return transform(min_positions.cast("array<int>"), build_fingerprint)


def _short_run_candidates(length: int, run_words: int) -> Column:
    """Fingerprint each candidate run of ``length`` lines directly, since winnowing can miss runs this short.

    Every single line is a candidate because it may be common across documents. A longer run must have at least
    ``run_words`` words. It is skipped if it still meets that threshold both without its first line and without its
    last, because those two shorter runs cover it.
    """

    def is_candidate(run: Column) -> Column:
        word_count = _count_run_words(run)
        return (word_count >= run_words) & (
            word_count - greatest(run[0]["words"], run[length - 1]["words"]) < run_words
        )

    def build_fingerprint(run: Column) -> Column:
        return struct(
            xxhash64(lit(length), run["hash"]).alias("fingerprint"), run.alias("around")
        )

    return transform(
        (
            _line_ngrams(length)
            if length == 1
            else F.filter(_line_ngrams(length), is_candidate)
        ),
        build_fingerprint,
    )


def _count_run_words(run: Column) -> Column:
    return aggregate(run["words"], lit(0), lambda acc, x: acc + x)


def _line_ngrams(length: int) -> Column:
    return transform(_starts(length), lambda start: F.slice("lines", start, length))


def _starts(length: int) -> Column:
    """Return the 1-based start positions of all runs of ``length`` lines in ``lines``."""
    last_start = size("lines") - length + 1
    return when(last_start > 0, sequence(lit(1), last_start)).otherwise(
        array().cast("array<int>")
    )


def _filter_duplicate_keys(rows: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, joined with the per-key aggregates in ``agg_exprs``."""
    duplicate_keys = materialize(
        rows.groupBy(key)
        .agg(count("*").alias("size"), *agg_exprs)
        .filter(col("size") > 1)
    )
    return lookup_join(
        rows,
        duplicate_keys.drop("size"),
        [key],
        hot=find_hot_keys_from_counts(duplicate_keys, [key], "size"),
    )
