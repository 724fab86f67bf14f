"""Classify URLs using explicit allow/block rules and association rules mined from labelled URLs with FP-growth.

Han, Pei and Yin, "Mining frequent patterns without candidate generation", 2000; Liu, Hsu and Ma, "Integrating
classification and association rule mining", 1998.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    endswith,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    startswith,
    struct,
    translate,
    when,
)

from reelatlas.errors import ReelAtlasError
from reelatlas.functions.expressions import typed_literal, with_pushdown_barrier
from reelatlas.llm.frames import unwrap_row, stored_step, wrap_row
from reelatlas.session import get_parallelism
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"
MAX_MINED_RULES = 1_000_000

# Each entry defines one URL token: its name, its source column, and a regex that extracts its value.
_URL_TOKEN_PATTERNS = (
    ("suffix", "host", r"(?:^|\.)([^.]*+)\z"),
    ("domain", "host", r"(?:^|\.)([^.]*+)\.[^.]*+\z"),
    ("site", "host", r"(?:^|\.)([^.]*+)(?:\.[^.]*+){2}\z"),
    ("subdomain", "host", r"(?s)^(.*)(?:\.[^.]*+){3}\z"),
    ("section", "shape", r"^/([^/]*)/"),
    ("folder", "shape", r"(?s)^/[^/]*/(.*)/"),
    ("name", "shape", r"/([^/.]*+)[^/]*+\z"),
    ("extension", "shape", r"/[^/.]*+\.([^/]*+)\z"),
    ("parameters", "parameters", r"(?s)(.*)"),
)


class UrlRule(NamedTuple):
    """An explicit rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def label_by_rules(pages: DataFrame, explicit_rules: Sequence[UrlRule]) -> DataFrame:
    """Label each ``url`` as ``blocked`` or not using explicit rules. The label is null (unknown) if no rule matches."""
    rule = _longest_matching_rule(explicit_rules)
    return _parse_urls(pages).select(
        "row.url", (rule["verdict"] == BLOCK).alias("blocked")
    )


@stored_step
def mine_block_rules(
    labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.95
) -> DataFrame:
    """Mine sets of URL ``tokens`` that predict ``blocked``, with their ``support``, ``confidence`` and index ``key``.

    A rule must hold for ``min_support`` of all rows, and for enough rows to distinguish ``min_confidence`` from 100%.
    Rules that only add a token to another rule are pruned. A rule's key is its rarest token. Null labels are ignored.
    A URL has at most nine tokens, so there are never more than ``512 / min_support`` rules.
    """
    require_columns(labelled, ["url", "blocked"], "labelled urls")
    tokenized = _tokenize_urls(
        labelled.select("url", "blocked").filter(col("blocked").isNotNull())
    )
    items = array_compact(array_append("tokens", when(col("row.blocked"), BLOCK)))
    transactions = materialize(tokenized.select(items.alias("items")))

    min_rows = 1 / max(1 - min_confidence, 0.01)
    support = min(1.0, max(min_support, min_rows / max(1, transactions.count())))
    n_partitions = get_parallelism(labelled.sparkSession)
    model = FPGrowth(
        minSupport=support, minConfidence=min_confidence, numPartitions=n_partitions
    ).fit(transactions)
    rules = model.associationRules.filter(array_contains("consequent", BLOCK))
    rules = materialize(
        rules.select(sort_array("antecedent").alias("tokens"), "support", "confidence")
    )

    rules_by_token = rules.withColumn("key", explode("tokens"))
    subsets = rules_by_token.select(
        "tokens", array_remove("tokens", col("key")).alias("shorter")
    )
    redundant_rules = subsets.join(
        rules.select(col("tokens").alias("shorter")), "shorter", "left_semi"
    )
    token_counts = (
        transactions.select(explode("items").alias("key")).groupBy("key").count()
    )
    minimal_rules = rules_by_token.join(redundant_rules, "tokens", "left_anti").join(
        token_counts, "key"
    )
    return minimal_rules.groupBy(*rules.columns).agg(
        min_by("key", struct("count", "key")).alias("key")
    )


def classify_urls(
    pages: DataFrame, explicit_rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict`` to rows with a ``url``.

    The longest matching explicit rule takes precedence. Otherwise, a URL is blocked if it has all tokens of a mined
    rule, and the highest-confidence match is reported. A null url, or one without ``://``, has an empty host and path.
    Each token is looked up in a broadcast index of the rules, so rows are never shuffled.
    """
    if mined_rules.count() > MAX_MINED_RULES:
        raise ReelAtlasError(
            f"at most {MAX_MINED_RULES} mined rules are supported; raise min_support"
        )
    entry = struct("confidence", "support", "tokens")
    rule_index = broadcast(
        mined_rules.groupBy("key").agg(collect_list(entry).alias("filed"))
    )

    df = _tokenize_urls(pages).withColumn("best", lit(None))
    for position in range(len(_URL_TOKEN_PATTERNS)):
        matching_rules = F.filter(
            "filed", lambda rule: size(array_except(rule["tokens"], "tokens")) == 0
        )
        df = df.withColumn("key", col("tokens")[position]).join(
            rule_index, "key", "left"
        )
        df = df.withColumn("best", greatest("best", array_max(matching_rules))).drop(
            "key", "filed"
        )

    explicit_rule = col("listed")
    mined_rule = col("best")
    added_columns = struct(
        "host",
        "path",
        concat(explicit_rule["host"], explicit_rule["path"]).alias("rule"),
        array_join(mined_rule["tokens"], " ").alias("mined_rule"),
        mined_rule["confidence"].alias("confidence"),
        coalesce(
            explicit_rule["verdict"], when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
    )
    return unwrap_row(
        df.withColumn(
            "listed", with_pushdown_barrier(_longest_matching_rule(explicit_rules))
        ).withColumn("added", added_columns)
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    require_columns(pages, ["url"], "pages")
    host, path, query = (
        coalesce(
            regexp_extract("url", r"://([^/?#]*)([^?#]*)\??([^#]*)", group), lit("")
        )
        for group in (1, 2, 3)
    )
    parts = struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        regexp_replace(query, "=[^&]*", "").alias("parameters"),
    )
    return pages.select(wrap_row(pages), inline(array(parts)))


def _tokenize_urls(pages: DataFrame) -> DataFrame:
    """Add ``tokens``, with null for each missing URL part. Numbers in the path are normalized to 0."""
    df = _parse_urls(pages).withColumn(
        "shape", with_pushdown_barrier(regexp_replace(lower("path"), "[0-9]+", "0"))
    )
    matches = (
        (name, nullif(regexp_extract(part, pattern, 1), lit("")))
        for name, part, pattern in _URL_TOKEN_PATTERNS
    )
    tokens = (concat(lit(f"{name}="), value) for name, value in matches)
    return df.withColumn("tokens", with_pushdown_barrier(array(*tokens)))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest rule that matches ``host`` and ``path``, breaking ties by list order."""
    ranked = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]

    def matches_url(rule: Column) -> Column:
        host_matches = endswith(
            concat(lit("."), "host"), concat(lit("."), rule["host"])
        )
        return host_matches & startswith("path", rule["path"])

    return get(
        F.filter(
            typed_literal(
                ranked, "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )
