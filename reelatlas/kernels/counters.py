"""Per-partition Misra-Gries summary of frequent terms (Agarwal et al., Mergeable Summaries, PODS 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from reelatlas.kernels.arrays import rebatch

_TOKENS_PER_COUNTER = 16


def summarize_terms(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most ``counters`` terms, with ``seen`` counting each term's occurrences since it was last inserted.

    When the summary exceeds its capacity, every counter (``credit``) is decremented by the largest evicted counter.
    """
    summaries = []
    for tokens in rebatch(batches, _TOKENS_PER_COUNTER * counters):
        terms, counts = pc.value_counts(tokens["term"]).flatten()
        merged = pa.concat_tables(
            [*summaries, pa.table({"term": terms, "seen": counts, "credit": counts})]
        )
        totals = merged.group_by("term", use_threads=False).aggregate(
            [("seen", "sum"), ("credit", "sum")]
        )
        ranked = totals.sort_by([("credit_sum", "descending"), ("term", "ascending")])
        decrement = ranked["credit_sum"][counters] if len(ranked) > counters else 0
        top_terms = ranked.slice(0, counters)
        credit = pc.subtract(top_terms["credit_sum"], decrement)
        summaries = [
            pa.table(
                {
                    "term": top_terms["term"],
                    "seen": top_terms["seen_sum"],
                    "credit": credit,
                }
            )
        ]
    for summary in summaries:
        yield from summary.select(["term", "seen"]).to_batches()
