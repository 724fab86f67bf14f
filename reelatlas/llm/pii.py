"""PII detection using validated regex patterns plus a character-level BiLSTM-CRF tagger."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from reelatlas.kernels.arrays import concat_ranges, find_run_starts
from reelatlas.llm import tagger
from reelatlas.llm.frames import (
    map_text_batches,
    stored_step,
    make_text_udf,
    with_struct_fields,
)
from reelatlas.llm.learning import Weights
from reelatlas.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from reelatlas.operators.grouping import top_n_per_key
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import require_columns

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_TRAINING_WINDOW, _WINDOWS_PER_DECOY = 80, 6
# Each inference window tags only its core. The margins on both sides overlap adjacent windows and provide context.
_CORE, _MARGIN = 320, 24
_WINDOWS_PER_BATCH = 1024
_SLICE_BYTES = 4 << 20
_PII_PREFILTER_PATTERN = "[0-9@]"
_MIN_HASH_VALUE = -(1 << 63)


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of regex matches to use as weak labels when no annotations are available.

    The Luhn check is skipped so that the tagger also learns to detect mistyped card numbers.
    """
    require_columns(docs, ["text"], "documents")
    label_udf = make_text_udf(
        lambda texts: _spans_to_arrow(
            _find_pattern_spans_batch(texts, check_luhn=False)
        ),
        SPANS_SCHEMA,
    )
    return with_struct_fields(docs, struct(label_udf("text").alias("spans")))


def fit_pii_tagger(
    labelled: DataFrame,
    windows_per_stratum: int = 512,
    steps: int = 500,
    seed: int = 42,
    kinds: Sequence[str] = (),
) -> Weights:
    """Train the tagger on rows of ``text`` and ``spans`` (kind, start and exclusive end in code points).

    Training windows are extracted from all rows and stratified: around spans of each kind, around non-PII digits and
    @ signs, and at random positions. The sample is the first ``windows_per_stratum`` distinct windows per stratum in
    hash order. Some are duplicated as negative examples, with their spans replaced by random letters, so the model
    does not learn to detect PII by length alone. A null list is treated as empty. A span is ignored if it is null,
    has a null field, starts before 0 or is empty. A tagger trained without any spans detects nothing.

    The tagger learns ``PII_KINDS`` plus any additional ``kinds``, such as person names; other spans are ignored.
    Letter-only spans are predicted for a kind only if the sample contains a letter-only span of that kind.
    """
    require_columns(labelled, ["text", "spans"], "labelled texts")
    names = list(dict.fromkeys([*PII_KINDS, *kinds]))
    extract_windows = partial(_extract_training_windows, names)
    windows = map_text_batches(
        labelled.select("text", "spans"),
        extract_windows,
        "stratum int, codes binary, tags binary",
    )
    sample = sample_windows(windows, windows_per_stratum, seed).toArrow()
    sample = sample.sort_by([("stratum", "ascending"), ("rank", "ascending")])
    codes, tags = (
        np.frombuffer(b"".join(sample[name].to_pylist()), np.uint8)
        .reshape(-1, _TRAINING_WINDOW)
        .T
        for name in ("codes", "tags")
    )
    allows_letter_only = _find_letter_only_kinds(codes, tags, len(names))
    replace_mask = np.r_[False, np.repeat(~allows_letter_only, 2)][tags]
    letters = np.random.default_rng(seed).choice(
        tagger.encode_characters(string.ascii_lowercase.encode()), codes.shape
    )
    negative_codes = np.where(replace_mask, letters, codes)[:, ::_WINDOWS_PER_DECOY]
    negative_tags = np.where(replace_mask, 0, tags)[:, ::_WINDOWS_PER_DECOY]
    weights = tagger.train(
        np.c_[codes, negative_codes],
        np.c_[tags, negative_tags],
        len(names),
        steps,
        seed,
    )
    return weights | {"kinds": np.array(names), "in_letters": allows_letter_only}


@stored_step
def sample_windows(windows: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Return the first ``per_stratum`` distinct windows of each stratum in hash order, with their ``rank``.

    Hashes are first bucketed by bit length (at most 64 buckets per stratum). Only the lowest buckets needed to fill
    the sample are ranked, so a task receives up to about twice the sample size regardless of row or partition count.
    """
    sample_hash = xxhash64("codes", lit(seed))
    bucketed = materialize(
        windows.distinct().withColumn(
            "bits", F.length(F.bin(sample_hash.bitwiseXOR(_MIN_HASH_VALUE)))
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bits")
    ) - col("count")
    counts = (
        bucketed.groupBy("stratum", "bits")
        .count()
        .withColumn("shorter", preceding_count)
    )
    candidates = bucketed.join(
        broadcast(counts.filter(col("shorter") < per_stratum)),
        ["stratum", "bits"],
        "left_semi",
    )
    return top_n_per_key(
        candidates.drop("bits"),
        ["stratum"],
        [sample_hash, "codes", "tags"],
        per_stratum,
    )


def find_pii(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add ``base_spans`` (validated regex matches) and ``spans`` (those matches plus the tagger's predictions).

    The tagger covers the full text with overlapping windows. Each character is tagged by the window whose core
    contains it. Spans are decoded from the full tag sequence, so they can cross window boundaries. Predicted spans
    contained in a base span are dropped. Spans are sorted by start, then kind; null or empty text has none. Rows are
    processed independently, without a shuffle.
    """
    require_columns(docs, ["text"], "documents")
    detect_udf = make_text_udf(
        partial(_find_pii_batch, weights),
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, detect_udf("text"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``<email>``, merging overlapping spans.

    ``spans`` need not be sorted. Null text stays null. A span is ignored if it is null, has a null field, starts
    before 0 or is empty.
    """
    return make_text_udf(_redact_batch, "string")(text, spans)


def predict_spans(weights: Weights, texts: pa.Array) -> list[list[Span]]:
    """Predict spans for each text, keeping letter-only spans only for kinds that had them in training."""
    encoded_texts = [
        tagger.encode_characters(text)
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    lengths = np.array([len(codes) for codes in encoded_texts])
    n_windows = -(-lengths // _CORE)

    # Concatenate the texts into one buffer, padded with whitespace so that no window spans two texts.
    padded_lengths = n_windows * _CORE + _MARGIN
    offsets = _MARGIN + np.cumsum(padded_lengths) - padded_lengths
    buffer = np.zeros(padded_lengths.sum() + _CORE + 2 * _MARGIN, np.uint8)
    is_text = np.zeros(padded_lengths.sum() + _MARGIN, bool)
    for offset, codes in zip(offsets, encoded_texts):
        buffer[offset : offset + len(codes)], is_text[offset : offset + len(codes)] = (
            codes,
            True,
        )
    core_starts = (
        np.repeat(offsets, n_windows)
        + concat_ranges(np.zeros_like(n_windows), n_windows) * _CORE
    )

    windows = np.lib.stride_tricks.sliding_window_view(buffer, _CORE + 2 * _MARGIN)
    tags = np.zeros(len(is_text), np.uint8)
    for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
        batch_cores = core_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
        emissions = tagger.compute_emissions(
            weights, np.ascontiguousarray(windows[batch_cores - _MARGIN].T)
        )
        core_tags = tagger.decode_tags(emissions, weights["transitions"])[
            _MARGIN:-_MARGIN
        ]
        char_idx, window_idx = np.nonzero(core_tags)
        tags[batch_cores[window_idx] + char_idx] = core_tags[char_idx, window_idx]

    tagged_positions = np.flatnonzero(tags * is_text)
    kinds = (tags[tagged_positions] - 1) // 2
    begin_counts = np.cumsum(tags[tagged_positions] % 2)
    run_starts = find_run_starts(
        kinds, begin_counts, tagged_positions - np.arange(len(tagged_positions))
    )
    spans_per_text = [[] for _ in encoded_texts]
    for run_start, length in zip(
        run_starts, np.diff(np.r_[run_starts, len(tagged_positions)]).tolist()
    ):
        if weights["in_letters"][kinds[run_start]] or tagger.has_digit_or_punctuation(
            buffer[tagged_positions[run_start] : tagged_positions[run_start] + length]
        ):
            text_idx = (
                np.searchsorted(offsets, tagged_positions[run_start], "right") - 1
            )
            start = int(tagged_positions[run_start] - offsets[text_idx])
            spans_per_text[text_idx].append(
                Span(start, int(kinds[run_start]), start + length)
            )
    return spans_per_text


def _find_pii_batch(weights: Weights, texts: pa.Array) -> pa.Array:
    base_spans = _find_pattern_spans_batch(texts, check_luhn=True)
    merged = [
        sorted([*base, *_drop_contained_spans(base, predicted)])
        for base, predicted in zip(base_spans, predict_spans(weights, texts))
    ]
    columns = [
        _spans_to_arrow(base_spans),
        _spans_to_arrow(merged, weights["kinds"].tolist()),
    ]
    return pa.StructArray.from_arrays(columns, ["base_spans", "spans"])


def _drop_contained_spans(
    base_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    """Drop predicted spans that are fully contained in a base span. ``base_spans`` must be sorted."""
    if not base_spans or not predicted_spans:
        return predicted_spans
    starts = np.array([span.start for span in base_spans])
    max_ends = np.maximum.accumulate([0, *(span.end for span in base_spans)])
    return [
        span
        for span in predicted_spans
        if max_ends[np.searchsorted(starts, span.start, "right")] < span.end
    ]


def _find_pattern_spans_batch(texts: pa.Array, check_luhn: bool) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).to_pylist()
    return [
        find_pattern_spans(texts[i].as_py(), check_luhn) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]


def _spans_to_arrow(
    spans_per_text: list[list[Span]], names: Sequence[str] = PII_KINDS
) -> pa.Array:
    return pa.array(
        [
            [(names[span.kind], span.start, span.end) for span in spans]
            for spans in spans_per_text
        ],
        _SPANS_ARROW_TYPE,
    )


def _find_letter_only_kinds(
    codes: np.ndarray, tags: np.ndarray, n_kinds: int
) -> np.ndarray:
    """Return a mask of kinds that have a span with no digits or punctuation, ignoring spans truncated by a window."""
    has_letter_only_span = np.zeros(n_kinds, bool)
    for start, window_idx in np.argwhere(tags % 2):
        end_offsets = np.flatnonzero(
            tags[start + 1 :, window_idx] != tags[start, window_idx] + 1
        )
        if len(end_offsets) and not tagger.has_digit_or_punctuation(
            codes[start : start + 1 + end_offsets[0], window_idx]
        ):
            has_letter_only_span[tags[start, window_idx] // 2] = True
    return has_letter_only_span


def _extract_training_windows(
    names: list[str], labelled: pa.RecordBatch
) -> pa.RecordBatch:
    strata, windows, window_tags = [], [], []
    candidate_mask = pc.match_substring_regex(
        labelled["text"], _PII_PREFILTER_PATTERN
    ).to_pylist()
    texts = labelled["text"].cast(pa.binary()).to_pylist()
    for text, spans, is_candidate in zip(
        texts, labelled["spans"].to_pylist(), candidate_mask
    ):
        if not text:
            continue
        codes = tagger.encode_characters(text)
        text_hash = zlib.crc32(text)
        tags = np.zeros_like(codes)
        centres = [(len(names), text_hash % len(codes))]
        for start, end, name in _get_valid_spans(spans, len(codes)):
            if name in names:
                kind = names.index(name)
                tags[start], tags[start + 1 : end] = 2 * kind + 1, 2 * kind + 2
                centres.append((kind, (start + end) // 2))
        if is_candidate:
            hard_negatives = [
                match.start()
                for match in re.finditer(_PII_PREFILTER_PATTERN, text.decode())
                if not tags[match.start()]
            ]
            centres += (
                [(len(names) + 1, hard_negatives[text_hash % len(hard_negatives)])]
                if hard_negatives
                else []
            )

        padding = bytes(_TRAINING_WINDOW)
        codes, tags = (
            padding + codes.tobytes() + padding,
            padding + tags.tobytes() + padding,
        )
        for stratum, centre in centres:
            start = min(
                centre + _TRAINING_WINDOW // 3 + text_hash % (_TRAINING_WINDOW // 3),
                len(codes) - _TRAINING_WINDOW,
            )
            strata.append(stratum)
            windows.append(codes[start : start + _TRAINING_WINDOW])
            window_tags.append(tags[start : start + _TRAINING_WINDOW])
    columns = [
        pa.array(strata, pa.int32()),
        pa.array(windows, pa.binary()),
        pa.array(window_tags, pa.binary()),
    ]
    return pa.record_batch(columns, ["stratum", "codes", "tags"])


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for start, end, kind in _get_valid_spans(text_spans, len(text or "")):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        redacted.append(text and "".join(parts) + text[cursor:])
    return pa.array(redacted, pa.string())


def _get_valid_spans(
    spans: list[dict | None] | None, text_length: int
) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for non-null, non-empty spans that start within the text, sorted by start."""
    non_null_spans = (
        (span["start"], span["end"], span["kind"])
        for span in spans or []
        if span and None not in span.values()
    )
    return sorted(
        (span for span in non_null_spans if 0 <= span[0] < min(span[1], text_length)),
        key=lambda span: span[0],
    )
