"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, pooled with gated attention,
and scored by a logistic output layer. See Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning", 2018.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, posexplode, xxhash64

from reelatlas.kernels.arrays import concat_ranges, find_run_starts, values
from reelatlas.llm.frames import make_text_udf, with_struct_fields
from reelatlas.llm.learning import Weights, optimize_adam, init_weights, sigmoid
from reelatlas.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    ngram_hashes,
    concat_utf8,
)
from reelatlas.sources.tables import require_columns

# Bytes are counted by character class. Each punctuation mark has its own class; unlisted bytes are control characters.
_CHAR_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_BYTE_TO_CHAR_CLASS = bytes(
    next((i + 1 for i, char_class in enumerate(_CHAR_CLASSES) if byte in char_class), 0)
    for byte in range(256)
)
_WORD_BUCKETS = 32
_WORD_LENGTHS = 16
_REPEAT_LENGTHS = (1, 3)
N_FEATURES = (
    len(_CHAR_CLASSES) + 1 + _WORD_BUCKETS + _WORD_LENGTHS + len(_REPEAT_LENGTHS) + 2
)

_ENCODING, _ATTENTION = 24, 12
_BAGS_PER_STEP, _RATE, _DECAY = 64, 0.01, 1e-4


class QualityModel(NamedTuple):
    """Trained weights and the passage length used in training."""

    weights: Weights
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    max_passages: int = 100_000,
    passage_words: int = 64,
    steps: int = 1500,
    seed: int = 42,
) -> QualityModel:
    """Train a binary quality classifier on ``docs`` using ``labels`` (``doc_id``, ``label`` 0 or 1).

    Samples the first ``max_documents`` labelled ids in hash order and keeps as many complete documents as fit in
    ``max_passages``. The sample is independent of partitioning. Null labels and ids are ignored, and multiple labels
    for an id are averaged. With no labelled documents, the model scores everything 0.5.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "label"], "labels")
    mean_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_documents)

    features_udf = make_text_udf(
        partial(_extract_features_batch, passage_words), "array<binary>"
    )
    bags = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    passages = bags.select(
        xxhash64("doc_id", "text").alias("bag"),
        "label",
        posexplode(features_udf("text")),
    )
    sample = passages.orderBy("bag", "pos").limit(max_passages + 1).toArrow()

    bag_starts = find_run_starts(values(sample, "bag"))
    if len(sample) > max_passages and len(bag_starts) > 1:
        sample = sample[: bag_starts[-1]]
        bag_starts = bag_starts[:-1]
    features = np.frombuffer(b"".join(sample["col"].to_pylist()), np.float32).reshape(
        -1, N_FEATURES
    )
    bag_sizes = np.diff(np.r_[bag_starts, len(sample)])
    return QualityModel(
        train(features, bag_sizes, values(sample, "label")[bag_starts], steps, seed),
        passage_words,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and ``key_passage``.

    All passages contribute to the score; ``key_passage`` is the index of the one with the highest attention weight.
    Null or empty text is treated as a single empty passage. Rows are scored independently, without a shuffle.
    """
    require_columns(docs, ["text"], "documents")
    score_udf = make_text_udf(
        partial(_score_batch, model, threshold),
        "score double, predicted int, key_passage int",
    )
    return with_struct_fields(docs, score_udf("text"))


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages and return one feature row per passage and the passage count per text."""
    words = TokenizedTexts.of(texts)
    bag_sizes = np.maximum(1, -(-words.counts // passage_words))
    text_ids = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    passage_positions = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
    first_word = (
        words.bounds[text_ids]
        + passage_positions * words.counts[text_ids] // bag_sizes[text_ids]
    )
    n_words = np.diff(np.r_[first_word, len(words.starts)])

    data, offsets = concat_utf8(texts)
    first_byte = np.where(
        passage_positions == 0, offsets[text_ids], np.r_[words.starts, 0][first_word]
    )
    n_bytes = np.diff(np.r_[first_byte, len(data)])

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(text_ids)), n_words)
    adjacent_repeats = passage_ids[1:][
        (hashes[1:] == hashes[:-1]) & (passage_ids[1:] == passage_ids[:-1])
    ]
    repeats = [
        adjacent_repeats,
        *(
            _find_repeated_ngrams(hashes, passage_ids, ngram_size)
            for ngram_size in _REPEAT_LENGTHS
        ),
    ]
    features = [
        _sqrt_frequencies(
            np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8),
            n_bytes,
            len(_CHAR_CLASSES) + 1,
        ),
        _sqrt_frequencies(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.uint8), n_words, _WORD_BUCKETS
        ),
        _sqrt_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            n_words,
            _WORD_LENGTHS,
        ),
        *(
            np.bincount(repeat_passage_ids, minlength=len(text_ids))
            / np.maximum(n_words, 1)
            for repeat_passage_ids in repeats
        ),
        n_words / passage_words,
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes


def _sqrt_frequencies(
    categories: np.ndarray, lengths: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the square root of each category's relative frequency per passage, which upweights rare categories."""
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * n_categories, lengths) + categories
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_categories).reshape(
        -1, n_categories
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _find_repeated_ngrams(
    hashes: np.ndarray, passage_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the passage id of each word n-gram that repeats an earlier one in the same passage."""
    valid_starts = np.flatnonzero(
        passage_ids[ngram_size - 1 :]
        == passage_ids[: max(0, len(passage_ids) - ngram_size + 1)]
    )
    keys = (passage_ids[valid_starts] << 32) | (
        ngram_hashes(hashes, ngram_size)[valid_starts] >> np.uint64(32)
    ).astype(np.int64)
    keys.sort()
    return keys[1:][keys[1:] == keys[:-1]] >> 32


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> _ForwardPass:
    """Run the forward pass on bags of ``bag_sizes`` consecutive passages and return all layer activations."""
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(features @ weights["encoder"].T + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"].T)
    gate = sigmoid(encoded @ weights["gate"].T)
    energy = (content * gate) @ weights["energy"]
    attention = np.exp(
        energy - np.repeat(np.maximum.reduceat(energy, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _ForwardPass(encoded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, features, bag_sizes
    )
    d_logit = (score - labels) / len(labels)
    d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * weights["output"]
    d_energy = attention * (
        d_pooled * (encoded - np.repeat(pooled, bag_sizes, axis=0))
    ).sum(axis=1)
    d_gated = d_energy[:, None] * weights["energy"]
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"]
        + d_gate @ weights["gate"]
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": d_encoded.T @ features,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": d_content.T @ encoded,
        "gate": d_gate.T @ encoded,
        "energy": d_energy @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def train(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Fit the model weights on bags of ``bag_sizes`` consecutive passages."""
    rng = np.random.default_rng(seed)
    attention_shape = (_ATTENTION, _ENCODING)
    initial_weights = init_weights(
        rng,
        encoder=(_ENCODING, N_FEATURES),
        content=attention_shape,
        gate=attention_shape,
        energy=(_ATTENTION,),
    )
    for name, size in (
        ("encoder_bias", _ENCODING),
        ("output", _ENCODING),
        ("output_bias", 1),
    ):
        initial_weights[name] = np.zeros(size, np.float32)
    bag_starts, labels = np.cumsum(bag_sizes) - bag_sizes, labels.astype(np.float32)

    def compute_minibatch_gradients(weights: Weights) -> Weights:
        bag_ids = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        gradients = compute_gradients(
            weights,
            features[concat_ranges(bag_starts[bag_ids], bag_sizes[bag_ids])],
            bag_sizes[bag_ids],
            labels[bag_ids],
        )
        return {
            name: gradient + _DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return optimize_adam(
        initial_weights,
        compute_minibatch_gradients,
        steps if len(bag_sizes) else 0,
        _RATE,
    )


def _extract_features_batch(passage_words: int, texts: pa.Array) -> pa.Array:
    features, bag_sizes = extract_passage_features(texts, passage_words)
    return to_list_array(
        pa.array([row.tobytes() for row in features], pa.binary()), bag_sizes
    )


def _score_batch(model: QualityModel, threshold: float, texts: pa.Array) -> pa.Array:
    features, bag_sizes = extract_passage_features(texts, model.passage_words)
    result = forward(model.weights, features.astype(np.float64), bag_sizes)
    # Round off floating-point noise, which varies with a text's position in the batch.
    score = result.score.round(9)
    attention_order = np.lexsort(
        (-result.attention.round(9), np.repeat(np.arange(len(bag_sizes)), bag_sizes))
    )
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    return to_struct_array(
        score=score,
        predicted=(score >= threshold).astype(np.int32),
        key_passage=(attention_order[bag_starts] - bag_starts).astype(np.int32),
    )
