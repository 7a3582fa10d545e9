"""A document quality classifier, trained from few labels by co-training (Blum and Mitchell, COLT 1998).

Each document has two feature views, each with its own linear classifier:

- ``content``: hashed word frequencies, character class frequencies and n-gram repetition rates;
- ``metadata``: source, language, size, line count and compressed size, with no lexical features.

In each round both classifiers score every unlabelled document, and each is trained on the other's confident predictions
(pseudo-labels). The two are then calibrated on held-out labelled documents, and weighted by their held-out performance.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import quoted
from vetload.llm.corpus import bounded_sample, clean_labels, with_text_fields
from vetload.llm.logistic import (
    LinearModel,
    fit_from_loss_terms,
    fit_logistic,
    compute_loss_terms,
    sigmoid,
)
from vetload.llm.words import Words, distinct, split_words, window_hashes
from vetload.operators.joins import broadcast_if_few
from vetload.workspace import materialize, materialize_with_count

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 128
_FIELD_BUCKETS = 64
_NUM_FOLDS = 4
_L2_PENALTY = 0.01
_CALIBRATION_PENALTY = 0.1
# Each training task shuffles up to 0.6 MB of partial sums, so cap the number of partitions.
_FIT_TASKS = 512
# One class per punctuation mark, plus the four listed groups. All remaining bytes share one extra class.
_CHARACTER_CLASSES = (
    *string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_REPETITION_NGRAM_SIZES = (1, 2, 4)
_FEATURE_DIMS = {
    "content": _WORD_BUCKETS
    + len(_CHARACTER_CLASSES)
    + 1
    + len(_REPETITION_NGRAM_SIZES),
    "metadata": _FIELD_BUCKETS + 10,
}


class QualityModel(NamedTuple):
    """The metadata columns, one calibrated classifier per view, and the weights that combine their log odds."""

    fields: Sequence[str]
    views: dict[str, LinearModel]
    combination: LinearModel
    # Number of pseudo-labels each view was trained on.
    pseudo_labels: dict[str, int]
    # Min and max of each layout feature over the labelled documents. Features are clipped to this range when scoring;
    # otherwise the squared terms grow without bound and document size would dominate the content score.
    layout_range: tuple[np.ndarray, np.ndarray]


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    def in_fold(self, fold: int | None) -> np.ndarray:
        return np.arange(len(self.labels)) % _NUM_FOLDS == fold


class _ModelKey(NamedTuple):
    """Identifies a classifier by its view and its held-out fold, if any."""

    view: str
    fold: int | None = None


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fields: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 10_000,
) -> QualityModel:
    """Co-train on the whole corpus. ``labels`` (``doc_id``, ``label``) marks some documents good (1) or bad (0).

    ``fields`` are the categorical columns of the metadata view. Training uses a uniform sample of at most
    ``max_labelled`` labelled documents. Each round scores all other documents, and pseudo-labels those for which a view
    predicts a class with at least ``confidence``, unless the other view confidently disagrees. These documents are
    deduplicated on the features of both views and stay on the executors, which return only aggregates.

    Null labels, conflicting labels, null ids and texts without words are ignored, and a duplicate document counts
    once. A null field is treated as its own category. With no labels, every text with words scores 0.5.
    """
    schema = "n_words long, " + ", ".join(f"{view} binary" for view in VIEWS)
    features_df = docs.select(
        "doc_id", "text", _field_buckets(fields).alias("buckets")
    ).where("doc_id IS NOT NULL")
    features_df = with_text_fields(
        features_df, schema, _pack_features, F.col("buckets")
    ).where("n_words > 0")
    features_df = materialize(features_df.select("doc_id", *VIEWS))

    valid_labels = materialize(
        clean_labels(labels).join(features_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast_if_few(
        bounded_sample(valid_labels, max_labelled, "doc_id"), max_labelled
    )
    sample = _collect_sample(features_df.join(sampled_labels, "doc_id"))
    ground_truth = {
        view: _Examples(
            _unpack_features(sample[view], view), sample["label"].to_numpy()
        )
        for view in VIEWS
    }
    unlabelled_df, _ = materialize_with_count(
        features_df.join(sampled_labels, "doc_id", "left_anti")
        .select(*VIEWS)
        .distinct()
    )
    # Spark keeps only the last of two adjacent coalesces, so this one must not request more partitions than exist.
    if unlabelled_df.rdd.getNumPartitions() > _FIT_TASKS:
        unlabelled_df = unlabelled_df.coalesce(_FIT_TASKS)

    models, teachers = {
        _ModelKey(view): fit_logistic(*ground_truth[view], _L2_PENALTY)
        for view in VIEWS
    }, []
    for _ in range(rounds):
        teachers.append({key.view: model for key, model in models.items()})
        models = fit_from_loss_terms(
            partial(
                _aggregate_loss_terms, ground_truth, unlabelled_df, teachers, confidence
            ),
            models,
            _L2_PENALTY,
        )
    fold_models = {
        _ModelKey(view, fold): models[_ModelKey(view)]
        for view in VIEWS
        for fold in range(_NUM_FOLDS)
    }
    models |= fit_from_loss_terms(
        partial(
            _aggregate_loss_terms, ground_truth, unlabelled_df, teachers, confidence
        ),
        fold_models,
        _L2_PENALTY,
    )

    calibrated_models, oof_log_odds = zip(
        *(_calibrate_view(view, ground_truth[view], models) for view in VIEWS)
    )
    combination = fit_logistic(
        np.column_stack(oof_log_odds), sample["label"].to_numpy(), _CALIBRATION_PENALTY
    )
    layout_features = (
        ground_truth["metadata"].features[:, _FIELD_BUCKETS:]
        if sample.num_rows
        else np.zeros((1, 1))
    )
    pseudo_label_counts = _count_pseudo_labels(unlabelled_df, teachers, confidence)
    layout_range = (layout_features.min(axis=0), layout_features.max(axis=0))
    return QualityModel(
        fields,
        dict(zip(VIEWS, calibrated_models)),
        combination,
        pseudo_label_counts,
        layout_range,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``content_score``, ``metadata_score`` and the combined ``quality``, each a probability of the good class.

    A null text, or one without words, scores 0 in all three. Duplicate rows and null ids are preserved.
    """

    def score_batch(texts: list[bytes], buckets: pa.Array) -> list[np.ndarray]:
        n_words, content, metadata = _extract_features(texts, buckets)
        metadata[:, _FIELD_BUCKETS:] = metadata[:, _FIELD_BUCKETS:].clip(
            *model.layout_range
        )
        log_odds = [
            model.views[view].log_odds(features)
            for view, features in zip(VIEWS, (content, metadata))
        ]
        log_odds.append(model.combination.log_odds(np.column_stack(log_odds)))
        return [sigmoid(logits) * (n_words > 0) for logits in log_odds]

    schema = "content_score double, metadata_score double, quality double"
    return with_text_fields(docs, schema, score_batch, _field_buckets(model.fields))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop documents whose quality is below ``threshold``, keeping the input columns."""
    input_df = docs.select(
        "text",
        *map(quoted, model.fields),
        F.struct(*map(quoted, docs.columns)).alias("whole row"),
    )
    return (
        score_quality(input_df, model)
        .where(F.col("quality") >= threshold)
        .select("`whole row`.*")
    )


def _collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver, deduplicated by ``doc_id`` and sorted by its hash."""
    value_columns = [name for name in sample.columns if name != "doc_id"]
    deduplicated_df = sample.groupBy("doc_id").agg(
        F.max(F.struct(*value_columns)).alias("row")
    )
    return (
        deduplicated_df.select("doc_id", "row.*", F.xxhash64("doc_id").alias("draw"))
        .toArrow()
        .sort_by("draw")
    )


def _assign_pseudo_labels(
    teachers: Sequence[dict[str, LinearModel]], confidence: float, batch: pa.RecordBatch
) -> dict[str, _Examples]:
    """Return each view's examples as pseudo-labelled by the other view.

    A document keeps the votes from the first round that gave it a confident, non-conflicting prediction.
    """
    features = {view: _unpack_features(batch[view], view) for view in VIEWS}
    # Per view and document: 1 for confidently good, -1 for confidently bad, and 0 for uncertain.
    votes = np.zeros((len(VIEWS), batch.num_rows), int)
    for models in teachers:
        probabilities = np.stack(
            [sigmoid(models[view].log_odds(features[view])) for view in VIEWS]
        )
        round_votes = (probabilities >= confidence).astype(int) - (
            probabilities <= 1 - confidence
        )
        votes = np.where(
            ~votes.any(axis=0) & (round_votes.sum(axis=0) != 0), round_votes, votes
        )
    swapped_votes = zip(reversed(VIEWS), votes)
    return {
        student: _Examples(features[student][vote != 0], vote[vote != 0] > 0)
        for student, vote in swapped_votes
    }


def _count_pseudo_labels(
    others: DataFrame, teachers: Sequence[dict[str, LinearModel]], confidence: float
) -> dict[str, int]:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pseudo_labelled = _assign_pseudo_labels(teachers, confidence, batch)
            yield pa.record_batch(
                {view: [len(pseudo_labelled[view].labels)] for view in VIEWS}
            )

    totals = (
        others.mapInArrow(count_per_batch, ", ".join(f"{view} long" for view in VIEWS))
        .groupBy()
        .sum()
        .first()
    )
    return {view: total or 0 for view, total in zip(VIEWS, totals)}


def _aggregate_loss_terms(
    truth: dict[str, _Examples],
    others: DataFrame,
    teachers: Sequence[dict[str, LinearModel]],
    confidence: float,
    models: dict[_ModelKey, LinearModel],
) -> dict[_ModelKey, np.ndarray]:
    """Sum ``compute_loss_terms`` per model over its labelled and pseudo-labelled examples, in one scan of ``others``.

    Partial sums are merged on the executors, so one row per model is collected regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            pseudo_labelled = _assign_pseudo_labels(teachers, confidence, batch)
            sums = {
                key: sums.get(key, 0)
                + compute_loss_terms(*pseudo_labelled[key.view], model)
                for key, model in models.items()
            }
        if sums:
            yield pa.record_batch(
                {
                    "place": range(len(sums)),
                    "terms": [terms.tobytes() for terms in sums.values()],
                }
            )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        # Sort first so that floating-point rounding does not depend on the order in which the partial sums arrive.
        total = sum(map(np.frombuffer, sorted(partial_sums["terms"].to_pylist())))
        return pa.table(
            {"place": partial_sums["place"][:1], "terms": [total.tobytes()]}
        )

    totals = {}
    for key, model in models.items():
        train_mask = ~truth[key.view].in_fold(key.fold)
        totals[key] = compute_loss_terms(
            *(array[train_mask] for array in truth[key.view]), model
        )
    model_keys = list(models)
    schema = "place long, terms binary"
    for model_idx, terms in (
        others.mapInArrow(sum_partition, schema)
        .groupBy("place")
        .applyInArrow(merge_sums, schema)
        .collect()
    ):
        totals[model_keys[model_idx]] += np.frombuffer(terms)
    return totals


def _calibrate_view(
    view: str, truth: _Examples, models: dict[_ModelKey, LinearModel]
) -> tuple[LinearModel, np.ndarray]:
    """Return a view's Platt-scaled classifier and its calibrated out-of-fold (OOF) log odds for each labelled row."""
    oof_log_odds = np.zeros((len(truth.labels), 1))
    for fold in range(_NUM_FOLDS):
        held_out = truth.in_fold(fold)
        oof_log_odds[held_out, 0] = models[_ModelKey(view, fold)].log_odds(
            truth.features[held_out]
        )
    calibrator = fit_logistic(oof_log_odds, truth.labels, _CALIBRATION_PENALTY)
    base_model, (slope,) = models[_ModelKey(view)], calibrator.weights
    return LinearModel(
        slope * base_model.weights, slope * base_model.bias + calibrator.bias
    ), calibrator.log_odds(oof_log_odds)


def _field_buckets(fields: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(name), F.col(quoted(name))), F.lit(_FIELD_BUCKETS))
        for name in fields
    )
    return F.array(*buckets).cast("array<int>")


def _pack_features(texts: list[bytes], buckets: pa.Array) -> list:
    n_words, *features = _extract_features(texts, buckets)
    return [
        n_words,
        *([row.tobytes() for row in matrix.astype("<f2")] for matrix in features),
    ]


def _unpack_features(packed: pa.Array, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), "<f2")
        .reshape(-1, _FEATURE_DIMS[view])
        .astype(float)
    )


def _extract_features(
    texts: list[bytes], buckets: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, content features and metadata features. Features lie roughly in [0, 1]."""
    words = split_words(texts, lower=True)
    return (
        words.counts(),
        _content_features(texts, words),
        _metadata(texts, words.counts(), buckets),
    )


def _content_features(texts: list[bytes], words: Words) -> np.ndarray:
    hashes = words.hashes()
    n_words = np.maximum(words.counts(), 1)[:, None]
    flat_indices = words.owners() * _WORD_BUCKETS + (
        hashes % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), -1)

    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = byte_counts.sum(axis=1, keepdims=True)
    class_counts = np.column_stack(
        [
            byte_counts[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES
        ]
    )
    class_counts = np.hstack(
        [class_counts, n_bytes - class_counts.sum(axis=1, keepdims=True)]
    )

    repeat_counts = np.zeros((len(texts), len(_REPETITION_NGRAM_SIZES)))
    for column, ngram_size in enumerate(_REPETITION_NGRAM_SIZES):
        ngram_hashes = window_hashes(hashes, ngram_size)
        for row, (start, count) in enumerate(
            zip(words.bounds.tolist(), (words.counts() - ngram_size + 1).tolist())
        ):
            repeat_counts[row, column] = (
                count - len(distinct(ngram_hashes[start : start + count]))
                if count > 0
                else 0
            )
    return np.hstack(
        [
            np.sqrt(bucket_counts / n_words),
            np.sqrt(class_counts / np.maximum(n_bytes, 1)),
            repeat_counts / n_words,
        ]
    )


def _metadata(texts: list[bytes], n_words: np.ndarray, buckets: pa.Array) -> np.ndarray:
    categorical = np.zeros((len(texts), _FIELD_BUCKETS))
    # Use a small indicator value so that a source needs many examples before it affects the score.
    categorical[
        np.repeat(np.arange(len(texts)), buckets.value_lengths().to_numpy()),
        buckets.flatten().to_numpy(),
    ] = 0.05
    size = np.array([len(text) + 1 for text in texts])
    n_lines = np.array([text.count(b"\n") + 1 for text in texts])
    compressed_size = np.array([len(zlib.compress(text, 1)) for text in texts])
    log_features = [
        np.log(size) / 10,
        np.log(n_lines) / 5,
        np.log(size / n_lines) / 5,
        np.log(size / (n_words + 1)),
    ]
    layout_features = np.column_stack([*log_features, compressed_size / (size + 16)])
    # The squared terms let the linear model penalize both unusually high and unusually low values.
    return np.hstack([categorical, layout_features, layout_features**2])
