"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, ACL 2012) reduces the effective regularization of n-grams that are much more frequent
in one class, while the penalty shrinks the other weights. Feature values saturate with the n-gram count, more slowly
in long texts, where an offensive word is more likely to occur by chance. N-grams are lowercased and span at most one
word and its boundary spaces.

Each text is scored both as a whole and in overlapping passages. The maximum score is used, so that benign
surrounding text cannot dilute a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.llm.corpus import bounded_sample, clean_labels, with_text_fields
from vetload.llm.logistic import LinearModel, SparseMatrix, fit_logistic, sigmoid
from vetload.llm.near_duplicates import find_near_duplicate_groups
from vetload.llm.words import (
    WHITE_SPACE,
    Words,
    distinct,
    gather_runs,
    lengths_to_offsets,
    chunk_texts,
    concat_ranges,
    split_words,
    window_hashes,
)
from vetload.operators.joins import broadcast_if_few
from vetload.workspace import materialize, materialize_with_count

# Feature selection: minimum G-statistic for the association between an n-gram and the label (p < 0.001).
_MIN_G_STATISTIC = 10.83
# A selected n-gram must also have at least this absolute log-count ratio.
_MIN_LOG_RATIO = 1.0
# A feature reaches half saturation at one occurrence per this many words.
_HALF_SATURATION_WORDS = 300
# Upper limit on the number of occurrences needed to reach half saturation.
_HALF_SATURATION_COUNT = 20
# Passage length in words. Consecutive passages overlap by half.
_PASSAGE_WORDS = 300
# Other punctuation is kept inside words, where it often substitutes for letters.
_SEPARATORS = WHITE_SPACE + b'.,;:?"()'


class NgramFeatures(NamedTuple):
    """The selected features: sorted hashes of n-grams of the given ``sizes``, and their log-count ratios."""

    sizes: Sequence[int]
    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, texts: list[bytes]) -> SparseMatrix:
        """Return a feature matrix with one row per text. Values are saturated counts times log-count ratios."""
        return self.of_words(split_words(texts, _SEPARATORS))

    def of_words(self, words: Words) -> SparseMatrix:
        vocab_ids, hashes = _vocabulary_ngrams(words, self.sizes)
        feature_ids = np.searchsorted(self.hashes, hashes)
        matched = np.flatnonzero(feature_ids < len(self.hashes))
        matched = matched[self.hashes[feature_ids[matched]] == hashes[matched]]
        pairs, counts = np.unique(
            _expand_to_features(
                _pack_text_word_pairs(words), vocab_ids[matched], feature_ids[matched]
            ),
            return_counts=True,
        )
        rows, columns = _unpack_pairs(pairs)
        saturated_counts = counts / (
            counts
            + np.minimum(
                words.counts() / _HALF_SATURATION_WORDS, _HALF_SATURATION_COUNT
            )[rows]
        )
        return SparseMatrix(
            rows,
            columns,
            saturated_counts * self.ratios[columns],
            (len(words.counts()), len(self.hashes)),
        )


class ToxicityModel(NamedTuple):
    grams: NgramFeatures
    linear: LinearModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    gram_sizes: Sequence[int] = (4, 6, 8),
    max_examples: int = 20_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the full texts of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Exact and near duplicates with the same label are deduplicated; otherwise all their n-grams would appear
    significant. A uniform sample of at most ``max_examples`` of the remaining documents is used. N-gram counting and
    feature selection run in Spark, and only the selected features are collected to the driver for the final fit.
    Scores assume equal class priors, so a threshold has the same meaning regardless of class imbalance.

    Null labels, null ids and conflicting labels are ignored, and a duplicate document counts once. With no examples,
    every text scores 0.5. With examples of only one class, every text is assigned to that class.
    """
    sampled_labels = broadcast_if_few(
        bounded_sample(_deduplicate_examples(docs, labels), max_examples, "doc_id"),
        max_examples,
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    examples = materialize(
        examples.agg(F.max(F.col("text").cast("string")).alias("text"))
    )
    ngrams = _select_ngrams(examples, gram_sizes)

    def extract_features(texts: list[bytes]) -> list:
        matrix = ngrams.of(texts)
        split_points = np.searchsorted(matrix.rows, np.arange(1, len(texts)))
        return [
            np.split(matrix.columns.astype(np.int32), split_points),
            np.split(matrix.values.astype(np.float32), split_points),
        ]

    training_data = with_text_fields(
        examples, "grams array<int>, features array<float>", extract_features
    ).drop("text")
    training_data = training_data.toArrow().sort_by("doc_id")
    columns, values, targets = (
        training_data[name].combine_chunks() for name in ("grams", "features", "label")
    )
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    weights, bias = fit_logistic(
        SparseMatrix(*coo_arrays, (len(targets), len(ngrams.hashes))),
        targets.to_numpy(),
        penalty,
    )
    n_clean, n_toxic = np.bincount(targets.to_numpy(), minlength=2)
    return ToxicityModel(
        ngrams,
        LinearModel(
            weights, bias + (np.log(n_clean / n_toxic) if n_clean and n_toxic else 0)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column, from 0 to 1: the maximum score over the full text and all its passages.

    A null or empty text scores the same as a text with no known n-grams. Duplicate rows and null ids are preserved.
    """

    def score_texts(texts: list[bytes]) -> tuple:
        text_indices, spans = _with_passages(split_words(texts, _SEPARATORS))
        max_log_odds = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_log_odds,
            text_indices,
            model.linear.log_odds(model.grams.of_words(spans)),
        )
        return (sigmoid(max_log_odds),)

    return with_text_fields(docs, "toxicity double", score_texts)


def _with_passages(words: Words) -> tuple[np.ndarray, Words]:
    """Append the passages of long texts as extra texts. Return each entry's source text index and the extended batch.

    The last passage is aligned to the end of its text, so all passages have equal length. Byte offsets are not updated.
    """
    word_counts = words.counts()
    stride = _PASSAGE_WORDS // 2
    text_indices = np.arange(len(word_counts))
    last_starts = word_counts - _PASSAGE_WORDS
    n_passages = np.where(last_starts > 0, (last_starts + stride - 1) // stride + 1, 0)
    parent_indices = np.repeat(text_indices, n_passages)
    starts = words.bounds[parent_indices] + np.minimum(
        stride * concat_ranges(np.zeros_like(text_indices), n_passages),
        last_starts[parent_indices],
    )
    lengths = np.append(word_counts, np.full(len(parent_indices), _PASSAGE_WORDS))
    codes = words.codes[concat_ranges(np.append(words.bounds[:-1], starts), lengths)]
    return np.append(text_indices, parent_indices), words._replace(
        codes=codes, bounds=lengths_to_offsets(lengths)
    )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, label`` with the smallest id per duplicate group and label. Texts without words form one group."""
    labels, n_labels = materialize_with_count(clean_labels(labels))
    labels = broadcast_if_few(labels, n_labels)
    groups_df = find_near_duplicate_groups(
        docs.select("doc_id", "text").join(labels, "doc_id", "left_semi")
    )
    group_key = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    deduplicated_df = (
        groups_df.join(labels, "doc_id")
        .groupBy(group_key, "label")
        .agg(*named_columns(doc_id="min(doc_id)"))
    )
    return materialize(deduplicated_df.select("doc_id", "label"))


def _select_ngrams(examples: DataFrame, sizes: Sequence[int]) -> NgramFeatures:
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_toxic and n_clean):
        return NgramFeatures(sizes, np.empty(0, np.int64), np.empty(0))
    counts_df = examples.mapInArrow(
        partial(_count_ngrams, sizes), "gram long, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("gram").agg(
        *named_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    # Smooth with two pseudo-documents split in proportion to class size, so an unseen n-gram has a log ratio of 0.
    smoothing = 2 / (n_toxic + n_clean)
    log_ratio = F.log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    significant_df = counts_df.where(
        (g_statistic >= _MIN_G_STATISTIC) & (F.abs(log_ratio) >= _MIN_LOG_RATIO)
    )
    selected = (
        significant_df.select("gram", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return NgramFeatures(
        sizes, selected["gram"].to_numpy(), selected["ratio"].to_numpy()
    )


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of two counts under their empirical proportions."""
    return sum(
        F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0.0)
        for count in (toxic, clean)
    )


def _count_ngrams(
    sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's document frequency in toxic and in clean texts, for each chunk of a batch."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in chunk_texts(batch["text"]):
            words = split_words(texts, _SEPARATORS)
            vocab_ids, hashes = _vocabulary_ngrams(words, sizes)
            hashes, feature_ids = np.unique(hashes, return_inverse=True)
            rows, columns = _unpack_pairs(
                distinct(
                    _expand_to_features(
                        distinct(_pack_text_word_pairs(words)), vocab_ids, feature_ids
                    )
                )
            )
            clean, toxic = (
                np.bincount(2 * columns + labels[rows], minlength=2 * len(hashes))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch({"gram": hashes, "toxic": toxic, "clean": clean})
            labels = labels[len(texts) :]


def _vocabulary_ngrams(
    words: Words, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word's vocabulary index and the n-gram's hash for every n-gram in the vocabulary."""
    vocab_text = (
        b" ".join([b"", *words.vocabulary.to_pylist(), b""])
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    # Each space is assigned to the word that follows it.
    vocab_ids = np.cumsum(code_points == ord(" ")) - 1
    ngrams = []
    for size in sizes:
        hashes = window_hashes(code_points + np.uint64(1), size).view(np.int64)
        first_char_word = vocab_ids[: len(hashes)]
        penultimate_char_word = vocab_ids[max(size - 2, 0) :][: len(hashes)]
        within_word = (first_char_word == penultimate_char_word) & (
            first_char_word < len(words.vocabulary)
        )
        ngrams.append(np.stack([first_char_word[within_word], hashes[within_word]]))
    return tuple(np.concatenate(ngrams, axis=1))


def _pack_text_word_pairs(words: Words) -> np.ndarray:
    """Pack each word's text index and vocabulary index into one 64-bit integer."""
    return words.owners() << 32 | words.codes


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _expand_to_features(
    text_word_pairs: np.ndarray, vocab_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    """Expand packed (text, word) pairs into (text, feature) pairs, given the word that contains each feature."""
    text_indices, codes = _unpack_pairs(text_word_pairs)
    indices, lengths = gather_runs(
        lengths_to_offsets(np.bincount(vocab_ids, minlength=codes.max(initial=0) + 1)),
        codes,
    )
    return (
        np.repeat(text_indices, lengths) << 32
        | feature_ids[np.argsort(vocab_ids, kind="stable")][indices]
    )
