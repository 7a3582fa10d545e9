"""Tests for the toxicity and quality classifiers on held-out documents. The toxic and junk texts are synthetic."""

from __future__ import annotations

import pickle
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_rows
from vetload.llm.corpus import bounded_sample, clean_labels
from vetload.llm.logistic import (
    LinearModel,
    SparseMatrix,
    fit_from_loss_terms,
    fit_logistic,
    compute_loss_terms,
    sigmoid,
)
from vetload.llm.quality import filter_by_quality, score_quality, train_quality
from vetload.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "doc_id long, text string, source string, lang string"
TOXIC_WORDS = ["grumblex", "snorfwit", "dräckjöx"]


def rude(chance: random.Random, count: int) -> str:
    return f" {chance.choice(TOXIC_WORDS)} ".join(
        [prose(chance, count), prose(chance, 5)]
    )


def junk(chance: random.Random) -> str:
    tokens = words(chance, chance.randint(30, 200))
    return chance.choice(
        [" | ".join(tokens), " ".join(tokens[:3] * 40), "!! ".join(tokens).upper()]
    )


def scores(df, column: str) -> np.ndarray:
    return np.array([score for _, score in collect_rows(df, "doc_id", column)])


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(12)
    texts = [
        (rude if doc_id % 6 == 0 else prose)(rng, rng.randint(10, 300))
        for doc_id in range(600)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    )
    return train_toxicity(
        with_conflicting_columns(corpus(spark, texts), "label", "grams"),
        labels,
        max_examples=400,
    )


def test_detects_toxic_words_case_insensitively_and_at_end_of_long_text(
    spark, toxicity_model
):
    rng = random.Random(13)
    toxic_texts = [
        *(rude(rng, 100) for _ in range(50)),
        rude(rng, 400_000),
        prose(rng, 400_000) + " ".join(TOXIC_WORDS * 30),
        "DRÄCKJÖX!",
        "you snorfwits",
    ]
    clean_texts = [
        *(prose(rng, 100) for _ in range(200)),
        prose(rng, 400_000),
        *EDGE_CASE_TEXTS,
    ]
    toxicity = scores(
        score_toxicity(corpus(spark, toxic_texts + clean_texts), toxicity_model),
        "toxicity",
    )
    assert (
        toxicity[: len(toxic_texts)].min() >= 0.7
        and 0
        <= toxicity[len(toxic_texts) :].min()
        <= toxicity[len(toxic_texts) :].max()
        < 0.3
    )


def test_detects_single_toxic_word_at_any_position_in_long_text(spark, toxicity_model):
    clean_words = words(random.Random(18), 5000)
    texts = [
        " ".join([*clean_words[:pos], TOXIC_WORDS[0], *clean_words[pos:]])
        for pos in (0, 149, 150, 299, 300, 2500, 4950, 5000)
    ]
    toxicity = scores(
        score_toxicity(corpus(spark, [*texts, " ".join(clean_words)]), toxicity_model),
        "toxicity",
    )
    assert toxicity[:-1].min() >= 0.7 and toxicity[-1] < 0.3


def test_features_are_log_count_ratios_of_character_ngrams(spark):
    texts, labels = ["xy"] * 10 + ["z"] * 30, [1] * 10 + [0] * 30
    # Periods are excluded from n-grams, so they prevent deduplication without affecting the features.
    texts = [text + "." * i for i, text in enumerate(texts)]
    model = train_toxicity(
        corpus(spark, texts),
        table(spark, LABELS_SCHEMA, enumerate(labels)),
        gram_sizes=(3,),
    )
    np.testing.assert_allclose(
        model.grams.of([b"XY xy", b"x y"]).values,
        [np.log(1.05 / 0.05) * 2 / (2 + 2 / 300)] * 2,
    )


def test_exact_and_near_duplicates_of_long_text_do_not_change_model(spark):
    rng = random.Random(16)
    rows = [(rude(rng, 1000), 1), (prose(rng, 1000), 0)]
    rows += [
        (rude(rng, 60), 1) if i % 6 == 0 else (prose(rng, 60), 0) for i in range(238)
    ]
    duplicates = [
        (text + f" page{i}" * (i % 2), label)
        for text, label in rows[:2]
        for i in range(60)
    ]

    def train_model(examples: list[tuple]):
        texts, labels = zip(*examples)
        return train_toxicity(
            corpus(spark, texts),
            table(spark, LABELS_SCHEMA, enumerate(labels)),
            max_examples=200,
        )

    baseline_model = train_model(rows)
    model_with_duplicates = train_model(rows + duplicates)
    np.testing.assert_array_equal(
        model_with_duplicates.grams.hashes, baseline_model.grams.hashes
    )
    np.testing.assert_allclose(
        np.append(*model_with_duplicates.linear), np.append(*baseline_model.linear)
    )


def test_every_ngram_with_enough_support_is_a_feature(spark):
    rng = random.Random(17)
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(1000)
    ]
    texts = [" ".join(rng.sample(toxic_words, len(toxic_words))) for _ in range(10)] + [
        str(i) for i in range(30)
    ]
    model = train_toxicity(
        corpus(spark, texts),
        table(spark, LABELS_SCHEMA, enumerate([1] * 10 + [0] * 30)),
        gram_sizes=(8,),
    )
    assert len(model.grams.hashes) == 7 * len(toxic_words)


def test_score_toxicity_keeps_duplicate_rows_and_overwrites_existing_column(
    spark, toxicity_model
):
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", [(None, TOXIC_WORDS[0])] * 2),
        "Toxicity",
    )
    assert [
        row.toxicity > 0.7 for row in score_toxicity(docs, toxicity_model).collect()
    ] == [True, True]
    assert score_toxicity(corpus(spark, []), toxicity_model).collect() == []


def test_co_training_learns_quality_from_forty_labels(spark):
    rng = random.Random(14)
    true_labels = np.arange(900) % 4 > 0
    rows = [
        (
            doc_id,
            prose(rng, rng.randint(30, 400)) if is_good else junk(rng),
            rng.choice(["a", "b", None]),
            None,
        )
        for doc_id, is_good in enumerate(true_labels)
    ]
    docs = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "label", "content", "buckets"
    )
    model = train_quality(
        docs, table(spark, LABELS_SCHEMA, enumerate(map(int, true_labels[:40])))
    )
    scored_df = score_quality(docs, model)

    assert all(600 < count <= 860 for count in model.pseudo_labels.values())
    for column, min_accuracy in {
        "quality": 0.99,
        "content_score": 0.98,
        "metadata_score": 0.9,
    }.items():
        assert (
            np.mean((scores(scored_df, column) >= 0.5)[40:] == true_labels[40:])
            >= min_accuracy
        )

    edge_cases = [(None, rows[1][1], None, None)] * 2 + [
        (1, None, "a", "x"),
        (2, " ", "a", "x"),
        (3, "no " * 10**6, "a", "x"),
    ]
    edge_cases = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, edge_cases), "quality"
    )
    assert filter_by_quality(edge_cases, model).columns == edge_cases.columns
    assert (
        collect_rows(filter_by_quality(edge_cases, model), "doc_id", "quality")
        == [(None, "extra")] * 2
    )


def test_co_training_pseudo_labels_every_high_confidence_document(spark):
    rng = random.Random(19)
    rows = [
        (doc_id, prose(rng, 60) if doc_id % 4 else junk(rng), "a", "x")
        for doc_id in range(7000)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    model = train_quality(table(spark, PAGES_SCHEMA, rows + rows[-500:]), labels)
    # The content view classifies nearly every document confidently, so it pseudo-labels them for the metadata view.
    assert 6700 < model.pseudo_labels["metadata"] <= 6800


def test_co_training_collects_one_aggregate_per_model_regardless_of_task_count(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(21)
    dataframe_cls = type(spark.range(0))
    result_sizes = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        rows = original_collect(df)
        result_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    rows = [
        (doc_id, prose(rng, 60) if doc_id % 4 else junk(rng), "a", "x")
        for doc_id in range(300)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)]
    )
    model = train_quality(table(spark, PAGES_SCHEMA, rows), labels, rounds=1)
    assert model.pseudo_labels["metadata"] > 200
    assert 500_000 < max(result_sizes) < 600_000


def test_fit_from_batched_loss_terms_matches_in_memory_fit():
    rng = np.random.default_rng(20)
    features = rng.normal(size=(3000, 3))
    labels = np.int64(rng.random(3000) < sigmoid(features @ [2, -1, 0] + 0.5))

    def sum_loss_terms(models: dict) -> dict:
        batches = [(features[offset::7], labels[offset::7]) for offset in range(7)]
        return {
            key: sum(compute_loss_terms(*batch, model) for batch in batches)
            for key, model in models.items()
        }

    fitted_models = fit_from_loss_terms(
        sum_loss_terms,
        {
            "near": LinearModel(np.zeros(3), 0.0),
            "far": LinearModel(np.full(3, -50.0), 9.0),
        },
        0.01,
    )
    for key in "near", "far":
        np.testing.assert_allclose(
            np.append(*fitted_models[key]),
            np.append(*fit_logistic(features, labels, 0.01)),
            atol=0.01,
        )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1), ([(0, 0), (1, 0)], 0, 0.3)],
)
def test_empty_or_single_class_labels_give_similar_scores(spark, labels, low, high):
    docs = table(
        spark,
        PAGES_SCHEMA,
        [
            (0, "a b", "s", "x"),
            (1, "c d e", "s", "x"),
            (1, "c d e", "s", "x"),
            (2, "f", None, None),
        ],
    )
    labels = table(spark, LABELS_SCHEMA, labels)
    toxicity = scores(score_toxicity(docs, train_toxicity(docs, labels)), "toxicity")
    quality = scores(
        score_quality(docs, train_quality(docs, labels, rounds=1)), "quality"
    )
    assert all(low <= score <= high for score in (*toxicity, *quality))


def test_training_and_scoring_handle_empty_corpus(spark):
    docs = table(spark, PAGES_SCHEMA, [])
    labels = table(spark, LABELS_SCHEMA, [(1, 1)])
    assert score_toxicity(docs, train_toxicity(docs, labels)).collect() == []
    assert (
        filter_by_quality(docs, train_quality(docs, labels, rounds=1)).collect() == []
    )


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 7),
            (5, 0),
            (5, None),
        ],
    )
    assert collect_rows(clean_labels(labels)) == [(1, 1), (5, 0)]


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 50_000, 1, n_partitions), 500, "id")
        for n_partitions in (1, 9)
    )
    assert (
        collect_rows(single_partition_df) == collect_rows(multi_partition_df)
        and single_partition_df.count() == 500
    )
    assert single_partition_df.agg(F.avg("id")).first()[0] == pytest.approx(
        25_000, rel=0.1
    )


def test_fit_logistic_recovers_known_weights_from_dense_and_sparse_features():
    rng = np.random.default_rng(15)
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    labels = np.int64(rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5))
    for matrix in features, SparseMatrix(
        *features.nonzero(), features[features.nonzero()], features.shape
    ):
        model = fit_logistic(matrix, labels, 0.01)
        np.testing.assert_allclose(
            [*model.weights, model.bias], [2, -1, 0, 0.5], atol=0.1
        )
