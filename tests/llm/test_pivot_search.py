"""Tests for the pivot index, checked against a brute-force scan of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table, with_conflicting_columns
from tests.support import collect_rows
from vetload.llm import pivot_search
from vetload.llm.pivot_search import quantize, top_inner_products


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def run_search(spark, rows, query_ids: list[int], **options) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        table(spark, "vec_id long, vector array<long>", rows),
        "id",
        "pivot",
        "floor",
        "score",
    )
    queries_df = vectors_df.where(F.col("vec_id").isin(query_ids)).withColumnRenamed(
        "vec_id", "query_id"
    )
    return collect_rows(top_inner_products(vectors_df, queries_df, **options))


def clustered(chance: np.random.Generator) -> np.ndarray:
    return 1000 * np.eye(8)[chance.integers(4, size=6000)] + chance.normal(
        0, 20, (6000, 8)
    )


def of_any_length(chance: np.random.Generator) -> np.ndarray:
    return chance.normal(0, 30, (3000, 5)) * chance.lognormal(0, 1, (3000, 1))


def tied(chance: np.random.Generator) -> np.ndarray:
    return np.where(
        chance.random((3000, 1)) < 1 / 3, 2, chance.integers(-1, 2, (3000, 3))
    )


def beyond_doubles(chance: np.random.Generator) -> np.ndarray:
    return 2**29 + chance.integers(0, 3, (300, 4))


@pytest.mark.parametrize("draw", [clustered, of_any_length, tied, beyond_doubles])
def test_top_k_matches_brute_force(spark, draw):
    vectors = dict(enumerate(np.int64(draw(np.random.default_rng(7))).tolist()))
    query_ids = list(vectors)[::70]
    assert run_search(
        spark, vectors.items(), query_ids, cell_components=2000
    ) == reference_top_k(vectors, query_ids, 10)


def test_search_prunes_distant_cells(spark, monkeypatch):
    probe_counts = []
    original_search = pivot_search._search

    def search_spy(*args):
        probe_counts.append(args[-1].count())
        return original_search(*args)

    monkeypatch.setattr(pivot_search, "_search", search_spy)
    run_search(
        spark,
        enumerate(np.int64(clustered(np.random.default_rng(8))).tolist()),
        list(range(50)),
        cell_components=800,
    )
    assert probe_counts[0] == 50 and probe_counts[1] < 50 * 60 / 2


def test_handles_ragged_vectors_and_ignores_invalid_or_duplicate_rows(spark):
    valid_vectors = {0: [3, -1], -5: [-2, -2], 2: [], 3: [1], 4: [1, 1, 9]}
    ignored_rows = [
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
        (8, [2**40, 0]),
        (3, [0]),
        (3, [1]),
    ]
    assert run_search(
        spark, [*valid_vectors.items(), *ignored_rows], [0, -5, 2, 6, 7]
    ) == reference_top_k(valid_vectors, [0, -5, 2], 10)


@pytest.mark.parametrize(
    "rows, asking", [([], [0]), ([(0, [1])], [0]), ([(0, [1]), (1, [2])], [])]
)
def test_returns_no_results_without_candidates_or_queries(spark, rows, asking):
    assert run_search(spark, rows, asking) == []


def test_quantize_rounds_down_and_maps_non_finite_or_overflowing_values_to_null(spark):
    vectors_df = table(
        spark,
        "vector array<float>",
        [([0.5, -0.0001, float("nan"), float("-inf"), None, 3e38],)],
    )
    assert vectors_df.select(quantize(F.col("vector"))).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
