"""Tests for source mixing, checked against iteratively computed reference targets."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tests.support import collect_rows
from vetload.llm.mixing import MixOptions, mix_sources, plan_mix

SCHEMA = "doc_id long, source string, text string"
RNG = random.Random(11)
# Sources are sorted by code point, nulls last.
DOC_COUNTS_BY_SOURCE = {
    "B": 1500,
    "a": 300,
    "b": 20,
    "silent": 5,
    "é": 150,
    "￮": 400,
    "😀": 90,
    None: 200,
}
DOC_SIZES = [
    (
        source,
        0 if source == "silent" else RNG.choice([7, int(RNG.lognormvariate(3, 1.2))]),
    )
    for source, count in DOC_COUNTS_BY_SOURCE.items()
    for _ in range(count)
]
ROWS = [
    (doc_id, source, "wörd\x0b" * size)
    for doc_id, (source, size) in enumerate(DOC_SIZES)
]


def reference_targets(sizes: Counter, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_every_source_is_within_one_document_of_its_target(spark):
    sizes = Counter()
    for source, size in DOC_SIZES:
        sizes[source] += size
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(DOC_COUNTS_BY_SOURCE)}
    )
    plan = plan_mix(table(spark, SCHEMA, ROWS), (1, 2, 3)).orderBy("doc_id").collect()

    assert [(row.source, row.size) for row in plan] == DOC_SIZES
    assert targets["b"] == 3 * sizes["b"] and targets["B"] < sizes["B"]
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        expected_copies = target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_plan_depends_on_seed_but_not_block_size_or_partitioning(spark):
    def collect_copy_counts(df, **options) -> list[tuple]:
        return collect_rows(
            plan_mix(df, (1, 2, 3), MixOptions(**options)), "doc_id", "copies"
        )

    docs = table(spark, SCHEMA, ROWS)
    assert (
        collect_copy_counts(docs.repartition(7), block_rows=20)
        == collect_copy_counts(docs)
        != collect_copy_counts(docs, seed=1)
    )


def test_handles_named_weights_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y"),
        (2, None, None),
        (3, "unwanted", "x " * 500_000),
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, rows), "Size", "draw", "place", "carried_0"
    )
    mixed_df = mix_sources(docs, {"a": 1, None: 1})
    assert mixed_df.columns == docs.columns
    assert collect_rows(mixed_df.groupBy("doc_id", "size").count()) == [
        (None, "extra", 3),
        (1, "extra", 6),
        (2, "extra", 3),
    ]
    assert collect_rows(plan_mix(docs, (1,)).where("doc_id = 3"), "size", "draw") == [
        (500_000, "extra")
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, SCHEMA, []), (1,)).collect() == []
