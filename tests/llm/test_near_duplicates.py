"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_rows
from vetload.llm import near_duplicates
from vetload.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
            if tokens
        }
        for tokens in token_lists
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def mutate_text(rng: random.Random, original: list[str], n_edits: int) -> str:
    mutated = list(original)
    for position in rng.sample(range(len(mutated)), n_edits):
        mutated[position] = f"new{rng.random()}"
    return " ".join(mutated)


def test_groups_match_brute_force_for_duplicates_chains_shared_passages_and_threshold_pairs(
    spark,
):
    rng = random.Random(5)
    original, passage, chain_words, long_doc = (
        words(rng, count) for count in (150, 60, 700, 100_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "two one",
        "É a",
        "é a",
        " ".join(long_doc),
        mutate_text(rng, long_doc, 99),
    ]
    texts += [mutate_text(rng, original, rng.randint(0, 6)) for _ in range(150)]
    texts += [" ".join(passage + words(rng, rng.randint(3, 25))) for _ in range(100)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    for n_extra_words in [20, 21] * 25:
        # With 20 extra words, the pair shares 80 of 100 shingles, which is exactly the Jaccard threshold.
        tokens = words(rng, 84 + n_extra_words)
        texts += [" ".join(tokens[:84]), " ".join(tokens)]
    rng.shuffle(texts)
    assert collect_rows(
        find_near_duplicate_groups(corpus(spark, texts), block_bytes=60_000)
    ) == reference_duplicate_groups(texts, 5)


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the document count of every tile passed to ``_merge``."""
    tile_sizes = []
    original_merge = near_duplicates._merge

    def merge_spy(assignments_df, *args):
        tile_sizes.extend(
            count
            for (count,) in assignments_df.groupBy("tile")
            .count()
            .select("count")
            .collect()
        )
        return original_merge(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_merge", merge_spy)
    return tile_sizes


def test_large_near_duplicate_group_is_split_without_all_pairs_comparison(
    spark, seated
):
    rng = random.Random(6)
    original = words(rng, 200)
    docs = corpus(
        spark, [mutate_text(rng, original, n_edits) for n_edits in [0, 1] * 1500]
    )
    assert (
        find_near_duplicate_groups(docs, block_bytes=100_000)
        .where("component_id = 0")
        .count()
        == 3000
    )
    assert max(seated) < 60 and sum(seated) < 1.1 * 1500


def test_variants_similar_only_to_original_avoid_all_pairs_comparison(spark, seated):
    rng = random.Random(7)
    original = words(rng, 200)
    docs = corpus(
        spark, [mutate_text(rng, original, n_edits) for n_edits in [4] * 1499 + [0]]
    )
    assert (
        find_near_duplicate_groups(docs, block_bytes=100_000)
        .where("component_id = 0")
        .count()
        == 1500
    )
    assert sum(seated) < 1.1 * 1500 and max(seated) < 60


def test_documents_sharing_only_a_long_passage_avoid_all_pairs_comparison(
    spark, seated
):
    rng = random.Random(8)
    passage = words(rng, 100)
    texts = [" ".join(passage + words(rng, rng.randint(16, 50))) for _ in range(1000)]
    texts += [f"{text} more" for text in texts[:500]]
    # Any two of these share 96 of 120 shingles, which is exactly the Jaccard threshold.
    texts += [
        " ".join(passage + [f"own{doc_index}-{position}" for position in range(12)])
        for doc_index in range(5)
    ]
    groups_df = find_near_duplicate_groups(corpus(spark, texts), block_bytes=100_000)
    assert collect_rows(groups_df, "doc_id", "component_id") == list(
        enumerate([*range(1000), *range(500), *[1500] * 5])
    )
    assert sum(seated) < 3 * 1500


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = "a b c d e f g"
    rows = [
        (4, text),
        (2, text.upper()),
        (2, text.upper()),
        (2, "a"),
        (None, "z"),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "kept",
        "component",
        "place",
        "n_shingles",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (2, text.upper()),
        (7, None),
        (8, None),
        (9, "other"),
    ]


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(corpus(spark, []))
    assert (groups_df.columns, groups_df.collect()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        [],
    )


def test_rejects_signature_too_short_for_false_negative_rate():
    assert SimilarityConfig().min_collisions == 36
    with pytest.raises(ValueError):
        SimilarityConfig(coordinates=4)
