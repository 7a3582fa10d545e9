"""Tests for decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vetload.llm import decontamination
from vetload.llm.decontamination import decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which of these ten words comes last in this small question?"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    ngram_index, results = {}, []
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in enumerate(map(words_of, texts)):
        matched_positions, matched_item_ids = set(), set()
        for n in set(map(len, ngram_index)):
            for start in (
                i for i in range(len(words) - n + 1) if words[i : i + n] in ngram_index
            ):
                matched_positions.update(range(start, start + n))
                matched_item_ids |= ngram_index[words[start : start + n]]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(10)
    passages = [
        prose(rng, count) for count in (2, 3, 9, 10, 11, 25, 40, 40, 40, 40, 40, 40)
    ]
    items = [
        *enumerate(passages),
        (100, passages[6]),
        (100, passages[6]),
        (None, QUESTION),
        (7, None),
        (8, "?!"),
        (9, "😀"),
    ]
    texts = [*EDGE_CASE_TEXTS, QUESTION.upper(), prose(rng, 400_000) + passages[5]]
    texts += [
        " ".join(half) for half in (passages[3].split()[:5], passages[3].split()[5:])
    ]
    for _ in range(150):
        excerpts = [
            passage[rng.randrange(60) : rng.randrange(300)]
            for passage in rng.sample(passages, 3)
        ]
        texts.append(
            prose(rng, 5).join([rng.choice(passages), *excerpts]).replace(", ", " -- ")
        )
    result_df = find_contamination(
        corpus(spark, texts),
        table(spark, BENCHMARK_SCHEMA, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_contamination(texts, items)


def test_hash_collisions_cause_no_false_negatives_or_positives(monkeypatch):
    monkeypatch.setattr(
        "vetload.llm.words.Words.hashes",
        lambda words: np.zeros(len(words.codes), np.uint64),
    )
    benchmark_index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "b c"]}), 10
    )
    empty_lists = pa.array([[], []])
    _, n_hit, item_ids, _ = decontamination._scan_texts(
        SimpleNamespace(value=benchmark_index),
        [b"c b a", b"x b c"],
        empty_lists,
        empty_lists,
    )
    assert (n_hit, item_ids) == ([0, 2], [[], ["2"]])


def test_removes_only_contaminated_spans_or_documents(spark):
    rows = [
        (1, f"😀 Intro: {QUESTION} Über ({QUESTION})"),
        (2, "Clean, as it was"),
        (2, "Clean, as it was"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "n_hit", "spans"
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    spans_removed_df, docs_removed_df = (
        decontaminate(docs, benchmark, remove=mode) for mode in ("spans", "documents")
    )
    assert spans_removed_df.columns == docs_removed_df.columns == docs.columns
    assert collect_rows(spans_removed_df, "doc_id", "text") == [
        rows[3],
        (1, "😀 Intro: \n? Über (\n?)"),
        rows[1],
        rows[2],
    ]
    assert collect_rows(docs_removed_df, "doc_id", "n_hit") == [
        (None, "extra"),
        (2, "extra"),
        (2, "extra"),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_rows(
        find_contamination(corpus(spark, ["a b"]), table(spark, BENCHMARK_SCHEMA, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        decontaminate(
            corpus(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )
