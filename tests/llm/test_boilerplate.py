"""Tests for boilerplate removal, checked against exact distinct-site counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table, with_conflicting_columns
from tests.support import sort_rows, get_physical_plan, collect_rows
from vetload.llm.boilerplate import remove_boilerplate, find_frequent_lines

SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_removes_only_lines_that_reach_min_sites(
    spark, monkeypatch, nothing_is_small, broadcast_rows
):
    monkeypatch.setattr("vetload.operators.joins.BROADCAST_LIMIT_ROWS", broadcast_rows)
    unique_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        ((1, "a", "menu\nown\n\nown\npair"), "own\n\nown\npair", 5, 1),
        ((2, "b", "pair\n menu\r\n\nmenu"), "pair\n", 4, 2),
        ((3, "c", "menu"), "", 1, 1),
        ((3, "c", "menu"), "", 1, 1),
        ((3, "c", "\nMenu\nmenu"), "\nMenu", 3, 1),
        ((None, None, "pair\nmenu"), "pair", 2, 1),
        ((5, "a", "own"), "own", 1, 0),
        ((6, "d", None), None, 0, 0),
        ((7, "d", ""), "", 1, 0),
        (
            (8, "a", "\nmenu\n".join(unique_lines)),
            "\n".join(unique_lines),
            59_999,
            29_999,
        ),
    ]
    docs = with_conflicting_columns(
        table(spark, SCHEMA, [row for row, *_ in cases]),
        "cut",
        "site",
        "text_hash",
        "N_Lines",
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    expected = sort_rows(
        (row[0], *expected_values, "extra") for row, *expected_values in cases
    )
    assert (
        collect_rows(cleaned_df, "doc_id", "text", "n_lines", "n_removed", "cut")
        == expected
    )
    assert "Python" not in get_physical_plan(cleaned_df) and (
        "Broadcast" in get_physical_plan(cleaned_df)
    ) == (broadcast_rows > 0)


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    occurrences_df = spark.range(1, 700).select(
        F.col("id").alias("digest"), F.explode(F.sequence(F.lit(1), "id")).alias("n")
    )
    lines_df = occurrences_df.select("digest", F.xxhash64("digest", "n").alias("site"))
    frequent_lines = collect_rows(
        find_frequent_lines(lines_df.union(lines_df), min_sites=200, precision=6)
    )
    assert [digest for digest, _, _ in frequent_lines] == list(range(200, 700))
    assert all(
        n_sites == digest for digest, n_sites, is_exact in frequent_lines if is_exact
    )
    assert frequent_lines[0][2] and not frequent_lines[-1][2]


def test_empty_input_returns_empty_output(spark):
    cleaned_df = remove_boilerplate(table(spark, SCHEMA, []))
    assert (cleaned_df.columns, cleaned_df.collect()) == (
        ["doc_id", "source", "text", "n_lines", "n_removed"],
        [],
    )
