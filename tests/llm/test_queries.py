"""Test the operators with their production settings, and the full pipeline, on the sample tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import (
    assert_same_table,
    data_folder,
    collect_rows,
    list_visible_files,
)
from vetload.crosscheck import load_sql
from vetload.llm import queries

SAMPLE_DIR = data_folder("sf0.01")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_reference_sql(name: str, **path_overrides: Path):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                str(path_overrides.get(view, f"{SAMPLE_DIR}/{view}.parquet"))
            ).create_view(view)
        return connection.sql(load_sql(name)).to_arrow_table()


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_groups",
        "texts_without_boilerplate",
        "nearest_vectors",
        "benchmark_overlap",
    ],
)
def test_query_matches_reference_sql(spark, name):
    assert_same_table(
        getattr(queries, name)(spark, SAMPLE_DIR).toArrow(), run_reference_sql(name)
    )


@pytest.mark.parametrize(
    "n_sources, spread, removed", [(20, 5, 5), (3, 3, 3), (2, 2, 0)]
)
def test_boilerplate_threshold_depends_on_source_count(
    spark, tmp_path, n_sources, spread, removed
):
    texts = [
        f"own {i}" + "\nquote" * (i < spread - 1) + "\nmenu" * (i < spread)
        for i in range(n_sources)
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, None, f"site {i}", None) for i, text in enumerate(texts)],
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    cleaned = queries.texts_without_boilerplate(spark, str(tmp_path)).toArrow()
    assert sum(cleaned["n_removed"].to_pylist()) == removed
    assert_same_table(
        cleaned,
        run_reference_sql(
            "texts_without_boilerplate", documents=tmp_path / "documents.parquet"
        ),
    )


def test_toxicity_is_predicted_for_held_out_documents(spark):
    scored_df = queries.toxicity_scores(spark, SAMPLE_DIR).join(
        queries.read_labels(spark, SAMPLE_DIR, "toxic"), "doc_id"
    )
    confusion = Counter(collect_rows(scored_df.where("held_out"), "label", "predicted"))
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.stored_tokens, "start:bigint,n_tokens:bigint,ids_crc32:bigint"),
        (
            queries.secret_findings,
            "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
        ),
        (
            queries.source_mix,
            "size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (queries.quality_scores, "score:double,kept:boolean"),
    ],
)
def test_query_has_one_row_per_document(spark, query, columns):
    result = query(spark, data_folder("sf0.001"))
    assert result.schema.simpleString().startswith(f"struct<doc_id:bigint,{columns}")
    documents = queries.read_table(spark, data_folder("sf0.001"), "documents")
    assert collect_rows(result, "doc_id") == collect_rows(documents, "doc_id")


def test_pipeline_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, stop_at
):
    with stop_at("4_mixing"):
        corpus_pipeline.run(spark, SAMPLE_DIR, str(tmp_path))
    files_before = sorted(tmp_path.glob("[1-9]_*/*"))
    output_df = corpus_pipeline.run(spark, SAMPLE_DIR, str(tmp_path))
    assert sorted(tmp_path.glob("[123]_*/*")) == files_before

    stages = [pq.read_table(folder) for folder in sorted(tmp_path.glob("[1-9]_*"))]
    assert all(
        stage.column_names == pq.read_schema(f"{SAMPLE_DIR}/documents.parquet").names
        for stage in stages[:4]
    )
    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )
    labels = pq.read_table(f"{SAMPLE_DIR}/labels.parquet").to_pylist()
    assert sum(
        filtered[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
    assert decontaminated < deduplicated < filtered and len(
        set(stages[1]["text"].to_pylist())
    ) == len(deduplicated)
    overlap = run_reference_sql(
        "benchmark_overlap", documents=tmp_path / "2_near_duplicates/*.parquet"
    ).to_pylist()
    assert set(decontaminated) == {
        row["doc_id"] for row in overlap if not row["contaminated"]
    }
    assert set(mixed) < set(decontaminated) and max(mixed.values()) in (2, 3)
    assert Counter(doc_id for (doc_id,) in collect_rows(output_df, "doc_id")) == mixed
    assert list_visible_files(tmp_path / "tokens") == ["manifest", "shards"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "quality",
        "kept",
        "n_hit",
        "size",
        "copies",
        "start",
    )
    result_df = stage(spark, docs, SAMPLE_DIR)
    empty_df = stage(spark, docs.limit(0), SAMPLE_DIR)
    assert len(result_df.collect()) <= 3 * len(rows) and empty_df.collect() == []
    assert result_df.dtypes == empty_df.dtypes and (
        result_df.dtypes == docs.dtypes or name == "token_files"
    )
