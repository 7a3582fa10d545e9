"""Convert raw documents to token sequences: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
folder with the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.llm.decontamination import decontaminate
from vetload.llm.mixing import mix_sources
from vetload.llm.near_duplicates import drop_near_duplicates
from vetload.llm.quality import filter_by_quality, train_quality
from vetload.llm.queries import SOURCE_WEIGHTS, read_labels, read_table, store_tokens
from vetload.llm.token_files import is_complete_dataset, read_documents
from vetload.sources.folders import Folder
from vetload.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null texts and texts without words."""
    return filter_by_quality(
        docs, train_quality(docs, read_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain a word 10-gram from a benchmark item, or the whole of a shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Copies keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files to ``folder``, or to a new shared folder, and return one row per document copy.

    If an interrupted run already left a complete dataset in ``folder``, it is read instead of rewritten.
    """
    return (
        read_documents(spark, folder)
        if folder and is_complete_dataset(spark, folder)
        else store_tokens(docs, folder)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage's output is written as Parquet under ``output``, or a new shared folder, and read back by the next stage.
    Outputs are published atomically, so a rerun with the same ``output`` resumes after the last completed stage.
    Token files are written to the ``tokens`` subfolder.
    """
    output_dir = Folder(spark, resolve_output_folder(spark, output, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_dir = output_dir / f"{stage_number}_{name}"
        if not stage_dir.exists():
            options = (
                {"folder": (output_dir / "tokens").path} if stage is encode else {}
            )
            with output_dir.draft() as staging_dir:
                stage(spark, docs, sf_dir, **options).write.mode("append").parquet(
                    staging_dir.path
                )
                staging_dir.publish_as(stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs
