"""Queries that run each operator with its production settings on a whole table from a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.llm.boilerplate import remove_boilerplate
from vetload.llm.decontamination import find_contamination
from vetload.llm.encoding import EncodingConfig
from vetload.llm.mixing import plan_mix
from vetload.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from vetload.llm.pivot_search import quantize, top_inner_products
from vetload.llm.quality import score_quality, train_quality
from vetload.llm.secret_scan import SECRET_PATTERNS, find_secrets
from vetload.llm.token_files import read_documents, write_token_files
from vetload.llm.toxicity import score_toxicity, train_toxicity
from vetload.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Assigned round-robin to the sources, in code point order.
SOURCE_WEIGHTS = (1, 2, 3)
# A line can appear in up to four sources through duplicate documents or by chance; notices and licences appear in more.
BOILERPLATE_SOURCES = 5
# A line shared by only two sources is indistinguishable from a duplicate document, even if there are no other sources.
MIN_BOILERPLATE_SOURCES = 3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_labels(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one column of the labels table as ``(doc_id, label)``."""
    return read_table(spark, source, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the documents' token ids to ``output``, or to a new shared folder, and return per-document metadata."""
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = resolve_output_folder(docs.sparkSession, output, "tokens")
    write_token_files(
        docs,
        folder,
        EncodingConfig.from_file(tokenizer_path, EOS_TOKEN_ID, by_word=True),
    )
    return read_documents(docs.sparkSession, folder)


def stored_tokens(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Store the corpus as token sequences, and return each document's location, length and checksum as read back."""
    return store_tokens(
        read_table(spark, source, "documents"), output, tokenizer_folder
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those matches, and the spans of all findings.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_table(spark, source, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether it is the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=4)
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by five or more sources, and return each document's text and number of removed lines.

    In a corpus of three or four sources, lines shared by all of them are removed.
    """
    docs = read_table(spark, source, "documents")
    n_sources = docs.agg(F.count_distinct("source")).first()[0]
    min_sites = max(MIN_BOILERPLATE_SOURCES, min(BOILERPLATE_SOURCES, n_sources))
    return remove_boilerplate(docs, min_sites=min_sites).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding, quantized to units of 1/1024."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors,
        vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity. The labels of a third of the ids are ``held_out`` to evaluate the classifier."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, source, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, read_labels(spark, source, "toxic").where(~held_out))
    )
    predicted = (F.col("toxicity") >= 0.7).cast("int")
    return scored_df.select(
        "doc_id",
        *named_columns(held_out=held_out, score="toxicity", predicted=predicted),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, and its source's size and target."""
    plan = plan_mix(read_table(spark, source, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, and whether it is ``kept``."""
    docs = read_table(spark, source, "documents")
    scored_df = score_quality(
        docs, train_quality(docs, read_labels(spark, source, "quality"))
    )
    return scored_df.selectExpr(
        "doc_id",
        "quality AS score",
        "quality >= 0.5 AS kept",
        "content_score",
        "metadata_score",
    )
