"""Predict service classes from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.functions.text import canonical_name
from vetload.operators.joins import join_group_aggregates
from vetload.plans.archive.selection import open_archive
from vetload.plans.workload.rules import DEFAULT_RULES, UNCLASSIFIED, RuleSet, classify
from vetload.registry import job
from vetload.sources.tables import Source
from vetload.workspace import materialize

# Pseudo-count, in product names, that smooths each word's class distribution towards the class prior.
_SMOOTHING = 1.0


@job
def service_class_suggestion(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Predict a class from the words of each product name, to label unclassified services and find mislabelled ones.

    The model is naive Bayes, trained on the labelled names. Each name is scored with its own contribution
    subtracted from the model's counts, which gives exact leave-one-out predictions from a single fit.
    """
    classified = classify(open_archive(spark, source, "produto"), rules).where(
        "produto IS NOT NULL"
    )
    majority_class_aggs = named_columns(
        linhas="sum(count)",
        classificacao="min_by(classificacao, (-count, classificacao))",
    )
    products = (
        classified.groupBy("produto", "classificacao")
        .count()
        .groupBy("produto")
        .agg(*majority_class_aggs)
    )
    words = F.array_distinct(
        F.regexp_extract_all(canonical_name("produto"), F.lit(r"(\p{L}+)"))
    )
    tokenized = materialize(products.withColumn("words", words))

    labelled = tokenized.where(F.col("classificacao") != UNCLASSIFIED)
    class_counts = dict(sorted(labelled.groupBy("classificacao").count().collect()))
    if not class_counts:
        return tokenized.selectExpr(
            *products.columns,
            "string(NULL) AS classe_sugerida",
            "double(NULL) AS confianca",
        )

    classes = F.lit(list(class_counts))
    indexed = tokenized.withColumn(
        "label", F.array_position(classes, F.col("classificacao"))
    )
    scored = _leave_one_out_scores(indexed, list(class_counts.values())).withColumn(
        "best", F.array_max("scores")
    )
    prediction_cols = named_columns(
        classe_sugerida=F.try_element_at(
            classes, F.expr("int(array_position(scores, best))")
        ),
        confianca="try_divide(1, aggregate(scores, 0D, (total, score) -> total + coalesce(exp(score - best), 0)))",
    )
    return scored.select(*products.columns, *prediction_cols)


def _leave_one_out_scores(products: DataFrame, class_counts: list[int]) -> DataFrame:
    """Replace ``words`` with ``scores``: each class's unnormalised log posterior, or null if no other name has it.

    ``class_counts`` holds the number of names per class. ``label`` is the 1-based class index, or 0 if unlabelled.
    """
    passthrough_cols = [column for column in products.columns if column != "words"]
    occurrences = products.selectExpr(*passthrough_cols, "explode_outer(words) AS word")
    labels = range(1, len(class_counts) + 1)
    count_aggs = {f"uses_{label}": f"count_if(label = {label})" for label in labels}
    vocabulary = occurrences.groupBy("word").agg(
        *named_columns(uses="count_if(label > 0)", **count_aggs)
    )

    def build_score_sql(label: int) -> str:
        in_class = f"int(label = {label})"
        is_labelled = "int(label > 0)"
        prior = f"try_divide(nullif({class_counts[label - 1]} - {in_class}, 0), {sum(class_counts)} - {is_labelled})"
        word_posterior = f"(uses_{label} - {in_class} + {_SMOOTHING} * {prior}) / (uses - {is_labelled} + {_SMOOTHING})"
        # Sum as decimals so that the result does not depend on row order.
        return (
            f"ln({prior}) + sum(CAST(ln({word_posterior} / {prior}) AS decimal(18,12)))"
        )

    score_aggs = named_columns(
        scores=f"array({', '.join(map(build_score_sql, labels))})"
    )
    return (
        join_group_aggregates(occurrences, vocabulary, ["word"])
        .groupBy(*passthrough_cols)
        .agg(*score_aggs)
    )
