"""Remove boilerplate lines shared by many sites, using only native Spark expressions.

Raw line frequency is a weak signal because a site can repeat its own content any number of times. Cookie notices,
licences and menus are instead detected by the number of distinct sites they appear on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import quoted
from vetload.llm.arrays import let, array_indices
from vetload.llm.corpus import with_struct_fields
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.workspace import materialize

_ADDED_COLUMNS = ("n_lines", "n_removed")
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are always kept. Boilerplate is
    removed from every document, including those with a null ``site``, which do not count toward ``min_sites``.

    Lines are shuffled only as digests. The texts are shuffled once, or not at all if few contain boilerplate.

    All rows are preserved, including duplicates and null IDs. Null text stays null and has zero lines, an empty
    string has one line, and a text whose lines are all removed becomes an empty string.
    """
    keyed_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(quoted(site)).alias("site"),
        F.struct(
            *(
                quoted(name)
                for name in docs.columns
                if name.lower() not in _ADDED_COLUMNS
            )
        ).alias("row"),
    )
    lines_df = materialize(_line_digests(keyed_df))
    frequent_df = materialize(
        find_frequent_lines(lines_df, min_sites=min_sites, precision=precision).select(
            "digest"
        )
    )
    boilerplate_df = lines_df.join(
        broadcast_if_few(frequent_df, frequent_df.count()), "digest", "left_semi"
    )
    removals_df = materialize(
        boilerplate_df.groupBy(_DOCUMENT_KEY).agg(
            F.collect_set("position").alias("cut")
        )
    )
    removal_count = removals_df.agg(F.sum(F.size("cut"))).first()[0] or 0

    joined_df = join_group_aggregates(
        keyed_df, broadcast_if_few(removals_df, removal_count), _DOCUMENT_KEY, "left"
    )
    cleaned_df = with_struct_fields(
        joined_df,
        _remove_lines(F.col("row.text"), F.col("cut")),
        ["text", *_ADDED_COLUMNS],
    )
    return cleaned_df.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*", *_ADDED_COLUMNS)


def find_frequent_lines(
    lines_df: DataFrame, *, min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Return ``digest, n_sites, exact`` for digests with at least ``min_sites`` sites, given ``(digest, site)`` rows.

    Each task pre-aggregates its rows into one HyperLogLog sketch per digest, with at most 2 ** ``precision``
    registers. The sketches are then merged, so a line that appears on every page causes no skew. Only digests whose
    estimate is close to the threshold are counted exactly, and those have few sites by definition.
    """
    lines_df = lines_df.select("digest", "site").dropna()
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**precision)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias(
        "n_sites"
    )
    candidates_df = materialize(
        lines_df.groupBy("digest")
        .agg(estimate)
        .where(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_df = candidates_df.where(~is_above_margin).select("digest")
    sites_df = lines_df.join(
        broadcast_if_few(borderline_df, borderline_df.count()), "digest", "left_semi"
    )
    exact_df = sites_df.groupBy("digest").agg(
        F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact")
    )
    estimated_df = candidates_df.where(is_above_margin).withColumn(
        "exact", F.lit(False)
    )
    return exact_df.where(F.col("n_sites") >= min_sites).unionByName(estimated_df)


def _line_digests(df: DataFrame) -> DataFrame:
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site")).alias("site")
    lines_df = df.select(
        *_DOCUMENT_KEY,
        site_hash,
        F.posexplode(F.split("row.text", "\n")).alias("position", "line"),
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(" \t\r\v\f"))).where(
        "line <> ''"
    )
    return trimmed_df.select(
        *_DOCUMENT_KEY, "site", "position", F.unhex(F.md5("line")).alias("digest")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` (nullable). Return a struct of the text, line count and removed line count."""

    def build_result(lines: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(array_indices(lines), positions), lambda index: lines[index]
        )
        counts = (
            F.coalesce(F.array_size(array), F.lit(0)).cast("long")
            for array in (lines, positions)
        )
        return F.struct(
            F.when(positions.isNull(), text).otherwise(
                F.array_join(remaining_lines, "\n")
            ),
            *counts,
        )

    return let(F.split(text, "\n"), build_result)
