"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vetload.operators.joins import join_group_aggregates


def find_one_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges ``(a, b)`` that connect the distinct strings one insertion, deletion or substitution apart.

    A pattern is a string with a wildcard replacing one character or inserted between two. Two strings are one edit
    apart if and only if they share a pattern, so each is linked to the lowest-digest string of each of its patterns.
    This gives the same connected components as all matching pairs, with a linear number of edges. A pattern matches
    at most one string per possible character, and only digests are shuffled, however long the strings are.
    """
    hashed = df.selectExpr(f"{column} AS text", f"unhex(md5({column})) AS digest")
    candidates = hashed.join(_find_candidates_by_half(hashed), "digest", "left_semi")
    # The wildcard follows the first ``kept`` characters and replaces the next ``skipped`` characters (0 or 1).
    positions = candidates.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS place"
    )
    patterns = positions.selectExpr(
        "*", "int(place div 2) AS kept", "place % 2 AS skipped"
    ).selectExpr(
        "digest",
        "kept",
        "unhex(md5(left(text, kept) || substring(text, kept + skipped + 1))) AS rest",
    )
    edges = patterns.selectExpr(
        "digest", "min(digest) OVER (PARTITION BY kept, rest) AS least"
    )
    edges = edges.where("digest <> least").distinct()
    a_lookup = hashed.toDF("a", "digest")
    b_lookup = hashed.toDF("b", "least")
    return edges.join(a_lookup, "digest").join(b_lookup, "least").select("a", "b")


def _find_candidates_by_half(hashed: DataFrame) -> DataFrame:
    """Return the digests of strings that share their first or last half with another, as one-edit matches must.

    Generating patterns is quadratic in string length, so this blocking step skips long notes that cannot match.
    """
    lengths = hashed.selectExpr(
        "*", "explode(array(length(text), length(text) - 1)) AS shorter"
    )
    half_hashes_sql = "xxhash64(shorter, 1, left(text, shorter div 2)), xxhash64(shorter, 2, right(text, shorter div 2))"
    halves = lengths.selectExpr("digest", f"explode(array({half_hashes_sql})) AS half")
    shared_halves = halves.groupBy("half").count().where("count > 1")
    return join_group_aggregates(halves, shared_halves, ["half"], "left_semi").select(
        "digest"
    )
