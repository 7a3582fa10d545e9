"""Exact top-k search by inner product, using a pivot-distance index (iDistance; Jagadish et al., TODS 2005).

Every vector is keyed by its nearest pivot and its distance to that pivot. In key order, the vectors form annuli around
the pivots. The triangle inequality gives a lower bound on the distance from a query to any vector in an annulus, and
since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, that gives an upper bound on the score. A query scans the annuli in descending
order of upper bound, and stops at the first whose bound is below its k-th best score.

The index is partitioned into cells of bounded size. A task holds one cell in memory at a time and streams the queries
in batches. A query first probes one cell of its nearest pivot; the k-th best score there is used to prune the cells
searched in the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetload.llm.corpus import bounded_sample, with_struct_fields
from vetload.llm.words import distinct, lengths_to_offsets
from vetload.operators.frames import empty_dataframe
from vetload.workspace import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score long"
# Squared norms stay below this, so every score fits into 64 bits.
_MAX_MAGNITUDE = 2**62
_ROWS_PER_ANNULUS = 512
_KMEANS_ITERATIONS = 5


class _ShellBounds(NamedTuple):
    """Bounds for each shell of vectors: its pivot, the min and max distance to that pivot, and the max norm."""

    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    def ceilings(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and shell, with a margin for rounding error."""
        norms = _norms(queries)[:, None]
        distances = _pairwise_distances(queries, pivots)[:, self.pivot]
        min_distances = np.maximum(
            0, np.maximum(distances - self.far, self.near - distances)
        )
        squared_norms = norms**2 + self.norm**2
        return (
            np.minimum((squared_norms - min_distances**2) / 2, norms * self.norm)
            + 1e-6 * (squared_norms + distances**2)
            + 1
        )


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and out-of-range components become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < _MAX_MAGNITUDE, F.floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    max_pivots: int = 512,
    sample_rows: int = 16_384,
    cell_components: int = 4 << 20,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, as ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``queries`` has ``query_id`` and ``vector``. A
    query never matches the vector with its own id. Scores are exact, and ties go to the smaller id. The pivots are
    fitted on at most ``sample_rows`` vectors, which affects only speed: every vector is indexed. A cell holds at most
    about ``cell_components`` values, even under heavy skew, such as when a third of all vectors are identical.

    A row is dropped if its id, its vector or a component is null, or if its norm is 2 ** 31 or more. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are padded with zeros. If a query has fewer than
    ``k`` candidates, all of them are returned.
    """
    spark = vectors.sparkSession
    vectors = materialize(_clean_vectors(vectors, "vec_id"))
    queries = materialize(_clean_vectors(queries, "query_id"))
    count, dim = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    if not count:
        return empty_dataframe(
            spark, "query_id long, rank int, vec_id long, score long"
        )
    sample = _to_matrix(
        bounded_sample(vectors, sample_rows, "id").toArrow()["vector"].combine_chunks(),
        dim,
    )
    pivots = _kmeans(sample, min(max_pivots, count // _ROWS_PER_ANNULUS + 1))

    index = materialize(_assign_pivots(vectors, pivots))
    pivot_stats = (
        index.groupBy("pivot")
        .agg(F.min("distance"), F.max("distance"), F.max("norm"), F.count("*"))
        .toArrow()
    )
    *pivot_bounds, pivot_sizes = (column.to_numpy() for column in pivot_stats.columns)
    pivot_bounds = _ShellBounds(*pivot_bounds)
    rows_per_cell = max(
        1,
        min(
            cell_components // dim,
            max(count // spark.sparkContext.defaultParallelism, 1024),
        ),
    )
    layout = _CellLayout(
        lengths_to_offsets(
            np.bincount(pivot_bounds.pivot, pivot_sizes, len(pivots)).astype(np.int64)
        ),
        rows_per_cell,
    )
    search = partial(_search, index.withColumn("cell", layout.of_row()), pivots, k)

    queries = queries.withColumns(
        {"vector": F.slice("vector", 1, dim), "floor": F.lit(-_MAX_MAGNITUDE)}
    )
    initial_hits = search(
        _assign_pivots(queries, pivots).withColumn("cell", layout.of_row())
    )
    kth_scores = initial_hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    queries = queries.join(kth_scores, "id", "left").withColumn(
        "floor", F.coalesce("kth", "floor")
    )
    candidates_udf = F.arrow_udf(
        lambda vector, min_score: _find_candidate_pivots(
            pivot_bounds, pivots, vector, min_score
        ),
        "array<int>",
    )
    hits = search(
        queries.withColumn("pivots", candidates_udf("vector", "floor")).withColumn(
            "cell", layout.of_pivots()
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class _CellLayout:
    """Partitions the vectors, ordered by pivot, into even cells. Small pivots share a cell; large ones span several."""

    def __init__(self, pivot_offsets: np.ndarray, rows_per_cell: int):
        self._starts = F.lit(pivot_offsets)
        self._rows = rows_per_cell

    def _cell(self, position: Column) -> Column:
        return F.floor(position / self._rows)

    def of_row(self) -> Column:
        start = self._starts[F.col("pivot")]
        end = self._starts[F.col("pivot") + 1]
        return self._cell(
            start + F.pmod(F.xxhash64("id"), F.greatest(end - start, F.lit(1)))
        )

    def of_pivots(self) -> Column:
        def get_cell_range(pivot: Column) -> Column:
            return F.sequence(
                self._cell(self._starts[pivot]), self._cell(self._starts[pivot + 1] - 1)
            )

        return F.explode(
            F.array_distinct(F.flatten(F.transform("pivots", get_cell_range)))
        )


def _clean_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.where(F.col("id").isNotNull() & (squared_norm < _MAX_MAGNITUDE))
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _assign_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_index_key(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, pivots.shape[1])
        distances = _pairwise_distances(points, pivots)
        columns = [
            distances.argmin(axis=1).astype(np.int32),
            distances.min(axis=1),
            _norms(points),
        ]
        return pa.StructArray.from_arrays(columns, field_names)

    field_names = ["pivot", "distance", "norm"]
    return with_struct_fields(
        df,
        F.arrow_udf(compute_index_key, "pivot int, distance double, norm double")(
            "vector"
        ),
        field_names,
    )


def _find_candidate_pivots(
    bounds: _ShellBounds, pivots: np.ndarray, vectors: pa.Array, min_scores: pa.Array
) -> pa.Array:
    """Return, for each query, the pivots whose score upper bound is at least the query's minimum score."""
    is_candidate = (
        bounds.ceilings(_to_matrix(vectors, pivots.shape[1]), pivots)
        >= min_scores.to_numpy()[:, None]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_candidate.sum(axis=1)),
        bounds.pivot[is_candidate.nonzero()[1]],
    )


def _search(
    index: DataFrame, pivots: np.ndarray, k: int, visits: DataFrame
) -> DataFrame:
    """Return the top ``k`` hits for each (query, cell) pair in ``visits``, excluding scores below its ``floor``."""
    combined_df = index.unionByName(
        visits.select("cell", "id", "vector", "floor"), allowMissingColumns=True
    )
    # Within each cell, sort the indexed vectors first, in key order, followed by the queries.
    combined_df = combined_df.withColumn(
        "run", 2 * F.col("cell") + F.col("floor").isNotNull().cast("int")
    )
    sorted_df = combined_df.repartition("cell").sortWithinPartitions(
        "run", "pivot", "distance"
    )
    return sorted_df.mapInArrow(partial(_search_cells, pivots, k), _HITS_SCHEMA)


def _search_cells(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_by_run() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs, starts = np.unique(batch["run"].to_numpy(), return_index=True)
            for run, (start, end) in zip(runs, pairwise([*starts, batch.num_rows])):
                yield run, batch.slice(start, end - start)

    loaded_run, cell_index = None, None
    for run, chunks in groupby(split_by_run(), itemgetter(0)):
        if run % 2 == 0:
            loaded_run, cell_index = run, _CellIndex(
                pa.concat_batches([chunk for _, chunk in chunks]), pivots
            )
        elif run - 1 == loaded_run:
            yield from (cell_index.search(chunk, k) for _, chunk in chunks)


class _CellIndex:
    """In-memory index of the vectors in one cell."""

    def __init__(self, batch: pa.RecordBatch, pivots: np.ndarray):
        self._ids = batch["id"].to_numpy()
        self._vectors = _to_matrix(batch["vector"], pivots.shape[1])
        pivot_ids, first_rows, pivot_idx = np.unique(
            batch["pivot"].to_numpy(), return_index=True, return_inverse=True
        )
        starts = np.flatnonzero(
            (np.arange(len(pivot_idx)) - first_rows[pivot_idx]) % _ROWS_PER_ANNULUS == 0
        )
        max_distance, max_norm = (
            np.maximum.reduceat(batch[name].to_numpy(), starts)
            for name in ("distance", "norm")
        )
        self._pivots = pivots[pivot_ids]
        self._bounds = np.append(starts, len(pivot_idx))
        self._shells = _ShellBounds(
            pivot_idx[starts],
            batch["distance"].to_numpy()[starts],
            max_distance,
            max_norm,
        )

    def search(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_ids = query_batch["id"].to_numpy()
        min_scores = query_batch["floor"].to_numpy().copy()
        queries = _to_matrix(query_batch["vector"], self._pivots.shape[1])
        # Doubles multiply much faster than integers, and are exact up to 2 ** 53.
        dtype = (
            np.float64
            if _norms(queries).max() * self._shells.norm.max() < 2**52
            else np.int64
        )
        upper_bounds = self._shells.ceilings(queries, self._pivots)
        top_hits = np.empty((3, 0), np.int64)
        for next_annuli in np.argsort(-upper_bounds, axis=1).T:
            is_active = (
                upper_bounds[np.arange(len(query_ids)), next_annuli] >= min_scores
            )
            if not is_active.any():
                break
            candidates = [top_hits]
            for annulus in distinct(next_annuli[is_active]):
                query_idx = np.flatnonzero(is_active & (next_annuli == annulus))
                annulus_rows = slice(*self._bounds[annulus : annulus + 2])
                scores = np.matmul(
                    queries[query_idx], self._vectors[annulus_rows].T, dtype=dtype
                ).astype(np.int64)
                rows, columns = np.nonzero(
                    (scores >= min_scores[query_idx, None])
                    & (self._ids[annulus_rows] != query_ids[query_idx, None])
                )
                candidates.append(
                    np.stack(
                        [
                            query_idx[rows],
                            self._ids[annulus_rows][columns],
                            scores[rows, columns],
                        ]
                    )
                )
            top_hits, ranks = _top_k_hits(np.concatenate(candidates, axis=1), k)
            min_scores[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
        return pa.record_batch(
            {
                "query_id": query_ids[top_hits[0]],
                "vec_id": top_hits[1],
                "score": top_hits[2],
            }
        )


def _top_k_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and their 1-based ranks. Each column of ``hits`` is (query, id, score)."""
    hits = hits[:, np.lexsort([hits[1], -hits[2], hits[0]])]
    ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks <= k], ranks[ranks <= k]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _norms(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points, axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _norms(points)[:, None] ** 2 + _norms(pivots) ** 2 - 2 * (points @ pivots.T)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with Lloyd's algorithm, initialized from the first ``count`` rows of an already shuffled sample."""
    pivots = sample[:count].astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in distinct(assignments)
            ]
        )
    return pivots
