"""Group near-duplicate documents using an inverted-index join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. Each remaining document is indexed under every
(coordinate, value) pair of its signature, called a token here. Similar documents collide on many tokens, so they must
also collide within their *prefix*, their few rarest tokens. Only these short posting lists are merged; the long ones
are skipped and probed only for candidates (Li, Lu and Lu, ICDE 2008). Pairs with enough collisions are verified
against their full shingle sets.

Posting lists are merged within *tiles* of one or two size-bounded blocks of documents, and a tile emits no more edges
than it has documents. Two passes keep the cost of a near-duplicate group linear in its size:

1. Documents with the same *hub*, the most typical document on their posting lists, share a block. If they need
   several blocks, the hub is replicated to each, and one representative of each resulting group advances to another
   round. This connects most of a group.
2. If a posting list still has documents that are neither connected nor compared, the blocks holding its minority
   labels are paired with all of its blocks. The majority is never compared with itself again. Neither are documents
   with too much unique text to match each other, such as those that only share a common passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns, quoted
from vetload.llm.corpus import with_text_fields
from vetload.llm.words import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)
from vetload.operators.components import with_connected_component
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.workspace import materialize_with_count

# A token is a signature value with its coordinate in the lowest byte.
_COORDINATE_MASK = 0xFF
# Per-document overhead in a block, in addition to its text; this also bounds the number of documents per block.
_DOCUMENT_BYTES = 2048
# If a posting list fills at most this fraction of a block, its documents stay colocated when their family is split.
_SUBCLUSTER_SHARE = 1 / 8
# Rows per task for DataFrames with a signature or text column.
_WIDE_ROWS = 20_000

_Counts = Column | np.ndarray | int


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``similarity``.
    A pair exactly at the threshold is missed for having too few collisions with probability below ``miss_rate``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.coordinates < _COORDINATE_MASK
            and self.shingle_words > 0
            and self.min_collisions > 0
        ):
            raise ValueError(f"No signature can find the pairs of {self}")

    @cached_property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def _limit(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()

    def reached(
        self, intersection_size: _Counts, total_size: _Counts
    ) -> Column | np.ndarray | bool:
        """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold, in exact arithmetic."""
        return (
            intersection_size * self._limit[1]
            >= (total_size - intersection_size) * self._limit[0]
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document with the columns ``doc_id, n_shingles, component_id, kept``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width forms a
    single shingle. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id count as one
    document, represented by the text with the most shingles. Rows with a null id are dropped.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(
        "doc_id IS NOT NULL"
    )
    sketch_schema = "n_shingles long, fingerprint binary, signature array<long>"
    sketches = with_text_fields(
        texts, sketch_schema, partial(_compute_signatures, likeness)
    )
    largest_sketch = F.max(
        F.struct("n_shingles", "text_hash", "fingerprint", "signature")
    ).alias("sketch")
    sketches, _ = materialize_with_count(
        sketches.groupBy("doc_id").agg(largest_sketch).select("doc_id", "sketch.*"),
        _WIDE_ROWS,
    )
    canonical_doc = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("original")
    unique_docs = (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(canonical_doc)
        .select("fingerprint", "original.*")
    )
    unique_docs, _ = materialize_with_count(unique_docs, _WIDE_ROWS)

    candidates = _find_candidates(unique_docs, texts, likeness)
    label_map = _merge_around_hubs(candidates, likeness, block_bytes).toDF(
        "doc_id", "label"
    )
    labeled = (
        candidates.drop("text")
        .join(label_map, "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
    )
    labeled, _ = materialize_with_count(labeled, _WIDE_ROWS)
    postings = _with_close_flag(
        _unresolved_postings(_prefix_postings(labeled, likeness)),
        candidates,
        likeness,
        block_bytes,
    )
    edges = _merge(_assign_remaining_tiles(postings, block_bytes), candidates, likeness)
    components, _ = materialize_with_count(
        with_connected_component(labeled.select("doc_id", "label"), "label", edges)
    )
    component_ids = components.groupBy("component").agg(
        *named_columns(component_id="min(doc_id)")
    )
    groups = join_group_aggregates(components, component_ids, ["component"]).selectExpr(
        "doc_id AS original", "component_id"
    )

    all_docs = sketches.join(
        unique_docs.selectExpr("fingerprint", "doc_id AS original"),
        "fingerprint",
        "left",
    )
    docs_with_groups = all_docs.withColumn(
        "original", F.coalesce("original", "doc_id")
    ).join(groups, "original", "left")
    component = F.coalesce("component_id", "original")
    return docs_with_groups.select(
        "doc_id",
        "n_shingles",
        *named_columns(component_id=component, kept=component == F.col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig(), **options: int
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    The row with the smallest id is kept. If several rows have that id, the one with the longest text is kept.
    """
    kept_ids = (
        find_near_duplicate_groups(docs, likeness, **options)
        .where("kept")
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("row")
    ).join(kept_ids, "doc_id", "left_semi")
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length("row.text").desc(), F.xxhash64("row.text")
    )
    return (
        rows.withColumn("place", F.row_number().over(longest_first))
        .where("place = 1")
        .select("row.*")
    )


def _find_candidates(
    unique_docs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return documents that share enough tokens with others, with their text and shared ``tokens``, rarest first."""
    postings = unique_docs.select("doc_id", F.explode("signature").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(*named_columns(length="count(*)"))
        .where("length > 1")
    )
    token_aggs = named_columns(
        tokens="sort_array(collect_list(struct(length, token))).token",
        typicality="sum(length)",
    )
    doc_tokens = (
        join_group_aggregates(postings, token_counts, ["token"])
        .groupBy("doc_id")
        .agg(*token_aggs)
    )
    doc_tokens = doc_tokens.where(F.size("tokens") >= likeness.min_collisions)
    join_keys = ["doc_id", "text_hash"]
    doc_tokens, count = materialize_with_count(
        doc_tokens.join(unique_docs.select(*join_keys, "n_shingles"), "doc_id"),
        _WIDE_ROWS,
    )

    candidate_texts = texts.join(
        broadcast_if_few(doc_tokens.select(join_keys), count), join_keys, "left_semi"
    )
    candidates = doc_tokens.drop("text_hash").join(
        candidate_texts.groupBy("doc_id").agg(*named_columns(text="first(text)")),
        "doc_id",
    )
    weight = F.octet_length("text").cast("long") + _DOCUMENT_BYTES
    return materialize_with_count(candidates.withColumn("weight", weight), _WIDE_ROWS)[
        0
    ]


def _prefix_postings(suspects: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    prefix = F.slice("tokens", 1, F.size("tokens") - likeness.min_collisions + 1)
    return suspects.withColumn("token", F.explode(prefix)).drop("tokens", "text")


def _assign_blocks(members: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add ``block``, colocating each ``family`` unless its total ``weight`` requires splitting it into ``parts``.

    Documents with the same ``kin`` stay colocated even then. Also returns the total block count of the split families.
    """
    members, _ = materialize_with_count(members)
    family_parts = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("parts")
    )
    oversized, num_oversized = materialize_with_count(family_parts.where("parts > 1"))
    members_with_parts = members.join(
        broadcast_if_few(oversized, num_oversized), "family", "left"
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("kin"), F.col("parts")))
    return (
        members_with_parts.withColumn("block", block),
        num_oversized and oversized.agg(F.sum("parts")).first()[0],
    )


def _merge_around_hubs(
    suspects: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Run the first pass and return edges from documents directly to their group's current representative."""

    def merge_blocks(members: DataFrame) -> DataFrame:
        # Replicate the hub to each block, since documents similar to their hub need not be similar to each other.
        hub_replicas = (
            members.where("parts > 1")
            .selectExpr("block", "family AS doc_id")
            .distinct()
        )
        assignments = (
            members.where("parts IS NULL OR doc_id <> family")
            .select("block", "doc_id")
            .union(hub_replicas)
        )
        assignments = assignments.selectExpr(
            "block AS tile", "block", "doc_id", "doc_id AS label"
        )
        return materialize_with_count(_merge(assignments, suspects, likeness))[0]

    postings = _prefix_postings(suspects, likeness)
    hubs = postings.groupBy("token").agg(
        *named_columns(hub="max(struct(typicality, doc_id))", list_weight="sum(weight)")
    )
    subcluster_hub = F.max(
        F.when(F.col("list_weight") <= _SUBCLUSTER_SHARE * block_bytes, F.col("hub"))
    )
    family_aggs = named_columns(
        family="max(hub).doc_id",
        kin=F.coalesce(subcluster_hub.doc_id, "doc_id"),
        weight="max(weight)",
    )
    members, num_parts = _assign_blocks(
        join_group_aggregates(postings, hubs, ["token"])
        .groupBy("doc_id")
        .agg(*family_aggs),
        block_bytes,
    )
    label_map = merge_blocks(members)
    while num_parts:
        representatives = members.where("parts > 1").join(
            label_map.selectExpr("label AS doc_id"), "doc_id", "left_anti"
        )
        members, next_num_parts = _assign_blocks(
            representatives.drop("parts", "block"), block_bytes
        )
        if 2 * next_num_parts > num_parts:
            break
        edges = merge_blocks(members)
        num_parts = next_num_parts
        chained_edges = label_map.join(edges.toDF("into", "onwards"), "into", "left")
        label_map = chained_edges.selectExpr(
            "label", "coalesce(onwards, `into`) AS `into`"
        ).union(edges)
    return label_map


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the posting lists with more than one label, adding each list's ``majority`` and ``minority_weight``."""
    postings = postings.select("token", "doc_id", "label", "weight", "n_shingles")
    label_stats = postings.groupBy("token", "label").agg(
        *named_columns(members="count(*)", weight="sum(weight)")
    )
    majority = F.max(F.struct("members", "label", "weight"))
    token_stats = label_stats.groupBy("token").agg(
        *named_columns(
            majority=majority, minority_weight=F.sum("weight") - majority.weight
        )
    )
    return materialize_with_count(
        join_group_aggregates(
            postings, token_stats.where("minority_weight > 0"), ["token"]
        )
    )[0]


def _with_close_flag(
    postings: DataFrame,
    suspects: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Add a ``close`` flag that is true for at least one of any two matching documents with different labels.

    The exclusive shingles of both documents are in their union but not in their intersection. The document with fewer
    would therefore also meet the threshold against one with equally many, which is the definition of ``close``.
    Exclusive shingles are counted only among the labels on posting lists whose minority exceeds one block; all other
    documents are assumed to be close.
    """
    oversized = postings.where(F.col("minority_weight") > block_bytes)
    if not oversized.count():
        return postings.withColumn("close", F.lit(True))
    members = (
        postings.select("doc_id", "label")
        .distinct()
        .join(oversized.select("label").distinct(), "label")
    )
    exclusive_counts, num_labels = materialize_with_count(
        _count_exclusive_shingles(members, suspects, likeness)
    )
    postings = postings.join(
        broadcast_if_few(exclusive_counts, num_labels), "label", "left"
    )
    n_shingles = F.col("n_shingles")
    return postings.withColumn(
        "close",
        likeness.reached(n_shingles - F.coalesce("own", F.lit(0)), 2 * n_shingles),
    )


def _count_exclusive_shingles(
    members: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Count, as ``own``, the shingles that occur in all of a label's ``members`` and in no other label's members."""

    def extract_shingles(texts: list[bytes]) -> tuple:
        return (
            [
                shingle_set.view(np.int64)
                for shingle_set in _shingle_sets(texts, likeness.shingle_words)
            ],
        )

    texts = members.join(suspects.select("doc_id", "text"), "doc_id")
    shingles = with_text_fields(
        texts, "shingles array<long>", extract_shingles
    ).withColumn("shingle", F.explode("shingles"))
    shingle_stats = shingles.groupBy("shingle").agg(
        *named_columns(low="min(label)", high="max(label)", members="count(*)")
    )
    exclusive_counts = (
        shingle_stats.where("low = high")
        .groupBy(F.col("low").alias("label"), "members")
        .agg(*named_columns(own="count(*)"))
    )
    label_sizes = members.groupBy("label").agg(*named_columns(members="count(*)"))
    return exclusive_counts.join(label_sizes, ["label", "members"], "left_semi").select(
        "label", "own"
    )


def _assign_remaining_tiles(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Assign documents to tiles for the second pass.

    Two documents on the same posting list with different labels share a tile if either is ``close``.
    """
    # Give a large group its own blocks, separate from minority documents on its lists; likewise for close documents.
    family_expr = (
        "xxhash64(max(majority).label, max(majority).label = label, min(close))"
    )
    family_aggs = named_columns(family=family_expr, kin="doc_id", weight="max(weight)")
    members, _ = _assign_blocks(
        postings.groupBy("doc_id", "label").agg(*family_aggs), block_bytes
    )
    blocks = postings.join(members.select("doc_id", "block"), "doc_id").groupBy(
        "token", "block"
    )
    flag_aggs = named_columns(
        has_minority="max(label <> majority.label)", has_close="max(close)"
    )
    blocks, _ = materialize_with_count(blocks.agg(*flag_aggs))

    def pair_blocks(left_blocks: DataFrame, right_filter: str) -> DataFrame:
        return left_blocks.join(
            blocks.where(right_filter).selectExpr("token", "block AS other"), "token"
        )

    block_pairs = pair_blocks(blocks, "has_minority AND has_close")
    block_pairs = block_pairs.union(
        pair_blocks(blocks.where("has_close"), "has_minority AND NOT has_close")
    )
    tiles = block_pairs.select(
        F.array_distinct(F.sort_array(F.array("block", "other"))).alias("tile")
    ).distinct()
    return tiles.withColumn("block", F.explode("tile")).join(
        members.select("block", "doc_id", "label"), "block"
    )


def _merge(
    seats: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges ``(label, into)`` with the same connectivity as the verified pairs in each tile.

    ``seats`` holds the tile assignments as ``(tile, block, doc_id, label)``.
    """
    id_type = suspects.schema["doc_id"].dataType.simpleString()
    tiles = seats.join(suspects, "doc_id").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _merge_tile(likeness, tile), f"label {id_type}, `into` {id_type}"
    )


def _merge_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("typicality", "descending"), ("doc_id", "descending")])
    _, first_indices, inverse = np.unique(
        tile["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    candidates = dict(
        _find_collisions(
            likeness, tile["tokens"].combine_chunks(), tile["block"].to_numpy(), roots
        )
    )
    is_candidate = np.zeros(len(roots), bool)
    for doc, neighbors in candidates.items():
        is_candidate[doc] = is_candidate[neighbors] = True

    texts = (
        pc.if_else(is_candidate, tile["text"], "").cast(pa.large_binary()).to_pylist()
    )
    shingle_sets = _shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    # Shingles unique to one document of the tile are in no intersection. Without them, set sizes bound the overlap.
    all_shingles = np.sort(np.concatenate(shingle_sets))
    shared_shingles = distinct(all_shingles[1:][all_shingles[1:] == all_shingles[:-1]])
    shingle_sets = [
        shingle_set[_isin_sorted(shingle_set, shared_shingles)]
        for shingle_set in shingle_sets
    ]
    max_overlaps = np.array([len(shingle_set) for shingle_set in shingle_sets])

    for doc, neighbors in candidates.items():
        can_match = likeness.reached(
            np.minimum(max_overlaps[neighbors], max_overlaps[doc]),
            sizes[neighbors] + sizes[doc],
        )
        neighbors = neighbors[can_match & (roots[neighbors] != roots[doc])]
        while len(neighbors):
            neighbor, neighbors = neighbors[0], neighbors[1:]
            if likeness.reached(
                np.count_nonzero(
                    _isin_sorted(shingle_sets[doc], shingle_sets[neighbor])
                ),
                sizes[doc] + sizes[neighbor],
            ):
                new_root, old_root = sorted((roots[doc], roots[neighbor]))
                roots[roots == old_root] = new_root
                neighbors = neighbors[roots[neighbors] != new_root]
    relabeled = first_indices[roots[first_indices] != first_indices]
    return pa.table(
        {
            "label": tile["label"].take(relabeled),
            "into": tile["label"].take(roots[relabeled]),
        }
    )


def _find_collisions(
    likeness: SimilarityConfig,
    tokens: pa.ListArray,
    blocks: np.ndarray,
    groups: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Run the inverted-index join within a tile.

    Yields documents along with those from other groups that have enough collisions, most collisions first. With two
    blocks, the smaller probes the larger. With a single block, each document probes the preceding ones.
    """
    doc_indices = tokens.value_parent_indices().to_numpy()
    values = tokens.flatten().to_numpy()
    signatures = np.full((len(tokens), likeness.coordinates), -1)
    signatures[doc_indices, values & _COORDINATE_MASK] = values
    lengths = tokens.value_lengths().to_numpy()
    prefix_lengths = lengths - likeness.min_collisions + 1
    prefixes = concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
    offsets = lengths_to_offsets(prefix_lengths)
    postings = prefixes[np.argsort(values[prefixes])]
    starts, ends = (
        np.searchsorted(values[postings], values[prefixes], side)
        for side in ("left", "right")
    )
    posting_docs = doc_indices[postings]

    probe_side = blocks == min(
        distinct(blocks), key=lambda block: np.count_nonzero(blocks == block)
    )
    build_side = ~probe_side
    is_self_join = probe_side.all()
    for doc in np.flatnonzero(probe_side):
        doc_prefix = slice(offsets[doc], offsets[doc + 1])
        shares_prefix = np.zeros(len(blocks), bool)
        shares_prefix[
            posting_docs[
                concat_ranges(starts[doc_prefix], ends[doc_prefix] - starts[doc_prefix])
            ]
        ] = True
        neighbors = np.flatnonzero(shares_prefix & build_side & (groups != groups[doc]))
        collisions = np.count_nonzero(
            (signatures[neighbors] == signatures[doc]) & (signatures[doc] != -1), axis=1
        )
        if num_candidates := np.count_nonzero(collisions >= likeness.min_collisions):
            yield doc, neighbors[
                np.argsort(-collisions, kind="stable")[:num_candidates]
            ]
        build_side[doc] = is_self_join


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return window_hashes(hashes[start:end], end - start)
        return distinct(shingles[start : end - width + 1])

    return [get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())]


def _compute_signatures(likeness: SimilarityConfig, texts: list[bytes]) -> tuple:
    """Return each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature as tokens."""
    shingle_sets = _shingle_sets(texts, likeness.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    shingles ^= shingles >> np.uint64(32)
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    permuted = np.empty_like(shingles)
    signatures = np.zeros((len(texts), likeness.coordinates), np.uint64)
    for coordinate in range(likeness.coordinates):
        np.multiply(
            shingles,
            np.uint64(xxhash.xxh3_64_intdigest(bytes([coordinate])) | 1),
            out=permuted,
        )
        signatures[non_empty, coordinate] = np.minimum.reduceat(permuted, starts)
    tokens = signatures.view(np.int64) & ~_COORDINATE_MASK | np.arange(
        likeness.coordinates
    )
    return (
        sizes,
        [xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in shingle_sets],
        list(tokens),
    )
