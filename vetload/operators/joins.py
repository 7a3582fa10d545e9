"""Join helpers for small tables, null keys and skewed keys.

Every broadcast hint in the library is applied here, after a size check. Above the limits the join falls back to
a shuffle, and adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import quoted
from vetload.workspace import materialize

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 500_000
FILTER_BLOCKS = 200_000

_CHECKSUM_BLOCK_BITS = 12


def is_broadcastable(*tables: DataFrame) -> bool:
    """Return whether the tables' total size is known and within the broadcast limit. Does not trigger a job."""
    sizes = (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for table in tables
    )
    return sum(map(int, sizes)) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, *source_tables: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are within the size limit.

    Spark estimates the size of a join as the product of its inputs, even for a lookup by key. For a joined
    DataFrame, pass its ``source_tables`` to check their sizes instead.
    """
    return F.broadcast(df) if is_broadcastable(*source_tables or [df]) else df


def broadcast_if_few(df: DataFrame, entry_count: int) -> DataFrame:
    """Add a broadcast hint if ``entry_count`` is within the row limit. Assumes a few numeric values per entry."""
    return F.broadcast(df) if entry_count <= BROADCAST_LIMIT_ROWS else df


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a large table ``right``, unique on ``key``, to ``left``, where the join key is often null.

    A plain join would send all null keys to one task. Here they are salted with a hash of ``salt_cols`` and still
    match nothing.
    """
    salted_key = f"coalesce({key}, xxhash64({', '.join(salt_cols)}))"
    join_condition = F.expr(f"{salted_key} = _looked_up AND {key} IS NOT NULL")
    return left.join(
        right.withColumnRenamed(key, "_looked_up"), join_condition, "left"
    ).drop("_looked_up")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates. The join is null-safe, matching how ``groupBy`` treats null keys.

    Both sides are reshuffled for this join, which lets adaptive query execution split skewed groups.
    """
    aliases = {key: f"_group_{position}" for position, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(
        aggregates.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def prefilter_by_keys(table: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Filter ``table`` to a superset of the rows whose integer ``key`` is in the single-column ``lookup_keys``.

    This keeps the cost of an incremental join proportional to the increment. A key range predicate enables file
    skipping, and a broadcast semi join then filters the table before any shuffle. If there are too many keys to
    broadcast, the semi join uses the blocks of the key range that contain a key instead.
    """
    if is_broadcastable(table):
        return table
    keys = lookup_keys.toDF(key).dropna()
    key_count, min_key, max_key = keys.agg(F.count(key), F.min(key), F.max(key)).first()
    if not key_count:
        return table.limit(0)
    block_id = F.shiftright(
        key,
        (
            0
            if key_count <= FILTER_BLOCKS
            else ((max_key - min_key) // FILTER_BLOCKS).bit_length()
        ),
    )
    blocks = F.broadcast(keys.select(block_id.alias("_block")).distinct())
    return table.where(F.col(key).between(min_key, max_key)).join(
        blocks, block_id == F.col("_block"), "left_semi"
    )


def find_new_keys(keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the ``keys`` that are not in ``existing_keys``. Each input has one column of distinct integers.

    Blocks of adjacent keys are first compared by checksum, which shuffles very little data. Only keys in mismatched
    blocks are anti-joined, so finding a few new keys is cheap however many already exist.
    """
    (key_col,) = keys.columns
    existing_keys, block_id = existing_keys.toDF(key_col), F.shiftright(
        key_col, _CHECKSUM_BLOCK_BITS
    )
    checksums = (
        keys.union(existing_keys)
        .groupBy(block_id.alias("_block"))
        .agg(F.bit_xor(F.xxhash64(key_col)).alias("_checksum"))
    )
    changed_blocks = materialize(checksums.where("_checksum <> 0").select("_block"))
    changed_blocks = broadcast_if_few(changed_blocks, changed_blocks.count())
    keys, existing_keys = (
        df.join(changed_blocks, block_id == F.col("_block"), "left_semi")
        for df in (keys, existing_keys)
    )
    return keys.join(existing_keys, key_col, "left_anti")
