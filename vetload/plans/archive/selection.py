"""Select snapshots from the archive, the table holding the union of all earlier snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.sources.schemas import ARCHIVE_TABLE, require_columns
from vetload.sources.tables import Source, open_tables


def open_archive(
    spark: SparkSession, source: Source, *required_columns: str
) -> DataFrame:
    """Load the archive and validate that it has its three metadata columns and all ``required_columns``."""
    archive = open_tables(spark, source)[ARCHIVE_TABLE]
    require_columns(
        archive.columns,
        ["linha", "arquivo", "gravado_em", *required_columns],
        ARCHIVE_TABLE,
    )
    return archive


def select_snapshot(archive: DataFrame, position: int = 1) -> DataFrame:
    """Return the rows of the ``position``-th newest snapshot (1-based), or of the newest if out of range.

    Only snapshot names are collected. Filtering on a literal name enables predicate pushdown, so the scan can
    skip the other snapshots' files.
    """
    write_times = archive.groupBy("arquivo").agg(
        *named_columns(gravado_em="max(gravado_em)")
    )
    latest_snapshots = (
        write_times.orderBy(F.desc("gravado_em"), F.desc("arquivo"))
        .select("arquivo")
        .take(max(position, 1))
    )
    if not latest_snapshots:
        return archive
    selected = (
        latest_snapshots[-1]
        if len(latest_snapshots) == position
        else latest_snapshots[0]
    )
    return archive.where(F.col("arquivo") == selected.arquivo)


def list_snapshot_names(df: DataFrame) -> list[str]:
    """Return the snapshot names, one per extract run, in lexicographic order, which is also chronological."""
    return sorted(row.arquivo for row in df.select("arquivo").distinct().collect())


def align_consecutive_snapshots(df: DataFrame) -> DataFrame:
    """Pair each snapshot with the previous one under the later snapshot's name, without shuffling the rows.

    A row is emitted with ``later`` true for its own snapshot's comparison and with ``later`` false for the next.
    """
    snapshot_names = F.lit(list_snapshot_names(df)).cast("array<string>")
    exploded = df.withColumn("later", F.expr("explode(array(true, false))"))
    target_index = (
        F.array_position(snapshot_names, F.col("arquivo")) - F.col("later").cast("int")
    ).cast("int")
    return exploded.withColumn(
        "arquivo", F.when(target_index > 0, F.get(snapshot_names, target_index))
    ).where("arquivo IS NOT NULL")
