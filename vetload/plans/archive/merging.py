"""Merge overlapping snapshots into one fact table, deduplicated by invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.operators.frames import union_by_name
from vetload.operators.joins import join_group_aggregates
from vetload.plans.archive.selection import open_archive, list_snapshot_names
from vetload.registry import job
from vetload.sources.batch_table import BATCH_COLUMN, BatchTable
from vetload.sources.tables import Source
from vetload.workspace import resolve_output_folder

_QUARANTINE_DIR = "quarentena"


class MergedFactTable:
    """A versioned fact table in which each snapshot replaces all rows of the invoices it contains.

    Each merge atomically commits a new table version, together with the snapshot name and a quarantine partition
    for rows with a null invoice key. A snapshot is a full extract and replaces nearly every row anyway, so
    rewriting the table costs about as much as writing the snapshot itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = BatchTable(spark, path)

    def applied(self) -> list[str]:
        """Return the names of the snapshots merged so far, in merge order."""
        return [
            self._versions.note(version)["arquivo"]
            for version in self._versions.numbers()
        ]

    def catch_up(self, archive: DataFrame) -> None:
        """Apply all pending snapshots from the archive in name order."""
        for name in list_snapshot_names(archive):
            self.apply(name, archive.where(F.col("arquivo") == name))

    def apply(self, name: str, snapshot: DataFrame) -> None:
        """Merge one snapshot. Idempotent: a snapshot that was already applied is skipped."""
        applied_names = self.applied()
        if name in applied_names:
            return
        if applied_names and name < applied_names[-1]:
            raise ValueError(
                f"Snapshot {name} is older than {applied_names[-1]}, which is already merged"
            )
        df = snapshot.withColumns(
            {"primeiro_arquivo": F.lit(name), "ativo": F.lit(True)}
        )
        if applied_names:
            merged = _upsert_invoices(self.rows(), df.where("documento IS NOT NULL"))
            df = union_by_name([merged, df.where("documento IS NULL")])
        df = df.withColumn(_QUARANTINE_DIR, F.isnull("documento"))
        self._versions.write(
            len(applied_names) + 1, df, [_QUARANTINE_DIR], arquivo=name
        )

    def rows(self) -> DataFrame:
        """Return every invoice's latest rows, with its first-seen snapshot and whether it is in the latest snapshot."""
        return (
            self._versions.read(self._versions.numbers()[-1:])
            .where(f"NOT {_QUARANTINE_DIR}")
            .drop(_QUARANTINE_DIR, BATCH_COLUMN)
        )

    def quarantine(self) -> DataFrame:
        """Return the rows from all snapshots that could not be merged because their invoice key is null."""
        return (
            self._versions.read()
            .where(_QUARANTINE_DIR)
            .drop(_QUARANTINE_DIR, BATCH_COLUMN, "primeiro_arquivo", "ativo")
        )


def _upsert_invoices(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming invoices, preserving their first-seen snapshot, and soft-delete those absent from ``incoming``."""
    first_seen = existing.selectExpr(
        "documento", "primeiro_arquivo AS known_since"
    ).distinct()
    upserted = join_group_aggregates(incoming, first_seen, ["documento"], "left")
    upserted = upserted.withColumn(
        "primeiro_arquivo", F.coalesce("known_since", "primeiro_arquivo")
    )
    deleted = join_group_aggregates(
        existing, incoming.select("documento").distinct(), ["documento"], "left_anti"
    )
    return union_by_name(
        [upserted.drop("known_since"), deleted.withColumn("ativo", F.lit(False))]
    )


@job
def snapshot_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the snapshots into the fact table at ``output``, keeping removed invoices but marking them inactive.

    A rerun resumes from the first snapshot that has not been applied.
    """
    output_columns = "linha", "arquivo", "documento", "cod_produto", "valor_total"
    archive = open_archive(spark, source, *output_columns)
    fact_table = MergedFactTable(
        spark, resolve_output_folder(spark, output, "merged-fact")
    )
    fact_table.catch_up(archive)
    if not fact_table.applied():
        return archive.selectExpr(
            *output_columns, "arquivo AS primeiro_arquivo", "true AS ativo"
        ).limit(0)
    return fact_table.rows().selectExpr(*output_columns, "primeiro_arquivo", "ativo")
