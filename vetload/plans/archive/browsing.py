"""Jobs for inspecting saved snapshots before reporting on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns, quoted
from vetload.functions.parsing import read_day
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.operators.ranking import top_n_per_group
from vetload.plans.archive.selection import open_archive, select_snapshot
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet, classify
from vetload.registry import job
from vetload.sources.snapshots import SnapshotStore
from vetload.sources.tables import Source
from vetload.workspace import materialize, resolve_output_folder

# Archive columns that store dates or monetary amounts as strings.
FORMATTED_COLUMNS = (
    "dt_documento",
    "data_criacao",
    "valor_venda",
    "ano_doc",
    "mes_doc",
)


@job
def snapshot_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the saved snapshots, ranked newest first, with row counts, invoice counts and document date ranges."""
    archive = open_archive(spark, source, "documento", "dt_documento").withColumn(
        "dia", read_day("dt_documento")
    )
    snapshots = archive.groupBy("arquivo").agg(
        *named_columns(
            gravado_em="max(gravado_em)",
            linhas="count(*)",
            documentos="count(DISTINCT documento)",
            primeiro_dia="min(dia)",
            ultimo_dia="max(dia)",
        )
    )
    position_sql = (
        "row_number() OVER (ORDER BY gravado_em DESC, arquivo DESC) AS posicao"
    )
    return snapshots.selectExpr("arquivo", position_sql, "* EXCEPT (arquivo)")


@job
def snapshot_class_slice(
    spark: SparkSession,
    source: Source,
    *,
    position: int = 2,
    service_class: str = "Imagem",
    output: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Restore the archive to a snapshot folder and return the ``position``-th newest, filtered to one service class."""
    classified = classify(
        restored_snapshot(spark, source, position=position, output=output), rules
    )
    output_columns = (
        "linha",
        "arquivo",
        "centro",
        "documento",
        "data_criacao",
        "cod_produto",
        "hora",
    )
    return classified.where(F.col("classificacao") == service_class).selectExpr(
        *output_columns
    )


@job
def restored_snapshot(
    spark: SparkSession, source: Source, *, position: int = 1, output: str | None = None
) -> DataFrame:
    """Restore the archive to a snapshot folder and read only the ``position``-th newest snapshot."""
    archive = open_archive(spark, source)
    store = SnapshotStore(spark, resolve_output_folder(spark, output, "snapshots"))
    store.restore(archive)
    snapshot = store.choose(position)
    return store.read(snapshot) if snapshot else archive.limit(0)


@job
def open_snapshot(
    spark: SparkSession, source: str, *, name: str | None = None, position: int = 1
) -> DataFrame:
    """Read one snapshot from the ``source`` folder, selected by ``name`` or as the ``position``-th newest."""
    store = SnapshotStore(spark, source)
    snapshot = store.choose(position, name)
    if snapshot is None:
        raise FileNotFoundError(f"There is no snapshot in {source}")
    return store.read(snapshot)


@job
def preview_rows(spark: SparkSession, source: Source, *, count: int = 3) -> DataFrame:
    """Return the first ``count`` rows of each snapshot, with all columns."""
    archive = open_archive(spark, source)
    preview_keys = materialize(
        top_n_per_group(
            archive.select("arquivo", "linha"), ["arquivo"], ["linha"], count
        )
    )
    return archive.join(
        broadcast_if_few(preview_keys.drop("arquivo"), preview_keys.count()), "linha"
    )


@job
def preview_values(
    spark: SparkSession,
    source: Source,
    *,
    columns: Sequence[str] = FORMATTED_COLUMNS,
    count: int = 5,
) -> DataFrame:
    """Return the first non-null values of each snapshot's date and amount string columns to inspect their formats."""
    archive = open_archive(spark, source, *columns)
    unpivoted = archive.unpivot(
        ["arquivo", "linha"], list(map(quoted, columns)), "coluna", "valor"
    )
    first_values = top_n_per_group(
        unpivoted.where("valor IS NOT NULL"), ["arquivo", "coluna"], ["linha"], count
    )
    return first_values.select("arquivo", "coluna", "posicao", "linha", "valor")


@job
def audit_sample(
    spark: SparkSession, source: Source, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``size`` rows per class and centre from the newest snapshot, for manual review.

    Rows are ranked by a hash of the seed and row number, so sampling is deterministic for a given seed. ``peso``
    is the sampling weight, which extrapolates a finding to its stratum of ``tamanho`` rows.
    """
    classified = classify(
        select_snapshot(open_archive(spark, source, "centro", "documento"))
    )
    stratum_keys = ["classificacao", "centro"]
    hashed = classified.selectExpr(
        "linha", *stratum_keys, "documento", f"xxhash64({seed:d}L, linha) AS ticket"
    )
    sampled = top_n_per_group(hashed, stratum_keys, ["ticket", "linha"], size)
    stratum_sizes = classified.groupBy(*stratum_keys).agg(
        *named_columns(tamanho="count(*)")
    )
    weight_sql = f"tamanho / least(tamanho, {size:d}) AS peso"
    return join_group_aggregates(sampled, stratum_sizes, stratum_keys).selectExpr(
        "linha", *stratum_keys, "documento", "tamanho", weight_sql
    )
