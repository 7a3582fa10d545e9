"""Hospital stays, labelled as intensive or general care."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import HOUR, MICROSECOND, micros_between
from vetload.functions.columns import named_columns
from vetload.functions.text import contains_any
from vetload.operators.joins import broadcast_if_small, join_group_aggregates
from vetload.operators.quantiles import exact_quantiles
from vetload.operators.ranking import top_n
from vetload.plans.extract.billing import with_centre_code
from vetload.registry import job
from vetload.sources.tables import Source, Tables, open_tables

# Care type labels.
INTENSIVE_CARE = "UTI"
GENERAL_CARE = "Inter"

STAY_COLUMNS = (
    "numero_animal",
    "data_entrada",
    "data_saida",
    "unidade",
    "zona",
    "tipo_zona",
)
WARD_KEYS = ("unidade", "tipo_zona")
MICROS_PER_HOUR = HOUR // MICROSECOND


@dataclass(frozen=True)
class IntensiveCareRule:
    """Classifies a stay as intensive if its zone name contains a keyword and its centre has an intensive care unit."""

    intensive_keywords: tuple[str, ...] = ("intensiva",)
    intensive_centres: tuple[str, ...] = ("BL", "BT", "CB", "MA")

    def care_type(self) -> Column:
        is_intensive = contains_any("zona", self.intensive_keywords) & F.col(
            "unidade"
        ).isin(list(self.intensive_centres))
        return F.when(is_intensive, INTENSIVE_CARE).otherwise(GENERAL_CARE)


DEFAULT_CARE_RULE = IntensiveCareRule()


def with_care_type(
    stays: DataFrame, tables: Tables, care: IntensiveCareRule
) -> DataFrame:
    """Add the centre code ``unidade``, the zone name ``zona`` and the care type ``tipo_zona``."""
    zones = broadcast_if_small(tables["care_zones"]).selectExpr(
        "id AS id_zona", "descricao AS zona"
    )
    enriched = with_centre_code(stays, tables, "id_centro", "unidade").join(
        zones, "id_zona", "left"
    )
    return enriched.withColumn("tipo_zona", care.care_type())


def get_labelled_stays(tables: Tables, care: IntensiveCareRule) -> DataFrame:
    """Return all stay records with their centre, zone and care type, unsorted and including duplicates."""
    return with_care_type(tables["stays"], tables, care).selectExpr(*STAY_COLUMNS)


def newest_first(stays: DataFrame) -> DataFrame:
    """Sort by admission time, descending. The extra sort keys avoid skew when many rows share a timestamp."""
    return stays.orderBy(
        F.desc_nulls_last("data_entrada"), "numero_animal", F.spark_partition_id()
    )


@job
def hospital_stays(
    spark: SparkSession, source: Source, *, care: IntensiveCareRule = DEFAULT_CARE_RULE
) -> DataFrame:
    """Return every hospital stay with its centre, zone and care type, newest first."""
    return newest_first(get_labelled_stays(open_tables(spark, source), care))


@job
def open_stays(
    spark: SparkSession, source: Source, *, care: IntensiveCareRule = DEFAULT_CARE_RULE
) -> DataFrame:
    """Return stay records without a discharge time, newest first. The oldest are probably stale records never closed."""
    stays = get_labelled_stays(open_tables(spark, source), care)
    return newest_first(stays.where("data_saida IS NULL")).drop("data_saida")


@job
def newest_admissions(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 5,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Return the latest admissions, as a freshness check on the ward data."""
    sort_columns = map(
        F.desc_nulls_last,
        ["data_entrada", "numero_animal", "data_saida", "unidade", "zona"],
    )
    return top_n(
        get_labelled_stays(open_tables(spark, source), care), list(sort_columns), count
    )


@job
def zone_types(
    spark: SparkSession, source: Source, *, care: IntensiveCareRule = DEFAULT_CARE_RULE
) -> DataFrame:
    """List the care type and number of stay records for each centre and zone."""
    by_zone = get_labelled_stays(open_tables(spark, source), care).groupBy(
        "unidade", "zona", "tipo_zona"
    )
    return by_zone.agg(*named_columns(estadias="count(*)"))


@job
def stay_length_summary(
    spark: SparkSession, source: Source, *, care: IntensiveCareRule = DEFAULT_CARE_RULE
) -> DataFrame:
    """Summarise completed stay lengths per centre, care type and year, counting open and invalid records separately."""
    duration_micros = F.when(
        F.expr("data_saida > data_entrada"),
        micros_between("data_entrada", "data_saida"),
    )
    stays = get_labelled_stays(open_tables(spark, source), care).distinct()
    stays = stays.withColumns(
        {"ano": F.year("data_entrada"), "horas": duration_micros / MICROS_PER_HOUR}
    )

    keys = [*WARD_KEYS, "ano"]
    is_open = "data_entrada IS NOT NULL AND data_saida IS NULL"
    counts = stays.groupBy(*keys).agg(
        *named_columns(
            abertas=f"count_if({is_open})",
            concluidas="count(horas)",
            invalidas=f"count_if(horas IS NULL AND NOT ({is_open}))",
            media_horas="avg(horas)",
        )
    )
    quantiles = exact_quantiles(
        stays, keys, "horas", {"mediana_horas": 0.5, "p90_horas": 0.9}
    )
    return join_group_aggregates(counts, quantiles.drop("n"), keys, "left")
