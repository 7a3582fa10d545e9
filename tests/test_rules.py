"""Test the classification rules, hour rules and fact table preparation."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_rows
from vetload.plans.archive.cleaning import normalize_dates
from vetload.plans.workload.monthly import (
    aggregate_by_centre_and_month,
    guess_centre,
    guess_measure,
)
from vetload.plans.workload.preparation import prepare_fact
from vetload.plans.workload.rules import Rule, RuleSet, classify
from vetload.sources.schemas import MissingColumnError

# (centre, section, family, expected class, expected hours)
CASES = [
    ("BL", "Cardiologia", "Exames", "Cardiologia", 0.75),
    ("BL", "Cardiologia", "Cirurgia", "Cardiologia", 0.75),
    ("BL", "Cardiologia", None, "Cardiologia", 0.75),
    ("BL", "Cardiologia", "Retorno", "Clinica", 1.5),
    ("BL", "Geral", "\tConsultas ", "Clinica", 1.0),
    ("RB", None, "Retorno", "Clinica", 0.5),
    ("RB\xa0", "Imagem", "Consulta", "Imagem", 0.5),
    ("rb", "Imagem", "Cirurgia", "Imagem", 0.67),
    (None, "Imagem", "Exames", "Imagem", 0.67),
    ("MA", "Anestesia", "Cirurgia", "Bloco Cirurgico", 3.0),
    ("MA", "Anestesia", "Exames", "Outros", 0.0),
    ("MA", "imagem", "Pequena Cirurgia", "Outros", 0.0),
]


@pytest.fixture
def fact(spark):
    row = "RB", "Imagem", "Exames", "2023-03-31 23:40:17 -03", None, "kept"
    schema = "centro string, secao string, familia string, data_criacao string, valor_venda double, `an.extra` string"
    return spark.createDataFrame([row], schema)


def test_first_matching_rule_assigns_class_and_hours(spark):
    labels_df = spark.createDataFrame(
        [case[:3] for case in CASES], "centro string, secao string, familia string"
    )
    assert [
        (*row[:4], float(row.hora)) for row in classify(labels_df).collect()
    ] == CASES


def test_prepare_fact_adds_four_columns_without_shuffle(fact):
    prepared_df = prepare_fact(fact)
    assert prepared_df.columns == [*fact.columns, "classificacao", "ano", "mes", "hora"]
    assert prepared_df.first()[3:] == (
        datetime(2023, 3, 31, 23, 40, 17),
        0,
        "kept",
        "Imagem",
        2023,
        3,
        0.5,
    )
    assert "Exchange" not in get_physical_plan(prepared_df)


def test_prepare_fact_is_noop_when_hours_column_exists(fact):
    prepared_df = fact.withColumn("hora", F.lit(9))
    assert prepare_fact(prepared_df) is prepared_df


def test_existing_class_is_preserved_and_determines_hours(fact):
    classified_df = fact.withColumn(
        "classificacao", F.explode(F.lit(["Bloco Cirurgico", "Imagem "]))
    )
    assert collect_rows(prepare_fact(classified_df), "classificacao", "hora") == [
        ("Bloco Cirurgico", 3),
        ("Imagem ", 0),
    ]


def test_section_and_family_are_required_but_centre_is_optional(fact):
    assert float(prepare_fact(fact.drop("centro")).first().hora) == 0.67
    with pytest.raises(MissingColumnError, match="familia"):
        prepare_fact(fact.drop("familia"))


def test_timezone_aware_creation_time_is_reported_in_local_month(fact):
    tz_aware_df = fact.withColumn(
        "data_criacao", F.lit(datetime(2023, 4, 1, 2, tzinfo=UTC))
    )
    assert collect_rows(prepare_fact(tz_aware_df), "data_criacao", "mes") == [
        (datetime(2023, 3, 31, 23), 3)
    ]


def test_loads_rules_from_file(fact, tmp_path):
    config = {
        "classes": [{"result": "Diagnóstico", "families": ["Exames"]}],
        "hours": [
            {"result": 9, "centres": ["BL"]},
            {"result": 1.25, "classes": ["Diagnóstico"]},
        ],
    }
    (tmp_path / "rules.json").write_text(json.dumps(config))
    rules = RuleSet.from_file(tmp_path / "rules.json")
    assert collect_rows(classify(fact, rules), "classificacao", "hora") == [
        ("Diagnóstico", 1.25)
    ]


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="list of labels"):
        Rule("Imagem", sections="Imagem")
    with pytest.raises(ValueError, match="class rule"):
        RuleSet([Rule("Imagem", centres=["RB"])], [])
    with pytest.raises(ValueError, match="hour rule"):
        RuleSet([], [Rule(-1)])


def test_centre_and_measure_columns_fall_back_in_priority_order(spark):
    measure_cols = ["hora", "Duracao_Real", "valor_venda", "peso"]
    centre_cols = ["centro", "business_unit", "classificacao"]
    df = spark.range(1).selectExpr(
        "'x' AS unidade", *(f"1 AS {name}" for name in reversed(measure_cols))
    )
    df = df.selectExpr("*", *(f"'x' AS {name}" for name in reversed(centre_cols)))
    for guess_column, names in (
        (guess_measure, measure_cols),
        (guess_centre, centre_cols),
    ):
        assert [
            guess_column(df.drop(*names[:num_dropped]))
            for num_dropped in range(len(names))
        ] == names
        with pytest.raises(MissingColumnError):
            guess_column(df.drop(*names))


@pytest.mark.parametrize(("measure", "total"), [("texto", 12.5), ("real", 2.0)])
def test_explicit_measure_treats_non_numeric_values_as_zero(spark, measure, total):
    rows = [
        ("BL", 2024, 3, "R$ 12,50", 2.0),
        ("BL", 2024, 3, "junk", float("nan")),
        (None, 2024, 3, "1", 1.0),
    ]
    df = spark.createDataFrame(
        rows, "loja string, ano int, mes int, texto string, real double"
    )
    assert collect_rows(aggregate_by_centre_and_month(df, "loja", measure)) == [
        ("BL", 2024, 3, "2024-03", 2, total, measure)
    ]


def test_normalizes_existing_year_and_month_when_creation_time_is_missing(spark):
    rows = [("2024.0", None, "2024-01-01 10:00:00 -03"), ("2,024", "07", None)]
    df = spark.createDataFrame(rows, "ano string, mes string, data_execucao string")
    assert collect_rows(normalize_dates(df)) == [
        (2023, 7, None),
        (2024, 1, "2024-01-01 10:00:00"),
    ]
