"""Tests for model accuracy on holdout data, data leakage, and behaviour on very small datasets."""

from __future__ import annotations

from collections import ChainMap
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.books import (
    BL,
    CONSULTATION,
    ECHO,
    MA,
    RB,
    SURGERY,
    X_RAY,
    make_header,
    line,
    make_archive_row,
    stay,
)
from tests.support import data_folder, connect_duckdb, collect_rows, collect_values
from vetload.crosscheck import load_sql
from vetload.models.anomalies import partner_anomalies, workload_anomalies
from vetload.models.forecast import workload_forecast
from vetload.models.long_stays import long_stay_risk
from vetload.models.owners import owner_return_model, owner_segments
from vetload.models.recommendations import service_recommendations
from vetload.models.service_classes import service_class_suggestion
from vetload.plans.extract.spec import ExtractSpec
from vetload.sources.tables import open_tables

BEFORE_CUTOFF = "data_criacao < TIMESTAMP_NTZ '2025-01-01'"


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.01")


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.orderBy(*sort_columns).toArrow().to_pandas()


def load_modified_tables(spark, folder: str, table_name: str, transform):
    """Return the source tables with one table transformed and repartitioned."""
    tables = open_tables(spark, folder)
    return ChainMap({table_name: transform(tables[table_name]).repartition(3)}, tables)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_long_stay_risk_is_accurate_without_discharge_date_leakage(spark, sample):
    scored_df = long_stay_risk(spark, sample)
    stays = to_sorted_pandas(scored_df, "data_entrada")
    assert stays.risco.between(0, 1).all()
    assert roc_auc(stays.longa, stays.risco) > 0.8

    extra_days = F.expr(
        "IF(data_entrada >= '2025-01-01' AND data_saida > data_entrada, 9, 0)"
    )
    delayed_discharge = F.col("data_saida") + F.make_dt_interval(extra_days)
    modified_tables = load_modified_tables(
        spark,
        sample,
        "stays",
        lambda df: df.withColumn("data_saida", delayed_discharge),
    )
    compared_columns = "numero_animal", "data_entrada", "risco"
    assert collect_rows(
        long_stay_risk(spark, modified_tables), *compared_columns
    ) == collect_rows(scored_df, *compared_columns)


def test_stays_are_scored_with_single_class_training_data(spark, books):
    unknown_stay = stay(
        None, "2025-02-01", "2025-02-04 00:00:01", id_centro=None, id_zona=77
    )
    source = books(
        stays=[
            stay(1, "2024-01-01", "2024-01-04"),
            unknown_stay,
            unknown_stay,
            stay(1, "2025-02-01", None),
        ]
    )
    assert collect_rows(long_stay_risk(spark, source), "longa", "risco") == [
        (True, pytest.approx(1 / 3))
    ]


def test_owner_returns_are_predicted_from_pre_cutoff_invoices_only(spark, sample):
    owners = to_sorted_pandas(owner_return_model(spark, sample), "numero_cliente")
    assert roc_auc(owners.voltou, owners.probabilidade) > 0.85
    reference_sql = f"""
        SELECT numero_cliente, count(past) AS faturas, DATE '2025-01-01' - max(past)::DATE AS dias_ausente,
               bool_or(past IS NULL AND data_criacao < '2025-05-01') AS voltou
        FROM (SELECT *, if(year(data_criacao) < 2025, data_criacao, NULL) AS past FROM ({load_sql("valid_invoices")}))
        WHERE numero_cliente IS NOT NULL GROUP BY ALL HAVING faturas > 0 ORDER BY ALL"""
    assert (
        list(owners.iloc[:, :4].itertuples(index=False))
        == connect_duckdb(sample).sql(reference_sql).fetchall()
    )

    pre_cutoff_tables = load_modified_tables(
        spark, sample, "invoice_headers", lambda df: df.where(BEFORE_CUTOFF)
    )
    pre_cutoff_owners = to_sorted_pandas(
        owner_return_model(spark, pre_cutoff_tables), "numero_cliente"
    )
    assert pre_cutoff_owners.probabilidade.equals(owners.probabilidade)


def test_segments_are_compact_and_deterministic(spark, sample):
    owners = to_sorted_pandas(owner_segments(spark, sample), "id_cliente")
    features = np.log1p(owners[["recencia", "visitas", "total_horas"]].to_numpy(float))
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[owners.segmento == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == owners.segmento).mean() > 0.97
    assert ((scaled_features - centroids[owners.segmento]) ** 2).sum() < 0.3 * (
        scaled_features**2
    ).sum()

    repartitioned_tables = load_modified_tables(
        spark, sample, "invoice_lines", lambda df: df
    )
    assert to_sorted_pandas(
        owner_segments(spark, repartitioned_tables), "id_cliente"
    ).equals(owners)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, books):
    headers = [
        make_header(1, numero_cliente=1),
        make_header(2, numero_cliente=2),
        make_header(3, "2025-06-15", numero_cliente=3),
    ]
    source = books(invoice_headers=headers, invoice_lines=map(line, (1, 2, 3)))
    first, second, third = collect_rows(owner_segments(spark, source))
    assert (
        first[1:] == second[1:] and third[1:4] == (1, 1, 1.0) and third[4] != first[4]
    )


def test_recommendations_beat_popularity_baseline_without_leakage(spark, sample):
    recommendations = to_sorted_pandas(
        service_recommendations(spark, sample), "numero_cliente", "posicao"
    )
    purchases_sql = f"""
        SELECT DISTINCT numero_cliente, numero_produto, year(data_criacao) < 2025 AS past
        FROM ({load_sql("invoiced_lines")})"""
    purchases = [
        row
        for row in connect_duckdb(sample).sql(purchases_sql).fetchall()
        if None not in row
    ]
    train_pairs = {
        (customer, product)
        for customer, product, before_cutoff in purchases
        if before_cutoff
    }
    holdout_pairs = {
        (customer, product)
        for customer, product, before_cutoff in purchases
        if not before_cutoff
    }

    recommended_pairs = list(
        zip(recommendations.numero_cliente, recommendations.numero_produto)
    )
    customers = {customer for customer, _ in train_pairs}
    assert len(set(recommended_pairs)) == len(recommended_pairs) == 5 * len(
        customers
    ) and not train_pairs & set(recommended_pairs)
    assert list(recommendations.comprou) == [
        pair in holdout_pairs for pair in recommended_pairs
    ]

    popular_products = (
        pd.Series([product for _, product in train_pairs]).value_counts().index
    )
    popularity_baseline = (
        [
            (customer, product)
            for product in popular_products
            if (customer, product) not in train_pairs
        ][:5]
        for customer in customers
    )
    assert recommendations.comprou.sum() > 1.5 * sum(
        len(holdout_pairs.intersection(top_five)) for top_five in popularity_baseline
    )

    pre_cutoff_tables = load_modified_tables(
        spark, sample, "invoice_headers", lambda df: df.where(BEFORE_CUTOFF)
    )
    pre_cutoff_recommendations = to_sorted_pandas(
        service_recommendations(spark, pre_cutoff_tables), "numero_cliente", "posicao"
    )
    assert pre_cutoff_recommendations.numero_produto.equals(
        recommendations.numero_produto
    )


def test_recommendation_count_is_limited_by_available_products(spark, books):
    source = books(
        invoice_headers=[
            make_header(number, numero_cliente=number) for number in (1, 2)
        ],
        invoice_lines=[line(1), line(2), line(2, X_RAY), line(2, None)],
    )
    assert collect_rows(service_recommendations(spark, source)) == [
        (1, 1, X_RAY, False)
    ]


def test_service_classes_are_predicted_from_product_names(spark, sample):
    suggestions = to_sorted_pandas(service_class_suggestion(spark, sample), "produto")
    labelled = suggestions[suggestions.classificacao != "Outros"]
    assert (labelled.classe_sugerida == labelled.classificacao).mean() > 0.85
    assert suggestions.confianca.between(0, 1).all() and set(
        suggestions.classe_sugerida
    ) <= set(labelled.classificacao)


def test_class_suggestion_does_not_leak_the_products_own_label(spark, books):
    imaging = make_archive_row(1, produto="Raio X")
    surgery = make_archive_row(2, produto="", secao=None, familia="Cirurgia")
    suggestions_df = service_class_suggestion(
        spark, books(saved_extracts=[imaging, surgery, make_archive_row(3)])
    )
    assert collect_rows(suggestions_df, "produto", "classe_sugerida") == [
        ("", "Imagem"),
        ("Raio X", "Bloco Cirurgico"),
    ]
    single_product_df = service_class_suggestion(spark, books(saved_extracts=[imaging]))
    assert collect_rows(single_product_df) == [("Raio X", 1, "Imagem", None, None)]


def test_forecast_beats_yearly_mean_baseline_without_leakage(spark):
    folder = data_folder("sf0.1")
    forecast = to_sorted_pandas(workload_forecast(spark, folder), "centro", "dia")
    assert (
        set(forecast.groupby("centro").size()) == {56}
        and (forecast.horas_previstas >= 0).all()
    )
    squared_errors = {
        column: ((forecast[column] - forecast.horas_reais) ** 2).sum()
        for column in ("horas_previstas", "horas_base")
    }
    assert squared_errors["horas_previstas"] < 0.85 * squared_errors["horas_base"]

    pre_cutoff_tables = load_modified_tables(
        spark,
        folder,
        "invoice_headers",
        lambda df: df.where("data_criacao < '2025-04-20'"),
    )
    pre_cutoff_forecast = to_sorted_pandas(
        workload_forecast(spark, pre_cutoff_tables), "centro", "dia"
    )
    assert (
        pre_cutoff_forecast.horas_previstas.equals(forecast.horas_previstas)
        and not pre_cutoff_forecast.horas_reais.any()
    )


def test_forecast_handles_short_history(spark, books):
    headers = [make_header(1, "2025-04-19 23:59:59"), make_header(2, "2025-04-20")]
    source = books(invoice_headers=headers, invoice_lines=[line(1), line(2, SURGERY)])
    forecast = to_sorted_pandas(workload_forecast(spark, source), "dia")
    assert list(forecast.horas_reais) == [3] + [0] * 55 and set(
        forecast.horas_base
    ) == {1 / 364}
    assert forecast.horas_previstas.sum() == pytest.approx(56 / 364)


def test_outage_bulk_entry_and_miscoded_day_are_flagged(spark, books):
    baseline_products = [CONSULTATION] * 20 + [X_RAY] * 8 + [SURGERY] * 2
    # Synthetic anomalies, keyed by day index.
    injected_anomalies = {40: [], 60: baseline_products * 4, 80: [ECHO] * 30}
    days = [date(2024, 1, 1) + timedelta(days=number) for number in range(120)]
    source = books(
        invoice_headers=[
            make_header(number, f"{day} 10:00") for number, day in enumerate(days)
        ],
        invoice_lines=[
            line(number, product, pv=line_index)
            for number in range(len(days))
            for line_index, product in enumerate(
                injected_anomalies.get(number, baseline_products[number % 5 :])
            )
        ],
    )
    scored_df = workload_anomalies(
        spark, source, spec=ExtractSpec(end=datetime(2024, 4, 30))
    )
    assert collect_values(scored_df, "dia") == days
    flagged_rows = collect_rows(
        scored_df.where("sinal IS NOT NULL"), "dia", "sinal", "classe_em_excesso"
    )
    assert [row[:2] for row in flagged_rows] == [
        (days[40], "queda"),
        (days[60], "pico"),
        (days[80], "mistura"),
    ]
    assert flagged_rows[2][2] == "Cardiologia"


def test_ongoing_outages_are_flagged_regardless_of_duration(spark, books):
    days = [date(2025, 6, 15) - timedelta(days=days_ago) for days_ago in range(200)]
    # Synthetic outages: the number of most recent days with no invoices, per centre.
    outage_lengths = {BL: 0, RB: 14, MA: 61}
    visits = [
        (centre, day)
        for centre, outage_length in outage_lengths.items()
        for day in days[outage_length:]
    ]
    source = books(
        invoice_headers=[
            make_header(number, f"{day} 10:00", id_empresa=centre)
            for number, (centre, day) in enumerate(visits)
        ],
        invoice_lines=[
            line(number, pv=line_index)
            for number in range(len(visits))
            for line_index in range(2 + number % 3)
        ],
    )
    flagged_rows = collect_rows(
        workload_anomalies(spark, source).where("sinal IS NOT NULL"),
        "centro",
        "dia",
        "sinal",
    )
    assert flagged_rows == sorted(
        (centre, day, "queda")
        for centre, outage_length in (("RB", 14), ("MA", 61))
        for day in days[:outage_length]
    )


def test_partner_clinic_sunday_closures_are_not_flagged(spark, books):
    days = [
        day
        for day in (
            date(2025, 6, 15) - timedelta(days=days_ago) for days_ago in range(150)
        )
        if day.weekday() < 6
    ]
    # Synthetic outage.
    outage_days = days[40:58]
    service_dates = [
        day for day in days if day not in outage_days for _ in range(20 + day.day % 4)
    ]
    labels = {"secao": "Imagem", "familia": "Exames"}
    rows = [
        {"id": n, "centro": "P1" + " " * (n % 2), "data_criacao": f"{day} 09:00"}
        | labels
        for n, day in enumerate(service_dates)
    ]
    flagged_df = partner_anomalies(spark, books(partner_services=rows)).where(
        "sinal IS NOT NULL"
    )
    assert collect_rows(flagged_df, "centro", "dia", "sinal") == sorted(
        ("P1", day, "queda") for day in outage_days
    )
