"""Test the approximate aggregates, audit sample and pathway ranking against exact results on the dirty dataset."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.support import connect_duckdb, collect_rows
from vetload.crosscheck import load_sql
from vetload.plans.archive.browsing import audit_sample
from vetload.plans.audits.invoicing import approx_billing_delay
from vetload.plans.audits.profiles import approx_dominant_keys
from vetload.plans.insights.customers import approx_distinct_patients
from vetload.plans.insights.services import service_pathway_rank
from vetload.sources.tables import open_tables


@pytest.fixture
def exact(rough_books):
    with connect_duckdb(rough_books) as connection:
        yield lambda query: connection.sql(query).fetchall()


def test_distinct_patient_estimates_are_within_tolerance_at_every_cube_level(
    spark, rough_books, exact
):
    expected = exact(f"""
        SELECT centro, periodo, count(*), count(DISTINCT id_animal), count(DISTINCT id_cliente)
        FROM ({load_sql("reported_rows")}) GROUP BY CUBE (centro, periodo)""")
    estimates = {
        row[:2]: (row.contagem, row[3:])
        for row in approx_distinct_patients(spark, rough_books).collect()
    }
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3:], rel=0.03)) for row in expected
    }


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, rough_books, exact):
    expected = exact(f"""
        SELECT sigla, year(l.data_criacao), list((epoch_us(l.data_criacao) - epoch_us(cart.data_criacao)) / 6e7)
        FROM ({load_sql("invoiced_lines")}) l
        JOIN cart_lines cart ON cart.id = id_linha_carrinho
        LEFT JOIN companies company ON company.id = id_empresa
        WHERE l.data_criacao IS NOT NULL AND cart.data_criacao IS NOT NULL
        GROUP BY ALL""")
    estimates = {
        row[:2]: row for row in approx_billing_delay(spark, rough_books).collect()
    }
    assert {key: row.linhas for key, row in estimates.items()} == {
        row[:2]: len(row[2]) for row in expected
    }
    for centre, year, delays in expected:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[centre, year][3:]):
            assert np.less(delays, estimate).mean() <= quantile + 0.005
            assert np.less_equal(delays, estimate).mean() >= quantile - 0.005


def test_dominant_keys_include_all_heavy_hitters_and_no_rare_keys(
    spark, rough_books, exact
):
    lines = exact(
        f"SELECT numero_produto, numero_cliente, animal_da_linha FROM ({load_sql('invoiced_lines')})"
    )
    heavy_hitters = approx_dominant_keys(spark, rough_books).collect()
    for dimension, values in zip(("produto", "cliente", "animal"), zip(*lines)):
        counts = Counter(value for value in values if value is not None)
        total = counts.total()
        reported = [row for row in heavy_hitters if row.dimensao == dimension]
        assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
            row.chave for row in reported
        }
        for row in reported:
            assert counts[row.chave] >= 0.004 * total
            assert (row.linhas, row.total) == (
                pytest.approx(counts[row.chave], abs=0.001 * total),
                total,
            )


def test_audit_sample_is_stratified_unbiased_and_deterministic(
    spark, rough_books, exact
):
    strata = exact(f"""
        SELECT classificacao, centro, list(linha ORDER BY linha) FROM ({load_sql("classified_archive")})
        WHERE arquivo = ({load_sql("newest_snapshot_name")}) GROUP BY ALL""")
    sample = collect_rows(audit_sample(spark, rough_books, size=3))
    relative_ranks = []
    for *stratum, members in strata:
        stratum_rows = [row for row in sample if list(row[1:3]) == stratum]
        assert (
            len({row[0] for row in stratum_rows})
            == len(stratum_rows)
            == min(3, len(members))
        )
        assert {row[4:] for row in stratum_rows} == {
            (len(members), len(members) / len(stratum_rows))
        }
        relative_ranks += [
            (members.index(row[0]) + 0.5) / len(members) for row in stratum_rows
        ]
    assert abs(np.mean(relative_ranks) - 0.5) < 1 / len(relative_ranks) ** 0.5

    repartitioned = {
        "saved_extracts": open_tables(spark, rough_books)["saved_extracts"].repartition(
            5
        )
    }
    assert collect_rows(audit_sample(spark, repartitioned, size=3)) == sample
    assert collect_rows(audit_sample(spark, rough_books, size=3, seed=1)) != sample


def test_pathway_rank_matches_pagerank_stationary_distribution(
    spark, rough_books, exact
):
    sales = exact(
        f"SELECT id_animal, data_criacao::DATE, cod_produto FROM ({load_sql('prepare_sales')})"
    )
    visits = defaultdict(set)
    for animal, day, code in (row for row in sales if None not in row):
        visits[animal, day].add(code)
    transitions = {
        (visit[0], source, target)
        for visit, next_visit in pairwise(sorted(visits))
        if visit[0] == next_visit[0] and (next_visit[1] - visit[1]).days <= 90
        for source, target in product(visits[visit], visits[next_visit])
        if source != target
    }
    code_index = {
        code: i for i, code in enumerate(sorted(set().union(*visits.values())))
    }
    weights = np.zeros((len(code_index), len(code_index)))
    for _, source, target in transitions:
        weights[code_index[source], code_index[target]] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / len(code_index),
        1 / len(code_index),
    )

    codes, scores, in_degrees, out_degrees = zip(
        *collect_rows(service_pathway_rank(spark, rough_books))
    )
    assert codes == tuple(code_index)
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], abs=1e-10
    )
    assert (in_degrees, out_degrees) == (
        tuple(np.count_nonzero(weights, axis=0)),
        tuple(np.count_nonzero(weights, axis=1)),
    )
