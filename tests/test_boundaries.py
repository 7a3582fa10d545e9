"""Test boundary conditions of the audit, ward and customer jobs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from tests.books import (
    INTENSIVE_ZONE,
    RB,
    RETURN_VISIT,
    X_RAY,
    make_header,
    line,
    make_archive_row,
    stay,
)
from tests.support import collect_rows
from vetload.plans.archive.history import list_price_history, snapshot_diff
from vetload.plans.audits.invoicing import (
    double_billed_invoices,
    invoice_number_gaps,
    price_outliers,
)
from vetload.plans.insights.customers import follow_up_returns, household_groups
from vetload.plans.insights.neighbourhoods import neighbourhood_name_groups
from vetload.plans.wards.episodes import care_episodes, readmission_rates
from vetload.plans.wards.occupancy import daily_ward_census, monthly_bed_hours
from vetload.plans.wards.stays import IntensiveCareRule, hospital_stays
from vetload.plans.workload.views import monthly_counts

at = datetime.fromisoformat


def test_stays_are_sorted_newest_first_and_intensive_only_at_icu_centres(spark, books):
    stays = [
        stay(1, "2020-01-01", None, id_zona=INTENSIVE_ZONE),
        stay(2, None, None, id_zona=None),
        stay(3, "2024-01-01", "2023-01-01", id_zona=INTENSIVE_ZONE, id_centro=RB),
    ]
    source = books(stays=stays)
    default_rows = hospital_stays(spark, source).collect()
    assert [(row.numero_animal, row.tipo_zona) for row in default_rows] == [
        (3, "Inter"),
        (1, "UTI"),
        (2, "Inter"),
    ]
    custom_rule_rows = hospital_stays(
        spark, source, care=IntensiveCareRule(intensive_centres=("RB",))
    ).collect()
    assert [row.tipo_zona for row in custom_rule_rows] == ["UTI", "Inter", "Inter"]


def test_monthly_counts_are_sorted_by_year_month_and_centre(spark, books):
    headers = [
        make_header(1, "2024-01-05", id_empresa=RB),
        make_header(2, "2024-01-05"),
        make_header(3, "2023-10-05", id_empresa=RB),
    ]
    counts = monthly_counts(
        spark, books(invoice_headers=headers, invoice_lines=map(line, (1, 2, 3)))
    ).collect()
    assert [(row.periodo, row.centro) for row in counts] == [
        ("2023-10", "RB"),
        ("2024-01", "BL"),
        ("2024-01", "RB"),
    ]


def test_six_hour_transfer_and_thirty_day_readmission_limits_are_inclusive(
    spark, books
):
    stays = [
        stay(1, "2024-01-01", "2024-01-02", id_centro=None),
        stay(1, "2024-01-01", "2024-01-01", id_centro=RB),
        stay(1, "2024-01-02 06:00", "2024-01-03", id_zona=INTENSIVE_ZONE),
        stay(1, "2024-01-03 06:00:00.000001", "2024-03-01"),
        stay(1, "2024-03-31", "2024-05-01"),
        stay(1, "2024-05-31 00:00:01", None),
        stay(1, "2025-01-01", "2025-01-02"),
    ]
    source = books(stays=stays * 2)
    assert collect_rows(
        care_episodes(spark, source), "fim", "estadias", "teve_uti", "unidade"
    ) == [
        (None, 2, False, "BL"),
        (at("2024-01-03"), 3, True, "RB"),
        (at("2024-03-01"), 1, False, "BL"),
        (at("2024-05-01"), 1, False, "BL"),
    ]
    rates = collect_rows(readmission_rates(spark, source), "periodo", "taxa")
    assert rates == [("2024-01", 1.0), ("2024-03", 1.0), ("2024-05", 0.0)]


def test_stay_interval_includes_start_and_excludes_end(spark, books):
    source = books(
        stays=[
            stay(1, "2024-08-31", "2024-09-02"),
            stay(1, "2024-08-31 12:00", "2024-09-01"),
        ]
    )
    census = daily_ward_census(spark, source).where("animais > 0")
    assert collect_rows(census, "dia", "animais") == [
        (date(2024, 8, 31), 1),
        (date(2024, 9, 1), 1),
    ]
    months = collect_rows(
        monthly_bed_hours(spark, source),
        "periodo",
        "estadias",
        "entradas",
        "total_horas",
    )
    assert months == [("2024-08", 2, 2, 36.0), ("2024-09", 1, 0, 24.0)]


def test_double_billing_requires_same_multiset_of_lines_within_ten_minutes(
    spark, books
):
    times = {
        1: "10:00:00",
        2: "10:10:00",
        3: "10:20:00.000001",
        4: "10:01:00",
        5: "10:02:00",
    }
    baskets = {
        1: [1, 1, None],
        2: [None, 1, 1],
        3: [1, None, 1],
        4: [1, None, None],
        5: [1, None],
    }
    source = books(
        invoice_headers=[
            make_header(header_id, f"2024-03-05 {time}")
            for header_id, time in times.items()
        ],
        invoice_lines=[
            line(header_id, product)
            for header_id, products in baskets.items()
            for product in products
        ],
    )
    assert collect_rows(double_billed_invoices(spark, source)) == [(2, 1, 10, 3, 270)]


def test_gaps_are_reported_only_between_used_invoice_numbers(spark, books):
    numbers = [5, 6, 8, 8, 200_000]
    headers = [
        make_header(header_id, numero=number, estado="A")
        for header_id, number in enumerate(numbers)
    ]
    assert collect_rows(invoice_number_gaps(spark, books(invoice_headers=headers))) == [
        ("S", "falta", 7, 7, 1),
        ("S", "falta", 9, 199_999, 199_991),
        ("S", "repetido", 8, 8, 2),
    ]


def test_outliers_differ_from_lower_median_by_more_than_factor_of_five(spark, books):
    lines = [line(1, pv=price) for price in (1.5, 2, 10, 20, 50, 50.5, 0)]
    small_sample_lines = [line(1, X_RAY, pv=price) for price in (1, 1, 1, 99)]
    outliers = price_outliers(
        spark,
        books(
            invoice_headers=[make_header(1)], invoice_lines=lines + small_sample_lines
        ),
    )
    assert collect_rows(outliers, "pv", "mediana") == [(1.5, 10), (50.5, 10)]


def test_return_visits_count_from_day_one_through_day_thirty(spark, books):
    return_times = {
        1: "2024-03-01 23:00",
        2: "2024-03-02 00:00",
        3: "2024-03-31 23:00",
        4: "2024-04-01 00:00",
    }
    source = books(
        invoice_headers=[
            make_header(0, "2024-03-01"),
            *(make_header(*visit, id_empresa=None) for visit in return_times.items()),
        ],
        invoice_lines=[
            *(line(0, numero_animal=animal) for animal in return_times),
            *(
                line(animal, RETURN_VISIT, numero_animal=animal)
                for animal in return_times
            ),
        ],
    )
    assert collect_rows(follow_up_returns(spark, source)) == [
        ("BL", "2024-03", 4, 2, 0.5, 15.5)
    ]


def test_households_link_transitively_through_animals_and_exclude_shelters(
    spark, books
):
    animals_by_owner = {
        5: [1],
        4: [1, 2],
        3: [2],
        6: [3],
        7: range(100, 120),
        8: range(1, 22),
    }
    pairs = [
        (owner, animal)
        for owner, animals in animals_by_owner.items()
        for animal in animals
    ]
    headers = [
        make_header(i, numero_cliente=owner, numero_animal=animal)
        for i, (owner, animal) in enumerate(pairs)
    ]
    households = collect_rows(household_groups(spark, books(invoice_headers=headers)))
    assert households == [
        (3, 3, 3, 2),
        (4, 3, 3, 2),
        (5, 3, 3, 2),
        (6, 6, 1, 1),
        (7, 7, 1, 20),
    ]


def test_short_names_are_never_merged(spark, books):
    names = [
        "Vila Nova",
        "VILA  NÓVA",
        "vila nov",
        "vila no",
        "vila novo",
        "Centro",
        "Centra",
        " ",
        None,
    ]
    owners = [
        {"numero": owner_id, "bairro_morada": name}
        for owner_id, name in enumerate(names)
    ]
    groups = neighbourhood_name_groups(spark, books(pet_owners=owners))
    assert collect_rows(groups.where("clientes_grupo > 1")) == [
        ("vila nov", 1, "vila nova", 4),
        ("vila nova", 2, "vila nova", 4),
        ("vila novo", 1, "vila nova", 4),
    ]


def test_snapshot_diff_detects_duplicates_and_values_moved_between_columns(
    spark, books
):
    unchanged = {"documento": "same"}
    duplicated = {"documento": "twice"}
    before = [
        unchanged,
        duplicated,
        {"documento": "moved", "produto": "x"},
        {"documento": None},
    ]
    after = [
        unchanged,
        duplicated,
        duplicated,
        {"documento": "moved", "cod_produto": "x"},
    ]
    rows = [("s1", overrides) for overrides in before] + [
        ("s2", overrides) for overrides in after
    ]
    source = books(
        saved_extracts=[
            make_archive_row(i, snapshot, **overrides)
            for i, (snapshot, overrides) in enumerate(rows)
        ]
    )
    assert collect_rows(snapshot_diff(spark, source)) == [
        ("s2", None, "removida", 0, 1),
        ("s2", "moved", "alterada", 1, 1),
        ("s2", "twice", "alterada", 1, 0),
    ]


def test_reverted_price_starts_new_version(spark, books):
    prices = [10, None, 10, 12, 10]
    archive = [
        make_archive_row(i, f"s{i}", cod_produto="P1", pvp1=price)
        for i, price in enumerate(prices)
    ]
    history = list_price_history(spark, books(saved_extracts=archive))
    versions = collect_rows(history, "versao", "pvp1", "desde", "ate")
    assert versions == [(1, 10, "s0", "s3"), (2, 12, "s3", "s4"), (3, 10, "s4", None)]
