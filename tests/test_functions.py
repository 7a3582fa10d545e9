"""Tests for column expressions against fixed cases and Python reference implementations. Malformed inputs are synthetic."""

from __future__ import annotations

import re
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st

from vetload.functions import clock, parsing, text

at = datetime.fromisoformat
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATETIME_LISTS = st.lists(
    st.datetimes(datetime(1753, 1, 1), datetime(9998, 1, 1)), min_size=200
)
NUMERIC_STRING_LISTS = st.lists(
    st.text("0123456789019.,+-e R$\t", max_size=9), min_size=400
)


@pytest.fixture(scope="session")
def check(spark):
    """Return a helper that asserts a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in input_df.select(column_fn("value")).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_timestamp_parsing_ignores_timezone_suffix(check):
    expected = at("2023-03-31 23:40:17")
    suffixes = ("", " -03", "-03", " -03:00", "+00:00", " GMT", "GMT", "Z", " Z", "  ")
    valid_cases = {f"2023-03-31 23:40:17{suffix}": expected for suffix in suffixes}
    valid_cases |= {
        " 2023-03-31T23:40:17.25Z": expected.replace(microsecond=250000),
        "2024-02-29": at("2024-02-29"),
        "2024-09-08 00:30:00": at("2024-09-08 00:30:00"),
    }
    check(parsing.read_time, valid_cases)


def test_invalid_timestamps_parse_to_null(check):
    out_of_range = [
        "2023-02-29",
        "2023-13-01",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2023/01/01",
        "2023-1-1",
        "2023-01-01 10:00",
        "2023-01-01Z",
        "2023-01-01 10:00:00.1234567",
        "2023",
    ]
    malformed = [
        "2023-01-01 10:00:00  -03",
        "2023-01-01 10:00:00 UTC",
        "\t2023-01-01",
        "2023-01-01\n",
        "junk",
        "",
        None,
    ]
    check(
        parsing.read_time, dict.fromkeys(out_of_range + unsupported_formats + malformed)
    )


def test_timestamp_parsing_accepts_custom_format(check):
    cases = {
        "08/09/2024 00:30": at("2024-09-08 00:30"),
        "31/02/2024 10:00": None,
        "junk": None,
    }
    check(lambda value: parsing.read_time(value, "dd/MM/yyyy HH:mm"), cases)


def test_date_parsing_is_strict(check):
    invalid_inputs = [
        "29-02-2023",
        "1-2-2024",
        " 01-02-2024",
        "01-02-2024\n",
        "2024-02-01",
        "01/02/2024",
        None,
    ]
    check(
        parsing.read_day,
        {"29-02-2024": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_string_is_truncated_at_highest_precedence_timezone_marker(check):
    truncated_cases = {
        "t -03": "t",
        "t -03:00": "t",
        "t +00": "t",
        "t GMT": "t",
        "a GMT b -03 c -03": "a GMT b",
        " -03": "",
    }
    unchanged_inputs = ["t -02", "t-03:00", "t gmt", "", None]
    check(
        parsing.without_zone,
        truncated_cases | {value: value for value in unchanged_inputs},
    )
    check(
        parsing.zone_marker,
        {"a GMT b +00": "+00", "t GMT": "GMT", **dict.fromkeys(unchanged_inputs)},
    )


def test_year_and_month_are_parsed_by_position(check):
    cases = {
        "2024-07-01": (2024, 7),
        "2024/07": (2024, 1),
        "2024-13": (2024, 13),
        " 2024-07": (202, 1),
        "2024-7": (2024, 1),
        "-024- 7": (-24, 7),
        "abcd-+5": (2023, 5),
        "202": (2023, 1),
        None: (2023, 1),
    }
    check(parsing.year_by_position, {value: year for value, (year, _) in cases.items()})
    check(
        parsing.month_by_position, {value: month for value, (_, month) in cases.items()}
    )


def test_integer_parsing_truncates_toward_zero(check):
    valid_cases = {
        "2024.0": 2024,
        " 2024 ": 2024,
        "2.024": 2,
        "-7.9": -7,
        "2.024e3": 2024,
        ".5": 0,
        "0e99": 0,
    }
    edge_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "5." + "9" * 60: 5,
        "1e-999999999": 0,
    }
    invalid_inputs = [
        "2,024",
        "nan",
        "inf",
        "12d",
        "0x10",
        "2147483648",
        "1e999999999",
        "\xa07",
        "",
        None,
    ]
    check(
        lambda value: parsing.parse_truncated_int(value, -1),
        valid_cases | edge_cases | dict.fromkeys(invalid_inputs, -1),
    )


def test_money_parsing_defaults_to_zero_for_invalid_input(check):
    valid_cases = {
        "R$ 12,50": "12.5",
        "7.25": "7.25",
        "\xa0-R$3\t": "-3",
        "1e2": "100",
        "-0.00005": "-0.0001",
    }
    invalid_inputs = [
        "R$ 1.234,56",
        "r$ 1",
        "nan",
        "12d",
        "1e15",
        "1e-999999999",
        "- 1",
        "",
        None,
    ]
    amounts = {value: Decimal(amount) for value, amount in valid_cases.items()}
    check(parsing.read_money, amounts | dict.fromkeys(invalid_inputs, 0))
    check(
        lambda value: parsing.read_money(value, thousands=True),
        amounts | {"R$ 1.234,56": Decimal("1234.56")},
    )


@given(NUMERIC_STRING_LISTS)
def test_money_parsing_matches_python_decimal(check, values):
    def parse_with_decimal(value: str) -> Decimal:
        cleaned = value.replace(",", ".").replace("R$", "").strip()
        if (
            not NUMBER_PATTERN.fullmatch(cleaned)
            or not -(10**15) < Decimal(cleaned) < 10**15
        ):
            return Decimal(0)
        return Decimal(cleaned).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    check(parsing.read_money, {value: parse_with_decimal(value) for value in values})


def test_nearest_minute_rounds_up_from_just_under_thirty_seconds(check):
    cases = {
        at("2023-01-31 23:59:29.998"): at("2023-01-31 23:59"),
        at("2023-01-31 23:59:29.999"): at("2023-02-01 00:00"),
        at("2024-09-07 23:59:45"): at("2024-09-08 00:00"),
        None: None,
    }
    check(clock.nearest_minute, cases, "timestamp_ntz")


@given(DATETIME_LISTS)
def test_timestamp_ntz_functions_match_python(check, timestamps):
    timestamps = [*timestamps, at("2024-09-08 00:30:00.7")]
    reference_fns = {
        clock.time_text: lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}",
        clock.day_text: lambda ts: f"{ts:%d-%m-%Y}",
        clock.period_of: lambda ts: f"{ts:%Y-%m}",
        (lambda value: clock.floor_to(value, clock.SECOND)): lambda ts: ts.replace(
            microsecond=0
        ),
    }
    for column_fn, reference_fn in reference_fns.items():
        check(column_fn, {ts: reference_fn(ts) for ts in timestamps}, "timestamp_ntz")


@pytest.mark.parametrize("zone", ["Etc/GMT+3", "Europe/Lisbon"])
def test_local_time_is_correct_during_session_timezone_dst_overlap(check, zone):
    instants = [
        datetime(2024, 4, 7, 1, tzinfo=UTC) + timedelta(minutes=30 * step)
        for step in range(8)
    ]
    cases = {
        instant: instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for instant in instants
    }
    check(lambda value: clock.to_local_time(value, zone), cases, "timestamp")


@given(
    st.lists(
        st.text("aÉ \t\r\n\x1c\x85\xa0\u2003\u200b\u3000", max_size=6), min_size=200
    )
)
def test_trimming_matches_python_strip(check, values):
    check(text.trimmed, {None: "", **{value: value.strip() for value in values}})


def test_keyword_matching_ignores_case_but_not_accents(check):
    cases = {
        "Pequena CIRURGIA": True,
        "LABORATÓRIO": True,
        "Laboratorio": False,
        "Cirúrgia": False,
        None: None,
    }
    check(lambda value: text.contains_any(value, ["Cirurgia", "Laboratório"]), cases)


def test_code_normalization_preserves_leading_spaces_and_tabs(check):
    check(text.folded_code, {"fat  ": "FAT", " p": " P", "a\t": "A\t", "é": "é"})


def test_canonical_name_normalizes_case_accents_and_whitespace(check):
    spellings = [
        "São  João",
        " SÃO\xa0JOÃO\n",
        unicodedata.normalize("NFD", "são joão"),
    ]
    check(
        text.canonical_name,
        dict.fromkeys(spellings, "sao joao")
        | dict.fromkeys(["", " \t", "\u0301", None]),
    )
