"""Test column expressions on edge cases that a naive cast or truncation would get wrong."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from stemhouse.functions import dates
from stemhouse.functions.measures import flag_to_int
from stemhouse.functions.parsing import parse_text
from stemhouse.functions.spelling import plain_form
from tests import plain_feeds as plain
from tests.builders import at, make_df


def assert_maps(spark, column_fn: Callable, input_type: str, cases: dict) -> None:
    input_df = make_df(spark, f"x {input_type}", *((value,) for value in cases))
    assert dict(input_df.select("x", column_fn(col("x"))).collect()) == cases


def nulls(*values: object) -> dict:
    return dict.fromkeys((None, *values))


PARSE_CASES = {
    "int": {
        " +3 ": 3,
        "3.0": 3,
        "3.": 3,
        "1.2E+3": 1200,
        "1200e-2": 12,
        "-0.0e-5": 0,
        "007": 7,
    }
    | nulls(
        "",
        "3.5",
        "2147483648",
        "\t3",
        "3\n",
        "1 000",
        "٣",
        ".",
        "1e",
        "0x10",
        "1e-9999",
    ),
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "0e99": 0,
    }
    | {"0e10000": 0, "0e-99999999999": 0, "1" + "0" * 10_000 + "e-10000": 1}
    | nulls("9223372036854775808", "1e19", "3." + "0" * 40 + "1", "1e999999999999"),
    "decimal(18,2)": {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        ".5e1": Decimal(5),
    }
    | {"7e-999999999": Decimal(0)}
    | nulls("1e16", "1e999999999", "1,5", "NaN"),
    "double": {" 1.5e-3": 0.0015, "5": 5.0}
    | nulls("1e999", "Infinity", "NaN", "1d", "1f"),
    "boolean": {"TRUE": True, "FALSE": False} | nulls("true", "1", "TRUE "),
    "date": {"2020-02-29": date(2020, 2, 29)}
    | nulls("2021-02-29", "2021-2-4", "2021-02-04 10:00"),
    "timestamp_ntz": {" 2021-02-04 ": at("2021-02-04")}
    | {"2021-02-04T06:30:00.5": at("2021-02-04 06:30:00.500")}
    | nulls(
        "2021",
        "2021-02-04 06:30",
        "2021-02-04 06:30:60",
        "2021-02-04 06:30:00Z",
        "0000-01-01",
    )
    | nulls("2021-02-04 06:30:00.", "2021-02-04 06:30:00.1234567"),
    "string": {" a ": " a ", "": ""},
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_text_returns_typed_value_or_null(spark, kind):
    data_type = DataType.fromDDL(kind)
    assert_maps(
        spark, lambda text: parse_text(text, data_type), "string", PARSE_CASES[kind]
    )


@pytest.mark.parametrize("kind", ["int", "bigint", "decimal(18,2)", "double"])
@given(
    st.lists(
        st.from_regex(r"\A ?-?[019]{0,20}\.?[05]{0,4}(e-?[0-9]{1,2})?\Z"), min_size=60
    )
)
def test_numeric_parsing_matches_exact_decimal_reference(spark, kind, texts):
    expected = {
        text: plain.cast_cell(plain.Cell(text), kind.partition("(")[0])
        for text in texts
    }
    assert_maps(
        spark, lambda text: parse_text(text, DataType.fromDDL(kind)), "string", expected
    )


def test_iso_year_differs_from_calendar_year_at_year_boundary(spark):
    assert_maps(
        spark,
        dates.iso_year,
        "date",
        {date(2021, 1, 1): 2020, date(2024, 12, 30): 2025},
    )
    assert_maps(spark, dates.date_key, "date", {date(2021, 1, 9): 20210109, None: None})


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = at("2021-03-14T02:30:15.5")
    assert_maps(
        spark, dates.floor_hour, "timestamp_ntz", {dst_gap_ts: at("2021-03-14T02:00")}
    )
    start = dates.timestamp_ntz_literal(at("2021-03-14T01:00"))
    expected_seconds = {
        at("2021-03-14T04:00"): 3 * 3600,
        at("2021-03-14T00:59:59.5"): -1,
    }
    assert_maps(
        spark,
        lambda end: dates.seconds_between(start, end),
        "timestamp_ntz",
        expected_seconds,
    )


def test_flag_to_int_returns_zero_or_one(spark):
    assert_maps(spark, flag_to_int, "boolean", {True: 1, False: 0, None: 0})
    assert_maps(spark, flag_to_int, "int", {2: 1, 0: 0})


def test_plain_form_trims_spaces_and_normalizes_case_and_unicode(spark):
    expected = {" an\u0303il ": "AÑIL", "Straße": "STRASSE", "\ta": "\tA", None: None}
    assert_maps(spark, plain_form, "string", expected)
