"""Tests for scalar column expressions against hand-computed values. Names and malformed inputs are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F
from gridstar.functions.identifiers import (
    build_composite_key,
    display_name,
    folded_name,
    extract_id_number,
)
from gridstar.functions.times import (
    to_epoch_seconds,
    clock_time,
    truncate_to_month,
    parse_month,
)
from gridstar.functions.values import to_number, to_whole_number, nullify_markers
from gridstar.sources.literals import create_literal_df


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
):
    """Assert that an expression over the ``value`` column maps each key of ``expected`` to its value.

    A null input is also checked, and is expected to return null by default.
    """
    expected = {None: None, **expected}
    df = create_literal_df(spark, [[value] for value in expected], f"value {data_type}")
    assert dict(map(tuple, df.select("value", expression).collect())) == expected


def test_number_parsing(spark):
    invalid = dict.fromkeys(
        ["DSQ", "181,250", "1e3", "1.", ".5", "NaN", "1\n", "\t1", "", "1" * 19]
    )
    integers = {"4": 4, "4.00": 4, " +7 ": 7, "-3": -3}
    assert_expression_results(
        spark, to_number(F.col("value")), {**invalid, **integers, "4.5": 4.5}
    )
    fractional = dict.fromkeys(["4.5", "4." + "0" * 30 + "1"])
    assert_expression_results(
        spark,
        to_whole_number(F.col("value")),
        {**invalid, **integers, **fractional, "9" * 18: 10**18 - 1},
    )


def test_null_markers_require_exact_match(spark):
    assert_expression_results(
        spark,
        nullify_markers(F.col("value")),
        {"\\N": None, "": None, "a\\Nb": "a\\Nb", " ": " "},
    )


def test_clock_time_ignores_utc_offset_and_session_time_zone(spark):
    valid = {
        "2021-03-28T15:00:00+02:00": datetime(2021, 3, 28, 15),
        "2018-11-04T00:30:00Z": datetime(2018, 11, 4, 0, 30),
        "2020-02-29": datetime(2020, 2, 29),
    }
    invalid = [
        "2021-02-30",
        "TBC",
        "2021-03-28 15:00:00",
        "2021-03-28T24:00:00",
        "2021-3-1",
        "2021-03-28Z",
    ]
    assert_expression_results(
        spark, clock_time(F.col("value")), {**valid, **dict.fromkeys(invalid)}
    )
    epoch_seconds = {"1969-12-31T23:59:59": -1, "2018-11-04T00:30:00": 1_541_291_400}
    assert_expression_results(
        spark, to_epoch_seconds(clock_time(F.col("value"))), epoch_seconds
    )
    assert_expression_results(
        spark,
        truncate_to_month(clock_time(F.col("value"))),
        {"2020-03-01T00:00:00+12:00": date(2020, 3, 1)},
    )


def test_parse_month(spark):
    malformed = dict.fromkeys(
        ["2005-13", "2005-1", "2005-03-01", " 2005-03", "03/2005"]
    )
    assert_expression_results(
        spark, parse_month(F.col("value")), {"2005-03": date(2005, 3, 1), **malformed}
    )


def test_extract_id_number(spark):
    assert_expression_results(
        spark,
        extract_id_number("value"),
        {"ev:team:130": 130, "a007b99": 7, "none": None, f"x{'9' * 19}y5": None},
    )


def test_name_normalization(spark):
    equivalent_names = dict.fromkeys(
        ["Núñez, Ana", "Núñez, Ana", "ANA  nunez.", "ana-Nuñez2"], "ana nunez"
    )
    other_names = {
        "Nunez, A.": "a nunez",
        "Йов, Лев": "иов лев",
        ", 12": None,
        "": None,
    }
    assert_expression_results(
        spark, folded_name("value"), {**equivalent_names, **other_names}
    )


def test_composite_key_and_display_name_concatenation(spark):
    df = create_literal_df(
        spark, [("1", "23", None), ("12", "3", None)], "a string, b string, c string"
    )
    actual_df = df.select(
        build_composite_key(*"abc"),
        build_composite_key(*"ab", separator="|"),
        *map(display_name, "aa", "bc"),
    )
    assert list(map(tuple, actual_df.collect())) == [
        ("123nan", "1|23", "1, 23", None),
        ("123nan", "12|3", "12, 3", None),
    ]
