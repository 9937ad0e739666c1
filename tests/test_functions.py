"""Test column expressions on boundary values."""

from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairsignal.functions import clock, formatting, pairs, parsing, risk


def evaluate_expression(spark, expression, values) -> dict:
    """Evaluate an expression over column ``x`` and map each input value to its result."""
    table = (
        spark.createDataFrame(pa.table({"x": list(values)}))
        .repartition(1)
        .select("x", expression)
        .toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in table.columns)))


@pytest.fixture(params=["true", "false"], autouse=True)
def any_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {
        " 3 ": 3,
        "+3.1": 3.1,
        ".5": 0.5,
        "4.": 4,
        "-4.5E-1": -0.45,
        "1e1": 10,
        "1e-400": 0,
    }
    invalid = [None, "", " ", "NaN", "inf", "Infinity", "abc", "1e400", "-1e400"]
    malformed = [
        "1,5",
        "−2.5",
        "1d",
        "1f",
        "0x1p2",
        "0X1P2",
        "\t3",
        "3\n",
        "１",
        "1 2",
        ".",
        "-",
        "1e",
        "1/",
    ]
    expected = {**valid, **dict.fromkeys(invalid + malformed)}
    assert evaluate_expression(spark, parsing.parse_double("x"), expected) == expected


def test_integer_parsing_truncates_and_returns_null_on_overflow(spark):
    ints = {
        "3.9": 3,
        "-3.9": -3,
        ".5": 0,
        "1e2": 100,
        "2147483647.5": 2**31 - 1,
        "2147483648": None,
        "1e400": None,
    }
    ints |= {
        "2." + "9" * 20: 2,
        "-2." + "9" * 60: -2,
        "0." + "9" * 25: 0,
        "0.0" + "9" * 30 + "e2": 9,
    }
    assert evaluate_expression(spark, parsing.parse_int("x"), ints) == ints
    longs = {
        "2147483648": 2**31,
        " 9007199254740993 ": 2**53 + 1,
        "9223372036854775807.5": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e18": 10**18,
        "1e19": None,
        "0.00000000000000000001": 0,
    }
    assert evaluate_expression(spark, parsing.parse_long("x"), longs) == longs


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark):
    invalid = [
        None,
        "",
        "nan",
        "20240230",
        "20230229",
        "20241301",
        "00000101",
        "2024011 ",
        "2024011T",
        "20240101\n",
    ]
    expected = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
        **dict.fromkeys(invalid),
    }
    assert evaluate_expression(spark, parsing.parse_day("x"), expected) == expected


def test_parse_file_timestamp_accepts_only_valid_utc_timestamps(spark):
    invalid = [
        "20240301.zip",
        "20240230000000",
        "20240301240000",
        "20240301000060",
        "latest-20240301000000",
    ]
    expected = {
        "20240301234559.zip": datetime(2024, 3, 1, 23, 45, 59, tzinfo=timezone.utc),
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate_expression(spark, parsing.parse_file_timestamp("x"), expected)
        == expected
    )


def test_utc_day_ignores_session_time_zone(spark):
    instants = [
        datetime(*parts, tzinfo=timezone.utc)
        for parts in ((2024, 3, 1, 23), (1969, 12, 31, 23, 59, 59, 5))
    ]
    assert evaluate_expression(spark, clock.utc_day("x"), instants) == {
        instant: instant.date() for instant in instants
    }


def test_pair_id_and_ordered_actors_are_symmetric(spark):
    events_df = spark.createDataFrame(
        pa.table({"actor1": ["A-1", "𝐀", "Ａ"], "actor2": ["B", "Ａ", "𝐀"]})
    )
    actual = events_df.select(
        pairs.pair_id(), F.array(*pairs.ordered_actors().values())
    ).collect()
    assert actual == [
        ("A-1-B", ["A-1", "B"]),
        ("Ａ-𝐀", ["Ａ", "𝐀"]),
        ("Ａ-𝐀", ["Ａ", "𝐀"]),
    ]


def test_tier_boundaries(spark):
    expected = {0.0: 1, 0.149: 1, 0.15: 2, 0.35: 3, 0.65: 3, 0.651: 4, 1.0: 4}
    assert evaluate_expression(spark, risk.risk_tier(F.col("x")), expected) == expected


def test_format_one_decimal_rounds_half_to_even(spark):
    expected = {
        0.25: "0.2%",
        0.75: "0.8%",
        0.05 * 7: "0.4%",
        0.15 * 3: "0.4%",
        14.0: "14.0%",
        1e7: "10000000.0%",
    }
    assert (
        evaluate_expression(
            spark, formatting.format_one_decimal(F.col("x"), "%"), expected
        )
        == expected
    )
