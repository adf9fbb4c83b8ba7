import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from driftline.functions import network, numbers, text, times
from driftline.functions.numbers import LONG_MAX, LONG_MIN
from driftline.functions.search import count_at_most
from tests.comparing import assert_rows_equal
from tests.feeds import at, create_df


@pytest.fixture(scope="module", params=["ANSI on", "ANSI off"])
def check(request, spark):
    """Return a helper that checks a column function against `(*inputs, expected)` cases."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param == "ANSI on")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")

    def check_cases(function, types: str, cases: list[tuple]) -> None:
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types.split())
        )
        df = create_df(session, schema, [case[:-1] for case in cases])
        assert_rows_equal(
            df.withColumn("result", function(*map(F.col, df.columns))), cases
        )

    return check_cases


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(check):
    valid_cases = [
        ("5", 5),
        ("+5", 5),
        ("-0", 0),
        ("0" * 30 + "7", 7),
        (str(LONG_MIN), LONG_MIN),
    ]
    invalid_inputs = [
        None,
        "",
        "+",
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1e2",
        "0x1f",
        "٥",
        "5L",
        str(LONG_MAX + 1),
    ]
    check(
        numbers.parse_long,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )
    check(
        numbers.parse_int,
        "string",
        [("-2147483648", -(2**31)), ("2147483648", None), ("007", 7)],
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    df = create_df(spark, "value string", [("1",), ("5.0",)])
    with pytest.raises(PySparkException, match="not a 32-bit integer: '5.0'"):
        df.select(numbers.parse_int(F.col("value"), strict=True)).collect()


def test_float_parsing_follows_java_literal_syntax(check):
    valid_cases = [
        ("5.", 5.0),
        (".5", 0.5),
        ("1e3", 1000.0),
        ("4.5f", 4.5),
        ("\x01 2D\n", 2.0),
        ("0x1p3", 8.0),
    ]
    edge_cases = [
        ("-NaN", math.nan),
        ("+Infinity", math.inf),
        ("1e999", math.inf),
        ("1e-999", 0.0),
    ]
    # Parsing this as a double first would round twice and give the next float up.
    near_tie = [("1.00000017881393421514957253748434595763683319091796875", 1 + 2**-23)]
    invalid_inputs = [
        "",
        ".",
        "inf",
        "nan",
        "NaNf",
        "1e",
        "0x1",
        "1,5",
        "1.5ff",
        "\xa01",
        "1" * 5000 + "x",
    ]
    check(
        numbers.parse_float,
        "string",
        valid_cases
        + edge_cases
        + near_tie
        + [(value, None) for value in invalid_inputs],
    )


def test_arithmetic_wraps_or_saturates_on_overflow(check):
    wrapping_cases = [
        (1, 2, 3),
        (LONG_MAX, 1, LONG_MIN),
        (LONG_MIN, -1, LONG_MAX),
        (LONG_MIN, LONG_MIN, 0),
    ]
    check(numbers.wrapping_add, "bigint bigint", [*wrapping_cases, (None, 1, None)])
    saturating_cases = [
        (5, 7, -2),
        (1, LONG_MIN, LONG_MAX),
        (LONG_MIN, 1, LONG_MIN),
        (1, None, None),
    ]
    check(numbers.saturating_subtract, "bigint bigint", saturating_cases)
    check(
        lambda n: numbers.saturating_add(n, 5),
        "bigint",
        [(1, 6), (LONG_MAX - 1, LONG_MAX), (None, None)],
    )


def test_floor_to_multiple_rounds_toward_negative_infinity(check):
    cases = [
        (0, 0),
        (999, 0),
        (1000, 1000),
        (-1, -1000),
        (-1000, -1000),
        (LONG_MIN, None),
    ]
    check(lambda number: numbers.floor_to_multiple(number, 1000), "bigint", cases)


def test_period_start_uses_utc_regardless_of_session_time_zone(check):
    cases = [(at(0), at(0)), (at(3_599_999), at(0)), (at(-0.001), at(-3_600_000))]
    check(
        lambda timestamp: times.period_start(timestamp, times.HOUR_MS),
        "timestamp",
        cases,
    )


def test_tokenization_keeps_empty_token_only_at_start(check):
    cases = [
        ("--x", ["", "x"]),
        ("x--", ["x"]),
        ("---", []),
        ("", [""]),
        ("Café_1 B", ["caf", "_1", "b"]),
    ]
    check(text.tokens, "string", [*cases, (None, None)])
    check(text.words, "string", [("--x\ny", ["x", "y"]), ("", [])])


def test_lines_split_on_line_feeds_only(check):
    cases = [
        ("a\r\nb\rc\r\r\n", ["a", "b\rc\r"]),
        ("\n", [""]),
        ("a\n\n", ["a", ""]),
        ("a\r", ["a\r"]),
    ]
    check(text.lines, "string", [*cases, ("", None), (None, None)])


def test_ipv4_addresses_round_trip(check):
    valid_cases = [
        ("192.168.0.40", "192.168.0.40"),
        ("010.001.000.099", "10.1.0.99"),
        ("0.0.0.0", "0.0.0.0"),
    ]
    invalid_inputs = [
        None,
        "",
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4\n",
        "1.2.3.4:80",
        "localhost",
    ]
    cases = valid_cases + [(value, None) for value in invalid_inputs]
    check(
        lambda value: network.format_ipv4(network.ipv4_number(value)), "string", cases
    )
    check(network.ipv4_number, "string", [("255.255.255.255", 2**32 - 1)])


@pytest.mark.parametrize("ascending", [[], [4], [1, 3, 3, 8], list(range(0, 14, 2))])
def test_binary_search_count_matches_linear_scan(check, ascending):
    cases = [
        (value, sum(element <= value for element in ascending))
        for value in range(-1, 15)
    ]
    check(lambda value: count_at_most(ascending, value), "bigint", [*cases, (None, 0)])
