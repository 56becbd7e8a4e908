"""Tests for column expressions, checked against exact Python arithmetic and known examples."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from opsight.functions import coordinates, formats, literals, numbers, times
from tests.support.tables import utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over columns passed as lists."""

    def evaluate_expression(expression, **columns) -> list:
        result_df = spark.createDataFrame(pa.table(columns)).select(expression)
        return result_df.toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_examples(column_func, examples: dict) -> None:
        assert (
            dict(zip(examples, evaluate(column_func("x"), x=list(examples))))
            == examples
        )

    return assert_examples


def test_literals_are_decoded(check):
    examples = {
        "NULL": None,
        "'NULL'": "NULL",
        "''": "",
        "-1.50": "-1.50",
        r"'a\'b\nc\\nd\%'": "a'b\nc\\nd%",
        r"'dir\\ x\\'": "dir\\ x\\",
        "'unclosed": "'unclosed",
        "'a' 'b'": "'a' 'b'",
    }
    check(literals.decode, examples)


def test_encoded_literals_round_trip_and_contain_no_newlines(evaluate):
    rng = Random(0)
    texts = [
        None,
        *("".join(rng.choices("\\'nt \n\r\t;é🎫", k=n % 9)) for n in range(2_000)),
    ]
    assert evaluate(literals.decode(literals.encode("x")), x=texts) == texts
    assert not any(
        "\n" in literal for literal in evaluate(literals.encode("x"), x=texts)
    )


def test_long_literals_are_decoded_without_truncation(evaluate):
    assert evaluate(literals.decode("x"), x=["'" + r"a\'" * 300_000 + "'"]) == [
        "a'" * 300_000
    ]


def test_division_is_exact_for_64_bit_values(evaluate):
    boundary_values = [0, 1, -1, 5, 199, -199, 200, 2**53 + 1, 2**63 - 1, -(2**63)]
    pairs = [(a, b) for a in boundary_values for b in (1, 3, 200, 1_000, 2**63 - 1)]
    columns = {"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}

    def evaluate_as_hundredths(expression) -> list[int]:
        return [int(value * 100) for value in evaluate(expression, **columns)]

    exact = [Fraction(100 * a, b) for a, b in pairs]
    rounded = [int(value + Fraction(1 if value > 0 else -1, 2)) for value in exact]
    assert evaluate_as_hundredths(numbers.truncated_ratio("a", "b", 2)) == [
        int(value) for value in exact
    ]
    assert evaluate_as_hundredths(numbers.rounded_ratio("a", "b", 2)) == rounded
    assert evaluate(numbers.floor_div("a", col("b")), **columns) == [
        a // b for a, b in pairs
    ]


def test_division_by_zero_returns_null(check):
    check(
        lambda x: numbers.truncated_ratio(7, x, 1),
        {0: None, None: None, 2: Decimal("3.5")},
    )


def test_log_number_parses_numeric_suffix(check):
    examples = {
        "db.000812": 812,
        "a.1.1000000": 1_000_000,
        "db.index": None,
        "812": None,
    }
    check(coordinates.log_number, examples | {"db." + "9" * 20: None, "db.1\n": None})


def test_resolve_timespec_handles_valid_and_invalid_specs(check):
    valid = {
        "now": "2024-03-31 12:30:00",
        "-1m": "2024-02-29 12:30:00",
        "+36h": "2024-04-02 00:30:00",
        "1w.startof": "2024-04-01 00:00:00",
        "-2q startof": "2023-07-01 00:00:00",
        "0y.startof": "2024-01-01 00:00:00",
        "86400": "1970-01-02 00:00:00",
        "2024-07-01 12:00:00": "2024-07-01 12:00:00",
        "2024-07-01 12:00:00 Europe/Lisbon": "2024-07-01 11:00:00",
    }
    invalid = ["", "NOW", " now", "1x", "1d.start", "9000y", "9" * 30, "9" * 30 + "d"]
    invalid += ["2024-02-30 00:00:00", "2024-07-01 12:00:00 Moon/Base"]
    reference_time = times.timestamp_literal("2024-03-31 12:30:00")
    examples = {spec: utc(time) for spec, time in valid.items()} | dict.fromkeys(
        invalid
    )
    check(lambda x: times.resolve_timespec(x, reference_time), examples)


def test_log_timestamps_are_parsed(check):
    examples = {"240709  3:05:00": utc("2024-07-09 03:05:00"), "240230 10:00:00": None}
    check(times.parse_log_time, examples | {"990101 00:00:00": utc("2099-01-01")})


def test_report_formats(check):
    sizes = {0: "0.00K", 1_024_767: "1000.75K", 1_024_768: "1.00M", 2**30: "1047.79M"}
    check(formats.size_text, sizes | {2**30 + 1: "1.00G", None: None})
    check(formats.count_text, {0: None, 999_999: "999999", 1_059_999: "1.05M"})
    check(formats.clock_text, {0: "0:00:00", 360_061: "100:01:01", None: None})
    check(formats.duration_text, {276: "0+00:04:36", 90_000: "1+01:00:00"})
    check(formats.eta_text, {65: "0d01h05m", 1_440: "1d00h00m", None: "estimating"})
