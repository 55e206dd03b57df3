import sys
import unicodedata

from pyspark.sql import functions as F

from tapelake.functions import dates, numbers, text
from tapelake.functions.lexicons import FINANCE_TERMS
from tests.builders import day, parse_utc_timestamp, table, values


def apply(column_fn, data_type: str, inputs) -> list:
    input_df = table(f"place int, value {data_type}", enumerate(inputs))
    result_df = input_df.select("place", column_fn(F.col("value")).alias("result"))
    return [result for _, result in values(result_df)]


def assert_function_outputs(column_fn, data_type: str, expected: dict) -> None:
    assert dict(zip(expected, apply(column_fn, data_type, expected))) == expected


def test_text_functions_handle_unicode_whitespace(spark):
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    spaces = sorted(separators | set("\t\n\v\f\r\x85"))
    padded = [f"{space}a{space}{space}🚀{space}" for space in spaces]
    assert apply(text.strip, "string", padded) == [value[1:-1] for value in padded]
    assert set(apply(text.squeeze, "string", padded)) == {" a 🚀 "}
    assert not any(apply(text.has_content, "string", spaces))
    non_space = "\N{ZERO WIDTH SPACE}"
    assert_function_outputs(
        text.strip, "string", {" ": "", "a": "a", non_space: non_space, None: None}
    )


def test_unwrap_removes_at_most_one_level_of_quoting(spark):
    expected = {
        "b'Rates up'": "Rates up",
        'b"Rates up"': "Rates up",
        '"Rates up"': "Rates up",
        "b'\"twice\"'": '"twice"',
        "b'": "",
        '"': "",
        "b'open": "b'open",
        "'single'": "'single'",
        None: None,
    }
    assert_function_outputs(text.unwrap, "string", expected)


def test_contains_any_matches_substrings_unless_whole_words_requested(spark):
    titles = ["A new WINDOW", "The Dow, again", "S&P slips", "Gardening"]
    substring_matches = apply(
        lambda col: text.contains_any(col, FINANCE_TERMS), "string", titles
    )
    word_matches = apply(
        lambda col: text.contains_any(col, FINANCE_TERMS, True), "string", titles
    )
    assert substring_matches == [True, True, True, False]
    assert word_matches == [False, True, True, False]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        " 2 ": 2.0,
        "-.5": -0.5,
        "3.": 3.0,
        "+1e3": 1000.0,
        "2.5E-1": 0.25,
    }
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "N/A",
        "$9.5",
        "",
        "1f",
        "0x1p3",
        "1,5",
        None,
    ]
    assert_function_outputs(
        numbers.parse_decimal, "string", valid | dict.fromkeys(invalid)
    )


def test_whole_part_truncates_toward_zero_and_returns_null_on_overflow(spark):
    expected = {
        2.7: 2,
        -2.7: -2,
        2.0**63: None,
        -(2.0**63): -(2**63),
        -1e30: None,
        None: None,
    }
    assert_function_outputs(numbers.whole_part, "double", expected)


def test_parse_day_uses_first_ten_characters(spark):
    leap_day = day("2024-02-29")
    valid = {
        "2024-02-29": leap_day,
        "2024-02-29T23:59:59": leap_day,
        "2024-02-29 junk": leap_day,
    }
    invalid = [
        "2023-02-29",
        "2026-13-01",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "0000-01-01",
        None,
    ]
    assert_function_outputs(dates.parse_day, "string", valid | dict.fromkeys(invalid))


def test_negative_epoch_times_floor_to_previous_day(spark):
    expected = {
        -1: day("1969-12-31"),
        0: day("1970-01-01"),
        2**63 - 1: day("2262-04-11"),
    }
    assert_function_outputs(
        lambda nanos: dates.to_utc_date(dates.epoch_nanos_to_timestamp(nanos)),
        "bigint",
        expected,
    )


def test_invalid_epoch_times_return_null(spark):
    assert_function_outputs(
        dates.instant_of_epoch_millis,
        "double",
        dict.fromkeys([1.5, 1e300, float("inf")]),
    )
    assert_function_outputs(
        dates.day_of_epoch_seconds, "double", {86399.9: day("1970-01-01"), -1e300: None}
    )


def test_to_local_timestamp_handles_dst_transitions(spark):
    expected = {
        parse_utc_timestamp("2025-11-02 05:30"): "2025-11-02 01:30:00",
        parse_utc_timestamp("2025-11-02 06:30"): "2025-11-02 01:30:00",
        parse_utc_timestamp("2026-03-08 06:59"): "2026-03-08 01:59:00",
        parse_utc_timestamp("2026-03-08 07:00"): "2026-03-08 03:00:00",
    }
    assert_function_outputs(
        lambda col: dates.to_local_timestamp(col).cast("string"), "timestamp", expected
    )
