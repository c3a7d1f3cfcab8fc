"""Tests for column expressions, focusing on edge cases where implementations tend to differ."""

import csv
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from stumpline.functions import bitsets, csv_text, numbers, scoring, text, times
from stumpline.sources.datasets import create_local_df
from tests.support import configured

FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)

LENIENT_INT_CASES = {
    "12": 12,
    " 12 ": 12,
    "\t12\n": 12,
    "+7": 7,
    "007": 7,
    "9.9": 9,
    "-9.9": -9,
    "5.": 5,
    ".5": 0,
    ".": 0,
    "2147483647": 2**31 - 1,
    "-2147483648.9": -(2**31),
    **dict.fromkeys(
        [None, "", " ", "-", "NA", "NaN", "12*", "1e2", "1,000", "2147483648", "٣"]
    ),
}


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate the expression on each input and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_truncates_plain_decimals_and_rejects_invalid_input(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, numbers.lenient_int, LENIENT_INT_CASES
        ) == list(LENIENT_INT_CASES.values())


@FEW_EXAMPLES
@given(st.lists(st.text("0129.+- \te", max_size=12), min_size=100, max_size=200))
def test_lenient_int_matches_non_ansi_cast(spark, texts):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        expected = evaluate_expression(spark, lambda value: value.cast("int"), texts)
    assert evaluate_expression(spark, numbers.lenient_int, texts) == expected


def test_known_text_trims_only_spaces(spark):
    expected = {
        " a  b ": "a  b",
        "\ta": "\ta",
        " NA ": None,
        "na": "na",
        "  ": None,
        None: None,
    }
    assert evaluate_expression(
        spark, lambda _: text.known_text("value"), expected
    ) == list(expected.values())


def test_capitalised_lowercases_all_but_first_letter(spark):
    names = ["matches", "üMPIRE List", ""]
    assert evaluate_expression(spark, text.capitalised, names) == [
        "Matches",
        "Ümpire list",
        "",
    ]


def test_parse_day_accepts_three_formats_and_rejects_invalid_dates(spark):
    valid_dates = ["29-02-2024", "29/02/2024", "2024-02-29"]
    invalid_dates = [
        "29-02-2023",
        "1-3-2022",
        "12-03/2022",
        "2024/02/29",
        "29-02-2024\n",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, times.parse_day, valid_dates)
        == [date(2024, 2, 29)] * 3
    )
    assert evaluate_expression(spark, times.parse_day, invalid_dates) == [None] * len(
        invalid_dates
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2021, 3, 14, 5, 45, 7, 120_000, tzinfo=timezone.utc),
        datetime(2022, 1, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=timezone.utc),
    ]
    formatted = evaluate_expression(spark, times.iso_instant, timestamps, "timestamp")
    assert formatted == [ts.isoformat() for ts in timestamps]
    assert evaluate_expression(spark, times.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_overs_as_balls_counts_six_balls_per_over(spark):
    expected = {
        "20": 120,
        "9.2": 56,
        "0.5": 5,
        "9.6": None,
        "9.": None,
        "100": None,
        "x": None,
    }
    assert evaluate_expression(spark, scoring.overs_as_balls, expected) == list(
        expected.values()
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=5), min_size=2, max_size=5), min_size=50
    )
)
def test_split_cells_matches_csv_module(spark, records):
    def quote_cell(cell):
        return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"') else cell

    lines = [",".join(map(quote_cell, cells)) for cells in records]
    assert evaluate_expression(spark, csv_text.split_cells, lines) == list(
        csv.reader(lines)
    )
    assert evaluate_expression(spark, csv_text.count_cells, lines) == [
        len(cells) for cells in records
    ]


def test_unclosed_quote_terminates_at_end_of_line(spark):
    assert evaluate_expression(spark, csv_text.split_cells, ['1,"a, b']) == [
        ["1", "a, b"]
    ]
    assert evaluate_expression(
        spark, csv_text.has_open_quote, ['1,"a, b', '"a""b"']
    ) == [True, False]


def test_long_strings_are_parsed_without_truncation(spark):
    cell = 'say "hi", ' * 30_000
    line = '1,"' + cell.replace('"', '""') + '",2'
    assert evaluate_expression(spark, csv_text.split_cells, [line]) == [
        ["1", cell, "2"]
    ]
    assert evaluate_expression(
        spark, csv_text.first_text_line, [" \r\n" * 30_000 + line + "\nx"]
    ) == [line]


def test_bitsets_count_distinct_values(spark):
    ids = [
        (n, n if n % 2 else None) for n in (-65, -1, -1, 0, 1, 63, 63, 64, 2**63 - 1)
    ]
    bitsets_df = (
        create_local_df(spark, ids, "id bigint, odd_id bigint")
        .groupBy(bitsets.word_index("id"))
        .agg(
            bitsets.bitset_agg("id").alias("all"),
            bitsets.bitset_agg("odd_id").alias("odd"),
        )
    )
    counts_df = bitsets_df.agg(
        F.sum(bit_count("all")), F.sum(bitsets.count_difference("all", "odd"))
    )
    assert tuple(counts_df.first()) == (7, 2)
