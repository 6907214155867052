"""Tests for strict parsing of dates, times, numbers and quoted fields. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when
from pyspark.sql.types import DoubleType, IntegerType

from tallyworks.functions import delimited, temporal, text
from tallyworks.session import session_settings
from tests.support import create_df


def read_integer(column):
    return text.parse_number(column, IntegerType())


def read_double(column):
    return text.parse_number(column, DoubleType())


def read_fields(column):
    return when(delimited.is_well_quoted(column), delimited.split_fields(column))


CASES = [
    (
        temporal.named_month_date,
        {
            "7-Jan-24": date(2024, 1, 7),
            "29-FEB-24": date(2024, 2, 29),
            "01-dec-99": date(2099, 12, 1),
        },
        [
            "29-Feb-23",
            "7-January-24",
            "7-Jan-2024",
            " 7-Jan-24",
            "7-Jan-24\n",
            "007-Jan-24",
            "٧-Jan-24",
        ],
    ),
    (
        temporal.month_first_date,
        {
            "1/2/2024": date(2024, 1, 2),
            "12/31/1999": date(1999, 12, 31),
            "10/10/1582": date(1582, 10, 10),
        },
        ["13/1/2024", "2/30/2024", "1/2/24", "1/2/0000", "1/2/20245"],
    ),
    (
        temporal.partial_date,
        {
            "2011": date(2011, 1, 1),
            "2011-05": date(2011, 5, 1),
            "2011-05-06": date(2011, 5, 6),
        },
        ["0000", "2011-5", "2011-13", "2011-02-30", "2011-05-06T00", "unknown"],
    ),
    (
        temporal.day_first_timestamp,
        {"10/03/2024 02:30": datetime(2024, 3, 10, 2, 30)},
        [
            "1/3/2024 02:30",
            "31/04/2024 10:00",
            "10/03/2024 24:00",
            "10/03/2024 02:30:00",
        ],
    ),
    (
        temporal.utc_timestamp,
        {"2024-03-10T02:30:01Z": datetime(2024, 3, 10, 2, 30, 1)},
        [
            "2024-03-10T02:30:01",
            "2024-03-10T02:30:01+01:00",
            "2024-03-10T02:30:60Z",
            "2024-02-30T00:00:00Z",
        ],
    ),
    (
        temporal.clock_seconds,
        {"0:00:00": 0, "23:59:59": 86399},
        ["24:00:00", "001:00:00", "1:60:00", "1:1:1"],
    ),
    (
        temporal.span_seconds,
        {"25:00:01": 90001, "001:00:00": 3600},
        ["1000:00:00", "-1:00:00", "1:00"],
    ),
    (
        read_integer,
        {"-007": -7, "2147483647": 2**31 - 1},
        ["2147483648", "+1", "1.0", " 1", "1\n"],
    ),
    (
        read_double,
        {"-1.50": -1.5, "3": 3.0},
        ["1e3", ".5", "1.", "NaN", "Infinity", "1d"],
    ),
]


def apply_to_texts(spark, func, texts):
    df = create_df(spark, [(value,) for value in texts], "text string")
    return dict(df.select("text", func(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_parsers_accept_only_the_exact_format(
    spark, ansi, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_texts(spark, reader, expected) == expected


def test_fields_are_split_only_when_quoting_is_valid(spark):
    long_field = 'x"' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"{}",z'.format(long_field.replace('"', '""')): [long_field, "z"],
        '"open,b': None,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
    }
    assert apply_to_texts(spark, read_fields, expected) == expected


def test_timestamp_conversions_ignore_session_time_zone_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamp_col = col("moment")
    df = create_df(spark, [(dst_gap_time,)], "moment timestamp_ntz").select(
        temporal.epoch_seconds(timestamp_col),
        temporal.from_epoch_seconds(temporal.epoch_seconds(timestamp_col)),
        temporal.to_utc_timestamp_ntz(
            timestamp_seconds(temporal.epoch_seconds(timestamp_col))
        ),
    )
    assert tuple(df.first()) == (1_710_037_800, dst_gap_time, dst_gap_time)


def test_text_normalization_preserves_accents_and_tabs(spark):
    expected = {"  Ada   VALE ": "ada vale", "ÉVA\tB": "Éva\tb", " ": ""}
    assert apply_to_texts(spark, text.plain_form, expected) == expected
