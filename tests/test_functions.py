"""Edge-case tests for column expressions. The malformed JSON is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_shop import MALFORMED_BODIES
from tests.compare import collect_rows
from tests.rows import timestamp_at, make_df, money, naive_timestamp_at
from tillhouse.functions import json_values, text, times
from tillhouse.functions.money import proportional_share, parse_quantity
from tillhouse.functions.people import UserLabels


def assert_evaluates_to(spark, input_type: str, expected: dict, column) -> None:
    result_df = make_df(
        spark, f"x {input_type}", [(value,) for value in expected]
    ).select(column)
    assert (
        dict(zip(expected, (actual for (actual,) in collect_rows(result_df))))
        == expected
    )


def test_parses_body_only_if_single_valid_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"\\u0061": 1}',
        '{"a":1,"a":2}',
    ]
    invalid_bodies = [
        *MALFORMED_BODIES,
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":1}]',
        '{"a":1},2',
        "null",
    ]
    bodies_df = make_df(
        spark, "body string", [(body,) for body in valid_bodies + invalid_bodies]
    )
    parsed_df = json_values.with_parsed_body(bodies_df).where("doc IS NOT NULL")
    assert [body for (body,) in collect_rows(parsed_df.select("body"))] == valid_bodies


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            json_values.text_at,
            {'" x "': " x ", "7": "7", '"{}"': "{}", '""': ""},
            ["true", "[]"],
        ),
        (
            json_values.integer_at,
            {'"-07"': -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", '" 1"', '"1\\n"', '""'],
        ),
        (
            json_values.money_at,
            {
                "1.005": money("1.01"),
                '"-2"': money(-2),
                "12345678901234.565": money("12345678901234.57"),
            },
            ["1e14", '"NaN"', '"1,5"'],
        ),
        (
            json_values.date_at,
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2023-02-29"', '"2024-2-1"'],
        ),
        (
            json_values.time_at,
            {'"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30)},
            [
                '"0000-00-00 00:00:00"',
                '"2024-06-01 24:00:00"',
                '"2024-06-01"',
                '"2024-06-01T10:00:00"',
            ],
        ),
    ],
)
def test_json_field_readers(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "null", "{}"])
    bodies_df = make_df(
        spark, "body string", [(f'{{"A": 5, "a": {value}}}',) for value in expected]
    )
    actual_rows = collect_rows(
        json_values.with_parsed_body(bodies_df).select(reader("doc.a"))
    )
    assert dict(zip(expected, (value for (value,) in actual_rows))) == expected


def test_parse_quantity_accepts_one_to_six_digits(spark):
    invalid_cases = dict.fromkeys(
        ["1234567", "2件", "1.0", "-1", "", "\t2", "2\n", "２", None]
    )
    assert_evaluates_to(
        spark,
        "string",
        {" 02 ": 2, "0": 0, "999999": 999999, **invalid_cases},
        parse_quantity("x"),
    )


CENTS = st.integers(0, 300) | st.integers(0, 10**16 - 1)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(CENTS, CENTS | st.integers(0, 10**21), CENTS),
        min_size=50,
        max_size=200,
    )
)
@example(
    [
        (5, 100, 200),
        (1, 1, 3),
        (10**16 - 1, (10**16 - 1) * 999_999, 10**16 - 1),
        (7, 1, 0),
    ]
)
def test_proportional_share_is_exact_at_any_magnitude(spark, cases):
    def compute_exact_share(amount: int, part: int, total: int) -> Decimal | None:
        if part and not total:
            return None
        cents = part and floor(Fraction(amount * part, total) + Fraction(1, 2))
        return Decimal(cents) / 100 if cents < 10**16 else None

    schema = "amount decimal(16,2), part decimal(23,2), whole decimal(16,2)"
    df = make_df(
        spark, schema, [[Decimal(cents) / 100 for cents in case] for case in cases]
    )
    shares_df = df.select(proportional_share("amount", "part", "whole"))
    assert collect_rows(shares_df) == [(compute_exact_share(*case),) for case in cases]


def test_slots_days_and_hours_are_utc_and_round_down(spark):
    before_epoch = -timestamp_at(0).timestamp() - 0.5
    assert_evaluates_to(
        spark,
        "timestamp",
        {
            timestamp_at(4.999): naive_timestamp_at(0),
            timestamp_at(-0.001): naive_timestamp_at(-5),
        },
        times.slot_start("x"),
    )
    assert_evaluates_to(
        spark,
        "timestamp",
        {timestamp_at(-3600): "09", timestamp_at(before_epoch): "23"},
        times.hour_label_of("x"),
    )
    assert_evaluates_to(
        spark,
        "timestamp",
        {timestamp_at(before_epoch): date(1969, 12, 31)},
        times.day_of("x"),
    )


def test_utc_offsets():
    assert [times.utc_offset_seconds(offset) for offset in ("+08:00", "-03:30")] == [
        28800,
        -12600,
    ]
    with pytest.raises(ValueError):
        times.utc_offset_seconds("Asia/Shanghai")


def test_age_groups_and_gender_labels(spark):
    labels = UserLabels(
        date(2024, 7, 1), young="young", middle="middle", senior="senior"
    )
    group_by_age_days = {
        -400: "young",
        7299: "young",
        7300: "middle",
        11314: "middle",
        11315: "senior",
    }
    group_by_birthday = {
        labels.as_of - timedelta(days): age_group
        for days, age_group in group_by_age_days.items()
    }
    assert_evaluates_to(
        spark, "date", group_by_birthday | {None: None}, labels.age_group("x")
    )
    assert_evaluates_to(
        spark, "string", {"M": "男", "m": "女", None: "女"}, labels.gender_name("x")
    )


def test_highlights_only_whole_tokens(spark):
    expected = {
        "RED reds red2 red_red": "<em>RED</em> reds red2 <em>red</em>_<em>red</em>",
        "红海red\n😀": "<em>红</em><em>海</em><em>red</em>\n😀",
        "": "",
        None: None,
    }
    assert_evaluates_to(
        spark, "string", expected, text.highlight_tokens(F.col("x"), "Red, 红海")
    )
    assert_evaluates_to(
        spark, "string", {"a ? b": ()}, text.matching_tokens(F.col("x"), "?")
    )
