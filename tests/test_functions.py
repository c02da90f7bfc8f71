"""Edge case tests for column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, lit, parse_json

from vitalstrata.functions.dates import (
    age_on,
    birth_month,
    birth_year,
    birthday,
    parse_event_date,
    parse_partial_date,
)
from vitalstrata.functions.fhir import referenced_id_sql
from vitalstrata.functions.json_values import json_type
from vitalstrata.functions.numbers import keyed_uniform
from vitalstrata.functions.quoting import sql_double, sql_text
from vitalstrata.operators.frames import literal_table


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected: dict) -> None:
        input_df = literal_table(spark, [(text,) for text in expected], "text string")
        assert dict(input_df.select("text", expression).collect()) == expected

    return assert_evaluates_to


def test_event_date_is_normalized_to_utc(check):
    check(
        parse_event_date("text"),
        {
            "2020-01-01T23:30:00-05:00": date(2020, 1, 2),
            "2020-01-01T19:00:00-05:00": date(2020, 1, 2),
            "2020-01-01T18:59:59.999999999-05:00": date(2020, 1, 1),
            "2020-03-01T05:29:00+05:30": date(2020, 2, 29),
            "2020-03-01T05:30:00.5+05:30": date(2020, 3, 1),
            "2020-12-31T23:59:59Z": date(2020, 12, 31),
            "2099-12-31T23:30:00-00:30": date(2100, 1, 1),
            "2020-05-06": date(2020, 5, 6),
            "2020-05": date(2020, 5, 1),
            "2020": date(2020, 1, 1),
        },
    )


def test_event_date_is_null_for_invalid_input(check):
    dates = [
        None,
        "",
        "unknown",
        "31/12/2022",
        "2021-02-29",
        "2020-13",
        "2020-5-6",
        "0000",
        " 2020",
        "2020\n",
        "２０２０",
    ]
    timestamps = [
        "2021-02-30T10:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T10:00:00",
        "2020-01-01 10:00:00Z",
    ]
    check(
        parse_event_date("text"),
        dict.fromkeys(
            [*dates, *timestamps, "2020-01-01T10:00Z", "2020-01-01T10:00:00+0300"]
        ),
    )


def test_partial_date_rejects_time_component(check):
    check(
        parse_partial_date("text"),
        {"2012-02-29": date(2012, 2, 29), "2012-02-29T00:00:00Z": None},
    )


def test_birth_year_and_month_are_parsed_by_position(check):
    expected = {
        "2012": [2012, None],
        "2012-13-45": [2012, 13],
        " -12/+7": [-12, 7],
        "1.50-e1": [None, None],
    }
    check(
        array(birth_year("text"), birth_month("text")),
        expected | {"": [None, None], None: [None, None]},
    )


def test_age_increments_on_birthday(spark):
    days = [(str(date(2020, 2, 25) + timedelta(days=offset)),) for offset in range(380)]
    birth_date = lit(date(2012, 2, 29))
    day = col("day")
    ages_df = (
        literal_table(spark, days, "day date")
        .groupBy(age_on(birth_date, day).alias("age"))
        .agg(F.min(day))
    )
    assert dict(ages_df.collect()) == {
        7: date(2020, 2, 25),
        8: date(2020, 2, 29),
        9: date(2021, 2, 28),
    }
    assert ages_df.select(birthday(lit(date(2011, 2, 28)), lit(9))).first()[0] == date(
        2020, 2, 28
    )


def test_id_is_extracted_only_from_plain_relative_references(check):
    unsupported = [
        "Group/x",
        "patient/x",
        "Patient/",
        "Patient/x/_history/2",
        "urn:uuid:x",
        "http://a.example/Patient/x",
    ]
    supported = {"Patient/x": "x", "Patient/ é\n": " é\n"}
    check(
        expr(referenced_id_sql("text", "Patient")),
        supported | dict.fromkeys([*unsupported, None]),
    )


def test_json_types(check):
    numbers = dict.fromkeys(["1", "-1.50", "1e3", "1" * 50], "number")
    other_types = {
        '"1"': "string",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        '{"a":1}': "object",
    }
    check(json_type(parse_json("text")), numbers | other_types)


def test_sql_literals_round_trip(spark):
    texts = ["it's", "a\\b\\", "${env:HOME}", "%_`\n", "µg"]
    numbers = [0.1 + 0.2, -1e-300, 5e22]
    literals = [*map(sql_text, texts), *map(sql_double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [*texts, *numbers]


def test_keyed_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(40_000).select(
        *(keyed_uniform(seed, col("id")).alias(f"u{seed}") for seed in (1, 2))
    )
    bucket_counts = dict(samples_df.groupBy(floor(col("u1") * 10)).count().collect())
    assert sorted(bucket_counts) == list(range(10)) and all(
        abs(count - 4000) < 250 for count in bucket_counts.values()
    )
    assert abs(samples_df.corr("u1", "u2")) < 0.02
