"""Screening schedule and attendance for each child."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    when,
)

from vitalstrata import loinc
from vitalstrata.functions.dates import age_on, birthday, parse_partial_date
from vitalstrata.functions.numbers import bigint_literal

# A screening is an ambulatory visit with the SNOMED code of a general examination.
ENCOUNTER_CLASS = "ambulatory"
ENCOUNTER_CODE = "162673000"


@dataclass(frozen=True)
class ScreeningProgramme:
    """Schedule settings: one screening per birthday from ``first_age`` through ``last_age``, up to ``as_of``."""

    as_of: date = date(2026, 3, 31)
    first_age: int = 8
    last_age: int = 18


def scheduled_visits(patients: DataFrame, programme: ScreeningProgramme) -> DataFrame:
    """Return the screenings due to date for each Bronze patient. Patients without a valid birth date are excluded."""
    ages = explode(
        sequence(
            bigint_literal(programme.first_age), bigint_literal(programme.last_age)
        )
    )
    return _get_due_visits(
        _select_birth_dates(patients).withColumn("age", ages), programme
    ).select(
        "person_id",
        "age",
        "visit_date",
        lit(ENCOUNTER_CLASS).alias("encounter_class"),
        lit(ENCOUNTER_CODE).alias("encounter_code"),
    )


def attendance(
    patients: DataFrame, measurements: DataFrame, programme: ScreeningProgramme
) -> DataFrame:
    """Return each scheduled screening with the HbA1c test count at that age and a status: done, missed or due.

    Deriving age from the test date avoids a range join. Tests are pre-aggregated before the join to birth
    dates, which limits its input to one row per person and day. Rows are exploded by age only after the
    last shuffle.
    """
    test_date = col("measurement_date")
    tests = measurements.filter(
        (col("measurement_source_value") == loinc.HBA1C)
        & (test_date <= programme.as_of)
    )
    daily_counts = tests.groupBy("person_id", test_date).agg(count("*").alias("n"))
    age_agg_exprs = (
        f"""named_struct(
            'age', {age}L,
            'n_tests', sum(if(age_at_test = {age}, n, 0)),
            'first_test_date', min(if(age_at_test = {age}, measurement_date, NULL)))"""
        for age in range(programme.first_age, programme.last_age + 1)
    )
    tests_by_age = (
        _select_birth_dates(patients)
        .join(daily_counts, "person_id", "left")
        .withColumn("age_at_test", age_on(col("born"), test_date))
        .groupBy("person_id", "born")
        .agg(array(*map(expr, age_agg_exprs)).alias("years"))
        .select("person_id", "born", inline("years"))
    )
    is_past_deadline = birthday(col("born"), col("age") + 1) <= programme.as_of
    status = (
        when(col("n_tests") > 0, "done")
        .when(is_past_deadline, "missed")
        .otherwise("due")
    )
    return _get_due_visits(tests_by_age, programme).select(
        "person_id",
        "age",
        "visit_date",
        "n_tests",
        "first_test_date",
        status.alias("status"),
    )


def _select_birth_dates(patients: DataFrame) -> DataFrame:
    return patients.select(
        col("id").alias("person_id"), parse_partial_date("birthdate").alias("born")
    )


def _get_due_visits(person_ages: DataFrame, programme: ScreeningProgramme) -> DataFrame:
    visits = person_ages.withColumn("visit_date", birthday(col("born"), col("age")))
    return visits.filter(col("visit_date") <= programme.as_of)
