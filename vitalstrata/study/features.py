"""Build the per-person pivot, cohort and feature tables from measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    when,
)

from vitalstrata import loinc
from vitalstrata.functions.dates import age_on, parse_partial_date
from vitalstrata.functions.fhir import first_coding, quantity_value
from vitalstrata.functions.quoting import sql_double, sql_name, sql_text
from vitalstrata.omop.tables import MEASUREMENT, build_person
from vitalstrata.omop.units import convert_to_standard_units
from vitalstrata.study.spec import Study


def pivot_measurements(
    measurements: DataFrame,
    study: Study,
    row_filter: str = "true",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each person's label sources, variables and measurement count. Supports streaming input.

    Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two. Map-side aggregation also
    handles skew: even a person with a third of all rows shuffles only one row per task. The SQL predicate
    ``row_filter`` selects the rows for these aggregates, and ``also`` adds extra aggregates. Forecast studies
    also get ``prior_<source>``, the value of each label source as of the index date.
    """
    feature_filter = label_filter = row_filter
    if study.index_date:
        index_date = f"DATE {sql_text(study.index_date)}"
        feature_filter, label_filter = (
            f"({row_filter}) AND measurement_date {op} {index_date}"
            for op in ("<=", ">")
        )

    def aggregate_codes(
        agg_func: str, name: str, codes: Sequence[str], condition: str
    ) -> Column:
        values = f"if(measurement_source_value IN ({sql_text(*codes)}) AND ({condition}), value_as_number, NULL)"
        return expr(f"{agg_func}({values}) AS {sql_name(name)}")

    if study.convert_units:
        measurements = convert_to_standard_units(measurements)
    prior_sources = study.label_sources if study.index_date else {}
    return measurements.groupBy("person_id").agg(
        *(
            aggregate_codes("max", name, codes, label_filter)
            for name, codes in study.label_sources.items()
        ),
        *(
            aggregate_codes("max", f"prior_{name}", codes, feature_filter)
            for name, codes in prior_sources.items()
        ),
        *(
            aggregate_codes("avg", name, codes, feature_filter)
            for name, codes in study.variables.items()
        ),
        expr(f"count_if({feature_filter})").alias(study.count_column),
        *also,
    )


def demographics(person_df: DataFrame, study: Study) -> DataFrame:
    """Return each OMOP person's gender and age reached in the study year, or age on the index date for a forecast."""
    age = study.year - col("year_of_birth")
    if study.index_date:
        age = age_on(
            parse_partial_date("birth_datetime"), lit(study.index_date).cast("date")
        ).cast("bigint")
    return person_df.select(
        "person_id", col("gender_source_value").alias("gender"), age.alias("age_years")
    )


def in_age_range(study: Study) -> Column:
    """Return the cohort's age filter for the output of :func:`demographics`."""
    return col("age_years").between(study.min_age, study.max_age)


def has_label_source(study: Study) -> Column:
    """Return a filter on :func:`pivot_measurements` requiring a tested outcome and, for forecasts, prior history."""
    is_tested = coalesce(*study.label_sources).isNotNull()
    return is_tested & (col(study.count_column) > 0) if study.index_date else is_tested


def cohort_members(
    person_df: DataFrame, pivot_df: DataFrame, study: Study
) -> DataFrame:
    """Join cohort members' demographics and measurements. The cohort and feature tables are projections of this."""
    eligible_df = demographics(person_df, study).filter(in_age_range(study))
    return eligible_df.join(pivot_df.filter(has_label_source(study)), "person_id")


def cohort_table(members: DataFrame, study: Study) -> DataFrame:
    """Return the study population with its label sources."""
    return members.select(
        "person_id", "gender", "age_years", *study.label_sources, study.count_column
    )


def with_labels(members: DataFrame, study: Study) -> DataFrame:
    """Add ``gender_male`` and the labels. A person who was never tested for an outcome counts as negative.

    In a forecast, a label is null for anyone who had reached its cutoff by the index date. These prevalent cases
    already have the outcome, so that label's model excludes them.
    """

    def build_label_sql(source: str, cutoff: float) -> str:
        positive, prevalent = (
            f"{sql_name(name)} >= {sql_double(cutoff)}"
            for name in (source, f"prior_{source}")
        )
        return (
            f"if({prevalent}, NULL, if({positive}, 1L, 0L))"
            if study.index_date
            else f"if({positive}, 1L, 0L)"
        )

    labels = (
        f"{build_label_sql(*threshold)} AS {sql_name(name)}"
        for name, threshold in study.labels.items()
    )
    return members.selectExpr(
        "*", *labels, "if(gender = 'male', 1L, 0L) AS gender_male"
    )


def feature_table(members: DataFrame, study: Study) -> DataFrame:
    """Return the features and labels for modelling, excluding the label sources."""
    return with_labels(members, study).select(
        "person_id", *study.feature_columns, *study.labels
    )


def members_from_bronze(
    patients: DataFrame, observations: DataFrame, study: Study
) -> DataFrame:
    """Compute :func:`cohort_members` via the OMOP mapping, without storing the OMOP rows or assigning their IDs."""
    return cohort_members(
        build_person(patients),
        pivot_measurements(MEASUREMENT.rows(observations), study),
        study,
    )


def loinc_observations(
    observations: DataFrame, system: str = loinc.LOINC_SYSTEM
) -> DataFrame:
    """Map observations whose first coding is LOINC to the measurement schema, including those with no value."""
    loinc_df = observations.filter(first_coding("code", "system") == system).select(
        MEASUREMENT.projection()
    )
    return loinc_df.withColumn("value_as_number", expr("nanvl(value_as_number, NULL)"))


def direct_features(
    patients: DataFrame,
    observations: DataFrame,
    study: Study,
    system: str = loinc.LOINC_SYSTEM,
) -> DataFrame:
    """Build the feature table directly from Bronze.

    Unlike the OMOP path, this includes people of any age, uses only LOINC codings, and counts rows with no value.
    """
    tested_df = pivot_measurements(
        loinc_observations(observations, system), study
    ).filter(has_label_source(study))
    return feature_table(
        demographics(build_person(patients), study).join(tested_df, "person_id"), study
    )


def blood_pressure(observations: DataFrame) -> DataFrame:
    """Compute each person's mean blood pressure from both standalone readings and panel components."""
    # Select the leaf fields before the explode so Spark can prune the other nested columns from the scan.
    projected_df = observations.select(
        col("subject.patientid").alias("person_id"),
        first_coding("code").alias("own_code"),
        quantity_value().alias("own_number"),
        col("component.code.coding").alias("codings"),
        col("component.value.quantity.value").alias("numbers"),
    )
    readings = projected_df.select(
        "*", posexplode_outer("codings").alias("position", "coding")
    ).selectExpr(
        "person_id",
        """stack(2,
            get(coding, 0).code, get(numbers, position),
            if(position > 0, NULL, own_code), own_number) AS (code, number)""",
    )
    codes = {"systolic": loinc.SYSTOLIC_PRESSURE, "diastolic": loinc.DIASTOLIC_PRESSURE}
    values = {
        kind: when(col("code") == code, col("number")) for kind, code in codes.items()
    }
    return (
        readings.filter(
            col("person_id").isNotNull() & col("code").isin(*codes.values())
        )
        .dropna(subset="number")
        .groupBy("person_id")
        .agg(
            *(avg(value).alias(f"bp_{kind}") for kind, value in values.items()),
            *(count(value).alias(f"n_{kind}") for kind, value in values.items()),
        )
    )
