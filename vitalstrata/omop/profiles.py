"""Data profiling of codes and values for sanity checks and study feasibility assessment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    xxhash64,
)

from vitalstrata.functions.dates import parse_event_date
from vitalstrata.functions.fhir import first_coding, quantity_value
from vitalstrata.loinc import KEY_CODES
from vitalstrata.omop.tables import EventTable
from vitalstrata.omop.vocabulary import code_uses
from vitalstrata.operators.frames import with_columns_evaluated_once

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def code_profile(
    observations: DataFrame, codes: Sequence[str] = KEY_CODES
) -> DataFrame:
    """Return the Bronze row count and mean value (to one decimal place) per code, most frequent first."""
    return (
        _filter_by_codes(observations, codes)
        .groupBy("loinc")
        .agg(count("*").alias("n"), F.round(avg("number"), 1).alias("avg_val"))
        .orderBy(desc("n"), "loinc")
    )


def monthly_code_profile(
    observations: DataFrame, codes: Sequence[str] = KEY_CODES
) -> DataFrame:
    """Return the row count and mean value per code and measurement month. Supports streaming DataFrames."""
    month = trunc(parse_event_date("measured"), "month")
    dated_df = with_columns_evaluated_once(
        _filter_by_codes(observations, codes), month_start=month
    ).dropna(subset="month_start")
    return dated_df.groupBy("loinc", "month_start").agg(
        count("*").alias("n"), avg("number").alias("avg_val")
    )


def unit_profile(measurements: DataFrame) -> DataFrame:
    """Return counts and value statistics per code and unit, flagging each code's most frequent unit."""
    unit = coalesce("unit_source_value", lit("")).alias("unit")
    profile = (
        _filter_non_null_codes(measurements)
        .groupBy("code", unit)
        .agg(
            count("*").alias("n"),
            count_distinct("person_id").alias("n_people"),
            F.min("value_as_number").alias("min_value"),
            avg("value_as_number").alias("mean_value"),
            F.max("value_as_number").alias("max_value"),
        )
    )
    frequency_window = Window.partitionBy("code").orderBy(desc("n"), "unit")
    return profile.withColumn("is_main_unit", row_number().over(frequency_window) == 1)


def value_quantiles(measurements: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each code's 5th, 50th and 95th percentiles within ``rank_error``, using mergeable sketches."""
    estimates = percentile_approx(
        "value_as_number", list(QUANTILES.values()), round(1 / rank_error)
    )
    summary = (
        _filter_non_null_codes(measurements)
        .groupBy("code")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
    )
    return summary.select(
        "code",
        "n",
        *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def people_per_code(
    tables: Mapping[EventTable, DataFrame], sketch_bits: int = 14
) -> DataFrame:
    """Return the row count and approximate distinct person count per code.

    The theta sketch is exact up to ``2 ** sketch_bits`` people, and by default has a standard error of 0.8%
    above that. The estimate depends only on the set of person ids, and only sketches are shuffled.
    """
    # Sketches ignore empty strings, so hash the id to count those too.
    approx_people = theta_sketch_estimate(
        theta_sketch_agg(xxhash64("person_id"), sketch_bits)
    )
    by_code = code_uses(tables).groupBy("table_name", "source_value")
    return by_code.agg(count("*").alias("n_rows"), approx_people.alias("approx_people"))


def _filter_by_codes(observations: DataFrame, codes: Sequence[str]) -> DataFrame:
    return observations.select(
        first_coding("code").alias("loinc"),
        quantity_value().alias("number"),
        col("effective.datetime").alias("measured"),
    ).filter(col("loinc").isin(*codes))


def _filter_non_null_codes(measurements: DataFrame) -> DataFrame:
    return measurements.withColumnRenamed("measurement_source_value", "code").filter(
        col("code").isNotNull()
    )
