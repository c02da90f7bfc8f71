"""Data quality and summary reports for a cohort and its features. Review these before relying on a model."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    isnull,
    lit,
    try_divide,
    when,
)

from vitalstrata.functions.numbers import bigint_literal, bits_to_integer
from vitalstrata.omop.tables import period_bounds
from vitalstrata.operators.auc import roc_auc
from vitalstrata.operators.frames import literal_table, explode_records
from vitalstrata.study.features import (
    demographics,
    has_label_source,
    in_age_range,
    with_labels,
)
from vitalstrata.study.spec import Study

MIN_CLASS_COUNT = 10
HIGH_NULL_RATE_THRESHOLD = 0.5

_CONDITION_NAME_BY_LABEL = {
    "label_diabetes": "diabetic",
    "label_prediabetes": "prediabetic",
}


def class_balance(
    features: DataFrame, study: Study, size_column: str = "cohort_n"
) -> DataFrame:
    """Return a single row with the cohort size and the positive count for each label."""
    return features.agg(*balance_totals(study, size_column))


def balance_totals(study: Study, size_column: str = "cohort_n") -> list[Column]:
    """Return the aggregate expressions used by :func:`class_balance`."""
    positive_counts = (
        F.sum(label).alias(label.removeprefix("label_")) for label in study.labels
    )
    return [count("*").alias(size_column), *positive_counts]


def summarize_cohort(features: DataFrame, study: Study) -> DataFrame:
    """Return a single row with the cohort size, mean age and number of people with each condition."""
    return features.agg(
        count("*").alias("cohort_size"),
        F.round(avg("age_years"), 1).alias("avg_age"),
        *(
            F.sum(label).alias(
                _CONDITION_NAME_BY_LABEL.get(label, label.removeprefix("label_"))
            )
            for label in study.labels
        ),
    )


def attrition(
    people: DataFrame, measurement_pivot: DataFrame, study: Study
) -> DataFrame:
    """Count the people remaining and removed at each inclusion criterion, using one join and one aggregation."""
    has_measurements = col(study.count_column).isNotNull()
    inclusion_criteria = {
        "patients": lit(True),
        "measured": has_measurements,
        "in_age_range": has_measurements & in_age_range(study),
        "has_label_source": has_measurements
        & in_age_range(study)
        & has_label_source(study),
    }
    population = demographics(people, study).join(
        measurement_pivot, "person_id", "left"
    )
    counts = population.agg(
        *(
            count_if(predicate).alias(name)
            for name, predicate in inclusion_criteria.items()
        )
    )
    step_names = list(inclusion_criteria)
    steps = (
        {
            "step_no": bigint_literal(step_no),
            "step_name": lit(name),
            "n_remaining": col(name),
            "n_removed": col(previous_name) - col(name),
        }
        for step_no, (previous_name, name) in enumerate(
            zip([step_names[0], *step_names], step_names), start=1
        )
    )
    return counts.select(explode_records(steps))


def prevalence_by_age_and_gender(features: DataFrame, study: Study) -> DataFrame:
    """Compute the prevalence of each label by age and gender, with subtotals under ``all``."""
    age_group = when(grouping("age_years") == 1, "all").otherwise(
        col("age_years").cast("string")
    )
    gender_group = (
        when(grouping("gender_male") == 1, "all")
        .when(col("gender_male") == 1, "male")
        .otherwise("not_male")
    )
    prevalence = features.cube("age_years", "gender_male").agg(
        age_group.alias("age_group"),
        gender_group.alias("gender_group"),
        count("*").alias("n_people"),
        *(
            avg(label).alias(f"{label.removeprefix('label_')}_share")
            for label in study.labels
        ),
    )
    return prevalence.drop("age_years", "gender_male")


def null_profile(features: DataFrame, study: Study) -> DataFrame:
    """Compute each feature's null count and rate. A high rate suggests the study is missing a measurement code."""
    columns = study.feature_columns
    counts = features.agg(
        count("*").alias("n_people"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    null_rate = try_divide("n_null", "n_people")
    return counts.unpivot("n_people", columns, "feature", "n_null").select(
        "feature",
        "n_null",
        null_rate.alias("null_fraction"),
        (null_rate > HIGH_NULL_RATE_THRESHOLD).eqNullSafe(True).alias("mostly_null"),
    )


def state_balance(
    features: DataFrame, study: Study, min_size: int = MIN_CLASS_COUNT
) -> DataFrame:
    """Count the people in each combination of outcomes and flag combinations too small to train on."""
    state = bits_to_integer(list(study.outcomes.values()))
    count_exprs = {
        str(state_id): count_if(state == state_id)
        for state_id in range(2 ** len(study.outcomes))
    }
    counts = features.agg(
        count("*").alias("everyone"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    return counts.unpivot("everyone", list(count_exprs), "state", "n_people").select(
        "state",
        "n_people",
        try_divide("n_people", "everyone").alias("share"),
        (col("n_people") < min_size).alias("too_few"),
    )


def leakage_screen(members: DataFrame, study: Study, decimals: int = 6) -> DataFrame:
    """Compute the univariate ROC AUC of each feature and label source for each outcome.

    An AUC near 1 or 0 suggests target leakage. Values are rounded first so that means differing only by
    floating-point summation order are treated as ties.
    """
    labels = list(study.outcomes.values())
    columns = [*study.feature_columns, *study.label_sources]
    feature_values = with_labels(members, study).select(
        *labels,
        explode_records(
            {"feature": lit(name), "score": F.round(name, decimals).cast("double")}
            for name in columns
        ),
    )
    labeled_scores = feature_values.filter(col("score").isNotNull()).select(
        "feature",
        "score",
        explode_records(
            {"label": lit(label), "actual": col(label) == 1} for label in labels
        ),
    )
    label_feature_pairs = literal_table(
        members.sparkSession, product(labels, columns), "label string, feature string"
    )
    auc_by_pair = label_feature_pairs.join(
        roc_auc(labeled_scores, ["label", "feature"]), ["label", "feature"], "left"
    )
    return auc_by_pair.fillna(0, ["n_positive", "n_negative"])


def compare_feature_paths(
    omop_features: DataFrame, direct_features: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compare each person's OMOP-derived features with those built directly from Bronze."""

    def select_for_comparison(
        features: DataFrame, prefix: str, count_column: str
    ) -> DataFrame:
        weight = col("weight_kg").alias(f"{prefix}_weight_kg")
        return features.select(
            "person_id", weight, count_column, array(*labels).alias(f"{prefix}_labels")
        )

    joined = select_for_comparison(omop_features, "omop", "n_measurements").join(
        select_for_comparison(direct_features, "direct", "n_obs"), "person_id", "full"
    )
    found_in = (
        when(isnull("direct_labels"), "omop_only")
        .when(isnull("omop_labels"), "direct_only")
        .otherwise("both")
    )
    return joined.select(
        "person_id",
        found_in.alias("found_in"),
        "omop_weight_kg",
        "direct_weight_kg",
        "n_measurements",
        "n_obs",
        (col("omop_labels") != col("direct_labels")).alias("labels_differ"),
    )


def record_summary(
    cohort: DataFrame, visits: DataFrame, conditions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Summarize each cohort member's history. Each table is aggregated to one row per person before joining."""

    def aggregate_by_person(
        events: DataFrame, count_column: str, *extra_aggs: Column
    ) -> DataFrame:
        return events.groupBy("person_id").agg(
            count("*").alias(count_column), *extra_aggs
        )

    start_date, end_date = period_bounds()
    observed_days = (
        (datediff(end_date, start_date) + 1).cast("bigint").alias("observed_days")
    )
    distinct_code_count = count_distinct("condition_source_value").alias(
        "n_condition_codes"
    )
    count_columns = [
        "n_visits",
        "n_conditions",
        "n_condition_codes",
        "n_drug_exposures",
        "n_measurements",
    ]
    return (
        cohort.join(
            aggregate_by_person(visits, "n_visits", observed_days), "person_id", "left"
        )
        .join(
            aggregate_by_person(conditions, "n_conditions", distinct_code_count),
            "person_id",
            "left",
        )
        .join(aggregate_by_person(drugs, "n_drug_exposures"), "person_id", "left")
        .select("person_id", "observed_days", *count_columns)
        .fillna(0, count_columns)
    )
