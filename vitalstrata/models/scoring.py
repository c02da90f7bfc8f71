"""Risk scoring and clinician-facing risk reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from vitalstrata.functions.numbers import indicator
from vitalstrata.models.logistic import HIGH_RISK_THRESHOLD, LogisticModel

DISPLAY_DECIMALS = 3

_MEAN_COLUMNS = {"obesity": "avg_ob", "diabetes": "avg_di"}


def with_risks(features: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Add a ``<model>_risk`` column for each binary model. Requires no labels and supports streaming DataFrames."""
    return features.withColumns({_risk_column(model): model.risk() for model in models})


def prediction_table(features: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Compute each person's predicted label and risk for every binary model in a single pass, without joins."""
    columns = []
    for model in models:
        risk = col(_risk_column(model))
        columns += [
            indicator(risk >= HIGH_RISK_THRESHOLD).alias(
                f"predicted_{model.spec.target}"
            ),
            risk,
        ]
    return with_risks(features, models).select("person_id", *columns)


def risk_group(outcomes: Sequence[str], cutoff: float = HIGH_RISK_THRESHOLD) -> Column:
    """Return the outcome name if exactly one risk is high, otherwise ``both`` or ``neither``.

    Studies that do not have exactly two outcomes use ``several`` and ``none`` instead.
    """
    multi_risk_label, no_risk_label = _multi_and_no_risk_labels(outcomes)
    return _assign_risk_group(
        outcomes, [multi_risk_label, *outcomes, no_risk_label], cutoff
    )


def priority_flag(
    outcomes: Sequence[str], cutoff: float = HIGH_RISK_THRESHOLD
) -> Column:
    """Return the :func:`risk_group` as a clinician-facing label, such as ``Obesity risk``."""
    multi_risk_label, _ = _multi_and_no_risk_labels(outcomes)
    flags = [
        f"{multi_risk_label.upper()} - high priority",
        *(f"{_to_display_name(name)} risk" for name in outcomes),
        "Lower risk",
    ]
    return _assign_risk_group(outcomes, flags, cutoff)


def combined_risk(outcomes: Sequence[str]) -> Column:
    """Return the mean of a person's risk scores, rounded for display."""
    return F.round(
        sum(col(f"{name}_risk") for name in outcomes) / len(outcomes), DISPLAY_DECIMALS
    )


def highest_risks(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the people with the highest mean risk from any study's predictions.

    Ranking uses the rounded mean; priority flags use the unrounded scores.
    """
    outcomes = _get_outcome_names(predictions)
    report = predictions.select(
        "person_id",
        *(
            F.round(f"{name}_risk", DISPLAY_DECIMALS).alias(f"{name}_risk")
            for name in outcomes
        ),
        combined_risk(outcomes).alias("combined_risk"),
        priority_flag(outcomes).alias("flag"),
    )
    return report.orderBy(desc("combined_risk"), "person_id").limit(limit)


def risk_groups(
    predictions: DataFrame, cutoff: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return patient counts and mean risks per non-empty risk group for any study, highest priority first."""
    outcomes = _get_outcome_names(predictions)
    multi_risk_label, no_risk_label = _multi_and_no_risk_labels(outcomes)
    labels = [
        f"{rank}. {_to_display_name(name)} high"
        for rank, name in enumerate(
            [multi_risk_label, *outcomes, no_risk_label], start=1
        )
    ]
    means = {
        _MEAN_COLUMNS.get(name, f"avg_{name}"): avg(f"{name}_risk") for name in outcomes
    }
    groups = predictions.groupBy(
        _assign_risk_group(outcomes, labels, cutoff).alias("risk_group")
    )
    rounded_means = (
        F.round(mean, DISPLAY_DECIMALS).alias(name) for name, mean in means.items()
    )
    return groups.agg(count("*").alias("patients"), *rounded_means).orderBy(
        "risk_group"
    )


def _risk_column(model: LogisticModel) -> str:
    return f"{model.spec.name}_risk"


def _get_outcome_names(predictions: DataFrame) -> list[str]:
    risk_columns = (
        name
        for name, dtype in predictions.dtypes
        if name.endswith("_risk") and dtype == "double"
    )
    return [name.removesuffix("_risk") for name in risk_columns]


def _multi_and_no_risk_labels(outcomes: Sequence[str]) -> tuple[str, str]:
    return ("both", "neither") if len(outcomes) == 2 else ("several", "none")


def _to_display_name(name: str) -> str:
    return name.replace("_", " ").capitalize()


def _assign_risk_group(
    outcomes: Sequence[str], labels: Sequence[str], cutoff: float
) -> Column:
    """Assign a group from ``labels``, ordered as: multiple high risks, each single outcome, no high risk."""
    multi_risk_label, *single_risk_labels, no_risk_label = labels
    high_risk_conditions = [col(f"{outcome}_risk") >= cutoff for outcome in outcomes]
    group = when(sum(map(indicator, high_risk_conditions)) > 1, multi_risk_label)
    for is_high_risk, label in zip(
        high_risk_conditions, single_risk_labels, strict=True
    ):
        group = group.when(is_high_risk, label)
    return group.otherwise(no_risk_label)
