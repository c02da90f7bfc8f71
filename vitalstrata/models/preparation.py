"""Prepare a feature table for training: holdout split, class weights and feature scaling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from vitalstrata.functions.numbers import bits_to_integer, finite_sql, keyed_uniform
from vitalstrata.functions.quoting import sql_double, sql_name
from vitalstrata.operators.frames import move_column_first, explode_records
from vitalstrata.study.spec import Study

COMBINED = "combined"


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to train. With multiple ``labels``, each combination is a bitmask-encoded class."""

    name: str
    labels: Sequence[str]
    inputs: Sequence[str]

    @property
    def is_binary(self) -> bool:
        """Whether the model predicts a single label."""
        return len(self.labels) == 1

    @property
    def target(self) -> str:
        """The name of the prediction target."""
        return self.labels[0] if self.is_binary else "state"

    def true_class(self) -> Column:
        """Return the class id. It is null if any label is null, which excludes the row from training and evaluation."""
        return bits_to_integer(self.labels)


def binary_specs(study: Study) -> list[ModelSpec]:
    """Return one binary model spec per study outcome."""
    return [
        ModelSpec(name, [label], list(study.inputs))
        for name, label in study.outcomes.items()
    ]


def combined_spec(study: Study) -> ModelSpec:
    """Return a single model spec covering all combinations of the study's outcomes."""
    return ModelSpec(COMBINED, list(study.outcomes.values()), list(study.inputs))


def all_specs(study: Study) -> list[ModelSpec]:
    """Return the binary specs, plus the combined spec if there is more than one outcome."""
    return binary_specs(study) + (
        [combined_spec(study)] if len(study.outcomes) > 1 else []
    )


@dataclass(frozen=True)
class Holdout:
    """A random fraction of people excluded from training. Split assignment is stable as the cohort grows."""

    seed: int = 42
    fraction: float = 0.2

    def is_eval(self) -> Column:
        """Return whether a person is in the holdout set."""
        return keyed_uniform(self.seed, col("person_id")) < self.fraction


def class_weights(training: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Compute balanced class weights per model, so that every observed class has the same total weight."""
    classes = explode_records(
        {"model": lit(spec.name), "class_label": spec.true_class().cast("string")}
        for spec in specs
    )
    class_counts = (
        training.select(classes)
        .dropna()
        .groupBy("model", "class_label")
        .agg(F.count("*").alias("n_class"))
    )
    model_window = Window.partitionBy("model")
    return class_counts.withColumn(
        "weight",
        F.sum("n_class").over(model_window)
        / (F.count("*").over(model_window) * col("n_class")),
    )


@dataclass(frozen=True)
class Scaling:
    """The training mean and standard deviation of each feature. Missing values are imputed with the mean."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, training: DataFrame, inputs: Sequence[str], study: Study) -> "Scaling":
        """Compute feature statistics in one pass. Labels and label sources are rejected as inputs."""
        study.check_inputs(inputs)
        n_rows, *stats = training.agg(
            F.count("*"), *map(_summary_stats, inputs)
        ).first()
        means, stddevs = {}, {}
        for name, (count, mean, variance, varies) in zip(inputs, stats, strict=True):
            means[name] = mean or 0.0
            # Mean-imputed values count as rows but add nothing to the sum of squared deviations.
            stddevs[name] = (
                math.sqrt(variance * count / (n_rows - 1)) if varies else 0.0
            )
        return cls(means, stddevs)

    def only(self, inputs: Sequence[str]) -> "Scaling":
        """Return the scaling for a subset of the features."""
        return Scaling(
            {name: self.means[name] for name in inputs},
            {name: self.deviations[name] for name in inputs},
        )

    def centered_sql(self, name: str) -> str:
        """Return SQL that centers a feature on its training mean."""
        return f"coalesce({finite_sql(sql_name(name))} - {sql_double(self.means[name])}, 0D)"

    def z_score(self, name: str) -> Column:
        """Return the standardized feature, or 0 if it was constant in training."""
        stddev = self.deviations[name]
        return expr(
            f"{self.centered_sql(name)} / {sql_double(stddev)}" if stddev else "0D"
        )


def input_drift(features: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute the shift of each feature's mean from its training mean, in training standard deviations."""
    stats = features.agg(
        F.count("*").alias("n_people"),
        *(_summary_stats(name).alias(name) for name in scaling.means),
    )
    feature_records = explode_records(
        {
            "feature": lit(name),
            "n_missing": col("n_people") - col(name)["n"],
            "mean_value": col(name)["mean"],
            "training_mean": lit(mean),
            "training_deviation": lit(scaling.deviations[name]),
        }
        for name, mean in scaling.means.items()
    )
    shift = try_divide(col("mean_value") - col("training_mean"), "training_deviation")
    return move_column_first(
        stats.select("n_people", feature_records), "feature"
    ).withColumn("shift", shift)


def _summary_stats(name: str) -> Column:
    value = finite_sql(sql_name(name))
    variance_sql = (
        f"var_pop({value}) AS variance, min({value}) < max({value}) AS varies"
    )
    return expr(f"struct(count({value}) AS n, avg({value}) AS mean, {variance_sql})")
