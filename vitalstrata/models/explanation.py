"""Feature attribution for logistic models.

For a linear model, a feature's coefficient times its deviation from the training mean is its exact Shapley
value in log-odds (Lundberg and Lee, 2017).
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from vitalstrata.functions.quoting import sql_double, sql_name, sql_text
from vitalstrata.models.logistic import LogisticModel
from vitalstrata.models.registry import StoredModel
from vitalstrata.operators.frames import union_with_source


def attributions(models: Sequence[StoredModel]) -> DataFrame:
    """Return the mean absolute contribution over the holdout for each model and feature."""
    return union_with_source(
        {stored.name: _mean_contributions(stored) for stored in models}, "model"
    )


def per_person_contributions(
    features: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Return contributions per person, binary model and feature. Their sum plus the baseline is the log-odds."""
    # Adding zero normalizes the -0.0 from a missing feature with a negative coefficient to 0.0.
    struct_exprs = [
        f"""named_struct(
            'model', {sql_text(model.spec.name)},
            'feature', {sql_text(name)},
            'feature_value', double({sql_name(name)}),
            'contribution', {model.contribution_sql(name)} + 0D,
            'baseline', {sql_double(model.baselines[0])})"""
        for model in models
        for name in model.spec.inputs
    ]
    return features.selectExpr("person_id", f"inline(array({', '.join(struct_exprs)}))")


def _mean_contributions(stored: StoredModel) -> DataFrame:
    model = stored.model
    attribution_exprs = (
        f"avg(abs({model.scaling.centered_sql(name)})) * {sql_double(_mean_abs_coefficient(model, name))} AS {sql_name(name)}"
        for name in model.spec.inputs
    )
    return stored.holdout.selectExpr(*attribution_exprs).unpivot(
        [], model.spec.inputs, "feature", "attribution"
    )


def _mean_abs_coefficient(model: LogisticModel, name: str) -> float:
    """Return a feature's mean absolute coefficient, centering multiclass ones since softmax is shift-invariant."""
    coefficients = [equation[name] for equation in model.coefficients]
    offset = 0.0 if model.spec.is_binary else fmean(coefficients)
    return fmean(abs(coef - offset) for coef in coefficients)
