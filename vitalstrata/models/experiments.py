"""Model analysis experiments: full-data fits, cross-validation and ablation. These fits are not used for serving."""

import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    split,
    stddev,
    when,
)

from vitalstrata.concurrency import run_concurrently
from vitalstrata.functions.numbers import keyed_uniform
from vitalstrata.models.evaluation import CONFUSION_COLUMNS, METRICS, evaluate
from vitalstrata.models.logistic import LogisticModel, fit_models
from vitalstrata.models.preparation import Holdout, ModelSpec, binary_specs
from vitalstrata.models.registry import StoredModel, fit_with_holdout
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.scratch import materialized
from vitalstrata.study.spec import Study

logger = logging.getLogger(__name__)

# A fit has converged if a Newton step would change no standardized coefficient by more than this.
_CONVERGENCE_TOLERANCE = 1e-3


class _FitResult(NamedTuple):
    model: LogisticModel | None
    n_people: int
    n_positive: int


def final_coefficients(features: DataFrame, study: Study) -> DataFrame:
    """Fit each binary model on the full dataset and return its coefficients and a ``converged`` flag.

    A model whose label has only one class gets null coefficients.
    """
    rows = []
    for spec, (model, n_people, n_positive) in zip(
        binary_specs(study), _fit_to_convergence(features, study)
    ):
        converged = bool(model and model.converged)
        logger.log(
            logging.INFO if converged else logging.WARNING,
            "fit of %s converged: %s",
            spec.name,
            converged,
        )
        terms = model.terms() if model else dict.fromkeys([*spec.inputs, "intercept"])
        rows += [
            (spec.name, term, value, n_people, n_positive, converged)
            for term, value in terms.items()
        ]
    schema = "model string, term string, coefficient double, n_people bigint, n_positive bigint, converged boolean"
    return literal_table(features.sparkSession, rows, schema)


def cross_validate(
    features: DataFrame, study: Study, folds: int = 5, seed: int = Holdout.seed
) -> dict[str, DataFrame]:
    """Run k-fold cross-validation for each binary model.

    Returns ``fold_risks`` (out-of-fold risks per person), ``fold_metrics`` (per model and fold) and ``fold_spread``
    (each metric's summary statistics across folds). Fold assignment depends only on the seed and person id. If a
    fold's training set is missing a class, its risks are null and it has no metrics.
    """
    fold = col("fold")
    with_folds = features.withColumn(
        "fold", floor(keyed_uniform(seed, col("person_id")) * folds) + 1
    )
    fit_tasks = [
        partial(_fit_to_convergence, with_folds.filter(fold != fold_id), study)
        for fold_id in range(1, folds + 1)
    ]
    risks = {name: lit(None).cast("double") for name in study.outcomes}
    fold_models = []
    for fold_id, fit_results in enumerate(
        run_concurrently(features.sparkSession, fit_tasks), start=1
    ):
        for model, n_people, _ in (fit for fit in fit_results if fit.model):
            risks[model.spec.name] = when(fold == fold_id, model.risk()).otherwise(
                risks[model.spec.name]
            )
            fold_model = replace(
                model, spec=replace(model.spec, name=f"{fold_id}/{model.spec.name}")
            )
            fold_models.append(
                StoredModel(
                    fold_model,
                    with_folds.filter(fold == fold_id).dropna(subset=model.spec.target),
                    n_people,
                )
            )

    risk_cols = (risk.alias(f"{name}_risk") for name, risk in risks.items())
    results = {
        "fold_risks": with_folds.select(
            "person_id", *study.outcomes.values(), "fold", *risk_cols
        )
    }
    return results | (_fold_reports(fold_models) if fold_models else {})


def ablation(
    features: DataFrame,
    study: Study,
    outcome: str,
    candidate: str,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Compare an outcome's model with and without a candidate feature, using the same train/holdout split."""
    base_inputs = [name for name in study.inputs if name != candidate]
    base_spec = ModelSpec(
        f"without_{candidate}", [study.outcomes[outcome]], base_inputs
    )
    specs = [
        base_spec,
        replace(base_spec, name=f"with_{candidate}", inputs=[*base_inputs, candidate]),
    ]
    variants = fit_with_holdout(features, specs, study, holdout)
    training_stats = literal_table(
        features.sparkSession,
        [
            (variant.name, len(variant.model.spec.inputs), variant.model.train_log_loss)
            for variant in variants
        ],
        "model string, n_inputs bigint, train_log_loss double",
    )
    return training_stats.join(evaluate(variants), "model").select(
        col("model").alias("variant"),
        "n_inputs",
        "n_people",
        "n_eval",
        "train_log_loss",
        "roc_auc",
        "f1_score",
    )


def _fold_reports(fold_models: list[StoredModel]) -> dict[str, DataFrame]:
    name_parts = split("model", "/", 2)
    keys = name_parts[1].alias("model"), name_parts[0].cast("bigint").alias("fold")
    metrics = materialized(
        evaluate(fold_models).select(*keys, "n_eval", *CONFUSION_COLUMNS, *METRICS)
    )
    by_metric = metrics.unpivot("model", list(METRICS), "metric", "value").groupBy(
        "model", "metric"
    )
    agg_funcs = {"mean": avg, "deviation": stddev, "lowest": F.min, "highest": F.max}
    summary = by_metric.agg(
        *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items())
    )
    return {"fold_metrics": metrics, "fold_spread": summary}


def _fit_to_convergence(features: DataFrame, study: Study) -> list[_FitResult]:
    """Fit each binary model on all its labeled rows. The result's model is None unless both classes are present."""
    specs = binary_specs(study)
    counts = features.agg(
        *(array(count(spec.target), count_if(spec.true_class() == 1)) for spec in specs)
    )
    counts_by_model = {
        spec.name: label_counts
        for spec, label_counts in zip(specs, counts.first(), strict=True)
    }
    prevalences = {
        name: n_positive / n
        for name, (n, n_positive) in counts_by_model.items()
        if 0 < n_positive < n
    }
    models = (
        fit_models(
            features, [spec for spec in specs if spec.name in prevalences], study
        )
        if prevalences
        else []
    )
    refine_tasks = [
        partial(_refine_with_newton_step, model, features, prevalences[model.spec.name])
        for model in models
    ]
    refined_models = {
        model.spec.name: model
        for model in run_concurrently(features.sparkSession, refine_tasks)
    }
    return [
        _FitResult(refined_models.get(name), *label_counts)
        for name, label_counts in counts_by_model.items()
    ]


def _refine_with_newton_step(
    model: LogisticModel, features: DataFrame, prevalence: float
) -> LogisticModel:
    """Check and refine a binary fit with one Newton step, computing the gradient and Hessian in one aggregation.

    Near an optimum the step is tiny and doubles the number of correct digits. With separable classes it stays
    large however long the optimizer ran, and the model is returned as not converged.
    """
    inputs = model.spec.inputs
    stddevs = model.scaling.deviations
    scored = features.dropna(subset=model.spec.target).select(
        array(*map(model.scaling.z_score, inputs), lit(1.0)).alias("x"),
        model.spec.true_class().alias("y"),
        model.risk().alias("p"),
        when(model.spec.true_class() == 1, 1 / prevalence)
        .otherwise(1 / (1 - prevalence))
        .alias("weight"),
    )
    term_indices = range(len(inputs) + 1)
    gradient_sql = ", ".join(f"sum(weight * (y - p) * x[{i}])" for i in term_indices)
    hessian_sql = ", ".join(
        f"sum(weight * p * (1 - p) * x[{min(i, j)}] * x[{max(i, j)}])"
        for i in term_indices
        for j in term_indices
    )
    gradient, hessian = scored.selectExpr(
        f"array({gradient_sql})", f"array({hessian_sql})"
    ).first()
    *coefficient_deltas, baseline_delta = step = np.linalg.lstsq(
        np.reshape(hessian, (len(term_indices), -1)), gradient, rcond=1e-12
    )[0].tolist()
    if max(map(abs, step)) > _CONVERGENCE_TOLERANCE:
        return replace(model, converged=False)
    coefficients = {
        name: model.coefficients[0][name]
        + (delta / stddevs[name] if stddevs[name] else 0.0)
        for name, delta in zip(inputs, coefficient_deltas, strict=True)
    }
    return replace(
        model,
        baselines=[model.baselines[0] + baseline_delta],
        coefficients=[coefficients],
        converged=True,
    )
