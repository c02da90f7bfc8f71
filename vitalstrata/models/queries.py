"""Predefined model queries over an extract. Each takes a SparkSession and the extract folder.

Each query persists the features and trained models it needs to a temporary warehouse, then reads them
back as a later session would.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.fhir.bronze import to_bronze
from vitalstrata.fhir.resources import current_resources
from vitalstrata.models import evaluation, experiments, explanation, scoring
from vitalstrata.models.preparation import (
    Holdout,
    ModelSpec,
    Scaling,
    all_specs,
    binary_specs,
    class_weights,
    combined_spec,
    input_drift,
)
from vitalstrata.models.registry import ModelRegistry, StoredModel
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.extract import Extract
from vitalstrata.sources.warehouse import Warehouse
from vitalstrata.study.features import feature_table, members_from_bronze
from vitalstrata.study.queries import study_features
from vitalstrata.study.spec import CHILD_RISK_STUDY as STUDY


def train_eval_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the 20% of the cohort held out for model evaluation."""
    features = study_features(spark, folder)
    return features.select(
        "person_id", *STUDY.outcomes.values(), Holdout().is_eval().alias("is_eval")
    )


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class weights over the full cohort to correct for class imbalance."""
    return class_weights(study_features(spark, folder), all_specs(STUDY))


def feature_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize the model features for the full cohort."""
    features = _materialize_features(spark, folder)
    scaling = Scaling.fit(features, STUDY.inputs, STUDY)
    return features.select(
        "person_id",
        *(scaling.z_score(name).alias(f"z_{name}") for name in STUDY.inputs),
    )


def train_binary_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the obesity and diabetes models, and return their coefficients."""
    rows = [
        (stored.name, term, coefficient, stored.model.scaling.means.get(term))
        for stored in _train_models(
            _materialize_features(spark, folder), binary_specs(STUDY)
        )
        for term, coefficient in stored.model.terms().items()
    ]
    return literal_table(
        spark, rows, "model string, term string, coefficient double, fill_value double"
    )


def train_combined_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the combined four-state model, and return the coefficients for each state."""
    (stored,) = _train_models(
        _materialize_features(spark, folder), [combined_spec(STUDY)]
    )
    rows = [
        (str(state), term, coefficient)
        for class_index, state in enumerate(stored.model.classes)
        for term, coefficient in stored.model.terms(class_index).items()
    ]
    return literal_table(spark, rows, "state string, term string, coefficient double")


def refit_on_whole_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Refit both binary models on the full cohort and return the coefficients to publish.

    Convergence status is logged and persisted.
    """
    coefficients = experiments.final_coefficients(
        _materialize_features(spark, folder), STUDY
    )
    return (
        Warehouse.temporary(spark)
        .models.write("final_coefficients", coefficients)
        .drop("converged")
    )


def cross_validate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return both out-of-fold risk scores for each child. Metrics for the five folds are also persisted."""
    results = experiments.cross_validate(_materialize_features(spark, folder), STUDY)
    return (
        Warehouse.temporary(spark)
        .layer("cross_validation")
        .write_all(results)["fold_risks"]
    )


def bmi_ratio_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the obesity model with and without BMI, a possible source of target leakage."""
    return experiments.ablation(
        _materialize_features(spark, folder), STUDY, "obesity", "bmi_ratio"
    )


def predict_combined_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each child's actual and predicted combined state, with the probability of every state."""
    features = _materialize_features(spark, folder)
    (stored,) = _train_models(features, [combined_spec(STUDY)])
    state = stored.model.spec.true_class().cast("string").alias("state")
    return stored.model.predict(features).select(
        "person_id", state, "predicted_state", "predicted_state_probs"
    )


def score_new_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Score the children in the landing files using models trained on the Bronze tables."""
    models = [
        stored.model
        for stored in _train_models(
            _materialize_features(spark, folder), binary_specs(STUDY)
        )
    ]
    return scoring.with_risks(
        _build_new_patient_features(spark, folder).select("person_id", *STUDY.inputs),
        models,
    )


def new_patient_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the children in the landing files and the training set."""
    train_df = study_features(spark, folder).filter(~Holdout().is_eval())
    return input_drift(
        _build_new_patient_features(spark, folder),
        Scaling.fit(train_df, STUDY.inputs, STUDY),
    )


def evaluate_binary_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout confusion matrix counts and metrics for the obesity and diabetes models."""
    metrics = evaluation.evaluate(
        _train_models(_materialize_features(spark, folder), binary_specs(STUDY))
    )
    return metrics.select(
        "model", "n_people", *evaluation.CONFUSION_COLUMNS, *evaluation.METRICS
    )


def evaluate_combined_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute macro-averaged holdout metrics for the four-state model."""
    metrics = evaluation.evaluate(
        _train_models(_materialize_features(spark, folder), [combined_spec(STUDY)])
    )
    return metrics.select(
        "model", "n_people", "n_eval", "n_states", *evaluation.METRICS
    )


def global_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute global feature attributions for each of the three models."""
    return explanation.attributions(
        _train_models(_materialize_features(spark, folder), all_specs(STUDY))
    )


def patient_risk_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each child's two risk scores into per-feature contributions."""
    features = _materialize_features(spark, folder)
    models = [stored.model for stored in _train_models(features, binary_specs(STUDY))]
    return explanation.per_person_contributions(features, models)


def compare_model_structures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two binary models with the combined model on the same children and outcomes."""
    features = _materialize_features(spark, folder)
    *binary_models, combined_model = _train_models(features, all_specs(STUDY))
    return evaluation.compare_separate_and_combined(
        binary_models, combined_model, features
    )


def risk_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report true and false positives at each risk cutoff."""
    return evaluation.cutoff_sweep(
        _train_models(_materialize_features(spark, folder), binary_specs(STUDY))
    )


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure calibration as the observed outcome rate in each of ten equal-width risk bins."""
    return evaluation.calibration(
        _train_models(_materialize_features(spark, folder), binary_specs(STUDY))
    )


def subgroup_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare obesity and diabetes model performance across gender and age subgroups."""
    return evaluation.subgroup_metrics(
        _train_models(_materialize_features(spark, folder), binary_specs(STUDY))
    )


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ROC AUC and F1 across the three stored models."""
    return evaluation.scorecard(
        evaluation.evaluate(
            _train_models(_materialize_features(spark, folder), all_specs(STUDY))
        )
    )


def top_risk_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 children with the highest combined obesity and diabetes risk, with a priority flag."""
    return scoring.highest_risks(_materialize_predictions(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the cohort's distribution across the four risk groups."""
    return scoring.risk_groups(_materialize_predictions(spark, folder))


def _materialize_features(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.temporary(spark).curated.write(
        "features", study_features(spark, folder)
    )


def _build_new_patient_features(spark: SparkSession, folder: str) -> DataFrame:
    lines = Extract(spark, folder).lines()
    patients, observations = (
        to_bronze(current_resources(lines, [name]), name)
        for name in ("Patient", "Observation")
    )
    return feature_table(members_from_bronze(patients, observations, STUDY), STUDY)


def _train_models(features: DataFrame, specs: Sequence[ModelSpec]) -> list[StoredModel]:
    registry = ModelRegistry(Warehouse.temporary(features.sparkSession).models)
    registry.train(features, specs, STUDY)
    return registry.load_all(spec.name for spec in specs)


def _materialize_predictions(spark: SparkSession, folder: str) -> DataFrame:
    features = _materialize_features(spark, folder)
    models = [stored.model for stored in _train_models(features, binary_specs(STUDY))]
    return Warehouse.temporary(spark).models.write(
        "predictions", scoring.prediction_table(features, models)
    )
