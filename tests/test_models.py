"""Test models on degenerate and handcrafted feature tables."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, rows
from vitalstrata.models.evaluation import cutoff_sweep, evaluate
from vitalstrata.models.experiments import cross_validate, final_coefficients
from vitalstrata.models.explanation import attributions
from vitalstrata.models.logistic import (
    TooFewClassesError,
    class_probability,
    fit_models,
)
from vitalstrata.models.preparation import Holdout, Scaling, all_specs, binary_specs
from vitalstrata.models.registry import ModelRegistry, StoredModel
from vitalstrata.models.scoring import highest_risks, risk_groups, with_risks
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.warehouse import Warehouse
from vitalstrata.study.spec import CHILD_RISK_STUDY

STUDY = replace(CHILD_RISK_STUDY, inputs=("weight_kg", "height_cm", "fasting_glucose"))
SCHEMA = (
    "person_id string, weight_kg double, height_cm double, fasting_glucose double, "
    "label_obese bigint, label_diabetes bigint"
)


@pytest.fixture(scope="module")
def features(spark):
    """Build a feature table with constant height and null glucose.

    Weight perfectly separates the diabetes label, and every child with diabetes is also obese.
    """
    rng = random.Random(5)
    weights = [rng.uniform(30, 90) for _ in range(150)]
    records = [
        (
            f"p{i}",
            weight,
            0.1,
            None,
            int(weight > 80 or weight + rng.gauss(0, 15) > 65),
            int(weight > 80),
        )
        for i, weight in enumerate(weights)
    ]
    return literal_table(spark, records, SCHEMA)


@pytest.fixture(scope="module")
def models(features):
    return {
        model.spec.name: model
        for model in fit_models(features, all_specs(STUDY), STUDY)
    }


def test_scaling_imputes_before_computing_stddev(spark):
    records = [
        (str(weight), weight, 0.1, None, 0, 0)
        for weight in (1.0, 3.0, None, "Infinity", "NaN")
    ]
    df = literal_table(spark, records, SCHEMA)
    scaling = Scaling.fit(df, STUDY.inputs, STUDY)
    z_scores = df.select(*map(scaling.z_score, STUDY.inputs)).collect()
    assert_same_rows(
        z_scores, [(z, 0.0, 0.0) for z in (-math.sqrt(2), math.sqrt(2), 0.0, 0.0, 0.0)]
    )
    assert set(Scaling.fit(df.limit(1), STUDY.inputs, STUDY).deviations.values()) == {
        0.0
    }


def test_rejects_labels_as_model_inputs(features):
    leaky_spec = replace(binary_specs(STUDY)[0], inputs=["weight_kg", "label_diabetes"])
    with pytest.raises(ValueError, match="can't be model inputs: label_diabetes"):
        fit_models(features, [leaky_spec], STUDY)


def test_single_class_label_raises_without_saving_models(features, warehouse):
    with pytest.raises(
        TooFewClassesError, match="'diabetes' needs two classes of label_diabetes"
    ):
        ModelRegistry(warehouse.models).train(
            features.filter("label_diabetes = 0"), binary_specs(STUDY), STUDY
        )
    assert warehouse.models.table_names() == []


def test_holdout_depends_on_seed_not_partitioning(features):
    def get_holdout_ids(df, seed):
        return rows(df.filter(Holdout(seed).is_eval()), "person_id")

    assert (
        get_holdout_ids(features, 1)
        == get_holdout_ids(features.repartition(5), 1)
        != get_holdout_ids(features, 2)
    )


def test_fit_ignores_uninformative_features_and_absent_classes(models, features):
    assert (
        models["combined"].classes == [0, 1, 3]
        and models["diabetes"].train_log_loss < 1e-3
    )
    attributions_df = attributions(
        [StoredModel(model, features, 150) for model in models.values()]
    )
    assert {
        (row.feature, row.attribution > 0) for row in attributions_df.collect()
    } == {
        ("weight_kg", True),
        ("height_cm", False),
        ("fasting_glucose", False),
    }


def test_extreme_and_missing_inputs_yield_valid_probabilities(spark, models):
    input_df = literal_table(
        spark,
        [("p", weight, 5.0, 5.0, 0, 0) for weight in (1e12, -1e12, None, "NaN")],
        SCHEMA,
    )
    scored_df = with_risks(
        models["obesity"].predict(models["combined"].predict(input_df)),
        [models["obesity"]],
    )
    for row in scored_df.withColumn(
        "listed", class_probability(col("predicted_label_obese_probs"), 1)
    ).collect():
        assert sum(pair.prob for pair in row.predicted_state_probs) == pytest.approx(1)
        assert (
            0 <= row.obesity_risk == row.listed <= 1
            and row.predicted_label_obese == (row.listed >= 0.5)
        )


def test_ties_resolve_to_lowest_state_and_cutoff_is_inclusive(models, features):
    def zero_weights(model):
        coefficients = [dict.fromkeys(STUDY.inputs, 0.0) for _ in model.baselines]
        return replace(
            model, baselines=[0.0] * len(coefficients), coefficients=coefficients
        )

    scored_df = zero_weights(models["obesity"]).predict(
        zero_weights(models["combined"]).predict(features)
    )
    assert set(rows(scored_df, "predicted_state", "predicted_label_obese")) == {
        ("0", 1)
    }
    sweep = cutoff_sweep(
        [StoredModel(zero_weights(models["obesity"]), features, 150)]
    ).collect()
    assert all(
        row.tp + row.fp == (150 if row.cutoff_percent <= 50 else 0) for row in sweep
    )


def test_metrics_on_empty_holdout(models, features):
    stored = [
        StoredModel(models[name], features.filter("weight_kg < 0"), 150)
        for name in ("combined", "obesity")
    ]
    assert rows(evaluate(stored)) == [
        ("combined", 150, 0, 0, *[None] * 10),
        ("obesity", 150, 0, None, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None, None),
    ]
    assert rows(attributions(stored), "attribution") == [(None,)] * 6
    assert (
        rows(cutoff_sweep(stored[1:]).drop("model", "cutoff_percent"))
        == [(0, 0, 0, 0, 0.0, 0.0)] * 101
    )


def test_unseen_class_has_zero_probability(spark, models):
    holdout_df = literal_table(spark, [("p", 50.0, 0.1, None, 0, 1)], SCHEMA)
    metrics = evaluate([StoredModel(models["combined"], holdout_df, 1)]).first()
    assert (metrics.n_states, metrics.accuracy, metrics.f1_score, metrics.roc_auc) == (
        1,
        0.0,
        0.0,
        None,
    )
    assert metrics.log_loss == pytest.approx(-math.log(1e-15))


def test_model_and_holdout_round_trip_across_sessions(
    spark, warehouse, models, features
):
    ModelRegistry(warehouse.models).save(StoredModel(models["combined"], features, 150))
    loaded = ModelRegistry(Warehouse(spark.newSession(), warehouse.root).models).load(
        "combined"
    )
    assert loaded.model == models["combined"] and rows(loaded.holdout) == rows(features)


def test_final_fit_reports_nonconvergence_for_separable_and_single_class_labels(
    features,
):
    def get_fit_status(df) -> set:
        terms = final_coefficients(df, STUDY).collect()
        return {(row.model, row.coefficient is None, row.converged) for row in terms}

    assert get_fit_status(features) == {
        ("obesity", False, True),
        ("diabetes", False, False),
    }
    assert get_fit_status(features.filter("label_diabetes = 0")) == {
        ("obesity", False, True),
        ("diabetes", True, False),
    }


def test_null_label_excludes_row_from_affected_model_only(features, warehouse):
    is_existing_case = col("person_id").endswith("7")
    forecast_df = features.withColumn(
        "label_obese", when(~is_existing_case, col("label_obese"))
    )
    registry = ModelRegistry(warehouse.models)
    registry.train(forecast_df, all_specs(STUDY), STUDY)
    holdout_df = features.filter(Holdout().is_eval())
    holdout_counts = {
        "obesity": holdout_df.filter(~is_existing_case).count(),
        "diabetes": holdout_df.count(),
    }
    assert (
        dict(rows(evaluate(registry.load_all(holdout_counts)), "model", "n_eval"))
        == holdout_counts
    )
    assert dict(rows(final_coefficients(forecast_df, STUDY), "model", "n_people")) == {
        "obesity": 135,
        "diabetes": 150,
    }


def test_fold_with_single_class_training_data_has_null_risk(features):
    single_positive_df = features.withColumn(
        "label_diabetes", (col("person_id") == "p0").cast("bigint")
    )
    risks = cross_validate(single_positive_df, STUDY, folds=2)["fold_risks"].collect()
    (positive_fold,) = (row.fold for row in risks if row.label_diabetes)
    assert all(
        (row.diabetes_risk is None) == (row.fold == positive_fold) and row.obesity_risk
        for row in risks
    )


def test_risk_cutoff_is_applied_before_rounding(spark):
    risks = [
        ("r4", 0.1, 0.7),
        ("r3", 0.5, 0.5),
        ("r2", 0.4996, 0.4996),
        ("r1", 0.9, 0.2005),
    ]
    predictions_df = literal_table(
        spark, risks, "person_id string, obesity_risk double, diabetes_risk double"
    )
    assert list(map(tuple, highest_risks(predictions_df).collect())) == [
        ("r1", 0.9, 0.201, 0.55, "Obesity risk"),
        ("r2", 0.5, 0.5, 0.5, "Lower risk"),
        ("r3", 0.5, 0.5, 0.5, "BOTH - high priority"),
        ("r4", 0.1, 0.7, 0.4, "Diabetes risk"),
    ]
    assert [
        (row.risk_group, row.avg_ob) for row in risk_groups(predictions_df).collect()
    ] == [
        ("1. Both high", 0.5),
        ("2. Obesity high", 0.9),
        ("3. Diabetes high", 0.1),
        ("4. Neither high", 0.5),
    ]
