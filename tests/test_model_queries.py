"""Test model queries against NumPy on the edge-case extract. Each query retrains, so this also checks consistency."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from vitalstrata.models import queries
from vitalstrata.models.sql import NEW_PATIENT_FEATURES
from vitalstrata.omop.sql import MEASUREMENTS, PEOPLE
from vitalstrata.plans import queries as jobs
from vitalstrata.screening.queries import glycemic_panel_enrichment
from vitalstrata.streaming.queries import stream_risk_scores
from vitalstrata.study.spec import (
    CHILD_RISK_STUDY,
    DIRECT_RISK_STUDY,
    TEEN_WEIGHT_STUDY,
)
from vitalstrata.study.sql import (
    DIRECT_FEATURES,
    FEATURES,
    TEEN_WEIGHT_FEATURES,
    build_features_query,
)

INPUTS = list(CHILD_RISK_STUDY.inputs)
TERMS = [*INPUTS, "intercept"]
OUTCOMES = CHILD_RISK_STUDY.outcomes


@pytest.fixture(scope="module")
def sample(awkward):
    return awkward


@pytest.fixture(scope="module")
def run(spark, sample):
    def to_pandas(query, *index_cols) -> pd.DataFrame:
        df = query(spark, sample.folder)
        records = [row.asDict() for row in df.collect()]
        assert all(
            value == value for record in records for value in record.values()
        ), "a NaN would pass for a null"
        pdf = pd.DataFrame(records, columns=df.columns)
        return (
            pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
            if index_cols
            else pdf
        )

    return to_pandas


@pytest.fixture(scope="module")
def people(run, sample) -> pd.DataFrame:
    features = sample.sql(FEATURES).df().set_index("person_id").sort_index()
    features["is_eval"] = run(queries.train_eval_split, "person_id").is_eval
    return features.assign(state=features.label_obese + 2 * features.label_diabetes)


@pytest.fixture(scope="module")
def fills(people) -> pd.Series:
    return people.loc[~people.is_eval, INPUTS].astype(float).mean()


@pytest.fixture(scope="module")
def binary_terms(run) -> pd.DataFrame:
    return run(queries.train_binary_models, "model", "term")


@pytest.fixture(scope="module")
def state_terms(run) -> pd.DataFrame:
    return (
        run(queries.train_combined_model, "term", "state")
        .coefficient.unstack()
        .loc[TERMS]
    )


@pytest.fixture(scope="module")
def risks(people, fills, binary_terms) -> pd.DataFrame:
    return predict_risks(binary_terms, people, fills)


@pytest.fixture(scope="module")
def chances(people, fills, state_terms) -> pd.DataFrame:
    log_odds = (
        brute_force.build_design_matrix(people, INPUTS, fills) @ state_terms.to_numpy()
    )
    return pd.DataFrame(
        brute_force.softmax(log_odds), people.index, state_terms.columns
    )


def predict_risks(terms, features, fills) -> pd.DataFrame:
    matrix = brute_force.build_design_matrix(features, INPUTS, fills)
    log_odds = {
        name: matrix @ terms.loc[name].coefficient[TERMS].to_numpy()
        for name in OUTCOMES
    }
    return pd.DataFrame(
        {name: brute_force.sigmoid(value) for name, value in log_odds.items()},
        features.index,
    )


def binary_metrics(people, risk, label) -> dict:
    actual = people[label][people.is_eval] == 1
    risk = risk[people.is_eval]
    metrics = brute_force.confusion_metrics(actual, risk >= 0.5, risk)
    accuracy = ((risk >= 0.5) == actual).mean()
    loss = brute_force.log_loss(risk.where(actual, 1 - risk))
    return {"n_people": len(people), **metrics, "accuracy": accuracy, "log_loss": loss}


def macro_metrics(people, probs) -> dict:
    states = people.state[people.is_eval].astype(str)
    predicted = probs[people.is_eval].idxmax(axis=1)
    probs = probs[people.is_eval].reindex(columns=list("0123"), fill_value=0.0)
    per_state = [
        brute_force.confusion_metrics(states == s, predicted == s, probs[s])
        for s in states.unique()
    ]
    return {
        "n_people": len(people),
        "n_eval": len(states),
        "n_states": states.nunique(),
        **pd.DataFrame(per_state)[
            ["precision", "recall", "f1_score", "roc_auc"]
        ].mean(),
        "accuracy": (states == predicted).mean(),
        "log_loss": brute_force.log_loss(
            [probs.at[person_id, state] for person_id, state in states.items()]
        ),
    }


def shown(value: float | None) -> float | None:
    return (
        None
        if pd.isna(value)
        else float(
            Decimal(repr(float(value))).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )
    )


def categorize_risks(risks, categories) -> pd.Series:
    obesity = risks.obesity >= 0.5
    diabetes = risks.diabetes >= 0.5
    return pd.Series(
        np.select(
            [obesity & diabetes, obesity, diabetes], categories[:3], categories[3]
        ),
        risks.index,
    )


def expected_risk_flags(risks) -> pd.Series:
    return categorize_risks(
        risks, ["BOTH - high priority", "Obesity risk", "Diabetes risk", "Lower risk"]
    )


def assert_risks_close(scores, risks) -> None:
    assert list(scores.index) == list(risks.index)
    for name in OUTCOMES:
        np.testing.assert_allclose(
            scores[f"{name}_risk"], risks[name], rtol=0, atol=1e-8
        )


def assert_comparable_to_full_fit(scores, features, input_cols) -> None:
    assert list(scores.index) == list(features.index)
    matrix = brute_force.build_design_matrix(features, input_cols)
    for name, label in OUTCOMES.items():
        risk = scores[f"{name}_risk"]
        actual = features[label] == 1
        assert risk.between(0, 1).all()
        if len(features) >= 800:
            ref_auc = brute_force.pairwise_auc(
                actual, matrix @ brute_force.newton_fit(matrix, features[label])[:, 1]
            )
            assert brute_force.pairwise_auc(actual, risk) >= ref_auc - 0.02
            assert 0.9 <= risk[actual].mean() + risk[~actual].mean() <= 1.1


def test_holdout_is_about_20_percent_of_cohort(people):
    assert abs(people.is_eval.sum() - 0.2 * len(people)) <= 1.6 * len(people) ** 0.5


@pytest.mark.parametrize("name", OUTCOMES)
def test_binary_models_minimize_training_loss(people, fills, binary_terms, risks, name):
    training = people[~people.is_eval]
    matrix = brute_force.build_design_matrix(training, INPUTS)
    target = training[OUTCOMES[name]]
    risk = risks[name][training.index]
    ref_loss = brute_force.balanced_log_loss(
        brute_force.softmax(matrix @ brute_force.newton_fit(matrix, target)), target
    )
    assert (
        brute_force.balanced_log_loss(np.column_stack([1 - risk, risk]), target)
        <= ref_loss + 1e-4
    )
    assert binary_terms.loc[name].fill_value[INPUTS].tolist() == pytest.approx(
        fills.tolist()
    )


def test_combined_model_minimizes_training_loss(people, chances):
    training = people[~people.is_eval]
    matrix = brute_force.build_design_matrix(training, INPUTS)
    ref_probs = brute_force.softmax(
        matrix @ brute_force.newton_fit(matrix, training.state)
    )
    loss = brute_force.balanced_log_loss(
        chances.loc[training.index].to_numpy(), training.state
    )
    assert loss <= brute_force.balanced_log_loss(ref_probs, training.state) + 1e-4


def test_refit_coefficients_match_reference_fit(run, people):
    refit_terms = run(queries.refit_on_whole_cohort, "model", "term")
    matrix = brute_force.build_design_matrix(people, INPUTS)
    for name, label in OUTCOMES.items():
        terms = refit_terms.loc[name].loc[TERMS]
        ref_coefficients = brute_force.newton_fit(matrix, people[label])
        assert set(zip(terms.n_people, terms.n_positive)) == {
            (len(people), people[label].sum())
        }
        if (
            brute_force.balanced_log_loss(
                brute_force.softmax(matrix @ ref_coefficients), people[label]
            )
            > 1e-6
        ):
            np.testing.assert_allclose(
                terms.coefficient, ref_coefficients[:, 1], rtol=1e-8, atol=1e-10
            )


def test_streaming_scores_match_batch_scores(run, people, risks):
    scores = run(stream_risk_scores, "person_id")
    assert_risks_close(scores, risks)
    assert (scores.n_measurements == people.n_measurements).all() and (
        scores.flag == expected_risk_flags(risks)
    ).all()


def test_direct_path_scores_are_comparable_to_full_fit(run, sample):
    features = sample.sql(DIRECT_FEATURES).df().set_index("person_id").sort_index()
    scores = run(jobs.direct_path_risk_scores, "person_id")
    assert_comparable_to_full_fit(scores, features, DIRECT_RISK_STUDY.inputs)


def test_new_patient_scoring_imputes_training_means(run, sample, fills, binary_terms):
    features = sample.sql(NEW_PATIENT_FEATURES).df().set_index("person_id").sort_index()
    scores = run(queries.score_new_patients, "person_id")
    np.testing.assert_allclose(
        scores[INPUTS].astype(float), features[INPUTS].astype(float)
    )
    assert_risks_close(scores, predict_risks(binary_terms, features, fills))


def test_state_probabilities_are_consistent_with_coefficients(run, people, chances):
    predictions = run(queries.predict_combined_state, "person_id")
    state_probs = predictions.predicted_state_probs
    assert {tuple(pair.label for pair in row) for row in state_probs} == {
        tuple(chances.columns)
    }
    np.testing.assert_allclose(
        [[pair.prob for pair in row] for row in state_probs], chances, rtol=0, atol=1e-8
    )
    assert (predictions.predicted_state == chances.idxmax(axis=1)).all()
    assert (predictions.state == people.state.astype(str)).all()


def test_binary_metrics(run, people, risks):
    metrics = run(queries.evaluate_binary_models, "model").replace({np.nan: None})
    for name, label in OUTCOMES.items():
        assert metrics.loc[name].to_dict() == pytest.approx(
            binary_metrics(people, risks[name], label)
        )


def test_combined_metrics(run, people, chances):
    metrics = run(queries.evaluate_combined_model, "model")
    assert metrics.loc["combined"].to_dict() == pytest.approx(
        macro_metrics(people, chances)
    )


def test_scorecard(run, people, risks, chances):
    expected = {
        name: binary_metrics(people, risks[name], label)
        for name, label in OUTCOMES.items()
    }
    expected["combined"] = macro_metrics(people, chances)
    rows = [
        [name, shown(expected[name]["roc_auc"]), shown(expected[name]["f1_score"])]
        for name in sorted(expected)
    ]
    assert (
        run(queries.model_scorecard).replace({np.nan: None}).to_numpy().tolist() == rows
    )


def test_model_structures_are_compared_on_same_holdout(run, people, risks, chances):
    comparison = run(queries.compare_model_structures, "outcome", "structure").replace(
        {np.nan: None}
    )
    states = {"obesity": ["1", "3"], "diabetes": ["2", "3"]}
    assert len(comparison) == 4
    for (name, structure), row in comparison.iterrows():
        risk = (
            risks[name]
            if structure == "separate"
            else chances.filter(states[name]).sum(axis=1)
        )
        expected = binary_metrics(people, risk, OUTCOMES[name])
        expected |= {
            "n_positive": people[OUTCOMES[name]].sum(),
            "n_eval": people.is_eval.sum(),
        }
        assert row.to_dict() == pytest.approx(
            {column: expected[column] for column in row.index}
        )


def test_cutoff_sweep(run, people, risks):
    sweep = run(queries.risk_cutoff_sweep, "model", "cutoff_percent")
    holdout = people[people.is_eval]
    assert len(sweep) == 202
    for (name, cutoff_percent), row in sweep.iterrows():
        risk = risks[name][holdout.index]
        expected = brute_force.confusion_metrics(
            holdout[OUTCOMES[name]], risk >= cutoff_percent / 100, risk
        )
        assert row.to_dict() == pytest.approx(
            {column: expected[column] for column in row.index}
        )


def test_calibration(run, people, risks):
    bins = run(queries.risk_calibration, "model", "risk_from")
    for name, label in OUTCOMES.items():
        risk = risks[name][people.is_eval]
        prevalence = people[label][~people.is_eval].mean()
        unweighted_risk = (
            risk * prevalence / (risk * prevalence + (1 - risk) * (1 - prevalence))
        )
        holdout = pd.concat([risk, unweighted_risk, people[label][risk.index]], axis=1)
        groups = holdout.groupby(np.floor(risk * 10).clip(0, 9))
        assert list(bins.loc[name].index) == list(groups.size().index / 10)
        np.testing.assert_allclose(
            bins.loc[name], np.column_stack([groups.size(), groups.mean()]), atol=1e-8
        )


def test_subgroup_metrics(run, people, risks):
    metrics = run(queries.subgroup_model_metrics, "model", "feature", "feature_value")
    holdout = people[people.is_eval]
    assert len(metrics) == 2 * (
        holdout.gender_male.nunique() + holdout.age_years.nunique()
    )
    for (name, feature, value), row in metrics.replace({np.nan: None}).iterrows():
        actual = holdout[OUTCOMES[name]][holdout[feature] == value]
        risk = risks[name][actual.index]
        expected = brute_force.confusion_metrics(actual, risk >= 0.5, risk)
        expected |= {
            "n_positive": actual.sum(),
            "n_negative": len(actual) - actual.sum(),
        }
        assert row.to_dict() == pytest.approx(
            {column: expected[column] for column in row.index}
        )


def test_new_patient_drift(run, sample, people, fills):
    drift = run(queries.new_patient_drift, "feature").loc[INPUTS]
    new_features = sample.sql(NEW_PATIENT_FEATURES).df()[INPUTS].astype(float)
    train_stddevs = (
        people.loc[~people.is_eval, INPUTS].astype(float).fillna(fills).std()
    )
    assert list(drift.n_missing) == list(new_features.isna().sum()) and set(
        drift.n_people
    ) == {len(new_features)}
    np.testing.assert_allclose(
        drift["shift"], (new_features.mean() - fills) / train_stddevs
    )


def test_ablation_adds_one_feature_to_obesity_model(run, people, risks):
    variants = run(queries.bmi_ratio_ablation, "variant")
    baseline = variants.loc["without_bmi_ratio"]
    with_ratio = variants.loc["with_bmi_ratio"]
    expected = binary_metrics(people, risks.obesity, "label_obese")
    risk = risks.obesity[~people.is_eval]
    loss = brute_force.balanced_log_loss(
        np.column_stack([1 - risk, risk]), people.label_obese[~people.is_eval]
    )
    assert (baseline.n_inputs, with_ratio.n_inputs, with_ratio.n_eval) == (
        6,
        7,
        people.is_eval.sum(),
    )
    assert [baseline.roc_auc, baseline.f1_score] == pytest.approx(
        [expected["roc_auc"], expected["f1_score"]]
    )
    assert (
        baseline.train_log_loss == pytest.approx(loss)
        and with_ratio.train_log_loss <= loss + 1e-6
    )


def test_attributions(run, people, fills, binary_terms, state_terms):
    mean_abs_dev = (
        (people.loc[people.is_eval, INPUTS].astype(float) - fills)
        .fillna(0)
        .abs()
        .mean()
    )
    abs_coefs = {name: binary_terms.loc[name].coefficient.abs() for name in OUTCOMES}
    abs_coefs["combined"] = (
        state_terms.sub(state_terms.mean(axis=1), axis=0).abs().mean(axis=1)
    )
    expected = {
        (name, term): coefs[term] * mean_abs_dev[term]
        for name, coefs in abs_coefs.items()
        for term in INPUTS
    }
    assert run(
        queries.global_explain, "model", "feature"
    ).attribution.to_dict() == pytest.approx(expected)


def test_baseline_plus_contributions_reproduces_risk(run, people, risks):
    contributions = run(
        queries.patient_risk_explanation, "model", "person_id", "feature"
    )
    assert (
        len(contributions) == 12 * len(people)
        and (contributions.contribution[contributions.feature_value.isna()] == 0).all()
    )
    for name in OUTCOMES:
        by_person = contributions.loc[name].groupby("person_id")
        risk = brute_force.sigmoid(
            by_person.baseline.first() + by_person.contribution.sum()
        )
        np.testing.assert_allclose(risk, risks[name], rtol=0, atol=1e-8)


def test_top_risks(run, risks):
    report = (
        risks.assign(combined=(risks.obesity + risks.diabetes) / 2)
        .map(shown)
        .assign(flag=expected_risk_flags(risks))
    )
    expected = (
        report.reset_index()
        .sort_values(["combined", "person_id"], ascending=[False, True])
        .head(20)
    )
    assert (
        run(queries.top_risk_patients).to_numpy().tolist()
        == expected.to_numpy().tolist()
    )


def test_risk_groups(run, risks):
    categories = categorize_risks(
        risks,
        ["1. Both high", "2. Obesity high", "3. Diabetes high", "4. Neither high"],
    )
    expected = [
        [name, len(group), *map(shown, group.mean())]
        for name, group in risks.groupby(categories)
    ]
    assert run(queries.risk_distribution).to_numpy().tolist() == expected


def fit_and_predict_risks(training, scoring_data, input_cols, label) -> np.ndarray:
    train_means = training[list(input_cols)].astype(float).mean()
    coefficients = brute_force.newton_fit(
        brute_force.build_design_matrix(training, input_cols), training[label]
    )[:, 1]
    return brute_force.sigmoid(
        brute_force.build_design_matrix(scoring_data, input_cols, train_means)
        @ coefficients
    )


def test_cross_validation_returns_out_of_fold_predictions(run, people):
    result = run(queries.cross_validate_models, "person_id")
    assert result.index.equals(people.index) and set(result.fold) == {1, 2, 3, 4, 5}
    for fold, fold_scores in result.groupby("fold"):
        for name, label in OUTCOMES.items():
            expected = fit_and_predict_risks(
                people[result.fold != fold], people[result.fold == fold], INPUTS, label
            )
            assert fold_scores[f"{name}_risk"].to_numpy() == pytest.approx(
                expected, abs=1e-5
            )


def test_second_study_report_ranks_and_groups_by_its_own_outcomes(run, sample):
    result = run(jobs.second_study_risk_report, "person_id")
    teens = sample.sql(TEEN_WEIGHT_FEATURES).df().set_index("person_id").sort_index()
    for name, label in TEEN_WEIGHT_STUDY.outcomes.items():
        ref_auc = brute_force.pairwise_auc(
            teens[label],
            fit_and_predict_risks(teens, teens, TEEN_WEIGHT_STUDY.inputs, label),
        )
        assert result[label].equals(teens[label])
        assert (
            brute_force.pairwise_auc(teens[label], result[f"{name}_risk"])
            > ref_auc - 0.05
        )
    assert result.combined_risk.tolist() == list(
        map(shown, (result.overweight_risk + result.high_glucose_risk) / 2)
    )
    ranks = result.sort_values(
        ["combined_risk", "person_id"], ascending=[False, True]
    ).top_rank
    assert ranks[:20].tolist() == list(range(1, 21)) and ranks[20:].isna().all()
    groups = np.array([["neither", "high_glucose"], ["overweight", "both"]])
    is_high_risk = (result[["overweight_risk", "high_glucose_risk"]] >= 0.5).to_numpy(
        int
    )
    assert result.risk_group.tolist() == groups[*is_high_risk.T].tolist()


def test_enriched_scores_use_recorded_and_synthetic_measurements(run, sample, tmp_path):
    panels = run(glycemic_panel_enrichment)
    result = run(jobs.enriched_risk_scores, "person_id")
    panels.rename(columns={"code": "measurement_source_value"}).to_parquet(
        tmp_path / "panels.parquet"
    )
    enriched_sql = (
        f"FROM ({MEASUREMENTS}) UNION ALL BY NAME FROM '{tmp_path}/panels.parquet'"
    )
    expected = (
        sample.sql(build_features_query(PEOPLE, enriched_sql))
        .df()
        .set_index("person_id")
        .sort_index()
    )
    compare_cols = [*INPUTS, *CHILD_RISK_STUDY.labels]
    pd.testing.assert_frame_equal(
        result[compare_cols], expected[compare_cols], check_dtype=False
    )
    assert result.n_synthetic.equals(
        panels.person_id.value_counts().reindex(result.index, fill_value=0)
    )
    assert brute_force.pairwise_auc(result.label_diabetes, result.diabetes_risk) > 0.6
    assert (
        run(jobs.glycemic_band_tuning, "scenario").diabetes["default"]
        == result.label_diabetes.sum()
    )
