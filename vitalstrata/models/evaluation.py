"""Evaluate stored models on their holdout sets.

Metrics are computed as DataFrames because MLlib's evaluators bin the ROC curve, weight F1 by class size and
have no multiclass AUC.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
)

from vitalstrata.functions.numbers import indicator
from vitalstrata.models.logistic import HIGH_RISK_THRESHOLD, class_probability
from vitalstrata.models.registry import StoredModel
from vitalstrata.models.scoring import DISPLAY_DECIMALS
from vitalstrata.operators.auc import roc_auc
from vitalstrata.operators.frames import (
    literal_table,
    explode_records,
    union_with_source,
)

METRICS = ("precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

_MIN_PROBABILITY = 1e-15
_RATIOS = {
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1_score": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def evaluate(models: Sequence[StoredModel]) -> DataFrame:
    """Return one row of unweighted holdout metrics per model, computed in a single query plan.

    Binary models use label 1 as the positive class and also report confusion counts. For multiclass models,
    one-vs-rest metrics are macro-averaged over the ``n_states`` states present in the holdout.
    """
    spark = models[0].holdout.sparkSession
    predictions = union_with_source(
        {stored.name: _holdout_predictions(stored) for stored in models}, "model"
    )
    per_class = _compute_classification_metrics(
        predictions, ["model", "is_binary", "class"], ["correct", "loss"]
    )
    agg_exprs = [
        "max(n_positive + n_negative) AS n_eval",
        "count(*) AS n_states",
        "avg(correct / (n_positive + n_negative)) AS accuracy",
        "avg(loss / (n_positive + n_negative)) AS log_loss",
        *(f"sum({name}) AS {name}" for name in CONFUSION_COLUMNS),
        *(f"avg({name}) AS {name}" for name in (*_RATIOS, "roc_auc")),
    ]
    per_model = (
        per_class.filter("is_binary OR n_positive > 0")
        .groupBy("model")
        .agg(*map(expr, agg_exprs))
    )
    model_rows = [
        (stored.name, stored.n_people, stored.model.spec.is_binary) for stored in models
    ]
    model_info = literal_table(
        spark, model_rows, "model string, n_people bigint, is_binary boolean"
    )

    # With an empty holdout, binary ratios default to 0, as for any zero denominator; averages stay null.
    zero_filled_metrics = ("precision", "recall", "accuracy", "f1_score")
    return model_info.join(per_model, "model", "left").selectExpr(
        "model",
        "n_people",
        "coalesce(n_eval, 0) AS n_eval",
        "if(is_binary, NULL, coalesce(n_states, 0)) AS n_states",
        *(
            f"if(is_binary, coalesce({name}, 0), NULL) AS {name}"
            for name in CONFUSION_COLUMNS
        ),
        *(
            f"coalesce({name}, if(is_binary, 0, NULL)) AS {name}"
            for name in zero_filled_metrics
        ),
        "log_loss",
        "roc_auc",
    )


def scorecard(metrics: DataFrame) -> DataFrame:
    """Select rounded ROC AUC and F1 from the output of :func:`evaluate`, sorted by model name."""
    auc, f1 = (F.round(name, DISPLAY_DECIMALS) for name in ("roc_auc", "f1_score"))
    return metrics.select("model", auc.alias("roc_auc"), f1.alias("f1")).orderBy(
        "model"
    )


def compare_separate_and_combined(
    separate: Sequence[StoredModel], combined: StoredModel, features: DataFrame
) -> DataFrame:
    """Compare each outcome's holdout metrics between its binary model and the combined model.

    The combined model's risk for an outcome is its marginal probability, summed over the states that include it.
    """
    labels = {stored.name: stored.model.spec.target for stored in separate}
    marginals = explode_records(
        {
            "outcome": lit(name),
            "actual": col(label) == 1,
            "score": _marginal_risk(combined, label),
        }
        for name, label in labels.items()
    )
    risks = {
        "separate": union_with_source(
            {stored.name: _holdout_risks(stored) for stored in separate}, "outcome"
        ),
        "combined": combined.model.predict(combined.holdout).select(marginals),
    }
    predictions = union_with_source(risks, "structure").withColumn(
        "predicted", col("score") >= HIGH_RISK_THRESHOLD
    )
    metric_cols = ["precision", "recall", "f1_score", "roc_auc"]
    metrics = _compute_classification_metrics(
        predictions, ["outcome", "structure"]
    ).select(
        "outcome",
        "structure",
        (col("n_positive") + col("n_negative")).alias("n_eval"),
        *metric_cols,
    )
    positive_counts = features.agg(
        *(count_if(col(label) == 1).alias(label) for label in labels.values())
    ).select(
        explode_records(
            {
                "outcome": lit(name),
                "structure": lit(structure),
                "n_positive": col(labels[name]),
            }
            for name, structure in product(labels, risks)
        )
    )
    return positive_counts.join(metrics, ["outcome", "structure"], "left").fillna(
        0, ["n_eval", *metric_cols[:-1]]
    )


def cutoff_sweep(models: Sequence[StoredModel]) -> DataFrame:
    """Compute confusion counts for binary models at each risk cutoff from 0% to 100%, in steps of 1%.

    Each person is bucketed once, at the highest cutoff they meet; cumulative sums give the counts per cutoff.
    """
    spark = models[0].holdout.sparkSession
    risk = col("score")
    # Floating-point error can put risk * 100 on either side of an integer, so compare with the nearest cutoff.
    nearest_cutoff = floor(risk * 100 + 0.5)
    cutoff_bucket = (nearest_cutoff - indicator(risk < nearest_cutoff / 100)).alias(
        "cutoff_percent"
    )
    scores = union_with_source(
        {stored.name: _holdout_risks(stored) for stored in models}, "model"
    )
    cutoffs = product([stored.name for stored in models], range(101))
    grid = literal_table(spark, cutoffs, "model string, cutoff_percent bigint")
    counts = (
        scores.select("model", cutoff_bucket, "actual")
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("model", "cutoff_percent")
        .agg(
            count_if("actual").alias("positives"),
            count_if(~col("actual")).alias("negatives"),
        )
    )
    model_window = Window.partitionBy("model")
    cumulative_window = model_window.orderBy(desc("cutoff_percent"))
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    confusion = counts.withColumns(
        {
            "tp": tp,
            "fp": fp,
            "fn": F.sum("positives").over(model_window) - tp,
            "tn": F.sum("negatives").over(model_window) - fp,
        }
    )
    return _with_ratios(confusion).select(
        "model", "cutoff_percent", *CONFUSION_COLUMNS, "recall", "precision"
    )


def calibration(models: Sequence[StoredModel], n_bins: int = 10) -> DataFrame:
    """Compute the observed outcome rate in the holdout for each binary model and risk bin.

    Class weighting inflates the risk of a rare outcome; ``mean_unweighted_risk`` should match the observed rate.
    """

    def score_holdout(stored: StoredModel) -> DataFrame:
        model = stored.model
        columns = {
            "actual": model.spec.true_class(),
            "risk": model.risk(),
            "unweighted": model.unweighted_risk(),
        }
        return stored.holdout.select(*columns.values()).toDF(*columns)

    bin_start = (least(floor(col("risk") * n_bins), lit(n_bins - 1)) / n_bins).alias(
        "risk_from"
    )
    return (
        union_with_source(
            {stored.name: score_holdout(stored) for stored in models}, "model"
        )
        .groupBy("model", bin_start)
        .agg(
            count("*").alias("n_people"),
            avg("risk").alias("mean_risk"),
            avg("unweighted").alias("mean_unweighted_risk"),
            avg("actual").alias("observed_share"),
        )
    )


def subgroup_metrics(
    models: Sequence[StoredModel], by: Sequence[str] = ("gender_male", "age_years")
) -> DataFrame:
    """Compute holdout metrics of binary models for each value of the integer-valued features in ``by``."""
    scores = union_with_source(
        {stored.name: _holdout_risks(stored, *by) for stored in models}, "model"
    )
    subgroups = explode_records(
        {"feature": lit(name), "feature_value": col(name)} for name in by
    )
    predictions = scores.select(
        "*", (col("score") >= HIGH_RISK_THRESHOLD).alias("predicted"), subgroups
    )
    group_cols = ["model", "feature", "feature_value"]
    return _compute_classification_metrics(predictions, group_cols).select(
        *group_cols, "n_positive", "n_negative", *_RATIOS, "roc_auc"
    )


def _holdout_risks(stored: StoredModel, *extra_cols: str) -> DataFrame:
    actual = stored.model.spec.true_class() == 1
    return stored.holdout.select(
        *extra_cols, actual.alias("actual"), stored.model.risk().alias("score")
    )


def _holdout_predictions(stored: StoredModel) -> DataFrame:
    """Return one row per held-out person and evaluated class. ``correct`` and ``loss`` are per person, not class."""
    spec = stored.model.spec
    prediction_col = f"predicted_{spec.target}"
    classes = (
        "array(1)" if spec.is_binary else f"sequence(0, {2 ** len(spec.labels) - 1})"
    )
    predictions = stored.model.predict(stored.holdout).select(
        spec.true_class().cast("int").alias("truth"),
        col(prediction_col).cast("int").alias("choice"),
        map_from_entries(f"{prediction_col}_probs")
        .cast("map<int,double>")
        .alias("chances"),
    )
    return predictions.selectExpr("*", f"explode({classes}) AS class").selectExpr(
        f"{spec.is_binary} AS is_binary",
        "class",
        "truth = class AS actual",
        "choice = class AS predicted",
        "coalesce(chances[class], 0) AS score",
        "int(choice = truth) AS correct",
        f"-ln(greatest(chances[truth], {_MIN_PROBABILITY})) AS loss",
    )


def _compute_classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and AUC per group from ``actual``, ``predicted`` and ``score``."""
    flagged = predictions.selectExpr(
        "*", "int(predicted AND actual) AS tp", "int(predicted AND NOT actual) AS fp"
    )
    counts = roc_auc(flagged, group_cols, ["tp", "fp", *sum_cols])
    return _with_ratios(
        counts.selectExpr("*", "n_positive - tp AS fn", "n_negative - fp AS tn")
    )


def _with_ratios(confusion: DataFrame) -> DataFrame:
    return confusion.selectExpr(
        "*", *(f"coalesce({ratio}, 0) AS {name}" for name, ratio in _RATIOS.items())
    )


def _marginal_risk(combined: StoredModel, label: str) -> Column:
    label_mask = 1 << combined.model.spec.labels.index(label)
    probabilities = col("predicted_state_probs")
    return sum(
        (
            class_probability(probabilities, str(state))
            for state in combined.model.classes
            if state & label_mask
        ),
        lit(0.0),
    )
