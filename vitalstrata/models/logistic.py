"""Fit logistic regression models with MLlib and apply them as native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    exp,
    expr,
    lit,
    map_from_entries,
)

from vitalstrata.concurrency import run_concurrently
from vitalstrata.functions.quoting import sql_double
from vitalstrata.models.preparation import ModelSpec, Scaling, class_weights
from vitalstrata.study.spec import Study

HIGH_RISK_THRESHOLD = 0.5


class TooFewClassesError(ValueError):
    """Raised when a model's training data contains fewer than two classes."""


@dataclass(frozen=True)
class SolverConfig:
    """Optimizer settings. The iteration limit stops fits on separable data, which have no optimum."""

    tolerance: float = 1e-6
    max_iterations: int = 300
    l2_penalty: float = 0.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and the feature scaling it was trained with.

    Multiclass models have one linear equation per class; binary models have one, for class 1. An equation's
    log-odds are its baseline plus each coefficient times its feature's deviation from the training mean.
    """

    spec: ModelSpec
    scaling: Scaling
    classes: list[int]
    class_weights: list[float]
    baselines: list[float]
    coefficients: list[dict[str, float]]
    train_log_loss: float
    iterations: int
    converged: bool

    @classmethod
    def from_dict(cls, data: Mapping) -> "LogisticModel":
        """Deserialize a model from the output of :meth:`to_dict`."""
        return cls(
            **{
                **data,
                "spec": ModelSpec(**data["spec"]),
                "scaling": Scaling(**data["scaling"]),
            }
        )

    def to_dict(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return asdict(self)

    def terms(self, equation: int = 0) -> dict[str, float]:
        """Return an equation's coefficients and ``intercept`` on the original feature scale, for reporting."""
        coefficients = self.coefficients[equation]
        centering_offset = sum(
            coef * self.scaling.means[name] for name, coef in coefficients.items()
        )
        return {
            **coefficients,
            "intercept": self.baselines[equation] - centering_offset,
        }

    def contribution_sql(self, name: str, equation: int = 0) -> str:
        """Return SQL for one feature's contribution to the log-odds, relative to the baseline."""
        return f"{self.scaling.centered_sql(name)} * {sql_double(self.coefficients[equation][name])}"

    def log_odds(self, equation: int = 0) -> Column:
        """Return the log-odds for one equation."""
        contributions = (
            self.contribution_sql(name, equation) for name in self.spec.inputs
        )
        return expr(" + ".join([sql_double(self.baselines[equation]), *contributions]))

    def risk(self) -> Column:
        """Return a binary model's predicted probability of label 1."""
        return 1 / (1 + exp(-self.log_odds()))

    def unweighted_risk(self) -> Column:
        """Return the risk corrected for class weighting, so it can be read as a probability (King and Zeng, 2001)."""
        return 1 / (
            1 + exp(-self.log_odds()) * (self.class_weights[1] / self.class_weights[0])
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` and ``predicted_<target>_probs``, an array of ``(label, prob)`` structs."""
        if self.spec.is_binary:
            labels = ["0L", "1L"]
            df = df.withColumn("_p", self.risk()).withColumn(
                "_p", expr("array(1 - _p, _p)")
            )
            prediction_sql = f"bigint(_p[1] >= {HIGH_RISK_THRESHOLD})"
        else:
            labels = [f"'{class_id}'" for class_id in self.classes]
            df = _with_softmax(
                df, [self.log_odds(index) for index in range(len(labels))]
            )
            prediction_sql = (
                f"elt(int(array_position(_p, array_max(_p))), {', '.join(labels)})"
            )
        structs_sql = ", ".join(
            f"struct({label} AS label, _p[{index}] AS prob)"
            for index, label in enumerate(labels)
        )
        prediction_col = f"predicted_{self.spec.target}"
        output_cols = {
            prediction_col: expr(prediction_sql),
            f"{prediction_col}_probs": expr(f"array({structs_sql})"),
        }
        return df.withColumns(output_cols).drop("_p")


def class_probability(probabilities: Column, label: int | str) -> Column:
    """Look up a label's probability in a ``predicted_<target>_probs`` array; null if the model lacks the label."""
    return map_from_entries(probabilities)[label]


def fit_models(
    training: DataFrame,
    specs: Sequence[ModelSpec],
    study: Study,
    solver: SolverConfig = SolverConfig(),
) -> list[LogisticModel]:
    """Fit class-weighted models concurrently. ``training`` is scanned several times, so it should be materialized."""
    spark = training.sparkSession
    inputs = list(dict.fromkeys(name for spec in specs for name in spec.inputs))
    scaling, weight_rows = run_concurrently(
        spark,
        [
            partial(Scaling.fit, training, inputs, study),
            class_weights(training, specs).collect,
        ],
    )
    fit_tasks = []
    for spec in specs:
        weights = {
            int(row.class_label): row.weight
            for row in weight_rows
            if row.model == spec.name
        }
        if len(weights) < 2:
            raise TooFewClassesError(
                f"model '{spec.name}' needs two classes of {spec.target}, but its training rows have {sorted(weights)}"
            )
        fit_tasks.append(
            partial(_fit, training, spec, scaling.only(spec.inputs), weights, solver)
        )
    return run_concurrently(spark, fit_tasks)


def _fit(
    training: DataFrame,
    spec: ModelSpec,
    scaling: Scaling,
    weights: Mapping[int, float],
    solver: SolverConfig,
) -> LogisticModel:
    # MLlib treats every integer up to the highest label as a class, so reindex the observed classes from 0.
    classes = sorted(weights)
    class_index = array_position(lit(classes), spec.true_class().cast("int")) - 1
    instances = training.dropna(subset=list(spec.labels)).select(
        class_index.cast("double").alias("label"),
        lit([weights[class_id] for class_id in classes])[class_index].alias("weight"),
        array_to_vector(array(*map(scaling.z_score, spec.inputs))).alias("features"),
    )
    mllib_model = LogisticRegression(
        family="binomial" if spec.is_binary else "multinomial",
        weightCol="weight",
        regParam=solver.l2_penalty,
        tol=solver.tolerance,
        maxIter=solver.max_iterations,
    ).fit(instances)
    unscaled_coefficients = [
        {
            name: coef / (scaling.deviations[name] or 1.0)
            for name, coef in zip(spec.inputs, coefficients, strict=True)
        }
        for coefficients in mllib_model.coefficientMatrix.toArray().tolist()
    ]
    summary = mllib_model.summary
    return LogisticModel(
        spec=spec,
        scaling=scaling,
        classes=classes,
        class_weights=[weights[class_id] for class_id in classes],
        baselines=mllib_model.interceptVector.toArray().tolist(),
        coefficients=unscaled_coefficients,
        train_log_loss=summary.objectiveHistory[-1],
        iterations=summary.totalIterations,
        converged=summary.totalIterations < solver.max_iterations,
    )


def _with_softmax(df: DataFrame, log_odds: Sequence[Column]) -> DataFrame:
    """Add softmax probabilities as the array ``_p``. Subtracting the maximum log-odds prevents ``exp`` overflow."""
    elements = [f"_p[{index}]" for index in range(len(log_odds))]
    df = df.withColumn("_p", array(*log_odds))
    for template in ("exp({} - array_max(_p))", f"{{}} / ({' + '.join(elements)})"):
        df = df.withColumn(
            "_p", expr(f"array({', '.join(map(template.format, elements))})")
        )
    return df
