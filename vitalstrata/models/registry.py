"""Registry that persists models by name for scoring, evaluation and explanation in later sessions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from vitalstrata.concurrency import run_concurrently
from vitalstrata.models.logistic import LogisticModel, SolverConfig, fit_models
from vitalstrata.models.preparation import Holdout, ModelSpec
from vitalstrata.sources.warehouse import Layer
from vitalstrata.study.spec import Study


@dataclass(frozen=True)
class StoredModel:
    """A fitted model with its holdout set and the size of the full cohort."""

    model: LogisticModel
    holdout: DataFrame
    n_people: int

    @property
    def name(self) -> str:
        """The model's name."""
        return self.model.spec.name


def fit_with_holdout(
    features: DataFrame,
    specs: Sequence[ModelSpec],
    study: Study,
    holdout: Holdout,
    solver: SolverConfig = SolverConfig(),
) -> list[StoredModel]:
    """Fit models on the training split and return them with their holdout sets for saving or evaluation."""
    fit = partial(fit_models, features.filter(~holdout.is_eval()), specs, study, solver)
    models, n_people = run_concurrently(features.sparkSession, [fit, features.count])
    holdout_df = features.filter(holdout.is_eval())
    return [
        StoredModel(model, holdout_df.dropna(subset=list(model.spec.labels)), n_people)
        for model in models
    ]


def model_table_name(model_name: str) -> str:
    """Return the name of the table that stores a model."""
    return f"m_{model_name}"


class ModelRegistry:
    """A model registry backed by a warehouse layer.

    Each model is stored as a table of its holdout rows, with its parameters in the table properties. Both
    are replaced in a single write, so its metrics remain valid after the feature table changes.
    """

    def __init__(self, layer: Layer):
        self._layer = layer

    def train(
        self,
        features: DataFrame,
        specs: Sequence[ModelSpec],
        study: Study,
        holdout: Holdout = Holdout(),
        solver: SolverConfig = SolverConfig(),
    ) -> None:
        """Fit the models and overwrite the stored versions only if all fits succeed."""
        models = fit_with_holdout(features, specs, study, holdout, solver)
        run_concurrently(
            features.sparkSession, [partial(self.save, stored) for stored in models]
        )

    def save(self, stored: StoredModel) -> None:
        """Save a model, overwriting any existing model with the same name."""
        spec = stored.model.spec
        holdout_df = stored.holdout.select("person_id", *spec.inputs, *spec.labels)
        table = self._layer.table(model_table_name(spec.name))
        table.replace(
            holdout_df, model=stored.model.to_dict(), n_people=stored.n_people
        )

    def load(self, name: str) -> StoredModel:
        """Load a model by name."""
        holdout_df, properties = self._layer.table(
            model_table_name(name)
        ).read_with_properties()
        return StoredModel(
            LogisticModel.from_dict(properties["model"]),
            holdout_df,
            properties["n_people"],
        )

    def load_all(self, names: Iterable[str]) -> list[StoredModel]:
        """Load each of the named models."""
        return [self.load(name) for name in names]

    def risk_models(self, study: Study) -> list[LogisticModel]:
        """Load the binary model for each study outcome."""
        return [stored.model for stored in self.load_all(study.outcomes)]
