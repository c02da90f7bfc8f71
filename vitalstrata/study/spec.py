"""Declarative study configuration. To add a study, create a :class:`Study` instance; no new logic is needed."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from vitalstrata import loinc


class LabelThreshold(NamedTuple):
    """Threshold for a binary label, which is 1 when ``source`` is at least ``cutoff``."""

    source: str
    cutoff: float


@dataclass(frozen=True)
class Study:
    """Configuration for a study's cohort, features and labels.

    The cohort includes people aged ``min_age`` to ``max_age`` in ``year`` who have a value for at least one of
    the ``label_sources``. Each label source is the maximum value recorded for its codes, and each of the
    ``variables`` is the mean over its codes. ``outcomes`` specifies the labels to train models for, and
    ``inputs`` lists the feature columns those models use.

    With ``convert_units``, values in units such as pounds or mmol/mol are converted to standard units first.
    Setting ``index_date`` (``YYYY-MM-DD``) makes the study a forecast: variables use measurements on or before
    that date, and label sources use later ones. In that case, age is computed as of the index date, cohort
    members must have a baseline measurement, and a label is null if it was already positive at baseline.
    """

    year: int
    min_age: int
    max_age: int
    label_sources: Mapping[str, Sequence[str]]
    variables: Mapping[str, Sequence[str]]
    labels: Mapping[str, LabelThreshold]
    outcomes: Mapping[str, str] = field(default_factory=dict)
    inputs: Sequence[str] = ()
    count_column: str = "n_measurements"
    convert_units: bool = False
    index_date: str | None = None

    def __post_init__(self):
        if self.min_age > self.max_age:
            raise ValueError(f"the age range {self.min_age} to {self.max_age} is empty")
        if not self.label_sources:
            raise ValueError("a study needs at least one label source")
        _require_known(
            "label sources",
            (label.source for label in self.labels.values()),
            self.label_sources,
        )
        _require_known("labels", self.outcomes.values(), self.labels)
        self.check_inputs(self.inputs)

    @classmethod
    def from_json(cls, text: str) -> "Study":
        """Parse a study from a JSON object in which each label is a ``[source, cutoff]`` pair."""
        config = json.loads(text)
        return cls(
            **{
                **config,
                "labels": {
                    name: LabelThreshold(*pair)
                    for name, pair in config["labels"].items()
                },
            }
        )

    @property
    def feature_columns(self) -> list[str]:
        """The feature table's column names, excluding the key and labels."""
        return ["gender_male", "age_years", *self.variables, self.count_column]

    def check_inputs(self, inputs: Sequence[str]) -> None:
        """Reject inputs that are unknown or leak the target, including variables sharing a label source's code."""
        label_source_codes = {
            code for codes in self.label_sources.values() for code in codes
        }
        leaking_inputs = [
            name
            for name in inputs
            if name in self.labels
            or name in self.label_sources
            or label_source_codes & set(self.variables.get(name, ()))
        ]
        if leaking_inputs:
            raise ValueError(
                f"labels and label sources can't be model inputs: {', '.join(leaking_inputs)}"
            )
        _require_known("model inputs", inputs, self.feature_columns)


def _require_known(kind: str, names: Iterable[str], known: Iterable[str]) -> None:
    unknown = sorted(set(names) - set(known))
    if unknown:
        raise ValueError(f"unknown {kind}: {', '.join(unknown)}")


CHILD_RISK_STUDY = Study(
    year=2026,
    min_age=8,
    max_age=18,
    label_sources={"max_bmi_pct": [loinc.BMI_PERCENTILE], "max_hba1c": [loinc.HBA1C]},
    variables={
        "weight_kg": [loinc.BODY_WEIGHT],
        "height_cm": [loinc.BODY_HEIGHT],
        "bmi_ratio": [loinc.BMI],
        "bp_diastolic": [loinc.DIASTOLIC_PRESSURE],
        "bp_systolic": [loinc.SYSTOLIC_PRESSURE],
        "fasting_glucose": [loinc.FASTING_GLUCOSE],
    },
    labels={
        "label_obese": LabelThreshold("max_bmi_pct", 95),
        "label_diabetes": LabelThreshold("max_hba1c", 6.5),
        "label_prediabetes": LabelThreshold("max_hba1c", 5.7),
    },
    outcomes={"obesity": "label_obese", "diabetes": "label_diabetes"},
    inputs=(
        "gender_male",
        "age_years",
        "weight_kg",
        "height_cm",
        "fasting_glucose",
        "n_measurements",
    ),
)

# Variant for features built directly from Bronze: pools both weight codes and counts observations.
DIRECT_RISK_STUDY = replace(
    CHILD_RISK_STUDY,
    variables={
        **CHILD_RISK_STUDY.variables,
        "weight_kg": [loinc.BODY_WEIGHT, loinc.BODY_WEIGHT_MEASURED],
    },
    inputs=(*CHILD_RISK_STUDY.inputs[:-1], "n_obs"),
    count_column="n_obs",
)

TEEN_WEIGHT_STUDY = Study(
    year=2027,
    min_age=12,
    max_age=18,
    label_sources={
        "max_bmi_pct": [loinc.BMI_PERCENTILE],
        "max_glucose": [loinc.FASTING_GLUCOSE],
    },
    variables={
        "weight_kg": [loinc.BODY_WEIGHT, loinc.BODY_WEIGHT_MEASURED],
        "height_cm": [loinc.BODY_HEIGHT],
    },
    labels={
        "label_overweight": LabelThreshold("max_bmi_pct", 85),
        "label_high_glucose": LabelThreshold("max_glucose", 100),
    },
    outcomes={"overweight": "label_overweight", "high_glucose": "label_high_glucose"},
    inputs=("age_years", "weight_kg", "height_cm", "n_measurements"),
)
