"""Named, read-only reports over an existing warehouse. They do not build tables or train models."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vitalstrata.fhir.discovery import field_inventory
from vitalstrata.fhir.store import ResourceStore
from vitalstrata.models import evaluation, explanation, scoring
from vitalstrata.models.preparation import COMBINED, all_specs
from vitalstrata.models.registry import ModelRegistry, StoredModel
from vitalstrata.omop import profiles, quality
from vitalstrata.omop.tables import (
    CODED_TABLES,
    CONDITION,
    DRUG,
    EVENT_TABLES,
    VISIT,
    EventTable,
)
from vitalstrata.plans.ingest import largest_tables
from vitalstrata.screening.bands import BandConfig, band_conformance
from vitalstrata.screening.schedule import ScreeningProgramme, attendance
from vitalstrata.sources.warehouse import Warehouse
from vitalstrata.study import reports
from vitalstrata.study.features import cohort_members
from vitalstrata.study.spec import CHILD_RISK_STUDY, Study


@dataclass(frozen=True)
class WarehouseReports:
    """Each public method is a report, exposed in the CLI under the method's name."""

    warehouse: Warehouse
    study: Study = CHILD_RISK_STUDY
    programme: ScreeningProgramme = field(default_factory=ScreeningProgramme)
    bands: BandConfig = field(default_factory=BandConfig)

    def import_counters(self) -> DataFrame:
        """Return accepted and rejected line counts for each import."""
        return ResourceStore(self.warehouse.store).counters()

    def quarantine(self) -> DataFrame:
        """List rejected lines with their source file and rejection reason."""
        return ResourceStore(self.warehouse.store).quarantine()

    def rejections(self) -> DataFrame:
        """Count rejected lines by resource type and reason."""
        return ResourceStore(self.warehouse.store).rejections()

    def resource_fields(self) -> DataFrame:
        """List the fields and JSON types found in the stored resources."""
        return field_inventory(ResourceStore(self.warehouse.store).resources())

    def bronze_tables(self) -> DataFrame:
        """List the largest Bronze tables."""
        raw = self.warehouse.raw
        return largest_tables(raw.read_all(raw.table_names()))

    def key_codes(self) -> DataFrame:
        """Return the volume and mean value of the key LOINC codes in Bronze."""
        return profiles.code_profile(self.warehouse.raw.read("Observation"))

    def load_reconciliation(self) -> DataFrame:
        """Reconcile the Bronze events loaded into OMOP and those dropped."""
        return quality.reconcile_load(self.warehouse.raw)

    def integrity(self) -> DataFrame:
        """Check OMOP events for unknown person ids, dates outside the observation period, and duplicates."""
        omop = self.warehouse.omop
        return quality.check_integrity(
            self._events(EVENT_TABLES),
            omop.read("person"),
            omop.read("observation_period"),
        )

    def units(self) -> DataFrame:
        """Profile each measurement code by unit."""
        return profiles.unit_profile(self._measurements())

    def quantiles(self) -> DataFrame:
        """Return the median and quantile range of values for each measurement code."""
        return profiles.value_quantiles(self._measurements())

    def people_per_code(self) -> DataFrame:
        """Return the approximate distinct person count for each test, diagnosis and drug."""
        return profiles.people_per_code(self._events(CODED_TABLES))

    def cohort_summary(self) -> DataFrame:
        """Return the cohort's size, mean age and outcome counts."""
        return reports.summarize_cohort(self._features(), self.study)

    def attrition(self) -> DataFrame:
        """Count the people excluded by each cohort rule."""
        return reports.attrition(
            self.warehouse.omop.read("person"), self._pivot(), self.study
        )

    def record_summary(self) -> DataFrame:
        """Summarize how much clinical history each cohort member has."""
        events = self._events([VISIT, CONDITION, DRUG]).values()
        return reports.record_summary(self.warehouse.curated.read("cohort"), *events)

    def prevalence(self) -> DataFrame:
        """Return the prevalence of each label by age and gender."""
        return reports.prevalence_by_age_and_gender(self._features(), self.study)

    def feature_nulls(self) -> DataFrame:
        """Profile the null values in each feature."""
        return reports.null_profile(self._features(), self.study)

    def state_balance(self) -> DataFrame:
        """Count the people with each combination of outcomes."""
        return reports.state_balance(self._features(), self.study)

    def leakage(self) -> DataFrame:
        """Screen for target leakage by measuring how well each variable alone predicts each outcome."""
        members = cohort_members(
            self.warehouse.omop.read("person"), self._pivot(), self.study
        )
        return reports.leakage_screen(members, self.study)

    def scorecard(self) -> DataFrame:
        """Return ROC AUC and F1 for the stored models."""
        return evaluation.scorecard(self.metrics())

    def metrics(self) -> DataFrame:
        """Return all holdout metrics for the stored models."""
        return evaluation.evaluate(self._models())

    def attributions(self) -> DataFrame:
        """Return feature attributions for each model."""
        return explanation.attributions(self._models())

    def model_structures(self) -> DataFrame:
        """Compare the per-outcome models with the combined model."""
        separate = self._registry().load_all(self.study.outcomes)
        combined = self._registry().load(COMBINED)
        return evaluation.compare_separate_and_combined(
            separate, combined, self._features()
        )

    def cutoffs(self) -> DataFrame:
        """Report true positives and false positives at every cutoff."""
        return evaluation.cutoff_sweep(self._registry().load_all(self.study.outcomes))

    def calibration(self) -> DataFrame:
        """Return the observed outcome rate in each bin of predicted risk."""
        return evaluation.calibration(self._registry().load_all(self.study.outcomes))

    def subgroups(self) -> DataFrame:
        """Return holdout metrics by gender and by age."""
        return evaluation.subgroup_metrics(
            self._registry().load_all(self.study.outcomes)
        )

    def top_risks(self) -> DataFrame:
        """List the children with the highest combined risk."""
        return scoring.highest_risks(self.warehouse.models.read("predictions"))

    def risk_groups(self) -> DataFrame:
        """Return the size and mean risk scores of the four risk groups."""
        return scoring.risk_groups(self.warehouse.models.read("predictions"))

    def risk_explanations(self) -> DataFrame:
        """Break down each person's risk scores into feature contributions."""
        return explanation.per_person_contributions(
            self._features(), self._registry().risk_models(self.study)
        )

    def screenings(self) -> DataFrame:
        """Classify each scheduled screening as done, missed or due."""
        return attendance(
            self.warehouse.raw.read("Patient"), self._measurements(), self.programme
        )

    def band_conformance(self) -> DataFrame:
        """Compare recorded HbA1c and glucose results with the expected range for their weight band."""
        return band_conformance(self._measurements(), self.bands)

    def _events(
        self, event_tables: Sequence[EventTable]
    ) -> dict[EventTable, DataFrame]:
        return {table: self.warehouse.omop.read(table.name) for table in event_tables}

    def _measurements(self) -> DataFrame:
        return self.warehouse.omop.read("measurement")

    def _pivot(self) -> DataFrame:
        return self.warehouse.curated.read("_meas_pivot")

    def _features(self) -> DataFrame:
        return self.warehouse.curated.read("features")

    def _registry(self) -> ModelRegistry:
        return ModelRegistry(self.warehouse.models)

    def _models(self) -> list[StoredModel]:
        return self._registry().load_all(spec.name for spec in all_specs(self.study))


REPORTS = {
    name: report
    for name, report in vars(WarehouseReports).items()
    if callable(report) and name[0] != "_"
}
