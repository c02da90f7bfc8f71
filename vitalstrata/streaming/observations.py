"""Streaming jobs over Bronze observations. Each applies the corresponding batch transformation.

Results can arrive days or months late and must still be included, so these streams have no watermark. They do not
deduplicate observations; corrections go through :func:`vitalstrata.plans.update.apply_delivery`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalstrata.fhir.bronze import declared_schema
from vitalstrata.models.logistic import LogisticModel
from vitalstrata.models.scoring import priority_flag, with_risks
from vitalstrata.omop.merge import last_id
from vitalstrata.omop.profiles import monthly_code_profile
from vitalstrata.omop.tables import MEASUREMENT
from vitalstrata.operators.numbering import number_rows
from vitalstrata.sources.tables import Table
from vitalstrata.streaming.runner import StreamSchedule
from vitalstrata.study.features import cohort_members, feature_table, pivot_measurements
from vitalstrata.study.spec import Study


@dataclass(frozen=True)
class ObservationInbox:
    """An input folder for Parquet files of Bronze observations."""

    spark: SparkSession
    path: str

    def deliver(self, observations: DataFrame) -> None:
        """Append observations as new files."""
        observations.write.mode("append").parquet(self.path)

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the observations as a stream, processing each file once. ``options`` go to Spark's file source."""
        reader = self.spark.readStream.options(**(options or {}))
        return reader.schema(declared_schema("Observation")).parquet(self.path)


def start_measurement_stream(
    observations: DataFrame, table: Table, schedule: StreamSchedule
) -> StreamingQuery:
    """Start a stream that appends to an OMOP measurement table, assigning sequential IDs after its last ID.

    Writes are idempotent: the batch ID is committed with the rows, so a replayed micro-batch is skipped.
    """
    last_batch_key = f"last batch of {schedule.checkpoint}"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.properties().get(last_batch_key, -1):
            return
        batch_df.persist()
        try:
            max_id = last_id(table, MEASUREMENT.id_column)
            properties = {
                last_batch_key: batch_id,
                "last_id": max_id + batch_df.count(),
            }
            table.append(
                number_rows(batch_df, "source_id", MEASUREMENT.id_column, after=max_id),
                **properties,
            )
        finally:
            batch_df.unpersist()

    return schedule.start(
        MEASUREMENT.rows(observations).writeStream.foreachBatch(append_batch)
    )


def start_pivot_stream(
    observations: DataFrame, table: Table, study: Study, schedule: StreamSchedule
) -> StreamingQuery:
    """Start a stream that upserts the measurement pivot. Per-person state is small and fixed in size."""
    return schedule.start_upserts(
        pivot_measurements(MEASUREMENT.rows(observations), study), table, ["person_id"]
    )


def start_monthly_profile_stream(
    observations: DataFrame, table: Table, schedule: StreamSchedule
) -> StreamingQuery:
    """Start a stream that upserts the monthly count and mean of the key LOINC codes."""
    profile = monthly_code_profile(observations)
    return schedule.start_upserts(
        profile, table, ["loinc", "month_start"], state_on_disk=False
    )


def start_risk_score_stream(
    observations: DataFrame,
    person_df: DataFrame,
    models: Sequence[LogisticModel],
    table: Table,
    study: Study,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Start a stream that rescores cohort members in the static ``person_df`` as their new measurements arrive."""
    outcomes = [model.spec.name for model in models]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = with_risks(
            feature_table(cohort_members(person_df, batch_df, study), study), models
        )
        flag = priority_flag(outcomes).alias("flag")
        return scored_df.select(
            "person_id",
            study.count_column,
            *(f"{name}_risk" for name in outcomes),
            flag,
        )

    return schedule.start_upserts(
        pivot_measurements(MEASUREMENT.rows(observations), study),
        table,
        ["person_id"],
        finish=score_batch,
    )
