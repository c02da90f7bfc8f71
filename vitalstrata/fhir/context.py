"""Patient attributes and resource counts from a complete Bronze layer, beyond the fields used by studies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    lit,
)
from pyspark.sql.types import StructType

from vitalstrata.operators.frames import union_all


def patient_context(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each patient's ``city``, laboratory result count and total count of resources referencing them.

    Counts are aggregated before the join to avoid skew from heavily referenced placeholder patients.
    """
    refs_df = union_all(
        _extract_patient_references(name, df)
        for name, df in tables.items()
        if _patient_id_columns(df)
    )
    counts_df = refs_df.groupBy("person_id").agg(
        count_if("is_laboratory").alias("n_laboratory"), count("*").alias("n_resources")
    )
    patients_df = tables["Patient"].select(
        col("id").alias("person_id"), get("address", 0)["city"].alias("city")
    )
    return patients_df.join(counts_df, "person_id", "left").fillna(
        0, ["n_laboratory", "n_resources"]
    )


def _patient_id_columns(df: DataFrame) -> list[str]:
    refs = (field for field in df.schema if field.name in ("subject", "patient"))
    patient_refs = (
        ref
        for ref in refs
        if isinstance(ref.dataType, StructType) and "patientid" in ref.dataType.names
    )
    return [f"{ref.name}.patientid" for ref in patient_refs]


def _extract_patient_references(resource_type: str, df: DataFrame) -> DataFrame:
    is_laboratory = lit(False)
    if resource_type == "Observation":
        is_laboratory = exists(
            "category",
            lambda concept: array_contains(concept["coding"]["code"], "laboratory"),
        )
    ids_df = df.select(
        array_distinct(array(*_patient_id_columns(df))), is_laboratory
    ).toDF("ids", "is_laboratory")
    return ids_df.select(explode("ids").alias("person_id"), "is_laboratory")
