"""Validate raw NDJSON lines and deduplicate them to the latest version of each resource.

A *resource* DataFrame has ``resource_type``, ``resource_id``, ``batch_no``, ``resource_json`` and ``landed_at``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    from_json,
    isnotnull,
    isnull,
    lag,
    lit,
    sha2,
    struct,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from vitalstrata.functions.fhir import referenced_id_sql
from vitalstrata.functions.json_values import as_string, member
from vitalstrata.functions.numbers import total
from vitalstrata.operators.frames import with_columns_evaluated_once

RESOURCE_KEY = ["resource_type", "resource_id"]
VERSION_ORDER = ["batch_no", "resource_json"]

# The id comes first because Spark's sorter compares a prefix of the first key before anything else.
SHUFFLE_KEY = ["resource_id", "resource_type"]


def scan_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding ``resource_type`` and ``resource_id`` if accepted or ``error`` if rejected.

    Lines are parsed in full, so downstream jobs can read any part of an accepted line. An object with duplicate
    keys at any depth is ambiguous and is rejected as ``not_json_object``.
    """
    # Spark stops after the first JSON value, so it would read two concatenated resources as one. Wrap the line in
    # an array followed by a hash-based sentinel, which is the second item only if the line is a single value.
    sentinel = F.hash("line_text").cast("string")
    parsed = col("_parsed")
    wrapped = concat(lit("["), "line_text", lit(","), sentinel, lit("]"))
    parsed_lines = with_columns_evaluated_once(
        with_columns_evaluated_once(
            lines,
            _parsed=when(col("line_text").rlike(r"^\s*+\{"), try_parse_json(wrapped)),
        ),
        _is_whole=sentinel.eqNullSafe(try_variant_get(parsed, "$[1]", "string")),
        _type=as_string(member(parsed, "$[0].resourceType")),
        _id=as_string(member(parsed, "$[0].id")),
    )
    error = (
        when(~col("_is_whole"), "not_json_object")
        .when(coalesce("_type", lit("")) == "", "no_type")
        .when(coalesce("_id", lit("")) == "", "no_id")
    )
    return parsed_lines.select(
        *lines.columns,
        when(error.isNull(), col("_type")).alias("resource_type"),
        when(error.isNull(), col("_id")).alias("resource_id"),
        error.alias("error"),
    )


def accepted_versions(scanned_lines: DataFrame) -> DataFrame:
    """Return all accepted lines as resources, including duplicates and superseded versions."""
    return scanned_lines.filter(col("error").isNull()).select(
        *RESOURCE_KEY, "batch_no", col("line_text").alias("resource_json"), "landed_at"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each resource by ``batch_no``, breaking ties by greatest ``resource_json``.

    Uses an aggregation so that heavily duplicated resources are reduced before the shuffle.
    """
    latest = F.max(struct(*VERSION_ORDER, "landed_at")).alias("latest")
    return versions.groupBy(*SHUFFLE_KEY).agg(latest).select(*RESOURCE_KEY, "latest.*")


def current_resources(
    lines: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest accepted version of each resource in ``lines``, optionally filtered by resource type."""
    if types is None:
        return get_latest_versions(accepted_versions(scan_lines(lines)))
    # Prefilter before parsing: a matching line must contain the type name or a Unicode escape.
    substrings = [*(f'"{name}"' for name in types), "\\u"]
    candidates = lines.filter(
        reduce(or_, (col("line_text").contains(substring) for substring in substrings))
    )
    return get_latest_versions(
        accepted_versions(scan_lines(candidates)).filter(
            col("resource_type").isin(*types)
        )
    )


def count_outcomes(
    scanned_lines: DataFrame, by: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """Count accepted (``success``) and rejected (``failure``) lines per group."""
    is_accepted = col("error").isNull()
    return scanned_lines.groupBy(*by).agg(
        count_if(is_accepted).alias("success"), count_if(~is_accepted).alias("failure")
    )


def count_changes(versions: DataFrame) -> DataFrame:
    """Count created, changed and unchanged resources per batch and resource type.

    Each resource is first reduced to one digest per batch, so window partitions are bounded by the number of
    batches and the second shuffle contains no JSON payloads.
    """
    batch_digests = versions.groupBy(*SHUFFLE_KEY, "batch_no").agg(
        unhex(sha2(F.max("resource_json"), 256)).alias("digest")
    )
    history = batch_digests.withColumn(
        "before",
        lag("digest").over(Window.partitionBy(*SHUFFLE_KEY).orderBy("batch_no")),
    )
    return history.groupBy("batch_no", "resource_type").agg(
        count_if(col("before").isNull()).alias("n_created"),
        count_if(col("before") != col("digest")).alias("n_changed"),
        count_if(col("before") == col("digest")).alias("n_unchanged"),
    )


def extract_patient_links(resources: DataFrame) -> DataFrame:
    """Extract each resource's subject or patient reference and its patient id, dropping rows with no reference."""
    parsed = with_columns_evaluated_once(
        resources, _links=from_json("resource_json", "subject variant, patient variant")
    )
    reference = coalesce(
        *(
            as_string(member(col(f"_links.{name}"), "$.reference"))
            for name in ("subject", "patient")
        )
    )
    links = with_columns_evaluated_once(parsed, reference_text=reference).filter(
        col("reference_text").isNotNull()
    )
    patient_id = expr(referenced_id_sql("reference_text", "Patient"))
    return links.select(*RESOURCE_KEY, "reference_text", patient_id.alias("patient_id"))


def count_orphans(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Count :func:`extract_patient_links` rows whose patient id is null or not in ``patients``, per resource type.

    Links are pre-aggregated by patient to avoid join skew: a hot key contributes only one row per type.
    """
    known_patients = (
        patients.select(col("id").alias("patient_id"))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    link_count = col("count")
    has_patient_id = isnotnull("patient_id")
    return (
        links.groupBy("resource_type", "patient_id")
        .count()
        .join(known_patients, "patient_id", "left")
        .groupBy("resource_type")
        .agg(
            F.sum(link_count).alias("n_resources"),
            total(when(~has_patient_id, link_count)).alias("n_no_patient"),
            total(when(has_patient_id & isnull("is_known"), link_count)).alias(
                "n_unknown_patient"
            ),
        )
    )
