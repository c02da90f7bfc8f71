"""Load reconciliation and cross-table integrity checks for the OMOP tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from vitalstrata.fhir.bronze import BronzeSource
from vitalstrata.functions.numbers import total
from vitalstrata.omop.tables import EVENT_TABLES, PERIOD_ID, EventTable
from vitalstrata.operators.frames import literal_table, union_with_source, union_all
from vitalstrata.operators.sieve import bloom_filter_join

_TRACE_SCHEMA = (
    "source_id string, outcome string, old_row_id bigint, row_id bigint, person_id string, year_of_birth bigint, "
    "start_date date, end_date date, source_value string, value_as_number double"
)


def reconcile_load(bronze: BronzeSource) -> DataFrame:
    """Count loaded and dropped Bronze rows per event table, and loaded rows missing a date or code."""
    counts_by_table = {
        event.name: _reconcile_event_table(event, bronze.read(event.resource_type))
        for event in EVENT_TABLES
    }
    return union_with_source(counts_by_table, "table_name")


def check_integrity(
    tables: Mapping[EventTable, DataFrame], people: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count rows with an unknown person, rows outside the observation period and duplicates per event table.

    Events are pre-aggregated by person and day to limit join skew. Even a catch-all patient with a third of
    all rows contributes at most one row per table and day to the joins.
    """
    daily_counts = union_with_source(
        {event.name: _count_per_day(event, df) for event, df in tables.items()},
        "table_name",
    )
    known_people = people.select("person_id", lit(True).alias("is_known"))
    day, n_rows = col("day"), col("n_rows")
    in_period = day.between(
        col("observation_period_start_date"), col("observation_period_end_date")
    )
    placeholders = literal_table(
        people.sparkSession, [(event.name,) for event in tables], "table_name string"
    )
    return (
        daily_counts.join(known_people, "person_id", "left")
        .join(periods, "person_id", "left")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            total(n_rows).alias("n_rows"),
            total(when(col("is_known").isNull(), n_rows)).alias("n_unknown_person"),
            total(when(day.isNotNull() & ~in_period.eqNullSafe(True), n_rows)).alias(
                "n_outside_period"
            ),
            total(n_rows - col("n_distinct")).alias("n_repeats"),
        )
    )


def trace_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Return the main fields, ids and change type of every row in the six OMOP tables after an update.

    ``after`` maps each table to the (untouched, written) pair from ``Table.read_since``. Only the written rows
    need to be compared with ``before``.
    """
    select_exprs = {
        "person": [
            "NULL AS row_id",
            "year_of_birth",
            "gender_source_value AS source_value",
        ],
        "observation_period": [
            f"{PERIOD_ID} AS row_id",
            "observation_period_start_date AS start_date",
            "observation_period_end_date AS end_date",
        ],
    }
    for event in EVENT_TABLES:
        columns_by_alias = {
            "row_id": event.id_column,
            "start_date": event.date_column,
            "source_value": event.code_column,
        }
        select_exprs[event.name] = [
            f"{column} AS {alias}" for alias, column in columns_by_alias.items()
        ]
    select_exprs["visit_occurrence"].append("visit_end_date AS end_date")
    select_exprs["measurement"].append("value_as_number")

    def select_trace_columns(name: str, df: DataFrame) -> DataFrame:
        join_key = "source_id" if "source_id" in df.columns else "person_id"
        return df.selectExpr(
            f"{join_key} AS source_id",
            "struct(*) AS content",
            "person_id",
            *select_exprs[name],
        )

    def classify_changes(name: str) -> DataFrame:
        old_df = select_trace_columns(name, before[name]).selectExpr(
            "source_id", "content AS old_content", "row_id AS old_row_id"
        )
        is_new = isnull("old_content")
        is_unchanged = col("old_content") == col("content")
        change_type = (
            when(is_new, "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        untouched_df, written_df = (
            select_trace_columns(name, df) for df in after[name]
        )
        classified_dfs = (
            untouched_df.withColumns(
                {"outcome": lit("unchanged"), "old_row_id": col("row_id")}
            ),
            bloom_filter_join(written_df, old_df, ["source_id"], "left").withColumn(
                "outcome", change_type
            ),
        )
        return union_all(
            empty_df.unionByName(df, allowMissingColumns=True).select(empty_df.columns)
            for df in classified_dfs
        )

    empty_df = literal_table(before["person"].sparkSession, [], _TRACE_SCHEMA)
    return union_with_source(
        {name: classify_changes(name) for name in select_exprs}, "table_name"
    )


def _reconcile_event_table(event: EventTable, bronze: DataFrame) -> DataFrame:
    columns = event.columns()
    is_loaded = event.is_loaded()
    missing_patient = col("subject.patientid").isNull()
    return bronze.agg(
        count("*").alias("n_bronze"),
        count_if(missing_patient).alias("n_no_patient"),
        count_if(~missing_patient & ~is_loaded).alias("n_no_value"),
        count_if(is_loaded).alias("n_loaded"),
        count_if(is_loaded & columns[event.date_column].isNull()).alias("n_undated"),
        count_if(is_loaded & columns[event.code_column].isNull()).alias("n_uncoded"),
    )


def _count_per_day(event: EventTable, df: DataFrame) -> DataFrame:
    content_df = df.drop(event.id_column, "source_id")
    record_counts = content_df.groupBy(content_df.columns).count()
    return record_counts.groupBy("person_id", col(event.date_column).alias("day")).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_distinct")
    )
