"""Accessors for the nested values of FHIR resources."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vitalstrata.functions.quoting import sql_text


def first_coding(concept: str, field: str = "code") -> Column:
    """Return the ``code``, ``system`` or ``display`` of a CodeableConcept's first coding, or null if absent."""
    return expr(f"get({concept}.coding, 0).{field}")


def quantity_value(value: str = "value") -> Column:
    """Return the quantity in a Bronze ``value`` choice. NaN becomes null, as Spark ranks it above any threshold."""
    return expr(f"nanvl({value}.quantity.value, NULL)")


def has_quantity(value: str = "value") -> Column:
    """Check whether :func:`quantity_value` is present, using a null check that can be pushed down to Parquet."""
    return expr(
        f"{value}.quantity.value IS NOT NULL AND NOT isnan({value}.quantity.value)"
    )


def referenced_id_sql(reference: str, resource_type: str) -> str:
    """Build SQL to extract the id from ``<resource_type>/<id>``; null for other types, URLs and versioned references."""
    prefix = f"{resource_type}/"
    id_sql = f"substr({reference}, {len(prefix) + 1})"
    is_match = f"startswith({reference}, {sql_text(prefix)}) AND {id_sql} != '' AND NOT contains({id_sql}, '/')"
    return f"if({is_match}, {id_sql}, NULL)"
