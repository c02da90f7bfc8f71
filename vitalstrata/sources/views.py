"""Catalog views over the Parquet folders of a stored table."""

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, StructType

from vitalstrata.functions.quoting import sql_name, sql_text


def build_view_query(
    schema: StructType, parts: Sequence[str], changes: Sequence[str], key: Sequence[str]
) -> str:
    """Build SQL that reads the ``parts`` folders and applies the upserts and deletes in ``changes`` in order."""
    columns, join_keys = (
        ", ".join(map(sql_name, names)) for names in (schema.names, key)
    )
    scans = [f"SELECT {columns} FROM parquet.{sql_name(path)}" for path in parts]
    query = (
        " UNION ALL ".join(scans)
        or f"SELECT inline(from_json('[]', {sql_text(ArrayType(schema).json())}))"
    )
    for change_set in (f"parquet.{sql_name(path)}" for path in changes):
        query = (
            f"SELECT {columns} FROM ({query}) LEFT ANTI JOIN {change_set} USING ({join_keys}) "
            f"UNION ALL SELECT {columns} FROM {change_set} WHERE NOT _deleted"
        )
    return query
