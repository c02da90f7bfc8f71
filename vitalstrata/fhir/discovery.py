"""Schema discovery for FHIR resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    parse_json,
    regexp_extract,
    regexp_replace,
    try_element_at,
    when,
)

from vitalstrata.functions.json_values import try_cast_variant, json_type
from vitalstrata.operators.frames import with_columns_evaluated_once
from vitalstrata.operators.unfolding import unfold

# Patterns for masking common JSON value types. Matches are anchored at the end of a key, since a quote after
# a word character can only close a string. Unmasked values only increase the number of distinct shapes.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_WITH_TARGET_CAPTURE = rf'("(?:[A-Z][A-Za-z]*+\\?/)?){_STRING_BODY}(")'
_NUMBER_WITH_DIGIT_CAPTURE = r"-?(\d)[\d.eE+-]*+"
_STRING_ARRAY_ITEMS = rf'(\[\s*+"){_STRING_BODY}(")(?:\s*+,\s*+"{_STRING_BODY}")*+'
_VALUE_PATTERN = rf'":(?<=\w":)\s*+(?:{_STRING_WITH_TARGET_CAPTURE}|{_NUMBER_WITH_DIGIT_CAPTURE}|{_STRING_ARRAY_ITEMS})'
_MASK_REPLACEMENT = '":$1$2$3$4$5'

_LEVELS_PER_PASS = 6


def field_inventory(resources: DataFrame) -> DataFrame:
    """Count the resources of each type that contain each ``field_path`` and ``json_type`` combination."""
    leaves = _extract_leaves(resources).withColumn(
        "field_path", concat_ws(".", "steps")
    )
    group_cols = ["resource_type", "field_path", "json_type"]
    distinct_fields = leaves.select(*group_cols, "shape_id", "n_resources").distinct()
    return distinct_fields.groupBy(*group_cols).agg(
        F.sum("n_resources").alias("n_resources")
    )


def path_usage(resources: DataFrame) -> DataFrame:
    """Return the path (``steps``) to each scalar value by resource type. A null step represents an array index.

    Each path has one row per ``json_type`` and, for references, per ``target`` type, weighted by ``n_uses``.
    """
    paths = _extract_leaves(resources).groupBy(
        "resource_type", "steps", "json_type", "target"
    )
    return paths.agg(F.sum("n_resources").alias("n_uses"))


def _extract_leaves(resources: DataFrame) -> DataFrame:
    """Extract the scalar leaf values of each distinct document shape.

    Resources of the same type differ mostly in their values. Masking the values and aggregating identical
    documents before the shuffle leaves few documents to flatten, regardless of input size.
    """
    shapes = resources.groupBy(
        "resource_type",
        regexp_replace("resource_json", _VALUE_PATTERN, _MASK_REPLACEMENT).alias(
            "shape"
        ),
    )
    roots = shapes.agg(count("*").alias("n_resources")).select(
        "resource_type",
        "n_resources",
        monotonically_increasing_id().alias("shape_id"),
        array().cast("array<string>").alias("steps"),
        parse_json("shape").alias("value"),
        lit(True).alias("is_open"),
    )
    value = col("value")
    flattened = unfold(roots, _explode_one_level, col("is_open"), _LEVELS_PER_PASS)
    leaves = with_columns_evaluated_once(flattened, json_type=json_type(value))
    is_reference = try_element_at("steps", lit(-1)) == "reference"
    target = when(
        is_reference,
        regexp_extract(try_cast_variant(value, "string"), "^([A-Z][A-Za-z]*)/", 1),
    )
    return leaves.filter(
        col("json_type").isin("string", "number", "boolean")
    ).withColumn("target", target)


def _explode_one_level(nodes: DataFrame) -> DataFrame:
    """Explode the nodes flagged ``is_open``: first objects into members, then arrays into items."""
    common_exprs = [
        "resource_type",
        "n_resources",
        "shape_id",
        "coalesce(child, value) AS value",
    ]
    explode_members = "explode_outer(if(is_open, try_cast(value AS map<string, variant>), NULL)) AS (name, child)"
    explode_items = (
        "explode_outer(if(is_open, try_cast(value AS array<variant>), NULL)) AS child"
    )
    return (
        nodes.selectExpr("*", explode_members)
        .selectExpr(
            *common_exprs,
            "if(name IS NULL, steps, steps || array(name)) AS steps",
            "is_open",
            "name",
        )
        .selectExpr("*", explode_items)
        .selectExpr(
            *common_exprs,
            "if(child IS NULL, steps, steps || array(NULL)) AS steps",
            "name IS NOT NULL OR child IS NOT NULL AS is_open",
        )
    )
