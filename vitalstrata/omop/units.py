"""Convert measurements to the standard units that study cutoffs assume.

The OMOP tables store values as recorded. Without conversion, a healthy HbA1c of 35 mmol/mol exceeds the diabetes
cutoff of 6.5%, and weights in pounds can double a child's mean weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vitalstrata import loinc
from vitalstrata.functions.json_values import json_literal

_TO_KILOGRAMS = {
    "[lb_av]": {"unit": "kg", "factor": 0.45359237},
    "g": {"unit": "kg", "factor": 0.001},
}

# Standard unit, conversion factor and optional offset, keyed by LOINC code and source UCUM unit.
CONVERSIONS = {
    loinc.BODY_WEIGHT: _TO_KILOGRAMS,
    loinc.BODY_WEIGHT_MEASURED: _TO_KILOGRAMS,
    loinc.BODY_HEIGHT: {
        "m": {"unit": "cm", "factor": 100},
        "[in_i]": {"unit": "cm", "factor": 2.54},
    },
    loinc.FASTING_GLUCOSE: {"mmol/L": {"unit": "mg/dL", "factor": 18.016}},
    loinc.HBA1C: {"mmol/mol": {"unit": "%", "factor": 0.09148, "offset": 2.152}},
}


def convert_to_standard_units(measurements: DataFrame) -> DataFrame:
    """Convert the values whose code and unit are listed in ``CONVERSIONS``; leave all others unchanged."""
    conversion_map = json_literal(
        CONVERSIONS,
        "map<string,map<string,struct<unit:string,factor:double,offset:double>>>",
    )
    rule = conversion_map[col("measurement_source_value")][col("unit_source_value")]
    value = col("value_as_number")
    converted = value * rule["factor"] + coalesce(rule["offset"], lit(0.0))
    return measurements.withColumns(
        {
            "value_as_number": coalesce(converted, value),
            "unit_source_value": coalesce(rule["unit"], "unit_source_value"),
        }
    )
