"""LOINC codes for the lab tests and vital signs used by the built-in studies."""

BMI = "39156-5"
BMI_PERCENTILE = "59576-9"
BODY_HEIGHT = "8302-2"
BODY_WEIGHT = "29463-7"
BODY_WEIGHT_MEASURED = "3141-9"
DIASTOLIC_PRESSURE = "8462-4"
FASTING_GLUCOSE = "1558-6"
HBA1C = "4548-4"
SYSTOLIC_PRESSURE = "8480-6"

# Codes required to derive the risk study's labels and features.
KEY_CODES = (HBA1C, FASTING_GLUCOSE, BMI_PERCENTILE, BODY_WEIGHT, BODY_HEIGHT)

LOINC_SYSTEM = "http://loinc.org"
