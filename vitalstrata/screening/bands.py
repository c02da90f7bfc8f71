"""Weight bands and their expected HbA1c and fasting glucose ranges."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from vitalstrata import loinc
from vitalstrata.functions.json_values import json_literal
from vitalstrata.functions.numbers import keyed_uniform
from vitalstrata.operators.asof import forward_fill, join_latest_reading
from vitalstrata.operators.frames import explode_records

BANDS = ("high", "mid", "normal")

# Unit and default (min, max) range per band for each test in the panel.
UNITS = {loinc.HBA1C: "%", loinc.FASTING_GLUCOSE: "mg/dL"}
DEFAULT_RANGES = {
    loinc.HBA1C: {"high": (6.0, 8.5), "mid": (5.7, 6.4), "normal": (4.5, 5.6)},
    loinc.FASTING_GLUCOSE: {"high": (110, 160), "mid": (100, 125), "normal": (70, 99)},
}


@dataclass(frozen=True)
class BandConfig:
    """Minimum weights for the high and mid bands, with optional range overrides keyed by LOINC code and band."""

    high_from_kg: float = 70
    mid_from_kg: float = 55
    ranges: Mapping[str, Mapping[str, Sequence[float]]] = field(default_factory=dict)

    def __post_init__(self):
        if self.mid_from_kg > self.high_from_kg:
            raise ValueError("the mid band can't start above the high band")
        for code, by_band in self.ranges.items():
            if (
                code not in UNITS
                or not set(by_band) <= set(BANDS)
                or any(low > high for low, high in by_band.values())
            ):
                raise ValueError(
                    f"ranges need a code of {list(UNITS)}, a band of {BANDS}, and the lower end first"
                )

    def of_weight(self, band_to_column: Callable[[str], Column] = lit) -> Column:
        """Return the band name for ``weight_kg``, mapped through ``band_to_column``. A null weight counts as normal."""
        high, mid, normal = map(band_to_column, BANDS)
        weight = col("weight_kg")
        return (
            when(weight >= self.high_from_kg, high)
            .when(weight >= self.mid_from_kg, mid)
            .otherwise(normal)
        )

    def expected_range(self, band: Column) -> tuple[Column, Column]:
        """Return the band's expected lower and upper bounds for the test in the ``code`` column."""
        ranges = {
            code: {**defaults, **self.ranges.get(code, {})}
            for code, defaults in DEFAULT_RANGES.items()
        }
        bounds = json_literal(ranges, "map<string,map<string,array<double>>>")[
            col("code")
        ][band]
        return bounds[0], bounds[1]


WIDER_BANDS = BandConfig(
    high_from_kg=65, mid_from_kg=50, ranges={loinc.HBA1C: {"high": (6.0, 10.0)}}
)


def with_weight_band(
    events: DataFrame,
    date_column: str,
    measurements: DataFrame,
    config: BandConfig = BandConfig(),
) -> DataFrame:
    """Add ``weight_date``, ``weight_kg`` and ``band`` as of each event's date."""
    weights = _daily_weights(measurements)
    events_with_weight = join_latest_reading(
        events, weights, "person_id", date_column, "weight_date", "weight_kg"
    )
    return events_with_weight.withColumn("band", config.of_weight())


def generate_synthetic_panels(
    schedule: DataFrame,
    measurements: DataFrame,
    seed: int = 42,
    config: BandConfig = BandConfig(),
) -> DataFrame:
    """Generate an HbA1c and a glucose result per scheduled screening, sampled uniformly from its band's range.

    The results make blood glucose correlate with weight in demo datasets and are flagged as synthetic.
    """
    # Each person has at most a dozen screenings, so the schedule can go directly through the forward-fill window.
    weights = _daily_weights(measurements).withColumnRenamed(
        "weight_date", "visit_date"
    )
    timeline = schedule.select("person_id", "age", "visit_date").unionByName(
        weights, allowMissingColumns=True
    )
    visits = forward_fill(
        timeline, "person_id", "visit_date", "weight_date", "weight_kg"
    ).filter(isnotnull("age"))

    tests = explode_records(
        {"code": lit(code), "unit": lit(unit)} for code, unit in UNITS.items()
    )
    panels = visits.select("*", config.of_weight().alias("band"), tests)
    low, high = config.expected_range(col("band"))
    value = low + (high - low) * keyed_uniform(
        seed, col("person_id"), col("age"), col("code")
    )
    return panels.select(
        "person_id",
        "age",
        "code",
        "visit_date",
        "band",
        "unit",
        value.alias("value_as_number"),
        lit(True).alias("is_synthetic"),
    )


def band_conformance(
    measurements: DataFrame, config: BandConfig = BandConfig()
) -> DataFrame:
    """Count recorded results below, within and above the expected range for each band and test.

    Results are pre-aggregated per person and day against every band's range, and the matching band is
    selected afterwards. This scans the measurements once and avoids shuffling or joining individual results.
    """
    code = col("code")
    value = col("value_as_number")

    def count_out_of_range(band: str) -> Column:
        low, high = config.expected_range(lit(band))
        return struct(
            count_if(value < low).alias("below"), count_if(value > high).alias("above")
        )

    daily_stats = (
        measurements.withColumnRenamed("measurement_source_value", "code")
        .filter(code.isin(loinc.BODY_WEIGHT, *UNITS))
        .groupBy("person_id", "measurement_date", "code")
        .agg(
            F.max(when(code == loinc.BODY_WEIGHT, value)).alias("weight_kg"),
            count("*").alias("n"),
            F.sum(value).alias("total"),
            *(count_out_of_range(band).alias(band) for band in BANDS),
        )
    )
    stats_with_weight = forward_fill(
        daily_stats, "person_id", "measurement_date", "weight_date", "weight_kg"
    )
    n_below = F.sum("outside.below")
    n_above = F.sum("outside.above")
    return (
        stats_with_weight.filter(code != loinc.BODY_WEIGHT)
        .withColumns({"band": config.of_weight(), "outside": config.of_weight(col)})
        .groupBy("band", "code")
        .agg(
            n_below.alias("n_below"),
            (F.sum("n") - n_below - n_above).alias("n_within"),
            n_above.alias("n_above"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
        )
    )


def _daily_weights(measurements: DataFrame) -> DataFrame:
    """Return the maximum weight per person and day."""
    weights = measurements.filter(col("measurement_source_value") == loinc.BODY_WEIGHT)
    by_person_day = weights.groupBy(
        "person_id", col("measurement_date").alias("weight_date")
    )
    return by_person_day.agg(F.max("value_as_number").alias("weight_kg"))
