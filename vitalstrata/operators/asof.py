"""As-of joins by date: find the most recent reading on or before each event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    pmod,
    struct,
    when,
)

# One salt for each bit of a 64-bit mask.
NUM_SALTS = 64


def forward_fill(
    df: DataFrame, key: str, date_col: str, reading_date_col: str, value_col: str
) -> DataFrame:
    """Fill ``reading_date_col`` and ``value_col`` from the key's latest reading on or before each row's date.

    A reading is a row with a non-null date and value; each key may have at most one per date. The window is
    partitioned by key, so the input must already be reduced to a bounded number of rows per key and date.
    """
    reading = when(
        isnotnull(date_col) & isnotnull(value_col),
        struct(col(date_col).alias(reading_date_col), value_col),
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = df.withColumn("_reading", last(reading, ignorenulls=True).over(window))
    return filled.drop(value_col).select("*", "_reading.*").drop("_reading")


def join_latest_reading(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    date_col: str,
    reading_date_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``reading_date_col`` and ``value_col`` from the key's latest reading on or before each event's date.

    ``readings`` must have one row per key and date. Both columns are null if the event has no date or no
    matching reading.

    Events may be heavily skewed by key, so the window runs over their distinct dates only. The join back to
    the events is salted to spread even a single hot date across many tasks. A bitmask tracks the salts used
    by each key and date, and the reading is replicated for those salts only.
    """
    salted = events.withColumn("_salt", pmod(F.hash(*events.columns), lit(NUM_SALTS)))
    used_salts = expr(
        "struct(min(_salt) AS low, max(_salt) AS high, bit_or(shiftleft(1L, _salt)) AS mask) AS _drawn"
    )
    event_dates = salted.groupBy(key, date_col).agg(used_salts)
    timeline = event_dates.unionByName(
        readings.withColumnRenamed(reading_date_col, date_col), allowMissingColumns=True
    )
    salts = expr(
        "filter(sequence(_drawn.low, _drawn.high), salt -> bit_get(_drawn.mask, salt) = 1)"
    )
    latest_readings = (
        forward_fill(timeline, key, date_col, reading_date_col, value_col)
        .filter(isnotnull(reading_date_col))
        .select(
            key, date_col, explode(salts).alias("_salt"), reading_date_col, value_col
        )
    )
    return salted.join(latest_readings, [key, date_col, "_salt"], "left").select(
        *events.columns, reading_date_col, value_col
    )
