"""Date expressions for FHIR date and dateTime strings, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, year

_PARTIAL_DATE = r"if({text} RLIKE r'^(?!0000)\d{{4}}(-\d\d(-\d\d)?)?\z', try_cast({text} AS date), NULL)"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ZONED_TIME = rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})\z"


def parse_partial_date(column: str) -> Column:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` to the first day of the period, or null if invalid."""
    return expr(_PARTIAL_DATE.format(text=column))


def parse_event_date(column: str) -> Column:
    """Parse a timestamp string with a time zone to its UTC date, falling back to :func:`parse_partial_date`."""
    utc_offset = f"if(endswith({column}, 'Z'), 0, if(substr({column}, -6, 1) = '+', 1, -1) * {_parse_minutes_sql(column, -5)})"
    day_offset = (
        f"int(floor(({_parse_minutes_sql(column, 12)} - {utc_offset}) / (24 * 60)))"
    )
    utc_date = f"date_add(try_cast(left({column}, 10) AS date), {day_offset})"
    return expr(
        f"if({column} RLIKE r'{_ZONED_TIME}', {utc_date}, {_PARTIAL_DATE.format(text=column)})"
    )


def birth_year(birthdate: str) -> Column:
    """Extract the year from a birth date column, without range validation."""
    return expr(f"try_cast(substr({birthdate}, 1, 4) AS bigint)")


def birth_month(birthdate: str) -> Column:
    """Extract the month from a birth date column, without range validation."""
    return expr(f"try_cast(substr({birthdate}, 6, 2) AS bigint)")


def birthday(birthdate: Column, age: Column) -> Column:
    """Return the date a person turns ``age``. Leap-day birthdays fall on 28 February in non-leap years."""
    return add_months(birthdate, (age * 12).cast("int"))


def age_on(birthdate: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on ``as_of_date``, handling leap days as in :func:`birthday`."""
    years = year(as_of_date) - year(birthdate)
    return (years - (as_of_date < birthday(birthdate, years)).cast("int")).cast(
        "bigint"
    )


def _parse_minutes_sql(column: str, position: int) -> str:
    """Build SQL that converts the ``hh:mm`` substring at ``position`` to total minutes."""
    hours, minutes = (
        f"try_cast(substr({column}, {start}, 2) AS int)"
        for start in (position, position + 3)
    )
    return f"({hours} * 60 + {minutes})"
