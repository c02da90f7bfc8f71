"""Quoting helpers for building SQL expression strings.

Each ``Column`` operation costs about a dozen JVM calls. Wide, generated expressions, such as a model's
equation or a resource's structure, are therefore built as SQL strings and passed to Spark in one call.
"""

from collections.abc import Iterable


def sql_text(*values: str) -> str:
    """Return comma-separated SQL string literals. ``$`` is escaped because Spark substitutes ``${...}``."""
    escaped = (
        value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def sql_name(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Return a SQL double expression for ``value`` with no loss of precision."""
    return f"double('{float(value)!r}')"


def sql_struct(fields: Iterable[tuple[str, str]]) -> str:
    """Build a ``named_struct`` expression from ``(name, SQL expression)`` pairs."""
    return (
        "named_struct("
        + ", ".join(f"{sql_text(name)}, {expr}" for name, expr in fields)
        + ")"
    )
