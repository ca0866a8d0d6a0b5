"""Identifier, literal and struct helpers for building SQL expressions safely."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str


def quoted(*parts: str) -> Sql:
    """Quote each part of an identifier so that dots and special characters are taken literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(value: str | int | date | datetime) -> Sql:
    """Format a string, integer, date or naive UTC datetime as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Spark applies variable substitution to "${...}" even inside string literals.
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> Sql:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def aliased_columns(**columns: Sql) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{value} AS {quoted(name)}") for name, value in columns.items()]


def struct(**members: Sql) -> Sql:
    pairs = (f"{literal(name)}, {value}" for name, value in members.items())
    return f"named_struct({', '.join(pairs)})"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
