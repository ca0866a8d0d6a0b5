"""Numeric expressions."""

from landfall.functions.sql import Sql


def percent(part: Sql, total: Sql) -> Sql:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return f"try_divide(double({part}) * 100, {total})"


def fahrenheit(celsius: Sql) -> Sql:
    """Convert Celsius to Fahrenheit, rounding half away from zero to two decimal places."""
    return f"round({round_float_noise(f'({celsius}) * 9 / 5 + 32')}, 2)"


def round_float_noise(number: Sql) -> Sql:
    """Round a double so that floating-point error doesn't affect ties or later rounding."""
    return f"round({number}, 10)"
