"""String expressions. A string is blank if it is empty or contains only spaces, tabs, CR and LF."""

from landfall.functions.sql import Sql, literal

_WHITESPACE_CHARS = r" \t\r\n"


def matches(text: Sql, pattern: str) -> Sql:
    return f"rlike({text}, {literal(pattern)})"


def first_group(text: Sql, pattern: str) -> Sql:
    """Extract the first capture group, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)})"


def is_blank(text: Sql) -> Sql:
    """Check whether the text is blank. Null input returns null."""
    return matches(text, rf"\A[{_WHITESPACE_CHARS}]*+\z")


def strip_blanks(text: Sql) -> Sql:
    """Trim surrounding whitespace. Several times faster than ``btrim`` on long strings."""
    return first_group(
        text, rf"(?s)\A[{_WHITESPACE_CHARS}]*+((?:.*[^{_WHITESPACE_CHARS}])?)"
    )


def remove_line_breaks(text: Sql) -> Sql:
    """Remove CR and LF characters. Uses ``split``, which is much faster than ``replace``."""
    return rf"array_join(split(array_join(split({text}, '\n'), ''), '\r'), '')"


def truncate_text(text: Sql, max_length: int) -> Sql:
    """Truncate text to ``max_length`` characters to fit a column. Blank text returns null."""
    return f"IF({is_blank(text)}, NULL, substring({text}, 1, {max_length}))"


def split_lines(text: Sql) -> Sql:
    """Split text on LF. Lines ending in CRLF keep the trailing CR, which counts as whitespace."""
    return rf"split({text}, '\n')"


def count_occurrences(text: Sql, substring: str) -> Sql:
    """Count non-overlapping occurrences of ``substring``. Null text returns 0."""
    removed_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, {literal(substring)}))"
    )
    return f"coalesce(({removed_bytes}) DIV {len(substring.encode())}, 0)"
