"""Fragments for writing DuckDB statements of the library's semantics."""

from __future__ import annotations


def split_sql(expr: str, sep_sql: str) -> str:
    """DuckDB list of pieces of ``expr`` split on one character, trailing empties dropped."""
    trimmed = f"rtrim({expr}, {sep_sql})"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, {sep_sql}) END)"
    )


def signed_digits_sql(expr: str) -> str:
    """True when ``expr`` is an optional sign followed by ASCII digits."""
    return f"regexp_full_match({expr}, '[+-]?[0-9]+')"


SPACE = "' '"
TAB = "chr(9)"
SLASH = "'/'"
COMMA = "','"
UNDERSCORE = "'_'"
