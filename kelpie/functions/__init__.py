"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from kelpie.functions.text import (
    blank,
    format_rows,
    normalize_nulls,
    split_fields,
    strict_int,
    strict_long,
    nth_piece,
    piece_count,
)

__all__ = [
    "blank",
    "format_rows",
    "normalize_nulls",
    "split_fields",
    "strict_int",
    "strict_long",
    "nth_piece",
    "piece_count",
]
