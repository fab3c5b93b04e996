"""String expressions with exact, byte-for-byte semantics.

Record formats in this library are split the way the JVM's
``String.split`` splits on a single character: the pieces between
separators, with empty pieces at the *end* dropped.  An empty string gives
one empty piece, and a string made only of separators gives no pieces.
Spark's ``split`` keeps trailing empty pieces, so ``split_fields`` first
strips trailing separators (a plain character trim, not a regex) and
handles the two degenerate cases explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular-expression fragments.  ``\z`` anchors at the absolute end of
# the input; ``$`` would also match before a final line terminator and so
# accept "12\r" or "12\n".
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# Blank text: only characters U+0000 to U+0020, the empty string included.
_BLANK_TEXT = r"\A[\x00-\x20]*\z"


# Characters with a meaning in a Java regular expression.
_REGEX_META = "\\^$.|?*+()[]{}"


def _literal_pattern(sep: str) -> str:
    return "\\" + sep if sep in _REGEX_META else sep


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split ``c`` on the single character ``sep``, dropping trailing empties.

    ``"a,,b" -> [a, "", b]``, ``",a" -> ["", a]``, ``"a,b,," -> [a, b]``,
    ``"" -> [""]``, ``"," -> []``; null stays null.
    """
    if len(sep) != 1:
        raise ValueError("split_fields takes a single separator character")
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    empty = F.array().cast("array<string>")
    return (
        F.when((trimmed == F.lit("")) & (c != F.lit("")), empty)
        .otherwise(F.split(trimmed, _literal_pattern(sep), -1))
    )


def piece_count(c: Column | str, sep: str) -> Column:
    """Number of pieces ``split_fields(c, sep)`` would give, without building the array.

    After trailing separators are trimmed, the pieces are one more than the
    separators left; an empty string has one piece, a string made only of
    separators none.  Only character scans: no regex, no array.
    """
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    seps = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))
    return F.when(c == F.lit(""), F.lit(1)).when(trimmed == F.lit(""), F.lit(0)).otherwise(seps + 1)


def nth_piece(c: Column | str, sep: str, i: int) -> Column:
    """The 1-based piece ``i`` of ``c`` split on ``sep``, or null when absent."""
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    value = F.substring_index(F.substring_index(trimmed, sep, i), sep, -1) if i > 1 else F.substring_index(trimmed, sep, 1)
    return F.when(piece_count(c, sep) >= F.lit(i), value)


def strict_long(c: Column | str) -> Column:
    """Optional sign and ASCII digits within signed 64 bits, else null.

    Spark's own cast would also accept surrounding blanks; the pattern
    rejects them first, and ``try_cast`` turns overflow into null.
    """
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """Optional sign and ASCII digits within signed 32 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def format_rows(template: str, *cols: Column | str) -> Column:
    """Render columns into one string with a printf-style template; null prints as 'null'."""
    return F.format_string(template, *[_col(c) for c in cols])


def fail_if_malformed(reason: Column, line: Column) -> Column:
    """A boolean that is true for good rows and raises, stopping the job, on a malformed one.

    Evaluated inside the same scan as the parse, so failing fast costs no
    extra pass; the error names the reason and the line.
    """
    message = F.concat(F.lit("malformed line ("), reason, F.lit("): "), F.coalesce(line, F.lit("null")))
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def normalize_nulls(c: Column | str) -> Column:
    """Read a field as text, turning exactly '' and 'null' into null.

    Case-sensitive and untrimmed: 'NULL' and ' ' are kept.
    """
    s = _col(c).cast("string")
    return F.nullif(F.nullif(s, F.lit("")), F.lit("null"))


def blank_value(c: Column | str, data_type) -> Column:
    """Blankness by column type: null, whitespace-or-control-only text, or an empty array or map.

    Values of other types are blank only when null.
    """
    from pyspark.sql.types import ArrayType, MapType, StringType

    c = _col(c)
    if isinstance(data_type, StringType):
        return blank(c)
    if isinstance(data_type, (ArrayType, MapType)):
        return c.isNull() | (F.size(c) == F.lit(0))
    return c.isNull()


def blank(c: Column | str) -> Column:
    """True for null or text made only of U+0000..U+0020 (never null)."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK_TEXT)
