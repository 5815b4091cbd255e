"""Text rendering of values and text predicates used by the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default pattern of regex_check and blank pattern_match parameters: letters,
# digits, underscore, hyphen, dot, white space and '@', whole value.
DEFAULT_PATTERN = r"^[a-zA-Z0-9_\-\.\s@]+$"

# The same test for matching: unlike '$', its end does not let a last line break pass.
WHOLE_DEFAULT_PATTERN = DEFAULT_PATTERN.removesuffix("$") + r"\z"

# Default pattern of the row-level pattern check.
DEFAULT_ROW_PATTERN = r"^[a-zA-Z\s]+$"

# Default substring of contains checks: a single space.
DEFAULT_SUBSTRING = " "


def timestamp_text(c: Column) -> Column:
    """``yyyy-mm-dd HH:MM:SS`` plus ``.ffffff`` only when microseconds are set.

    Built from the cast to text, which for zone-free timestamps involves no
    time zone (``date_format`` would pass through the session zone and shift
    wall-clock times that fall into a daylight-saving gap)."""
    t = c.cast("string")
    frac = F.rpad(F.substring(t, 21, 6), 6, "0")
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(F.concat(
        F.substring(t, 1, 19),
        F.when(F.length(t) > 19, F.concat(F.lit("."), frac)).otherwise(F.lit(""))))


def timestamp_seconds_text(c: Column) -> Column:
    """``yyyy-mm-dd HH:MM:SS`` without fraction."""
    return F.substring(c.cast("string"), 1, 19)


def canonical_text(c: Column, dtype: T.DataType) -> Column:
    """One text form per value, the same in any engine: integers in decimal,
    decimals with all their scale digits, dates ``yyyy-mm-dd``, timestamps as
    :func:`timestamp_text`, strings unchanged."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def contains_literal(c: Column, needle: str) -> Column:
    """Literal substring test; ``%`` and ``_`` are plain characters.  Null for
    null input."""
    return F.instr(c, F.lit(needle)) > 0


def first_char_between_a_and_z(c: Column) -> Column:
    """Non-empty value whose first code point lies in 'A'..'z' (65..122)."""
    first = F.substring(c, 1, 1)
    return (F.length(c) > 0) & (first >= F.lit("A")) & (first <= F.lit("z"))


def last_char_between_a_and_z(c: Column) -> Column:
    last = F.substring(c, -1, 1)
    return (F.length(c) > 0) & (last >= F.lit("A")) & (last <= F.lit("z"))


def anchored_at_start(pattern: str) -> str:
    """A pattern that must match from the first character (prefix match)."""
    return "^(?:" + pattern + ")"


def title_words(c: Column) -> Column:
    """Underscores to spaces, each word capitalised (``null_check`` ->
    ``Null Check``)."""
    return F.initcap(F.regexp_replace(c, "_", " "))
