"""Normalisation and parsing of free-text fields in the feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    upper,
    when,
)

from orderloom.functions import ColumnOrName, as_column

# The code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings, which the feeds use for missing values, to null."""
    text = as_column(text)
    return when(text != "", text)


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check for visible ASCII at both ends. This cheap check lets most values skip the expensive trim."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Empty strings become null; whitespace-only strings become ''."""
    text = as_column(text)
    return when(_has_visible_ascii_ends(text), text).when(
        text != "", btrim(text, lit(WHITE_SPACE))
    )


def upper_trimmed(text: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a country or currency."""
    return upper(trimmed(text))


def lower_trimmed(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as a region or status."""
    return lower(trimmed(text))


def standard_id(text: ColumnOrName, prefix: str = "A-", width: int = 3) -> Column:
    """Trim an ID and zero-pad the number after ``prefix`` to ``width`` digits, removing excess leading zeros.

    IDs in any other format are only trimmed. The number stays a string, so it cannot overflow an integer type.
    """
    text = as_column(text)
    is_standard = (
        _has_visible_ascii_ends(text)
        & ~text.startswith(f"{prefix}0")
        & (length(text) >= len(prefix) + width)
    )
    prefix_pattern = rf"^(?<prefix>\Q{prefix}\E)(?=[0-9]+\z)"
    padded = regexp_replace(trimmed(text), prefix_pattern, "${prefix}" + "0" * width)
    normalized = regexp_replace(
        padded, rf"{prefix_pattern}0*(?=[0-9]{{{width}}})", "${prefix}"
    )
    return when(is_standard, text).otherwise(normalized)


def parse_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit ID, returning null if invalid. Accepts the trailing '.0' added by spreadsheet exports."""
    return regexp_extract(text, r"^([+-]?[0-9]+)(?:\.0)?\z", 1).try_cast("long")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with an optional decimal point as a double, returning null if invalid."""
    return regexp_extract(
        text, r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z", 0
    ).try_cast("double")
