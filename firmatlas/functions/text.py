"""String normalization and strict parsing of numbers and dates."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

ColumnOrName = Column | str

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps each accented uppercase letter to its NFD base letter, and each whitespace character to a space.
_FOLDED_FORMS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x2000))
    if letter.isupper() and len(unicodedata.normalize("NFD", letter)) > 1
} | dict.fromkeys(WHITE_SPACE, " ")

# Combining diacritical marks, which accent folding removes.
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def digits(text: ColumnOrName) -> Column:
    """Remove everything except ASCII digits: ``12-14`` becomes ``1214`` and ``S/N`` becomes an empty string."""
    text = as_column(text)
    # Most values are already clean, and the rlike check is much cheaper than regexp_replace.
    return when(text.rlike("[^0-9]"), regexp_replace(text, "[^0-9]+", "")).otherwise(
        text
    )


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad a string with zeros to ``width``. Longer strings are not truncated."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def non_blank(text: ColumnOrName) -> Column:
    """Return the trimmed string, or null if it is blank."""
    return null_if_empty(trim_whitespace(text))


def has_text(text: ColumnOrName) -> Column:
    """Check whether a string contains a non-whitespace character. Returns null for null input."""
    return as_column(text).rlike(r"(?U)\S")


def folded(text: ColumnOrName) -> Column:
    """Normalize a name for comparison: trim, uppercase, strip accents and collapse whitespace."""
    unaccented = translate(
        upper(text),
        "".join(_FOLDED_FORMS) + _COMBINING_ACCENTS,
        "".join(_FOLDED_FORMS.values()),
    )
    return regexp_replace(trim(unaccented), "  +", " ")


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether a string consists of an optional sign, digits and an optional dot followed by digits."""
    return full_match(text, r"[+-]?[0-9]+(?:\.[0-9]+)?")


def decimal_value(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Returns null for other formats, such as ``1,5``, ``1e3`` or ``NaN``."""
    return when(is_decimal(text), as_column(text).try_cast("double"))


def integer_code(text: ColumnOrName) -> Column:
    """Parse a digits-only code as an integer, so that ``0900`` equals ``900``. Returns null if invalid."""
    return when(full_match(text, "[0-9]+"), as_column(text).try_cast("long"))


def try_parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer. Returns null if invalid."""
    return when(full_match(text, "[+-]?[0-9]+"), as_column(text).try_cast("long"))


def parse_integer_strict(col_name: str) -> Column:
    """Cast a string or numeric column to 64-bit integers. Nulls are preserved; other non-integers fail the job."""
    column = col(col_name)
    parsed = col(col_name).try_cast("long")
    error = raise_error(
        concat(lit(f"{col_name} is no integer: "), column.cast("string"))
    )
    return when(
        column.isNull() | (parsed == column.try_cast("double")), parsed
    ).otherwise(error)


def registry_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYYMMDD`` string as a date. Returns null if it is invalid or before the year 1800."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        full_match(text, "[0-9]{8}") & (text >= "1800"), iso_date.try_cast("date")
    )


def registry_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount formatted like ``5000,00`` as a decimal. Returns null if invalid."""
    return when(
        full_match(text, "[0-9]{1,16},[0-9]{2}"),
        translate(text, ",", ".").try_cast("decimal(18,2)"),
    )
