"""Column expressions for tax IDs (CNPJ), activity codes (CNAE) and contact details."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from firmatlas.functions.text import (
    ColumnOrName,
    digits,
    integer_code,
    full_match,
    non_blank,
    trim_whitespace,
    zero_pad,
)

CNPJ_PARTS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
CNPJ_LENGTH = 14
ROOT_LENGTH = 8

# (area code, number) column pairs for the primary phone, secondary phone and fax.
PHONE_COLUMNS = (("ddd1", "telefone_1"), ("ddd2", "telefone_2"), ("ddd_fax", "fax"))


def company_root() -> Column:
    """Return the CNPJ root that identifies a row's company: ``cnpj_basico`` zero-padded to 8 digits."""
    return zero_pad("cnpj_basico", ROOT_LENGTH)


def full_cnpj() -> Column:
    """Concatenate the CNPJ root, branch and check digits, zero-padded to 8, 4 and 2. Null if any part is null."""
    return concat(company_root(), zero_pad("cnpj_ordem", 4), zero_pad("cnpj_dv", 2))


def extract_cnpj_root(cnpj: ColumnOrName) -> Column:
    """Extract the company root from a full CNPJ."""
    return substring(cnpj, 1, ROOT_LENGTH)


def cnpj_number(cnpj: ColumnOrName) -> Column:
    """Parse a CNPJ as an integer. Returns null unless it is exactly 14 digits."""
    return when(length(cnpj) == CNPJ_LENGTH, integer_code(cnpj))


def has_valid_check_digits(col_name: str) -> Column:
    """Validate the two trailing modulo-11 check digits of the CNPJ in the integer column ``col_name``."""
    cnpj_digits = [
        expr(f"{col_name} DIV {10**power} % 10")
        for power in reversed(range(CNPJ_LENGTH))
    ]

    def compute_check_digit(preceding_digits: list[Column]) -> Column:
        weighted = (
            digit * (2 + i % 8) for i, digit in enumerate(reversed(preceding_digits))
        )
        # Multiplying by 10 negates the sum modulo 11; the final % 10 maps a result of 10 to 0.
        return reduce(operator.add, weighted) * 10 % 11 % 10

    return (cnpj_digits[12] == compute_check_digit(cnpj_digits[:12])) & (
        cnpj_digits[13] == compute_check_digit(cnpj_digits[:13])
    )


def normalize_activity_code(text: ColumnOrName) -> Column:
    """Zero-pad an activity code to 7 digits. Returns null unless the input is 1 to 7 digits."""
    return when(full_match(text, "[0-9]{1,7}"), lpad(text, 7, "0"))


def activity_codes(text: ColumnOrName) -> Column:
    """Parse a comma-separated list into a sorted array of distinct valid activity codes. Never returns null."""
    codes = transform(
        split(coalesce(text, lit("")), ","),
        lambda item: normalize_activity_code(trim_whitespace(item)),
    )
    return sort_array(array_distinct(array_compact(codes)))


def division() -> Column:
    """Return the CNAE division: the first two digits of the main activity code."""
    return substring(normalize_activity_code("cnae_principal"), 1, 2)


def contacts(phone_columns: Sequence[tuple[str, str]] = PHONE_COLUMNS[:1]) -> Column:
    """Return an array of the normalized ``phone_columns`` and email address, with null for missing values.

    A phone is valid if both its area code and number contain digits and the number is not all zeros.
    """

    def normalize_phone(area_code_col: str, number_col: str) -> Column:
        is_valid = col(area_code_col).rlike("[0-9]") & col(number_col).rlike("[1-9]")
        return when(
            is_valid,
            concat_ws(":", lit("tel"), digits(area_code_col), digits(number_col)),
        )

    return array(
        *(normalize_phone(*columns) for columns in phone_columns),
        concat(lit("mailto:"), lower(non_blank("email"))),
    )
