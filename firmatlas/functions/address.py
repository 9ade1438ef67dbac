"""Column expressions for normalizing addresses and building free-text geocoder queries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    translate,
    upper,
    when,
)

from firmatlas.functions.text import (
    ColumnOrName,
    as_column,
    digits,
    non_blank,
    trim_whitespace,
    zero_pad,
)

# A geocoder address query consists of these columns in this order, followed by the country.
ADDRESS_PARTS = ("tipo_logradouro", "logradouro", "numero", "bairro", "uf")
COUNTRY = "Brasil"

POSTCODE_LENGTH = 8


def postcode(cep: ColumnOrName = "cep") -> Column:
    """Strip non-digits from a postcode and zero-pad it to 8 digits."""
    return zero_pad(digits(cep), POSTCODE_LENGTH)


def is_town_wide(cep: ColumnOrName = "cep") -> Column:
    """Check whether a normalized postcode ends in 000, the suffix used for a whole town rather than one street."""
    return as_column(cep).endswith("000")


def has_house_number(number: ColumnOrName = "numero") -> Column:
    """Check whether a house number contains a digit. Returns null for null input."""
    return as_column(number).rlike("[0-9]")


def plain_house_number(number: ColumnOrName = "numero") -> Column:
    """Return a house number's digits without leading zeros (``0`` is preserved), or null if it has no digits."""
    return when(
        has_house_number(number), regexp_replace(digits(number), "^0+(?=[0-9])", "")
    )


def state(uf: ColumnOrName = "uf") -> Column:
    """Trim and uppercase a state code."""
    return upper(trim_whitespace(uf))


def pad_municipality_code(code: ColumnOrName = "municipio") -> Column:
    """Zero-pad a registry (SIAFI) municipality code to its official 4 digits."""
    return zero_pad(code, 4)


def municipality_label(name: ColumnOrName, ibge: ColumnOrName) -> Column:
    """The name of a municipality's output, such as ``ESTAB_SÃO_JOÃO-SUL_5000001``."""
    return concat(
        lit("ESTAB_"),
        translate(name, " /", "_-"),
        lit("_"),
        as_column(ibge).cast("string"),
    )


def address_text() -> Column:
    """Build a single-line address, skipping blank parts. ``numero`` must already be normalized."""
    return concat_ws(" ", *map(non_blank, ADDRESS_PARTS), lit(COUNTRY))


def name_text() -> Column:
    """Return the trimmed trade name, or null if it is blank."""
    return non_blank("nome_fantasia")
