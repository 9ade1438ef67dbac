"""Parsers for the registry's CSV dialect: extracted files, individual records and the municipality code file."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from firmatlas.functions.text import integer_code, full_match
from firmatlas.reporting import report_rows
from firmatlas.schemas import build_string_schema
from firmatlas.sources.zip_files import read_file_records, repartition_by_file

# Fields are delimited by ';'. Embedded quotes are escaped by doubling, and backslashes are literal.
DIALECT = {"sep": ";", "quote": '"', "escape": '"'}
ENCODING = "ISO-8859-1"

# By default, the parser treats a NUL before a quote as an escape. Use a character that cannot occur in Latin-1 instead.
_PARSER_OPTIONS = DIALECT | {"charToEscapeQuoteEscaping": "\N{REPLACEMENT CHARACTER}"}

# Fields of the municipality code file, by position.
MUNICIPALITY_FILE_COLUMNS = ("siafi", "ibge", "municipio_nome", "uf")

_QUOTED_FIELD = r'(?<![^;])"[^"]*+(?:""[^"]*+)*+"?'

# Spark's parser fails the job above this field count, so extra fields are stripped from long records before parsing.
_PARSER_FIELD_LIMIT = 20_480


def read_registry_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read headerless CSV files as string columns. Empty and missing fields are null, and extra fields are dropped.

    Records are split the same way as in archives, so mixed line endings are supported. Files known to have no line
    breaks inside fields can be read with ``multiline=False``, which lets Spark split each file across tasks.
    """
    if not multiline:
        return spark.read.csv(
            path, build_string_schema(columns), encoding=ENCODING, **_PARSER_OPTIONS
        )
    files = spark.read.load(path, format="binaryFile").select(col("path").alias("href"))
    return read_file_records(repartition_by_file(files)).select(
        parse_record_fields("record", columns)
    )


def parse_record_fields(record_col: str, columns: Sequence[str]) -> Column:
    """Return a ``select`` expression that parses a record into columns, by the rules of :func:`read_registry_csv`."""
    truncated_record = regexp_extract(
        record_col, rf"\A(?:(?:{_QUOTED_FIELD})?+[^;]*+;?){{{len(columns)}}}", 0
    )
    parser_input = when(
        octet_length(record_col) < _PARSER_FIELD_LIMIT, col(record_col)
    ).otherwise(truncated_record)
    # The generator blocks predicate pushdown, which would otherwise parse the record again for downstream filters.
    return inline(
        array(from_csv(parser_input, build_string_schema(columns), _PARSER_OPTIONS))
    )


def field_count(record_col: str) -> Column:
    """Count the fields in a record, including empty ones."""
    # Fast path: few records have a ';' inside quotes, and only those need their quoted fields stripped.
    is_simple_record = full_match(record_col, '"[^";]*+"(?:;"[^";]*+")*+')
    stripped_record = when(is_simple_record, col(record_col)).otherwise(
        regexp_replace(record_col, _QUOTED_FIELD, "")
    )
    return (
        octet_length(stripped_record)
        - octet_length(replace(stripped_record, lit(";")))
        + 1
    )


def read_municipality_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the municipality code file by column position, ignoring header names, and cast both codes to integers.

    Rows with non-integer codes are reported as errors and dropped.
    """
    raw_df = spark.read.csv(
        path,
        build_string_schema(MUNICIPALITY_FILE_COLUMNS),
        header=True,
        encoding=ENCODING,
        multiLine=True,
        **_PARSER_OPTIONS,
    )
    parsed_codes = {
        "siafi": integer_code("siafi"),
        "ibge": when(full_match("ibge", "-?[0-9]+"), col("ibge").try_cast("long")),
    }
    is_valid = parsed_codes["siafi"].isNotNull() & parsed_codes["ibge"].isNotNull()
    report_rows(
        logging.ERROR,
        "bad_map_codes",
        f"Codes in {path} that are no integers",
        raw_df.filter(~is_valid),
    )
    return raw_df.filter(is_valid).withColumns(parsed_codes).fillna("")
