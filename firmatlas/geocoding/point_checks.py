"""Validation of point files, so that invalid points are quarantined rather than silently dropped."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from firmatlas.functions.address import has_house_number, state
from firmatlas.functions.text import try_parse_integer
from firmatlas.geocoding.points import has_coordinates
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.reporting import report_rows, reporting_to
from firmatlas.schemas import ABROAD_STATE_CODE, POINT_COLUMNS, build_string_schema
from firmatlas.sources.outputs import write_output
from firmatlas.sources.point_files import (
    FILE_PREFIX,
    FILE_SUFFIX,
    PointFiles,
    read_raw_points,
)
from firmatlas.storage import create_empty_df

QUARANTINE_REASONS = (
    "bad_code",
    "unknown_municipality",
    "no_postcode",
    "no_number",
    "bad_coordinates",
)


def validate_points(
    files: PointFiles,
    establishments: DataFrame,
    municipality_map: DataFrame,
    folder: str,
) -> DataFrame:
    """Split the points of the establishments' states into ``accepted`` and ``quarantine``, and return the latter.

    Quarantined points keep all their columns as strings, plus the ``QUARANTINE_REASONS`` flags. Accepted points
    have an integer municipality code. Only the required states' files are read. Missing state files are reported
    as warnings, and non-integer codes are reported as errors with their source file.
    """
    required_states = (
        establishments.select("uf")
        .distinct()
        .select(state().alias("uf"))
        .filter(col("uf") != ABROAD_STATE_CODE)
        .distinct()
    )
    available_states = files.among(required_states)
    raw_dfs = read_raw_points(files.spark, files.folder, available_states)
    raw_dfs = raw_dfs or [
        create_empty_df(files.spark, build_string_schema(("uf", *POINT_COLUMNS)))
    ]
    points = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(_flag_invalid_points, raw_dfs),
    )
    known_codes = municipality_map.select(
        col("ibge").cast("long").alias("code"), lit(True).alias("is_known")
    ).distinct()
    is_unknown = isnull("is_known") & ~col("bad_code")
    flagged_df = (
        skew_safe_join(points, known_codes, ["code"])
        .withColumn("unknown_municipality", is_unknown)
        .drop("is_known")
    )

    is_invalid = greatest(*QUARANTINE_REASONS)
    accepted_df = flagged_df.filter(~is_invalid).withColumn(
        "cod_municipio", col("code")
    )
    write_output(accepted_df.drop("code", *QUARANTINE_REASONS), folder, "accepted")
    quarantine_df = write_output(
        flagged_df.filter(is_invalid).drop("code"), folder, "quarantine"
    )
    file_path = concat(
        lit(f"{files.folder}/{FILE_PREFIX}"), "uf", lit(FILE_SUFFIX)
    ).alias("file")
    with reporting_to(folder):
        missing_states = required_states.filter(~col("uf").isin(available_states))
        report_rows(
            logging.WARNING,
            "states_without_points",
            "Needed states without a point file",
            missing_states,
        )
        bad_codes = (
            quarantine_df.filter("bad_code").groupBy(file_path, "cod_municipio").count()
        )
        report_rows(
            logging.ERROR,
            "bad_point_codes",
            "Municipality codes that are no integers",
            bad_codes,
        )
    return quarantine_df


def _flag_invalid_points(points: DataFrame) -> DataFrame:
    """Flag invalid points using their source types, and cast to string so that differing schemas can be unioned."""

    def cast_to_string(name: str, dtype: str) -> Column:
        column = col(f"`{name}`")
        # Cast whole-number doubles to long first to avoid scientific notation such as 7.9002E7.
        integer_string = when(
            column == column.try_cast("long"), column.try_cast("long").cast("string")
        )
        return (
            coalesce(integer_string, column.cast("string"))
            if dtype in ("float", "double")
            else column.cast("string")
        )

    string_columns = {
        name.lower(): cast_to_string(name, dtype) for name, dtype in points.dtypes
    }
    code = try_parse_integer(string_columns["cod_municipio"])
    return points.select(
        *(column.alias(name) for name, column in string_columns.items()),
        code.alias("code"),
        (isnotnull("cod_municipio") & code.isNull()).alias("bad_code"),
        isnull("cep").alias("no_postcode"),
        (~has_house_number("num_endereco").eqNullSafe(True)).alias("no_number"),
        (~has_coordinates(points).eqNullSafe(True)).alias("bad_coordinates"),
    )
