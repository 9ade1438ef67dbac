"""Read address points, supplied as one Parquet dataset per state named ``coord_<UF>.parquet``."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, url_decode
from pyspark.sql.types import DataType, FractionalType, StringType

from firmatlas.functions.text import decimal_value
from firmatlas.geocoding.points import with_integer_codes
from firmatlas.schemas import POINT_COLUMNS, require_columns
from firmatlas.sources.tables import read_table
from firmatlas.storage import create_empty_df, glob_paths

FILE_PREFIX = "coord_"
FILE_SUFFIX = ".parquet"

POINT_SCHEMA = (
    "uf string, cod_municipio bigint, cep string, num_endereco string, "
    "latitude double, longitude double, logradouro string"
)


@dataclass(frozen=True)
class PointFiles:
    """A directory of point files, read lazily so that a job opens only the states it needs."""

    spark: SparkSession
    folder: str

    def states(self) -> DataFrame:
        """Return one row per ``uf`` that has a point file, without opening any files."""
        state_codes = pa.array(
            list_states_with_files(self.spark, self.folder), pa.string()
        )
        return self.spark.createDataFrame(pa.table({"uf": state_codes}))

    def among(self, requested_df: DataFrame) -> list[str]:
        """Return the distinct ``uf`` values in ``requested_df`` that have a point file."""
        available_df = requested_df.filter(
            col("uf").isin(list_states_with_files(self.spark, self.folder))
        )
        return sorted(row.uf for row in available_df.select("uf").distinct().collect())

    def read(self, requested_df: DataFrame) -> DataFrame:
        """Read the points for the states in ``requested_df``; see :func:`read_point_files`."""
        return read_point_files(self.spark, self.folder, self.among(requested_df))


PointSource = DataFrame | PointFiles


def point_file_path(folder: str, state: str) -> str:
    """Return the path of a state's point file."""
    return f"{folder}/{FILE_PREFIX}{state}{FILE_SUFFIX}"


def list_states_with_files(spark: SparkSession, folder: str) -> list[str]:
    """List the states that have a point file in ``folder``."""
    file_names = (
        path.rsplit("/", 1)[1]
        for path in glob_paths(spark, folder, f"{FILE_PREFIX}*{FILE_SUFFIX}")
    )
    return [
        name.removeprefix(FILE_PREFIX).removesuffix(FILE_SUFFIX) for name in file_names
    ]


def read_point_files(
    spark: SparkSession, folder: str, states: Iterable[str] | None = None
) -> DataFrame:
    """Read the point files for ``states`` (all by default) into one DataFrame with ``POINT_SCHEMA``.

    Suppliers store codes and coordinates as either strings or numbers. Files that share a schema are
    read and cast in one scan. A missing file, missing required column or non-integer municipality
    code raises an error. Extra columns are dropped, except for the street name.
    """
    states = (
        list_states_with_files(spark, folder)
        if states is None
        else sorted({state.upper() for state in states})
    )
    dfs = [
        _converted(with_integer_codes(points))
        for points in read_raw_points(spark, folder, states)
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_empty_df(spark, POINT_SCHEMA)
    )


def read_raw_points(
    spark: SparkSession, folder: str, states: Iterable[str]
) -> list[DataFrame]:
    """Read the states' files without casting, one DataFrame per distinct schema, deriving ``uf`` from file names."""
    paths_by_schema = defaultdict(list)
    for path in (point_file_path(folder, state) for state in states):
        points = read_table(spark, path)
        require_columns(points, POINT_COLUMNS, path)
        paths_by_schema[points.schema].append(path)
    state_pattern = f"/{FILE_PREFIX}([^/]*){re.escape(FILE_SUFFIX)}(?:/|$)"
    state = url_decode(regexp_extract("_metadata.file_path", state_pattern, 1))
    scans = (
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    )
    return [points.withColumn("uf", state) for points in scans]


def _converted(points: DataFrame) -> DataFrame:
    source_types = {field.name.lower(): field.dataType for field in points.schema}
    return points.select(
        "uf",
        "cod_municipio",
        *(
            _cast_to_string(name, source_types[name]).alias(name)
            for name in ("cep", "num_endereco")
        ),
        *(
            _cast_to_degrees(name, source_types[name]).alias(name)
            for name in ("latitude", "longitude")
        ),
        (col("logradouro") if "logradouro" in source_types else lit(None))
        .cast("string")
        .alias("logradouro"),
    )


def _cast_to_string(name: str, source_type: DataType) -> Column:
    """Cast to string, via long for fractional types: a double such as 7.9002E7 would yield the wrong postcode."""
    column = col(name)
    return (
        column.try_cast("long") if isinstance(source_type, FractionalType) else column
    ).cast("string")


def _cast_to_degrees(name: str, source_type: DataType) -> Column:
    return (
        decimal_value(name)
        if isinstance(source_type, StringType)
        else col(name).cast("double")
    )
