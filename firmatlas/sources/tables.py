"""Read the jobs' input tables from a directory of Parquet datasets named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from firmatlas.schemas import (
    COMPANY_COLUMNS,
    LINEAGE_COLUMNS,
    POINT_COLUMNS,
    RAW_ESTABLISHMENT_COLUMNS,
    require_columns,
    build_string_schema,
)
from firmatlas.storage import has_data_files, is_file

TABLE_SCHEMAS = {
    "establishments": build_string_schema(
        (*RAW_ESTABLISHMENT_COLUMNS, *LINEAGE_COLUMNS)
    ),
    "companies": build_string_schema((*COMPANY_COLUMNS, *LINEAGE_COLUMNS)),
    "registry_archives": (
        "href string, snapshot_month string, archive_name string, landed_at timestamp, zip_bytes binary"
    ),
    "file_listing": "href string, entry_name string, is_dir boolean, size_bytes bigint",
    "municipality_map": "siafi string, ibge bigint, municipio_nome string, uf string",
    "municipality_requests": "ibge bigint, uf string",
    "cnpj_list": "raw_value string, company_name string",
    "geocoder_responses": (
        "query_text string, response_body string, http_status int, fetched_at timestamp, logged_at timestamp"
    ),
}

# By default, a file stream ignores new files whose timestamp is over a week older than the latest file's.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or directory. Raise ``FileNotFoundError`` if there are no data files."""
    if not has_data_files(spark, path):
        raise FileNotFoundError(f"No Parquet files at {path}")
    return spark.read.load(path, format="parquet", schema=schema)


class Tables:
    """The input tables in one directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def establishments(self) -> DataFrame:
        """One row per establishment and month, regardless of status."""
        return self._read("establishments")

    @cached_property
    def companies(self) -> DataFrame:
        """One row per company and month."""
        return self._read("companies")

    @cached_property
    def registry_archives(self) -> DataFrame:
        """The downloaded ZIP archives, not yet extracted."""
        return self._read("registry_archives")

    @cached_property
    def file_listing(self) -> DataFrame:
        """The files and directories on the publisher's file share."""
        return self._read("file_listing")

    @cached_property
    def address_points(self) -> DataFrame:
        """Addresses with known coordinates. The schema varies by supplier, so required columns are validated."""
        points = self._read("address_points")
        require_columns(points, POINT_COLUMNS, "address_points")
        return points

    @cached_property
    def municipality_map(self) -> DataFrame:
        """The lookup table between registry (SIAFI) and address point (IBGE) municipality codes."""
        return self._read("municipality_map")

    @cached_property
    def municipality_requests(self) -> DataFrame:
        """User-requested municipalities, each with the state whose address points to use."""
        return self._read("municipality_requests")

    @cached_property
    def cnpj_list(self) -> DataFrame:
        """Raw user-supplied tax IDs and company names."""
        return self._read("cnpj_list")

    @cached_property
    def geocoder_responses(self) -> DataFrame:
        """The log of requests to a free-text geocoder."""
        return self._read("geocoder_responses")

    def stream(self, name: str, bytes_per_batch: int = 256 * 2**30) -> DataFrame:
        """Read a table as a file stream, including both existing and newly arriving files."""
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # A streaming source path must be a directory or a glob, so wrap a single file in a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.schema(TABLE_SCHEMAS[name]).parquet(path)

    def _read(self, name: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS.get(name)
        )
