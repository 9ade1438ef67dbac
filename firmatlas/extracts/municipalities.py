"""Extracts partitioned by municipality, each written to a subfolder ``label=ESTAB_<name>_<ibge>``."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnull, when, zeroifnull

from firmatlas.geocoding.cascade import place, prepare
from firmatlas.geocoding.coverage import (
    CUMULATIVE_STAGES,
    logged_coverage,
    stage_counts,
)
from firmatlas.geocoding.fallback import apply_geocoder_fallback
from firmatlas.geocoding.points import (
    join_points_to_scope,
    get_states_with_points,
    filter_usable_points,
)
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.registry.municipalities import (
    build_municipality_directory,
    report_rejected_requests,
    resolve_requests,
)
from firmatlas.registry.selection import in_chosen_municipalities, in_municipalities
from firmatlas.reporting import report_rows, reporting_to
from firmatlas.schemas import ESTABLISHMENT_COLUMNS, GEOCODED_COLUMNS
from firmatlas.sources.outputs import (
    rebalance_for_write,
    read_current_partitions,
    read_partitions,
    retire_partitions,
    write_output,
    write_partitions,
)
from firmatlas.sources.point_files import PointFiles, PointSource
from firmatlas.storage import (
    allows_accented_names,
    brief_scratch,
    to_local_relation,
    materialize,
)

MUNICIPALITY_OUTPUT = "municipio"
SPLIT_OUTPUT = "by_municipality"
ACCOUNT_OUTPUT = "municipality_account"


def filter_requested_points(
    points: PointSource, resolved_requests: DataFrame
) -> DataFrame:
    """Return each requested municipality's points from its state's file, scoped by ``ibge``.

    Only the requested states' files are read, and the municipality code filter is pushed down to the scan.
    """
    scope_df = resolved_requests.select(
        col("point_uf").alias("uf"), col("ibge").alias("cod_municipio"), "ibge"
    )
    points_df = points.read(scope_df) if isinstance(points, PointFiles) else points
    return join_points_to_scope(points_df, scope_df)


def extract_municipalities(
    establishments: DataFrame,
    requests: DataFrame,
    points: PointSource,
    municipality_map: DataFrame,
    responses: DataFrame | None,
    folder: str,
) -> DataFrame:
    """Geocode and write each requested municipality's establishments; return them with ``ibge`` and ``label``.

    Each municipality is matched against only its own points, falling back to the geocoder ``responses`` if given.
    Rejected requests are reported as errors. Requests with no rows are reported as warnings, and their existing
    partitions are retired. All other existing partitions are left unchanged and are not returned.
    """
    with brief_scratch(establishments.sparkSession), reporting_to(folder):
        _, valid_requests = _resolve_requests(requests, points, municipality_map)
        geocoded_df = _geocode_requested(
            establishments,
            valid_requests,
            filter_requested_points(points, valid_requests),
            responses,
        )
        with logged_coverage(
            rebalance_for_write(geocoded_df, "label"), MUNICIPALITY_OUTPUT
        ) as observed_df:
            written_df = _write_outputs(
                observed_df,
                GEOCODED_COLUMNS,
                valid_requests,
                f"{folder}/{MUNICIPALITY_OUTPUT}",
            )
    return skew_safe_join(written_df, valid_requests, ["label"], "inner").select(
        "ibge", "label", *GEOCODED_COLUMNS
    )


def build_request_report(
    establishments: DataFrame,
    requests: DataFrame,
    points: PointSource,
    municipality_map: DataFrame,
    responses: DataFrame | None,
    folder: str,
) -> DataFrame:
    """Write and return a report of the :func:`extract_municipalities` outcome for each request.

    ``status`` is unknown_code or no_point_file (both with null counts), empty or extracted. The counts cover total
    rows, rows geocoded after each stage, ``point_rows`` and ``loaded_points`` (distinct usable point addresses).
    """
    with brief_scratch(establishments.sparkSession), reporting_to(folder):
        resolved_requests, valid_requests = _resolve_requests(
            requests, points, municipality_map
        )
        requested_points = filter_requested_points(points, valid_requests)
        geocoded_df = _geocode_requested(
            establishments, valid_requests, requested_points, responses
        )
        addresses = (
            filter_usable_points(requested_points)
            .select("ibge", "cep", "house_number")
            .distinct()
        )
        report_df = (
            resolved_requests.join(
                geocoded_df.groupBy("ibge").agg(*stage_counts("row_count")),
                "ibge",
                "left",
            )
            .join(
                requested_points.groupBy("ibge").agg(count("*").alias("point_rows")),
                "ibge",
                "left",
            )
            .join(
                addresses.groupBy("ibge").agg(count("*").alias("loaded_points")),
                "ibge",
                "left",
            )
        )
        is_valid = col("status") == "ok"
        status = (
            when(~is_valid, col("status"))
            .when(isnull("row_count"), "empty")
            .otherwise("extracted")
        )
        count_columns = ("row_count", *CUMULATIVE_STAGES, "point_rows", "loaded_points")
        counts = (
            when(is_valid, zeroifnull(name)).alias(name) for name in count_columns
        )
        report_df = report_df.select(
            "ibge", "point_uf", "label", status.alias("status"), *counts
        )
        return write_output(report_df, folder, ACCOUNT_OUTPUT)


def split_municipalities(
    establishments: DataFrame,
    municipality_map: DataFrame,
    folder: str,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Write the establishments unchanged, partitioned by municipality, and return each partition's ``row_count``.

    Without ``requests``, the whole output is overwritten. Otherwise only the requested partitions are overwritten.
    """
    df = establishments.select(*ESTABLISHMENT_COLUMNS)
    directory = build_municipality_directory(municipality_map)
    is_partial = requests is not None
    directory = to_local_relation(
        directory.join(requests, "ibge", "left_semi") if is_partial else directory
    )
    df = (in_chosen_municipalities if is_partial else in_municipalities)(
        df, directory.select("siafi", "label")
    )
    with reporting_to(folder):
        rebalanced_df = rebalance_for_write(df, "label")
        path = f"{folder}/{SPLIT_OUTPUT}"
        written_df = _write_outputs(
            rebalanced_df,
            ESTABLISHMENT_COLUMNS,
            directory,
            path,
            keep_others=is_partial,
        )
    counts_df = directory.join(written_df.groupBy("label").count(), "label", "left")
    return counts_df.select("ibge", "label", zeroifnull("count").alias("row_count"))


def read_municipalities(
    spark: SparkSession, folder: str, output: str = MUNICIPALITY_OUTPUT
) -> DataFrame:
    """Read all non-retired partitions in ``folder``, from any run, including the ``label`` column."""
    return read_current_partitions(spark, f"{folder}/{output}", "label")


def _resolve_requests(
    requests: DataFrame, points: PointSource, municipality_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all requests with their status, and the valid subset, whose size is bounded by the code table."""
    states = (
        points.states()
        if isinstance(points, PointFiles)
        else get_states_with_points(points)
    )
    resolved_requests = materialize(
        resolve_requests(requests, municipality_map, states), "requests"
    )
    report_rejected_requests(resolved_requests)
    return resolved_requests, to_local_relation(
        resolved_requests.filter("status = 'ok'").select(
            "ibge", "siafi", "point_uf", "label"
        )
    )


def _geocode_requested(
    establishments: DataFrame,
    valid_requests: DataFrame,
    points: DataFrame,
    responses: DataFrame | None,
) -> DataFrame:
    df = in_chosen_municipalities(
        establishments.select(*ESTABLISHMENT_COLUMNS), valid_requests.drop("point_uf")
    )
    return apply_geocoder_fallback(
        place(prepare(df), filter_usable_points(points), scope="ibge"), responses
    )


def _write_outputs(
    df: DataFrame,
    columns: Sequence[str],
    expected_labels: DataFrame,
    path: str,
    keep_others: bool = True,
) -> DataFrame:
    """Write ``columns`` partitioned by ``label`` and read them back. Report any ``expected_labels`` with no rows."""
    spark = df.sparkSession
    if not allows_accented_names(spark, path):
        raise OSError(
            f"Folder names under {path} have accents; start Spark with a UTF-8 locale such as C.UTF-8"
        )
    observation = Observation()
    output_df = df.select(*columns, "label")
    write_partitions(
        output_df.observe(observation, collect_set("label").alias("labels")),
        path,
        ["label"],
        keep_others,
    )
    empty_labels = sorted(
        {row.label for row in expected_labels.collect()}
        - set(observation.get.get("labels") or ())
    )
    written_df = read_partitions(spark, path, output_df.schema)
    if not empty_labels:
        return written_df
    retired_labels = retire_partitions(spark, path, "label", empty_labels)
    empty_labels_df = spark.createDataFrame(
        pa.table(
            {
                "label": empty_labels,
                "retired": [label in retired_labels for label in empty_labels],
            }
        )
    )
    report_rows(
        logging.WARNING,
        "empty_municipalities",
        "Municipalities without establishments, not written",
        empty_labels_df,
    )
    return written_df.join(empty_labels_df, "label", "left_anti")
