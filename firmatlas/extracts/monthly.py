"""Restartable monthly pipeline that ingests landed archives and writes the extracts."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from firmatlas.extracts.id_lists import (
    COMPANY_OUTPUT,
    COMPANY_OUTPUT_NAME,
    ESTABLISHMENT_OUTPUT,
    ESTABLISHMENT_OUTPUT_NAME,
    extract_listed_companies,
    extract_listed_establishments,
    load_listed_ids,
)
from firmatlas.extracts.municipalities import (
    MUNICIPALITY_OUTPUT,
    extract_municipalities,
)
from firmatlas.ingest.store import LATEST, RegistryStore
from firmatlas.reporting import reporting_to
from firmatlas.schemas import COMPANIES, ESTABLISHMENTS
from firmatlas.sources.outputs import write_output
from firmatlas.sources.point_files import PointSource
from firmatlas.storage import brief_scratch

# The source archive kind and the additional required inputs for each output.
SOURCE_KINDS = {
    MUNICIPALITY_OUTPUT: ESTABLISHMENTS,
    ESTABLISHMENT_OUTPUT: ESTABLISHMENTS,
    COMPANY_OUTPUT: COMPANIES,
}
REQUIRED_INPUTS = {
    MUNICIPALITY_OUTPUT: ("requests", "points", "municipality_map"),
    ESTABLISHMENT_OUTPUT: ("id_list", "points", "municipality_map"),
    COMPANY_OUTPUT: ("id_list",),
}
OUTPUTS = tuple(SOURCE_KINDS)
SUMMARY_OUTPUT = "summary"


@dataclass(frozen=True)
class MonthlyInputs:
    """Inputs for a monthly run. Setting ``geocoder_responses`` enables the geocoder fallback."""

    archives: DataFrame
    requests: DataFrame | None = None
    id_list: DataFrame | None = None
    points: PointSource | None = None
    municipality_map: DataFrame | None = None
    geocoder_responses: DataFrame | None = None

    def check(self, outputs: Sequence[str]) -> None:
        """Raise ``ValueError`` if ``outputs`` is empty, has an unknown name or lacks a required input."""
        if not outputs or not set(outputs) <= set(OUTPUTS):
            raise ValueError(f"Choose one or more outputs from {', '.join(OUTPUTS)}")
        for output in outputs:
            missing_inputs = [
                name for name in REQUIRED_INPUTS[output] if getattr(self, name) is None
            ]
            if missing_inputs:
                raise ValueError(f"Output {output} needs {', '.join(missing_inputs)}")


def run_month(
    inputs: MonthlyInputs,
    base_folder: str,
    outputs: Sequence[str] = OUTPUTS,
    month: str = LATEST,
) -> DataFrame:
    """Ingest the archives required by ``outputs`` and write those outputs under the month's folder.

    A rerun skips ingested archives, retries failed ones and overwrites the outputs. Returns a summary with
    one row per output, with ``row_count`` and ``located_count`` computed from the written data. The summary is
    stored next to the outputs. Rejected, empty or unreadable items are recorded under ``reports``.
    """
    inputs.check(outputs)
    store = RegistryStore(inputs.archives.sparkSession, base_folder)
    kinds = sorted({SOURCE_KINDS[output] for output in outputs})
    with brief_scratch(store.spark), reporting_to(store.folder):
        month = store.ingest_month(inputs.archives, kinds, month)
        folder = f"{store.month_folder(month)}/outputs"
        # The municipality output scans the establishments twice; every other output scans its source once.
        reused_kinds = {ESTABLISHMENTS} if MUNICIPALITY_OUTPUT in outputs else set()
        registry = {
            kind: (store.read_for_reuse if kind in reused_kinds else store.read)(
                kind, month
            )
            for kind in kinds
        }
        summary = _write_outputs(inputs, registry, outputs, folder)
        return write_output(
            summary.select(lit(month).alias("snapshot_month"), "*"),
            folder,
            SUMMARY_OUTPUT,
        )


def _write_outputs(
    inputs: MonthlyInputs,
    registry: Mapping[str, DataFrame],
    outputs: Sequence[str],
    folder: str,
) -> DataFrame:
    """Write the outputs concurrently, so small stages do not leave the cluster idle, and return their summary."""
    listed_ids = (
        load_listed_ids(inputs.id_list)
        if {ESTABLISHMENT_OUTPUT, COMPANY_OUTPUT} & set(outputs)
        else None
    )
    geocoding_args = (inputs.points, inputs.municipality_map, inputs.geocoder_responses)

    def write_extract(output: str) -> DataFrame:
        source_df = registry[SOURCE_KINDS[output]]
        if output == MUNICIPALITY_OUTPUT:
            return _summarize_output(
                extract_municipalities(
                    source_df, inputs.requests, *geocoding_args, folder
                ),
                output,
            )
        if output == ESTABLISHMENT_OUTPUT:
            written_df = extract_listed_establishments(
                source_df, listed_ids, *geocoding_args, folder
            )
            return _summarize_output(written_df, output, ESTABLISHMENT_OUTPUT_NAME)
        return _summarize_output(
            extract_listed_companies(source_df, listed_ids, folder),
            output,
            COMPANY_OUTPUT_NAME,
        )

    wrap_target = inheritable_thread_target(inputs.archives.sparkSession)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(write_extract), output)
            for output in OUTPUTS
            if output in outputs
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def _summarize_output(df: DataFrame, kind: str, name: str | None = None) -> DataFrame:
    """Count total and geocoded rows for the output ``name``, or per ``label`` if no name is given."""
    located_count = (
        count("latitude") if "latitude" in df.columns else lit(None).cast("long")
    )
    grouped = df.groupBy() if name else df.groupBy("label")
    return grouped.agg(
        count("*").alias("row_count"), located_count.alias("located_count")
    ).select(
        lit(kind).alias("output_kind"),
        (lit(name) if name else col("label")).alias("output_name"),
        "row_count",
        "located_count",
    )
