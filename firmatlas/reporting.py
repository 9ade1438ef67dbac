"""Reporting for rows that need manual review: written in full to tables and summarized in the log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from firmatlas.sources.outputs import write_output
from firmatlas.storage import get_checkpoint_dir

log = logging.getLogger("firmatlas")

REPORTS_FOLDER = "reports"
EXAMPLES_PER_MESSAGE = 10

_job_folder: ContextVar[str | None] = ContextVar(
    "output folder of the enclosing job", default=None
)


@contextmanager
def reporting_to(folder: str) -> Iterator[None]:
    """Write reports under ``folder``/reports within this context, unless an outer context has already set a folder."""
    token = _job_folder.set(_job_folder.get() or folder)
    try:
        yield
    finally:
        _job_folder.reset(token)


def report_rows(level: int, name: str, message: str, df: DataFrame) -> None:
    """Write ``df`` to a new table and log its row count, path and example rows. Do nothing if ``df`` is empty.

    The table is ``reports/<name>/<unique id>`` in the job's output folder, or in the checkpoint directory if unset.
    """
    examples = df.orderBy(*df.columns).take(EXAMPLES_PER_MESSAGE)
    if not examples:
        return
    report_dir = f"{_job_folder.get() or get_checkpoint_dir(df.sparkSession)}/{REPORTS_FOLDER}/{name}"
    report_id = uuid4().hex
    observation = Observation()
    write_output(
        df.observe(observation, count("*").alias("rows")), report_dir, report_id
    )
    formatted_examples = "; ".join(" ".join(map(str, row)) for row in examples)
    log.log(
        level,
        "%s: %s (all %d are in %s/%s)",
        message,
        formatted_examples,
        observation.get["rows"],
        report_dir,
        report_id,
    )
