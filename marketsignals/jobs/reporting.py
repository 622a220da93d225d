"""Job results and the JSON report written alongside each job's output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from marketsignals.sources.folders import Folder
from marketsignals.sources.scratch import materialize

REPORT_FILE = "_report.json"

_log = logging.getLogger("marketsignals.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its row counts or quality metrics, keyed by name."""

    rows: DataFrame
    report: dict[str, float | None]


def materialize_with_counts(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], label: str
) -> tuple[DataFrame, int, int]:
    """Materialize ``transform(df)`` and return it with the input and output row counts.

    Input rows are counted in the same pass with an ``Observation``. Spark drops the observation when it prunes an
    empty plan, so a separate count runs only if the output is empty.
    """
    observation = Observation()
    result = materialize(
        transform(df.observe(observation, count("*").alias("rows"))), label
    )
    output_count = result.count()
    return result, observation.get["rows"] if output_count else df.count(), output_count


def finish_job(
    output: str, df: DataFrame, report: dict[str, float | None]
) -> JobResult:
    """Log the report and write it to the output folder, under a file name that Spark readers ignore."""
    _log.info("wrote %s: %s", output, report)
    Folder(df.sparkSession, output).write_json(REPORT_FILE, report)
    return JobResult(df, report)
