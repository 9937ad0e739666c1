"""The result type returned by jobs."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("pairsignal")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and summary metrics for the run."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job: str, output_df: DataFrame, **report: Any) -> JobResult:
    """Log a job's metrics and return them with its output table."""
    log.info("%s: %s", job, json.dumps(report, default=str))
    return JobResult(output_df, report)
