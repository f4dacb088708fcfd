"""The result type returned by model fitting."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shortlist.sources.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A model's output rows, with its evaluation metrics and fit diagnostics."""

    rows: DataFrame
    report: dict[str, float | int | bool | None]

    def save_findings(self, output_dir: str) -> None:
        """Write ``report.json`` and log it, warning if the fit was skipped or did not converge."""
        Folder(self.rows.sparkSession, output_dir).write_json(
            "report.json", self.report
        )
        fit_succeeded = self.report.get("fitted", True) and self.report.get(
            "converged", True
        )
        level = logging.INFO if fit_succeeded else logging.WARNING
        log.log(level, "%s/report.json: %s", output_dir, self.report)
