"""Daily pipeline: filter both logs, rank with both models and publish the next day's lists.

The five tasks exchange intermediate outputs as CSV, so a scheduler can run each separately::

    active_ads_views      ->  top_ctr      \\
                                            publish
    active_product_views  ->  top_product  /

Each task writes a completion marker once its output is complete. The marker records the run, its
input files, the output size and the upstream marker IDs. A restart therefore never reuses output
that is partial, belongs to another run, or whose input has since been replaced or recomputed.
"""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shortlist.functions.dates import DayLike, serving_day
from shortlist.operators.activity import filter_active_log, product_counts
from shortlist.operators.models import (
    build_ctr_result,
    build_lists_from_logs,
    union_results,
    build_views_result,
)
from shortlist.schemas import (
    ADS_VIEWS,
    CTR_RESULT,
    LIST_SIZE,
    LOGS,
    PRODUCT_VIEWS,
    TOP_CTR,
    TOP_PRODUCT,
    VIEWS_RESULT,
)
from shortlist.session import run_concurrently
from shortlist.sources.csv_files import read_written_csv, write_csv
from shortlist.sources.files import Folder
from shortlist.sources.inputs import Inputs
from shortlist.sources.outputs import Output
from shortlist.sources.store import Store

log = logging.getLogger(__name__)

ACTIVE_ADS = "active_ads_views"
ACTIVE_VIEWS = "active_product_views"
PUBLISH = "publish"

# Maps each task to its upstream dependencies.
TASKS = {
    ACTIVE_ADS: [],
    ACTIVE_VIEWS: [],
    TOP_CTR: [ACTIVE_ADS],
    TOP_PRODUCT: [ACTIVE_VIEWS],
    PUBLISH: [TOP_CTR, TOP_PRODUCT],
}
INTERMEDIATE_SCHEMAS = {
    ACTIVE_ADS: ADS_VIEWS,
    ACTIVE_VIEWS: PRODUCT_VIEWS,
    TOP_CTR: CTR_RESULT,
    TOP_PRODUCT: VIEWS_RESULT,
}


class UnfinishedTaskError(RuntimeError):
    """Raised when a task's output is requested before this run has completed the task."""


class DailyRun:
    """Pipeline run for one logical date. Ranking uses the full logs, with no date filter.

    A change to any input file makes it a new run that starts from scratch. If the logs keep
    growing during the run, pass the same ``run_id`` to all tasks to identify the run instead.
    """

    def __init__(
        self,
        logical_date: DayLike,
        inputs: Inputs,
        intermediate_folder: str,
        store: Store,
        k: int = LIST_SIZE,
        run_id: str | None = None,
    ) -> None:
        self.serving_day = serving_day(logical_date)
        self._inputs = inputs
        self._folder = Folder(inputs.spark, intermediate_folder)
        self._store = store
        self._k = k
        self._identity = {
            "serving_day": str(self.serving_day),
            "inputs": [inputs.folder, inputs.file_format],
            "store": store.location,
            "list_size": k,
            "run_id": run_id,
        }

    def run(self) -> None:
        """Run all five tasks, overwriting any intermediate outputs from earlier runs."""
        for task in (ACTIVE_ADS, ACTIVE_VIEWS):
            self._void_receipt(task)
        self.resume()

    def resume(self, *concurrent_actions: Callable[[], None]) -> list[str]:
        """Run the incomplete tasks and return their names.

        ``concurrent_actions`` run alongside the first four tasks and finish before publishing.
        """
        run_models = partial(self.finish, *TASKS[PUBLISH])
        executed, *_ = run_concurrently(
            self._inputs.spark, run_models, *concurrent_actions
        )
        return executed + self._finish_branch(PUBLISH)

    def finish(self, *tasks: str) -> list[str]:
        """Complete tasks from different branches concurrently, including pending upstream tasks.

        Returns the names of the tasks that were executed.
        """
        self._look_at_inputs()
        branches = [partial(self._finish_branch, task) for task in tasks]
        return [
            task
            for executed in run_concurrently(self._inputs.spark, *branches)
            for task in executed
        ]

    def run_task(self, task: str) -> None:
        """Run one task. Publishing raises ``RejectedRowsError`` if the store rejects the lists."""
        self._look_at_inputs()
        self._do(task)

    def is_finished(self, task: str) -> bool:
        """Return whether this run completed the task on the current inputs and upstream outputs."""
        self._look_at_inputs()
        return self._receipt_id(task) is not None

    def handoff(self, task: str) -> DataFrame:
        """Read the intermediate output of a completed task."""
        self._look_at_inputs()
        return self._handoff(task)

    def _look_at_inputs(self) -> None:
        if self._identity["run_id"] is None:
            self._identity["input_files"] = self._inputs.fingerprint(
                *LOGS, "advertiser_ids"
            )

    def _do(self, task: str) -> None:
        self._void_receipt(task)
        if task == PUBLISH:
            self._store.upsert(
                union_results(self._handoff(TOP_CTR), self._handoff(TOP_PRODUCT))
            )
        else:
            write_csv(self._result_of(task), f"{self._folder.uri}/{task}")
        marker = {"id": uuid.uuid4().hex, "facts": self._facts(task)}
        self._folder.write_json(_completion_marker_path(task), marker)
        log.info("finished %s for %s", task, self.serving_day)

    def _handoff(self, task: str) -> DataFrame:
        if self._receipt_id(task) is None:
            raise UnfinishedTaskError(f"{task} is not finished for {self.serving_day}")
        path = f"{self._folder.uri}/{task}"
        return read_written_csv(self._inputs.spark, path, INTERMEDIATE_SCHEMAS[task])

    def _finish_branch(self, task: str) -> list[str]:
        if self._receipt_id(task) is not None:
            return []
        executed = [
            name for upstream in TASKS[task] for name in self._finish_branch(upstream)
        ]
        self._do(task)
        return [*executed, task]

    def _result_of(self, task: str) -> DataFrame:
        inputs = self._inputs
        if task == ACTIVE_ADS:
            return filter_active_log(inputs.ads, inputs.advertisers)
        if task == ACTIVE_VIEWS:
            return filter_active_log(inputs.views, inputs.advertisers)
        if task == TOP_CTR:
            counts = product_counts(ads=self._handoff(ACTIVE_ADS))
            return build_ctr_result(counts, self.serving_day, self._k)
        if task == TOP_PRODUCT:
            counts = product_counts(views=self._handoff(ACTIVE_VIEWS))
            return build_views_result(counts, self.serving_day, self._k)
        raise ValueError(f"unknown task {task!r}; the tasks are {list(TASKS)}")

    def _facts(self, task: str) -> dict:
        """Return the metadata that must match for the task's completion marker to be valid."""
        return {
            "run": self._identity,
            "built_on": [self._receipt_id(upstream) for upstream in TASKS[task]],
            "bytes": Output(self._inputs.spark, f"{self._folder.uri}/{task}").size(),
        }

    def _receipt_id(self, task: str) -> str | None:
        if not self._folder.has(_completion_marker_path(task)):
            return None
        try:
            marker = self._folder.read_json(_completion_marker_path(task))
        except ValueError:
            log.warning(
                "the receipt of %s is cut off, so the task counts as unfinished", task
            )
            return None
        return marker["id"] if marker.get("facts") == self._facts(task) else None

    def _void_receipt(self, task: str) -> None:
        if self._folder.has(_completion_marker_path(task)):
            self._folder.write_json(_completion_marker_path(task), {})


def run_single_pass(
    logical_date: DayLike, inputs: Inputs, store: Store, k: int = LIST_SIZE
) -> None:
    """Upsert the same lists as :class:`DailyRun` with one scan per log and no intermediate CSV."""
    lists = build_lists_from_logs(inputs.ads, inputs.views, inputs.advertisers, k)
    store.upsert_lists(lists, [serving_day(logical_date)])


def _completion_marker_path(task: str) -> str:
    return f"receipts/{task}.json"
