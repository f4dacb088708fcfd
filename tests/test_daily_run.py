"""Tests for daily runs, reruns and backfills against hand-calculated results."""

from datetime import date

import pytest

from shortlist.functions.dates import DateSpan
from shortlist.jobs import backfill
from shortlist.jobs.daily import (
    ACTIVE_ADS,
    ACTIVE_VIEWS,
    PUBLISH,
    TASKS,
    DailyRun,
    UnfinishedTaskError,
    run_single_pass,
)
from shortlist.jobs.totals import ProductTotals, run_from_totals
from shortlist.operators.models import build_model_lists
from shortlist.plans import runs
from shortlist.schemas import TOP_CTR, TOP_PRODUCT
from shortlist.sources.inputs import Inputs
from shortlist.sources.store import RecommendationStore, RejectedRowsError
from tests.building import (
    make_row_counts,
    dec,
    create_df,
    collect_row_counts,
    write_tables,
)

LOGICAL_DATE = date(2024, 11, 25)
SERVING_DAY = date(2024, 11, 26)

# (advertiser ID, product ID, ad event types, view count)
TRAFFIC = [
    ("A", "p1", ["click", "impression", None], 3),
    ("A", "p2", ["impression"] * 2, 1),
    ("A", "p3", ["impression"], 2),
    ("A", None, ["click"], 5),
    ("B", "p1", ["click"] + ["impression"] * 63, 0),
    ("B", "p2", [], 1),
    ("Z", "p1", ["click"], 9),
]
EXPECTED_RECOMMENDATIONS = [
    ("A", "p1", 0.33333, TOP_CTR),
    ("A", "p2", 0.0, TOP_CTR),
    ("B", "p1", 0.01562, TOP_CTR),
    ("A", "p1", 3.0, TOP_PRODUCT),
    ("A", "p3", 2.0, TOP_PRODUCT),
    ("B", "p2", 1.0, TOP_PRODUCT),
]


def make_expected_recommendations(*days):
    return make_row_counts(
        *((*row[:3], day, row[3]) for row in EXPECTED_RECOMMENDATIONS for day in days)
    )


def make_inputs(spark, folder, traffic=TRAFFIC, **tables):
    data_dir = write_tables(
        folder,
        advertiser_ids=[("A",), ("A",), ("B",)],
        ads_views=[
            (a, p, event, dec(19)) for a, p, events, _ in traffic for event in events
        ],
        product_views=[
            (a, p, dec(19)) for a, p, _, views in traffic for _ in range(views)
        ],
        **tables,
    )
    return Inputs(spark, data_dir)


@pytest.fixture
def inputs(spark, tmp_path):
    return make_inputs(spark, tmp_path / "inputs")


@pytest.fixture
def store(spark, tmp_path):
    return RecommendationStore(spark, str(tmp_path / "store"))


@pytest.fixture
def new_run(inputs, store, tmp_path):
    return lambda day=LOGICAL_DATE: DailyRun(
        day, inputs, str(tmp_path / "handoffs"), store, k=2
    )


def test_daily_run_is_idempotent(new_run, store):
    for _ in range(2):
        new_run().run()
        assert collect_row_counts(store.read()) == make_expected_recommendations(
            SERVING_DAY
        )
    assert new_run().handoff(ACTIVE_VIEWS).count() == 12
    assert ("A", "p1", 1 / 3, SERVING_DAY, TOP_CTR) in collect_row_counts(
        new_run().handoff(TOP_CTR)
    )


def test_single_pass_stores_expected_recommendations(inputs, store):
    run_single_pass(LOGICAL_DATE, inputs, store, k=2)
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


@pytest.mark.parametrize("finished", range(len(TASKS) + 1))
def test_resume_skips_completed_tasks(new_run, store, finished):
    tasks = list(TASKS)
    for task in tasks[:finished]:
        assert store.dates() == []
        new_run().run_task(task)
    assert sorted(new_run().resume()) == sorted(tasks[finished:])
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


def test_finish_runs_only_requested_tasks_and_dependencies(new_run):
    assert new_run().finish(TOP_CTR, ACTIVE_VIEWS) == [
        ACTIVE_ADS,
        TOP_CTR,
        ACTIVE_VIEWS,
    ]
    assert new_run().resume() == [TOP_PRODUCT, PUBLISH]


def test_task_raises_when_upstream_is_incomplete(new_run):
    for task in (TOP_CTR, PUBLISH):
        with pytest.raises(UnfinishedTaskError):
            new_run().run_task(task)


def test_resume_ignores_task_outputs_from_another_run(new_run):
    new_run(dec(1)).run()
    assert sorted(new_run().resume()) == sorted(TASKS)


def test_input_changes_invalidate_task_outputs(spark, new_run, store, tmp_path):
    make_inputs(spark, tmp_path / "inputs", [("A", "wrong", ["click"], 9)])
    new_run().finish(TOP_CTR, TOP_PRODUCT)
    make_inputs(spark, tmp_path / "inputs")
    new_run().run_task(ACTIVE_ADS)
    assert new_run().resume() == [TOP_CTR, ACTIVE_VIEWS, TOP_PRODUCT, PUBLISH]
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


def test_same_run_id_reuses_task_outputs_after_input_changes(
    spark, inputs, store, tmp_path
):
    def make_run(run_id):
        return DailyRun(
            LOGICAL_DATE, inputs, str(tmp_path / "handoffs"), store, 2, run_id
        )

    make_run("monday").finish(ACTIVE_ADS, ACTIVE_VIEWS)
    make_inputs(spark, tmp_path / "inputs", [("A", "later", ["click"], 9)])
    assert not make_run("again").is_finished(ACTIVE_ADS)
    assert make_run("monday").resume() == [TOP_CTR, TOP_PRODUCT, PUBLISH]
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


def test_corrupt_output_reruns_task_and_downstream_tasks(new_run, store, tmp_path):
    new_run().run()
    part_file = next((tmp_path / "handoffs" / ACTIVE_ADS).rglob("*.csv"))
    part_file.write_text(part_file.read_text()[:50])
    assert new_run().resume() == [ACTIVE_ADS, TOP_CTR, PUBLISH]
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


def test_truncated_completion_marker_leaves_task_incomplete(new_run, tmp_path):
    new_run().run_task(ACTIVE_ADS)
    marker_file = tmp_path / "handoffs" / "receipts" / f"{ACTIVE_ADS}.json"
    marker_file.write_text(marker_file.read_text()[:30])
    assert not new_run().is_finished(ACTIVE_ADS)


def test_overlong_id_fails_run_only_when_in_top_k(spark, store, tmp_path):
    def run_with_overlong_id(advertiser):
        traffic = [*TRAFFIC, (advertiser, "x" * 21, [], 1)]
        inputs = make_inputs(spark, tmp_path / advertiser, traffic)
        DailyRun(LOGICAL_DATE, inputs, str(tmp_path / "handoffs"), store, k=2).run()

    with pytest.raises(RejectedRowsError):
        run_with_overlong_id("B")
    assert store.dates() == []
    run_with_overlong_id("A")
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    )


def test_named_queries_log_failed_runs_and_leave_store_unchanged(
    spark, tmp_path, caplog
):
    existing_row = ("A", "old", 1.0, SERVING_DAY, TOP_CTR)
    data_dir = make_inputs(
        spark, tmp_path, [("B", "x" * 21, [], 1)], recommendations=[existing_row]
    ).folder
    assert collect_row_counts(
        runs.daily_recommendation_run(spark, data_dir)
    ) == make_row_counts(existing_row)
    assert collect_row_counts(runs.manual_rerun(spark, data_dir)) == make_row_counts(
        existing_row
    )
    assert runs.catchup_resume(spark, data_dir).isEmpty()
    assert caplog.text.count("failed: nothing was stored") == 3


def test_daily_recommendation_run_lists_input_files_once(spark, tmp_path, monkeypatch):
    calls = []
    original_fingerprint = Inputs.fingerprint

    def fingerprint_spy(inputs, *names):
        calls.append(names)
        return original_fingerprint(inputs, *names)

    monkeypatch.setattr(Inputs, "fingerprint", fingerprint_spy)
    unchanged_rows = [
        ("A", "old", None, SERVING_DAY, TOP_CTR),
        ("A", "p1", 0.9, dec(1), TOP_CTR),
    ]
    existing_rows = [*unchanged_rows, ("A", "p1", 0.9, SERVING_DAY, TOP_CTR)]
    data_dir = make_inputs(spark, tmp_path, recommendations=existing_rows).folder
    third_ranked_rows = ("A", "p3", 0.0, SERVING_DAY, TOP_CTR), (
        "A",
        "p2",
        1.0,
        SERVING_DAY,
        TOP_PRODUCT,
    )
    result_df = runs.daily_recommendation_run(spark, data_dir, LOGICAL_DATE)
    assert collect_row_counts(result_df) == make_expected_recommendations(
        SERVING_DAY
    ) + make_row_counts(*third_ranked_rows, *unchanged_rows)
    assert len(calls) == 1


def test_rerun_upserts_serving_date_without_deleting_rows(spark, inputs, store):
    unchanged_rows = [
        ("A", "old", 1.0, SERVING_DAY, TOP_CTR),
        ("A", "p1", 0.9, dec(1), TOP_CTR),
    ]
    store.upsert(
        create_df(
            spark,
            "recommendations",
            [*unchanged_rows, ("A", "p1", 0.9, SERVING_DAY, TOP_CTR)],
        )
    )
    backfill.rerun_serving_date(inputs, store, "2024-11-26 00:00:00", k=2)
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        SERVING_DAY
    ) + make_row_counts(*unchanged_rows)


def test_catch_up_matches_individual_runs(inputs, store):
    for _ in range(2):
        backfill.catch_up(inputs, store, dec(1), dec(3), k=2)
        assert collect_row_counts(store.read()) == make_expected_recommendations(
            dec(2), dec(3), dec(4)
        )


def test_overlong_id_fails_only_days_when_advertiser_is_active(spark, store, tmp_path):
    daily_advertisers = [(name, dec(day)) for name in "AAB" for day in (1, 2, 3)] + [
        ("Z", dec(2))
    ]
    traffic = [*TRAFFIC, ("Z", "x" * 21, [], 1)]
    inputs = make_inputs(
        spark, tmp_path / "inputs", traffic, advertiser_lists=daily_advertisers
    )
    assert backfill.catch_up_with_daily_advertisers(
        inputs, store, DateSpan(dec(1), dec(4)), k=2
    ) == [dec(3)]
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        dec(2), dec(4)
    )


def test_backfill_fills_only_missing_days(spark, inputs, store):
    existing_rows = [("C", "old", 1.0, day, "trial") for day in (dec(1), dec(3))]
    store.upsert(create_df(spark, "recommendations", existing_rows))
    date_range = DateSpan(dec(1), dec(4))
    assert backfill.fill_missing_days(inputs, store, date_range, k=2) == [
        dec(2),
        dec(4),
    ]
    assert backfill.fill_missing_days(inputs, store, date_range, k=2) == []
    assert collect_row_counts(store.read()) == make_expected_recommendations(
        dec(2), dec(4)
    ) + make_row_counts(*existing_rows)


def test_history_includes_only_prior_events_in_lookback_window(inputs, tmp_path):
    date_range = DateSpan(dec(19), dec(23))
    path = str(tmp_path / "history")
    full_history = backfill.backfill_history(inputs, path, date_range, k=2)
    assert collect_row_counts(full_history.read()) == make_expected_recommendations(
        *date_range.days()[1:]
    )
    for _ in range(2):
        trailing_history = backfill.backfill_history(
            inputs, path, date_range, trailing_days=2, k=2
        )
        assert collect_row_counts(
            trailing_history.read()
        ) == make_expected_recommendations(dec(20), dec(21))


def test_totals_merge_is_idempotent_and_yields_expected_recommendations(
    spark, inputs, tmp_path
):
    def merge(load_id, ads_df, views_df):
        return ProductTotals(spark, str(tmp_path / "t")).merge(
            load_id, ads_df, views_df
        )

    assert merge(7, inputs.ads, inputs.views.limit(0))
    assert merge(3, inputs.ads.limit(0), inputs.views)
    assert not merge(7, inputs.ads, inputs.views)
    totals_df = ProductTotals(spark, str(tmp_path / "t")).read(inputs.advertisers)
    assert collect_row_counts(
        build_model_lists(totals_df, totals_df, k=2)
    ) == make_row_counts(*EXPECTED_RECOMMENDATIONS)
    assert collect_row_counts(totals_df, "last_load") == make_row_counts(
        (3,), *[(7,)] * 4
    )


def test_totals_merge_appends_deltas_until_compaction(spark, inputs, tmp_path):
    totals = ProductTotals(spark, str(tmp_path / "totals"), max_pending=2)
    single_view_batch = inputs.ads.limit(0), create_df(
        spark, "product_views", [("B", "p2", None)]
    )

    def list_files():
        return set(totals.table.read().inputFiles())

    totals.merge(0, inputs.ads, inputs.views)
    initial_files = list_files()
    totals.merge(1, *single_view_batch)
    assert (
        initial_files < list_files()
        and spark.read.parquet(*list_files() - initial_files).count() == 1
    )
    totals.merge(2, *single_view_batch)
    assert not initial_files & list_files() and len(totals.table.version().folders) == 1
    assert ("B", "p2", 0, 0, 3, 2) in collect_row_counts(
        totals.read(inputs.advertisers)
    )


def test_newly_active_advertiser_has_full_historical_totals(
    spark, inputs, store, tmp_path
):
    totals = ProductTotals(spark, str(tmp_path / "totals"))
    totals.merge(0, inputs.ads, inputs.views)
    run_from_totals(LOGICAL_DATE, totals, inputs.advertisers, store, k=2)
    run_from_totals(
        dec(1), totals, create_df(spark, "advertiser_ids", ["Z"]), store, k=2
    )
    new_advertiser_rows = make_row_counts(
        ("Z", "p1", 1.0, dec(2), TOP_CTR), ("Z", "p1", 9.0, dec(2), TOP_PRODUCT)
    )
    assert (
        collect_row_counts(store.read())
        == make_expected_recommendations(SERVING_DAY) + new_advertiser_rows
    )
