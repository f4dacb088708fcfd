"""End-to-end CLI tests, from generated CSV inputs to served recommendations."""

import json
import uuid

import pytest

from shortlist.cli import main
from shortlist.functions.dates import DateSpan
from shortlist.jobs.fitting import MODELS
from shortlist.jobs.ingest import LogWarehouse
from shortlist.plans import runs
from shortlist.plans.catalog import get_named_queries, parse_parameters
from shortlist.sources.inputs import Inputs
from shortlist.sources.store import RecommendationStore
from tests.building import (
    make_row_counts,
    dec,
    create_df,
    collect_row_counts,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def inputs(tmp_path):
    return write_tables(
        tmp_path / "inputs",
        advertiser_ids=["A"],
        ads_views=[
            ("A", "p", "click", dec(1)),
            ("A", "p", None, dec(2)),
            ("Z", "p", None, None),
        ],
        product_views=[("A", "q", dec(1))],
    )


@pytest.fixture
def stored(spark, tmp_path):
    store = RecommendationStore(spark, str(tmp_path / "store"))
    return lambda: collect_row_counts(store.read(), "product_id", "metric", "date")


def test_ingest_is_idempotent(run, spark, tmp_path):
    views_dir = tmp_path / "landing" / "product_views"
    views_dir.mkdir(parents=True)
    (views_dir / "1.csv").write_text("date,product_id,advertiser_id\n2024-12-01,p,A\n")
    for _ in range(2):
        run("ingest", "--landing", views_dir.parent, "--warehouse", tmp_path / "logs")
    assert LogWarehouse(spark, str(tmp_path / "logs")).records().count() == 1


def test_daily_from_files_reads_landing_directory(run, inputs, stored, tmp_path):
    views_dir = tmp_path / "landing" / "product_views"
    views_dir.mkdir(parents=True)
    (views_dir / "1.csv").write_text(
        "date,product_id,advertiser_id\n,r,A\n,r,A\n,r,Z\n"
    )
    ingest_args = ["--landing", views_dir.parent, "--warehouse", tmp_path / "logs"]
    job_args = [
        "--inputs",
        inputs,
        "--store",
        tmp_path / "store",
        "--date",
        "2024-12-02",
    ]
    run("daily-from-files", *ingest_args, *job_args)
    assert stored() == make_row_counts(("r", 2.0, dec(3)))


def test_daily_from_totals_counts_each_load_once(run, inputs, stored, tmp_path):
    job_args = [
        "--inputs",
        inputs,
        "--store",
        tmp_path / "store",
        "--totals",
        tmp_path / "totals",
    ]
    for load_id in (1, 2, 2):
        run("daily-from-totals", *job_args, "--load", load_id, "--date", dec(load_id))
    expected = [
        ("p", 0.5, dec(2)),
        ("q", 1.0, dec(2)),
        ("p", 0.5, dec(3)),
        ("q", 2.0, dec(3)),
    ]
    assert stored() == make_row_counts(*expected)


def test_history_is_backfilled_and_exported(run, spark, inputs, stored, tmp_path):
    date_args = ["--first", dec(2), "--last", dec(4), "--trailing-days", 1]
    run(
        "backfill-history",
        "--inputs",
        inputs,
        "--table",
        tmp_path / "store",
        *date_args,
    )
    assert stored() == make_row_counts(
        ("p", 1.0, dec(2)), ("q", 1.0, dec(2)), ("p", 0.0, dec(3))
    )

    run("export-documents", "--store", tmp_path / "store", "--out", tmp_path / "out")
    run("export-log", "ads_views", "--inputs", inputs, "--out", tmp_path / "out")
    (line,) = run("editions", "--output", tmp_path / "out" / "documents")
    current, superseded = json.loads(line).values()
    assert spark.read.parquet(current).count() == 3 and superseded == []
    exported = Inputs(spark, str(tmp_path / "out"), "csv")
    assert collect_row_counts(exported.ads) == collect_row_counts(
        Inputs(spark, inputs).ads
    )


def test_publish_repair_export_and_not_found_exit_code(run, inputs, stored, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    file_args = []
    for flag, score_col, model in [
        ("ctr", "ctr", "top_ctr"),
        ("views", "view_count", "top_product"),
    ]:
        text = (
            f"advertiser_id,product_id,date,{score_col},model\nA,p,2024-12-03,7,{model}"
        )
        (tmp_path / f"{flag}.csv").write_text(text)
        file_args += [f"--{flag}", tmp_path / f"{flag}.csv"]
    run("publish-files", *file_args, *store_args)
    run("repair", *store_args, "--quarantine", tmp_path / "quarantine")
    assert stored() == make_row_counts(("p", 7.0, dec(3)))

    run(
        "export-histories",
        "--inputs",
        inputs,
        *store_args,
        "--today",
        dec(3),
        "--out",
        tmp_path,
    )
    (line,) = run("exported-history", "A", "--export", tmp_path)
    assert json.loads(line)["history"][0]["model"] == "top_product"
    assert run("exported-history", "Z", "--export", tmp_path, status=3) == []
    assert run("lookup", "A", "top_ctr", *store_args, "--today", dec(3), status=3) == []
    assert run("history", "A", *store_args, "--today", dec(11), status=3) == []


def test_real_inputs_are_never_overwritten(run, tmp_path):
    log_path = tmp_path / "ads_views.csv"
    text = "advertiser_id,product_id,type,date\nA,p,click,\n"
    log_path.write_text(text)
    for args in (["generate"], ["export-log", "ads_views", "--inputs", tmp_path]):
        with pytest.raises(SystemExit, match="2"):
            run(*args, "--out", f"{tmp_path.as_uri()}/")
    assert list(tmp_path.iterdir()) == [log_path] and log_path.read_text() == text


def test_stream_processes_only_new_files(run, spark, tmp_path):
    create_df(spark, "advertiser_ids", ["A"]).write.parquet(
        str(tmp_path / "advertiser_ids.parquet")
    )
    job_args = ["top-ctr", "--inputs", tmp_path, "--state", tmp_path / "state"]
    for event_types, expected_ctr in [(["click"], 1.0), (["impression"] * 3, 0.25)]:
        ads_df = create_df(
            spark,
            "ads_views",
            [("A", "p", event_type, None) for event_type in event_types],
        )
        ads_df.write.mode("append").parquet(str(tmp_path / "ads_views.parquet"))
        run("stream", *job_args, "--max-files", 2)
        assert [
            json.loads(line)["ctr"] for line in run("stream-result", *job_args)
        ] == [expected_ctr]


@pytest.mark.parametrize("model", MODELS)
def test_fit_writes_rows_and_report(run, spark, small_dir, tmp_path, model):
    date_args = ["--first", dec(13), "--last", dec(19)]
    run("fit", model, "--inputs", small_dir, *date_args, "--out", tmp_path)
    assert spark.read.parquet(str(tmp_path / "rows")).count() > 0
    assert json.loads((tmp_path / "report.json").read_text())
    assert (tmp_path / "factors").exists() == (model == "day-effects")


def test_named_queries_are_listed_and_never_overwrite_output(
    run, spark, inputs, tmp_path
):
    assert [line.partition(":")[0] for line in run("queries")] == list(
        get_named_queries()
    )
    query_args = [
        "query",
        "product_view_count",
        "--inputs",
        inputs,
        "--out",
        tmp_path / "out",
    ]
    run(*query_args, "--out-format", "parquet")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*query_args)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "out"))
    ) == make_row_counts(("A", "q", 1))


def test_named_queries_read_live_store_with_parameter_overrides(run, tmp_path):
    run("generate", "--out", tmp_path, "--view-rows", 300, "--ad-rows", 300)
    store_path = tmp_path / "recommendations"
    run("daily", "--date", "2025-03-01", "--inputs", tmp_path, "--store", store_path)
    query_args = ["query", "model_sizes_since", "--inputs", tmp_path, "--set"]
    assert len(run(*query_args, "since=2025-03-02")) == 2
    assert run(*query_args, "since=2025-03-03") == []
    for invalid_override in ("since=soon", "until=2025-03-02", "since"):
        with pytest.raises(SystemExit, match="2"):
            run(*query_args, invalid_override)


def test_named_queries_read_landing_directory(run, tmp_path):
    ads_dir = tmp_path / "log_files" / "ads_views"
    ads_dir.mkdir(parents=True)
    (ads_dir / "1.csv").write_text("advertiser_id,product_id,date\n")
    (line,) = run("query", "log_file_audit", "--inputs", tmp_path)
    assert json.loads(line)["missing_columns"] == 1


def test_parameter_types_are_inferred_from_defaults():
    raw_params = {"serving": "2024-12-01..2024-12-03", "days": "3"}
    parsed = parse_parameters(runs.backfill_trailing_week, raw_params)
    assert parsed == {"serving": DateSpan(dec(1), dec(3)), "days": 3}
    parsed = parse_parameters(
        runs.incremental_score_merge, {"cuts": "2024-12-01,2024-12-09"}
    )
    assert parsed == {"cuts": (dec(1), dec(9))}


@pytest.mark.parametrize(
    "words",
    [
        "daily --inputs in --store out --date 2024-12-01 --resume",
        "daily --inputs in --store out --date soon",
        "catch-up --inputs in --store out --first 2024-12-02 --last 2024-12-01",
        "rerun --inputs in --store out --date 2024-12-01 -k 0",
        "sql --store out --in-database VALUES(1)",
        "lookup --store mistyped A top_ctr",
        "query top_ctr --inputs mistyped",
        "superseded --store mistyped",
        "editions --output mistyped",
        "export-documents --store mistyped --out out",
        "stream-result publish --inputs in --state mistyped",
    ],
)
def test_rejects_invalid_arguments(spark, words):
    with pytest.raises(SystemExit, match="2"):
        main(words.split())
