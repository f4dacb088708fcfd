"""Named queries match their reference SQL, fit only on training folds, and chain into a pipeline."""

import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shortlist.llm import queries
from shortlist.llm.__main__ import main
from shortlist.llm.piece_vocabulary import load_vocabulary
from shortlist.llm.pieces import decode_pieces
from shortlist.sources.scratch import materialize
from tests.llm.corpus import create_df, sort_rows, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(path, **tables):
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.byte_shards, queries.BYTE_SHARDS_SQL),
    ],
    ids=["lines", "texts", "shards"],
)
def test_query_matches_reference_sql(spark, large_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = query(spark, large_dir).select(expected.columns)
        assert sort_rows(result_df.collect()) == sort_rows(expected.fetchall())


def test_shard_manifest_contains_text_checksums(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    for row in queries.byte_shards(spark, small_dir).join(docs_df, "doc_id").collect():
        assert row.text_crc32 == zlib.crc32(row.text.encode())
        assert (row.law, row.grown_shard) == ("bytes", None)


def test_cli_writes_query_output_and_fails_if_path_exists(spark, small_dir, tmp_path):
    args = ["exact_dedup", "--inputs", small_dir, "--out", str(tmp_path / "out")]
    main(args)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    lang = F.when(queries.in_fold(2, 4), "xx").otherwise(F.col("lang"))
    toxic = F.when(queries.in_fold(0, 5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    modified_dir = write_data_dir(
        tmp_path,
        documents=docs_df.withColumns(
            {"lang": lang, "source": F.lit("elsewhere")}
        ).repartition(5),
        labels=labels_df.withColumn("toxic", toxic),
    )
    for query in (queries.language_id, queries.toxicity_scores):
        before, after = (
            sorted(
                query(spark, data_dir)
                .withColumn("score", F.round("score", 5))
                .collect()
            )
            for data_dir in (small_dir, modified_dir)
        )
        assert before == after


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic corpus: every tenth text is toxic, all share a line, and 300-309 are near-duplicates.
    rng = random.Random(0)
    words = prose(rng, 300).split()
    shared_line = "A shared line that stands under every document."
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    texts = [
        f"zoxxy {text} zoxxy zoxxy" if n % 10 == 0 else text
        for n, text in enumerate(texts)
    ]
    texts += [texts[1].replace(" ", " " * n) for n in range(2, 12)]
    rows = [
        (n, f"{text}\n{shared_line}", "xx", f"s{n % 3}", 0)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(200)]
    data_dir = write_data_dir(
        tmp_path,
        documents=create_df(
            spark, [*rows, (400, None, None, None, None)], DOCUMENTS_SCHEMA
        ),
        labels=create_df(spark, labels, "doc_id long, toxic int"),
    )

    stage_dfs = [queries.read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, line_deduped, doc_deduped, mixed = (
        df.collect() for df in stage_dfs[1:-1]
    )

    assert {row.doc_id for row in non_toxic} == {*range(310), 400} - {
        *range(0, 300, 10)
    }
    assert [row.doc_id for row in line_deduped if shared_line in (row.text or "")] == [
        309
    ]
    assert all(
        row.n_chars == len(texts[row.doc_id])
        for row in line_deduped
        if row.doc_id < 309
    )
    # Only document 309 retains the shared line, so it is no longer a near-duplicate.
    assert {row.doc_id for row in line_deduped} - {
        row.doc_id for row in doc_deduped
    } == {*range(300, 309)}
    source_counts = Counter(row.source for row in mixed)
    assert [source_counts[f"s{n}"] for n in range(3)] == pytest.approx(
        [168.75, 67.5, 33.75], abs=0.5
    )
    assert stage_dfs[-1].filter("NOT round_trip").isEmpty()
    decoded_df = decode_pieces(stage_dfs[-1], load_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(row[:2] for row in mixed)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    schemas = {"documents": DOCUMENTS_SCHEMA, "labels": "doc_id long, toxic int"}
    data_dir = write_data_dir(
        tmp_path, **{name: create_df(spark, [], ddl) for name, ddl in schemas.items()}
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.isEmpty() and "token_ids" in result_df.columns
