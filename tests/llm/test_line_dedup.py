"""Tests that common lines are removed from all but one document and other content is unchanged."""

import random
from collections import defaultdict

from shortlist.llm import queries
from shortlist.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    get_physical_plan,
    with_conflicting_columns,
)

LICENCE = "This made-up licence line is long enough to be dropped."


def brute_force_line_dedup(rows, min_documents=5, min_chars=40):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_brute_force(spark, rows, **thresholds):
    result = sort_rows(
        drop_common_lines(create_documents_df(spark, rows), **thresholds).collect()
    )
    assert result == sort_rows(brute_force_line_dedup(rows, **thresholds))
    return result


def test_matches_normalized_lines_and_keeps_them_in_highest_id_document(spark):
    rows = [
        (1, f"first\n{LICENCE}\nlast"),
        (2, f" \t{LICENCE.upper()}\r\n"),
        (3, f"{LICENCE}\n{LICENCE}"),
        (4, f"\v{LICENCE}\f"),
        (5, f"{LICENCE}\nown\n{LICENCE} "),
        (6, f"\u00a0{LICENCE}"),
    ]
    result = assert_matches_brute_force(spark, rows)
    assert [row[1] for row in result[:4]] == ["first\nlast", "", "", ""]
    assert [row[3] for row in result] == [1, 1, 2, 1, 0, 0]


def test_thresholds_count_code_points_and_distinct_documents(spark):
    lines = ["é" * 39, "😀" * 40, "x" * 39 + " "]
    rows = [(n, "\n".join([*lines, "É" * 40 if n else "é" * 40])) for n in range(5)]
    rows += [(10 + n, f"{LICENCE}\n" * 3) for n in range(4)]
    assert sum(row[3] for row in assert_matches_brute_force(spark, rows)) == 4


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    rows = [(n, f"own {n}\n{LICENCE}") for n in range(5)] * 2
    rows += [
        (7, None),
        (8, ""),
        (9, "\n\n"),
        (None, LICENCE),
        (None, None),
        (1, f"{LICENCE}\nx"),
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_skewed_lines_and_very_long_text(spark, as_on_a_cluster):
    rng = random.Random(1)
    lines = [f"line {n}" for n in range(300)] + ["hot line"] * 150
    rows = [(n, "\n".join(rng.choices(lines, k=4))) for n in range(300)]
    rows.append((-1, "\n".join(rng.choices(lines, k=100_000))))
    assert_matches_brute_force(spark, rows, min_documents=5, min_chars=6)


def test_handles_empty_input(spark):
    assert assert_matches_brute_force(spark, []) == []


def test_other_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(n, LICENCE) for n in range(5)]), "N_LINES"
    )
    result_df = drop_common_lines(docs_df)
    assert preserves_conflicting_columns(result_df) and {
        row.n_lines for row in result_df.collect()
    } == {1}


def test_plan_has_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(queries.line_dedup(spark, small_dir))
    assert "Python" not in plan and "Arrow" not in plan
