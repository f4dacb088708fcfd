"""The toxicity classifier learns from labels to flag toxic texts without flagging clean ones."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.toxicity import ToxicityModel
from shortlist.llm.toxicity_features import FEATURES, Lexicon, dense_features
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults are synthetic test data.
INSULTS = ["zoxxy", "quaffwit", "vexhead", "jazwick"]
WORDS = prose(random.Random(0), 400).split()


def generate_text(rng, num_words, insults=()):
    words = rng.choices(WORDS, k=num_words)
    words += rng.choices(insults, k=2 + num_words // 30) if insults else []
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows = [
        (n, generate_text(rng, 10 + n * 7 % 190, INSULTS * is_toxic))
        for n, is_toxic in labels
    ]
    duplicate_text = f"{generate_text(rng, 100, INSULTS)} harmless"
    rows += [
        *((1000 + n, duplicate_text) for n in range(50)),
        (2000, None),
        (None, "zoxxy"),
        rows[0],
    ]
    labels += [
        *((1000 + n, 1) for n in range(50)),
        (2000, 0),
        (None, 1),
        (7, None),
        (5000, 1),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "toxic")
    return ToxicityModel.fit(
        docs_df,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
    )


def test_dense_features_match_expected_values():
    lexicon = Lexicon(pa.array(["zoxxy", "vexh "]), np.array([3.0, 1.2]))
    texts = pa.array(
        ["YOU are a Z0XXY!! one two three four zoxxy, vexheads", None, "you", "zoxxy"]
    )
    toxic, empty, _, insult_only = (
        dict(zip(FEATURES, row)) for row in dense_features(texts, lexicon)
    )
    assert {name: value for name, value in toxic.items() if value} == {
        **dict.fromkeys(
            ["word_density_1.0", "word_density_1.6", "word_density_2.4"], 0.2
        ),
        **dict.fromkeys(
            ["stem_density_1.0", "second_person", "near_second_person"], 0.1
        ),
        **{"capitals": 0.2, "exclaimed": 0.1, "punctuation": 0.3, "disguised": 0.1},
        **{"strong_terms": 2, "words": 10},
    }
    assert not any(empty.values()) and insult_only["near_second_person"] == 0


def test_classifies_unseen_texts_including_long_and_obfuscated(spark, model):
    rng = random.Random(2)
    cases = [(60, ())] * 20 + [
        (120_000, ()),
        (120_000, INSULTS),
        (60, ["Z0XXY!", "v3xh3ad"]),
    ]
    cases += [(60, INSULTS)] * 20
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, *case)) for n, case in enumerate(cases)]
    )
    result = model.score(docs_df).drop("text").orderBy("doc_id").collect()
    assert [row.predicted for row in result] == [
        int(bool(insults)) for _, insults in cases
    ]
    assert sorted(row.doc_id for row in model.drop_toxic(docs_df).collect()) == list(
        range(21)
    )


def test_duplicate_texts_do_not_add_harmless_words_to_lexicon(model):
    terms = model.lexicon.terms.to_pylist()
    assert set(INSULTS) <= set(terms) and "harmless" not in terms


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " \n")]
    result_df = model.score(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "prediction"
        )
    )
    assert [(row.score, row.predicted) for row in result_df.collect()] == [(0.0, 0)] * 4
    assert (
        preserves_conflicting_columns(result_df)
        and model.score(create_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], [0, 0]),
        ([(1, 0)], [0, 0]),
        ([(1, 1), (1, 0)], [1, 1]),
        ([(1, 1), (2, 0)], [1, 0]),
    ],
)
def test_fits_with_few_or_no_labels(spark, labels, scores):
    docs_df = create_documents_df(
        spark, [(1, "ZOXXY!!!"), (2, "a calm and pleasant text")]
    )
    scored_df = ToxicityModel.fit(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), trees=2
    ).score(docs_df)
    assert [row.score for row in scored_df.orderBy("doc_id").collect()] == scores


def test_held_out_precision_recall_and_calibration(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives, score_sum = held_out_df.agg(
        F.sum(F.col("predicted") * F.col("toxic")),
        *map(F.sum, ["predicted", "toxic", "score"]),
    ).first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.8
    )
    assert score_sum == pytest.approx(actual_positives, rel=0.15)
