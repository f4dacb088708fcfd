"""Tests that language ID learns sparse weights and calibrated probabilities from labels alone."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.ftrl import Ftrl, fit_temperature, softmax
from shortlist.llm.language import LanguageModel
from shortlist.llm.sampling import bounded_sample
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

LAYOUT = "doc_id long, text string, lang string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"soft": "aeioulmnrs", "hard": "aeiouktpzs", "other": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = ["soft", "hard"] * 100 + ["other"] * 3
    rows = [(n, prose(rng, 30, ALPHABETS[lang]), lang) for n, lang in enumerate(labels)]
    rows += [(900, None, "ghost"), (901, "123", "ghost"), (902, "words", None)]
    rows.append((None, "lena", "soft"))
    return LanguageModel.fit(
        with_conflicting_columns(create_df(spark, rows + rows[:5], LAYOUT))
    )


def test_identifies_unseen_texts_of_any_length(spark, model):
    rng = random.Random(1)
    cases = [(lang, num_words) for lang in ALPHABETS for num_words in (4, 50, 120_000)]
    rows = [
        *enumerate(
            prose(rng, num_words, ALPHABETS[lang]).upper() for lang, num_words in cases
        )
    ]
    predictions = (
        model.identify(create_documents_df(spark, rows))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(1 / 3 < row.score <= 1 for row in predictions)


def test_end_of_long_text_affects_prediction(spark, model):
    rng = random.Random(2)
    text = prose(rng, 300, ALPHABETS["soft"]) + " " * 600_000
    text += prose(rng, 20_000, ALPHABETS["hard"])
    assert (
        model.identify(create_documents_df(spark, [(0, text)])).first().lang_pred
        == "hard"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " 12 ?! ²Ⅷ 😀")]
    result_df = model.identify(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "lang_pred")
    )
    assert [(row.lang_pred, row.score) for row in result_df.collect()] == [
        ("und", 0.0)
    ] * 4
    assert preserves_conflicting_columns(
        result_df
    ) and model.classifier.languages == sorted(ALPHABETS)


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([(1, "solo", "xx")], ("xx", 1.0))]
)
def test_fits_with_zero_or_one_language(spark, rows, guess):
    model = LanguageModel.fit(create_df(spark, rows, LAYOUT))
    assert (
        model.identify(create_documents_df(spark, [(0, "anything")])).first()[2:]
        == guess
    )
    assert model.identify(create_documents_df(spark, [])).isEmpty()


def test_l1_penalty_zeroes_uninformative_feature_weights():
    learner, state = Ftrl(l1=3.0), np.zeros((3, 2, 2))
    for step in range(200):
        learner.learn(state, np.array([step % 2, 2]), np.ones(2), step % 2)
    weights = learner.weights(state)
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions):
        df = spark.range(0, 5000, 1, num_partitions).withColumn(
            "rare", F.col("id") < 30
        )
        sample = bounded_sample(df, F.col("id"), F.col("rare"), 100, seed=0)
        assert (
            sample.chosen == {False: 100, True: 30} and sample.available[False] == 4970
        )
        return sorted(sample.rows.collect())

    assert len(baseline := collect_sample(2)) == 130 and baseline == collect_sample(7)


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    row_count, accuracy, confidence = held_out_df.agg(
        F.count("*"), F.avg(is_correct), F.avg("score")
    ).first()
    assert row_count > 200 and accuracy >= 0.98 and abs(confidence - accuracy) < 0.03
