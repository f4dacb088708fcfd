"""Toxicity scoring with gradient-boosted trees and isotonic calibration.

The feature lexicon is learned from the labels, so it works for any language. Applying a lexicon
to its own training texts would leak the labels, so features are computed out of fold: each fold
uses a lexicon learned from the other folds. The trees are therefore trained on features that
match what they will see at inference time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortlist.llm.batches import matrix_to_list_array
from shortlist.llm.columns import pack_columns, text_or_empty, unpack_columns
from shortlist.llm.sampling import bounded_sample, lookup_by_label
from shortlist.llm.toxicity_features import (
    SCORE_TIERS,
    Lexicon,
    dense_features,
    count_terms,
)
from shortlist.sources.scratch import materialized

SAMPLE_PER_LABEL = 8_000
LEXICON_TERMS = 20_000
THRESHOLD = 0.5

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# During calibration, all training examples combined weigh as much as this many holdout examples.
_SEEN_WORTH = 5
# Cap term frequency so that repetition within a single text cannot dominate a term's score.
_MAX_TERM_COUNT_PER_TEXT = 3
_EXAMPLES_PER_TASK = 50_000
# Density features are mostly zero, so many bins are needed to resolve the nonzero values.
_GBT_PARAMS = {
    "maxDepth": 3,
    "maxBins": 256,
    "stepSize": 0.3,
    "minWeightFractionPerNode": 0.002,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated GBT classifier. Both are None unless trained on both classes."""

    lexicon: Lexicon | None
    scorer: PipelineModel | None
    toxic_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_per_label: int = SAMPLE_PER_LABEL,
        lexicon_terms: int = LEXICON_TERMS,
        trees: int = 12,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Fit the model on the documents whose id is labelled 0 or 1 in ``labels``.

        At most ``sample_per_label`` ids per label are sampled using a seeded hash, and the lexicon
        has at most ``lexicon_terms`` entries. Duplicates and near duplicates count once. An id
        with both labels is treated as toxic; null ids and other labels are ignored. If only one
        label occurs, every text gets that label as its score. With no labels, every score is 0.
        """
        texts = docs.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        label = F.col(label_col).try_cast("int")
        valid_labels = (
            labels.select(F.col(id_col).alias("id"), label.alias("label"))
            .filter(F.col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.max("label").alias("label"))
            .join(texts.select("id"), "id", "left_semi")
        )
        with materialized(valid_labels, "toxicity-labels") as labels_df:
            sample = bounded_sample(
                labels_df, F.col("id"), F.col("label"), sample_per_label, seed
            )
            toxic_share = sample.available.get(1, 0) / max(
                1, sum(sample.available.values())
            )
            if len(sample.chosen) < 2:
                return cls(None, None, toxic_share)

            # The sample size is bounded, so broadcast it to avoid shuffling the corpus.
            deduplicated = _deduplicate_by_minhash(
                texts.join(F.broadcast(sample.rows), "id")
            )
            class_weights = {
                class_id: sample.available[class_id] / n
                for class_id, n in sample.chosen.items()
            }
            num_partitions = -(-sum(sample.chosen.values()) // _EXAMPLES_PER_TASK)
            with materialized(deduplicated, "toxicity-examples") as examples:
                *fold_lexicons, lexicon = _build_lexicons(examples, lexicon_terms)
                features = _extract_features(examples, fold_lexicons).repartition(
                    num_partitions
                )
                with materialized(
                    features.sortWithinPartitions("family"), "features"
                ) as df:
                    return cls(
                        lexicon,
                        _fit_scorer(df, class_weights, trees, seed),
                        toxic_share,
                    )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the toxicity probability as ``score`` and the 0/1 prediction as ``predicted``.

        Scoring uses only the text, without truncation, and needs no shuffle. Null text is scored
        as empty text, whose features are all zero. A score of exactly 0.5 predicts 1. All rows are
        returned, and existing ``score`` and ``predicted`` columns are overwritten.
        """
        results = {
            "score": F.col("score"),
            "predicted": (F.col("score") >= THRESHOLD).cast("int"),
        }
        return unpack_columns(self._scored(docs, text_col), results)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, unchanged."""
        return unpack_columns(
            self._scored(docs, text_col).filter(F.col("score") < threshold), {}
        )

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        if self.scorer is None:
            return pack_columns(docs, score=F.lit(self.toxic_share))
        lexicon = self.lexicon

        @F.arrow_udf("array<double>")
        def featurize(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(dense_features(texts, lexicon))

        features = array_to_vector(featurize(text_or_empty(text_col)))
        return self.scorer.transform(pack_columns(docs, features=features))


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, which near duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic text would enter the lexicon.
    """
    hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    return (
        examples.withColumn("words", F.split("text", " "))
        .groupBy(F.array_min(hashes).alias("family"), "label")
        .agg(F.min(F.struct("text", F.size("words").alias("length"))).alias("member"))
        .select(
            "family",
            "label",
            "member.*",
            F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )


def _build_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in count_terms(batch["text"]):
                metadata = {
                    name: batch[name].take(counts["row"]) for name in ("fold", "label")
                }
                labelled = pa.table(
                    {"term": counts["term"], "uses": counts["uses"], **metadata}
                )
                yield from labelled.to_batches()

    word_counts = examples.groupBy("fold", "label").sum("length").collect()
    term_counts = examples.mapInArrow(
        count_batch_terms, "term string, uses long, fold long, label int"
    )
    strengths = [
        _term_score(holdout_fold, word_counts) for holdout_fold in range(_NUM_FOLDS + 1)
    ]
    rank = F.row_number().over(
        Window.partitionBy("lexicon").orderBy(F.desc("strength"), "term")
    )
    terms = (
        term_counts.groupBy("term")
        .agg(F.array(*strengths).alias("strengths"))
        .select("term", F.posexplode("strengths").alias("lexicon", "strength"))
        .filter(F.col("strength") >= SCORE_TIERS[0])
        .withColumn("place", rank)
        .filter(F.col("place") <= max_terms)
        .toArrow()
    )
    tables = (
        terms.filter(pc.field("lexicon") == index) for index in range(len(strengths))
    )
    return [
        Lexicon(table["term"].combine_chunks(), table["strength"].to_numpy())
        for table in tables
    ]


def _term_score(holdout_fold: int, word_counts: list[tuple[int, int, int]]) -> Column:
    """Compute the log ratio of a term's toxic to clean frequency, minus two standard errors."""

    def is_training_row(label: int) -> Column:
        return (F.col("label") == label) & (F.col("fold") != holdout_fold)

    clean, toxic = (
        F.sum(
            F.when(
                is_training_row(label), F.least("uses", F.lit(_MAX_TERM_COUNT_PER_TEXT))
            ).otherwise(0)
        )
        + 0.5
        for label in (0, 1)
    )
    clean_words, toxic_words = (
        1
        + sum(
            length
            for fold, label, length in word_counts
            if label == class_id and fold != holdout_fold
        )
        for class_id in (0, 1)
    )
    log_ratio = F.log(toxic / clean * (clean_words / toxic_words))
    return F.when(
        toxic > _MAX_TERM_COUNT_PER_TEXT + 1,
        log_ratio - 2 * F.sqrt(1 / toxic + 1 / clean),
    )


def _extract_features(examples: DataFrame, fold_lexicons: list[Lexicon]) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in np.unique(batch["fold"]):
                rows = batch.filter(pc.equal(batch["fold"], fold))
                features = matrix_to_list_array(
                    dense_features(rows["text"], fold_lexicons[fold])
                )
                yield rows.select(["family", "label", "fold"]).append_column(
                    "features", features
                )

    schema = "family long, label int, fold long, features array<double>"
    return examples.mapInArrow(featurize, schema)


def _fit_scorer(
    df: DataFrame, class_weights: dict[int, float], trees: int, seed: int
) -> PipelineModel:
    """Train the GBT with one fold held out, then calibrate on it at the original class balance."""
    df = df.withColumn("features", array_to_vector("features"))
    # Always train on the first example of each label, so the training set has both classes.
    min_family = lookup_by_label(
        F.col("label"), dict(df.groupBy("label").min("family").collect())
    )
    is_holdout = (F.col("fold") == _CALIBRATION_FOLD) & (F.col("family") > min_family)
    train_df = df.filter(~is_holdout)
    gbt_model = GBTClassifier(maxIter=trees, seed=seed, **_GBT_PARAMS).fit(train_df)

    split_weight = F.when(is_holdout, 1.0).otherwise(_SEEN_WORTH / train_df.count())
    weight = split_weight * lookup_by_label(F.col("label"), class_weights)
    margins = gbt_model.transform(df).withColumn("weight", weight)
    calibrator = IsotonicRegression(
        featuresCol="rawPrediction",
        featureIndex=1,
        weightCol="weight",
        predictionCol="score",
    ).fit(margins)
    return PipelineModel([gbt_model, calibrator])
