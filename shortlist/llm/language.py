"""Language identification using TF-IDF over character n-grams.

Document frequencies are computed over all labelled texts. Weights are trained on a bounded
sample: in each epoch, several tasks start from the same state and train on their own shards, and
their updates are averaged. Part of the sample is held out for probability calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import matrix_to_list_array, iter_strings
from shortlist.llm.char_grams import NUM_BUCKETS, GramClassifier, count_ngrams, tf_idf
from shortlist.llm.columns import pack_columns, text_or_empty, unpack_columns
from shortlist.llm.ftrl import Ftrl, fit_temperature
from shortlist.llm.sampling import bounded_sample, lookup_by_label
from shortlist.sources.scratch import materialized

SAMPLE_PER_LANGUAGE = 3_000

_NUM_LEARNERS = 8
_CALIBRATION_MODULUS = 8
# Augment each sampled text with excerpts of these lengths so the model also handles short texts.
_EXCERPT_CHARS = (12, 30, 100)
_SPARSE_SCHEMA = "slot long, value double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier."""

    classifier: GramClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_per_language: int = SAMPLE_PER_LANGUAGE,
        epochs: int = 2,
        learner: Ftrl = Ftrl(),
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Train on rows that have a language label and at least one letter in their text.

        Weights are trained on at most ``sample_per_language`` texts per language, sampled by a
        seeded hash of the id and text length. Rows are not deduplicated. A model fitted on no
        rows classifies every text as undetermined.
        """
        text = text_or_empty(text_col)
        labelled = docs.select(
            F.xxhash64(F.lit(seed), F.col(id_col), F.octet_length(text)).alias("draw"),
            text.alias("text"),
            F.col(lang_col).cast("string").alias("lang"),
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        sample = bounded_sample(
            labelled, F.col("draw"), F.col("lang"), sample_per_language, seed
        )
        languages = sorted(sample.chosen)
        idf = _inverse_document_frequency(labelled, sum(sample.available.values()))
        state = np.zeros((NUM_BUCKETS, 2, len(languages)), np.float32)
        if not languages:
            return cls(GramClassifier.of(languages, idf, learner.weights(state)))

        label = lookup_by_label(
            F.col("lang"), {name: index for index, name in enumerate(languages)}
        )
        with materialized(
            sample.rows.withColumn("label", label), "language-sample"
        ) as examples:
            # Never hold out a language's first text, so even the rarest has training data.
            min_hash = lookup_by_label(
                F.col("label"), dict(examples.groupBy("label").min("draw").collect())
            )
            is_holdout = (F.xxhash64("text") % _CALIBRATION_MODULUS == 0) & (
                F.col("draw") > min_hash
            )
            train_examples = examples.filter(~is_holdout)
            for epoch in range(epochs):
                state += _compute_mean_update(
                    train_examples, idf, learner, state, (seed, epoch)
                )
            uncalibrated = GramClassifier.of(languages, idf, learner.weights(state))
            return cls(
                replace(
                    uncalibrated,
                    temperature=_calibrate_temperature(
                        uncalibrated, examples.filter(is_holdout)
                    ),
                )
            )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Uses the full text and no other column, without a shuffle. Texts that are null or have no
        letters get ``und`` with a score of 0. Ties are broken alphabetically by language. All rows
        are preserved, and existing columns with the output names are overwritten.
        """
        classifier = self.classifier

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            result_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])
            return pa.array(
                [classifier.guess(text) for text in iter_strings(texts)], result_type
            )

        packed = pack_columns(docs, guess=predict_language(text_or_empty(text_col)))
        return unpack_columns(
            packed, {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")}
        )


def _inverse_document_frequency(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_frequencies = np.zeros(NUM_BUCKETS, np.int32)
        for batch in batches:
            for text in iter_strings(batch["text"]):
                doc_frequencies[count_ngrams(text)[0]] += 1
        yield _to_sparse_batch(doc_frequencies)

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, _SPARSE_SCHEMA
    )
    return (
        1 + np.log((1 + num_docs) / (1 + _summed(partial_counts, NUM_BUCKETS)))
    ).astype(np.float32)


def _compute_mean_update(
    examples: DataFrame,
    idf: np.ndarray,
    learner: Ftrl,
    state: np.ndarray,
    seed: tuple[int, int],
) -> np.ndarray:
    """Return the update to ``state`` from one epoch over ``examples``, averaged across shards."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "text", "label")]
        )
        local_state = state.copy()
        rng = np.random.default_rng(seed)
        for text, label in zip(iter_strings(shard["text"]), shard["label"].to_pylist()):
            starts = {
                length: rng.integers(max(1, len(text) - length))
                for length in _EXCERPT_CHARS
            }
            for excerpt in (
                *(text[start : start + length] for length, start in starts.items()),
                text,
            ):
                learner.learn(local_state, *tf_idf(excerpt, idf), label)
        return pa.Table.from_batches([_to_sparse_batch((local_state - state).ravel())])

    shard_id = F.pmod("draw", F.lit(_NUM_LEARNERS)).alias("learner")
    shards = examples.select("draw", "text", "label", shard_id).groupBy("learner")
    return (
        _summed(shards.applyInArrow(train_shard, _SPARSE_SCHEMA), state.size).reshape(
            state.shape
        )
        / _NUM_LEARNERS
    )


def _calibrate_temperature(classifier: GramClassifier, examples: DataFrame) -> float:
    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.array([classifier.logits(text) for text in iter_strings(texts)])
        )

    scored = examples.select(compute_logits("text").alias("logits"), "label").toArrow()
    return fit_temperature(
        np.array(scored["logits"].to_pylist()), scored["label"].to_numpy()
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"slot": indices, "value": vector[indices].astype(np.float64)}
    )


def _summed(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task sparse vectors, collecting at most ``length`` rows to the driver."""
    sums = vectors.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["value"].to_numpy(), length)
