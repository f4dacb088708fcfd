"""Generalized linear models that learn a correction to a heuristic baseline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.sources.scratch import cached

# Precision of a normal prior on the coefficients. It regularizes fits on small datasets and has
# little effect on large ones.
PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class LinearPredictor:
    """A model represented as a column expression, so scoring needs no UDF."""

    value: Column
    examples: int

    @property
    def report(self) -> dict[str, int | bool]:
        """Whether the model was fitted, and the number of training examples."""
        return {"fitted": self.examples > 0, "training_examples": self.examples}


def fit_linear_predictor(
    examples: DataFrame,
    count_col: str,
    baseline: Column,
    features: Sequence[Column],
    trials: str | None = None,
    hindsight: Column | float = 0.0,
) -> LinearPredictor:
    """Fit ``baseline + intercept + weights . features``, with no minimum sample size.

    Without ``trials``, the predictor is the log of the expected ``count_col`` (Poisson regression).
    With ``trials``, it is the log odds of an event per trial (logistic regression on counts). It
    falls back to the baseline only when there are no examples.

    ``hindsight`` is an offset added to the baseline during training only. It controls for known
    effects in the training data that are not expected to recur.
    """
    weight = F.col(trials) if trials else F.lit(1)
    training_df = examples.filter(weight > 0).select(
        _training_columns(
            F.col(count_col) / weight, weight, baseline + hindsight, features
        )
    )
    # Two pseudo-observations that match the baseline on average keep the intercept finite, even if
    # there are no events or every trial is an event.
    pseudo_label = (F.col("id") + 0.5) / (2 if trials else 1)
    pseudo_observations = examples.sparkSession.range(2, numPartitions=1).select(
        _training_columns(
            pseudo_label, F.lit(1), F.lit(0.0), [F.lit(0.0)] * len(features)
        )
    )
    with cached(training_df):
        num_rows, num_events, num_trials = training_df.agg(
            F.count("*"), F.sum(F.col("label") * F.col("weight")), F.sum("weight")
        ).first()
        if not num_rows:
            return LinearPredictor(baseline, 0)
        model = GeneralizedLinearRegression(
            family="binomial" if trials else "poisson",
            weightCol="weight",
            offsetCol="offset",
            regParam=PRIOR_PRECISION
            / (
                1 + (min(num_events, num_trials - num_events) if trials else num_events)
            ),
            tol=1e-4,
        ).fit(training_df.unionByName(pseudo_observations))
    terms = (
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    )
    return LinearPredictor(sum(terms, baseline + model.intercept), num_rows)


def _training_columns(
    label: Column, weight: Column, offset: Column, features: Sequence[Column]
) -> list[Column]:
    return [
        label.alias("label"),
        weight.cast("double").alias("weight"),
        offset.alias("offset"),
        array_to_vector(F.array(*features)).alias("features"),
    ]
