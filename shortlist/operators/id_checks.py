"""Detect misspelled ids that cause traffic to be dropped and overlong ids that can fail a run."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.text import too_long
from shortlist.operators.activity import (
    MEASURES,
    event_counts,
    flag_active,
    valid_advertiser_ids,
)
from shortlist.operators.joins import skew_safe_join
from shortlist.operators.models import model_scores, rank_by_model, score_by_model
from shortlist.operators.parsing import with_columns_evaluated_once
from shortlist.schemas import LIST_SIZE, PRODUCT_KEY
from shortlist.sources.scratch import materialize


def _normalize_advertiser_id() -> Column:
    """Trim the advertiser id and convert its ASCII letters to upper case."""
    return F.translate(F.trim("advertiser_id"), ascii_lowercase, ascii_uppercase).alias(
        "spelling"
    )


def find_misspelled_advertisers(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Find unlisted ids in the logs that match a listed id except for case or surrounding spaces.

    Each row has the matching ``listed_id`` (the smallest if several match) and the event counts
    that the mismatch excludes from the models.
    """
    counts = flag_active(event_counts(["advertiser_id"], ads, views), advertisers)
    normalized = counts.filter(~F.col("is_active")).select(
        "*", _normalize_advertiser_id()
    )
    unlisted = with_columns_evaluated_once(normalized, "spelling")
    by_normalized_id = valid_advertiser_ids(advertisers).groupBy(
        _normalize_advertiser_id()
    )
    listed = by_normalized_id.agg(F.min("advertiser_id").alias("listed_id"))
    matched = skew_safe_join(unlisted, listed, ["spelling"], costly=True)
    return matched.select("advertiser_id", "listed_id", *MEASURES)


def find_overlong_id_candidates(counts: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Find each model's candidate products with an id that exceeds the store's length limit.

    ``last_listed_score`` is the lowest score in the advertiser's list. ``fails_run`` is true if
    the product is in that list, in which case a run stores nothing.
    """
    counts = materialize(counts, "product-counts")
    list_key = ["advertiser_id", "model"]
    # Sorting by this key in ascending order reproduces the ranking order.
    sort_key = F.struct((-F.col("score")).alias("shortfall"), "product_id")
    by_list = rank_by_model(counts, model_scores(), k).groupBy(list_key)
    cutoffs = by_list.agg(
        F.min("score").alias("last_listed_score"), F.max(sort_key).alias("end")
    )
    candidates = score_by_model(counts.filter(too_long(*PRODUCT_KEY)), model_scores())
    return skew_safe_join(candidates, cutoffs, list_key).select(
        *PRODUCT_KEY,
        "model",
        "score",
        "last_listed_score",
        (sort_key <= F.col("end")).alias("fails_run"),
    )
