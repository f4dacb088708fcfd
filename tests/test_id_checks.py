"""Tests for detecting IDs that cause dropped events or failed runs, using hand-calculated cases."""

from shortlist.operators.activity import product_counts
from shortlist.operators.id_checks import (
    find_misspelled_advertisers,
    find_overlong_id_candidates,
)
from tests.building import make_row_counts, create_df, collect_row_counts


def test_reports_only_unmatched_ids_that_match_after_normalization(spark):
    advertisers_df = create_df(
        spark, "advertiser_ids", [("AB",), ("AB",), ("Ab",), ("cd ",), (None,)]
    )
    logged_ids = ["AB", "Ab", "ab", "ab", " AB", "CD", "A B", "EF", "", None]
    ads_df = create_df(
        spark,
        "ads_views",
        [(advertiser_id, "p", "click", None) for advertiser_id in logged_ids],
    )
    views_df = create_df(
        spark, "product_views", [("ab", "p", None), ("ab", None, None)]
    )
    assert collect_row_counts(
        find_misspelled_advertisers(ads_df, views_df, advertisers_df)
    ) == make_row_counts(
        ("ab", "AB", 2, 2, 1), (" AB", "AB", 1, 1, 0), ("CD", "cd ", 1, 1, 0)
    )


def test_overlong_product_id_fails_run_only_when_in_top_k(spark):
    tie_winner_id = "a" * 21
    tie_loser_id = "z" * 21
    low_score_id = "b" * 21
    view_counts = {
        "best": 3,
        tie_winner_id: 2,
        "m": 2,
        tie_loser_id: 2,
        low_score_id: 1,
    }
    view_rows = [
        ("A", product, None)
        for product, views in view_counts.items()
        for _ in range(views)
    ]
    candidates_df = find_overlong_id_candidates(
        product_counts(views=create_df(spark, "product_views", view_rows)), k=2
    )
    assert collect_row_counts(
        candidates_df, "product_id", "score", "last_listed_score", "fails_run"
    ) == make_row_counts(
        (tie_winner_id, 2.0, 2.0, True),
        (tie_loser_id, 2.0, 2.0, False),
        (low_score_id, 1.0, 2.0, False),
    )
