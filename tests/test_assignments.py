"""Test that top-k author recommendations are exact without scoring every review-author pair."""

from datetime import datetime

from linernotes.learning.assignments import recommend_authors
from tests.support.plans import task_totals
from tests.support.rows import assert_same_rows, to_tuples, create_warehouse

TRAINS = datetime(2015, 1, 1)
HELD_OUT = datetime(2015, 1, 5)


def create_authored_warehouse(spark, reviews):
    """Create a warehouse from (url, pub_date, author, artists) tuples."""
    return create_warehouse(
        spark,
        reviews=[(url, True, pub_date, "") for url, pub_date, _, _ in reviews],
        author_review_map=[(url, author) for url, _, author, _ in reviews],
        artist_review_map=[
            (url, artist) for url, _, _, artists in reviews for artist in artists
        ],
    )


def test_skewed_artist_does_not_cause_quadratic_shuffle(spark):
    count = 1000
    training_reviews = [
        (f"old-{n}", TRAINS, f"author-{n:04d}", ["various", f"guest-{n}"])
        for n in range(count)
    ]
    holdout_reviews = [
        (f"new-{n}", HELD_OUT, "unseen", ["various", f"guest-{n}"])
        for n in range(2, count)
    ]

    with task_totals(spark) as totals:
        actual = to_tuples(
            recommend_authors(
                create_authored_warehouse(spark, training_reviews + holdout_reviews)
            )
        )

    expected_ranks = [
        (n, rank, author)
        for n in range(2, count)
        for rank, author in enumerate((n, 0, 1), 1)
    ]
    assert_same_rows(
        actual,
        [
            (f"new-{n}", rank, f"author-{author:04d}")
            for n, rank, author in expected_ranks
        ],
    )
    assert 0 < totals["shuffled_rows"] < count * count / 5


def test_author_with_highest_total_ranks_first_without_leading_any_artist(spark):
    author_artist_pairs = [
        (f"{artist}-{n:02d}", artist) for artist in "ab" for n in range(20)
    ] * 3
    author_artist_pairs += [("both", "a"), ("both", "b")] * 2
    training_reviews = [
        (str(n), TRAINS, author, [artist])
        for n, (author, artist) in enumerate(author_artist_pairs)
    ]
    prolific_author_reviews = [
        (f"other-{n}", TRAINS, f"busy-{n % 20}", []) for n in range(100)
    ]
    actual_df = recommend_authors(
        create_authored_warehouse(
            spark,
            [
                *training_reviews,
                *prolific_author_reviews,
                ("new", HELD_OUT, "unseen", ["a", "b"]),
            ],
        )
    )
    assert_same_rows(
        actual_df, [("new", 1, "both"), ("new", 2, "a-00"), ("new", 3, "a-01")]
    )
