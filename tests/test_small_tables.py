"""Test reports and models on empty, tiny and degenerate tables."""

import random
from datetime import date, datetime

import pytest

from linernotes.analytics import (
    artists,
    authors,
    genres,
    labels,
    network,
    scores,
    sketches,
    texts,
)
from linernotes.errors import LinerNotesError
from linernotes.learning import assignments, linear, predictions, semantics
from linernotes.operators.quality import quality_report
from linernotes.operators.views import with_views
from tests.support.rows import assert_same_rows, to_tuples, create_warehouse

TRAINS = datetime(2015, 1, 1)
HELD_OUT = datetime(2015, 1, 5)


def create_review_warehouse(spark, *reviews, **extra_tables):
    """Create a warehouse of standard reviews from (url, pub_date, score, body) tuples."""
    return create_warehouse(
        spark,
        reviews=[(url, True, pub_date, body) for url, pub_date, _, body in reviews],
        tombstones=[
            (f"{url}-0", url, 0, "Title", score, False, False)
            for url, _, score, _ in reviews
        ],
        **extra_tables,
    )


def test_fixed_size_reports_return_all_rows_for_empty_input(spark):
    empty_tables = create_warehouse(spark)
    assert [row[3:] for row in to_tuples(quality_report(with_views(empty_tables)))] == [
        (0, True)
    ] * 28
    assert [row[2:] for row in to_tuples(scores.score_histogram(empty_tables))] == [
        (0, None, None)
    ] * 202


@pytest.mark.parametrize(
    "report",
    [
        network.collaboration_distance,
        network.artist_scenes,
        semantics.related_reviews,
        labels.similar_labels,
    ],
)
def test_report_returns_no_rows_for_empty_input(spark, report):
    assert to_tuples(report(create_warehouse(spark))) == []


def test_stock_phrases_ignores_bodies_shorter_than_ngram_size(spark):
    assert (
        to_tuples(
            sketches.stock_phrases(
                create_review_warehouse(spark, ("a", TRAINS, 5.0, "just three words"))[
                    "reviews"
                ]
            )
        )
        == []
    )


def test_autocorrelation_is_null_for_constant_scores(spark):
    tables = create_review_warehouse(
        spark,
        *((url, TRAINS, 7.1, "") for url in "abc"),
        author_review_map=[(u, "Ana") for u in "abc"],
    )
    assert_same_rows(
        authors.author_score_autocorrelation(tables, 3),
        [(1, 2, None), (2, 1, None), (3, 0, None)],
    )


def test_labels_with_equal_means_share_a_rank(spark):
    scores_by_label = {"A": [0.1, 0.2, 0.3], "B": [0.2], "C": [0.1, 0.2], "D": [0.25]}
    reviews = [
        (f"{label}{n}", TRAINS, s, "")
        for label, label_scores in scores_by_label.items()
        for n, s in enumerate(label_scores)
    ]
    tables = create_review_warehouse(
        spark,
        *reviews,
        tombstone_label_map=[(f"{url}-0", url[0]) for url, *_ in reviews],
    )
    ranks_df = labels.label_rankings(tables, min_releases=1).select(
        "label", "score_rank"
    )
    assert_same_rows(ranks_df, [("D", 1), ("A", 2), ("B", 2), ("C", 4)])


def test_finds_reissue_in_large_box_set_without_cross_joining_releases_and_artists(
    spark,
):
    ids_df = spark.range(100_000)
    tables = create_review_warehouse(
        spark,
        ("old", TRAINS, 5.0, ""),
        ("box", HELD_OUT, 5.0, ""),
        artist_review_map=[("old", "7")],
    )
    box_set_tables = {
        "artists": ids_df.selectExpr("string(id)", "'Name'", "'/artists/x/'"),
        "artist_review_map": ids_df.selectExpr("'box'", "string(id)"),
        "tombstones": ids_df.selectExpr(
            "'disc-' || id",
            "'box'",
            "int(id + 1)",
            "string(id)",
            "5D",
            "false",
            "false",
        ),
    }
    tables |= {name: tables[name].union(df) for name, df in box_set_tables.items()}
    assert to_tuples(artists.reissues_by_earlier_review(tables)) == [
        ("box-0", "Title", "old-0", TRAINS, 4)
    ]


def test_search_rejects_query_without_words(spark):
    with pytest.raises(ValueError, match="no word"):
        texts.search_reviews(create_warehouse(spark)["reviews"], ["?!"])


def test_models_fall_back_to_baseline_with_insufficient_training_data(spark):
    tables = create_review_warehouse(
        spark,
        ("a", TRAINS, 7.0, "fine"),
        ("b", HELD_OUT, 1.0, "!!!"),
        genre_review_map=[("a", "Dub")],
        author_review_map=[("a", "Ana"), ("b", "Ben")],
    )
    assert to_tuples(predictions.predict_score(tables)) == [("b", 1.0, 7.0)]
    assert to_tuples(predictions.predict_best_new_music(tables)) == [
        ("b-0", False, 0.0)
    ]
    assert to_tuples(predictions.fill_missing_genres(tables)) == [
        ("b", "untagged", "Dub")
    ]
    assert to_tuples(assignments.recommend_authors(tables)) == [("b", 1, "Ana")]


def test_single_review_yields_single_topic(spark):
    topics_df = semantics.review_topics(
        create_review_warehouse(spark, ("a", TRAINS, 7.0, "a fine record"))["reviews"]
    )
    assert to_tuples(topics_df.drop("top_words")) == [(0, 2015, 1, 1.0)]


def test_held_out_reviews_do_not_leak_into_training(spark):
    base_reviews = [
        ("a", TRAINS, 9.0, "a great one"),
        ("b", TRAINS, 2.0, "a dull one"),
        ("c", HELD_OUT, 5.0, "great"),
    ]
    baseline = dict(
        to_tuples(
            predictions.predict_score(
                create_review_warehouse(spark, *base_reviews)
            ).drop("score")
        )
    )
    extra_reviews = [
        ("d", HELD_OUT, 0.0, "great"),
        ("e", HELD_OUT, 0.0, "new words, great ones"),
    ]
    actual = dict(
        to_tuples(
            predictions.predict_score(
                create_review_warehouse(spark, *base_reviews, *extra_reviews)
            ).drop("score")
        )
    )
    assert actual["c"] == actual["d"] == pytest.approx(baseline["c"])
    assert baseline["c"] > 5.5


def test_held_out_flags_and_genres_do_not_leak_into_training(spark):
    def predict(is_standard, genre, *extra_reviews):
        held_out = [("c", is_standard, HELD_OUT, "old dub"), *extra_reviews]
        tables = create_warehouse(
            spark,
            reviews=[
                ("a", True, TRAINS, "new jazz"),
                ("b", False, TRAINS, "old dub"),
                *held_out,
            ],
            genre_review_map=[
                ("a", "Jazz"),
                ("b", "Dub"),
                *((url, genre) for url, *_ in held_out),
            ],
        )
        probabilities_df = predictions.detect_hidden_reissues(tables["reviews"]).select(
            "review_url", "reissue_probability"
        )
        return to_tuples(
            predictions.fill_missing_genres(tables)
            .join(probabilities_df, "review_url")
            .filter("review_url = 'c'")
        )

    baseline = predict(False, "Dub")
    assert baseline[0][2] == "Dub" and baseline[0][3] > 0.5
    assert_same_rows(
        predict(
            True, "Jazz", *((url, True, HELD_OUT, "old dub again") for url in "def")
        ),
        baseline,
    )


def test_solver_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_STEPS", 1)
    with pytest.raises(LinerNotesError, match="did not converge"):
        predictions.predict_score(
            create_review_warehouse(
                spark, ("a", TRAINS, 9.0, "a great one"), ("b", TRAINS, 2.0, "dull")
            )
        )


def test_score_cube_matches_expected_values(spark):
    reviews = ("a", TRAINS, 8.0, ""), ("b", datetime(2016, 1, 1), 5.0, "")
    cube_df = scores.score_cube(
        create_review_warehouse(
            spark, *reviews, genre_review_map=[("a", "Dub"), ("a", "Jazz")]
        )
    )
    a_stats = (1, 1, 8.0, 8.0, 8.0)
    b_stats = (1, 1, 5.0, 5.0, 5.0)
    by_year_genre = [
        ("year_genre", 2015, "Dub", *a_stats),
        ("year_genre", 2015, "Jazz", *a_stats),
        ("year_genre", 2016, None, *b_stats),
    ]
    by_genre = [
        ("genre", None, "Dub", *a_stats),
        ("genre", None, "Jazz", *a_stats),
        ("genre", None, None, *b_stats),
    ]
    by_year = [("year", 2015, None, *a_stats), ("year", 2016, None, *b_stats)]
    assert_same_rows(
        cube_df,
        [*by_year_genre, *by_genre, *by_year, ("all", None, None, 2, 2, 6.5, 5.0, 8.0)],
    )


def test_monthly_genre_trend_matches_expected_values(spark):
    monthly_scores = [("a", 1, 8.0), ("b", 2, 1.0), ("c", 3, 6.0)]
    reviews = [
        (url, datetime(2015, month, 9), score, "")
        for url, month, score in monthly_scores
    ]
    trend_df = genres.monthly_genre_trend(
        create_review_warehouse(
            spark, *reviews, genre_review_map=[("a", "Dub"), ("c", "Dub")]
        )
    )
    monthly_metrics = [(1, 1, 8.0, 1.0), (0, 1, 8.0, 1 / 2), (1, 2, 7.0, 2 / 3)]
    assert_same_rows(
        trend_df,
        [
            ("Dub", date(2015, month, 1), *metrics)
            for month, metrics in enumerate(monthly_metrics, 1)
        ],
    )


def test_badge_rates_match_expected_values(spark):
    releases = [(8.0, True), (8.0, False), (9.0, False), (9.5, None)]
    tombstones = [
        (f"a-{i}", "a", i, "Title", score, has_badge, None)
        for i, (score, has_badge) in enumerate(releases)
    ]
    rates_df = scores.badge_rates(
        create_warehouse(
            spark, reviews=[("a", True, TRAINS, "")], tombstones=tombstones
        )
    )
    assert_same_rows(rates_df, [(2015, "best_new_music", 3, 1, 1 / 3, 8.0, 1)])


def test_author_score_bias_matches_expected_values(spark):
    reviews = ("a", TRAINS, 9.0, ""), ("b", HELD_OUT, 7.0, ""), ("c", TRAINS, 2.0, "")
    tables = create_review_warehouse(
        spark, *reviews, author_review_map=[("a", "Ana"), ("b", "Ana"), ("b", "Ben")]
    )
    expected = [
        ("Ana", 2, 8.0, 8.0, TRAINS, HELD_OUT, 2.0),
        ("Ben", 1, 7.0, 7.0, HELD_OUT, HELD_OUT, 5.5),
    ]
    assert_same_rows(authors.author_score_bias(tables), expected)


def test_artist_mentions_match_expected_values(spark):
    tables = create_review_warehouse(
        spark,
        ("a", TRAINS, 5.0, "La la, LA! Like Olm, not like Olms."),
        ("b", TRAINS, 5.0, "Olm again"),
        artists=[
            ("1", "La La", "/artists/1/"),
            ("2", "Olm", "/artists/2/"),
            ("3", "Like", None),
        ],
        artist_review_map=[("b", "2")],
    )
    assert_same_rows(
        texts.artist_mentions(tables), [("1", "La La", 1, 2), ("2", "Olm", 1, 1)]
    )


def test_finds_related_reviews_for_duplicate_texts_with_same_artist(spark):
    duplicates = [
        (f"copy-{n}", None, 5.0, "the same words again")
        for n in range(3 * semantics.BLOCK_SIZE)
    ]
    other_reviews = [
        (f"other-{n}", None, 5.0, f"words{n % 7} unlike{n % 11} those{n % 13}")
        for n in range(2 * len(duplicates))
    ]
    tables = create_review_warehouse(
        spark,
        *duplicates,
        *other_reviews,
        artist_review_map=[(url, "hot") for url, *_ in duplicates],
    )

    related = to_tuples(semantics.related_reviews(tables))

    assert len(related) == 5 * (len(duplicates) + len(other_reviews))
    assert not any(
        url.startswith("copy") and related_url.startswith("copy")
        for url, _, related_url, _ in related
    )


def test_review_topics_recovers_synthetic_topics_by_year(spark):
    rng = random.Random(2)
    topic_words_by_year = {
        2001: "riff fuzz amp solo drums".split(),
        2002: "synth club kick rave loop".split(),
    }
    reviews = [
        (
            f"{year}-{n}",
            datetime(year, 1, 1),
            5.0,
            " ".join(["the", "record", *rng.sample(words, 4)]),
        )
        for year, words in topic_words_by_year.items()
        for n in range(30)
    ]
    actual = to_tuples(
        semantics.review_topics(
            create_review_warehouse(spark, *reviews)["reviews"],
            topics=2,
            words_per_topic=5,
        )
    )
    assert_same_rows(
        [(sorted(words.split()), *rest) for _, words, *rest in actual],
        [(sorted(words), year, 30, 1.0) for year, words in topic_words_by_year.items()],
    )
