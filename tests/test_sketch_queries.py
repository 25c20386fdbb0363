"""Test that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from linernotes.queries import reports
from tests.support.plain_crawl import group_by
from tests.support.rows import to_tuples

BODY_WORDS_SQL = r"""
    SELECT year(pub_date), regexp_extract_all(body, '[\p{L}\p{Nd}]+')
    FROM (SELECT DISTINCT * FROM reviews WHERE body IS NOT NULL)"""


def test_approx_distinct_artists_within_error_bound(spark, data_dir, duck):
    artist_credits = duck.execute("""SELECT genre, year(pub_date), review_url, artist_id
           FROM reviews JOIN genre_review_map USING (review_url) JOIN artist_review_map USING (review_url)
           WHERE pub_date IS NOT NULL AND genre IS NOT NULL""").fetchall()
    credits_by_genre = group_by(artist_credits, lambda row: row[0])

    rows = to_tuples(reports.approx_distinct_artists(spark, data_dir))

    assert sorted(row[:2] for row in rows) == sorted(
        {row[:2] for row in artist_credits}
    )
    for genre, year, review_count, *estimates in rows:
        yearly_credits = [row for row in credits_by_genre[genre] if row[1] == year]
        cumulative_credits = [row for row in credits_by_genre[genre] if row[1] <= year]
        assert review_count == len({row[2] for row in yearly_credits})
        for estimate, period_credits in zip(
            estimates, (yearly_credits, cumulative_credits)
        ):
            exact_count = len({row[3] for row in period_credits})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_length_quantiles_within_error_bound(spark, data_dir, duck):
    bodies_by_year = group_by(
        (row for row in duck.execute(BODY_WORDS_SQL).fetchall() if row[0]),
        lambda row: row[0],
    )

    rows = sorted(to_tuples(reports.approx_length_quantiles(spark, data_dir)))

    assert [row[:2] for row in rows] == [
        (year, pct)
        for year in sorted(bodies_by_year)
        for pct in (5, 25, 50, 75, 95, 99)
    ]
    for year, pct, count, length in rows:
        lengths = sorted(len(words) for _, words in bodies_by_year[year])
        ranks = range(
            bisect_left(lengths, length) + 1, bisect_right(lengths, length) + 1
        )
        assert count == len(lengths)
        assert any(abs(rank - count * pct / 100) <= count / 200 + 1 for rank in ranks)


def test_approx_stock_phrases_within_error_bound(spark, data_dir, duck):
    bodies = [words for _, words in duck.execute(BODY_WORDS_SQL).fetchall()]
    exact_counts = Counter(
        " ".join(words[n : n + 4]).lower()
        for words in bodies
        for n in range(len(words) - 3)
    )

    estimates = dict(to_tuples(reports.approx_stock_phrases(spark, data_dir)))

    total = exact_counts.total()
    assert (
        estimates.keys()
        >= {phrase for phrase, count in exact_counts.items() if count >= total / 2000}
        != set()
    )
    for phrase, estimate in estimates.items():
        assert exact_counts[phrase] >= total / 2500
        assert abs(estimate - exact_counts[phrase]) <= total / 10000
