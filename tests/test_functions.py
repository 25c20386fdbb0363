"""Test the column functions on hand-picked values."""

import sys
from datetime import datetime

from pyspark.sql.functions import col, explode, lit

from linernotes.functions import keys, text, times
from linernotes.operators import fields
from linernotes.site_profile import SiteProfile


def assert_function_results(spark, function, cases, input_type="string"):
    inputs = lit([value for value, _ in cases]).cast(f"array<{input_type}>")
    input_df = spark.range(1, numPartitions=1).select(explode(inputs))
    assert [row[0] for row in input_df.select(function(col("col"))).collect()] == [
        expected for _, expected in cases
    ]


def test_strip_text_matches_python_whitespace_definition(spark):
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert_function_results(
        spark,
        text.strip_text,
        [
            (f"{spaces}a  b{spaces}", "a  b"),
            (spaces, ""),
            ("\u200ba\ufeff", "\u200ba\ufeff"),
        ],
    )


def test_clean_paragraph(spark):
    assert_function_results(
        spark,
        text.clean_paragraph,
        [("\xa0“It’s\xa0‘so’” – … ", "\"It's 'so'\" – …"), (None, None)],
    )


def test_paragraph_count(spark):
    assert_function_results(
        spark,
        text.paragraph_count,
        [("", 1), ("x\ny", 1), ("x\n\n\ny", 2), ("x\n\n\n\ny", 3)],
    )


def test_words_are_tokenized_before_lowercasing(spark):
    cases = [
        ("It's  2 É-é_x² 𝒳٢", ["it", "s", "2", "é", "é", "x", "𝒳٢"]),
        ("İz ΟΔΟΣ.Α", ["i\u0307z", "οδος", "α"]),
        ("…", []),
        (None, None),
    ]
    assert_function_results(spark, text.words, cases)
    assert_function_results(
        spark,
        text.word_count,
        [(value, None if words is None else len(words)) for value, words in cases],
    )


def test_decimal_text(spark):
    tenths = [(n / 10, str(n / 10)) for n in range(101)]
    assert_function_results(
        spark,
        text.decimal_text,
        [*tenths, (-1.0, "-1.0"), (1e7, "10000000.0"), (1e-4, "0.0001")],
        "double",
    )


def test_comma_list(spark):
    cases = [
        (["a", None, "a"], "a, a"),
        ([""], ""),
        (["", ""], ", "),
        ([None], None),
        ([], None),
    ]
    assert_function_results(spark, text.comma_list, cases, "array<string>")


def test_artist_id(spark):
    name = lit("Various ARTISTS")
    urls = ["/artists/123-abc/", "/artists/star-trail//", "/artists/tst/", None]
    expected_ids = ["123-abc", "-trail", "", "various-various-artists"]
    assert_function_results(
        spark, lambda url: keys.artist_id(name, url), list(zip(urls, expected_ids))
    )
    prefix_profile = SiteProfile(artist_id_style="prefix")
    assert_function_results(
        spark,
        lambda url: keys.artist_id(name, url, prefix_profile),
        list(zip(urls, ["123-abc", "star-trail", "tst"])),
    )


def test_review_url_round_trips_through_tombstone_id(spark):
    round_trip_cases = [(url, url) for url in ("/a-1", "", "\n")]
    assert_function_results(
        spark,
        lambda url: keys.tombstone_owner(keys.tombstone_id(url, lit(12))),
        round_trip_cases,
    )
    assert_function_results(
        spark, keys.tombstone_owner, [("/a/-x", None), ("/a/-1\n", None)]
    )


def test_archive_key(spark):
    assert_function_results(
        spark,
        keys.archive_key,
        [("/reviews/albums/x/", "reviews__albums__x"), ("_/A b", "A b"), ("/", "")],
    )


def test_parse_iso_time(spark):
    invalid_values = [
        "2021",
        "2021-02-30",
        "2021-01-01T24:00",
        "2021-01-01T05:00+01:00",
        "2021-1-1",
        "2021-01-01\n",
    ]
    valid_cases = [
        ("2021-03-14 02:30", datetime(2021, 3, 14, 2, 30)),
        ("1999-01-01", datetime(1999, 1, 1)),
    ]
    assert_function_results(
        spark,
        times.parse_iso_time,
        [*valid_cases, *((value, None) for value in invalid_values)],
    )


def test_extract_score(spark):
    invalid_values = ["8.1d", "NaN", "1e1", "-0.1", "7.", "8,4", ""]
    assert_function_results(
        spark,
        fields.extract_score,
        [("7", 7.0), ("08.45", 8.45), *((value, None) for value in invalid_values)],
    )


def test_extract_release_years(spark):
    cases = [
        ("• ", None),
        ("•\xa01971 / 2011", [1971, 2011]),
        ("2011/2011", [2011]),
        ("March\u20033 2011", [2011]),
        ("2011/", [2011, None]),
        ("TBA", [None]),
        ("x2011", [None]),
        (None, [None]),
    ]
    assert_function_results(spark, fields.extract_release_years, cases)
