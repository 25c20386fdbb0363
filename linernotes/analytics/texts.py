"""Text analytics on review bodies. Every report reads the full text and tokenizes it in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from linernotes.analytics.facts import genre_sets, linked_artists, review_texts
from linernotes.functions.text import words
from linernotes.operators.partitioning import skew_join, top_n_per_group
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage

BM25_K1 = 1.2
BM25_B = 0.75


def artist_mentions(tables: Tables) -> DataFrame:
    """Count mentions of each linked artist's name in reviews that do not credit them.

    The set of names grows with the data, so it is joined rather than broadcast. Each body is first filtered
    to tokens that occur in some name. Each token that starts a name then generates one candidate phrase
    per distinct length of those names, regardless of how many names start with it.
    """
    names = stage(
        linked_artists(tables)
        .withColumn("words", words("name"))
        .filter("array_size(words) > 0")
    )
    vocabulary = (
        names.selectExpr(
            "posexplode(words) AS (position, word)", "array_size(words) AS length"
        )
        .groupBy("word")
        .agg(expr("collect_set(if(position = 0, length, NULL)) AS lengths"))
    )
    tokens = review_texts(tables["reviews"]).select(
        "review_url", posexplode(words("body")).alias("position", "word")
    )
    matched_tokens = (
        skew_join(tokens, vocabulary, "word")
        .groupBy("review_url")
        .agg(
            sort_array(collect_list(struct("position", "word", "lengths"))).alias(
                "kept"
            )
        )
    )
    contiguous_phrases = """flatten(transform(kept, (start, i) -> transform(
        filter(start.lengths, n -> get(kept, i + n - 1).position = start.position + n - 1),
        n -> array_join(slice(kept, i + 1, n).word, ' '))))"""
    phrases = matched_tokens.selectExpr(
        "review_url", f"explode({contiguous_phrases}) AS phrase"
    )
    phrases = phrases.groupBy("review_url", "phrase").count()

    # Artists with the same name share one total per phrase; subtract each artist's own reviews from it.
    artist_phrases = names.selectExpr(
        "artist_id", "name", "array_join(words, ' ') AS phrase"
    )
    mentions = stage(
        skew_join(
            phrases, artist_phrases.select("phrase").distinct(), "phrase", "left_semi"
        )
    )
    total_mentions = mentions.groupBy("phrase").agg(
        count("*").alias("reviews"), F.sum("count").alias("mentions")
    )
    credited_phrases = skew_join(
        tables["artist_review_map"].distinct(), artist_phrases, "artist_id"
    )
    own_mentions = (
        skew_join(credited_phrases, mentions, ["review_url", "phrase"])
        .groupBy("artist_id")
        .agg(count("*").alias("own_reviews"), F.sum("count").alias("own_mentions"))
    )
    return (
        skew_join(artist_phrases, total_mentions, "phrase")
        .join(own_mentions, "artist_id", "left")
        .selectExpr(
            "artist_id",
            "name",
            "reviews - coalesce(own_reviews, 0) AS review_count",
            "mentions - coalesce(own_mentions, 0) AS mention_count",
        )
        .filter("review_count > 0")
    )


def genre_signature_words(
    tables: Tables, top_n: int = 20, min_reviews: int = 5, min_percent: int = 1
) -> DataFrame:
    """Return each genre's top words by its share of their document frequency, excluding words rare in that genre."""
    with_genres = review_texts(tables["reviews"]).join(genre_sets(tables), "review_url")
    # The empty word ("any review") and null genre ("any genre") are sentinels, so one pass also computes the totals.
    review_words = with_genres.select(
        "genres", explode(array_union(words("body"), array(lit("")))).alias("word")
    )
    doc_freqs = stage(
        review_words.groupBy("genres", "word")
        .count()
        .selectExpr("explode(array_append(genres, NULL)) AS genre", "word", "count")
        .groupBy("genre", "word")
        .agg(F.sum("count").alias("genre_reviews"))
        .filter(col("genre_reviews") >= min_reviews)
    )
    genre_sizes = doc_freqs.filter("word = ''").selectExpr(
        "genre", "genre_reviews AS genre_size"
    )
    word_totals = doc_freqs.filter("genre IS NULL").selectExpr(
        "word", "genre_reviews AS all_reviews"
    )
    frequent_words = skew_join(
        doc_freqs.filter("word != ''"), genre_sizes, "genre"
    ).filter(col("genre_reviews") * 100 >= col("genre_size") * min_percent)
    shares = frequent_words.join(word_totals, "word").withColumn(
        "genre_share", expr("genre_reviews / all_reviews")
    )
    top_words = top_n_per_group(
        shares, ["genre"], [desc("genre_share"), desc("genre_reviews"), "word"], top_n
    )
    return top_words.select(
        "genre", "place", "word", "genre_reviews", "all_reviews", "genre_share"
    )


def _bm25(
    term_freq: Column, doc_freq: int, num_docs: int, avg_doc_length: float
) -> Column:
    idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)


def search_reviews(
    reviews: DataFrame, search_terms: Sequence[str], top_n: int = 50
) -> DataFrame:
    """Return the top reviews matching any search term, ranked by BM25. Bodies are scanned once and never shuffled."""
    query = array_distinct(words(lit(" ".join(search_terms))))
    terms = reviews.sparkSession.range(1, numPartitions=1).select(query).first()[0]
    if not terms:
        raise ValueError("there is no word to search for")

    bodies = reviews.filter("body IS NOT NULL").select("review_url", "body")
    doc_length = array_size("words")
    tf_cols = {
        f"f{i}": doc_length - array_size(array_remove("words", term))
        for i, term in enumerate(terms)
    }
    with_counts = bodies.select("review_url", words("body").alias("words")).withColumns(
        {"length": doc_length, **tf_cols}
    )
    doc_stats = stage(with_counts.drop("words").distinct())
    num_docs, avg_doc_length, *doc_freqs = doc_stats.selectExpr(
        "count(*)", "avg(length)", *(f"count_if({name} > 0)" for name in tf_cols)
    ).first()

    relevance = sum(
        _bm25(col(name), doc_freq, num_docs, avg_doc_length or 1)
        for name, doc_freq in zip(tf_cols, doc_freqs)
    )
    scored = doc_stats.select(
        (-F.round(relevance, 9)).alias("rank"),
        "review_url",
        relevance.alias("relevance"),
        sum((col(name) > 0).cast("int") for name in tf_cols).alias("matched_words"),
    )
    top_matches = (
        scored.filter("matched_words > 0").orderBy("rank", "review_url").limit(top_n)
    )
    ranked = top_matches.agg(
        sort_array(collect_list(struct("*"))).alias("hits")
    ).select(posexplode("hits"))
    return ranked.selectExpr(
        "pos + 1 AS place", "col.review_url", "col.relevance", "col.matched_words"
    )
