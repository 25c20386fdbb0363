"""Helpers shared by the models: the train/test split and bag-of-words features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, expr

from linernotes.analytics.facts import review_texts
from linernotes.functions.text import words

NUM_HASH_FEATURES = 2**16


def is_held_out() -> Column:
    """Flag reviews published on the 5th, 10th, etc. of a month: about 20% of them, spread evenly over the years."""
    return expr("dayofmonth(pub_date) % 5 = 0")


def tokenise_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-empty body, replacing ``body`` with its tokens in ``words``.

    An empty-string token is appended to every review so that no feature vector is empty.
    """
    texts = review_texts(reviews.filter("body != ''"))
    return texts.withColumn("words", array_append(words("body"), "")).drop("body")


def with_word_counts(
    texts: DataFrame, binary: bool, slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Add ``counts``, the hashed term frequencies of ``words``. The vector size bounds the size of downstream models."""
    return HashingTF(
        inputCol="words", outputCol="counts", numFeatures=slots, binary=binary
    ).transform(texts)


def with_l2_normalised_features(df: DataFrame, input_col: str) -> DataFrame:
    """Add ``features``, the L2-normalised vectors of ``input_col``, so that long reviews do not dominate."""
    return Normalizer(inputCol=input_col, outputCol="features").transform(df)
